"""Alignment against a plain version that walks through the tokens of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment

A_FILE, B_FILE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
                  for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, tuple[list[bytes], list[bytes]]]:
    library, pieces = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    library.encode_special_tokens = True
    return library, pieces, (alignment.byte_level_tokens(A_FILE), alignment.piece_tokens(pieces))


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, found with sets of byte offsets."""
    library, pieces, tokens = libraries()
    if not text:
        return []
    ids = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    ends = []
    for one, spelling in zip(ids, tokens):
        if b"".join(spelling[i] for i in one) != (" " + text).encode():
            return []
        ends.append(np.cumsum([len(spelling[i]) for i in one]).tolist())
    groups, shared = [], set(ends[0]) & set(ends[1])
    for one, of in zip(ids, ends):
        cut: list[list[int]] = [[]]
        for i, end in zip(one, of):
            cut[-1].append(i)
            if end in shared:
                cut.append([])
        groups.append(cut[:-1])
    return list(zip(*groups))


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def plain_report(rows: list[tuple]) -> list[tuple]:
    found = [(doc_id, plain_groups(text)) for doc_id, text, *_ in rows]
    uses = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    most = Counter()
    for (_, b), count in uses.items():
        most[b] = max(most[b], count)
    report = []
    for doc_id, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        report.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                       sum(uses[link] == most[link[1]] for link in links), sum(uses[link] for link in links),
                       hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""))
    return report


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_shared_ends_do_not_depend_on_the_pieces(a, b, steps):
    found = alignment.shared_ends(np.array(sorted(a), np.int64), np.array(sorted(b), np.int64), steps)
    assert found.tolist() == sorted(a & b)


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_pieces_take_the_same_number_of_steps(a, b, steps):
    of_a, of_b = alignment.diagonal_cuts(np.array(sorted(a), np.int64), np.array(sorted(b), np.int64), steps)
    assert set((np.diff(of_a) + np.diff(of_b))[:-1].tolist()) <= {steps}
    merged = sorted([(value, 0) for value in a] + [(value, 1) for value in b])
    assert of_a.tolist() == [sum(kind == 0 for _, kind in merged[:cut]) for cut in (of_a + of_b).tolist()]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab éß1_'s.,  \n\t \x1f\0▁京"), max_size=40), min_size=1, max_size=4))
def test_groups_of_any_text(texts):
    found, links = alignment.load_aligner(A_FILE, B_FILE).align(texts)
    assert [one.decode() for one in found["groups"]] == [written(plain_groups(text)) for text in texts]
    assert len(links) == sum(found["n_groups"])


def test_report_of_odd_rows(spark):
    long_text = "The  interpreter's line,\n\n 12.5 minutes; straße 東京 " * 5000
    rows = [(1, "Hello world, hello token", 1), (1, "Hello world, hello token", 1), (None, "<s> <|endoftext|> </s>", 2),
            (2, None, 3), (3, "", 4), (4, "blank▁sign", 5), (5, long_text, None), (6, " \n ", 6), (7, "x" * 120_000, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id long")
    found = alignment.alignment_report(documents, A_FILE, B_FILE).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_report(rows)))
    assert alignment.alignment_report(documents.limit(0), A_FILE, B_FILE).count() == 0
