from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import token_counts
from ledgerline.llm.texts import even_batches, safe_parts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = st.text(st.sampled_from("ab éß1_'s.,  \n\t \x1f▁"), max_size=60)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER)


def library_count(text: str) -> int:
    return len(library().encode(text, add_special_tokens=False))


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_parts_have_the_tokens_of_the_whole(text, size):
    parts = safe_parts(text, size)
    assert "".join(parts) == text
    assert [i for part in parts for i in library().encode(part).ids] == library().encode(text).ids


@given(st.lists(st.integers(0, 50), max_size=40), st.integers(1, 60))
def test_batches_are_even_and_complete(sizes, limit):
    runs = list(even_batches(np.array(sizes, np.int64), limit))
    assert [i for run in runs for i in range(len(sizes))[run]] == list(range(len(sizes)))
    assert all(sum(sizes[run]) <= limit + 50 for run in runs)


def test_special_strings_and_long_texts():
    texts = ["a<|endoftext|> b", "<|endoftext|>" * 3, None, "", "word  two\n\n" * 30_000, " " * 300_000,
             "x<|endoftext|> " * 20_000]
    found = token_counts.load_counter(TOKENIZER).count(pa.array(texts))
    assert found.tolist() == [library_count(text or "") for text in texts]
    assert found[1] == 3


def test_counts_of_odd_rows(spark):
    rows = [(1, "Hello world", 7), (1, "Hello world", 7), (None, "straße 東京", 1), (2, None, 2), (3, "", None),
            (4, "long text " * 2000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = token_counts.count_tokens(documents, TOKENIZER, 1024).collect()
    expected = [(i, len((t or "").encode()), library_count(t or ""), library_count(t or "") > 1024) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert any(row.over_limit for row in found)
    assert token_counts.count_tokens(documents.limit(0), TOKENIZER, 1024).count() == 0
