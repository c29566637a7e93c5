"""Alignment of the tokens of two tokenizers.

Both tokenizers cut the same bytes. The offsets where a token of each ends
cut a text into groups, the smallest stretches that both cover with whole
tokens. The two tokens that end at such an offset are linked, and the
corpus-wide counts of linked ids say which ids stand for each other.

The ends of all texts in a batch form two ascending sequences. They are
merged along a merge path: binary searches on evenly spaced diagonals divide
the merge into pieces of the same number of steps, however long the texts
are and however the tokens are spread over them. No piece needs another to
be merged. An end that both have is an overlap; one whose two halves fall
into neighbouring pieces is found when the pieces are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.subwords import load_encoder
from ledgerline.llm.texts import even_batches, in_small_batches, safe_parts
from ledgerline.session import new_output_dir

#: Merge steps of a piece.
STEPS = 1024

#: Characters of a part of a long text, and bytes of the texts aligned at once.
PART = 100_000
BATCH = 1 << 19

#: Parts of texts whose ids of A are kept in memory; half of it goes to B and the merge.
KNOWN_PARTS = 500_000

#: Takes the blank that a piece model puts before each text.
_BREAK = "\n"


def byte_level_tokens(tokenizer_file: str) -> list[bytes]:
    """The bytes of each token of a byte-level BPE file, by id.

    Such files write a byte as the character of the same number if that is
    visible, and the others in order as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    library = Tokenizer.from_file(tokenizer_file)
    tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    return [bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
            for token in tokens]


def piece_tokens(library: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, by id; U+2581 stands for a blank."""
    return [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
            else library.id_to_piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())]


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of ``a`` and of ``b`` are merged after every ``steps`` steps.

    Both are ascending. Of equal elements, that of ``a`` comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searched := low < high).any():
        middle = (low + high) // 2
        before = searched.copy()
        before[searched] = a[middle[searched]] <= b[(diagonal - middle - 1)[searched]]
        low = np.where(before, middle + 1, low)
        high = np.where(searched & ~before, middle, high)
    return low, diagonal - low


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """The values that two strictly ascending sequences share, from pieces merged each by itself."""
    of_a, of_b = diagonal_cuts(a, b, steps)
    pieces = np.full(-(-(len(a) + len(b)) // steps) * steps, np.iinfo(np.int64).max)
    # Each piece holds its part of a, then its part of b.
    pieces[np.arange(len(a)) + np.repeat(of_b[:-1], np.diff(of_a))] = a
    pieces[np.arange(len(b)) + np.repeat(of_a[1:], np.diff(of_b))] = b
    merged = np.sort(pieces.reshape(-1, steps), axis=1, kind="stable").ravel()[:len(a) + len(b)]
    return merged[1:][merged[1:] == merged[:-1]]


class Aligner:
    """Aligns a byte-level BPE file (A) with a piece model (B) that puts a blank before each text."""

    def __init__(self, a_file: str, b_file: str):
        self._a, self._b = load_encoder(a_file, KNOWN_PARTS), SentencePieceProcessor(model_file=b_file)
        self.a_tokens, self.b_tokens = byte_level_tokens(a_file), piece_tokens(self._b)
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in tokens], np.int64)
                                        for tokens in (self.a_tokens, self.b_tokens))
        ids = max(len(self.a_tokens), len(self.b_tokens))
        width = len(str(ids))
        self._digits = np.array([str(i).ljust(width + 1) for i in range(ids)], f"S{width + 1}").view(
            np.uint8).reshape(ids, -1)
        self._n_digits = np.array([len(str(i)) for i in range(ids)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by A and by B; none where the tokens do not spell a blank and the text."""
        split = [safe_parts(" " + text, PART) for text in texts]
        flat_a = iter(self._a.encode(pa.array([part for one in split for part in one], pa.string())))
        # Parts after the first must not get a blank of their own: a line break takes it.
        flat_b = iter(self._b.encode([_BREAK + part if n else part[1:] for one in split
                                      for n, part in enumerate(one)], num_threads=1))
        found_a, found_b = [], []
        for text, parts in zip(texts, split):
            a = np.concatenate([next(flat_a) for _ in parts])
            b = [i for n, _ in enumerate(parts) for i in next(flat_b)[2 if n else 0:]]
            spelt = (" " + text).encode()
            same = text and all(b"".join(map(tokens.__getitem__, ids)) == spelt
                                for tokens, ids in ((self.b_tokens, b), (self.a_tokens, a.tolist())))
            found_a.append(a if same else a[:0])
            found_b.append(np.array(b if same else [], np.int32))
        return found_a, found_b

    def align(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray]:
        """Token counts and groups of each text; the links of all texts and how many each has."""
        of_a, of_b = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in one], np.int64) for one in (of_a, of_b))
        a, b = np.concatenate(of_a), np.concatenate(of_b)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = shared_ends(a_ends, b_ends)
        last_a, last_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = a[last_a].astype(np.int64) * len(self.b_tokens) + b[last_b]
        text_ends = np.cumsum(n_a)
        n_links = np.diff(np.searchsorted(last_a, text_ends), prepend=0)
        groups = self._written(a, b, last_a, last_b, text_ends + np.cumsum(n_b))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_links, "groups": groups}, links

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 text_ends: np.ndarray) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[last_a], closes_b[last_b] = True, True
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        ids, after = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.uint8)
        for at, one, mark in ((np.arange(len(a)) + np.append(0, last_b + 1)[group_a], a, np.where(closes_a, "|", ",")),
                              (np.arange(len(b)) + last_a[group_b] + 1, b, np.where(closes_b, ";", ","))):
            ids[at] = one
            after[at] = mark.astype("S1").view(np.uint8)
        n_digits = self._n_digits[ids]
        characters = self._digits[ids]
        characters[np.arange(len(ids)), n_digits] = after
        data = characters[np.arange(characters.shape[1]) <= n_digits[:, None]].tobytes()
        cuts = np.append(0, np.cumsum(n_digits + 1))[np.append(0, text_ends)].tolist()
        return [data[start:max(start, end - 1)] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def load_aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


class _Uses:
    """Adds up how often each link occurs."""

    def __init__(self) -> None:
        self.links, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, links: np.ndarray) -> None:
        new, uses = np.unique(links, return_counts=True)
        self.links, at = np.unique(np.concatenate([self.links, new]), return_inverse=True)
        self.uses = np.bincount(at, np.concatenate([self.uses, uses]), len(self.links)).astype(np.int64)


def align_tokens(documents: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Groups and links of every text, and how often each task met which link.

    ``id, n_a, n_b, n_groups``, ``groups`` (as ``a1,a2|b1;a3|b2,b3``, ids of
    A before those of B) and ``links`` (for each group the id of its last
    token of A times the size of B's vocabulary, plus that of its last token
    of B, as little-endian 64-bit integers). Texts that are null, empty or
    not spelt out by the tokens of both (U+2581 is a blank to B) have no
    tokens. One more row of each task has only ``used`` and ``uses``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, total = load_aligner(a_file, b_file), _Uses()
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for run in even_batches(np.array([len(text) + 1 for text in texts]), BATCH):
                found, links = aligner.align(texts[run])
                total.add(links)
                ends = np.cumsum(found["n_groups"])
                found["links"] = [one.astype("<i8").tobytes() for one in np.split(links, ends[:-1])]
                ids = batch.column(0)[run]
                empty = pa.nulls(len(ids), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(
                    {"id": ids} | found | {"groups": pa.array(found["groups"], pa.binary()).cast(pa.string()),
                                           "links": pa.array(found["links"], pa.binary()), "used": empty, "uses": empty})
        yield pa.RecordBatch.from_pydict({
            name: pa.nulls(1, kind) for name, kind in (
                ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                ("groups", pa.string()), ("links", pa.binary()))
        } | {"used": pa.array([total.links], pa.list_(pa.int64())), "uses": pa.array([total.uses], pa.list_(pa.int64()))})

    return in_small_batches(documents).select(documents[id_col].cast("long"), documents[text_col]).mapInArrow(
        align, "id long, n_a long, n_b long, n_groups long, groups string, links binary, used array<long>, "
               "uses array<long>")


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All links of a corpus in ascending order and how often each occurs.

    Of two linked tokens one ends with the other, so there are at most as
    many different links as the tokens of both vocabularies have bytes,
    whatever the corpus holds. That makes them small enough for the driver
    and for every executor.
    """
    counts = aligned.where("used is not null").select(F.explode(F.arrays_zip("used", "uses")).alias("of")).groupBy(
        "of.used").agg(F.sum("of.uses").alias("uses")).toPandas().sort_values("used")
    return counts["used"].to_numpy(np.int64), counts["uses"].to_numpy(np.int64)


def alignment_report(documents: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """How the tokens of each text align, and how well its links agree with the whole corpus.

    One row per row: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent of their id of B, ties
    included), ``count_sum`` (over the links, how often each occurs in the
    corpus) and ``groups_sha256`` (of the written groups; '' without tokens).
    An empty table gives no rows. Both files must be readable under their
    paths on every executor.
    """
    spark, path = documents.sparkSession, new_output_dir(documents.sparkSession, "aligned")
    aligned = align_tokens(documents, a_file, b_file, id_col, text_col)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    links, uses = link_counts(stored)
    b_size = SentencePieceProcessor(model_file=b_file).get_piece_size()
    most = np.zeros(b_size, np.int64)
    np.maximum.at(most, links % b_size, uses)
    best = uses == most[links % b_size]

    @F.arrow_udf("n_best long, count_sum long")
    def agreement(rows: pa.Array) -> pa.Array:
        found = [np.searchsorted(links, np.frombuffer(row, "<i8")) for row in rows.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([int(best[at].sum()) for at in found], pa.int64()),
                                           pa.array([int(uses[at].sum()) for at in found], pa.int64())],
                                          ["n_best", "count_sum"])

    return stored.where("links is not null").withColumn("agreement", agreement("links")).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "agreement.*",
        "groups_sha256")
