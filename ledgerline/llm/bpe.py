"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import in_small_batches

#: Splits a text into the pieces that are encoded each by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that are encoded in one call.
CHUNK = 100_000

#: No piece spans a letter and the blank after it, so a text can be cut there.
_SAFE = re.compile(r"(?<=[^\W\d_]) ")


#: White space that the library's pattern search cannot take in one go. The
#: pattern does not count the four separators \x1c to \x1f as white space.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{%d,}" % CHUNK)


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a file with a base64 token and its rank in each line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters whose ids add up to those of the whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of ``text`` as the library gives them, also for texts too long for its pattern search."""
    if len(text) <= CHUNK:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for blank in _LONG_BLANK.finditer(text):
        # White space is one piece, but for its last character if something follows.
        end = blank.end() - (blank.end() < len(text))
        ids += [i for chunk in chunks(text[start:blank.start()]) for i in encoding.encode_ordinary(chunk)]
        ids += encoding._encode_single_piece(text[blank.start():end])
        start = end
    return ids + [i for chunk in chunks(text[start:]) for i in encoding.encode_ordinary(chunk)]


def decode(ids: list[int], encoding: tiktoken.Encoding) -> bytes:
    """The bytes of ``ids``, which need not be valid UTF-8 if ids are cut off."""
    return encoding.decode_bytes(ids)


def token_ids(text: Column, rank_file: str) -> Column:
    """Ids of each text as an array; null gives an empty one."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([encode(t or "", encoding) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return ids(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that arrays of ids stand for."""
    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([decode(row or [], encoding) for row in rows.to_pylist()], pa.binary())

    return data(ids)


def round_trip(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids and return digests of both.

    One row per row: id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``. Null
    texts count as empty, which have no ids. ``rank_file`` must be readable
    under this path on every executor.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        counts, of_ids, of_bytes = [], [], []
        for text in texts.to_pylist():
            ids = encode(text or "", encoding)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(_little_endian(ids)).hexdigest())
            of_bytes.append(hashlib.sha256(decode(ids, encoding)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_bytes, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return in_small_batches(documents).select(documents[id_col], digests(documents[text_col]).alias("found")).select(
        documents[id_col], "found.*")


def _little_endian(ids: list[int]) -> bytes:
    words = array("I", ids)
    if array("H", [1]).tobytes()[0] == 0:
        words.byteswap()
    return words.tobytes()
