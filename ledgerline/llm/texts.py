"""Small helpers for reading whole texts inside Arrow functions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words.
WHITE_SPACE = b" \t\n\v\f\r"

#: Bytes that Arrow hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after limiting the Arrow batches of its session by bytes.

    By default a batch holds 10,000 rows or 64 MB, of which each worker needs
    a multiple. A smaller limit of the session stays.
    """
    conf, limit = texts.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(conf.get(limit).rstrip("b")) > BATCH_BYTES:
        conf.set(limit, f"{BATCH_BYTES}b")
    return texts


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, null as empty.

    ``bytes.split()`` and ``bytes.strip()`` treat exactly ``WHITE_SPACE`` as
    white space, which ``str.split()`` does not.
    """
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [data or b"" for data in texts.cast(kind).to_pylist()]


def word_count(text: Column) -> Column:
    """Number of words of each text; null has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(data.split()) for data in utf8(texts)], pa.int64())

    return count(text)


def first_words(text: Column, number: Column) -> Column:
    """Each text up to the end of its ``number``-th word."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = []
        for data, n in zip(utf8(texts), numbers.to_pylist()):
            rest = data.split(None, n)[n:]
            found.append(data[:len(data) - len(rest[0])].rstrip() if rest else data)
        return pa.array(found, pa.binary()).cast(pa.string())

    return cut(text, number)


#: No token of a byte-level or word-piece vocabulary spans a visible character and the white space after it.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def safe_parts(text: str, size: int) -> list[str]:
    """``text`` in parts of about ``size`` characters whose tokens add up to those of the whole.

    A part ends before a blank or line break that follows a visible
    character, so it is longer where there is none.
    """
    starts = [0]
    while len(text) - starts[-1] > size and (cut := _SAFE_CUT.search(text, starts[-1] + size)):
        starts.append(cut.start())
    return [text[a:b] for a, b in zip(starts, [*starts[1:], None])]


def even_batches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of neighbours of about the same total size, which passes ``limit`` by one element at most."""
    if len(sizes):
        ends = np.cumsum(sizes)
        runs = max(1, -(-int(ends[-1]) // limit))
        cuts = np.searchsorted(ends, ends[-1] * np.arange(1, runs) / runs, "left") + 1
        bounds = np.unique([0, *cuts, len(sizes)])
        yield from (slice(a, b) for a, b in zip(bounds.tolist(), bounds[1:].tolist()))
