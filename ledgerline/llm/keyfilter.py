"""A broadcast bit filter that spares rows a shuffle.

To look up a few keys among rows that carry whole texts, a join would move
every text. The filter holds one bit per hashed key in at most
``FILTER_ROWS`` rows of two numbers, whatever the number of keys, so it can
always be broadcast. Rows it rules out need no join; with very many keys it
rules out less and the results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_ROWS = 1 << 18


def _place(key: Column) -> tuple[Column, Column]:
    mixed = F.xxhash64(key)
    return F.pmod(mixed, F.lit(FILTER_ROWS)), F.pmod(F.shiftright(mixed, 32), F.lit(64)).cast("int")


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter of the values in column ``key``: ``filter_row, bits``."""
    row, bit = _place(F.col(key))
    masks = F.lit([1 << n if n < 63 else -(1 << 63) for n in range(64)])
    return keys.groupBy(row.alias("filter_row")).agg(F.bit_or(F.element_at(masks, bit + 1)).alias("bits"))


def split_rows(rows: DataFrame, key: str, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the filter ``found``, and those whose key surely is not."""
    row, bit = _place(rows[key])
    matches = (row == found["filter_row"]) & (F.getbit(found["bits"], bit) == 1)
    return (rows.join(F.broadcast(found), matches, "left_semi"),
            rows.join(F.broadcast(found), matches, "left_anti"))


def drop_ids(documents: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``documents`` without the rows whose id is in ``dropped.id``.

    Rows without an id stay. Only rows the filter cannot rule out are moved.
    """
    packed = documents.select(F.struct("*").alias("row"), documents[id_col].alias("id"))
    maybe, others = split_rows(packed, "id", key_filter(dropped, "id"))
    return others.union(maybe.join(dropped, "id", "left_anti").select("row", "id")).select("row.*")
