"""Shards whose rows lie close together in several dimensions at once.

Each document is a point given by its source, its language and its size,
each quantised so that about as many documents fall into every step. Names
are ranked as a whole, so sources that start alike still differ. A
Hilbert curve visits the cells in an order in which neighbours on the curve
are neighbours in space. Documents are sorted along the curve and cut into
runs of equal numbers of rows, so every run spans a small box, and a reader
with a condition on any of the dimensions can skip most files by their
minimum and maximum values.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.ordering import row_numbers

#: Each dimension has 2**LEVEL_BITS steps.
LEVEL_BITS = 5

#: Different names whose rows are summed by one task.
BLOCK_NAMES = 100_000

ORDER = ["curve", "mixed", "id"]


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers under 2**bits."""
    axes = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            turned = (axes[axis] & bit) > 0
            swapped = np.where(turned, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(turned, low, swapped)
            axes[axis] ^= swapped
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flipped = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flipped ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flipped
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> level & 1
    return index


def name_steps(names: DataFrame, steps: int) -> list[tuple[str, int]]:
    """Where steps of ``names`` (column ``name``) begin: the first name and the number of each step.

    Steps are numbered from 1 by the share of rows before them; a frequent
    name fills several, of which only the first is listed. Null names are in
    no step. Different names are summed in blocks, so that there can be any
    number of them.
    """
    counted = row_numbers(names.where("name is not null").groupBy("name").count(), ["name"], "at").withColumn(
        "block", F.expr(f"at div {BLOCK_NAMES}"))
    blocks = counted.groupBy("block").agg(F.sum("count").alias("held"))
    # One row per block.
    offsets = blocks.select("block", (F.sum("held").over(Window.orderBy("block")) - F.col("held")).alias("from"),
                            F.sum("held").over(Window.partitionBy()).alias("all"))
    within = F.sum("count").over(Window.partitionBy("block").orderBy("at")) - F.col("count")
    placed = counted.withColumn("before", within).join(offsets, "block").withColumn(
        "step", F.expr(f"1 + (`from` + before) * {steps} div `all`"))
    return sorted((row.name, row.step) for row in placed.groupBy("step").agg(F.min("name").alias("name")).collect())


def _name_places(steps: list[tuple[str, int]], names: pa.Array) -> np.ndarray:
    """The step of each name; null is 0."""
    coded = names.dictionary_encode()
    places = np.array([steps[bisect_right(steps, name, key=lambda step: step[0]) - 1][1]
                       for name in coded.dictionary.to_pylist()] + [0], np.int64)
    return places[coded.indices.fill_null(len(places) - 1).to_numpy(zero_copy_only=False)]


def curve_order(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                lang_col: str = "lang") -> DataFrame:
    """``id, size, text_crc32`` of each document and where it lies on the curve.

    ``curve`` is the cell; within a cell, ``mixed`` and the id give a random
    but repeatable order.
    """
    text = documents[text_col]
    rows = documents.select(
        documents[id_col].alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), documents[source_col].cast("string").alias("source"),
        documents[lang_col].cast("string").alias("lang"))
    # One step fewer than the curve has, as null names have their own.
    sources, langs = (name_steps(rows.select(F.col(name).alias("name")), 2 ** LEVEL_BITS - 1)
                      for name in ("source", "lang"))
    steps = [n / 2 ** LEVEL_BITS for n in range(1, 2 ** LEVEL_BITS)]
    sizes = np.unique(np.array(rows.agg(F.percentile_approx("size", steps, 1000)).head()[0] or [0], np.int64))

    @F.arrow_udf("long")
    def place(source: pa.Array, lang: pa.Array, size: pa.Array) -> pa.Array:
        cells = [_name_places(sources, source), _name_places(langs, lang),
                 np.searchsorted(sizes, size.to_numpy(zero_copy_only=False))]
        return pa.array(hilbert_index(np.stack(cells, 1), LEVEL_BITS), pa.int64())

    return rows.select("id", "size", "text_crc32", place("source", "lang", "size").alias("curve"),
                       F.xxhash64("id", "text_crc32").alias("mixed"))


def assign_shards(documents: DataFrame, shards: int = 16, **columns: str) -> DataFrame:
    """Shard and place of every document, by the law ``rows``: counts differ by one at most.

    Returns the id, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard``,
    which is null as this law moves rows between all shards when one is
    added. Null texts count as empty and null sources and languages come
    first; rows equal in id and text can swap places. An empty table gives
    no rows.
    """
    numbered = row_numbers(curve_order(documents, **columns), ORDER, "at")
    total = numbered.count()
    shard = F.expr(f"at * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard).select(
        F.col("id").alias(columns.get("id_col", "doc_id")), "size", "text_crc32", F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def write_shards(documents: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", **columns: str) -> None:
    """Write ``documents`` to ``path`` with a folder ``shard=N`` for each shard.

    The files of a shard follow the curve. Rows keep all their columns, and
    rows that repeat id and text go where the first of them belongs. A column
    of the documents that is itself called ``shard`` is written as
    ``own_shard``.
    """
    placed = assign_shards(documents, shards, id_col=id_col, **columns).groupBy(
        F.col(id_col).alias("id"), "text_crc32").agg(F.min(F.struct("shard", "slot")).alias("at"))
    text = documents[columns.get("text_col", "text")]
    rows = documents.select(F.struct("*").alias("row"), documents[id_col].alias("of"),
                            F.crc32(F.coalesce(text, F.lit(""))).alias("crc"))
    kept = [F.col("row").getField(name).alias("own_shard" if name.lower() == "shard" else name)
            for name in documents.columns]
    rows.join(placed, F.col("of").eqNullSafe(F.col("id")) & (F.col("crc") == F.col("text_crc32"))).repartitionByRange(
        "at").sortWithinPartitions("at").select(*kept, F.col("at.shard").alias("shard")).write.partitionBy(
        "shard").parquet(path)
