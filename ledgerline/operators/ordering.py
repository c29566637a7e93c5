"""Exact positions in a sort order, without one task per group.

Rows are range-partitioned and sorted once and written with their place in
their partition. The row counts of the partitions, one number each, then
turn places into positions. Nothing is sorted or sampled a second time, so
the numbers agree however often the result is read, and neither a large
group nor many equal values end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import new_output_dir

#: monotonically_increasing_id() counts a partition's rows in its low bits.
PLACE_BITS = 33


def row_numbers(df: DataFrame, order: list[str], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """``df`` with the position of each row by ``order``, from 0, in column ``name``.

    The rows are written to the shared work folder. Rows that are equal in
    all of ``order`` are numbered in any order.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "ordered")
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright(name, PLACE_BITS)
    # One row per partition.
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")
    offsets = counts.select("__part", before.alias("__before"))
    place = F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(offsets, part == F.col("__part")).withColumn(name, F.col("__before") + place).drop(
        "__part", "__before")


def ordered_position(df: DataFrame, keys: list[str], order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with the position of each row within its ``keys`` by ``order``, from 1."""
    numbered = row_numbers(df, [*keys, *order], "__row", partitions)
    first = numbered.groupBy(*[F.col(key).alias(f"__{key}") for key in keys]).agg(F.min("__row").alias("__first"))
    same = [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys]
    return numbered.join(first, same).withColumn(name, (F.col("__row") - F.col("__first") + 1).cast("int")).drop(
        "__row", "__first", *[f"__{key}" for key in keys])
