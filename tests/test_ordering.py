"""Skew-safe ordered positions equal row_number over the group."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.ordering import ordered_position


def test_positions_match_row_number_with_a_hot_group(spark):
    # One group holds most rows; ties in 'ts' are broken by 'id'.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") % 97).alias("ts"), F.col("id"))
    got = {(r.g, r.id): r.position for r in ordered_position(df, ["g"], ["ts", "id"], partitions=6).collect()}
    want = {(r.g, r.id): r.rn for r in df.select("g", "id", F.row_number().over(
        Window.partitionBy("g").orderBy("ts", "id")).alias("rn")).collect()}
    assert got == want


def test_positions_agree_on_many_rows_with_other_columns(spark):
    # The run log has more columns than the order needs, and one run holds most of it.
    df = spark.range(400_000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 4).cast("string")).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(5000)).alias("ts"), F.col("id"), F.repeat(F.lit("x"), 20).alias("message"))
    got = ordered_position(df, ["g"], ["ts", "id"], partitions=8).select("id", "position")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("ts", "id")).alias("position"))
    assert got.count() == 400_000
    assert got.exceptAll(want).count() == 0
