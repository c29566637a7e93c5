"""Sketch-based statistics for large runs (HyperLogLog++ and GK quantiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lines import month_of


def approx_distinct_refs(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct call references per vendor and month.

    ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ sketch per
    group and merges sketches map-side, so a hot vendor costs no more
    memory than a small one.
    """
    refs = clean.where(F.col("call_ref").isNotNull())
    return refs.groupBy("vendor", month_of(F.col("call_date")).alias("Month")).agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("call_ref", rsd).cast("double").alias("approx_refs"))


def approx_rate_quantiles(clean: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile of the rate per service class."""
    billed = clean.where((F.col("minutes") > 0) & (F.col("charge") > 0)).withColumn(
        "_rate", F.col("charge") / F.col("minutes"))
    agg = billed.groupBy(F.col("modality").alias("Modality")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("_rate", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("Modality", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
