"""Changes to published baseline rows caused by lines loaded after a cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["Month", "Vendor", "Language", "Modality"]


def baseline_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose Cost or Calls differ between two baselines, or exist in one only."""
    b = before.select(*KEYS, F.col("Cost").alias("cost_before"), F.col("Calls").alias("calls_before"))
    a = after.select(*KEYS, F.col("Cost").alias("cost_after"), F.col("Calls").alias("calls_after"))
    one_only = F.col("cost_before").isNull() | F.col("cost_after").isNull()
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("cost_before", "cost_after")]
    calls = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls_before", "calls_after")]
    both = b.join(a, KEYS, "full").select(*KEYS, *amounts, *calls, one_only.alias("_one"))
    out = both.where("_one or cost_before != cost_after or calls_before != calls_after")
    return out.select(*KEYS, "cost_before", "cost_after", "calls_before", "calls_after",
                      (F.col("cost_after") - F.col("cost_before")).alias("delta_cost"))


def rerun_changes(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows of two baselines that exist in one only or differ in calls, cost or minutes.

    Cost and minutes may differ by ``tolerance``. A missing row counts as 0.
    """
    measures = {"minutes": "Minutes", "cost": "Cost", "calls": "Calls"}

    def side(baseline: DataFrame, name: str) -> DataFrame:
        return baseline.select(*KEYS, *[F.col(c).alias(f"{m}_{name}") for m, c in measures.items()])

    both = side(before, "before").join(side(after, "after"), KEYS, "full")
    one_only = F.col("calls_before").isNull() | F.col("calls_after").isNull()
    filled = both.select(*KEYS, one_only.alias("_one"),
                         *[F.coalesce(f"{m}_{s}", F.lit(0)).cast("bigint" if m == "calls" else "double")
                           .alias(f"{m}_{s}") for m in measures for s in ("before", "after")])
    delta = F.col("cost_after") - F.col("cost_before")
    moved = (F.abs(delta) > tolerance) | (F.abs(F.col("minutes_after") - F.col("minutes_before")) > tolerance)
    changed = filled.where(F.col("_one") | (F.col("calls_before") != F.col("calls_after")) | moved)
    return changed.drop("_one").withColumn("delta_cost", delta)
