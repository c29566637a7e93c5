"""Learned column-mapping state: registry, review queue and corrections.

All inputs are small keyed state tables. Picks of "the latest entry per
key" are window rankings partitioned by that key; a key only grows by
the number of times one mapping is saved or corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.text import clean_header

CANONICAL_FIELDS = ["date", "language", "minutes", "charge", "rate", "modality"]
REGISTRY_COLUMNS = ["registry_key", "vendor", "columns_signature", "columns", "mapping",
                    "field_confidence", "data_confidence", "source", "saved_at"]


def registry_current(registry: DataFrame) -> DataFrame:
    """Current entry per registry key from its save history."""
    by_key = Window.partitionBy("registry_key")
    order = by_key.orderBy(F.col("saved_at").desc(), F.col("field_confidence").desc(),
                           F.col("data_confidence").desc(), F.col("source").asc())
    ranked = registry.select(*REGISTRY_COLUMNS, F.row_number().over(order).alias("_rn"),
                             F.count(F.lit(1)).over(by_key).alias("versions"))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def queue_outcome(queue: DataFrame, field_min: float = 0.70, data_min: float = 0.70) -> DataFrame:
    """Saved, saved with edits, auto-saved or pending, per queued proposal."""
    review = F.col("review")
    auto = review.isNull() & (F.col("field_confidence") >= field_min) & (F.col("data_confidence") >= data_min)
    outcome = (F.when(review == "edit", "saved_edited").when(review == "approve", "saved")
               .when(auto, "auto_saved").otherwise("pending"))
    saved = (F.when(review == "edit", F.col("edited_mapping"))
             .when((review == "approve") | auto, F.col("mapping")))
    return queue.select("entry_id", outcome.alias("outcome"), saved.alias("saved_mapping"))


def _sorted_entries(mapping_col: str):
    return F.array_sort(F.map_entries(F.col(mapping_col)))


def pending_groups(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending proposals grouped by vendor, signature and mapping content."""
    pending = outcomes.where(F.col("outcome") == "pending").select("entry_id")
    rows = queue.join(pending, "entry_id").withColumn("_entries", _sorted_entries("mapping"))
    groups = rows.groupBy("vendor", "columns_signature", "_entries").agg(
        F.count(F.lit(1)).alias("entries"), F.min("queued_at").alias("first_queued_at"),
        F.array_sort(F.collect_list("entry_id")).alias("entry_ids"))
    return groups.select("vendor", "columns_signature",
                         F.map_from_entries("_entries").alias("mapping"), "entries",
                         "first_queued_at", "entry_ids")


def reviewed_registry(registry: DataFrame, queue: DataFrame) -> DataFrame:
    """Registry after applying reviewed proposals: current entry per key."""
    history = registry.select(
        "registry_key", "vendor", "columns_signature", "columns", "mapping", "source", "saved_at",
        F.lit(0).alias("_from_queue"), F.lit(None).cast("bigint").alias("_entry"),
        "field_confidence", "data_confidence")
    reviewed = queue.where(F.col("review").isin("approve", "edit")).select(
        F.concat_ws("::", "vendor", "columns_signature").alias("registry_key"), "vendor",
        "columns_signature", "columns",
        F.when(F.col("review") == "edit", F.col("edited_mapping")).otherwise(F.col("mapping"))
        .alias("mapping"),
        F.lit("approved").alias("source"), F.col("reviewed_at").alias("saved_at"),
        F.lit(1).alias("_from_queue"), F.col("entry_id").alias("_entry"),
        "field_confidence", "data_confidence")
    both = history.unionByName(reviewed)
    order = Window.partitionBy("registry_key").orderBy(
        F.col("saved_at").desc_nulls_last(), F.col("_from_queue").desc(), F.col("_entry").desc(),
        F.col("field_confidence").desc(), F.col("data_confidence").desc(), F.col("source").asc())
    return (both.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
            .select(*REGISTRY_COLUMNS))


def open_queue(queue: DataFrame) -> DataFrame:
    """Queue entries that stay after a review pass: unreviewed or rejected."""
    return queue.where(F.col("review").isNull() | (F.col("review") == "reject"))


def correction_diff(corrections: DataFrame) -> DataFrame:
    """Corrections whose corrected header really differs from the original."""
    same = F.col("original_column").eqNullSafe(F.col("corrected_column"))
    return corrections.where(~same).select(
        "correction_id", "corrected_at", "vendor", "field", "original_column", "corrected_column",
        "source")


def vendor_patterns(diff: DataFrame) -> DataFrame:
    """Preferred header and learned header forms per vendor and field."""
    per_vendor = diff.groupBy("vendor").agg(F.count(F.lit(1)).alias("correction_count"))
    kept = diff.where(F.col("corrected_column").isNotNull())
    per_field = kept.groupBy("vendor", "field").agg(
        F.max(F.struct("corrected_at", "correction_id", "corrected_column")).alias("_last"),
        F.array_sort(F.collect_set(clean_header(F.col("corrected_column")))).alias("learned_headers"))
    return per_field.join(per_vendor, "vendor").select(
        "vendor", "field", F.col("_last.corrected_column").alias("preferred_column"),
        "learned_headers", "correction_count")


def recent_corrections(diff: DataFrame, vendor: str | None = None, n: int = 50) -> DataFrame:
    """The n newest corrections, optionally of one vendor (a top-k report).

    ``vendor_filter`` names the vendor asked for, 'All' without one.
    """
    rows = diff if vendor is None else diff.where(F.col("vendor") == F.lit(vendor))
    order = [F.col("corrected_at").desc(), F.col("correction_id").desc()]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.lit(vendor or "All").alias("vendor_filter"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "correction_id", "corrected_at", "vendor", "field", "original_column",
                      "corrected_column")


def success_rates(registry: DataFrame, diff: DataFrame) -> DataFrame:
    """Per mapping source: mappings saved, corrections against it, success rate."""
    used = registry.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    corrected = diff.groupBy("source").agg(F.count(F.lit(1)).alias("corrected"))
    both = used.join(corrected, "source", "full")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    fixed = F.coalesce("corrected", F.lit(0)).cast("bigint")
    rate = F.when(total == 0, F.lit(1.0)).otherwise(F.try_divide(total - fixed, total))
    return both.select("source", total.alias("total"), fixed.alias("corrected"),
                       rate.cast("double").alias("success_rate"))
