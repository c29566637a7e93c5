"""Run-level summaries: stage confidence, stage status and client summary lines.

Inputs are one-row count tables of the stages; outputs are a handful of
rows, built by stacking per-stage rows (no facts are touched here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import div_or_zero


def _stack(spark: SparkSession, rows: list[tuple[str, Column]], names: tuple[str, str]) -> DataFrame:
    parts = [spark.range(1).select(F.lit(k).alias(names[0]), v.alias(names[1])) for k, v in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_confidence(spark: SparkSession, c: dict[str, Column]) -> DataFrame:
    """Confidence 0..100 per stage with good (>= 90), fair (>= 70) and poor bands."""
    def pct(num: Column, den: Column) -> Column:
        return F.least(F.lit(100.0), div_or_zero(num, den) * 100.0)

    rows = [
        ("Intake", F.when(c["sheets_loaded"] > 0, F.lit(100.0)).otherwise(F.lit(0.0))),
        ("Schema mapping", F.least(F.lit(100.0), F.coalesce(c["mean_final_confidence"], F.lit(0.0)) * 100.0)),
        ("Standardisation", pct(c["clean"], c["extracted"])),
        ("Cost coverage", pct(c["with_cost"], c["extracted"])),
        ("Quality checks", F.greatest(F.lit(0.0), F.lit(100.0) - div_or_zero(
            c["duplicates"] + c["outliers"], c["clean"]) * 100.0)),
        ("Reconciliation", pct(c["vendors_matched"], c["vendors"])),
    ]
    out = _stack(spark, rows, ("stage", "confidence"))
    return out.withColumn("band", F.when(F.col("confidence") >= 90, "good")
                          .when(F.col("confidence") >= 70, "fair").otherwise("poor"))


def stage_status(spark: SparkSession, c: dict[str, Column]) -> DataFrame:
    """Good, warn or bad per stage, with a level and the next step to take."""
    def row(stage: str, bad: Column, warn: Column, step_bad: str, step_warn: str, step_ok: str):
        status = F.when(bad, "bad").when(warn, "warn").otherwise("good")
        level = F.when(bad, "High").when(warn, "Medium").otherwise("Low")
        step = F.when(bad, step_bad).when(warn, step_warn).otherwise(step_ok)
        return spark.range(1).select(F.lit(stage).alias("stage"), status.alias("status"),
                                     level.alias("level"), step.alias("next_step"))

    coverage = div_or_zero(c["with_cost"], c["extracted"]) * 100.0
    parts = [
        row("Intake", c["sheets_loaded"] == 0, c["intake_errors"] > 0,
            "No sheet could be loaded: check the uploaded files",
            "Some files could not be read: review the intake errors", "Files read"),
        row("Schema mapping", c["sheets_loaded"] == 0, c["sheets_skipped"] > 0,
            "No sheet passed the mapping gate", "Review the skipped sheets' mappings",
            "Mappings accepted"),
        row("Standardisation", c["extracted"] == 0, c["extracted"] < c["input_rows"],
            "No line had a date and a language", "Some lines were dropped: check dates and languages",
            "All lines standardised"),
        row("Cost", c["extracted"] == 0, coverage < 98.0, "No line carries cost",
            "Lines with usage but no cost: ask vendors for amounts", "Cost present"),
        row("Service class", F.lit(False), c["unknown_class"] > 0, "",
            "Add decision-table answers for unclassified wordings", "All wordings classified"),
        row("Quality checks", c["clean"] == 0, (c["flagged"] + c["quarantined"]) > 0,
            "Every line was quarantined", "Review flagged and quarantined lines", "No issues"),
        row("Reconciliation", F.lit(False), c["vendors_matched"] < c["vendors"], "",
            "Follow up vendors without invoice or with discrepancies", "All vendors match"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def client_summary(spark: SparkSession, c: dict[str, Column]) -> DataFrame:
    """Key-value lines for the client report."""
    def money(x: Column) -> Column:
        return F.format_string("$%,.2f", x)

    rows = [
        ("Reporting period", F.concat_ws(" to ", c["first_month"], c["last_month"])),
        ("Total spend", money(c["total_cost"])),
        ("Total minutes", F.format_string("%,.1f", c["total_minutes"])),
        ("Calls", F.format_string("%,d", c["total_calls"])),
        ("Vendors", c["vendors_count"].cast("string")),
        ("Languages", c["languages"].cast("string")),
        ("Cost per minute", F.format_string("$%.4f", c["cpm"])),
        ("Top vendor", c["top_vendor"]),
        ("Savings identified", money(c["savings"])),
        ("Data quality", F.format_string("%.1f%%", div_or_zero(c["clean"], c["extracted"]) * 100.0)),
        ("Reconciliation", c["overall"]),
    ]
    return _stack(spark, rows, ("key", "value"))
