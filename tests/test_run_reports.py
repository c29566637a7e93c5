"""Run summaries from hand-worked counts, and the counts themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import learning, stages
from ledgerline.plans import line_run, run_report
from tests.support import table_dir

#: Made-up counts of a run.
COUNTS = {"input_rows": 120, "extracted": 100, "clean": 80, "with_cost": 95, "duplicates": 10, "outliers": 2,
          "flagged": 5, "quarantined": 10, "unknown_class": 0, "sheets_loaded": 3, "sheets_skipped": 1,
          "mean_final_confidence": 0.72, "intake_errors": 0, "vendors": 4, "vendors_matched": 2, "overall": "ALERT",
          "first_month": "2024-01", "last_month": "2024-03", "total_cost": 1234.5, "total_minutes": 999.94,
          "total_calls": 1080, "vendors_count": 4, "languages": 7, "cpm": 1.2346, "top_vendor": "Acme", "savings": 10.0}


def literals(**changed):
    return {name: F.lit(value) for name, value in (COUNTS | changed).items()}


def test_confidence_per_stage(spark):
    found = {r.stage: (round(r.confidence, 6), r.band) for r in stages.stage_confidence(spark, literals()).collect()}
    assert found == {"Intake": (100.0, "good"), "Schema mapping": (72.0, "fair"), "Standardisation": (80.0, "fair"),
                     "Cost coverage": (95.0, "good"), "Quality checks": (85.0, "fair"), "Reconciliation": (50.0, "poor")}


def test_status_per_stage(spark):
    found = {r.stage: r.status for r in stages.stage_status(spark, literals()).collect()}
    assert found == {"Intake": "good", "Schema mapping": "warn", "Standardisation": "warn", "Cost": "warn",
                     "Service class": "good", "Quality checks": "warn", "Reconciliation": "warn"}
    none = {r.stage: r.level for r in stages.stage_status(spark, literals(sheets_loaded=0, extracted=0, clean=0)).collect()}
    assert [stage for stage, level in none.items() if level == "High"] == [
        "Intake", "Schema mapping", "Standardisation", "Cost", "Quality checks"]


def test_summary_lines(spark):
    found = dict(map(tuple, stages.client_summary(spark, literals()).collect()))
    assert found["Reporting period"] == "2024-01 to 2024-03" and found["Total spend"] == "$1,234.50"
    assert found["Calls"] == "1,080" and found["Data quality"] == "80.0%" and found["Cost per minute"] == "$1.2346"


def test_line_counts_include_copies(spark):
    rows = [("CLEAN", 3, 1.0, "OPI", []), ("FLAGGED", 1, 2.0, "UNKNOWN", ["RATE_OUTLIER"]),
            ("QUARANTINED", 2, 0.0, "UNKNOWN", ["MISSING_COST"])]
    flagged = spark.createDataFrame(rows, "qa_status string, copies long, charge double, modality string, issues array<string>")
    assert run_report.line_counts(flagged).first().asDict() == {
        "extracted": 6, "with_cost": 4, "unknown_class": 3, "duplicates": 3, "clean": 2, "flagged": 1, "quarantined": 1,
        "outliers": 1}


def test_counts_of_a_run_agree_with_its_queries(spark):
    folder = table_dir("sf0.001")
    counts = run_report.run_counts(spark, folder)
    row = spark.range(1).select(*[value.alias(name) for name, value in counts.items()]).first()
    kpis = line_run.kpis(spark, folder).first()
    assert (row.extracted, row.clean, row.with_cost) == (kpis.extracted, kpis.clean, kpis.with_cost)
    assert set(counts) >= set(COUNTS) and row.total_cost > 0 and row.top_vendor


def test_success_rate_per_source(spark):
    registry = spark.createDataFrame([("ai",)] * 4 + [("heuristic",)] * 2, "source string")
    diff = spark.createDataFrame([("ai",), ("manual",)], "source string")
    assert {tuple(r) for r in learning.success_rates(registry, diff).collect()} == {
        ("ai", 4, 1, 0.75), ("heuristic", 2, 0, 1.0), ("manual", 0, 1, 1.0)}
