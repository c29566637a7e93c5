"""Hand-worked rows for the report of a saved baseline, unreadable files, sheet lineage and the mapping audit."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from ledgerline.operators import intake, profiles
from ledgerline.plans import line_run, run_report
from ledgerline.schemas import BASELINE

SHEET = "file_path string, sheet string"
GATE = f"{SHEET}, field_confidence double, data_confidence double, cross_confidence double, final_confidence double, " \
       "decision string"


def test_report_is_read_from_the_given_baseline(spark, tmp_path):
    # Made-up months of two vendors.
    rows = [("2024-01", "Acme", "Spanish", "OPI", 100.0, 50.0, 10, 0.5, 10.0),
            ("2024-02", "Acme", "Spanish", "VRI", 60.0, 60.0, 5, 1.0, 12.0),
            ("2024-02", "Bolt", "Polish", "OPI", 40.0, 90.0, 5, 2.25, 8.0)]
    path = str(tmp_path / "baseline")
    spark.createDataFrame(rows, BASELINE).write.partitionBy("Month").parquet(path)
    found: dict[str, list[dict]] = {}
    for section, row in line_run.report_from_saved_baseline(spark, "not read", path).collect():
        found.setdefault(section, []).append(json.loads(row))
    assert set(found) == {"executive_summary", "vendor_summary", "top_languages", "modality_analysis", "monthly_trends",
                          "language_tiers"}
    assert found["executive_summary"] == [{
        "total_cost": 200.0, "total_minutes": 200.0, "total_hours": pytest.approx(10 / 3), "total_calls": 20,
        "first_month": "2024-01", "last_month": "2024-02", "cpm": 1.0, "vendors": 2, "languages": 2}]
    assert sorted(row["cost"] for row in found["vendor_summary"]) == [90.0, 110.0]
    assert sorted(row["cost"] for row in found["monthly_trends"]) == [50.0, 150.0]


def test_files_without_a_readable_sheet_have_a_reason(spark):
    # Made-up uploads.
    names = ["in/good.csv", "in/~$good.xlsx", "in/scan.pdf", "in/cover.XLSX"]
    lines = spark.createDataFrame([(name,) for name in names * 2], "file_path string")
    selected = spark.createDataFrame([("in/good.csv", "csv")], SHEET)
    assert {tuple(row) for row in intake.intake_errors(lines, selected).collect()} == {
        ("in/~$good.xlsx", "~$good.xlsx", "office lock file"),
        ("in/scan.pdf", "scan.pdf", "not a spreadsheet or CSV file"),
        ("in/cover.XLSX", "cover.XLSX", "no sheet with a header line and five data lines")}


def test_lineage_counts_lines_read_extracted_and_dropped(spark):
    good = {"Date": "2024-01-02", "Lang": "Spanish", "Min": "10", "Cost": "20"}
    cells = [("in/acme.csv", good), ("in/acme.csv", good), ("in/acme.csv", good | {"Date": "Total"}), ("in/bolt.csv", good)]
    rows = spark.createDataFrame([(path, "csv", n, raw) for n, (path, raw) in enumerate(cells)],
                                 f"{SHEET}, line_no int, raw map<string,string>")
    mapping = {"date": "Date", "language": "Lang", "minutes": "Min"}
    final = spark.createDataFrame([("in/acme.csv", "csv", mapping | {"charge": "Cost"}), ("in/bolt.csv", "csv", mapping)],
                                  f"{SHEET}, mapping map<string,string>")
    gate = spark.createDataFrame([("in/acme.csv", "csv", 0.9, 0.9, 0.9, 0.9, "load"),
                                  ("in/bolt.csv", "csv", 0.2, 0.2, 0.2, 0.2, "skip")], GATE)
    found = run_report.sheet_lineage(SimpleNamespace(run=SimpleNamespace(rows=rows), final=final, gate=gate)).collect()
    assert {(r.file_path, r.cost_column, r.decision, r.lines_read, r.extracted, r.dropped) for r in found} == {
        ("in/acme.csv", "Cost", "load", 3, 2, 1), ("in/bolt.csv", "MISSING", "skip", 1, 0, 1)}


def test_mapping_audit_has_one_row_per_sheet(spark):
    gate = spark.createDataFrame([("a.csv", "csv", 0.9, 0.8, 0.7, 0.8, "load"), ("b.csv", "csv", 0.3, 0.2, 0.4, 0.3, "skip")],
                                 GATE)
    mappings = spark.createDataFrame([("a.csv", "csv", {"date": "Day", "language": "Lang", "charge": "Cost"}),
                                      ("b.csv", "csv", {"minutes": "Min"})], f"{SHEET}, mapping map<string,string>")
    sources = spark.createDataFrame([("a.csv", "csv", "registry")], f"{SHEET}, source string")
    first, second = sorted(profiles.schema_audit(gate, mappings, sources).collect())
    assert tuple(first)[6:] == ("registry", "Success", 3, "Day", "Lang", "MISSING", "Cost", None)
    assert tuple(second)[6:] == ("heuristic", "Skipped", 1, "MISSING", "MISSING", "Min", "MISSING", '{"minutes":"Min"}')
