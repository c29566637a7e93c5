"""Runs from vendor files: column mapping, report laws, reruns after review, repeated uploads."""

from __future__ import annotations

import pytest

from ledgerline.functions.mapping_rules import keyword_mapping
from ledgerline.operators.restatement import rerun_changes
from ledgerline.operators.uploads import repeated_uploads
from ledgerline.plans import file_billing, file_run
from ledgerline.sources.tables import Tables
from tests.support import table_dir


def test_keywords_leave_hinted_columns_alone():
    headers = ["Date", "Total", "Amount", "Lang"]
    assert keyword_mapping(headers) == [("date", "Date"), ("language", "Lang"), ("charge", "Total")]
    assert keyword_mapping(headers, {"rate": "Total"}) == [
        ("date", "Date"), ("language", "Lang"), ("charge", "Amount"), ("rate", "Total")]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_column_mapping_names_one_header_per_field(spark, dataset):
    folder = table_dir(dataset)
    rows = file_run.column_mapping(spark, folder).collect()
    assert len({(r.file_path, r.sheet, r.field) for r in rows}) == len(rows) > 0
    assert {r.how for r in rows} <= {"hint", "keyword", "type"}
    run = file_run.FileRun(Tables(spark, folder).sheet_lines)
    texts = {(r.file_path, r.sheet): {h.h for h in r.headers} for r in run.headers.collect()}
    assert all(r.column in texts[r.file_path, r.sheet] for r in rows)


def test_report_totals_agree(spark):
    report = file_billing.billing_report_from_files(spark, table_dir("sf0.001")).collect()
    assert len({(r.section, r.item, r.measure) for r in report}) == len(report)
    assert {r.section for r in report} == set(file_billing.REPORT_KEYS)

    def total(section, measure):
        return sum(r.value for r in report if r.section == section and r.measure == measure)

    assert total("exec_summary", "total_cost") > 0
    assert total("exec_summary", "total_cost") == pytest.approx(total("vendor_summary", "cost"), abs=0.05)
    assert total("exec_summary", "total_cost") == pytest.approx(total("reconcile_vendors", "calculated"), abs=0.5)


def test_rerun_lists_changed_rows_only(spark):
    schema = "Month string, Vendor string, Language string, Modality string, Minutes double, Cost double, Calls long"
    before = spark.createDataFrame([("2024-01", "A", "Thai", "OPI", 10.0, 5.0, 2), ("2024-01", "A", "Lao", "OPI", 1.0, 1.0, 1),
                                    ("2024-01", "A", "Urdu", "OPI", 3.0, 3.0, 1)], schema)
    after = spark.createDataFrame([("2024-01", "A", "Thai", "OPI", 10.0, 5.004, 2), ("2024-01", "A", "Lao", "OPI", 1.0, 2.0, 1),
                                   ("2024-02", "A", "Urdu", "OPI", 3.0, 3.0, 1)], schema)
    rows = {(r.Month, r.Language): (r.cost_before, r.cost_after, r.calls_before, r.calls_after, r.delta_cost)
            for r in rerun_changes(before, after).collect()}
    assert rows == {("2024-01", "Lao"): (1.0, 2.0, 1, 1, 1.0), ("2024-01", "Urdu"): (3.0, 0.0, 1, 0, -3.0),
                    ("2024-02", "Urdu"): (0.0, 3.0, 0, 1, 3.0)}


def test_copies_need_the_same_cells(spark):
    # Made-up uploads: b and dir/a repeat a; c differs by an empty cell, d by a null one.
    def lines(path, *cells):
        return [(path, "csv", n, list(c)) for n, c in enumerate(cells)]

    data = (lines("a", ["x", None], ["y"]) + lines("b", ["x", None], ["y"])[::-1] + lines("dir/a", ["x", None], ["y"])
            + lines("c", ["x", ""], ["y"]) + lines("d", ["x"], ["y"]))
    frame = spark.createDataFrame(data, "file_path string, sheet string, line_no int, cells array<string>")
    got = sorted(map(tuple, repeated_uploads(frame).collect()))
    assert got == [("b", "a", 3, 2), ("dir/a", "a", 3, 2)]


def test_spend_of_repeated_uploads_stays_within_their_lines(spark):
    rows = file_billing.repeated_uploads(spark, table_dir("sf0.01")).collect()
    assert rows and all(r.copies >= 2 and r.lines > 0 and r.repeated_cost >= 0 for r in rows)
