"""Runs after each arrival of files: only new files are handled, and the stored baseline holds them all."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.operators import intake as it
from ledgerline.schemas import  SHEET_LINES


def upload(path, days, charge="$9.50"):
    """Lines of a made-up vendor file with one call a day."""
    cells = [["Service Date", "Language", "Duration", "Total Charge", "Service Type"]]
    cells += [[f"2024-03-{day:02d}", "Spanish", "10", charge, "Phone"] for day in days]
    return [(path, "csv", n, row) for n, row in enumerate(cells)]


def test_a_stored_class_wins(spark):
    profile = spark.createDataFrame([("f", "a", 20, 5, 0, 3), ("f", "b", 20, 1, 0, 3), ("f", "c", 20, 5, 0, 3)],
                                    "file_path string, sheet string, preview_lines int, score int, header_line int, "
                                    "header_score int")
    stored = spark.createDataFrame([("f", "a", "summary", 0.6), ("f", "b", "transaction", 0.7)],
                                   "file_path string, sheet string, sheet_type string, confidence double")
    classes = it.settled_classes(profile, stored)
    assert {(r.sheet, r.sheet_type) for r in classes.collect()} == {
        ("a", "summary"), ("b", "transaction"), ("c", "transaction")}
    lines = spark.createDataFrame([("f", sheet, n, ["x"]) for sheet in "abc" for n in range(8)], SHEET_LINES)
    lines = lines.replace({"f": "f.csv"}, subset=["file_path"])
    renamed = [frame.replace({"f": "f.csv"}, subset=["file_path"]) for frame in (profile, classes)]
    assert sorted(r.sheet for r in it.sheet_select(renamed[0], lines, renamed[1]).collect()) == ["b", "c"]
