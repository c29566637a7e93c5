"""Reading a folder of CSV files into sheet lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import os
import tempfile

from ledgerline.sources.files import read_csv_folder


def test_csv_folder_round_trip(spark):
    # Made-up vendor files for the test, with quotes, empty cells and a title line.
    folder = tempfile.mkdtemp(prefix="csv-folder-")
    files = {
        "Acme-2024-01 p1.csv": [["Acme usage report", "", ""], ["Service Date", "Language", "Total Charge"],
                                ["2024-01-03", "Spanish", "$1,234.50"], ["2024-01-04", 'Say "hi"', ""]],
        "sub/Beta 2024-02.CSV": [["Date", "Lang", "Amount"]] + [[f"2024-02-{i:02d}", "Thai", str(i)] for i in range(1, 30)],
        "notes.txt": [["not", "read"]],
    }
    for name, rows in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            csv.writer(fh).writerows(rows)
    got = {}
    for r in read_csv_folder(spark, folder).collect():
        got[(os.path.basename(r.file_path), r.line_no)] = r.cells
    want = {}
    for name, rows in files.items():
        if not name.lower().endswith(".csv"):
            continue
        for i, row in enumerate(rows):
            want[(os.path.basename(name), i)] = [c if c != "" else None for c in row]
    assert got == want


def test_quoted_line_breaks_and_long_notes_stay_in_their_cell(spark):
    # Made-up notes for the test: line breaks, commas and thousands of quote characters.
    folder = tempfile.mkdtemp(prefix="csv-notes-")
    rows = [["Date", "Notes", "Amount", "", ""], ["2024-01-03", "first line\nsecond, line", "5"],
            ["2024-01-04", 'say "x", ' * 3000, "6"], ["a\nb", "c\nd", "e", "f", "g", "h\ni", "j"], ["one"]]
    with open(os.path.join(folder, "Notes-2024-01.csv"), "w", newline="") as fh:
        csv.writer(fh).writerows(rows)
    got = {r.line_no: r.cells for r in read_csv_folder(spark, folder).collect()}
    assert got == {n: [c or None for c in row] for n, row in enumerate(rows)}


def test_line_numbers_exact_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-split-")
    rows = [[f"2024-03-{i % 28 + 1:02d}", "Spanish", f"{i}.25"] for i in range(6000)]
    with open(os.path.join(folder, "Big-2024-03.csv"), "w", newline="") as fh:
        csv.writer(fh).writerows(rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_csv_folder(spark, folder)
        got = {r.line_no: r.cells for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: row for i, row in enumerate(rows)}


def test_upload_listing_reads_metadata_only(spark):
    from ledgerline.sources.files import list_upload_files
    folder = tempfile.mkdtemp(prefix="uploads-list-")
    for name in ("A-2024-01.csv", "B 2024-02.XLSX", "~$B 2024-02.xlsx", "scan.pdf"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x" * 10)
    got = {os.path.basename(r.file_path): (r.length, r.kept) for r in list_upload_files(spark, folder).collect()}
    assert got == {"A-2024-01.csv": (10, True), "B 2024-02.XLSX": (10, True),
                   "~$B 2024-02.xlsx": (10, False), "scan.pdf": (10, False)}
