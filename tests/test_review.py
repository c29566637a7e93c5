"""State tables under simultaneous saves, and the review of uncertain mappings."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import review
from ledgerline.schemas import MAPPING_QUEUE
from ledgerline.sources.tables import Tables
from tests.support import table_dir

ENTRY = "entry_id long, vendor string, columns_signature string, mapping map<string,string>"


def test_entries_are_queued_once_and_keep_their_review(spark, tmp_path):
    root = str(tmp_path / "queue")
    entries = spark.createDataFrame([(1, "Acme", "aa", {"date": "Day"}), (2, "Acme", "bb", {"date": "When"})], ENTRY)
    review.store_entries(entries, root)
    review.store_reviews(spark.createDataFrame([(1, "edit", {"date": "Date"})],
                                               "entry_id long, review string, edited_mapping map<string,string>"), root)
    later = spark.createDataFrame([(1, "Acme", "aa", {"date": "Other"}), (3, "Acme", "cc", {"date": "D"})], ENTRY)
    queue = review.store_entries(later, root)
    assert {(r.entry_id, r.review, r.mapping["date"]) for r in queue.collect()} == {
        (1, "edit", "Day"), (2, None, "When"), (3, None, "D")}
    known = review.known_mappings(Tables(spark, table_dir("sf0.001")).mapping_registry, root)
    assert known.where("registry_key = 'Acme::aa'").first().mapping == {"date": "Date"}


def test_worklist_counts_entries_sheets_and_lines(spark):
    queue = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), "Acme", "a", key, [], {}, 0.5, 0.5, status, None, None)
         for i, key, status in [(1, "aa", None), (2, "aa", None), (3, "aa", "reject"), (4, "bb", None), (9, "cc", None)]],
        MAPPING_QUEUE)
    unsure = spark.createDataFrame([("f", "s", "skip", 9, "Acme", "cc"), ("g", "s", "load", 10, "Acme", "cc"),
                                    ("h", "s", "skip", 11, "Acme", "bb")],
                                   "file_path string, sheet string, decision string, entry_id long, vendor string, "
                                   "columns_signature string")
    rows = spark.createDataFrame([("f", "s")] * 3 + [("g", "s")] * 2, "file_path string, sheet string")
    assert {tuple(r) for r in review.worklist(queue, unsure, rows).collect()} == {
        ("Acme::aa", 2, 0, 0, 0), ("Acme::bb", 1, 1, 1, 0), ("Acme::cc", 0, 2, 1, 3)}
