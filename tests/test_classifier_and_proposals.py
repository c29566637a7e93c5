"""Service classifier accuracy on held-out wordings; proposals against a brute-force check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.mapping_rules import FIELDS
from ledgerline.functions.text import vendor_key
from ledgerline.operators import classifier as nb
from ledgerline.operators import lines as ln
from ledgerline.operators import mapping as mp
from ledgerline.operators import proposals as pp
from ledgerline.plans.file_run import FileRun
from ledgerline.sources.tables import Tables
from tests.support import table_dir


def test_classifier_beats_majority_on_held_out_wordings(spark):
    t = Tables(spark, table_dir("sf0.01"))
    labelled = nb.labelled_wordings(ln.modality_with_answers(t.call_lines, t.service_answers))
    bucket = F.abs(F.xxhash64("service_text")) % 5
    train, test = labelled.where(bucket != 0), labelled.where(bucket == 0)
    priors, likelihood = nb.train(train)
    predicted = nb.predict(test.select("service_text"), priors, likelihood)
    rows = test.join(predicted, "service_text").collect()
    assert rows
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    counts = {}
    for r in train.collect():
        counts[r.label] = counts.get(r.label, 0) + 1
    majority = max(counts, key=counts.get)
    baseline = sum(r.label == majority for r in rows) / len(rows)
    assert accuracy > baseline


def test_classifier_on_made_up_wordings(spark):
    # Made-up wordings for the test: two classes with distinct words.
    train = spark.createDataFrame(
        [("phone call", "OPI"), ("phone audio", "OPI"), ("video screen", "VRI"), ("video tablet", "VRI")],
        "service_text string, label string")
    priors, likelihood = nb.train(train)
    out = {r.service_text: r.predicted for r in nb.predict(
        spark.createDataFrame([("Phone line",), ("tablet video",), ("",)], "service_text string"),
        priors, likelihood).collect()}
    # Without a word to go by the priors decide; they are equal here, so the first label is taken.
    assert out == {"Phone line": "OPI", "tablet video": "VRI", "": "OPI"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_proposals_match_brute_force(spark, dataset):
    t = Tables(spark, table_dir(dataset))
    run = FileRun(t.sheet_lines)
    sheets = mp.registry_keys(run.headers, mp.columns_signature(run.headers))
    merged = {(r.file_path, r.sheet): r for r in pp.proposal_merge(sheets, t.mapping_proposals).collect()}
    newest = {}
    for r in sorted(t.mapping_proposals.collect(), key=lambda r: (r.proposed_at, r.proposal_id)):
        time, fields = newest.get(r.registry_key, (None, {}))
        newest[r.registry_key] = (r.proposed_at, (fields if time == r.proposed_at else {}) | {r.field: r})
    for row in sheets.collect():
        if row.registry_key not in newest:
            assert (row.file_path, row.sheet) not in merged
            continue
        kept = {field: r.column_name for field, r in newest[row.registry_key][1].items()
                if field in FIELDS and r.column_name in row._texts
                and (0.8 if r.confidence is None else r.confidence) >= 0.5}
        got = merged[(row.file_path, row.sheet)]
        assert got.kept_fields == len(kept)
        assert got.accepted == (len(kept) >= 3)
        assert (got.mapping or None) == (kept if len(kept) >= 3 else None)


def test_confident_rejections_drop_fields(spark):
    # Made-up checks: one field rejected for sure, one in doubt; another sheet rejected as a whole.
    mappings = spark.createDataFrame(
        [("a.csv", "csv", {"date": "D", "minutes": "M", "rate": "R"}), ("b.csv", "csv", {"date": "D"}),
         ("c.csv", "csv", {"date": "D"})], "file_path string, sheet string, mapping map<string,string>")
    sheets = mappings.selectExpr("file_path", "sheet", "file_path AS registry_key")
    verdicts = spark.createDataFrame(
        [(1, "2024-01-01", "a.csv", "date", False, 0.9), (2, "2024-01-02", "a.csv", "date", True, 0.9),
         (3, "2024-01-02", "a.csv", "minutes", False, 0.5), (4, "2024-01-02", "a.csv", "rate", False, 0.4),
         (5, "2024-01-02", "a.csv", "overall", None, None), (6, "2024-01-02", "b.csv", "overall", False, None),
         (7, "2024-01-02", "b.csv", "date", True, 0.7)],
        "verdict_id long, answered_at string, registry_key string, field string, ok boolean, confidence double")
    verdict = pp.proposal_verdict(mappings, sheets, verdicts)
    left = {r.file_path: r.mapping for r in pp.without_rejected(mappings, verdict).collect()}
    assert left == {"a.csv": {"date": "D", "rate": "R"}, "b.csv": {}, "c.csv": {"date": "D"}}
