from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing as mx
from ledgerline.llm.mixing import mix_documents, mix_report, repeating_weights, share_out

SCHEMA = "doc_id long, text string, source string, cut string"


def corpus(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), ["a", "b", None, "c"][min(3, i % 11)], "x") for i in range(3000)]
    rows += [(5000, None, "a", None), (5001, "\n ", "empty", None), (1, "w", "b", "twice")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shares_follow_weights_up_to_the_cap():
    assert share_out({"a": 100, "b": 100, "c": 10}, {"a": 5, "b": 2, "c": 1}, 210, 3) == pytest.approx(
        {"a": 131.25, "b": 52.5, "c": 26.25})
    assert share_out({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210, 3) == pytest.approx(
        {"a": 30, "b": 120, "c": 60})
    assert share_out({None: 0, "b": 9}, {None: 1, "b": 1}, 9, 3) == {None: 0, "b": 9}


@pytest.mark.parametrize("range_rows", [5_000, 50])
def test_each_source_fills_its_budget(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mx, "RANGE_ROWS", range_rows)
    documents = corpus(spark)
    rows = mix_report(documents, repeating_weights([5, 2, 1])).collect()
    assert len(rows) == documents.count()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = (r.source_size, r.target)
    expected = share_out(size, {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}, sum(size.values()), 3)
    for source in size:
        assert target[source] == (size[source], pytest.approx(expected[source]))
        assert abs(taken[source] - expected[source]) <= 2
    again = mix_report(documents.repartition(7), repeating_weights([5, 2, 1])).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_hold_the_words_reported(spark):
    documents = corpus(spark).withColumns({"__cut": F.lit(1), "a.b": F.lit(2), "key": F.lit("k")})
    weights = repeating_weights([5, 2, 1])
    mixed = mix_documents(documents, weights)
    assert mixed.columns == documents.columns
    words, expected = defaultdict(int), defaultdict(int)
    for row in mixed.collect():
        words[row.doc_id] += len((row.text or "").split())
    for row in mix_report(documents, weights).collect():
        expected[row.doc_id] += row.taken
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in expected.items() if v}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_report(empty, repeating_weights([1])).count() == 0
    assert mix_documents(empty, repeating_weights([1])).count() == 0
