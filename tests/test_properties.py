"""Laws the line run must satisfy on any input, including skewed input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import lines as ln
from ledgerline.operators import variance as pvm
from ledgerline.plans.line_run import LineRun
from ledgerline.schemas import CALL_LINES
from ledgerline.sources.tables import Tables
from tests.support import table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(spark, request):
    return LineRun.from_tables(spark, table_dir(request.param))


def test_effects_add_up_to_total(run):
    detail = pvm.pvm_detail(run.baseline)
    worst = detail.select(F.max(F.abs(F.col("price_effect") + F.col("volume_effect") + F.col("mix_effect")
                                      - F.col("total_variance")))).first()[0]
    assert worst is None or worst < 1e-6


def test_qa_accounting(run):
    s = ln.qa_summary(run.flags, run.stats).first()
    assert s.input_records == s.duplicates_removed + s.quarantined + s.output_records
    clean_or_flagged = run.flags.where(F.col("qa_status") != "QUARANTINED").count()
    assert s.output_records == clean_or_flagged


def test_baseline_totals_equal_clean_lines(run):
    b = run.baseline.agg(F.sum("Cost"), F.sum("Calls")).first()
    c = run.clean.agg(F.sum("charge"), F.count(F.lit(1))).first()
    assert b[1] == c[1]
    assert abs((b[0] or 0.0) - (c[0] or 0.0)) < 0.01


def test_survivor_copies_cover_every_line(run):
    total = run.survivors.agg(F.sum("copies")).first()[0]
    assert total == run.standardized.count()


def test_dedupe_is_idempotent(run):
    again = ln.dedupe(run.survivors.drop("copies"))
    assert again.where(F.col("copies") != 1).count() == 0
    assert again.count() == run.survivors.count()


def test_result_does_not_depend_on_partition_count(spark):
    folder = table_dir("odd")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = Tables(spark, folder)
            results.append(sorted(map(tuple, LineRun(t.call_lines.repartition(int(n)), t.service_answers)
                                      .baseline.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_hot_duplicate_group(spark):
    # Made-up lines for the test: a third of all rows are copies of one call.
    loaded = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    hot = [(i, "Hot-2024-02.csv", "csv", 10_000 - i, "Hot", dt.date(2024, 2, 1), None, None, " Spanish ",
            "Phone", 10.0, 12.5, "C-1", loaded) for i in range(1000)]
    rest = [(1000 + i, f"Other-{i % 7}.csv", "csv", i, f"V{i % 5}", dt.date(2024, 1 + i % 12, 1 + i % 27),
             None, None, "Thai" if i % 3 else "SPANISH", "Video", 5.0 + i % 9, 6.0 + i % 11, f"R{i}", loaded)
            for i in range(2000)]
    lines = spark.createDataFrame(hot + rest, CALL_LINES).repartition(6)
    run = LineRun(lines, spark.createDataFrame([], "service_key string, answer string, answered_at timestamp"))
    survivors = run.survivors
    hot_row = survivors.where(F.col("vendor") == "Hot").collect()
    assert len(hot_row) == 1
    assert hot_row[0].copies == 1000
    assert hot_row[0].line_id == 999
    assert survivors.where(F.col("vendor") != "Hot").count() == 2000
    base = run.baseline.where(F.col("Vendor") == "Hot").collect()
    assert [(r.Language, r.Calls, r.Cost) for r in base] == [("Spanish", 1, 12.5)]
