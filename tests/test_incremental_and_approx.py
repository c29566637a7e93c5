"""Incremental merge equals the batch baseline; sketches stay within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx
from ledgerline.plans import line_run
from tests.support import table_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_incremental_merge_equals_batch(spark, dataset):
    folder = table_dir(dataset)
    merged = sorted(map(tuple, line_run.incremental_baseline_merge(spark, folder).collect()))
    batch = sorted(map(tuple, line_run.baseline_monthly(spark, folder).collect()))
    assert merged == batch


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_distinct_refs_within_bounds(spark, dataset):
    run = line_run.LineRun.from_tables(spark, table_dir(dataset))
    est = approx.approx_distinct_refs(run.clean)
    exact = (run.clean.where(F.col("call_ref").isNotNull())
             .groupBy("vendor", F.date_format("call_date", "yyyy-MM").alias("Month"))
             .agg(F.count_distinct("call_ref").alias("exact")))
    rows = est.join(exact, ["vendor", "Month"]).collect()
    assert rows
    errors = [abs(r.approx_refs - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, dataset):
    run = line_run.LineRun.from_tables(spark, table_dir(dataset))
    est = {r.Modality: r for r in approx.approx_rate_quantiles(run.clean).collect()}
    billed = run.clean.where((F.col("minutes") > 0) & (F.col("charge") > 0)).select(
        "modality", (F.col("charge") / F.col("minutes")).alias("rate")).collect()
    by_class: dict[str, list[float]] = {}
    for r in billed:
        by_class.setdefault(r.modality, []).append(r.rate)

    def exact_q(values, q):
        values = sorted(values)
        for i, v in enumerate(values, start=1):
            if i / len(values) >= q:
                return v
        return values[-1]

    for cls, values in by_class.items():
        for q, got in ((0.5, est[cls].p50), (0.95, est[cls].p95)):
            lo, hi = exact_q(values, max(q - 0.01, 0.0)), exact_q(values, min(q + 0.01, 1.0))
            assert lo <= got <= hi, (cls, q, lo, got, hi)
