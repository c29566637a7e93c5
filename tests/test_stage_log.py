"""The log of a run: counts from its own writes, and events that outlive a failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import runlog
from ledgerline.plans.baseline_job import run_baseline_from_lines
from ledgerline.plans.stage_log import StageLog, stage_counts
from ledgerline.schemas import CALL_LINES, SERVICE_ANSWERS

DAY = dt.date(2024, 3, 5)


def call_lines(spark, *rows):
    """Made-up lines of one file: row number, date, language, service, minutes and charge."""
    columns = ["row_no", "call_date", "language", "service_text", "minutes", "charge"]
    full = [dict(zip(columns, row)) | {"line_id": row[0], "source_file": "Acme-1.csv", "sheet": "csv", "vendor": "Acme"}
            for row in rows]
    return spark.createDataFrame([{f.name: row.get(f.name) for f in CALL_LINES} for row in full], CALL_LINES)


def counts(spark, out):
    return {r.stage: (r.records_in, r.records_out, r.issues, r.status)
            for r in stage_counts(spark.read.parquet(f"{out}/run_events")).collect()}


def test_stages_log_what_they_wrote(spark, tmp_path):
    lines = call_lines(spark, (1, DAY, "Thai", "Phone", 10.0, 9.0), (2, DAY, "Thai", "Phone", 10.0, 9.0),
                       (3, DAY, "Lao", "odd wording", 5.0, 0.0), (4, None, "Lao", "Phone", 5.0, 4.0),
                       (5, DAY, "Lao", "Phone", 7.0, 0.0), (6, DAY, "Urdu", "Phone", 4.0, 3.0))
    run_baseline_from_lines(spark, lines, spark.createDataFrame([], SERVICE_ANSWERS), str(tmp_path / "run"))
    assert counts(spark, tmp_path / "run") == {
        "standardize": (6, 5, 0, "OK"), "cost": (5, 5, 2, "ISSUES"), "modality": (5, 5, 1, "ISSUES"),
        "qa": (5, 2, 2, "ISSUES"), "aggregate": (2, 2, 0, "OK"), "validation": (3, 3, 0, "OK")}
    events = spark.read.parquet(str(tmp_path / "run/run_events"))
    assert events.count() == events.select("event_id").distinct().count()
    found = {(r.action, r.severity, r.reference) for r in runlog.findings(events).collect()}
    assert ("MISSING_COST", "critical", "Acme-1.csv:csv:3:") in found
    assert {(r.metric, r.value) for r in runlog.impact_metrics(events).collect()} == {
        ("clean_spend", 12.0), ("quarantined_spend", 0.0)}
    flow = {(r.from_agent, r.to_agent): r.volume for r in runlog.exchange_flow(events).collect()}
    assert flow["Modality Agent", "QA Agent"] == 5 and flow["QA Agent", "Aggregator Agent"] == 2
    assert {r.status for r in runlog.stage_timing(events).collect()} == {"OK", "ISSUES"}


def test_a_run_without_lines_logs_zeros(spark, tmp_path):
    run_baseline_from_lines(spark, call_lines(spark), spark.createDataFrame([], SERVICE_ANSWERS), str(tmp_path / "run"))
    found = counts(spark, tmp_path / "run")
    assert found.pop("validation") == (3, 3, 0, "OK")
    assert len(found) == 5 and set(found.values()) == {(0, 0, 0, "OK")}


def test_a_broken_run_keeps_its_events(spark, tmp_path):
    lines = call_lines(spark, (1, DAY, "Thai", "Phone", 10.0, 9.0))
    broken = lines.withColumn("minutes", F.raise_error(F.lit("unreadable block")).cast("double"))
    with pytest.raises(Exception, match="unreadable block"):
        run_baseline_from_lines(spark, broken, spark.createDataFrame([], SERVICE_ANSWERS), str(tmp_path / "run"))
    found = counts(spark, tmp_path / "run")
    assert set(found) == {"standardize", "cost", "modality"} and {status for *_, status in found.values()} == {"FAILED"}


def test_the_stage_that_fails_is_the_last_one_logged(spark, tmp_path):
    log = StageLog(spark, str(tmp_path / "events"))
    with log.stage("A", "first") as stage:
        stage.count(3, 2, 1)
    with pytest.raises(KeyError):
        with log.stage("B", "second"):
            raise KeyError("cut off")
    events = spark.read.parquet(str(tmp_path / "events"))
    assert {(r.stage, r.status) for r in stage_counts(events).collect()} == {("first", "ISSUES"), ("second", "FAILED")}
    failure = events.where("kind = 'finding'").first()
    assert failure.severity == "critical" and "cut off" in failure.message
