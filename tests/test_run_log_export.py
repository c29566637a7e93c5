"""The written run log."""

from __future__ import annotations

from ledgerline.operators import runlog
from ledgerline.schemas import RUN_EVENTS


def test_each_run_is_written_once_however_many_tasks_there_are(spark, tmp_path):
    # Made-up events: 3 runs, every event delivered twice.
    blank = {field.name: None for field in RUN_EVENTS.fields}
    events = spark.createDataFrame(
        [blank | {"event_id": n % 300, "run_id": f"run-{n % 3}", "kind": "message"} for n in range(600)],
        RUN_EVENTS).repartition(8)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        runlog.write_run_log(events, str(tmp_path / "log"))
    finally:
        spark.conf.set(coalesce, "true")
    assert len(list((tmp_path / "log").glob("run_id=*/*.json"))) == 3
    assert spark.read.json(str(tmp_path / "log")).select("event_id").distinct().count() == 300
