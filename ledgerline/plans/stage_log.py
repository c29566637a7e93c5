"""The log that a run keeps of itself, in the form of the run-event table.

Events are stored when they happen: a stage's start before its work, its end
right after. A run that breaks off therefore leaves everything up to the
stage that failed, with the failure. The run-log queries read these events
like those of any other source.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import RUN_EVENTS

#: Characters kept of the text of a failure.
FAILURE_TEXT = 2000


@dataclass
class Stage:
    """What a stage reports at its end: its counts, and for each kind of issue what was found."""

    records_in: int = 0
    records_out: int = 0
    issues: int = 0
    notes: list[str] = field(default_factory=list)
    status: str | None = None

    def count(self, records_in: int | None, records_out: int | None, issues: int | None = 0) -> None:
        """Set the counts; a sum over no rows counts as none."""
        self.records_in, self.records_out, self.issues = records_in or 0, records_out or 0, issues or 0


class StageLog:
    """Stores the events of one run below ``path``.

    Event ids grow within the run and start at a random place, so that the
    logs of many runs can be read together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.run_id = f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        self._spark, self._path = spark, path
        self._next = (uuid.uuid4().int >> 86) << 20
        # Of the stages that ended, the one that started last: it hands its records over.
        self._last: tuple[int, str, int] | None = None

    def _event(self, agent: str, kind: str, action: str, **values) -> dict:
        self._next += 1
        return {"event_id": self._next, "run_id": self.run_id, "ts": dt.datetime.now(dt.timezone.utc),
                "agent": agent, "kind": kind, "action": action} | values

    def _store(self, *events: dict) -> None:
        rows = [{f.name: event.get(f.name) for f in RUN_EVENTS.fields} for event in events]
        self._spark.createDataFrame(rows, RUN_EVENTS).coalesce(1).write.mode("append").parquet(self._path)

    @contextmanager
    def stage(self, agent: str, name: str) -> Iterator[Stage]:
        """Log a stage around its work. The block sets the counts.

        The end carries the counts as details; a summary lists the issues
        and a message hands the records over from the stage before. An
        exception is logged with its text and goes on.
        """
        handed = []
        if self._last:
            _, giver, records = self._last
            handed = [self._event(giver, "message", name, to_agent=agent, msg_type="handover", records=records,
                                  message=f"{records} records for {name}")]
        start = self._event(agent, "stage_start", name)
        self._store(*handed, start)
        stage = Stage()
        try:
            yield stage
        except Exception as failure:
            text = f"{type(failure).__name__}: {failure}"[:FAILURE_TEXT]
            self._store(self._event(agent, "finding", "stage failed", severity="critical", message=text),
                        self._event(agent, "stage_end", name, message=text, details={"status": "FAILED"}))
            raise
        status = stage.status or ("ISSUES" if stage.issues else "OK")
        counts = {"records_in": str(stage.records_in), "records_out": str(stage.records_out),
                  "issues": str(stage.issues), "status": status}
        self._store(self._event(agent, "stage_end", name, records=stage.records_out, details=counts),
                    self._event(agent, "summary", name, issues=stage.notes, details={"status": status}))
        self._last = max(self._last or (0, "", 0), (start["event_id"], agent, stage.records_out))

    def metrics(self, agent: str, **amounts: float | None) -> None:
        """Store amounts of money that the run stands for, by name."""
        self._store(*[self._event(agent, "metric", name, dollar_impact=amount or 0.0)
                      for name, amount in amounts.items()])

    def findings(self, agent: str, found: DataFrame) -> None:
        """Store one finding for each row: ``action, severity, reference, records, dollar_impact, message``.

        ``reference`` is ``file:sheet:row:column``. The rows stay in Spark; they
        should be one for each sheet and kind of issue, not one for each line.
        """
        given = {"event_id": F.lit(self._next + 1) + F.monotonically_increasing_id(), "run_id": F.lit(self.run_id),
                 "ts": F.lit(dt.datetime.now(dt.timezone.utc)), "agent": F.lit(agent), "kind": F.lit("finding")}
        given |= {name: F.col(name) for name in found.columns}
        # One partition, in which the increasing ids have no gaps.
        events = found.coalesce(1).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                            for f in RUN_EVENTS.fields])
        events.write.mode("append").parquet(self._path)
        self._next += 1 << 20


def observed(metrics: Observation) -> dict:
    """What was observed while a table was written; zeros if Spark saw that it is empty and skipped the plan."""
    try:
        return metrics.get
    except Py4JJavaError:  # the write is over, so this only says that there are no metrics
        return defaultdict(int)


def stage_counts(events: DataFrame) -> DataFrame:
    """The counts with which each stage of the stored log ended."""
    details = F.col("details")
    return events.where(F.col("kind") == "stage_end").select(
        F.col("action").alias("stage"),
        *[F.coalesce(details[name].cast("bigint"), F.lit(0)).alias(name) for name in ("records_in", "records_out", "issues")],
        details["status"].alias("status"))


def quality_findings(flagged: DataFrame) -> DataFrame:
    """For each sheet and issue: the first row that has it, how many do, and what they cost."""
    first = F.min(F.struct("row_no"))["row_no"]
    grouped = flagged.select("source_file", "sheet", "row_no", "charge", "qa_status",
                             F.explode("issues").alias("issue")).groupBy("source_file", "sheet", "issue").agg(
        first.alias("row_no"), F.count(F.lit(1)).alias("records"), F.sum("charge").alias("dollar_impact"),
        F.bool_or(F.col("qa_status") == "QUARANTINED").alias("_lost"))
    return grouped.select(
        F.col("issue").alias("action"), F.when(F.col("_lost"), "critical").otherwise("warning").alias("severity"),
        F.concat_ws(":", "source_file", "sheet", F.col("row_no").cast("string"), F.lit("")).alias("reference"), "records",
        "dollar_impact", F.concat("records", F.lit(" lines from row "), "row_no").alias("message"))
