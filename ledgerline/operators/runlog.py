"""Queries over the run log: summaries, findings, metrics, stages, messages.

The log can deliver an event twice (same ``event_id``, identical row), so
every query starts from :func:`distinct_events`. "Latest wins" picks use a
grouped ``max`` over a struct that leads with (ts, event_id), which Spark
aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum
from ledgerline.operators.ordering import ordered_position

SEVERITY_ORDER = ["critical", "warning", "info", "success"]


def distinct_events(run_events: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """One row per event_id, optionally restricted to some kinds.

    The kind filter is applied before the de-duplication so that it reaches
    the Parquet scan; copies share their kind, so the result is the same.
    """
    events = run_events if kinds is None else run_events.where(F.col("kind").isin(kinds))
    return events.dropDuplicates(["event_id"])


def _latest(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per key, the fields of the row with the latest (ts, event_id)."""
    pick = F.max(F.struct("ts", "event_id", *fields)).alias("_last")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_last.{f}").alias(f) for f in
                                                       ["ts", "event_id", *fields]])


def agent_summary(run_events: DataFrame) -> DataFrame:
    summaries = distinct_events(run_events, ["summary"]).select(
        "run_id", "agent", "ts", "event_id", F.col("details")["status"].alias("status"), "issues")
    latest = _latest(summaries, ["run_id", "agent"], ["status", "issues"])
    return latest.select("run_id", "agent", "status", "issues", "ts")


def findings(run_events: DataFrame, severities: list[str] | None = None,
             agents: list[str] | None = None) -> DataFrame:
    rows = distinct_events(run_events, ["finding"])
    if severities is not None:
        rows = rows.where(F.col("severity").isin(severities))
    if agents is not None:
        rows = rows.where(F.col("agent").isin(agents))
    rank = F.lit(len(SEVERITY_ORDER) + 1)
    for i, sev in reversed(list(enumerate(SEVERITY_ORDER, start=1))):
        rank = F.when(F.col("severity") == sev, F.lit(i)).otherwise(rank)
    return rows.select("event_id", "run_id", "agent", "ts", "action", "severity",
                       rank.cast("int").alias("severity_rank"), "reference", "dollar_impact")


def impact_metrics(run_events: DataFrame) -> DataFrame:
    metrics = distinct_events(run_events, ["metric"]).select(
        "run_id", F.col("action").alias("metric"), "ts", "event_id", "dollar_impact")
    agg = metrics.groupBy("run_id", "metric").agg(
        F.max(F.struct("ts", "event_id", "dollar_impact")).alias("_last"),
        F.count(F.lit(1)).alias("updates"))
    return agg.select("run_id", "metric", F.col("_last.dollar_impact").alias("value"), "updates")


def stage_timing(run_events: DataFrame) -> DataFrame:
    stages = distinct_events(run_events, ["stage_start", "stage_end"])
    is_start, is_end = F.col("kind") == "stage_start", F.col("kind") == "stage_end"
    agg = stages.groupBy("run_id", F.col("action").alias("stage")).agg(
        F.min(F.when(is_start, F.col("ts"))).alias("started"),
        F.max(F.when(is_end, F.col("ts"))).alias("ended"),
        F.max(F.when(is_end, F.struct("ts", "event_id", F.col("details")["status"].alias("status"))))
        .alias("_end"))
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / 1e6
    return agg.where(F.col("started").isNotNull()).select(
        "run_id", "stage", "started", "ended", seconds.cast("double").alias("seconds"),
        F.when(F.col("_end").isNull(), F.lit("running")).otherwise(F.col("_end.status")).alias("status"))


def run_issues(summary: DataFrame) -> DataFrame:
    exploded = summary.select("run_id", "agent", F.posexplode("issues").alias("pos", "issue"))
    return exploded.select("run_id", "agent", (F.col("pos") + 1).cast("int").alias("position"), "issue")


def _messages(run_events: DataFrame) -> DataFrame:
    return distinct_events(run_events, ["message"])


def exchange_matrix(run_events: DataFrame) -> DataFrame:
    """Directed message counts for every ordered pair of a run's workers.

    The output is the full worker x worker matrix of each run by definition;
    its size is the square of the number of stage workers of a run (a
    handful), independent of the number of events.
    """
    msgs = _messages(run_events)
    workers = (msgs.select("run_id", F.col("agent").alias("worker"))
               .unionByName(msgs.where(F.col("to_agent").isNotNull())
                            .select("run_id", F.col("to_agent").alias("worker")))
               .distinct())
    pairs = workers.select("run_id", F.col("worker").alias("from_agent")).join(
        workers.select("run_id", F.col("worker").alias("to_agent")), "run_id")
    counts = (msgs.where(F.col("to_agent").isNotNull())
              .groupBy("run_id", F.col("agent").alias("from_agent"), "to_agent")
              .agg(F.count(F.lit(1)).alias("messages")))
    return (pairs.join(counts, ["run_id", "from_agent", "to_agent"], "left")
            .select("run_id", "from_agent", "to_agent",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def exchange_flow(run_events: DataFrame) -> DataFrame:
    msgs = _messages(run_events).where(F.col("to_agent").isNotNull())
    volume = F.greatest(F.coalesce(F.col("records"), F.lit(1)), F.lit(1))
    return msgs.groupBy("run_id", F.col("agent").alias("from_agent"), "to_agent").agg(
        F.sum(volume).cast("bigint").alias("volume"), F.count(F.lit(1)).alias("messages"))


def threads(run_events: DataFrame) -> DataFrame:
    thread = F.when(F.col("to_agent").isNull(), F.concat(F.col("agent"), F.lit(" (broadcast)"))) \
        .otherwise(F.concat(F.col("agent"), F.lit(" -> "), F.col("to_agent")))
    return _messages(run_events).groupBy("run_id", thread.alias("thread")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("badge") == "FLAG").alias("flags"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def status_board(run_events: DataFrame) -> DataFrame:
    events = run_events.select("event_id", "run_id", "agent", "kind", "ts", "badge", "message")
    workers = events.select("run_id", "agent").distinct()
    sent = distinct_events(events, ["message"]).groupBy("run_id", "agent").agg(
        F.count(F.lit(1)).alias("exchanges"), F.count_if(F.col("badge") == "FLAG").alias("flags"),
        F.max(F.struct("ts", "event_id", "message")).alias("_last"))
    board = workers.join(sent, ["run_id", "agent"], "left")
    exchanges = F.coalesce("exchanges", F.lit(0)).cast("bigint")
    return board.select(
        "run_id", "agent", F.when(exchanges > 0, "complete").otherwise("idle").alias("status"),
        exchanges.alias("exchanges"), F.coalesce("flags", F.lit(0)).cast("bigint").alias("flags"),
        F.col("_last.message").alias("last_message"))


def audit_trail(run_events: DataFrame, agents: list[str] | None = None,
                msg_types: list[str] | None = None, width: int = 120) -> DataFrame:
    msgs = _messages(run_events)
    if agents is not None:
        msgs = msgs.where(F.col("agent").isin(agents))
    if msg_types is not None:
        msgs = msgs.where(F.col("msg_type").isin(msg_types))
    return msgs.select(
        "event_id", "run_id", "ts", F.col("agent").alias("from_agent"),
        F.coalesce("to_agent", F.lit("Team")).alias("to_agent"),
        F.substring("message", 1, width).alias("message"), F.col("action").alias("decision"),
        "badge", "confidence", "dollar_impact")


def exceptions(run_events: DataFrame) -> DataFrame:
    """Warning and critical findings per run, numbered in log order."""
    rows = findings(run_events, severities=["warning", "critical"])
    numbered = ordered_position(rows, ["run_id"], ["ts", "event_id"])
    return numbered.select("run_id", "position", "event_id", "severity", "action", "reference",
                           "dollar_impact")


def run_log_export(run_events: DataFrame) -> DataFrame:
    """The run log with each event once."""
    return distinct_events(run_events)


def write_run_log(run_events: DataFrame, out_dir: str) -> None:
    """Write the de-duplicated log as JSON partitioned by run.

    The events of a run are brought together first. Otherwise every task
    would write a file for nearly every run. A very large run is still
    split over several tasks.
    """
    distinct_events(run_events).hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").json(out_dir)


def finding_counts(findings_df: DataFrame) -> DataFrame:
    """Findings per run and severity with total impact and latest time."""
    return findings_df.groupBy("run_id", "severity").agg(
        F.count(F.lit(1)).alias("findings"), exact_sum("dollar_impact").alias("impact"),
        F.max("ts").alias("last_ts"))
