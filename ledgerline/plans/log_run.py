"""Jobs over the run log table (``run_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import runlog as rl
from ledgerline.session import new_output_dir
from ledgerline.sources.tables import Tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).run_events


def agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.agent_summary(_events(spark, tables_dir))


def findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.findings(_events(spark, tables_dir))


def impact_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.impact_metrics(_events(spark, tables_dir))


def stage_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.stage_timing(_events(spark, tables_dir))


def run_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.run_issues(rl.agent_summary(_events(spark, tables_dir)))


def exchange_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.exchange_matrix(_events(spark, tables_dir))


def exchange_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.exchange_flow(_events(spark, tables_dir))


def threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.threads(_events(spark, tables_dir))


def status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.status_board(_events(spark, tables_dir))


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.audit_trail(_events(spark, tables_dir))


def exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.exceptions(_events(spark, tables_dir))


def run_log_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated log as JSON by run and return its rows."""
    events = _events(spark, tables_dir)
    rl.write_run_log(events, out_dir or new_output_dir(spark, "run-log"))
    return rl.run_log_export(events)
