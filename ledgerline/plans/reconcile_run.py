"""Reconciliation jobs: invoice totals from raw sheets against clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import baseline as bl
from ledgerline.operators import reconcile as rc
from ledgerline.plans.line_run import LineRun
from ledgerline.sources.tables import Tables


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.invoice_candidates(Tables(spark, tables_dir).sheet_lines)


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LineRun.from_tables(spark, tables_dir)
    return rc.vendor_comparison(run.clean, rc.billed_totals(_candidates(spark, tables_dir)))


def invoice_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir)


def billed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.billed_totals(_candidates(spark, tables_dir))


def reconcile_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_vendors(_comparison(spark, tables_dir))


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_summary(_comparison(spark, tables_dir))


def materiality(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = LineRun.from_tables(spark, tables_dir)
    summary = rc.reconcile_summary(rc.vendor_comparison(run.clean, rc.billed_totals(
        _candidates(spark, tables_dir))))
    return rc.materiality(bl.grand_totals(run.baseline), summary)
