"""Run-level report tables that combine the line run, the file run and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.service import UNKNOWN
from ledgerline.operators import baseline as bl
from ledgerline.operators import intake as it
from ledgerline.operators import reconcile as rc
from ledgerline.operators import scenarios as sc
from ledgerline.operators import stages as st
from ledgerline.operators.mapping import standardize_sheets
from ledgerline.plans.file_run import MappingRun
from ledgerline.plans.line_run import LineRun
from ledgerline.session import materialize, new_output_dir
from ledgerline.sources.tables import Tables


def line_counts(flagged: DataFrame) -> DataFrame:
    """One row of counts over flagged survivors, which stand for all copies of their line."""
    status, copies = F.col("qa_status"), F.col("copies")

    def lines(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0))

    return flagged.agg(
        lines(F.lit(True)).alias("extracted"), lines(F.col("charge") > 0).alias("with_cost"),
        lines(F.col("modality") == UNKNOWN).alias("unknown_class"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("duplicates"),
        F.count_if(status != "QUARANTINED").alias("clean"), F.count_if(status == "FLAGGED").alias("flagged"),
        F.count_if(status == "QUARANTINED").alias("quarantined"),
        F.count_if(F.array_contains("issues", "RATE_OUTLIER")).alias("outliers"))


def run_counts(spark: SparkSession, tables_dir: str) -> dict[str, Column]:
    """The figures of one run, as literal columns.

    The flagged lines are written once; each table behind the figures is then
    aggregated once, and only these single rows come to the driver.
    """
    t = Tables(spark, tables_dir)
    mapping = MappingRun.from_tables(spark, tables_dir)
    path = new_output_dir(spark, "flagged-lines")
    LineRun(t.call_lines, t.service_answers).flags.write.parquet(path)
    flagged = spark.read.parquet(path)
    clean = flagged.where(F.col("qa_status") != "QUARANTINED")
    baseline = materialize(bl.baseline_monthly(clean))
    comparison = materialize(rc.vendor_comparison(clean, rc.billed_totals(rc.invoice_candidates(t.sheet_lines))))
    count = F.count(F.lit(1))
    tables = [
        t.call_lines.agg(count.alias("input_rows")),
        line_counts(flagged),
        mapping.gate.agg(F.count_if(F.col("decision") == "load").alias("sheets_loaded"),
                         F.count_if(F.col("decision") == "skip").alias("sheets_skipped"),
                         F.avg("final_confidence").alias("mean_final_confidence")),
        it.intake_errors(mapping.run.lines, mapping.run.selected).agg(count.alias("intake_errors")),
        comparison.agg(count.alias("vendors"), F.count_if(F.col("status") == "MATCH").alias("vendors_matched")),
        rc.reconcile_summary(comparison).select("overall"),
        bl.exec_summary(baseline).withColumnRenamed("vendors", "vendors_count"),
        bl.where_spend(baseline).where((F.col("kind") == "vendor") & (F.col("rank") == 1)).agg(
            F.first("name").alias("top_vendor")),
        sc.scenario_rate_caps(baseline).select("saving").union(sc.scenario_modality_shift(baseline).select("saving")).agg(
            F.sum("saving").alias("savings")),
    ]
    return {f.name: F.lit(row[f.name]).cast(f.dataType) for table in tables
            for row in [table.first()] for f in table.schema}


def stage_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.stage_confidence(spark, run_counts(spark, tables_dir))


def stage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.stage_status(spark, run_counts(spark, tables_dir))


def client_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.client_summary(spark, run_counts(spark, tables_dir))


def lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and sheet: cost column, confidence, lines read, extracted, dropped."""
    return sheet_lineage(MappingRun.from_tables(spark, tables_dir))


def sheet_lineage(mapping: MappingRun) -> DataFrame:
    files = mapping.run
    read = files.rows.groupBy(*it.SHEET).agg(F.count(F.lit(1)).alias("lines_read"))
    extracted = standardize_sheets(files.rows, mapping.final).groupBy(*it.SHEET).agg(
        F.count(F.lit(1)).alias("extracted"))
    out = (mapping.gate.join(mapping.final, it.SHEET).join(read, it.SHEET, "left")
           .join(extracted, it.SHEET, "left"))
    lines_read = F.coalesce("lines_read", F.lit(0)).cast("bigint")
    # A sheet that the gate skips gives no lines.
    kept = F.when(F.col("decision") == "load", F.coalesce("extracted", F.lit(0))).otherwise(0).cast("bigint")
    return out.select(*it.SHEET, F.coalesce(F.col("mapping")["charge"], F.lit("MISSING")).alias("cost_column"),
                      "final_confidence", "decision", lines_read.alias("lines_read"), kept.alias("extracted"),
                      (lines_read - kept).alias("dropped"))
