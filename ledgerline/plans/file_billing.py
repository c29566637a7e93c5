"""Billing runs over raw vendor files, from sheet lines to the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import exact_sum
from ledgerline.operators import baseline as bl
from ledgerline.operators import intake as it
from ledgerline.operators import profiles as pr
from ledgerline.operators import reconcile as rc
from ledgerline.operators import scenarios as sc
from ledgerline.operators import uploads
from ledgerline.operators import variance as pvm
from ledgerline.operators.mapping import file_line_id
from ledgerline.operators.restatement import rerun_changes
from ledgerline.plans.baseline_job import RunOutputs, run_baseline_from_lines
from ledgerline.plans.file_run import MappingRun
from ledgerline.plans.line_run import LineRun
from ledgerline.plans.run_report import sheet_lineage
from ledgerline.plans.stage_log import StageLog, stage_counts
from ledgerline.plans.state_run import store_reviewed_registry
from ledgerline.session import materialize, new_output_dir
from ledgerline.sources.tables import Tables

#: Report table -> column that names its rows (None for a single row).
REPORT_KEYS = {
    "reconcile_vendors": "vendor_key", "reconcile_summary": None, "materiality": "threshold_name",
    "pvm_summary": "period", "opportunity_register": "scenario", "exec_summary": None,
    "vendor_summary": "Vendor", "top_languages": "Language", "modality_analysis": "Modality",
    "monthly_trends": "Month", "language_tiers": "Language",
}


def compared_vendors(clean: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Line totals of each vendor beside its billed total.

    Billed totals are looked for in all sheets, also in those that give no lines.
    """
    return materialize(rc.vendor_comparison(clean, rc.billed_totals(rc.invoice_candidates(sheet_lines))))


def report_tables(comparison: DataFrame, baseline: DataFrame) -> dict[str, DataFrame]:
    """Reconciliation, variance, savings and report sections of one run."""
    summary = rc.reconcile_summary(comparison)
    return {
        "reconcile_vendors": rc.reconcile_vendors(comparison),
        "reconcile_summary": summary,
        "materiality": rc.materiality(bl.grand_totals(baseline), summary),
        "pvm_summary": pvm.pvm_summary(pvm.pvm_detail(baseline)),
        "opportunity_register": sc.opportunity_register(baseline),
        "exec_summary": bl.exec_summary(baseline),
        "vendor_summary": bl.vendor_summary(baseline),
        "top_languages": bl.top_languages(baseline, n=10),
        "modality_analysis": bl.modality_analysis(baseline),
        "monthly_trends": bl.monthly_trends(baseline),
        "language_tiers": bl.language_tiers(baseline),
    }


def run_files(mapping: MappingRun, service_answers: DataFrame, out_dir: str,
              labels: dict[str, str] | None = None) -> RunOutputs:
    """Intake, mapping, the written and logged line run and the report tables for uploaded files.

    Besides the line-run outputs, writes ``audit/intake`` (file
    compatibility report), ``audit/schema`` (mapping audit per sheet),
    ``audit/standardize`` (lines read, extracted and dropped per sheet) and
    one table per report section below ``report/``. Sheets below the
    mapping gate are skipped. ``labels`` go into the manifest.
    """
    run = mapping.run
    spark = run.lines.sparkSession
    log = StageLog(spark, f"{out_dir}/run_events")
    with log.stage("Intake Agent", "intake") as stage:
        it.intake_report(run.profile, run.selected).write.json(f"{out_dir}/audit/intake")
        files, sheets = run.profile.select(F.count_distinct("file_path")).first()[0], run.selected.count()
        stage.count(files, sheets)
    with log.stage("Schema Agent", "schema") as stage:
        pr.schema_audit(mapping.gate, mapping.final, mapping.sources).write.json(f"{out_dir}/audit/schema")
        skipped = mapping.gate.where(F.col("decision") == "skip")
        unread = skipped.count()
        stage.count(sheets, sheets - unread, unread)
        if unread:
            stage.notes.append(f"{unread} sheets skipped")
            log.findings("Schema Agent", skipped_sheets(skipped, run.headers))
    with log.stage("Standardizer Agent", "standardize") as stage:
        sheet_lineage(mapping).write.parquet(f"{out_dir}/audit/standardize")
        read = spark.read.parquet(f"{out_dir}/audit/standardize").where(F.col("decision") == "load")
        stage.count(*read.agg(F.sum("lines_read"), F.sum("extracted")).first())
        lines = mapping.lines
    outputs = run_baseline_from_lines(spark, lines, service_answers, out_dir, log=log, labels=labels)
    with log.stage("Reconciliation Agent", "reconcile") as stage:
        comparison = compared_vendors(outputs.lines, run.lines)
        count, vendors, open_ = comparison.agg(F.sum("records"), F.count(F.lit(1)),
                                               F.count_if(F.col("status") != "MATCH")).first()
        stage.count(count, vendors, open_)
        if open_:
            stage.notes.append(f"{open_} vendors without a matching invoice")
    with log.stage("Report Agent", "report") as stage:
        tables = report_tables(comparison, outputs.baseline)
        for name, table in tables.items():
            table.write.parquet(f"{out_dir}/report/{name}")
        stage.count(vendors, len(tables))
    return outputs


def skipped_sheets(skipped: DataFrame, headers: DataFrame) -> DataFrame:
    """A finding for each sheet that the mapping gate keeps out, at its header line."""
    return skipped.join(headers.select(*it.SHEET, "header_line"), it.SHEET).select(
        F.lit("sheet skipped").alias("action"), F.lit("warning").alias("severity"),
        F.concat_ws(":", "file_path", "sheet", F.col("header_line").cast("string"), F.lit("")).alias("reference"),
        F.lit(1).alias("records"), F.lit(None).alias("dollar_impact"),
        F.format_string("mapping confidence %.2f", "final_confidence").alias("message"))


def long_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The numbers of all written report tables: section, item, measure and value."""
    parts = []
    for section, key in REPORT_KEYS.items():
        table = spark.read.parquet(f"{report_dir}/{section}")
        numbers = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType)]
        cells = F.array(*[F.struct(F.lit(name).alias("measure"), F.round(F.col(name).cast("double"), 4).alias("value"))
                          for name in numbers])
        parts.append(table.select(F.lit(section).alias("section"), (F.col(key) if key else F.lit("")).alias("item"),
                                  F.inline(cells)).where("value is not null"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def billing_run_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run from raw vendor files; returns the written monthly baseline."""
    return run_files(MappingRun.from_tables(spark, tables_dir), Tables(spark, tables_dir).service_answers,
                     out_dir or new_output_dir(spark, "file-run")).baseline


def billing_report_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run from raw vendor files, returning all numbers of its report tables."""
    out_dir = out_dir or new_output_dir(spark, "file-run")
    billing_run_from_files(spark, tables_dir, out_dir)
    return long_report(spark, f"{out_dir}/report")


#: Stages of a run over vendor files that handle records.
RECORD_STAGES = ["intake", "schema", "standardize", "cost", "modality", "qa", "reconcile", "aggregate"]


def file_run_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the vendor files and return what each stage stored in the log: records in and out, issues, status."""
    out_dir = out_dir or new_output_dir(spark, "file-run")
    billing_run_from_files(spark, tables_dir, out_dir)
    return stage_counts(spark.read.parquet(f"{out_dir}/run_events")).where(F.col("stage").isin(RECORD_STAGES))


def rerun_after_review(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Baseline rows that change when the files are read with the reviewed column mappings."""
    t = Tables(spark, tables_dir)
    first = MappingRun.from_tables(spark, tables_dir)
    reviewed = store_reviewed_registry(t.mapping_registry, t.mapping_queue,
                                       state_root or new_output_dir(spark, "mapping-registry"))
    second = first.with_registry(reviewed)
    return rerun_changes(LineRun(first.lines, t.service_answers).baseline,
                         LineRun(second.lines, t.service_answers).baseline)


def repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat another one, with the spend that the baseline counts from them."""
    t = Tables(spark, tables_dir)
    mapping = MappingRun.from_tables(spark, tables_dir)
    loadable = mapping.run.selected.select("file_path").distinct()
    copies = materialize(uploads.repeated_uploads(t.sheet_lines.join(loadable, "file_path", "left_semi")))
    places = t.sheet_lines.join(copies.select("file_path"), "file_path", "left_semi").select(
        "file_path", file_line_id().alias("line_id"))
    clean = LineRun(mapping.lines, t.service_answers).clean.select("line_id", "charge")
    cost = clean.join(places, "line_id").groupBy("file_path").agg(exact_sum("charge").alias("repeated_cost"))
    return copies.join(cost, "file_path", "left").select(
        "file_path", "original", "copies", "lines", F.coalesce("repeated_cost", F.lit(0.0)).alias("repeated_cost"))
