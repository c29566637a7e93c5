"""The whole baseline run over extracted lines, with its written outputs.

Stages: standardise, classify service, flag cost, remove duplicates,
quality flags, quarantine, monthly baseline. The classified records and the
flagged survivors are each written once and read back, so that rate
statistics, quarantine table, transaction table and baseline never recompute
the stages before them, and a lost executor only repeats work after the last
written table. Outputs below ``out_dir``:

- ``classified/``   standardised records with their service class
- ``lines/``        surviving lines with qa status and issues (not quarantined)
- ``quarantine/``   quarantined lines with their issues
- ``baseline/``     monthly baseline, partitioned by Month
- ``manifest/``     one-row JSON manifest
- ``validation/``   one row per check of written baseline against written lines
- ``run_events/``   the run's log: stages, findings, metrics and hand-overs, stored as they happen
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum
from ledgerline.functions.service import UNKNOWN
from ledgerline.operators import baseline as bl
from ledgerline.operators import lines as ln
from ledgerline.plans.line_run import LineRun
from ledgerline.plans.stage_log import StageLog, observed, quality_findings
from ledgerline.schemas import BASELINE, BASELINE_COLUMNS
from ledgerline.session import new_output_dir
from ledgerline.sources.tables import Tables


class ValidationFailed(RuntimeError):
    """The written baseline does not agree with the written lines."""


@dataclass
class RunOutputs:
    out_dir: str
    run_id: str
    baseline: DataFrame
    lines: DataFrame
    quarantine: DataFrame
    manifest: DataFrame
    validation: DataFrame


def manifest(standardized: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """One-row manifest of a run."""
    files = standardized.select(F.count_distinct("source_file")).scalar()
    agg = clean_lines.agg(F.count(F.lit(1)).alias("total_records"),
                          F.coalesce(exact_sum("charge"), F.lit(0.0)).alias("total_spend"),
                          F.coalesce(exact_sum("minutes"), F.lit(0.0)).alias("total_minutes"))
    return agg.select(files.alias("files_processed"), "total_records", "total_spend", "total_minutes",
                      F.when(F.col("total_records") > 0, "COMPLETE").otherwise("EMPTY").alias("status"))


def validation_checks(baseline: DataFrame, clean_lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cost, minutes and calls of the baseline against the clean lines."""
    spark = baseline.sparkSession
    exp = clean_lines.agg(F.coalesce(exact_sum("charge"), F.lit(0.0)).alias("cost"),
                          F.coalesce(exact_sum("minutes"), F.lit(0.0)).alias("minutes"),
                          F.count(F.lit(1)).cast("double").alias("calls"))
    act = baseline.agg(F.coalesce(exact_sum("Cost"), F.lit(0.0)).alias("cost"),
                       F.coalesce(exact_sum("Minutes"), F.lit(0.0)).alias("minutes"),
                       F.coalesce(F.sum("Calls"), F.lit(0)).cast("double").alias("calls"))
    rows = []
    for name in ("cost", "minutes", "calls"):
        e, a = exp.select(name).scalar(), act.select(name).scalar()
        ok = (F.abs(e - a) <= tolerance) if name != "calls" else (e == a)
        rows.append(spark.range(1).select(F.lit(name).alias("check_name"), e.alias("expected"),
                                          a.alias("actual"), ok.alias("passed")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def run_baseline_from_lines(spark: SparkSession, call_lines: DataFrame, service_answers: DataFrame,
                            out_dir: str, params: ln.QAParams = ln.QAParams(), log: StageLog | None = None,
                            labels: dict[str, str] | None = None) -> RunOutputs:
    """Run the line job and write its outputs; ``labels`` become columns of the written manifest.

    Every stage is logged below ``run_events``. With a ``log`` of their own,
    callers have logged the standardisation of ``call_lines`` already.
    The counts are taken while the stages write, without another pass.
    """
    with ExitStack() as stages:
        # These stages are row by row and share one write.
        standardize = None
        if log is None:
            log = StageLog(spark, f"{out_dir}/run_events")
            standardize = stages.enter_context(log.stage("Standardizer Agent", "standardize"))
        cost = stages.enter_context(log.stage("Rate Card Agent", "cost"))
        modality = stages.enter_context(log.stage("Modality Agent", "modality"))
        read, sums = Observation(), Observation()
        run = LineRun(call_lines.observe(read, F.count(F.lit(1)).alias("lines")), service_answers, params)
        unpaid = (F.col("minutes") > 0) & (F.col("charge") <= 0)
        run.classified.observe(
            sums, F.count(F.lit(1)).alias("records"), F.count_if(unpaid).alias("unpaid"),
            F.count_if(F.col("modality") == UNKNOWN).alias("unknown")).select(*ln.SURVIVOR_COLUMNS).write.mode(
            "errorifexists").parquet(f"{out_dir}/classified")
        found = observed(sums)
        if standardize:
            standardize.count(observed(read)["lines"], found["records"])
        cost.count(found["records"], found["records"], found["unpaid"])
        modality.count(found["records"], found["records"], found["unknown"])
        cost.notes += [f"{found['unpaid']} records with usage but no cost"] * bool(found["unpaid"])
        modality.notes += [f"{found['unknown']} records of unknown class"] * bool(found["unknown"])
    run = run.from_classified(spark.read.parquet(f"{out_dir}/classified"))

    with log.stage("QA Agent", "qa") as stage:
        flagged = run.flags.withColumn("Month", ln.month_of(F.col("call_date")))
        flagged.write.mode("errorifexists").parquet(f"{out_dir}/flagged")
        flagged = spark.read.parquet(f"{out_dir}/flagged")
        clean = flagged.where(F.col("qa_status") != "QUARANTINED")
        quarantined = flagged.where(F.col("qa_status") == "QUARANTINED")
        kept, lost = Observation(), Observation()
        totals = [F.count(F.lit(1)).alias("lines"), exact_sum("charge").alias("charge")]
        clean.observe(kept, *totals).write.mode("errorifexists").parquet(f"{out_dir}/lines")
        quarantined.observe(lost, *totals).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        lines_out = spark.read.parquet(f"{out_dir}/lines")
        kept, lost = observed(kept), observed(lost)
        stage.count(found["records"], kept["lines"], lost["lines"])
        stage.notes += [f"{lost['lines']} lines quarantined"] * bool(lost["lines"])
        log.findings("QA Agent", quality_findings(flagged))
        log.metrics("QA Agent", clean_spend=kept["charge"], quarantined_spend=lost["charge"])

    with log.stage("Aggregator Agent", "aggregate") as stage:
        bl.baseline_monthly(lines_out).write.mode("errorifexists").partitionBy("Month").parquet(
            f"{out_dir}/baseline")
        baseline = spark.read.schema(BASELINE).parquet(f"{out_dir}/baseline").select(*BASELINE_COLUMNS)
        stage.count(kept["lines"], baseline.count())

    man = manifest(run.standardized, lines_out)
    man.withColumns({name: F.lit(value) for name, value in (labels or {}).items()}).coalesce(1).write.mode(
        "errorifexists").json(f"{out_dir}/manifest")

    with log.stage("Validation", "validation") as stage:
        validation_checks(baseline, lines_out).write.mode("errorifexists").parquet(f"{out_dir}/validation")
        checks = spark.read.parquet(f"{out_dir}/validation")
        failed = checks.where(~F.col("passed")).count()
        stage.count(3, 3 - failed, failed)
        if failed:
            raise ValidationFailed(f"{failed} validation check(s) failed; see {out_dir}/validation")
    return RunOutputs(out_dir, log.run_id, baseline, lines_out, spark.read.parquet(f"{out_dir}/quarantine"),
                      man, checks)


def _outputs(spark: SparkSession, tables_dir: str, out_dir: str | None) -> RunOutputs:
    t = Tables(spark, tables_dir)
    return run_baseline_from_lines(spark, t.call_lines, t.service_answers,
                                   out_dir or new_output_dir(spark, "baseline-run"))


def baseline_run_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole line job, write every output, return the written baseline."""
    return _outputs(spark, tables_dir, out_dir).baseline


def run_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _outputs(spark, tables_dir, out_dir).manifest


def validation_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _outputs(spark, tables_dir, out_dir).validation
