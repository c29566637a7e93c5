"""The stages of a run over extracted call lines, wired lazily.

``LineRun`` only declares DataFrames; nothing executes until a caller
asks for a result, so each query below runs exactly the part of the plan
it needs (the baseline, for instance, never computes the rate statistics
because quarantine only depends on the row itself).
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct_or_zero
from ledgerline.operators import baseline as bl
from ledgerline.operators import lines as ln
from ledgerline.operators import scenarios as sc
from ledgerline.operators import variance as pvm
from ledgerline.sources.tables import Tables


class LineRun:
    """Standardise, classify, dedupe, flag and aggregate call lines."""

    def __init__(self, call_lines: DataFrame, service_answers: DataFrame,
                 params: ln.QAParams = ln.QAParams()):
        self.params = params
        self.call_lines = call_lines
        self.standardized = ln.standardize_lines(self.call_lines, keep=("loaded_at",))
        self._go_on(ln.with_service_class(self.standardized, service_answers))

    def _go_on(self, classified: DataFrame) -> None:
        self.classified = classified
        self.survivors = ln.dedupe(self.classified, ln.SURVIVOR_COLUMNS)
        self.stats = ln.rate_stats(self.standardized)
        self.clean = ln.clean_lines(self.survivors)
        self.baseline = bl.baseline_monthly(self.clean)

    def from_classified(self, stored: DataFrame) -> "LineRun":
        """The same run, going on from its stored classified records."""
        run = copy(self)
        run.standardized = stored
        run._go_on(stored)
        return run

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str,
                    params: ln.QAParams = ln.QAParams()) -> "LineRun":
        t = Tables(spark, tables_dir)
        return cls(t.call_lines, t.service_answers, params)

    @property
    def flags(self) -> DataFrame:
        return ln.qa_flags(self.survivors, self.stats, self.params)

    def standard_view(self) -> DataFrame:
        return self.standardized.select(*ln.STANDARD_COLUMNS)


def _run(spark: SparkSession, tables_dir: str) -> LineRun:
    return LineRun.from_tables(spark, tables_dir)


# --- line stages -----------------------------------------------------------

def standardize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).standard_view()


def classify_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.classify_modality(Tables(spark, tables_dir).call_lines)


def modality_with_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ln.modality_with_answers(t.call_lines, t.service_answers)


def cost_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.cost_status(_run(spark, tables_dir).standardized)


def cost_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.cost_coverage(_run(spark, tables_dir).standardized)


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).survivors.select("line_id", "copies")


def rate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).stats


def qa_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).flags.select("line_id", "qa_status", "issues", "confidence_score")


def quarantine_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines kept out of the baseline by a critical check, written to their own table."""
    from ledgerline.session import new_output_dir
    flags = _run(spark, tables_dir).flags
    rows = flags.where(F.col("qa_status") == "QUARANTINED").select(
        "line_id", "source_file", "vendor", "call_date", "language", "minutes", "charge", "issues")
    target = out_dir or new_output_dir(spark, "quarantine")
    rows.write.parquet(target)
    return spark.read.parquet(target)


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.issue_counts(_run(spark, tables_dir).flags)


def qa_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return ln.qa_summary(run.flags, run.stats)


def modality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.modality_counts(_run(spark, tables_dir).classified)


def std_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.std_audit(Tables(spark, tables_dir).call_lines)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.late_lines(_run(spark, tables_dir).standardized)


# --- baseline and reports --------------------------------------------------

def baseline_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).baseline


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.grand_totals(_run(spark, tables_dir).baseline)


def sanity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.sanity_checks(bl.grand_totals(_run(spark, tables_dir).baseline))


def exec_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.exec_summary(_run(spark, tables_dir).baseline)


def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.vendor_summary(_run(spark, tables_dir).baseline)


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.top_languages(_run(spark, tables_dir).baseline, n=10)


def modality_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.modality_analysis(_run(spark, tables_dir).baseline)


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.monthly_trends(_run(spark, tables_dir).baseline)


def language_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.language_tiers(_run(spark, tables_dir).baseline)


def what_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.what_changed(_run(spark, tables_dir).baseline)


def spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.spend_trend(_run(spark, tables_dir).baseline)


def spend_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.spend_by_modality(_run(spark, tables_dir).baseline)


def where_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.where_spend(_run(spark, tables_dir).baseline)


def baseline_filter(spark: SparkSession, tables_dir: str, vendor: str = "Meridian",
                    modality: str = "All", month: str = "All", out_dir: str | None = None) -> DataFrame:
    """Baseline rows for the chosen vendor, class and month, exported as CSV."""
    from ledgerline.session import new_output_dir
    rows = bl.baseline_filter(_run(spark, tables_dir).baseline, vendor, modality, month)
    rows.write.option("header", True).csv(out_dir or new_output_dir(spark, "baseline-filter"))
    return rows


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline quality figures of a line run."""
    run = _run(spark, tables_dir)
    lines = run.standardized.agg(F.count(F.lit(1)).alias("extracted"),
                                 F.count_if(F.col("charge") > 0).alias("with_cost"))
    # The baseline counts each clean line once.
    kept = run.baseline.agg(F.coalesce(F.sum("Calls"), F.lit(0)).cast("bigint").alias("clean"),
                            F.count(F.lit(1)).alias("baseline_rows"))
    # Both sides are one row.
    return lines.join(kept).select(
        "extracted", "clean", pct_or_zero(F.col("clean"), F.col("extracted")).alias("quality_pct"), "with_cost",
        pct_or_zero(F.col("with_cost"), F.col("extracted")).alias("coverage_pct"), "baseline_rows")


# --- variance and scenarios ------------------------------------------------

def pvm_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pvm.pvm_detail(_run(spark, tables_dir).baseline)


def pvm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pvm.pvm_summary(pvm.pvm_detail(_run(spark, tables_dir).baseline))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pvm.top_movers(pvm.pvm_detail(_run(spark, tables_dir).baseline), n=5)


def pvm_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pvm.pvm_latest(pvm.pvm_summary(pvm.pvm_detail(_run(spark, tables_dir).baseline)))


def scenario_rate_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.scenario_rate_caps(_run(spark, tables_dir).baseline)


def scenario_modality_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.scenario_modality_shift(_run(spark, tables_dir).baseline)


def opportunity_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.opportunity_register(_run(spark, tables_dir).baseline)


def rate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerline.operators import rates as rt
    card = rt.rate_card_current(Tables(spark, tables_dir).rate_card)
    return rt.rate_lookup(_run(spark, tables_dir).clean, card)


def approx_distinct_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerline.operators import approx
    return approx.approx_distinct_refs(_run(spark, tables_dir).clean)


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerline.operators import approx
    return approx.approx_rate_quantiles(_run(spark, tables_dir).clean)


#: Cut-off between published and restated baseline loads.
RESTATEMENT_CUTOFF = "2025-07-01 00:00:00+00:00"


def baseline_restatement(spark: SparkSession, tables_dir: str,
                         cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    """Baseline rows changed by lines loaded on or after ``cutoff`` (UTC)."""
    from ledgerline.operators.restatement import baseline_restatement as restate
    t = Tables(spark, tables_dir)
    lines = t.call_lines
    early = lines.where(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)))
    before = LineRun(early, t.service_answers).baseline
    after = LineRun(lines, t.service_answers).baseline
    return restate(before, after)


def incremental_baseline_merge(spark: SparkSession, tables_dir: str,
                               state_root: str | None = None) -> DataFrame:
    """Upsert daily loads of lines into a stored baseline and return it.

    Loads are applied in three passes (loads up to the end of 2023, up to
    the end of 2024, then all), and the last pass is applied twice: the
    ledger makes the repeat a no-op.
    """
    from ledgerline.session import new_output_dir
    from ledgerline.streaming.merge import apply_loads, daily_loads, stored_baseline
    t = Tables(spark, tables_dir)
    root = state_root or new_output_dir(spark, "baseline-state")
    loads = daily_loads(t.call_lines)
    for upto in ("2023-12-31", "2024-12-31", None):
        part = loads if upto is None else loads.where(F.col("load_id") <= upto)
        apply_loads(spark, root, part, t.service_answers)
    apply_loads(spark, root, loads, t.service_answers)
    return stored_baseline(spark, root)


def report_sections(baseline: DataFrame) -> dict[str, DataFrame]:
    """The six report sections computed from a baseline table."""
    return {
        "executive_summary": bl.exec_summary(baseline),
        "vendor_summary": bl.vendor_summary(baseline),
        "top_languages": bl.top_languages(baseline),
        "modality_analysis": bl.modality_analysis(baseline),
        "monthly_trends": bl.monthly_trends(baseline),
        "language_tiers": bl.language_tiers(baseline),
    }


def report_from_saved_baseline(spark: SparkSession, tables_dir: str,
                               baseline_dir: str | None = None) -> DataFrame:
    """Report sections read from a written baseline, one JSON row per section row.

    When no baseline folder is given, the baseline is first computed and
    written (partitioned by Month) so the report reads it back from storage.
    """
    from ledgerline.schemas import BASELINE, BASELINE_COLUMNS
    from ledgerline.session import new_output_dir
    if baseline_dir is None:
        baseline_dir = new_output_dir(spark, "saved-baseline")
        _run(spark, tables_dir).baseline.write.partitionBy("Month").parquet(baseline_dir)
    saved = spark.read.schema(BASELINE).parquet(baseline_dir).select(*BASELINE_COLUMNS)
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in report_sections(saved).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def service_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class for wordings the rules and the decision table leave UNKNOWN."""
    from ledgerline.operators.classifier import classify_unknown
    t = Tables(spark, tables_dir)
    return classify_unknown(ln.modality_with_answers(t.call_lines, t.service_answers))


def rate_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed amounts of clean lines against the contract rate card."""
    from ledgerline.operators import rates as rt
    run = _run(spark, tables_dir)
    card = rt.rate_card_current(Tables(spark, tables_dir).rate_card)
    return rt.rate_compliance(rt.rate_lookup(run.clean, card, keep=("vendor", "modality", "charge")))


def unknown_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of clean lines that the known-language list lacks."""
    from ledgerline.operators import languages
    return languages.unknown_languages(_run(spark, tables_dir).clean)


def vendor_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.vendor_rate_trend(_run(spark, tables_dir).baseline)


def cost_recovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate what lines without cost would have cost by the rate card, beside the billed baseline.

    Writes the lines by ``kind``, so that estimates stay apart from billed amounts.
    """
    from ledgerline.operators import rates as rt
    from ledgerline.session import new_output_dir
    card = rt.rate_card_current(Tables(spark, tables_dir).rate_card)
    out_dir = out_dir or new_output_dir(spark, "priced-lines")
    rt.priced_lines(_run(spark, tables_dir).survivors, card).write.partitionBy("kind").parquet(out_dir)
    return rt.cost_recovery(spark.read.parquet(out_dir))


def rate_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the average cost per minute changed by other rates or by other languages and service classes."""
    return pvm.rate_mix_shift(_run(spark, tables_dir).clean)
