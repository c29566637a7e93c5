"""Row stages over extracted call lines.

standardise -> service class -> cost status -> duplicate removal ->
quality flags -> quarantine. All stages are narrow column expressions
except duplicate removal (one shuffle on the duplicate key, with map-side
partial aggregation so that a hot group of copies is collapsed before it
is shuffled) and the global rate statistics (one partial/final aggregate
used as a scalar subquery).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.numbers import exact_sum, pct_or_zero
from ledgerline.functions.service import ALL_CLASSES, SERVICE_CLASSES, UNKNOWN, rule_class
from ledgerline.functions.text import lower_strip, strip_ws


@dataclass(frozen=True)
class QAParams:
    """Thresholds of the quality checks."""

    z_threshold: float = 3.0
    max_minutes: float = 240.0
    min_rate: float = 0.10
    max_rate: float = 5.00


STANDARD_COLUMNS = [
    "line_id", "source_file", "sheet", "row_no", "vendor", "call_date", "call_start",
    "call_end", "language", "service_text", "minutes", "charge", "rate_per_minute", "call_ref",
]


def valid_line(language: Column, call_date: Column) -> Column:
    """A line is kept when it has a date and a real language text."""
    lang = strip_ws(language)
    return call_date.isNotNull() & lang.isNotNull() & (lang != "") & (F.lower(lang) != "nan")


def standardize_lines(call_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical records from extracted lines.

    Drops lines without a date or language, trims language and service
    text, turns missing minutes and charge into 0.0 and derives the rate per
    minute (0.0 when minutes are not positive). ``keep`` names extra input
    columns to carry along (for example ``loaded_at``).
    """
    minutes = F.coalesce(F.col("minutes"), F.lit(0.0))
    charge = F.coalesce(F.col("charge"), F.lit(0.0))
    rate = F.when(minutes > 0, F.try_divide(charge, minutes)).otherwise(F.lit(0.0))
    return (call_lines
            .where(valid_line(F.col("language"), F.col("call_date")))
            .select("line_id", "source_file", "sheet", "row_no", "vendor", "call_date",
                    "call_start", "call_end",
                    strip_ws(F.col("language")).alias("language"),
                    strip_ws(F.col("service_text")).alias("service_text"),
                    minutes.alias("minutes"), charge.alias("charge"),
                    rate.alias("rate_per_minute"), "call_ref", *keep))


def accepted_answers(service_answers: DataFrame) -> DataFrame:
    """Decision-table rows whose trimmed answer is one of the four classes."""
    answer = strip_ws(F.col("answer"))
    return (service_answers
            .where(answer.isin(SERVICE_CLASSES))
            .select(F.col("service_key").alias("_answer_key"), answer.alias("_answer")))


def with_service_class(lines: DataFrame, service_answers: DataFrame) -> DataFrame:
    """Add ``modality`` (rules, then decision table) and ``answered``.

    The decision table is consulted only for wordings the rules leave
    UNKNOWN, by their lower-cased trimmed text.
    """
    rule = rule_class(F.col("service_text"))
    # Lines that the rules classify match no answer. Keys of their own spread
    # them over all tasks, where a common null key would gather them in one.
    own = F.concat(F.lit("\0"), F.col("line_id" if "line_id" in lines.columns else "service_text").cast("string"))
    keyed = lines.withColumn("_rule", rule).withColumn(
        "_key", F.when(F.col("_rule") == UNKNOWN, lower_strip(F.col("service_text"))).otherwise(own))
    answers = accepted_answers(service_answers)
    joined = keyed.join(answers, keyed["_key"] == answers["_answer_key"], "left")
    answered = F.col("_answer").isNotNull()
    return (joined
            .withColumn("modality", F.when(answered, F.col("_answer")).otherwise(F.col("_rule")))
            .withColumn("answered", answered)
            .drop("_rule", "_key", "_answer_key", "_answer"))


def classify_modality(call_lines: DataFrame) -> DataFrame:
    """Rule class of each distinct service wording (null is one row)."""
    texts = call_lines.select("service_text").distinct()
    return texts.select("service_text", rule_class(F.col("service_text")).alias("modality"))


def modality_with_answers(call_lines: DataFrame, service_answers: DataFrame) -> DataFrame:
    """Rule class plus decision-table answers, per distinct wording."""
    texts = call_lines.select("service_text").distinct()
    return with_service_class(texts, service_answers).select("service_text", "modality", "answered")


def missing_cost(minutes: Column, charge: Column) -> Column:
    return (minutes > 0) & (charge == 0)


def cost_status(std: DataFrame) -> DataFrame:
    """Flag lines with usage and no cost; amounts are never imputed."""
    missing = missing_cost(F.col("minutes"), F.col("charge"))
    return std.select(
        "line_id",
        F.when(missing, F.lit("MISSING")).otherwise(F.lit("FROM_FILE")).alias("cost_status"),
        F.when(missing, F.lit(0.5)).otherwise(F.lit(1.0)).alias("confidence_score"))


def cost_coverage(std: DataFrame) -> DataFrame:
    """One-row cost coverage statistics over standardised lines."""
    missing = (F.col("charge") <= 0) & (F.col("minutes") > 0)
    agg = std.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("charge") > 0).alias("with_cost"),
        F.count_if(missing).alias("missing_cost"),
        F.count_distinct(F.when(missing, F.col("vendor"))).alias("vendors_missing_cost"))
    return agg.select(
        "total", "with_cost", "missing_cost", "vendors_missing_cost",
        pct_or_zero(F.col("with_cost"), F.col("total")).alias("coverage_pct"),
        F.lit(0).cast("bigint").alias("imputed"))


def duplicate_key(df: DataFrame) -> list[Column]:
    """The ten parts of the duplicate key (null equals null in grouping)."""
    return [
        lower_strip(F.col("source_file")).alias("_k_file"),
        lower_strip(F.col("vendor")).alias("_k_vendor"),
        F.col("call_date").alias("_k_date"),
        lower_strip(F.col("language")).alias("_k_language"),
        lower_strip(F.col("modality")).alias("_k_modality"),
        F.round(F.col("minutes"), 4).alias("_k_minutes"),
        F.round(F.col("charge"), 4).alias("_k_charge"),
        F.col("call_start").alias("_k_start"),
        F.col("call_end").alias("_k_end"),
        F.col("call_ref").alias("_k_ref"),
    ]


def dedupe(classified: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One survivor per duplicate key: the smallest (sheet, row_no, line_id).

    ``copies`` counts the rows sharing the key. Implemented as a grouped
    ``min`` over a struct that leads with the ordering columns, which Spark
    aggregates partially on the map side before the shuffle, so a hot group
    of copies shrinks to one row per map task. ``columns`` limits the
    survivor columns carried through the shuffle (all by default); the
    struct hides columns from the optimizer, so callers that need few
    columns should name them.
    """
    wanted = list(columns) if columns is not None else list(classified.columns)
    payload = [c for c in wanted if c not in ("sheet", "row_no", "line_id")]
    ordered = F.struct("sheet", "row_no", "line_id", *payload)
    keyed = classified.select(*duplicate_key(classified), ordered.alias("_row"))
    grouped = keyed.groupBy(*[c for c in keyed.columns if c.startswith("_k_")]).agg(
        F.min("_row").alias("_row"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("_row.*", "copies").select(*wanted, "copies")


#: Survivor columns the baseline and the clean-line outputs need.
CLEAN_COLUMNS = ["line_id", "source_file", "sheet", "row_no", "vendor", "call_date",
                 "language", "modality", "minutes", "charge", "call_ref"]

#: Survivor columns of a run: enough for quality flags, quarantine, the
#: baseline and a repeated duplicate removal (all key parts). Free-text
#: service wordings stay out of the shuffle.
SURVIVOR_COLUMNS = CLEAN_COLUMNS + ["call_start", "call_end", "rate_per_minute"]


def rate_stats(std: DataFrame) -> DataFrame:
    """Mean and sample deviation of the rate over lines with usage and cost.

    Taken before duplicate removal, as the outlier check expects.
    """
    billed = std.where((F.col("minutes") > 0) & (F.col("charge") > 0))
    return billed.agg(F.count(F.lit(1)).alias("n"),
                      F.avg("rate_per_minute").alias("mean_rate"),
                      F.stddev_samp("rate_per_minute").alias("std_rate"))


def quarantine_condition(language: Column, call_date: Column, minutes: Column,
                         charge: Column) -> Column:
    """Critical checks: unknown language, no date, usage without cost."""
    return ((F.lower(language) == "unknown") | call_date.isNull()
            | ((minutes > 0) & (charge <= 0)))


def qa_flags(survivors: DataFrame, stats: DataFrame, params: QAParams = QAParams()) -> DataFrame:
    """Add ``issues``, ``qa_status`` and ``confidence_score`` to survivors."""
    mean = stats.select("mean_rate").scalar()
    std = stats.select("std_rate").scalar()
    minutes, charge, rate = F.col("minutes"), F.col("charge"), F.col("rate_per_minute")
    billed = (minutes > 0) & (charge > 0)
    zscore = F.try_divide(F.abs(rate - mean), std)
    issue_flags = [
        ("ZERO_NEGATIVE_DURATION", minutes <= 0),
        ("EXCESSIVE_DURATION", minutes > params.max_minutes),
        ("RATE_OUTLIER", billed & (F.coalesce(std, F.lit(0.0)) > 0) & (zscore > params.z_threshold)),
        ("LOW_RATE", billed & (rate < params.min_rate)),
        ("HIGH_RATE", billed & (rate >= params.min_rate) & (rate > params.max_rate)
         & ~F.lower(F.col("modality")).contains("onsite")),
        ("MISSING_LANGUAGE", F.lower(F.col("language")) == "unknown"),
        ("MISSING_DATE", F.col("call_date").isNull()),
        ("MISSING_COST", (minutes > 0) & (charge <= 0)),
    ]
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in issue_flags]))
    critical = quarantine_condition(F.col("language"), F.col("call_date"), minutes, charge)
    has_issue = F.size("issues") > 0
    cost_conf = F.when(missing_cost(minutes, charge), F.lit(0.5)).otherwise(F.lit(1.0))
    return (survivors
            .withColumn("issues", issues)
            .withColumn("qa_status", F.when(critical, F.lit("QUARANTINED"))
                        .when(has_issue, F.lit("FLAGGED")).otherwise(F.lit("CLEAN")))
            .withColumn("confidence_score",
                        cost_conf * F.when(has_issue, F.lit(0.5)).otherwise(F.lit(1.0))))


def clean_lines(survivors: DataFrame) -> DataFrame:
    """Survivors that pass the critical checks (they feed the baseline).

    The critical checks only read the row itself, so the baseline never
    waits on the global rate statistics.
    """
    return survivors.where(~F.coalesce(quarantine_condition(
        F.col("language"), F.col("call_date"), F.col("minutes"), F.col("charge")), F.lit(False)))


def issue_counts(flags: DataFrame) -> DataFrame:
    """Lines per issue code with a rank by frequency (ties by code)."""
    counts = (flags.select(F.explode("issues").alias("issue"))
              .groupBy("issue").agg(F.count(F.lit(1)).alias("lines")))
    # One row per issue code: a handful of rows, so the global ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("issue").asc()))
    return counts.select("issue", "lines", rank.cast("int").alias("rank"))


def qa_summary(flags: DataFrame, stats: DataFrame) -> DataFrame:
    """One-row QA statistics of a run, from one pass over the flagged survivors.

    Every standardised line belongs to exactly one survivor's copies, so the
    input count is the sum of copies and the duplicates are the rest.
    """
    agg = flags.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_records"),
        F.count(F.lit(1)).alias("_survivors"),
        F.count_if(F.col("qa_status") == "FLAGGED").alias("flagged"),
        F.count_if(F.col("qa_status") == "QUARANTINED").alias("quarantined"))
    duplicates = F.col("input_records") - F.col("_survivors")
    return agg.select(
        "input_records", duplicates.alias("duplicates_removed"), "flagged", "quarantined",
        (F.col("input_records") - duplicates - F.col("quarantined")).alias("output_records"),
        stats.select("mean_rate").scalar().alias("mean_rate"),
        stats.select("std_rate").scalar().alias("std_rate"))


def modality_counts(classified: DataFrame) -> DataFrame:
    """Lines per service class, all five classes always present."""
    counts = classified.groupBy("modality").agg(F.count(F.lit(1)).alias("lines"))
    classes = classified.sparkSession.createDataFrame([(c,) for c in ALL_CLASSES], "modality string")
    return (classes.join(F.broadcast(counts), "modality", "left")
            .select("modality", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def std_audit(call_lines: DataFrame) -> DataFrame:
    """Lines read, extracted and dropped by standardisation per file and sheet."""
    valid = valid_line(F.col("language"), F.col("call_date"))
    agg = call_lines.groupBy("source_file", "sheet").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(valid).alias("extracted"))
    return agg.select("source_file", "sheet", "input_rows", "extracted",
                      (F.col("input_rows") - F.col("extracted")).alias("dropped"))


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def late_lines(std_with_loaded: DataFrame) -> DataFrame:
    """Lines loaded after their service month closed, per vendor and month."""
    call_month = F.year("call_date") * 12 + F.month("call_date")
    load_month = F.year("loaded_at") * 12 + F.month("loaded_at")
    late = std_with_loaded.withColumn("_late", (load_month - call_month - 1).cast("int"))
    return (late.where(F.col("_late") >= 1)
            .groupBy("vendor", month_of(F.col("call_date")).alias("Month"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 exact_sum("charge").alias("late_cost"),
                 F.max("_late").alias("max_months_late")))


__all__ = [
    "QAParams", "STANDARD_COLUMNS", "standardize_lines", "with_service_class",
    "classify_modality", "modality_with_answers", "cost_status", "cost_coverage", "dedupe",
    "rate_stats", "qa_flags", "clean_lines", "issue_counts", "qa_summary", "modality_counts",
    "std_audit", "late_lines", "month_of",
]
