"""Monthly spend baseline and the report tables derived from it.

The baseline is one partial/final hash aggregate over clean lines; every
report here reads the (small) baseline, never the lines again. Totals used
as denominators are scalar subqueries, so no report needs an unpartitioned
window or a cross join over facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.numbers import div_or_null, div_or_zero, exact_sum, pct_or_zero
from ledgerline.operators.lines import month_of


def baseline_monthly(clean: DataFrame) -> DataFrame:
    """Month x Vendor x Language x Modality sums of clean lines.

    Minutes and Cost are exact decimal sums converted to double; CPM and
    Avg_Call_Length are 0 when their divisor is 0.
    """
    agg = clean.groupBy(
        month_of(F.col("call_date")).alias("Month"), F.col("vendor").alias("Vendor"),
        F.col("language").alias("Language"), F.col("modality").alias("Modality"),
    ).agg(exact_sum("minutes").alias("Minutes"), exact_sum("charge").alias("Cost"),
          F.count(F.lit(1)).alias("Calls"))
    return agg.select(
        "Month", "Vendor", "Language", "Modality", "Minutes", "Cost", "Calls",
        div_or_zero("Cost", "Minutes").alias("CPM"),
        div_or_zero("Minutes", "Calls").alias("Avg_Call_Length"))


def _total(baseline: DataFrame, column: str) -> Column:
    return baseline.select(F.coalesce(exact_sum(column), F.lit(0.0))).scalar()


def grand_totals(baseline: DataFrame) -> DataFrame:
    return baseline.agg(
        F.coalesce(exact_sum("Cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(exact_sum("Minutes"), F.lit(0.0)).alias("total_minutes"),
        F.coalesce(F.sum("Calls"), F.lit(0)).cast("bigint").alias("total_calls"))


def sanity_checks(totals: DataFrame) -> DataFrame:
    no_records = F.col("total_calls") == 0
    zero_cost = (F.col("total_calls") > 0) & (F.col("total_cost") == 0)
    return totals.select(
        no_records.alias("no_records_error"), zero_cost.alias("zero_cost_warning"),
        F.when(no_records, "ERROR").when(zero_cost, "WARN").otherwise("OK").alias("status"))


def exec_summary(baseline: DataFrame) -> DataFrame:
    agg = baseline.agg(
        F.coalesce(exact_sum("Cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(exact_sum("Minutes"), F.lit(0.0)).alias("total_minutes"),
        F.coalesce(F.sum("Calls"), F.lit(0)).cast("bigint").alias("total_calls"),
        F.min("Month").alias("first_month"), F.max("Month").alias("last_month"),
        F.count_distinct("Vendor").alias("vendors"),
        F.count_distinct("Language").alias("languages"))
    return agg.select(
        "total_cost", "total_minutes", (F.col("total_minutes") / 60.0).alias("total_hours"),
        "total_calls", "first_month", "last_month",
        div_or_zero("total_cost", "total_minutes").alias("cpm"), "vendors", "languages")


def _sums_by(baseline: DataFrame, key: str) -> DataFrame:
    return baseline.groupBy(key).agg(exact_sum("Cost").alias("cost"),
                                     exact_sum("Minutes").alias("minutes"),
                                     F.sum("Calls").cast("bigint").alias("calls"))


def _cpm(cost: str = "cost", minutes: str = "minutes") -> Column:
    return F.when(F.col(minutes) > 0, div_or_zero(cost, minutes)).otherwise(F.lit(0.0))


def vendor_summary(baseline: DataFrame) -> DataFrame:
    total = _total(baseline, "Cost")
    return _sums_by(baseline, "Vendor").select(
        "Vendor", "cost", "minutes", "calls", pct_or_zero(F.col("cost"), total).alias("pct_of_cost"))


def top_languages(baseline: DataFrame, n: int = 10) -> DataFrame:
    """The n most expensive languages with rank, share and cost per minute."""
    total = _total(baseline, "Cost")
    per_language = _sums_by(baseline, "Language")
    # Top-k: keep the n smallest by (cost desc, Language); Spark plans this
    # as a bounded TakeOrderedAndProject, never a full sort of the groups.
    top = per_language.orderBy(F.col("cost").desc(), F.col("Language").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("cost").desc(), F.col("Language").asc()))
    return top.select(
        "Language", rank.cast("int").alias("rank"), "cost", "minutes", "calls",
        pct_or_zero(F.col("cost"), total).alias("pct_of_cost"), _cpm().alias("cpm"))


def modality_analysis(baseline: DataFrame) -> DataFrame:
    total_cost = _total(baseline, "Cost")
    total_minutes = _total(baseline, "Minutes")
    return _sums_by(baseline, "Modality").select(
        "Modality", "cost", "minutes", "calls",
        pct_or_zero(F.col("cost"), total_cost).alias("pct_cost"),
        pct_or_zero(F.col("minutes"), total_minutes).alias("pct_minutes"), _cpm().alias("cpm"))


def monthly_trends(baseline: DataFrame) -> DataFrame:
    """Per month totals and change of cost against the previous month present."""
    months = _sums_by(baseline, "Month")
    # One row per calendar month: the ordering window spans a few dozen rows.
    prior = F.lag("cost").over(Window.orderBy("Month"))
    return months.select(
        "Month", "cost", "minutes", "calls", div_or_zero("cost", "minutes").alias("cpm"),
        (div_or_null(F.col("cost") - prior, prior) * 100.0).alias("mom_pct"))


def language_tiers(baseline: DataFrame, tier1_pct: float = 5.0, tier2_pct: float = 1.0) -> DataFrame:
    total_minutes = _total(baseline, "Minutes")
    per_language = baseline.groupBy("Language").agg(exact_sum("Minutes").alias("minutes"),
                                                    exact_sum("Cost").alias("cost"))
    share = pct_or_zero(F.col("minutes"), total_minutes)
    return per_language.withColumn("share_pct", share).select(
        "Language", "minutes", "cost", "share_pct",
        F.when(F.col("share_pct") >= tier1_pct, "tier1")
         .when(F.col("share_pct") >= tier2_pct, "tier2").otherwise("rare").alias("tier"),
        _cpm().alias("cpm"))


def what_changed(baseline: DataFrame) -> DataFrame:
    """Cost change between the last two months present."""
    months = baseline.groupBy("Month").agg(exact_sum("Cost").alias("cost"))
    ranked = months.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("Month").desc())))
    pick = ranked.agg(
        F.max(F.when(F.col("_rn") == 1, F.col("Month"))).alias("latest_month"),
        F.max(F.when(F.col("_rn") == 2, F.col("Month"))).alias("prior_month"),
        F.max(F.when(F.col("_rn") == 1, F.col("cost"))).alias("latest_cost"),
        F.max(F.when(F.col("_rn") == 2, F.col("cost"))).alias("prior_cost"))
    delta = F.col("latest_cost") - F.col("prior_cost")
    return pick.select(
        "latest_month", "prior_month", "latest_cost", "prior_cost", delta.alias("delta"),
        F.when(delta >= 0, "increased").when(delta < 0, "decreased").alias("direction"),
        (div_or_null(delta, F.col("prior_cost")) * 100.0).alias("pct"))


def spend_trend(baseline: DataFrame) -> DataFrame:
    return baseline.groupBy("Month", "Vendor").agg(exact_sum("Cost").alias("cost"))


def spend_by_modality(baseline: DataFrame) -> DataFrame:
    return baseline.groupBy("Modality").agg(exact_sum("Cost").alias("cost"))


def where_spend(baseline: DataFrame) -> DataFrame:
    """Top two vendors and the top service class by cost, with share."""
    total = _total(baseline, "Cost")

    def top(kind: str, key: str, n: int) -> DataFrame:
        sums = baseline.groupBy(key).agg(exact_sum("Cost").alias("cost"))
        order = [F.col("cost").desc(), F.col(key).asc()]
        best = sums.orderBy(*order).limit(n)
        rank = F.row_number().over(Window.orderBy(*order))
        return best.select(F.lit(kind).alias("kind"), rank.cast("int").alias("rank"),
                           F.col(key).alias("name"), "cost",
                           pct_or_zero(F.col("cost"), total).alias("share_pct"))

    return top("vendor", "Vendor", 2).unionByName(top("modality", "Modality", 1))


def baseline_filter(baseline: DataFrame, vendor: str = "All", modality: str = "All",
                    month: str = "All") -> DataFrame:
    """Baseline rows matching the given choices ('All' means no filter)."""
    out = baseline
    for column, value in (("Vendor", vendor), ("Modality", modality), ("Month", month)):
        if value is not None and value != "All":
            out = out.where(F.col(column) == F.lit(value))
    return out


def baseline_choices(baseline: DataFrame) -> dict[str, DataFrame]:
    """Distinct values offered for each filter."""
    return {c: baseline.select(c).distinct() for c in ("Vendor", "Modality", "Month")}


def vendor_rate_trend(baseline: DataFrame) -> DataFrame:
    """Cost per minute by month, vendor and service class, with change against the
    same vendor and class in its previous month present.

    The ordering window is partitioned by (Vendor, Modality): one row per
    month present, so a partition holds at most a few dozen rows.
    """
    sums = baseline.groupBy("Month", "Vendor", "Modality").agg(
        exact_sum("Minutes").alias("minutes"), exact_sum("Cost").alias("cost"))
    cpm = F.when(F.col("minutes") != 0, div_or_zero("cost", "minutes")).otherwise(F.lit(0.0))
    with_cpm = sums.withColumn("cpm", cpm)
    prior = F.lag("cpm").over(Window.partitionBy("Vendor", "Modality").orderBy("Month"))
    out = with_cpm.withColumn("prior_cpm", prior)
    change = div_or_null(F.col("cpm") - F.col("prior_cpm"), F.col("prior_cpm")) * 100.0
    return out.select("Month", "Vendor", "Modality", "minutes", "cost", "cpm", "prior_cpm",
                      change.alias("cpm_change_pct"))
