"""What changed between consecutive months: price, volume and mix effects.

Each month present is compared with the one before it (calendar gaps are
skipped). Every row is given twice, once as the current side of its month's
pair and once as the prior side of the next, and one conditional aggregate
per pair and key brings both sides together. So the rows are read once and
no join is needed; only the sorted list of months is taken beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.numbers import ROW_DECIMAL, exact_sum
from ledgerline.functions.text import lower_strip

KEYS = ["Vendor", "Language", "Modality"]


def month_pairs(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``period``, keys and the values of both months: ``<value>_p`` and ``<value>_c``, null where absent.

    ``rows`` has one row for each Month and key.
    """
    months = rows.select(F.sort_array(F.collect_set("Month"))).scalar()
    place = F.array_position(months, F.col("Month")).cast("int") - 1
    earlier = F.when(place > 0, F.get(months, place - 1))
    sides = F.array(F.struct(F.concat(earlier, F.lit(" -> "), "Month").alias("period"), F.lit(True).alias("current")),
                    F.struct(F.concat("Month", F.lit(" -> "), F.get(months, place + 1)).alias("period"),
                             F.lit(False).alias("current")))
    both = rows.select(*keys, *values, F.inline(sides)).where("period is not null")

    def side(value: str, current: bool) -> Column:
        return F.max(F.when(F.col("current") == current, F.col(value)))

    return both.groupBy("period", *keys).agg(*[side(v, current).alias(f"{v.lower()}{suffix}") for v in values
                                               for suffix, current in (("_p", False), ("_c", True))])


def pvm_detail(baseline: DataFrame) -> DataFrame:
    """Price, volume and mix effect of each baseline key between consecutive months."""
    both = month_pairs(baseline, KEYS, ["Minutes", "Cost", "CPM"])
    sides = ["minutes_p", "minutes_c", "cost_p", "cost_c", "cpm_p", "cpm_c"]
    filled = both.select("period", *KEYS, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in sides])
    price = (F.col("cpm_c") - F.col("cpm_p")) * F.col("minutes_c")
    volume = (F.col("minutes_c") - F.col("minutes_p")) * F.col("cpm_p")
    total = F.col("cost_c") - F.col("cost_p")
    return filled.select(
        "period", *KEYS, *sides, price.alias("price_effect"), volume.alias("volume_effect"),
        (total - price - volume).alias("mix_effect"), total.alias("total_variance"))


def rate_mix_shift(clean: DataFrame) -> DataFrame:
    """Why the average cost per minute changed: other rates, or minutes moving between groups.

    A group is a language and a service class. ``mix_effect`` is what its
    changed share of all minutes does to the average, ``rate_effect`` what
    its changed rate does; over a period both add up to the change of the
    average. A group absent in one month keeps the rate of the other.
    """
    group = ["language", "modality"]
    monthly = clean.where(F.col("minutes") > 0).groupBy(
        F.date_format("call_date", "yyyy-MM").alias("Month"), lower_strip("language").alias("language"), "modality").agg(
        exact_sum("minutes").alias("minutes"), exact_sum("charge").alias("cost"))
    both = month_pairs(monthly, group, ["minutes", "cost"])
    # One row for each group of the pair's two months.
    pair = Window.partitionBy("period")
    total = {c: F.sum(F.col(c).cast(ROW_DECIMAL)).over(pair).cast("double") for c in ("minutes_p", "minutes_c", "cost_p")}
    cpm_p, cpm_c = (F.try_divide(f"cost_{side}", f"minutes_{side}") for side in "pc")
    shares = both.select(
        "period", *group,
        *[(F.coalesce(c, F.lit(0.0)) / total[c]).alias(f"share_{c[-1]}") for c in ("minutes_p", "minutes_c")],
        F.coalesce(cpm_p, cpm_c).alias("cpm_p"), F.coalesce(cpm_c, cpm_p).alias("cpm_c"),
        (total["cost_p"] / total["minutes_p"]).alias("average_p"))
    mix = (F.col("share_c") - F.col("share_p")) * (F.col("cpm_p") - F.col("average_p"))
    rate = F.col("share_c") * (F.col("cpm_c") - F.col("cpm_p"))
    return shares.select("period", *group, "share_p", "share_c", "cpm_p", "cpm_c",
                         F.round(mix, 8).alias("mix_effect"), F.round(rate, 8).alias("rate_effect"))


def pvm_summary(detail: DataFrame) -> DataFrame:
    sums = detail.groupBy("period").agg(
        F.sum("price_effect").alias("price_effect"), F.sum("volume_effect").alias("volume_effect"),
        F.sum("mix_effect").alias("mix_effect"), exact_sum("total_variance").alias("total_variance"))
    parts = F.split(F.col("period"), " -> ")
    return sums.select("period", parts[0].alias("prior_month"), parts[1].alias("current_month"),
                       "price_effect", "volume_effect", "mix_effect", "total_variance")


def top_movers(detail: DataFrame, n: int = 5) -> DataFrame:
    order = Window.partitionBy("period").orderBy(
        F.abs("total_variance").desc(), *[F.col(k).asc() for k in KEYS])
    ranked = detail.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "period", "rank", *KEYS, "price_effect", "volume_effect", "mix_effect", "total_variance")


def pvm_latest(summary: DataFrame) -> DataFrame:
    agg = summary.agg(
        F.count(F.lit(1)).alias("periods"),
        F.max_by("period", "current_month").alias("latest_period"),
        F.max_by("total_variance", "current_month").alias("latest_variance"),
        F.coalesce(exact_sum(F.abs("total_variance")), F.lit(0.0)).alias("abs_variance_total"))
    return agg.select("periods", "latest_period", "latest_variance", "abs_variance_total",
                      F.when(F.col("periods") >= 1, "ok").otherwise("insufficient data").alias("status"))
