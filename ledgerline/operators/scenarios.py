"""Savings scenarios over the monthly baseline.

Amounts cover whatever period the baseline covers; they are not
annualised. Both scenarios are single global aggregates over the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import div_or_null, exact_sum, pct_or_zero


@dataclass(frozen=True)
class ScenarioParams:
    vri_target_cpm: float = 0.90
    opi_target_cpm: float = 0.70
    shift_share: float = 0.25
    default_opi_cpm: float = 0.70


def scenario_figures(baseline: DataFrame, params: ScenarioParams) -> DataFrame:
    """One row with the figures of all scenarios, from one pass over the baseline."""
    is_vri, is_opi = F.col("Modality") == "VRI", F.col("Modality") == "OPI"
    target = (F.when(is_vri, F.lit(params.vri_target_cpm)).when(is_opi, F.lit(params.opi_target_cpm))
              .otherwise(F.col("CPM")))
    above_target = F.greatest(F.lit(0.0), F.col("Cost") - F.col("Minutes") * target)
    agg = baseline.agg(
        F.coalesce(F.sum(above_target), F.lit(0.0)).alias("caps_saving"),
        F.coalesce(exact_sum(F.when(is_vri, F.col("Minutes"))), F.lit(0.0)).alias("vri_minutes"),
        exact_sum(F.when(is_vri, F.col("Cost"))).alias("vri_cost"),
        F.coalesce(exact_sum(F.when(is_opi, F.col("Minutes"))), F.lit(0.0)).alias("opi_minutes"),
        exact_sum(F.when(is_opi, F.col("Cost"))).alias("opi_cost"),
        F.coalesce(exact_sum("Cost"), F.lit(0.0)).alias("total_cost"))
    vri_cpm = F.when(F.col("vri_minutes") > 0, div_or_null("vri_cost", "vri_minutes"))
    opi_cpm = F.when(F.col("opi_minutes") > 0, div_or_null("opi_cost", "opi_minutes")) \
        .otherwise(F.lit(params.default_opi_cpm))
    moved = F.lit(params.shift_share) * F.col("vri_minutes") * (F.col("vri_cpm") - F.col("opi_cpm"))
    return agg.withColumns({"vri_cpm": vri_cpm, "opi_cpm": opi_cpm}).withColumn(
        "shift_saving", F.when(F.col("vri_minutes") > 0, F.greatest(F.lit(0.0), moved)).otherwise(F.lit(0.0)))


def scenario_rate_caps(baseline: DataFrame, params: ScenarioParams = ScenarioParams()) -> DataFrame:
    """Savings if VRI and OPI cost per minute were capped at their targets."""
    return scenario_figures(baseline, params).select(
        F.col("caps_saving").alias("saving"), "total_cost",
        pct_or_zero(F.col("caps_saving"), F.col("total_cost")).alias("pct_of_cost"))


def scenario_modality_shift(baseline: DataFrame, params: ScenarioParams = ScenarioParams()) -> DataFrame:
    """Savings if a share of VRI minutes moved to phone at the phone cost per minute."""
    return scenario_figures(baseline, params).select(
        "vri_minutes", "vri_cpm", "opi_cpm", F.col("shift_saving").alias("saving"),
        pct_or_zero(F.col("shift_saving"), F.col("total_cost")).alias("pct_of_cost"))


def opportunity_register(baseline: DataFrame, params: ScenarioParams = ScenarioParams()) -> DataFrame:
    """Register of both scenarios plus their plain (overlapping) total."""
    savings = {"rate_normalization": F.col("caps_saving"), "modality_shift": F.col("shift_saving"),
               "total": F.col("caps_saving") + F.col("shift_saving")}
    rows = scenario_figures(baseline, params).select("total_cost", F.inline(F.array(*[
        F.struct(F.lit(name).alias("scenario"), saving.alias("period_impact")) for name, saving in savings.items()])))
    return rows.select("scenario", "period_impact",
                       pct_or_zero(F.col("period_impact"), F.col("total_cost")).alias("pct_of_cost"),
                       F.col("total_cost").alias("total_actual_cost"))
