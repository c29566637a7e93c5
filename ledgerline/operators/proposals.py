"""Mappings proposed from outside and outside checks of the mappings found by rules.

Both arrive as one row per field under the registry key of a sheet (vendor
and header signature). The newest proposal or check of a key counts. All
work after that is per-sheet map expressions over joins on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.mapping_rules import FIELDS
from ledgerline.operators.intake import SHEET

DEFAULT_CONFIDENCE = 0.8
MIN_FIELD_CONFIDENCE = 0.5
MIN_FIELDS = 3


def latest_proposals(proposals: DataFrame) -> DataFrame:
    """Newest proposal per registry key: proposed header and confidence by field.

    A missing confidence counts as 0.8. Of several rows for one field the
    last (by ``proposal_id``) counts.
    """
    value = F.struct("proposal_id", F.col("column_name").alias("column"),
                     F.coalesce("confidence", F.lit(DEFAULT_CONFIDENCE)).alias("confidence"))
    return _newest(proposals, "proposed_at", value, "proposed")


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Newest check per registry key: verdict and confidence by field ('overall' for the whole)."""
    return _newest(verdicts, "answered_at", F.struct("verdict_id", "ok", "confidence"), "verdict")


def _newest(rows: DataFrame, time: str, value, name: str) -> DataFrame:
    # One row per field and time first, so that repeated rows do not add up.
    fields = rows.groupBy("registry_key", time, "field").agg(F.max(value).alias("_v"))
    answers = fields.groupBy("registry_key", time).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "_v"))).alias(name))
    return answers.groupBy("registry_key").agg(F.max_by(name, time).alias(name))


def proposal_merge(sheets: DataFrame, proposals: DataFrame) -> DataFrame:
    """Keep proposed fields that are canonical, name a sheet header and are confident enough.

    ``sheets`` holds the registry key and header texts of each sheet.
    Fields below a confidence of 0.5 are dropped; the proposal is accepted
    when at least three fields remain.
    """
    known = F.array(*[F.lit(f) for f in FIELDS])
    kept = F.map_filter("proposed", lambda field, p: F.array_contains(known, field)
                        & F.coalesce(F.array_contains("_texts", p["column"]), F.lit(False))
                        & (p["confidence"] >= MIN_FIELD_CONFIDENCE))
    out = sheets.join(latest_proposals(proposals), "registry_key").withColumn("_kept", kept)
    accepted = F.size("_kept") >= MIN_FIELDS
    return out.select(*SHEET, "registry_key", F.size("proposed").alias("proposed_fields"),
                      F.size("_kept").alias("kept_fields"), accepted.alias("accepted"),
                      F.when(accepted, F.transform_values("_kept", lambda _, p: p["column"])).alias("mapping"))


def proposal_verdict(mappings: DataFrame, sheets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every mapped field of the checked sheets, with whether it stays.

    A field goes when its check rejects it with a confidence of 0.5 or
    more, and all fields go when the mapping as a whole is rejected so. The
    whole takes the mean confidence of its fields when it has none. Fields
    without a check, or with an undecided one, stay.
    """
    checked = mappings.join(sheets.select(*SHEET, "registry_key"), SHEET).join(
        latest_verdicts(verdicts), "registry_key")
    scores = F.filter(F.map_values(F.map_filter("verdict", lambda field, _: field != "overall")),
                      lambda v: v["confidence"].isNotNull())
    mean = F.when(F.size(scores) > 0,
                  F.aggregate(scores, F.lit(0.0), lambda total, v: total + v["confidence"]) / F.size(scores))
    whole = F.col("verdict")["overall"]
    whole_rejected = F.coalesce(~whole["ok"] & (F.coalesce(whole["confidence"], mean) >= MIN_FIELD_CONFIDENCE),
                                F.lit(False))
    fields = checked.select(*SHEET, "verdict", whole_rejected.alias("_whole"),
                            F.explode("mapping").alias("field", "column"))
    own = F.col("verdict")[F.col("field")]
    rejected = F.coalesce(~own["ok"] & (own["confidence"] >= MIN_FIELD_CONFIDENCE), F.lit(False))
    return fields.select(
        *SHEET, "field", "column", own["ok"].alias("ok"), own["confidence"].alias("confidence"),
        (~F.col("_whole") & ~rejected).alias("kept"),
        F.when(F.col("_whole"), "sheet rejected").when(rejected, "field rejected").alias("reason"))


def without_rejected(mappings: DataFrame, verdict: DataFrame) -> DataFrame:
    """The mappings without the fields that an outside check rejects."""
    rejected = verdict.where(~F.col("kept")).groupBy(*SHEET).agg(F.collect_set("field").alias("_rejected"))
    stays = F.map_filter("mapping", lambda field, _: ~F.array_contains("_rejected", field))
    return mappings.join(rejected, SHEET, "left").select(
        *SHEET, F.when(F.col("_rejected").isNull(), F.col("mapping")).otherwise(stays).alias("mapping"))
