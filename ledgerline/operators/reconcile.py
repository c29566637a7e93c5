"""Reconciliation of bottom-up line totals with billed invoice totals.

Invoice totals are found in raw sheet lines: a cell with an invoice-total
label is followed (row by row, left to right, rows padded to the sheet's
widest line) by up to nine cells that may hold the amount. Lines are
addressed through their position index in the sheet, so the look-ahead is
an equi-join on (sheet, line index), never a scan of a whole sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.numbers import exact_sum
from ledgerline.functions.parsing import to_number
from ledgerline.functions.text import contains_any, strip_ws, vendor_key
from ledgerline.operators.intake import SHEET, line_index

#: Cell texts that label an invoice total.
TOTAL_LABELS = ["total amount due", "grand total", "total charges", "invoice total",
                "amount due", "net amount"]
#: Sheet-name words that mark a summary sheet.
SUMMARY_SHEET_WORDS = ["invoice", "summary", "total", "billing"]
LOOK_AHEAD = 9
MIN_AMOUNT = 5.0
TOLERANCE_PCT = 2.0
MATERIALITY = [("Planning Materiality", 2.0), ("Performance Materiality", 1.5),
               ("Trivial Threshold", 0.5)]


def _is_label(x):
    return x.isNotNull() & contains_any(F.lower(strip_ws(x)), TOTAL_LABELS)


def invoice_candidates(sheet_lines: DataFrame) -> DataFrame:
    """Amounts above the minimum found after invoice-total labels."""
    lines = line_index(sheet_lines.select(*SHEET, "line_no", "cells"))
    widths = lines.groupBy(*SHEET).agg(F.max(F.size("cells")).alias("width"))
    label_lines = lines.where(F.exists("cells", _is_label))
    labels = (label_lines.select(*SHEET, "idx", F.posexplode("cells").alias("col", "text"))
              .where(_is_label(F.col("text")))
              .join(widths, SHEET)
              .select(*SHEET, "width", (F.col("idx") * F.col("width") + F.col("col")).alias("label_pos")))
    targets = labels.select(*SHEET, "width", "label_pos",
                            F.explode(F.sequence(F.lit(1), F.lit(LOOK_AHEAD))).alias("cell_offset"))
    targets = targets.select(
        *SHEET, "label_pos", "cell_offset",
        F.floor((F.col("label_pos") + F.col("cell_offset")) / F.col("width")).alias("idx"),
        ((F.col("label_pos") + F.col("cell_offset")) % F.col("width")).cast("int").alias("_col"))
    hits = targets.join(lines.select(*SHEET, "idx", "cells"), [*SHEET, "idx"])
    text = strip_ws(F.regexp_replace(F.try_element_at("cells", F.col("_col") + 1), r"\$|,", ""))
    amount = to_number(text)
    usable = text.isNotNull() & (text != "") & (F.lower(text) != "nan")
    found = hits.select(*SHEET, "label_pos", "cell_offset", F.when(usable, amount).alias("amount"))
    summary = contains_any(F.lower(F.col("sheet")), SUMMARY_SHEET_WORDS)
    return found.where(F.col("amount").isNotNull() & ~F.isnan("amount")
                       & (F.abs("amount") != float("inf")) & (F.col("amount") > MIN_AMOUNT)).select(
        *SHEET, vendor_key(F.col("file_path")).alias("vendor_key"), F.col("label_pos").cast("long"),
        F.col("cell_offset").cast("int"), "amount", summary.alias("summary_sheet"))


def billed_totals(candidates: DataFrame) -> DataFrame:
    """Billed total per vendor by the ordered best-amount rule.

    Labels are visited in (file, sheet, position) order; for each, the
    first candidate above the best so far (or any candidate on a summary
    sheet) becomes the best. So labels before a vendor's last summary label
    do not matter, and after it the best is never below the first amount of
    any label passed. Labels that cannot raise it by that bound, taken per
    file, are left out; the few others are folded in order.
    """
    place = F.struct("file_path", "sheet", "label_pos")
    labels = candidates.groupBy("vendor_key", *SHEET, "label_pos", "summary_sheet").agg(
        F.array_sort(F.collect_list(F.struct("cell_offset", "amount"))).alias("cands"),
        F.max("amount").alias("_largest"))
    last = labels.where("summary_sheet").groupBy("vendor_key").agg(F.max(place).alias("_last"))
    after = labels.join(last, "vendor_key", "left").where(F.col("_last").isNull() | (place >= F.col("_last")))
    files = after.groupBy("vendor_key", "file_path").agg(F.max(F.col("cands")[0]["amount"]).alias("_first"))
    earlier = Window.partitionBy("vendor_key").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    bounds = files.select("vendor_key", "file_path", F.coalesce(F.max("_first").over(earlier), F.lit(0.0)).alias("_bound"))
    raising = after.join(bounds, ["vendor_key", "file_path"]).where("summary_sheet or _largest > _bound")
    per_vendor = raising.groupBy("vendor_key").agg(F.array_sort(F.collect_list(
        F.struct("file_path", "sheet", "label_pos", "summary_sheet", "cands"))).alias("labels"))
    start = F.struct(F.lit(0.0).alias("best"), F.lit(False).alias("set"))

    def visit(acc, label):
        pick = F.try_element_at(F.filter(label["cands"], lambda c: (c["amount"] > acc["best"])
                                         | label["summary_sheet"]), F.lit(1))
        return F.when(pick.isNull(), acc).otherwise(
            F.struct(pick["amount"].alias("best"), F.lit(True).alias("set")))

    folded = per_vendor.select("vendor_key", F.aggregate("labels", start, visit).alias("_r"))
    return folded.where(F.col("_r.set")).select("vendor_key", F.col("_r.best").alias("billed"))


def vendor_comparison(clean: DataFrame, billed: DataFrame) -> DataFrame:
    """Unrounded per-vendor totals, billed amount, variance and status."""
    calc = clean.groupBy(vendor_key(F.col("source_file")).alias("vendor_key")).agg(
        exact_sum("charge").alias("calculated"), exact_sum("minutes").alias("minutes"),
        F.count(F.lit(1)).alias("records"))
    joined = calc.join(billed, "vendor_key", "left").withColumn(
        "billed", F.coalesce(F.col("billed"), F.lit(0.0)))
    variance = F.col("calculated") - F.col("billed")
    pct = F.when(F.col("billed") > 0, F.try_divide(variance, F.col("billed")) * 100.0).otherwise(0.0)
    status = (F.when(F.col("billed") == 0, "NO_INVOICE_FOUND")
              .when(F.abs(pct) > TOLERANCE_PCT, "DISCREPANCY").otherwise("MATCH"))
    return joined.select("vendor_key", "calculated", "minutes", "records", "billed",
                         variance.alias("variance"), pct.alias("variance_pct"), status.alias("status"))


def _round2(c):
    return F.round(F.col(c).cast("decimal(24,6)"), 2).cast("double")


def reconcile_vendors(comparison: DataFrame) -> DataFrame:
    return comparison.select("vendor_key", _round2("calculated").alias("calculated"), "minutes",
                             "records", _round2("billed").alias("billed"),
                             _round2("variance").alias("variance"),
                             _round2("variance_pct").alias("variance_pct"), "status")


def reconcile_summary(comparison: DataFrame) -> DataFrame:
    agg = comparison.agg(
        F.coalesce(F.bool_or(F.col("status") != "MATCH"), F.lit(False)).alias("_alert"),
        F.coalesce(F.sum(F.abs(F.col("calculated") - F.col("billed"))), F.lit(0.0)).alias("total_variance"),
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(F.col("status") == "NO_INVOICE_FOUND").alias("vendors_missing"),
        F.count_if(F.col("status") == "DISCREPANCY").alias("vendors_discrepant"))
    return agg.select(F.when(F.col("_alert"), "ALERT").otherwise("OK").alias("overall"),
                      "total_variance", "vendors", "vendors_missing", "vendors_discrepant")


def materiality(totals: DataFrame, summary: DataFrame) -> DataFrame:
    """Absolute variance against three materiality thresholds of total spend."""
    spark = totals.sparkSession
    levels = spark.createDataFrame(MATERIALITY, "threshold_name string, pct double")
    total_cost = totals.select("total_cost").scalar()
    total_variance = summary.select("total_variance").scalar()
    threshold = total_cost * F.col("pct") / 100.0
    return levels.where(total_cost != 0).select(
        "threshold_name", "pct", threshold.alias("threshold"), total_variance.alias("total_variance"),
        F.when(total_variance > threshold, "EXCEEDED").otherwise("WITHIN").alias("status"))
