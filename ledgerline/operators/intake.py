"""Intake of raw vendor spreadsheet lines.

Input is one row per line of one sheet of one uploaded file
(``file_path, sheet, line_no, cells``). The stages profile each sheet from
its first lines, find the header line, pick the sheets that hold
transactions and turn their data lines into header -> value maps.

Ordering within a sheet never relies on one task seeing a whole sheet:
:func:`line_index` numbers lines through fixed-size line-number buckets,
so every window partition holds at most ``BUCKET_LINES`` lines, and
:func:`first_lines` drops all but the first lines before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.text import contains_any, file_name, strip_ws

SHEET = ["file_path", "sheet"]
BUCKET_LINES = 4096
PREVIEW_LINES = 100

#: Data lines whose cells one task sorts, about.
TASK_ROWS = 50_000

#: Words that raise a sheet's transaction score (+1 each when present).
SCORE_KEYWORDS = ["language", "date", "minutes", "duration", "session", "call", "charge",
                  "amount", "interpreter", "service"]
#: Invoice phrases that lower the score (-2 each when present).
INVOICE_PHRASES = ["total new charges", "bill to:", "remit to:", "thank you for",
                   "invoice summary", "payment due"]
#: Words that mark a header cell.
HEADER_KEYWORDS = ["language", "date", "charge", "amount", "minutes", "duration", "service",
                   "interpreter", "session id", "start time", "call date", "invoice number",
                   "client id", "description", "quantity"]
#: Spreadsheet and CSV file extensions taken in by intake.
KEPT_EXTENSIONS = [".xlsx", ".xls", ".csv"]


def file_listing(sheet_lines: DataFrame) -> DataFrame:
    """Distinct uploaded files and whether intake takes them."""
    files = sheet_lines.select("file_path").distinct()
    name = file_name(F.col("file_path"))
    lower = F.lower(name)
    kept = F.lit(False)
    for ext in KEPT_EXTENSIONS:
        kept = kept | lower.endswith(ext)
    return files.select("file_path", (kept & ~name.startswith("~$")).alias("kept"))


def kept_lines(sheet_lines: DataFrame) -> DataFrame:
    """Lines of files kept by the listing (a narrow filter on the file name)."""
    name = file_name(F.col("file_path"))
    lower = F.lower(name)
    kept = F.lit(False)
    for ext in KEPT_EXTENSIONS:
        kept = kept | lower.endswith(ext)
    return sheet_lines.where(kept & ~name.startswith("~$"))


def raw_cells(sheet_lines: DataFrame) -> DataFrame:
    """One row per cell position of every kept file (null cells kept)."""
    lines = kept_lines(sheet_lines)
    return lines.select("file_path", "sheet", "line_no",
                        F.posexplode("cells").alias("col_no", "value")).select(
        "file_path", "sheet", "line_no", F.col("col_no").cast("int"), "value")


def line_index(lines: DataFrame, keys: list[str] = SHEET, order: str = "line_no") -> DataFrame:
    """Add ``idx``: 0-based position of each row within ``keys`` by ``order``.

    Rows are grouped in buckets of ``BUCKET_LINES`` consecutive order
    values; a small per-bucket count table gives each bucket its offset,
    and the row number inside a bucket finishes the index. No window ever
    spans more than one bucket of rows.
    """
    b = lines.withColumn("_bucket", F.floor(F.col(order) / BUCKET_LINES))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")
                              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*keys, "_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    inner = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    out = b.join(counts, [*keys, "_bucket"]).withColumn("idx", (F.col("_before") + inner - 1).cast("long"))
    return out.drop("_bucket", "_before")


def first_lines(lines: DataFrame, n: int, keys: list[str] = SHEET, order: str = "line_no") -> DataFrame:
    """The first ``n`` rows within ``keys`` by ``order``, with their 0-based ``idx``.

    Every task keeps its own first rows of each key before the shuffle, so
    no task gets more than ``n`` rows of a key from another. The keys are
    long texts that begin alike, so rows are sorted by their hash first.
    """
    place = F.row_number().over(Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(order))
    return lines.withColumn("_place", place).where(F.col("_place") <= n).withColumn(
        "idx", F.col("_place").cast("long") - 1).drop("_place")


def non_null_cells(cells: Column) -> Column:
    return F.filter(cells, lambda x: x.isNotNull())


def preview(lines: DataFrame, n: int = PREVIEW_LINES) -> DataFrame:
    """The first ``n`` lines (smallest line_no) of each sheet, with ``idx``."""
    return first_lines(lines.select("file_path", "sheet", "line_no", "cells"), n)


def sheet_profile(sheet_lines: DataFrame) -> DataFrame:
    """Per sheet of kept files: preview size, score and header line.

    The preview is at most 100 lines per sheet, so its per-sheet arrays
    are bounded.
    """
    prev = preview(kept_lines(sheet_lines))
    cells_nn = non_null_cells(F.col("cells"))
    header_hits = F.size(F.filter(cells_nn, lambda x: contains_any(F.lower(x), HEADER_KEYWORDS)))
    line_score = header_hits + F.when(F.size(cells_nn) > 3, 1).otherwise(0)
    scored = prev.select(*SHEET, "line_no", "idx", cells_nn.alias("_cells"),
                         line_score.alias("_line_score"))
    best_header = F.max(F.when(F.col("_line_score") >= 2,
                               F.struct(F.col("_line_score"), (-F.col("line_no")).alias("_neg"))))
    agg = scored.groupBy(*SHEET).agg(
        F.count(F.lit(1)).cast("int").alias("preview_lines"),
        F.array_sort(F.collect_list(F.struct("idx", "_cells"))).alias("_ordered"),
        best_header.alias("_hdr"))
    text = F.lower(F.array_join(F.flatten(F.transform("_ordered", lambda s: s["_cells"])), " "))
    score = F.lit(0)
    for kw in SCORE_KEYWORDS:
        score = score + F.when(text.contains(kw), 1).otherwise(0)
    for phrase in INVOICE_PHRASES:
        score = score - F.when(text.contains(phrase), 2).otherwise(0)
    n = F.col("preview_lines")
    score = score + F.when(n > 30, 2).otherwise(0) - F.when(n < 10, 2).otherwise(0)
    return agg.select(
        *SHEET, "preview_lines", score.cast("int").alias("score"),
        (-F.col("_hdr._neg")).cast("int").alias("header_line"),
        F.coalesce(F.col("_hdr._line_score"), F.lit(0)).cast("int").alias("header_score"))


def sheet_score(profile: DataFrame) -> DataFrame:
    return profile.select(*SHEET, "preview_lines", "score")


def header_row(profile: DataFrame) -> DataFrame:
    return profile.select(*SHEET, "header_line", "header_score")


def sheet_class(profile: DataFrame) -> DataFrame:
    score = F.col("score")
    return profile.select(
        *SHEET,
        F.when(score >= 3, "transaction").when(score <= 0, "summary").otherwise("unknown")
        .alias("sheet_type"),
        F.when(score >= 3, 0.7).when(score <= 0, 0.6).otherwise(0.0).alias("confidence"))


def preview_signature(sheet_lines: DataFrame) -> DataFrame:
    """SHA-256 signature of the padded preview under the file and sheet name."""
    prev = preview(kept_lines(sheet_lines))
    agg = prev.groupBy(*SHEET).agg(
        F.max(F.size("cells")).alias("_width"),
        F.array_sort(F.collect_list(F.struct("idx", "cells"))).alias("_ordered"))
    width = F.col("_width")
    padded = F.transform("_ordered", lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
        lambda i: F.when(i <= width, F.coalesce(F.try_element_at(s["cells"], i), F.lit("")))))
    cells = F.filter(F.flatten(padded), lambda x: x.isNotNull())
    body = F.array_join(F.slice(cells, 1, 200), "|")
    text = F.concat_ws("::", file_name(F.col("file_path")), F.col("sheet"), body)
    return agg.select(*SHEET, F.substring(F.sha2(text, 256), 1, 16).alias("signature"))


def data_line_counts(sheet_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines after the header line with at least one non-null cell, per sheet."""
    lines = kept_lines(sheet_lines).where(F.exists("cells", lambda x: x.isNotNull()))
    joined = lines.join(headers.where(F.col("header_line").isNotNull())
                        .select(*SHEET, "header_line"), SHEET)
    return (joined.where(F.col("line_no") > F.col("header_line"))
            .groupBy(*SHEET).agg(F.count(F.lit(1)).alias("data_lines")))


def settled_classes(profile: DataFrame, stored: DataFrame) -> DataFrame:
    """Class of each sheet: the stored one where there is one, else by its score."""
    known = stored.select(*SHEET, F.col("sheet_type").alias("_type"), F.col("confidence").alias("_confidence"))
    return sheet_class(profile).join(known, SHEET, "left").select(
        *SHEET, F.coalesce("_type", "sheet_type").alias("sheet_type"),
        F.when(F.col("_type").isNotNull(), F.col("_confidence")).otherwise(F.col("confidence")).alias("confidence"))


def sheet_select(profile: DataFrame, sheet_lines: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Sheets to load, ranked within each file by score then name.

    ``classes`` are the sheets' classes if they do not follow from the scores alone.
    """
    classes = sheet_class(profile) if classes is None else classes
    counts = data_line_counts(sheet_lines, profile)
    joined = profile.join(classes, SHEET).join(counts, SHEET, "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    # A score of 3 or more makes a sheet a transaction sheet.
    keep = ((F.col("sheet_type") == "transaction") & (F.col("confidence") >= 0.6)
            & F.col("header_line").isNotNull() & (data_lines >= 5))
    kept = joined.where(keep).withColumn("data_lines", data_lines)
    # Sheets of one file: a handful of rows per window partition.
    rank = F.row_number().over(Window.partitionBy("file_path").orderBy(F.col("score").desc(),
                                                                      F.col("sheet").asc()))
    return kept.select(*SHEET, "score", "header_line", "data_lines", rank.cast("int").alias("rank"),
                       (rank == 1).alias("best"))


def intake_report(profile: DataFrame, selected: DataFrame) -> DataFrame:
    classes = sheet_class(profile)
    per_file = profile.groupBy("file_path").agg(F.count(F.lit(1)).alias("sheets_in_file"))
    best = selected.where("best").select("file_path", F.col("sheet").alias("best_sheet"))
    out = profile.join(classes, SHEET).join(per_file, "file_path").join(best, "file_path", "left")
    return out.select(*SHEET, F.when(F.col("score") >= 3, "OK").otherwise("SKIP").alias("status"),
                      "score", "header_line", "sheet_type", "sheets_in_file", "best_sheet")


def sheet_headers(sheet_lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Header cells of each selected sheet: array of (h, pos), first position per text."""
    head = kept_lines(sheet_lines).join(
        selected.select(*SHEET, F.col("header_line").alias("line_no")), [*SHEET, "line_no"])
    raw = F.transform("cells", lambda x, i: F.struct(strip_ws(x).alias("h"), i.alias("pos")))
    named = F.filter(raw, lambda s: s["h"].isNotNull())
    first = F.filter(named, lambda s, j: ~F.exists(F.slice(named, 1, j), lambda t: t["h"] == s["h"]))
    return head.select(*SHEET, F.col("line_no").alias("header_line"), first.alias("headers"))


def sheet_rows(sheet_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines of selected sheets as header -> cell maps."""
    lines = kept_lines(sheet_lines).where(F.exists("cells", lambda x: x.isNotNull()))
    joined = lines.join(headers, SHEET).where(F.col("line_no") > F.col("header_line"))
    raw = F.map_from_arrays(
        F.transform("headers", lambda s: s["h"]),
        F.transform("headers", lambda s: F.try_element_at(F.col("cells"), s["pos"] + 1)))
    return joined.select(*SHEET, "line_no", raw.alias("raw"))


def deal_lines(sheet_lines: DataFrame, selected: DataFrame) -> DataFrame:
    """The lines dealt to tasks of about ``TASK_ROWS`` data lines, for work that sorts their cells.

    There are more tasks the more lines there are, so none needs more memory
    as the table grows. Sheets stay whole, which saves another shuffle; if
    one is too long for a task, all are dealt in buckets of their lines.
    """
    total, longest = selected.agg(F.sum("data_lines"), F.max("data_lines")).first()
    buckets = [F.floor(F.col("line_no") / BUCKET_LINES)] if (longest or 0) > TASK_ROWS else []
    return sheet_lines.repartition(math.ceil((total or 1) / TASK_ROWS), *SHEET, *buckets)


def intake_errors(sheet_lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Files that cannot be read as transaction sheets, with the reason."""
    files = file_listing(sheet_lines)
    loaded = selected.select("file_path").distinct().withColumn("_loaded", F.lit(True))
    name = file_name(F.col("file_path"))
    reason = (F.when(name.startswith("~$"), "office lock file")
              .when(~F.col("kept"), "not a spreadsheet or CSV file")
              .when(F.col("_loaded").isNull(), "no sheet with a header line and five data lines"))
    out = files.join(loaded, "file_path", "left").select("file_path", name.alias("name"),
                                                          reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())
