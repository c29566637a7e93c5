"""Column mapping of selected sheets to the canonical fields.

Header lists are per-sheet arrays, so the greedy one-column-per-field
rules are evaluated as higher-order array expressions on each sheet row:
no shuffle, no Python. Column profiles explode the header -> value maps
and aggregate per (sheet, column).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import mapping_rules

from ledgerline.functions.mapping_rules import FIELDS
from ledgerline.functions.mapping_rules import keyword_mapping as keyword_mapping_rules
from ledgerline.functions.parsing import parse_amount, parse_sheet_date, to_number, without_signs
from ledgerline.functions.text import clean_header, file_name, strip_ws, vendor_key
from ledgerline.operators.intake import SHEET, first_lines, kept_lines

#: Date shapes counted by the date-likeness score (full match).
DATE_SHAPES = [
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}[\s\S]*",
    r"[0-9]{2}/[0-9]{2}/[0-9]{4}",
    r"[0-9]{2}/[0-9]{2}/[0-9]{4}\s+[0-9]{2}:[0-9]{2}[\s\S]*",
    r"[0-9]{4}/[0-9]{2}/[0-9]{2}",
    r"[0-9]{4}-[0-9]{2}",
    r"[0-9]{2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})",
    r"[A-Za-z]{3}\s+[0-9]{1,2},?\s+[0-9]{4}",
    r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}",
]
DATE_SHAPE_RE = "^(" + "|".join(f"(?:{p})" for p in DATE_SHAPES) + ")$"


def header_texts(sheet_lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Distinct non-null cells of the selected sheets' header lines, as written, with their clean form."""
    lines = selected.select(*SHEET, F.col("header_line").alias("line_no"))
    raw = kept_lines(sheet_lines).join(lines, [*SHEET, "line_no"]).select(
        F.explode("cells").alias("header")).where("header is not null")
    return raw.distinct().select("header", clean_header(F.col("header")).alias("clean"))


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


MAPPED_SCHEMA = "file_path string, sheet string, field string, column string, how string"

# The Python workers receive the header rules with the function itself
# (pickled by value), so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(mapping_rules)


def _map_headers(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            known = dict(zip(row.hint_fields, row.hint_columns))
            for field, column in keyword_mapping_rules(list(row.texts), known):
                how = "hint" if field in known else "keyword"
                out.append((row.file_path, row.sheet, field, column, how))
        yield pd.DataFrame(out, columns=["file_path", "sheet", "field", "column", "how"])


def named_columns(headers: DataFrame, hints: DataFrame | None = None) -> DataFrame:
    """Fields mapped by header text: learned hints first, then the keyword rules.

    ``how`` tells which of the two ('hint' or 'keyword'). The per-sheet
    header table has one row per selected sheet; the ordered rules run on
    it in Arrow batches.
    """
    texts = headers.select(*SHEET, F.transform("headers", lambda s: s["h"]).alias("texts"))
    none = F.array().cast("array<string>")
    if hints is None:
        known = texts.select("*", none.alias("hint_fields"), none.alias("hint_columns"))
    else:
        per_sheet = hints.groupBy(*SHEET).agg(F.collect_list(F.struct("field", "column")).alias("_hints"))
        known = texts.join(per_sheet, SHEET, "left").select(
            *SHEET, "texts", F.coalesce("_hints.field", none).alias("hint_fields"),
            F.coalesce("_hints.column", none).alias("hint_columns"))
    return known.mapInPandas(_map_headers, MAPPED_SCHEMA)


def keyword_mapping(headers: DataFrame) -> DataFrame:
    """One row per (sheet, field) that the keyword rules map, with the header text."""
    return named_columns(headers).drop("how")


def mapping_by_sheet(headers: DataFrame, columns: DataFrame) -> DataFrame:
    """(sheet, mapping map field -> header) for every selected sheet."""
    pairs = columns.groupBy(*SHEET).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "column"))).alias("_m"))
    empty = F.create_map().cast("map<string,string>")
    return (headers.select(*SHEET).join(pairs, SHEET, "left")
            .select(*SHEET, F.coalesce("_m", empty).alias("mapping")))


def field_confidence(mappings: DataFrame) -> DataFrame:
    m = F.col("mapping")
    core = sum((F.when(m[f].isNotNull(), 1).otherwise(0) for f in ("date", "language", "minutes")),
               F.lit(0))
    conf = (core + F.when(m["charge"].isNotNull(), 1).otherwise(0)) / 4.0
    return mappings.select(*SHEET, F.size(F.map_keys(m)).cast("int").alias("fields"),
                           conf.cast("double").alias("field_confidence"))


def columns_signature(headers: DataFrame) -> DataFrame:
    """Order-free SHA-256 signature of the header set of each sheet."""
    forms = F.array_sort(F.transform("headers", lambda s: F.lower(strip_ws(s["h"]))))
    return headers.select(*SHEET, F.substring(F.sha2(F.array_join(forms, "|"), 256), 1, 16)
                          .alias("signature"))


def column_values(rows: DataFrame) -> DataFrame:
    """Non-null (sheet, column, line_no, value) cells of the sheet rows."""
    cells = rows.select(*SHEET, "line_no", F.explode("raw").alias("column", "value"))
    return cells.where(F.col("value").isNotNull())


def profile_date(rows: DataFrame, headers: DataFrame, sample: int = 100) -> DataFrame:
    """Share of the first ``sample`` non-null values of each column that look like dates."""
    values = column_values(rows)
    first = first_lines(values, sample, [*SHEET, "column"])
    t = strip_ws(F.col("value"))
    token = F.split(t, " ", 2).getItem(0)
    match = t.rlike(DATE_SHAPE_RE) | token.rlike(DATE_SHAPE_RE)
    agg = first.groupBy(*SHEET, "column").agg(F.count(F.lit(1)).alias("n"),
                                               F.count_if(match).alias("hits"))
    all_columns = headers.select(*SHEET, F.explode("headers").alias("hdr")).select(
        *SHEET, F.col("hdr.h").alias("column"))
    out = all_columns.join(agg, [*SHEET, "column"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select(*SHEET, "column", n.cast("int").alias("sample_size"),
                      F.when(n > 0, F.col("hits") / n).otherwise(F.lit(0.0)).alias("date_score"))


def mapped_cells(rows: DataFrame, mappings: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct non-null cell texts of columns mapped to any of ``fields``."""
    pairs = mappings.select(*SHEET, F.explode("mapping").alias("field", "column")).where(
        F.col("field").isin(fields))
    cells = column_values(rows).join(pairs, [*SHEET, "column"])
    return cells.select(F.col("value").alias("text")).distinct()


def parse_date_cells(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    texts = mapped_cells(rows, mappings, ["date"])
    return texts.select("text", parse_sheet_date(F.col("text")).alias("parsed"))


def parse_amount_cells(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    texts = mapped_cells(rows, mappings, ["minutes", "charge", "rate"])
    return texts.select("text", parse_amount(F.col("text")).alias("value"))


#: Clean header texts of the vendor's own call number.
CALL_REF_HEADERS = ["call id", "session id"]


def standardize_sheets(rows: DataFrame, mappings: DataFrame, with_call_ref: bool = False) -> DataFrame:
    """Canonical records from mapped sheet rows; vendor comes from the file name.

    ``with_call_ref`` adds the vendor's call number, which tells calls apart
    that are alike in everything else.
    """
    usable = mappings.where(F.col("mapping")["date"].isNotNull()
                            & F.col("mapping")["language"].isNotNull())
    modality = F.when(F.col("_no_modality"), F.lit("UNKNOWN")).otherwise(strip_ws("_modality"))
    numbered = F.map_filter("raw", lambda header, value: clean_header(header).isin(CALL_REF_HEADERS)
                            & value.isNotNull())
    call_ref = [strip_ws(_first(F.map_values(numbered))).alias("call_ref")] if with_call_ref else []
    # Cells are columns of their own, so that each is looked up once and not for every step of its parsing.
    cells = mapped_values(rows.join(usable, SHEET), F.col("line_no"),
                          F.col("mapping")["modality"].isNull().alias("_no_modality"), *call_ref)
    # Inlined from a struct, so that the filter below uses the parsed values and does not parse again.
    parsed = F.struct(parse_sheet_date("_date").alias("date"), strip_ws("_language").alias("language"),
                      modality.alias("modality"), parse_amount("_minutes").alias("minutes"),
                      parse_amount("_charge").alias("charge"))
    out = cells.select(
        *SHEET, "line_no", file_name(F.col("file_path")).alias("source_file"),
        vendor_key(F.col("file_path")).alias("vendor"), F.inline(F.array(parsed)),
        *(["call_ref"] if with_call_ref else []))
    out = out.withColumn("rate_per_minute", F.when(F.col("minutes") > 0,
                                                   F.try_divide(F.col("charge"), F.col("minutes")))
                         .otherwise(F.lit(0.0)))
    lang = F.col("language")
    return out.where(F.col("date").isNotNull() & lang.isNotNull() & (lang != "")
                     & (F.lower(lang) != "nan"))


def mapped_values(joined: DataFrame, *more: Column) -> DataFrame:
    """The cells of sheet rows joined with their mapping, one column ``_<field>`` per canonical field."""
    m, raw = F.col("mapping"), F.col("raw")
    return joined.select(*SHEET, *more, *[
        F.when(m[field].isNotNull(), raw[m[field]]).alias(f"_{field}") for field in FIELDS])


def first_cells(rows: DataFrame, mappings: DataFrame, sample: int = 50) -> DataFrame:
    """Mapped cells of the first ``sample`` rows per sheet, with what can be read of date and charge."""
    m = F.col("mapping")
    has_all = m["minutes"].isNotNull() & m["rate"].isNotNull() & m["charge"].isNotNull()
    cells = mapped_values(first_lines(rows, sample).join(mappings, SHEET), has_all.alias("_has_all"))
    return cells.select("*", parse_sheet_date("_date").isNotNull().alias("_date_read"),
                        to_number(strip_ws(without_signs(F.col("_charge")))).alias("_amount"))


def value_counts(cells: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Present and well-formed values per field, as aggregates over the returned cells."""
    text = F.replace("_minutes", F.lit(","), F.lit(""))
    # A text that ends with a digit has no unit behind it.
    minutes_text = F.when(F.right(text, F.lit(1)).between("0", "9"), text).otherwise(
        F.regexp_replace(text, r"(?i)\s*(min|minutes?)$", ""))
    cells = cells.select("*", strip_ws("_language").alias("_lang"),
                         to_number(strip_ws(minutes_text)).alias("_minutes_num"))
    lang, minutes_num = F.col("_lang"), F.col("_minutes_num")
    checks = {
        "date": F.col("_date_read"),
        "language": (lang != "") & (F.lower(lang) != "nan"),
        "minutes": minutes_num.isNotNull() & (minutes_num >= 0),
        "charge": F.col("_amount").isNotNull(),
    }
    aggs = []
    for field, ok in checks.items():
        present = F.col(f"_{field}").isNotNull()
        aggs += [F.count_if(present).alias(f"n_{field}"), F.count_if(present & ok).alias(f"ok_{field}")]
    return cells, aggs


def data_confidence(rows: DataFrame, mappings: DataFrame, sample: int = 50) -> DataFrame:
    """Mean share of well-formed values over the first ``sample`` rows per sheet."""
    cells, counts = value_counts(first_cells(rows, mappings, sample))
    return confidence_of_counts(cells.groupBy(*SHEET).agg(*counts), mappings)


def confidence_of_counts(per_sheet: DataFrame, mappings: DataFrame) -> DataFrame:
    """Mean share of well-formed values from the counts per sheet."""
    ratios = [F.when(F.col(f"n_{f}") > 0, F.col(f"ok_{f}") / F.col(f"n_{f}"))
              for f in ("date", "language", "minutes", "charge")]
    present = F.filter(F.array(*ratios), lambda x: x.isNotNull())
    scored = per_sheet.select(*SHEET, present.alias("_r"))
    out = mappings.select(*SHEET).join(scored, SHEET, "left")
    count = F.coalesce(F.size("_r"), F.lit(0))
    mean = F.when(count > 0, F.aggregate("_r", F.lit(0.0), lambda a, x: a + x) / count)
    return out.select(*SHEET, count.cast("int").alias("ratios"),
                      F.coalesce(mean, F.lit(0.0)).alias("data_confidence"))


def registry_keys(headers: DataFrame, signatures: DataFrame) -> DataFrame:
    """Registry key (vendor and header signature) and header texts of each selected sheet."""
    return headers.join(signatures, SHEET).select(
        *SHEET, F.transform("headers", lambda s: s["h"]).alias("_texts"),
        F.concat_ws("::", vendor_key(F.col("file_path")), F.col("signature")).alias("registry_key"))


def registry_lookup(headers: DataFrame, signatures: DataFrame, current_registry: DataFrame) -> DataFrame:
    """Learned mapping per selected sheet by vendor and header signature."""
    sheets = registry_keys(headers, signatures)
    reg = current_registry.select("registry_key", F.col("mapping").alias("_m"))
    joined = sheets.join(reg, "registry_key", "left")
    found = F.col("_m").isNotNull()
    fits = (F.forall(F.map_values("_m"), lambda v: F.array_contains(F.col("_texts"), v))
            & F.forall(F.map_keys("_m"), lambda k: F.array_contains(_lit_array(FIELDS), k)))
    valid = found & F.coalesce(fits, F.lit(False))
    return joined.select(*SHEET, "registry_key", found.alias("found"), valid.alias("valid"),
                         F.when(valid, F.col("_m")).alias("mapping"))


def vendor_hints(headers: DataFrame, patterns: DataFrame) -> DataFrame:
    """Learned vendor preferences applied to selected sheets.

    Per field: the preferred header when the sheet has exactly that text,
    else the first header (in position order) whose clean form was learned.
    """
    sheets = headers.select(
        *SHEET, vendor_key(F.col("file_path")).alias("vendor"),
        F.transform("headers", lambda s: F.struct(s["h"].alias("h"), clean_header(s["h"]).alias("c")))
        .alias("_cols"))
    joined = sheets.join(patterns.select("vendor", "field", "preferred_column", "learned_headers"), "vendor")
    texts = F.transform("_cols", lambda s: s["h"])
    preferred = F.when(F.array_contains(texts, F.col("preferred_column")), F.col("preferred_column"))
    learned = _first(F.filter("_cols", lambda s: F.array_contains(F.col("learned_headers"), s["c"])))["h"]
    out = joined.select(*SHEET, "field",
                        F.coalesce(preferred, learned).alias("column"),
                        F.when(preferred.isNotNull(), "preferred").when(learned.isNotNull(), "learned")
                        .alias("how"))
    return out.where(F.col("column").isNotNull())


def file_line_id() -> Column:
    """Id of a line of an uploaded file, from its place in the file."""
    return F.xxhash64("file_path", "sheet", "line_no")


def canonical_lines(standardized: DataFrame) -> DataFrame:
    """Standardised sheet rows (with their call numbers) in the shape of extracted call lines.

    Lets the line stages (service class, duplicates, quality, baseline) run
    unchanged on data that came in through spreadsheet intake.
    """
    return standardized.select(
        file_line_id().alias("line_id"), "source_file", "sheet",
        F.col("line_no").alias("row_no"), "vendor", F.col("date").alias("call_date"),
        F.lit(None).cast("timestamp").alias("call_start"), F.lit(None).cast("timestamp").alias("call_end"),
        "language", F.col("modality").alias("service_text"), "minutes", "charge",
        "call_ref", F.lit(None).cast("timestamp").alias("loaded_at"))
