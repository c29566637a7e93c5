"""Column profiles of selected sheets and the mapping quality checks built on them.

A column's profile is computed from its first ``SAMPLE`` non-null values in
line order. Scores are conditional aggregates per (sheet, column); the
mapping checks join those small per-column tables to per-sheet mappings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.mapping_rules import FIELD_KEYWORDS
from ledgerline.functions.parsing import parse_amount, parse_sheet_date, to_number, without_signs
from ledgerline.functions.text import clean_header, contains_any, strip_ws, vendor_key
from ledgerline.operators.intake import SHEET, first_lines
from ledgerline.operators.mapping import DATE_SHAPE_RE, column_values, first_cells, mapped_values, value_counts

SAMPLE = 100
TYPES = ["date", "language", "minutes", "charge", "rate"]

#: Language names known to interpreter services (lower case).
KNOWN_LANGUAGES = [
    "spanish", "mandarin", "cantonese", "vietnamese", "korean", "arabic",
    "russian", "portuguese", "french", "haitian creole", "polish", "bengali",
    "japanese", "italian", "urdu", "hindi", "tagalog", "farsi", "persian",
    "albanian", "somali", "swahili", "amharic", "tigrinya", "oromo", "yoruba",
    "burmese", "nepali", "thai", "khmer", "cambodian", "laotian", "lao",
    "indonesian", "malay", "filipino", "cebuano", "ilocano", "hmong",
    "punjabi", "gujarati", "tamil", "telugu", "malayalam", "kannada", "marathi",
    "turkish", "greek", "german", "dutch", "hebrew", "romanian", "ukrainian",
    "serbian", "croatian", "bosnian", "macedonian", "bulgarian", "czech",
    "slovak", "hungarian", "lithuanian", "latvian", "estonian", "finnish",
    "swedish", "norwegian", "danish", "icelandic",
    "asl", "american sign language", "sign language", "dari", "pashto", "kurdish",
    "armenian", "georgian", "azerbaijani", "uzbek", "kazakh", "mongolian",
]


@dataclass(frozen=True)
class MappingChecks:
    """Thresholds of the data-driven mapping checks."""

    min_type_confidence: float = 0.5
    min_date_parse: float = 0.5
    min_numeric_rate: float = 0.5
    min_language_match: float = 0.2
    min_fill_confidence: float = 0.5
    product_tolerance: float = 0.05
    min_final: float = 0.60


def _array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def is_known_language(value: Column) -> Column:
    return F.lower(strip_ws(value)).isin(KNOWN_LANGUAGES)


def language_value_score(value: Column) -> Column:
    """1.0 for a known language, 0.8 when it contains one longer than 3 letters."""
    longer = [k for k in KNOWN_LANGUAGES if len(k) > 3]
    text = F.lower(strip_ws(value))
    # These names have four letters in a row; a search for that leaves out dates and numbers.
    return (F.when(is_known_language(value), F.lit(1.0))
            .when(text.rlike("[a-z]{4}") & contains_any(text, longer), F.lit(0.8)).otherwise(F.lit(0.0)))


def _decimals(num_text: Column) -> Column:
    """Decimals as written: ``5.00`` has two. Null if there are none, which averages leave out."""
    return F.nullif(F.length(F.regexp_extract(num_text, r"\.([0-9]+)", 1)), F.lit(0))


def _minutes_text(value: Column) -> Column:
    text = F.replace(strip_ws(value), F.lit(","), F.lit(""))
    # A text that ends with a digit has no unit behind it.
    return strip_ws(F.when(F.right(text, F.lit(1)).between("0", "9"), text)
                    .otherwise(F.regexp_replace(text, r"(?i)\s*(minutes|min)$", "")))


def _money_text(value: Column) -> Column:
    return strip_ws(without_signs(strip_ws(value)))


def column_sample(rows: DataFrame, n: int = SAMPLE) -> DataFrame:
    """First ``n`` non-null values of every column, in line order."""
    return first_lines(column_values(rows), n, [*SHEET, "column"])


def column_profiles(rows: DataFrame, n: int = SAMPLE) -> DataFrame:
    """Date, language, minutes, charge and rate likeness per (sheet, column)."""
    v, t, mt, ct = (F.col(name) for name in ("value", "_t", "_mt", "_ct"))
    # Texts and numbers are columns of their own, so that each is worked out once.
    sample = column_sample(rows, n).select(*SHEET, "column", strip_ws(v).alias("_t")).select(
        "*", _minutes_text(t).alias("_mt"), _money_text(t).alias("_ct")).select(
        "*", to_number(mt).alias("_m"), to_number(ct).alias("_c"))
    date_hit = t.rlike(DATE_SHAPE_RE) | F.split(t, " ", 2).getItem(0).rlike(DATE_SHAPE_RE)
    m, c = F.col("_m"), F.col("_c")
    currency = t.startswith("$") | F.lower(t).rlike("usd|eur|gbp")
    agg = sample.groupBy(*SHEET, "column").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(date_hit, 1.0).otherwise(0.0)).alias("date_score"),
        F.avg(language_value_score(t)).alias("_lang"),
        F.count(m).alias("_nm"), F.count_if((m >= 0) & (m <= 300)).alias("_m_in"),
        F.avg(m).alias("_m_mean"), F.avg(F.when(m.isNotNull(), _decimals(mt))).alias("_m_dec"),
        F.count(c).alias("_nc"), F.count_if((c >= 0) & (c <= 10000)).alias("_c_in"),
        F.avg(c).alias("_c_mean"), F.avg(F.when(c.isNotNull(), _decimals(ct))).alias("_c_dec"),
        F.count_if(currency).alias("_cur"),
        F.count_if((c >= 0.05) & (c <= 15)).alias("_r_in"), F.stddev_samp(c).alias("_c_std"))
    nm, nc, n_ = F.col("_nm"), F.col("_nc"), F.col("n")
    m_mean, c_mean = F.col("_m_mean"), F.col("_c_mean")
    minutes = F.least(F.lit(1.0), F.col("_m_in") / nm
                      + F.when((m_mean >= 1) & (m_mean <= 60), 0.2)
                      .when((m_mean > 60) & (m_mean <= 120), 0.1).otherwise(0.0))
    minutes = F.when(nm == 0, F.lit(0.0)).otherwise(
        minutes * F.when(F.col("_m_dec") > 2, 0.7).otherwise(1.0))
    charge = (F.col("_c_in") / nc + F.when(F.col("_cur") / n_ > 0.1, 0.3).otherwise(0.0)
              + F.when((c_mean >= 0.1) & (c_mean <= 500), 0.1).otherwise(0.0)
              + F.when((F.col("_c_dec") >= 1.5) & (F.col("_c_dec") <= 2.5), 0.1).otherwise(0.0))
    charge = F.when(nc == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), charge))
    steady = (nc > 5) & (c_mean > 0) & (F.try_divide(F.col("_c_std"), c_mean) < 0.5)
    rate = (F.col("_r_in") / nc + F.when(steady, 0.3).otherwise(0.0)
            + F.when((c_mean >= 0.3) & (c_mean <= 5), 0.2).otherwise(0.0))
    rate = F.when(nc == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), rate))
    return agg.select(*SHEET, "column", F.col("n").cast("int").alias("sample_size"), "date_score",
                      F.least(F.lit(1.0), F.col("_lang")).alias("language_score"),
                      minutes.alias("minutes_score"), charge.alias("charge_score"),
                      rate.alias("rate_score"))


def profile_numeric(profiles: DataFrame) -> DataFrame:
    return profiles.select(*SHEET, "column", "sample_size", "minutes_score", "charge_score", "rate_score")


def profile_language(profiles: DataFrame) -> DataFrame:
    return profiles.select(*SHEET, "column", "sample_size", "language_score")


def column_type(profiles: DataFrame) -> DataFrame:
    """Best of the five scores (ties in type order); unknown below 0.3."""
    scores = [F.col(f"{t}_score") for t in TYPES]
    best = F.greatest(*scores)
    kind = None
    for t, s in zip(TYPES, scores):
        kind = F.when(s == best, F.lit(t)) if kind is None else kind.when(s == best, F.lit(t))
    unknown = (F.col("sample_size") == 0) | (best < 0.3)
    return profiles.select(*SHEET, "column",
                           F.when(unknown, F.lit("unknown")).otherwise(kind).alias("inferred_type"),
                           best.alias("confidence"))


def _header_positions(headers: DataFrame) -> DataFrame:
    return headers.select(*SHEET, F.posexplode("headers").alias("_i", "hdr")).select(
        *SHEET, F.col("hdr.h").alias("column"), F.col("_i").alias("position"))


def type_fill(mappings: DataFrame, types: DataFrame, headers: DataFrame,
              checks: MappingChecks = MappingChecks()) -> DataFrame:
    """Fields left unmapped take the free column of the same inferred type.

    Among free columns whose inferred type is the field and whose
    confidence is above the minimum, the most confident wins (then the
    leftmost). A column has one inferred type, so fills never compete.
    """
    cols = _header_positions(headers).join(types, [*SHEET, "column"])
    used = mappings.select(*SHEET, F.map_values("mapping").alias("_used"), F.col("mapping").alias("_m"))
    cand = (cols.join(used, SHEET)
            .where(~F.array_contains("_used", F.col("column"))
                   & F.col("_m")[F.col("inferred_type")].isNull()
                   & F.col("inferred_type").isin(TYPES)
                   & (F.col("confidence") > checks.min_fill_confidence)))
    best = cand.groupBy(*SHEET, F.col("inferred_type").alias("field")).agg(
        F.max(F.struct("confidence", (-F.col("position")).alias("_neg"), "column")).alias("_b"))
    return best.select(*SHEET, "field", F.col("_b.column").alias("column"),
                       F.col("_b.confidence").alias("confidence"))


def filled_mappings(mappings: DataFrame, fills: DataFrame) -> DataFrame:
    """Mappings with type fills added."""
    extra = fills.groupBy(*SHEET).agg(F.map_from_entries(F.collect_list(F.struct("field", "column")))
                                      .alias("_fill"))
    joined = mappings.join(extra, SHEET, "left")
    return joined.select(*SHEET, F.when(F.col("_fill").isNull(), F.col("mapping"))
                         .otherwise(F.map_concat("mapping", "_fill")).alias("mapping"))


def column_ratios(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Share of all values of each mapped column that are what its field holds.

    That is a date, a number or a known language. The shares that say nothing
    about the column's field are null.
    """
    checks = {
        "date": ("date_share", lambda v: parse_sheet_date(v).isNotNull()),
        "language": ("language_share", is_known_language),
        **{field: ("numeric_share", lambda v: to_number(_money_text(v)).isNotNull())
           for field in ("minutes", "charge", "rate")},
    }
    cells = mapped_values(rows.join(mappings, SHEET))
    shares = cells.groupBy(*SHEET).agg(*[
        F.avg(F.when(F.col(f"_{field}").isNotNull(), F.when(fits(F.col(f"_{field}")), 1.0).otherwise(0.0))).alias(field)
        for field, (_, fits) in checks.items()])
    names = ["date_share", "numeric_share", "language_share"]
    found = F.array(*[F.struct(F.col("mapping")[field].alias("column"), *[
        (F.col(field) if name == share else F.lit(None).cast("double")).alias(name) for name in names])
        for field, (share, _) in checks.items()])
    # Learned hints can give a column to several fields.
    return shares.join(mappings, SHEET).select(*SHEET, F.inline(found)).where("column is not null").groupBy(
        *SHEET, "column").agg(*[F.max(name).alias(name) for name in names])


def mapping_prune(mappings: DataFrame, types: DataFrame, ratios: DataFrame,
                  checks: MappingChecks = MappingChecks()) -> DataFrame:
    """Every mapped field with kept / reason after the data-driven checks."""
    pairs = mappings.select(*SHEET, F.explode("mapping").alias("field", "column"))
    joined = pairs.join(types, [*SHEET, "column"], "left").join(ratios, [*SHEET, "column"], "left")
    keywords = F.create_map(*[x for f, kw in FIELD_KEYWORDS for x in (F.lit(f), _array(kw))])
    exact = F.coalesce(F.array_contains(keywords[F.col("field")], clean_header(F.col("column"))),
                       F.lit(False))
    # A column without values has no shares, which leaves the last three reasons null.
    typ, conf = F.col("inferred_type"), F.coalesce(F.col("confidence"), F.lit(0.0))
    mismatch = (typ.isNotNull() & (typ != F.col("field")) & (typ != "unknown")
                & (conf >= checks.min_type_confidence) & ~exact)
    bad_date = (F.col("field") == "date") & (F.col("date_share") < checks.min_date_parse)
    bad_number = (F.col("field").isin("minutes", "charge", "rate")
                  & (F.col("numeric_share") < checks.min_numeric_rate))
    bad_language = ((F.col("field") == "language")
                    & (F.col("language_share") < checks.min_language_match)
                    & (F.coalesce(typ, F.lit("unknown")) != "language"))
    reason = (F.when(mismatch, "inferred type differs").when(bad_date, "dates do not parse")
              .when(bad_number, "values are not numeric").when(bad_language, "languages not recognised"))
    return joined.select(*SHEET, "field", "column", reason.isNull().alias("kept"), reason.alias("reason"))


def pruned_mappings(mappings: DataFrame, pruned: DataFrame) -> DataFrame:
    kept = pruned.where("kept").groupBy(*SHEET).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "column"))).alias("_k"))
    empty = F.create_map().cast("map<string,string>")
    return (mappings.select(*SHEET).join(kept, SHEET, "left")
            .select(*SHEET, F.coalesce("_k", empty).alias("mapping")))


def consistency_shares(cells: DataFrame, checks: MappingChecks = MappingChecks()) -> tuple[DataFrame, list[Column]]:
    """Minutes x rate against charge, date and language shares, as aggregates over the returned cells."""
    # An amount that cannot be read is null and left out.
    cells = cells.withColumn("_product", parse_amount("_minutes") * parse_amount("_rate"))
    has_all, product, charge = F.col("_has_all"), F.col("_product"), F.col("_amount")
    date, language = F.col("_date"), F.col("_language")
    consistent = F.abs(product - charge) / product <= checks.product_tolerance
    return cells, [
        F.avg(F.when(has_all & (product > 0) & charge.isNotNull(), F.when(consistent, 1.0).otherwise(0.0))).alias("consistency"),
        F.avg(F.when(date.isNotNull(), F.when(F.col("_date_read"), 1.0).otherwise(0.0))).alias("date_share"),
        F.avg(F.when(language.isNotNull(), F.when(is_known_language(language), 1.0).otherwise(0.0)))
        .alias("language_share")]


def cross_field(rows: DataFrame, mappings: DataFrame, checks: MappingChecks = MappingChecks(),
                sample: int = 50) -> DataFrame:
    """Minutes x rate against charge, date and language shares on the first rows."""
    cells, shares = consistency_shares(first_cells(rows, mappings, sample), checks)
    return cross_of_shares(cells.groupBy(*SHEET).agg(*shares), mappings)


def first_row_checks(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """What data_confidence and cross_field need of each sheet's first rows, which are sorted and read once."""
    cells, counts = value_counts(first_cells(rows, mappings))
    cells, shares = consistency_shares(cells)
    return cells.groupBy(*SHEET).agg(*counts, *shares)


def cross_of_shares(per_sheet: DataFrame, mappings: DataFrame) -> DataFrame:
    """Cross-field confidence and issues from the shares per sheet."""
    present = F.filter(F.array("consistency", "date_share", "language_share"), lambda x: x.isNotNull())
    issues = F.array_compact(F.array(
        F.when(F.col("consistency") < 0.7, F.lit("minutes x rate does not match charge")),
        F.when(F.col("date_share") < 0.8, F.lit("dates do not parse")),
        F.when(F.col("language_share") < 0.5, F.lit("languages not recognised"))))
    mean = F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present))
    out = mappings.select(*SHEET).join(per_sheet, SHEET, "left")
    return out.select(*SHEET, "consistency", "date_share", "language_share",
                      F.coalesce(mean, F.lit(1.0)).alias("cross_confidence"),
                      F.coalesce(issues, F.array().cast("array<string>")).alias("issues"))


def mapping_gate(field_conf: DataFrame, data_conf: DataFrame, cross: DataFrame,
                 checks: MappingChecks = MappingChecks()) -> DataFrame:
    """Final confidence min(field, 0.7 data + 0.3 cross) and the load decision."""
    joined = field_conf.join(data_conf, SHEET).join(cross.select(*SHEET, "cross_confidence"), SHEET)
    final = F.when(F.col("ratios") == 0, F.lit(0.0)).otherwise(
        F.least(F.col("field_confidence"),
                F.col("data_confidence") * 0.7 + F.col("cross_confidence") * 0.3))
    return joined.select(*SHEET, "field_confidence", "data_confidence", "cross_confidence",
                         final.alias("final_confidence"),
                         F.when(final < checks.min_final, "skip").otherwise("load").alias("decision"))


def schema_audit(gate: DataFrame, mappings: DataFrame, sources: DataFrame) -> DataFrame:
    """One audit row per sheet: confidences, source, status, mapped columns."""
    m = F.col("mapping")
    joined = gate.join(mappings, SHEET).join(sources, SHEET, "left")

    def col_or_missing(field: str) -> Column:
        return F.coalesce(m[field], F.lit("MISSING"))

    return joined.select(
        *SHEET, "field_confidence", "data_confidence", "cross_confidence", "final_confidence",
        F.coalesce("source", F.lit("heuristic")).alias("source"),
        F.when(F.col("decision") == "load", "Success").otherwise("Skipped").alias("status"),
        F.size(F.map_keys(m)).cast("int").alias("columns_mapped"),
        col_or_missing("date").alias("date_column"), col_or_missing("language").alias("language_column"),
        col_or_missing("minutes").alias("minutes_column"), col_or_missing("charge").alias("cost_column"),
        F.when(F.col("final_confidence") < 0.5, F.to_json(m)).alias("mapping_text"))


def registry_decisions(gate: DataFrame, mappings: DataFrame, headers: DataFrame, signatures: DataFrame,
                       save_field: float = 0.75, save_data: float = 0.70) -> DataFrame:
    """Save or queue each loaded sheet's final mapping."""
    joined = (gate.where(F.col("decision") == "load").join(mappings, SHEET).join(signatures, SHEET)
              .join(headers.select(*SHEET, F.transform("headers", lambda s: s["h"]).alias("columns")), SHEET))
    vendor = vendor_key(F.col("file_path"))
    save = (F.col("field_confidence") >= save_field) & (F.col("data_confidence") >= save_data)
    return joined.select(
        *SHEET, F.concat_ws("::", vendor, F.col("signature")).alias("registry_key"), vendor.alias("vendor"),
        F.col("signature").alias("columns_signature"), "columns", "mapping", "field_confidence",
        "data_confidence", F.when(save, "saved").otherwise("queued").alias("action"))
