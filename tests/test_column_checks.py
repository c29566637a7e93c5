"""Hand-worked rows for column scores, cross-field checks, service wordings and file lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import classifier, mapping, profiles

ROWS = "file_path string, sheet string, line_no int, raw map<string,string>"
MAPPINGS = "file_path string, sheet string, mapping map<string,string>"


def rows(spark, *cells):
    return spark.createDataFrame([("inbox/2024/acme.csv", "csv", n, c) for n, c in enumerate(cells)], ROWS)


def test_currency_amounts_count_their_decimals(spark):
    # Made-up amounts: half of them far too large, so that the boosts show.
    data = rows(spark, *[{"Total": "$5.00"}] * 4, *[{"Total": "$20000.00"}] * 6)
    score = profiles.profile_numeric(profiles.column_profiles(data)).head()
    # 0.4 in range, 0.3 for the currency sign, 0.1 for two decimals; the mean is above 500.
    assert score.charge_score == pytest.approx(0.8)


def test_cross_field_leaves_unreadable_charges_out(spark):
    line = {"Min": "10", "Rate": "2", "Cost": "20", "Lang": "Spanish", "Date": "2024-01-02"}
    data = rows(spark, line, line | {"Cost": "n/a", "Lang": "Spanish (Mexico)"}, line | {"Cost": "99"})
    mapped = spark.createDataFrame([("inbox/2024/acme.csv", "csv", {
        "minutes": "Min", "rate": "Rate", "charge": "Cost", "language": "Lang", "date": "Date"})], MAPPINGS)
    found = profiles.cross_field(data, mapped).head()
    assert found.consistency == 0.5 and found.date_share == 1.0
    assert found.language_share == pytest.approx(2 / 3)


def test_cells_are_looked_up_once_per_line(spark):
    mapped = spark.createDataFrame([("inbox/2024/acme.csv", "csv", {"minutes": "Min", "rate": "Rate"})], MAPPINGS)
    checks = [profiles.cross_field(rows(spark, {"Min": "10"}), mapped), mapping.data_confidence(rows(spark, {"Min": "10"}), mapped)]
    for found in checks:
        assert found._jdf.queryExecution().optimizedPlan().toString().count("[minutes]") <= 3


def test_known_names_inside_a_language_text(spark):
    texts = ["Spanish", " lao ", "Laos", "Spanish (Mexico)", "Sign Languages", "12.50", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        profiles.language_value_score(F.col("text"))).collect()
    assert [score for score, in found] == [1.0, 1.0, 0.0, 0.8, 0.8, 0.0, 0.0, 0.0]


def test_wordings_without_words_get_the_likeliest_class(spark):
    known = spark.createDataFrame([("phone call", "OPI"), ("phone line", "OPI"), ("video", "VRI"), ("??", "UNKNOWN"),
                                   ("電話", "UNKNOWN")], "service_text string, modality string")
    found = {r.service_text: r.predicted for r in classifier.classify_unknown(known).collect()}
    assert found == {"??": "OPI", "電話": "OPI"}


def test_file_lines_keep_their_call_number(spark):
    line = {"Date": "2024-01-02", "Lang": "Spanish", "Call ID": " 17 "}
    mapped = spark.createDataFrame([("inbox/2024/acme.csv", "csv", {"date": "Date", "language": "Lang"})], MAPPINGS)
    std = mapping.standardize_sheets(rows(spark, line, line | {"Call ID": "18"}, {**line, "Call ID": None}), mapped, True)
    refs = [r.call_ref for r in mapping.canonical_lines(std).orderBy("row_no").collect()]
    assert refs == ["17", "18", None]
    assert "call_ref" not in mapping.standardize_sheets(rows(spark, line), mapped).columns


def test_numbers_without_decimals_do_not_hide_long_ones(spark):
    # Made-up durations: half are whole, half have three decimals; only the latter count.
    data = rows(spark, *[{"Qty": "500"}] * 4, *[{"Qty": "5.125"}] * 4)
    score = profiles.profile_numeric(profiles.column_profiles(data)).head()
    assert score.minutes_score == pytest.approx(0.5 * 0.7)


TYPES = "file_path string, sheet string, column string, inferred_type string, confidence double"
SHARES = "file_path string, sheet string, column string, date_share double, numeric_share double, language_share double"
SHEET = ("inbox/2024/acme.csv", "csv")


def test_free_columns_fill_fields_by_their_type(spark):
    headers = spark.createDataFrame([(*SHEET, [(name,) for name in ("Day", "A", "B", "C", "D")])],
                                    "file_path string, sheet string, headers array<struct<h: string>>")
    types = spark.createDataFrame([(*SHEET, *row) for row in [
        ("Day", "date", 0.9), ("A", "charge", 0.8), ("B", "charge", 0.8), ("C", "date", 0.99), ("D", "minutes", 0.1),
    ]], TYPES)
    mapped = spark.createDataFrame([(*SHEET, {"date": "Day"})], MAPPINGS)
    fills = profiles.type_fill(mapped, types, headers)
    # A tie goes to the left column, a mapped field keeps its column, a weak type fills nothing.
    assert [(r.field, r.column) for r in fills.collect()] == [("charge", "A")]
    assert profiles.filled_mappings(mapped, fills).head().mapping == {"date": "Day", "charge": "A"}


def test_mapped_columns_must_hold_what_their_field_says(spark):
    mapped = spark.createDataFrame([(*SHEET, {
        "date": "Day", "minutes": "Length", "charge": "Sum", "language": "Tongue", "rate": "Empty"})], MAPPINGS)
    types = spark.createDataFrame([(*SHEET, *row) for row in [
        ("Day", "unknown", 0.0), ("Length", "language", 0.95), ("Sum", "charge", 0.9), ("Tongue", "unknown", 0.0),
    ]], TYPES)
    shares = spark.createDataFrame([(*SHEET, *row) for row in [
        ("Day", 0.0, 0.0, 0.0), ("Length", 0.0, 1.0, 0.0), ("Sum", 0.0, 1.0, 0.0), ("Tongue", 0.0, 0.0, 0.0)]], SHARES)
    pruned = profiles.mapping_prune(mapped, types, shares)
    assert {r.field: r.reason for r in pruned.collect()} == {
        "date": "dates do not parse", "minutes": "inferred type differs", "charge": None,
        "language": "languages not recognised", "rate": None}
    assert profiles.pruned_mappings(mapped, pruned).head().mapping == {"charge": "Sum", "rate": "Empty"}


def test_sheet_cells_are_parsed_once_per_line(spark):
    mapped = spark.createDataFrame([(*SHEET, {"date": "Day", "language": "Tongue"})], MAPPINGS)
    found = mapping.standardize_sheets(rows(spark, {"Day": "2024-02-29", "Tongue": "Thai"}, {"Day": "2023-02-29", "Tongue": "Thai"}), mapped)
    # Once to leave out sheets without a date column, then to look the cell up.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("[date]") <= 4
    assert [(str(r.date), r.modality, r.minutes, r.rate_per_minute) for r in found.collect()] == [("2024-02-29", "UNKNOWN", 0.0, 0.0)]


def test_shares_are_taken_of_mapped_columns_only(spark):
    # Made-up cells; a learned hint gave one column to two fields.
    data = rows(spark, {"Day": "2024-01-02", "Sum": "$1,000", "Note": "x", "Tongue": "Thai"},
                {"Day": "soon", "Sum": "5", "Note": "y", "Tongue": None})
    mapped = spark.createDataFrame([(*SHEET, {
        "date": "Day", "charge": "Sum", "rate": "Sum", "minutes": "Day", "language": "Tongue"})], MAPPINGS)
    found = {r.column: (r.date_share, r.numeric_share, r.language_share)
             for r in profiles.column_ratios(data, mapped).collect()}
    assert found == {"Day": (0.5, 0.0, None), "Sum": (None, 1.0, None), "Tongue": (None, None, 1.0)}
