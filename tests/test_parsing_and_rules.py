"""Column parsers, service rules and header keyword rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.mapping_rules import keyword_mapping
from ledgerline.functions.parsing import parse_amount, parse_sheet_date
from ledgerline.functions.service import rule_class
from ledgerline.functions.text import vendor_key

DATES = [
    ("2024-01", dt.date(2024, 1, 1)),
    ("01/15/2024 10:30", dt.date(2024, 1, 15)),
    ("1/5/2024", dt.date(2024, 1, 5)),
    ("2024/03/09", dt.date(2024, 3, 9)),
    ("15-Jan-24", dt.date(2024, 1, 15)),
    ("15-jan-75", dt.date(1975, 1, 15)),
    ("January 15, 2024", None),
    ("2024-02-30", None),
    ("2024-13", None),
    (" 2024-01-01", None),
    ("TBD", None),
    ("", None),
]

AMOUNTS = [
    ("$1,234.50", 1234.5), ("5 min", 5.0), ("5 minutes", 0.0), ("5:30", 5.5),
    ("1:05:30", 65.5), ("", 0.0), ("abc", 0.0), ("-3", -3.0), ("nan", 0.0), ("inf", 0.0),
    ("1_000", 0.0), ("1:2:3:4", 0.0), ("a:30", 0.0), ("1e2", 100.0), (None, 0.0),
]


def test_parse_sheet_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = {r.t: r.d for r in df.select("t", parse_sheet_date("t").alias("d")).collect()}
    assert got == {t: d for t, d in DATES}


def test_parse_amount(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [(r.t, r.v) for r in df.select("t", parse_amount("t").alias("v")).collect()]
    assert sorted(got, key=repr) == sorted(AMOUNTS, key=repr)


@pytest.mark.parametrize("text,expected", [
    ("Video-less call", "VRI"), ("  PHONE - audio ", "OPI"), ("F2F", "OnSite"),
    ("Document translation", "Translation"), ("misc", "UNKNOWN"), (None, "UNKNOWN"),
    ("Interpretation Services", "OPI"), ("Travel time", "OnSite"),
])
def test_service_rules(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(rule_class(F.col("t")).alias("c")).first()
    assert row.c == expected


@pytest.mark.parametrize("name,expected", [
    ("inbox/2024/Juniper 2024-06 p000n00007.csv", "Juniper"),
    ("inbox/2023/Cedar_Lingo-2023-12 p000n00012.xlsx", "CedarLingo"),
    ("readme_000_3.txt", "readme0003.txt"),
])
def test_vendor_key(spark, name, expected):
    row = spark.createDataFrame([(name,)], "f string").select(vendor_key(F.col("f")).alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("headers,expected", [
    (["Service Date", "Language", "Duration", "Total Charge", "Rate", "Call ID"],
     {"date": "Service Date", "language": "Language", "minutes": "Duration",
      "charge": "Total Charge", "rate": "Rate"}),
    (["Year-Month", "Lang", "MinuteswithTPD", "ChargeswithTPD", "Service Type"],
     {"date": "Year-Month", "language": "Lang", "minutes": "MinuteswithTPD",
      "charge": "ChargeswithTPD", "modality": "Service Type"}),
    (["Invoice Date", "Target Language", "Qty", "Extended Price", "Unit Price", "Product"],
     {"date": "Invoice Date", "language": "Target Language", "minutes": "Qty",
      "charge": "Extended Price", "rate": "Unit Price", "modality": "Product"}),
    # 'min' matches inside 'Admin Fee' and the date header is taken first.
    (["Job Date", "Interpreter", "Source Language", "Admin Fee", "Amount", "Notes"],
     {"date": "Job Date", "language": "Source Language", "minutes": "Admin Fee", "charge": "Amount"}),
    ([], {}),
])
def test_keyword_mapping_rules(headers, expected):
    assert dict(keyword_mapping(headers)) == expected


def test_keyword_mapping_never_reuses_a_column():
    mapping = dict(keyword_mapping(["Date", "Total", "Charges"]))
    assert mapping == {"date": "Date", "charge": "Total"}
    assert len(set(mapping.values())) == len(mapping)
