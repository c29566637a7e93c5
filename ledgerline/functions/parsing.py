"""Parsing of date and amount texts from vendor files, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_, strip_ws

#: A decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: English month abbreviations in calendar order, for the d-Mon-yy format.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def to_number(text: Column) -> Column:
    """The text read as a decimal number, null when it is not one."""
    return F.when(text.rlike(NUMBER_RE), text.try_cast("double"))


def without_signs(text: Column) -> Column:
    """The text without dollar signs and commas."""
    return F.replace(F.replace(text, F.lit("$"), F.lit("")), F.lit(","), F.lit(""))


def parse_sheet_date(value: Column | str) -> Column:
    """Date from a vendor date text by the fixed format list.

    t = text before the first space, trimmed. ``yyyy-mm`` gives the first
    of the month; otherwise the first of yyyy-m-d, m/d/yyyy, yyyy/m/d and
    d-Mon-yy (yy below 69 is 20yy, else 19yy) that reads t as a real date.
    """
    t = strip_ws(F.substring_index(col_(value), " ", 1))
    year_first = r"^[0-9]{4}(-[0-9]{2}|([-/])[0-9]{1,2}\2[0-9]{1,2})$"
    month_first = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
    day_first = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                F.lower(F.substring_index(F.substring_index(t, "-", 2), "-", -1)))
    yy = F.right(t, F.lit(2)).try_cast("int")
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)

    # A cast reads yyyy-mm and yyyy-m-d, so each text is matched once and put into that order.
    def dashed(text: Column) -> Column:
        return F.replace(text, F.lit("/"), F.lit("-"))

    return (F.when(t.rlike(year_first), dashed(t).try_cast("date"))
            .when(t.rlike(month_first),
                  F.concat_ws("-", F.right(t, F.lit(4)), dashed(F.substring_index(t, "/", 2))).try_cast("date"))
            .when(t.rlike(day_first) & (month_no > 0),
                  F.concat_ws("-", year.cast("string"), month_no.cast("string"), F.substring_index(t, "-", 1))
                  .try_cast("date")))


def parse_amount(value: Column | str) -> Column:
    """Number from an amount or duration text; anything unparsable is 0.0.

    '$', ',' and 'min' are removed and the rest trimmed. ``a:b`` is a + b/60
    and ``h:m:s`` is h*60 + m + s/60 (a part that is not a number gives 0);
    otherwise the text must be a plain decimal number.
    """
    s = strip_ws(without_signs(F.replace(col_(value), F.lit("min"), F.lit(""))))
    parts = F.split(s, ":")
    n = F.size(parts)

    def num(i: int) -> Column:
        return to_number(strip_ws(parts.getItem(i)))

    two = num(0) + num(1) / 60.0
    three = num(0) * 60.0 + num(1) + num(2) / 60.0
    value_ = (F.when(s.contains(":") & (n == 2), F.coalesce(two, F.lit(0.0)))
              .when(s.contains(":") & (n == 3), F.coalesce(three, F.lit(0.0)))
              .otherwise(F.coalesce(to_number(s), F.lit(0.0))))
    return F.when(col_(value).isNull(), F.lit(0.0)).otherwise(value_)
