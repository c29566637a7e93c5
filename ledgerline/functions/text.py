"""Column expressions for text clean-up and file-name rules."""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed by "outer white space" trimming.
WHITESPACE = " \t\n\r\f\u000b"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (null stays null)."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def lower_strip(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def clean_header(c: Column | str) -> Column:
    """Header form used for keyword matching.

    Outer white space removed, lower-cased, newlines turned into spaces and
    every '.' removed.
    """
    text = F.lower(strip_ws(c))
    text = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.replace(text, F.lit("."), F.lit(""))


def file_name(path: Column | str) -> Column:
    """Text after the last '/', or the whole value when there is none."""
    return F.substring_index(col_(path), "/", -1)


def vendor_key(path: Column | str) -> Column:
    """Vendor key of an uploaded file name.

    The part of the name before the first space, then before the first
    '-', with every '_' removed; case is kept and the extension stays when
    neither separator occurs.
    """
    name = file_name(path)
    head = F.substring_index(F.substring_index(name, " ", 1), "-", 1)
    return F.regexp_replace(head, "_", "")


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of the literal ``needles``.

    One pattern, so that ``text`` is worked out once and not for each needle.
    Needles with the same first character share a branch of it.
    """
    branches = groupby(sorted(needles), key=lambda needle: needle[0])
    return text.rlike("|".join(
        re.escape(first) + "(?:" + "|".join(re.escape(needle[1:]) for needle in same) + ")" for first, same in branches))
