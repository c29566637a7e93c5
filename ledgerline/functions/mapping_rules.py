"""The ordered keyword rules that map one sheet's headers to canonical fields.

A small pure-Python helper over a header list (tens of entries); Spark
applies it to the per-sheet header table with ``mapInPandas``.
"""

from __future__ import annotations

#: Canonical fields in mapping order, each with its header keywords in order.
FIELD_KEYWORDS = [
    ("date", ["date", "call date", "invoice date", "service date", "job date", "start date",
              "year-month", "month", "period"]),
    ("language", ["language", "lang", "source language", "target language"]),
    ("minutes", ["duration", "minutes", "min", "qty", "quantity", "billable time",
                 "connect time (minutes:seconds)", "minuteswithtpd"]),
    ("charge", ["total charge", "amount", "total", "line total", "extended price",
                "chargeswithtpd", "charges", "cost", "total cost"]),
    ("rate", ["rate", "unit price", "price"]),
    ("modality", ["service line", "service type", "modality", "product"]),
]
FIELDS = [f for f, _ in FIELD_KEYWORDS]
WHITESPACE = " \t\n\r\f\u000b"


def clean_header(text: str) -> str:
    """Outer white space removed, lower-cased, newline -> space, '.' removed."""
    return text.strip(WHITESPACE).lower().replace("\n", " ").replace(".", "")


def keyword_mapping(headers: list[str], known: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """(field, header) pairs in field order.

    ``known`` fields keep their given header; each other field takes a
    header that no field has yet.
    """
    clean = [clean_header(h) for h in headers]
    picks = {field: headers.index(header) for field, header in (known or {}).items()}
    taken = set(picks.values())

    def first(match) -> int | None:
        for i, c in enumerate(clean):
            if i not in taken and match(c):
                return i
        return None

    for field, keywords in FIELD_KEYWORDS:
        if field in picks:
            continue
        i = first(lambda c: c in keywords)
        if i is None:
            i = first(lambda c: any(k in c for k in keywords))
        if i is not None:
            picks[field] = i
            taken.add(i)
    if "minutes" not in picks:
        i = first(lambda c: "connect" in c and "time" in c)
        if i is None:
            i = first(lambda c: "min billed" in c)
        if i is not None:
            picks["minutes"] = i
            taken.add(i)
    if "charge" not in picks:
        i = first(lambda c: "charges" in c)
        if i is not None:
            picks["charge"] = i
            taken.add(i)
    return [(f, headers[picks[f]]) for f in FIELDS if f in picks]
