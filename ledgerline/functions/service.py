"""Service-class (modality) rules for vendor service wordings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import contains_any, lower_strip

#: Ordered keyword rules: the first class with a keyword occurring anywhere
#: in the lower-cased, trimmed wording wins.
SERVICE_RULES = [
    ("VRI", ["vri", "video", "visual", "ipad", "tablet", "remote"]),
    ("OnSite", ["onsite", "on-site", "face-to-face", "f2f", "in-person", "travel"]),
    ("Translation", ["translation", "document", "written", "localization", "proofread"]),
    ("OPI", ["opi", "phone", "audio", "telephonic", "voice", "interpretation services"]),
]

#: The four classes an external answer may give; anything else is ignored.
SERVICE_CLASSES = ["OPI", "VRI", "OnSite", "Translation"]
UNKNOWN = "UNKNOWN"
ALL_CLASSES = SERVICE_CLASSES + [UNKNOWN]


def rule_class(service_text: Column) -> Column:
    """Class from the ordered keyword rules; null text gives UNKNOWN."""
    text = lower_strip(service_text)
    expr = None
    for cls, keywords in SERVICE_RULES:
        cond = contains_any(text, keywords)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(F.lit(UNKNOWN))
