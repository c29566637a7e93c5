"""Language names that the known-language list lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum
from ledgerline.functions.text import strip_ws
from ledgerline.operators.profiles import KNOWN_LANGUAGES


def unknown_languages(clean: DataFrame) -> DataFrame:
    """Usage and spend of clean lines per language that is not a known name as a whole."""
    lines = clean.select(strip_ws("language").alias("spelling"), "minutes", "charge")
    named = lines.withColumn("language", F.lower("spelling")).where(~F.col("language").isin(KNOWN_LANGUAGES))
    # Spellings are few; summing them up first keeps a hot language from one task.
    spellings = named.groupBy("language", "spelling").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("minutes").alias("minutes"), exact_sum("charge").alias("cost"))
    return spellings.groupBy("language").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"),
        exact_sum("minutes").alias("minutes"), exact_sum("cost").alias("cost"))
