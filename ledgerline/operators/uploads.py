"""Uploads that repeat another file under a new name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_uploads(sheet_lines: DataFrame) -> DataFrame:
    """Files that hold exactly the lines of another file, with their original.

    A file's content is summed up as its line count and the sums of the
    four quarters of each line's SHA-256, so lines are never gathered and
    their stored order does not matter. The original of a group is the
    file with the shortest path, then the first by bytes.
    """
    digest = F.sha2(F.to_json(F.struct("sheet", "line_no", "cells")), 256)
    quarters = [F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17, 33, 49)]
    files = sheet_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(q).alias(f"_sum{i}") for i, q in enumerate(quarters)])
    content = ["lines", *[f"_sum{i}" for i in range(len(quarters))]]
    groups = files.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(F.length("file_path").alias("length"), "file_path"))["file_path"].alias("original"))
    copies = files.join(groups.where("copies > 1"), content).where("file_path != original")
    return copies.select("file_path", "original", "copies", "lines")
