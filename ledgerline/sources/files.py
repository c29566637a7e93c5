"""Read a folder of uploaded CSV files into the sheet-lines shape.

Each record of a ``.csv`` file becomes one row ``(file_path, sheet='csv',
line_no, cells)``. Quoted cells may hold line breaks, so a file is read as
one stream by one task; different files are read in parallel. An empty
cell is null, and blank lines are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.intake import line_index


def _decoded_path(uri):
    """File URI with percent-escapes decoded ('+' stays a plus sign)."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Records as ``width`` text columns; ``_record`` has the text of those with another number of cells."""
    schema = ", ".join([*[f"c{i} string" for i in range(width)], "_record string"])
    return (spark.read.schema(schema).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.[cC][sS][vV]").option("multiLine", True).option("escape", '"')
            .option("columnNameOfCorruptRecord", "_record").csv(folder))


def _record_cells():
    """Number of cells of a record's text: its commas outside quotes and one."""
    return F.length(F.regexp_replace(F.regexp_replace("_record", '"[^"]*"', ""), "[^,]", "")) + 1


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet lines of every ``.csv`` file below ``folder`` (any case of the extension).

    A first pass finds the widest record, which sets the columns of the second.
    """
    # Spark gives a record's text only beside a parsed column.
    widest, _ = _records(spark, folder, 1).agg(F.max(_record_cells()), F.count("c0")).head()
    width = widest or 1
    cells = F.array(*[F.when(F.col(f"c{i}") != "", F.col(f"c{i}")) for i in range(width)])
    records = _records(spark, folder, width).select(
        _decoded_path(F.col("_metadata.file_path")).alias("file_path"), F.lit("csv").alias("sheet"),
        F.slice(cells, 1, F.coalesce(_record_cells(), F.lit(width))).alias("cells"),
        F.monotonically_increasing_id().alias("_seq"))
    return line_index(records, order="_seq").select(
        "file_path", "sheet", F.col("idx").cast("int").alias("line_no"), "cells")


def list_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` with its size and whether intake takes it.

    Reads only file metadata: the binary-file source is projected to path
    and length, so the contents are never loaded.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select(_decoded_path(F.col("path")).alias("file_path"), "length"))
    name = F.substring_index(F.col("file_path"), "/", -1)
    lower = F.lower(name)
    kept = (lower.endswith(".xlsx") | lower.endswith(".xls") | lower.endswith(".csv")) & ~name.startswith("~$")
    return files.select("file_path", "length", kept.alias("kept"))


def import_rate_card(spark: SparkSession, path: str) -> DataFrame:
    """A rate-card CSV (Vendor, Modality, Language, Rate_Per_Minute) in the rate_card shape.

    ``line_no`` is the line of the file, so later lines replace earlier ones
    when the current card is derived. Header names are matched
    case-insensitively; an unreadable rate is null.
    """
    lines = read_csv_folder(spark, path)
    header = lines.where(F.col("line_no") == 0).select(
        "file_path", F.transform("cells", lambda c: F.lower(F.trim(c))).alias("_h"))
    body = lines.where(F.col("line_no") > 0).join(header, "file_path")

    def cell(name: str):
        return F.try_element_at(F.col("cells"), F.array_position("_h", name).cast("int"))

    return body.select(F.col("line_no").cast("long").alias("line_no"), cell("vendor").alias("vendor"),
                       cell("modality").alias("modality"), cell("language").alias("language"),
                       cell("rate_per_minute").try_cast("double").alias("rate_per_minute"))
