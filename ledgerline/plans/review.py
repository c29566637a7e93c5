"""The review of uncertain column mappings, from one run to the next.

A run queues the mappings it is unsure of. A reviewer approves, edits or
rejects them, and the next run reads the files with what was approved. The
queue is a stored table that only grows; all changes go through
:func:`~ledgerline.sources.state.update_version`, so that runs and reviews
can save at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import file_name, vendor_key
from ledgerline.operators import learning as lg
from ledgerline.operators import mapping as mp
from ledgerline.operators.intake import SHEET
from ledgerline.plans.file_run import MappingRun
from ledgerline.schemas import MAPPING_QUEUE
from ledgerline.session import materialize, new_output_dir
from ledgerline.sources.state import read_latest, update_version
from ledgerline.sources.tables import Tables

#: Confidences from which a mapping needs no review.
SURE_FIELDS = 0.75
SURE_DATA = 0.70


def unsure_sheets(mapping: MappingRun) -> DataFrame:
    """Queue entry of each sheet whose mapping is below one of the confidences, with the gate's decision.

    The entry id follows from the place of the sheet, so a sheet that is
    queued again has the same one.
    """
    headers = mapping.run.headers
    unsure = (F.col("field_confidence") < SURE_FIELDS) | (F.col("data_confidence") < SURE_DATA)
    columns = headers.select(*SHEET, F.transform("headers", lambda s: s["h"]).alias("columns"))
    return (mapping.gate.where(unsure).join(mapping.final, SHEET).join(columns, SHEET)
            .join(mp.columns_signature(headers), SHEET).select(
                *SHEET, "decision", F.xxhash64(*SHEET).alias("entry_id"), F.current_timestamp().alias("queued_at"),
                vendor_key(F.col("file_path")).alias("vendor"), file_name("file_path").alias("file_name"),
                F.col("signature").alias("columns_signature"), "columns", "mapping", "field_confidence", "data_confidence"))


def add_entries(queue: DataFrame, entries: DataFrame) -> DataFrame:
    """``queue`` with the entries it does not hold yet; its own entries and their reviews stay."""
    new = entries.join(queue.select("entry_id"), "entry_id", "left_anti")
    return queue.select(*MAPPING_QUEUE.names).unionByName(
        new.select(*[c for c in MAPPING_QUEUE.names if c in entries.columns]), allowMissingColumns=True)


def store_entries(entries: DataFrame, root: str) -> DataFrame:
    """Add entries to the queue below ``root`` and return the stored queue."""
    return update_version(entries.sparkSession, root, MAPPING_QUEUE, lambda queue: add_entries(queue, entries))


def store_reviews(reviews: DataFrame, root: str) -> DataFrame:
    """Enter reviews (``entry_id, review, edited_mapping``) into the stored queue.

    ``review`` is approve, edit or reject. There is one review for each
    entry; entries without one keep what they have.
    """
    given = reviews.select("entry_id", F.col("review").alias("_review"), F.col("edited_mapping").alias("_edited"))

    def enter(queue: DataFrame) -> DataFrame:
        reviewed = F.col("_review").isNotNull()
        return queue.join(given, "entry_id", "left").withColumns({
            "reviewed_at": F.when(reviewed, F.current_timestamp()).otherwise(F.col("reviewed_at")),
            "edited_mapping": F.when(reviewed, F.col("_edited")).otherwise(F.col("edited_mapping")),
            "review": F.coalesce("_review", "review")}).select(*MAPPING_QUEUE.names)

    return update_version(reviews.sparkSession, root, MAPPING_QUEUE, enter)


def known_mappings(registry: DataFrame, root: str) -> DataFrame:
    """The registry entries a run starts from: those given and the approved mappings of the stored queue."""
    return lg.reviewed_registry(registry, read_latest(registry.sparkSession, root, MAPPING_QUEUE))


def worklist(queue: DataFrame, unsure: DataFrame, rows: DataFrame) -> DataFrame:
    """What waits for review per registry key, and how many data lines it holds back.

    ``queue`` is the stored queue, ``unsure`` this run's entries in it and
    ``rows`` the data lines of all selected sheets. Entries of earlier runs
    are counted one by one, also where they repeat a proposal.
    """
    key = F.concat_ws("::", "vendor", "columns_signature").alias("registry_key")
    older = queue.where("review is null").join(unsure.select("entry_id"), "entry_id", "left_anti").groupBy(key).agg(
        F.count(F.lit(1)).alias("older_entries"))
    lines = rows.join(unsure.where("decision = 'skip'").select(*SHEET), SHEET, "left_semi").groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("lines"))
    sheets = unsure.join(lines, SHEET, "left").groupBy(key).agg(
        F.count(F.lit(1)).alias("sheets"), F.count_if(F.col("decision") == "skip").alias("skipped_sheets"),
        F.sum("lines").alias("skipped_lines"))
    return older.join(sheets, "registry_key", "full").select(
        "registry_key", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("older_entries", "sheets", "skipped_sheets", "skipped_lines")])


def review_worklist(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Queue what a run over the vendor files is unsure of and list what waits for review."""
    root = state_root or new_output_dir(spark, "review-queue")
    store_entries(Tables(spark, tables_dir).mapping_queue, root)
    mapping = MappingRun.from_tables(spark, tables_dir)
    unsure = materialize(unsure_sheets(mapping))
    return worklist(store_entries(unsure, root), unsure, mapping.run.rows)
