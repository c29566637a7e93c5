"""Exact removal of repeated texts through an extendible-hash index.

The index is a table in the shared work folder. Its directory maps leading
bits of a 64-bit text hash to buckets: it starts with one bucket and doubles
while a bucket holds more keys than a task should own, so that a directory
entry names a contiguous range of keys. Rows whose key is shared are dealt to
the buckets first; within a bucket, the rows of a key form a chain, whose
entries are told apart by comparing the texts byte for byte. Each bucket's
entries are written by the one task that owns its range, and looked up there.

Equal rows are folded before every shuffle, so a text that makes up a third
of the corpus costs no more than one that occurs twice. Texts travel only
if their hash occurs more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.keyfilter import key_filter, split_rows
from ledgerline.session import new_output_dir

#: Keys that one bucket, and so one task, may hold.
BUCKET_KEYS = 500_000


def build_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[int, list[int]]:
    """Depth of the directory and the bucket of each of its 2**depth entries.

    ``keys`` has one row per distinct hash in ``key``. The directory doubles
    until no bucket is overfull; a bucket that was not split is named by
    several entries. The counts fetched here follow the number of keys
    divided by ``bucket_keys``.
    """
    deepest = (4 * keys.count() // bucket_keys).bit_length() + 4
    filled = {row.prefix: row["count"] for row in
              keys.groupBy(_leading(F.col("key"), deepest).alias("prefix")).count().collect()}

    def held(bits: int, lead: int) -> int:
        width = deepest - bits
        return sum(filled.get(at, 0) for at in range(lead << width, (lead + 1) << width))

    depth, buckets = 0, [(0, 0)]  # of each bucket: how many leading bits it tells apart, and these bits
    while depth < deepest and (overfull := [b for b in buckets if b[0] == depth and held(*b) > bucket_keys]):
        depth += 1
        buckets = [b for b in buckets if b not in overfull] + [
            (bits + 1, 2 * lead + half) for bits, lead in overfull for half in (0, 1)]
    ordered = sorted(buckets, key=lambda b: b[1] << depth - b[0])
    return depth, [number for number, (bits, _) in enumerate(ordered) for _ in range(1 << depth - bits)]


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


class TextIndex:
    """Fingerprints of all rows of a table and the chains of its repeated texts."""

    def __init__(self, documents: DataFrame, id_col: str, text_col: str, bucket_keys: int = BUCKET_KEYS):
        text = F.coalesce(documents[text_col], F.lit(""))
        # The row is packed, so that its columns can have any name.
        self._rows = documents.select(F.struct("*").alias("row"), documents[id_col].alias("id"),
                                      text.alias("text"), F.xxhash64(text).alias("key"))
        self._folder = new_output_dir(documents.sparkSession, "text-index")
        self.fingerprints = self._stored("fingerprints", self._rows.select(
            "id", "key", F.unhex(F.sha2("text", 256)).alias("digest")))
        self._shared = self._stored("shared-keys", self.fingerprints.groupBy("key").count().where("count > 1"))
        self._depth, self._directory = build_directory(self._shared, bucket_keys)
        # Only texts whose hash is shared have to be moved and compared.
        self._chained, self._single = split_rows(self._rows, "key", key_filter(self._shared, "key"))

    def _stored(self, name: str, table: DataFrame) -> DataFrame:
        path = os.path.join(self._folder, name)
        table.write.parquet(path)
        return table.sparkSession.read.parquet(path)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket that the directory names for their key."""
        entry = (_leading(F.col("key"), self._depth) + 1).cast("int")
        return rows.withColumn("bucket", F.element_at(F.lit(self._directory), entry))

    def _chains(self, *found: Column) -> DataFrame:
        """``found`` for each different text of each key that rows share, by bucket.

        Grouping on the text itself compares the bytes of a chain's texts.
        """
        return self._in_buckets(self._chained).groupBy("bucket", "key", "text").agg(*found)

    def entries(self) -> DataFrame:
        """``bucket, key, digest, keep_id, group_size`` of each text found twice or more."""
        chains = self._chains(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        return self._stored("entries", chains.where("group_size > 1").select(
            "bucket", "key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size",
        ).repartition(max(self._directory) + 1, "bucket").sortWithinPartitions("bucket", "key"))

    def look_up(self) -> DataFrame:
        """The fingerprints of all rows with the entry of their text, if it has one."""
        return self._in_buckets(self.fingerprints).join(self.entries(), ["bucket", "key", "digest"], "left")

    def one_of_each(self) -> DataFrame:
        """The rows with one of each text: that with the largest id."""
        largest = F.max_by("row", F.struct(F.col("id")))
        return self._single.select("row.*").unionByName(self._chains(largest.alias("row")).select("row.*"))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per row of ``documents``, saying which of its equal texts stays.

    Returns the id, ``keep_id`` (the largest id with this text),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal if
    identical; null counts as empty. A null id is below all others. Rows
    that repeat an id and its text each count in ``group_size``, and share
    one verdict. An empty table gives no rows; other columns are not read.
    """
    found = TextIndex(documents, id_col, text_col, bucket_keys).look_up()
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``documents`` with one row of each text, the one with the largest id.

    The row keeps all its columns. Null texts equal empty ones, a null id is
    below all others, and of rows with the same id and text one stays.
    """
    return TextIndex(documents, id_col, text_col, bucket_keys).one_of_each()
