from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import TextIndex, build_directory, drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, key string, row string"
ROWS = [(1, "a b", "x", None), (2, "a b", "y", "r"), (3, None, None, None), (4, "", "z", None),
        (5, "a b ", "x", None), (6, "ä" * 50_000, "x", None), (7, "ä" * 50_000, "x", None),
        (7, "ä" * 50_000, "x", None), (None, "only", "x", None), (9, "A b", "x", None)]


def test_each_row_names_the_largest_id_of_its_text(spark):
    found = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i or 0))
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_one_row_of_each_text_stays_with_its_columns(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [2, 4, 5, 7, None, 9]))
    assert kept.where("doc_id = 2").head().row == "r"


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    # Three quarters of the keys start with the same two bits.
    keys = spark.range(4000).select(F.expr(
        "case when id % 4 = 0 then xxhash64(id) else shiftrightunsigned(xxhash64(id), 2) end").alias("key"))
    depth, directory = build_directory(keys, bucket_keys=500)
    assert len(directory) == 2 ** depth and directory == sorted(directory)
    prefix = F.shiftrightunsigned("key", 64 - depth).cast("int") + 1
    held = keys.groupBy(F.element_at(F.lit(directory), prefix)).count().collect()
    assert max(r["count"] for r in held) <= 500
    assert max(directory) + 1 < len(directory)


def test_small_buckets_give_the_same_result(spark):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000).cast("string").alias("text"))
    few = exact_duplicates(documents, bucket_keys=50)
    assert few.where("group_size = 3 and keep_id = 2000 + doc_id % 1000").count() == 3000
    kept = drop_exact_duplicates(documents, bucket_keys=50)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(2000, 3000))


def test_entries_lie_in_the_bucket_of_their_key(spark):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000).cast("string").alias("text"))
    entries = TextIndex(documents, "doc_id", "text", bucket_keys=50).entries()
    # Buckets are ranges of keys, read as unsigned numbers.
    ranges = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min(F.lpad(F.hex("key"), 16, "0")).alias("low"),
        F.max(F.lpad(F.hex("key"), 16, "0")).alias("high")).orderBy("bucket").collect()
    assert len(ranges) >= 20 and max(r.n for r in ranges) <= 50 and sum(r.n for r in ranges) == 1000
    assert all(before.high < after.low for before, after in zip(ranges, ranges[1:]))
