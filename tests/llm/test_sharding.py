from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import sharding as sh

SCHEMA = "doc_id long, text string, source string, lang string, shard string"


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = sh.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(1)
    assert set(steps) == {1}


def corpus(spark):
    rows = [(i, "w" * (i % 90), f"src{i % 7}", ["en", "de", None][i % 3], "x") for i in range(1000)]
    rows += [(5, "w" * 5, None, "en", None)] * 2 + [(None, None, "src1", "fr", "x"), (2000, "é" * 99_999, None, None, "x")]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_names_that_start_alike_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(sh, "BLOCK_NAMES", 7)
    names = [f"https://host{n:03}.example" for n in range(100) for _ in range(1 if n else 50)] + [None] * 30
    steps = sh.name_steps(spark.createDataFrame([(n,) for n in names], "name string"), 31)
    ordered = sorted(n for n in names if n)
    numbers = {name: 1 + ordered.index(name) * 31 // len(ordered) for name in ordered}
    assert steps == sorted((min(n for n in numbers if numbers[n] == step), step) for step in set(numbers.values()))
    assert sh.name_steps(spark.createDataFrame([(None,)], "name string"), 31) == []


def test_one_source_lies_in_few_shards(spark):
    rows = [(i, "w" * (i % 90), f"https://host{i % 8}.example", None, None) for i in range(1600)]
    found = sh.assign_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    sources = defaultdict(set)
    for row in found:
        sources[row.shard].add(row.doc_id % 8)
    assert sum(map(len, sources.values())) / 16 < 4


def test_shards_are_even_and_without_gaps(spark):
    documents, rows = corpus(spark)
    found = sh.assign_shards(documents).collect()
    sizes = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == sizes
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sh.assign_shards(documents.repartition(9)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_fewer_rows_than_shards(spark):
    documents, _ = corpus(spark)
    found = sh.assign_shards(documents.limit(5)).collect()
    assert len({r.shard for r in found}) == 5 and {r.slot for r in found} == {0}
    assert sh.assign_shards(documents.limit(0)).count() == 0


def test_written_shards_hold_all_rows_and_few_sources(spark, tmp_path):
    documents, rows = corpus(spark)
    documents = documents.where("doc_id is not null and doc_id != 5")
    sh.write_shards(documents, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.drop("shard").withColumnRenamed("own_shard", "shard").exceptAll(documents).count() == 0 and written.count() == documents.count()
    spread = written.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).head()[0]
    assert spread < 5  # of eight; a random order has all of them in each shard
