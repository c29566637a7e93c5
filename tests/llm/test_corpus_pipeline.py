from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_each_stage_changes_only_what_it_decides(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stages = [stage for _, stage in pipeline.STAGES]
    good = stages[0](spark, documents, folder).cache()
    assert 0 < good.count() < documents.count() and good.exceptAll(documents).count() == 0
    distinct = stages[1](spark, good, folder).cache()
    assert distinct.count() == good.select("text").distinct().count()
    dissimilar = stages[2](spark, distinct, folder).cache()
    assert dissimilar.exceptAll(distinct).count() == 0
    mixed = stages[3](spark, dissimilar, folder).cache()
    assert mixed.columns == documents.columns and mixed.schema == documents.schema
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    before, after = (t.agg(F.sum(words)).head()[0] for t in (dissimilar, mixed))
    assert abs(before - after) <= dissimilar.select("source").distinct().count()
    encoded = stages[4](spark, mixed, folder)
    assert encoded.count() == mixed.count()


def test_run_gives_digests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert pipeline.run(spark, folder).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
