"""Live counts of findings per run and severity from a stream of run events.

Events delivered twice are dropped with streaming de-duplication on
``event_id`` (exact: the state store remembers every id seen); the
aggregate is kept in the state store and each trigger rewrites the
small result table (runs x severities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_sum
from ledgerline.schemas import RUN_EVENTS


def start_run_monitor(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, available_now: bool = True):
    events = (spark.readStream.schema(RUN_EVENTS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    findings = events.where(F.col("kind") == "finding").dropDuplicates(["event_id"])
    counts = findings.groupBy("run_id", "severity").agg(
        F.count(F.lit(1)).alias("findings"), exact_sum("dollar_impact").alias("impact"),
        F.max("ts").alias("last_ts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_monitor(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).select("run_id", "severity", "findings", "impact", "last_ts")
