"""Monthly baseline maintained from a stream of extracted lines.

Each micro-batch is one load for :func:`ledgerline.streaming.merge.apply_loads`
(keyed by the batch id), so a batch replayed after a restart is skipped by
the ledger and nothing is counted twice. The stream's own checkpoint
records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import CALL_LINES
from ledgerline.streaming.merge import apply_loads, stored_baseline


def start_baseline_stream(spark: SparkSession, source_dir: str, state_root: str,
                          checkpoint_dir: str, service_answers: DataFrame,
                          files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    lines = (spark.readStream.schema(CALL_LINES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_loads(spark, state_root, batch.withColumn("load_id", F.lit(f"batch-{batch_id:08d}")),
                    service_answers)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, source_dir: str, state_root: str, checkpoint_dir: str,
               service_answers: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Consume everything available, then return the stored baseline."""
    query = start_baseline_stream(spark, source_dir, state_root, checkpoint_dir, service_answers,
                                  files_per_batch)
    query.awaitTermination()
    return stored_baseline(spark, state_root)
