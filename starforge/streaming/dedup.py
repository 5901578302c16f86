"""Streaming deduplication of the log: each event emitted once, with its first landing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.streaming.events import append_new_events, stored_events
from starforge.streaming.log_stream import read_log_stream, run_available


def run_log_dedup(
    spark: SparkSession, landing_dir: str, store_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each newly landed event to the deduplicated store once.

    Files must land in ascending order of their names for "first landing
    file" to be the least one; copies inside one micro-batch keep the least.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        append_new_events(spark, df, batch_id, store_path)

    query = (
        read_log_stream(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch).trigger(availableNow=True).start()
    )
    run_available(query)


def deduplicated_log(spark: SparkSession, store_path: str) -> DataFrame:
    return stored_events(spark, store_path)
