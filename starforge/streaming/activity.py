"""Daily active users kept current as log files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans.music import signed_in
from starforge.streaming.log_stream import read_log_stream, run_available


def run_daily_active_pairs(
    spark: SparkSession, landing_dir: str, pairs_path: str, checkpoint: str, allowed_lateness_days: int = 4,
    max_files_per_trigger: int | None = None,
) -> None:
    """Emit each (day, user) pair once, as soon as it is first seen.

    Streaming deduplication on (day, user) with an event-time watermark keeps
    only recent days in state; a pair seen again, even after a restart, is
    dropped.  The Parquet sink appends exactly once per batch.
    """
    stream = read_log_stream(spark, landing_dir, max_files_per_trigger).where(F.col("ts").isNotNull() & signed_in())
    days = stream.select(
        F.date_trunc("day", epoch_ms_to_timestamp("ts")).alias("day_start"), F.col("userId").alias("user_id")
    )
    pairs = days.withWatermark("day_start", f"{allowed_lateness_days + 2} days").dropDuplicates(
        ["day_start", "user_id"]
    ).select(F.col("day_start").cast("date").alias("day"), "user_id")
    query = (
        pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(availableNow=True).start(pairs_path)
    )
    run_available(query)


def current_daily_active_users(spark: SparkSession, pairs_path: str) -> DataFrame:
    return spark.read.parquet(pairs_path).groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
