"""Streaming play jobs: the hourly play fact loaded incrementally, and hourly play counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans import hourly
from starforge.plans.music import is_play
from starforge.streaming.changelog import append_changes, latest_version
from starforge.streaming.log_stream import read_log_stream, run_available

DAY_MS = 86_400_000


def run_incremental_play_load(
    spark: SparkSession, landing_dir: str, staged_songs: DataFrame, fact_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the plays of newly landed log files to the play fact, once per file.

    Plays are matched to the static song records as in the hourly fact (a
    stream-static left join); pass a stored staging table, which each
    micro-batch reads, rather than a plan that parses the song files.  The Parquet sink's commit log and the
    checkpoint's file log make each file's rows appear exactly once, across
    restarts; late rows are never dropped because nothing is windowed.
    """
    stream = read_log_stream(spark, landing_dir, max_files_per_trigger)
    fact = hourly.build_songplays(stream, staged_songs)
    query = (
        fact.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(availableNow=True).start(fact_path)
    )
    run_available(query)


def run_plays_per_hour(
    spark: SparkSession, landing_dir: str, changelog_path: str, checkpoint: str, allowed_lateness_days: int = 4,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain play counts per clock hour (event time) as files land.

    Counts live in the streaming state until the watermark passes; each
    micro-batch appends the updated windows to a changelog table whose
    latest version per window is the current count.  The watermark delay
    exceeds the allowed lateness by two days, because lateness is counted in
    calendar days of the landing file and a file also holds events just
    past its own day.
    """
    stream = read_log_stream(spark, landing_dir, max_files_per_trigger).where(is_play() & F.col("ts").isNotNull())
    events = stream.select(epoch_ms_to_timestamp("ts").alias("event_time"))
    delay = f"{allowed_lateness_days + 2} days"
    counts = events.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("plays")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "plays")
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_changes(batch, batch_id, changelog_path))
        .trigger(availableNow=True).start()
    )
    run_available(query)


def current_plays_per_hour(spark: SparkSession, changelog_path: str) -> DataFrame:
    return latest_version(spark, changelog_path, ["window_start"]).select("window_start", "window_end", "plays")
