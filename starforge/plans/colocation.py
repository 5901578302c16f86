"""Co-located storage of the play fact and the time dimension.

Both are written as bucketed tables, hash-distributed into the same number
of buckets on ``start_time`` and sorted on it, so a later join on
``start_time`` reads matching buckets side by side with no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import warehouse
from starforge.session import run_folder
from starforge.sources import feeds
from starforge.sources.staging import stage_listen_events, stage_song_files
from starforge.sources.writers import write_colocated


def store_colocated(
    spark: SparkSession, songplays: DataFrame, time: DataFrame, database: str, location: str, buckets: int
) -> DataFrame:
    """Write both tables bucketed on ``start_time``; return their join, planned without an exchange."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    write_colocated(songplays, f"`{database}`.`songplays`", "start_time", buckets, f"{location}/songplays")
    write_colocated(time, f"`{database}`.`time`", "start_time", buckets, f"{location}/time")
    fact, dim = spark.table(f"`{database}`.`songplays`"), spark.table(f"`{database}`.`time`")
    return fact.join(dim, "start_time")


def colocated_play_tables(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Plays joined to their calendar parts through the co-located tables."""
    events = stage_listen_events(feeds.listen_log(spark, root))
    songs = stage_song_files(feeds.song_files(spark, root))
    location = run_folder(spark, "colocated")
    database = "colocated_" + location.rsplit("-", 1)[-1]
    return store_colocated(
        spark, warehouse.build_songplays(events, songs), warehouse.build_time(events), database, location, buckets
    )
