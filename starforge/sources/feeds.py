"""Access to the raw feeds stored as tables under one root folder.

Each feed is a Parquet table named after the feed (``listen_log``,
``song_files``, ``storm_events``, ``temperature_readings``,
``state_population``) with the source's
own field names.  Any Hadoop-compatible URI works as the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import prepare

LISTEN_LOG = "listen_log"
SONG_FILES = "song_files"
STORM_EVENTS = "storm_events"
TEMPERATURE_READINGS = "temperature_readings"
STATE_POPULATION = "state_population"


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed as a DataFrame; columns are pruned and filters pushed by the scan.

    Reading a feed pins the session to UTC: every calendar part derived from
    the feeds depends on the session zone.
    """
    prepare(spark)
    return spark.read.parquet(feed_path(root, name))


def listen_log(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, LISTEN_LOG)


def song_files(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, SONG_FILES)


def storm_events(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, STORM_EVENTS)


def temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, TEMPERATURE_READINGS)


def state_population(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, STATE_POPULATION)
