"""Selections of the event log shared by the music models and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.schemas import LISTEN_EVENT_COLUMNS

PLAY_PAGE = "NextSong"
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
CHURN_PAGE = "Cancellation Confirmation"


def is_play(page: Column | None = None) -> Column:
    """A song play: the page is exactly ``NextSong`` (case and spaces count)."""
    return (F.col("page") if page is None else page) == PLAY_PAGE


def plays(log: DataFrame) -> DataFrame:
    """Every play, repeated deliveries included."""
    return log.where(is_play())


def signed_in(c: str = "userId") -> Column:
    """A signed-in user: a user id other than empty text."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def event_key() -> Column:
    """A 128-bit content key of an event: all log columns but the landing file.

    Two 64-bit xxHash values over the typed columns, each preceded by its
    null flag (Spark's hashes skip nulls, so without the flags a null could
    shift into a neighbouring column).  No text is built, so the key costs
    little CPU; two different events share it only by a 128-bit collision.
    """
    parts = []
    for name in LISTEN_EVENT_COLUMNS:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second hash"), *parts).alias("h2"))


def unique_events(log: DataFrame, *columns: str) -> DataFrame:
    """Events with repeated deliveries counted once, keeping only ``columns`` (all by default).

    Deduplication shuffles the 128-bit event key and the kept columns, not
    whole rows; filter the log first so that fewer rows are keyed.
    """
    keep = list(columns) or LISTEN_EVENT_COLUMNS
    return log.select(event_key().alias("_event"), *keep).dropDuplicates(["_event"]).drop("_event")
