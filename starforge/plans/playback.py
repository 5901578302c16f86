"""Reports on how songs are listened to and matched: skips, reactions, songs playing at once, and links the play facts disagree on."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.operators.sequences import HOUR_MS, hour_bucket, last_value_so_far, next_greater, sequence_context
from starforge.plans.music import PLAY_PAGE, is_play, unique_events
from starforge.sources import feeds
from starforge.sources.staging import stage_song_files

DAY_MS = 24 * HOUR_MS


def _plays_with_next(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct plays with the instant of the next play of their session; length in whole milliseconds of seconds."""
    plays = unique_events(feeds.listen_log(spark, root).where(is_play() & F.col("ts").isNotNull()), "sessionId", "ts", "length", *columns)
    return next_greater(plays, "sessionId", "ts", hour_bucket(F.col("ts"))).withColumn("length_ms", 1000 * F.col("length").try_cast("bigint"))


def song_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often the next song starts before a song is over, per artist and song."""
    p = _plays_with_next(spark, root, "artist", "song")
    judged = F.col("_next_ts").isNotNull() & F.col("length").isNotNull()
    skipped = judged & (F.col("_next_ts") - F.col("ts") < F.col("length_ms"))
    counts = p.groupBy("artist", "song").agg(F.count("*").alias("plays"), F.count_if(judged).alias("judged"), F.count_if(skipped).alias("skipped"))
    return counts.withColumn("skip_rate", F.try_divide("skipped", "judged"))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of songs playing at one instant of each day, and when that was first so.

    Starts and ends are summed up per instant, then counted along hour by hour,
    so no task sees more than the instants of one hour.
    """
    end = F.least(F.col("ts") + F.col("length_ms"), F.col("_next_ts"))
    running = _plays_with_next(spark, root).where("length_ms >= 1000").select("ts", end.alias("end"))
    midnight = running.select((F.floor(F.col("ts") / DAY_MS) * DAY_MS).alias("at")).distinct()
    changes = running.select(F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).select("col.*")
    # A midnight with no change of its own still shows how many songs run on from the day before.
    changes = changes.unionAll(midnight.select("at", F.lit(0))).groupBy("at").agg(F.sum("change").alias("change"))
    counted = sequence_context(changes.withColumn("all", F.lit(0)), "all", ["at"], hour_bucket(F.col("at")), running=["change"])
    per_day = counted.withColumn("day", F.to_date(epoch_ms_to_timestamp("at"))).join(
        midnight.select(F.to_date(epoch_ms_to_timestamp("at")).alias("day")), "day", "left_semi")
    best = F.max(F.struct(F.col("_cum_change").alias("n"), (-F.col("at")).alias("minus_at"))).alias("best")
    return per_day.groupBy("day").agg(best).select("day", F.col("best.n").alias("peak"), epoch_ms_to_timestamp(-F.col("best.minus_at")).alias("peak_at"))


#: Pages on which a listener reacts to a song, and the columns that count them.
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Likes, dislikes and playlist additions per song, each credited to the song last played before it.

    At one position of a session, reactions sort before plays, so a reaction
    never counts for a play that isn't earlier.
    """
    log = feeds.listen_log(spark, root).where(F.col("page").isin(PLAY_PAGE, *REACTIONS) & F.col("ts").isNotNull())
    events = unique_events(log, "sessionId", "ts", "itemInSession", "page", "artist", "song")
    events = events.withColumns({"is_play": is_play(), "played": F.when(is_play(), F.struct("artist", "song"))})
    credited = last_value_so_far(events, "sessionId", ["ts", "itemInSession", "is_play", "artist", "song"], "played", hour_bucket(F.col("ts")))
    counts = {PLAY_PAGE: "plays", **REACTIONS}
    return credited.where(F.col("_last_played").isNotNull()).groupBy("_last_played.artist", "_last_played.song").agg(
        *[F.count_if(F.col("page") == page).alias(name) for page, name in counts.items()])


def play_match_differences(spark: SparkSession, root: str) -> DataFrame:
    """Songs whose plays find more records by title and artist than by whole-second duration too.

    Both sides are counted per key before they meet, so plays aren't multiplied by records.
    """
    plays = feeds.listen_log(spark, root).where(is_play() & F.col("ts").isNotNull()).groupBy(
        "artist", "song", F.col("length").try_cast("bigint").alias("seconds")).agg(F.count("*").alias("n"))
    records = stage_song_files(feeds.song_files(spark, root)).groupBy(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").try_cast("bigint").alias("seconds")
    ).agg(F.count("*").alias("same_length"))
    by_name = records.groupBy("artist", "song").agg(F.sum("same_length").alias("same_name"))
    links = plays.join(by_name, ["artist", "song"]).join(records, ["artist", "song", "seconds"], "left").fillna(0, ["same_length"])
    return links.groupBy("artist", "song").agg(
        F.sum("n").alias("plays"), F.sum(F.col("n") * F.col("same_name")).alias("warehouse_links"),
        F.sum(F.col("n") * F.col("same_length")).alias("hourly_links"),
        F.sum(F.when(F.col("same_length") == 0, F.col("n")).otherwise(0)).alias("hourly_unmatched"),
    ).where("warehouse_links > hourly_links")


def plain_name(text: str) -> str:
    """A name without case, accents, extra white space and featured artists."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower()).strip().split(" feat. ", 1)[0]


@F.pandas_udf(T.StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def unmatched_play_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Song records that unmatched plays may mean, their names being equal in plain form.

    Plain forms are worked out once for each distinct pair of names.
    """
    records = stage_song_files(feeds.song_files(spark, root)).select("song_id", "artist_name", "title").distinct()
    plays = unique_events(feeds.listen_log(spark, root).where(is_play()), "artist", "song").groupBy("artist", "song").agg(F.count("*").alias("plays"))
    unmatched = plays.join(records, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")), "left_anti")
    wanted = unmatched.withColumns({"_artist": _plain("artist"), "_song": _plain("song")}).where("_artist <> '' and _song <> ''")
    known = records.where("song_id is not null").withColumns({"_artist": _plain("artist_name"), "_song": _plain("title")})
    return wanted.join(known, ["_artist", "_song"]).select("artist", "song", "song_id", "artist_name", "title", "plays")
