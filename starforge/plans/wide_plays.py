"""One wide table of plays for analysts: the play fact with what its dimensions say, one row for each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import calendar_parts
from starforge.operators.relational import conform_to_schema, pick_one_per_key
from starforge.plans import warehouse
from starforge.session import run_folder
from starforge.sources import feeds
from starforge.sources.readers import scan_parquet
from starforge.sources.staging import stage_listen_events, stage_song_files
from starforge.sources.writers import write_parquet, write_parquet_partitioned

#: What each dimension adds: its key, then its columns under their names in the wide table.
ADDED = {
    "users": ("user_id", {"first_name": "first_name", "last_name": "last_name", "gender": "gender", "level": "user_level"}),
    "songs": ("song_id", {"title": "title", "year": "song_year", "duration": "duration"}),
    "artists": ("artist_id", {"name": "artist_name", "location": "artist_location", "latitude": "artist_latitude",
                              "longitude": "artist_longitude"}),
}
_DIMENSIONS = {"users": warehouse.USERS, "songs": warehouse.SONGS, "artists": warehouse.ARTISTS}
WIDE_PLAYS = T.StructType(
    warehouse.SONGPLAYS.fields + warehouse.TIME.fields[1:]
    + [T.StructField(new, _DIMENSIONS[d][old].dataType) for d, (_, columns) in ADDED.items() for old, new in columns.items()])


def widen_plays(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the dimensions' columns to every play, without multiplying plays.

    A dimension may hold several rows for an id; the least of them, taken
    whole, is used.  Calendar parts follow from the play's own second by the
    rule of the time dimension, which saves a join as large as the fact.

    What songs and artists add is put together for each pair of ids that
    occurs, so plays are joined to both at once, and plays without either id
    not at all.  Pass a stored fact, since it is read several times.
    """
    one = {}
    for name, rows in (("users", users), ("songs", songs), ("artists", artists)):
        key, columns = ADDED[name]
        picked = pick_one_per_key(rows.where(F.col(key).isNotNull()), [key], [F.col(c) for c in columns], list(columns), largest=False)
        one[name] = picked.withColumnsRenamed(columns)
    known = F.col("song_id").isNotNull() | F.col("artist_id").isNotNull()
    pairs = songplays.where(known).select("song_id", "artist_id").distinct()
    pairs = pairs.join(one["songs"], "song_id", "left").join(one["artists"], "artist_id", "left").withColumnsRenamed(
        {"song_id": "_song_id", "artist_id": "_artist_id"})
    matched = songplays.where(known).join(
        pairs, F.col("song_id").eqNullSafe(F.col("_song_id")) & F.col("artist_id").eqNullSafe(F.col("_artist_id")), "left")
    plays = matched.drop("_song_id", "_artist_id").unionByName(songplays.where(~known), allowMissingColumns=True)
    wide = plays.join(one["users"], "user_id", "left").withColumns(calendar_parts(F.col("start_time"), weekday_first=0))
    return conform_to_schema(wide, WIDE_PLAYS)


def wide_play_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the play fact and its wide form, the latter by month, and return the wide table.

    The fact is stored first, so both tables hold the same play ids.
    """
    out = out_root or run_folder(spark, "wide-plays")
    events, records = stage_listen_events(feeds.listen_log(spark, root)), stage_song_files(feeds.song_files(spark, root))
    write_parquet(warehouse.build_songplays(events, records), f"{out}/songplays")
    wide = widen_plays(scan_parquet(spark, f"{out}/songplays", warehouse.SONGPLAYS), warehouse.build_users(events),
                       warehouse.build_songs(records), warehouse.build_artists(records))
    write_parquet_partitioned(wide, f"{out}/wide_plays", ["year", "month"])
    return scan_parquet(spark, f"{out}/wide_plays", WIDE_PLAYS)
