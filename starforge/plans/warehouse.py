"""The warehouse model: typed staging tables, then dimensions and the play fact.

Differences from the lake model are deliberate: users come from events on
any page and carry the level of their latest event; artists take the
attributes of their newest song; songs keep every conflicting version; the
fact matches plays against the raw staged song records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import surrogate_row_id
from starforge.functions.time import calendar_parts, epoch_ms_to_second
from starforge.operators.relational import anti_join_new_keys, pick_one_per_key
from starforge.plans.music import is_play
from starforge.session import checkpoint_root, run_folder
from starforge.sources import feeds, schemas
from starforge.sources.staging import set_aside_rejects, stage_listen_events, stage_song_files
from starforge.sources.writers import insert_into, load_fact, reset_tables, stage_table, with_ids_after

USERS = schemas.struct(("user_id", T.IntegerType()), ("first_name", T.StringType()),
                       ("last_name", T.StringType()), ("gender", T.StringType()), ("level", T.StringType()))
ARTISTS = schemas.struct(("artist_id", T.StringType()), ("name", T.StringType()), ("location", T.StringType()),
                         ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))
SONGS = schemas.struct(("song_id", T.StringType()), ("title", T.StringType()), ("artist_id", T.StringType()),
                       ("year", T.ShortType()), ("duration", T.FloatType()))
TIME = schemas.struct(("start_time", T.TimestampType()), *[(n, T.ShortType()) for n in
                                                          ["hour", "day", "week", "month", "year", "weekday"]])
SONGPLAYS = schemas.struct(
    ("songplay_id", T.LongType()), ("start_time", T.TimestampType()), ("user_id", T.IntegerType()),
    ("level", T.StringType()), ("song_id", T.StringType()), ("artist_id", T.StringType()),
    ("session_id", T.IntegerType()), ("location", T.StringType()), ("user_agent", T.StringType()),
)
STAGING_SONGS = schemas.struct(
    ("song_id", T.StringType()), ("title", T.StringType()), ("artist_id", T.StringType()),
    ("year", T.ShortType()), ("duration", T.FloatType()), ("artist_name", T.StringType()),
    ("artist_location", T.StringType()), ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
)
TABLES = {
    "staging_events": schemas.STAGE_LISTEN_EVENTS, "staging_songs": STAGING_SONGS, "songplays": SONGPLAYS,
    "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME,
}


def build_users(staged_events: DataFrame) -> DataFrame:
    """Users from events on any page, each with the level of their latest event.

    A null ``ts`` ranks after every value, so such an event counts as the
    latest.  A user whose names or gender vary gets one row per variant.
    """
    events = staged_events.where(F.col("userId").isNotNull())
    latest = pick_one_per_key(
        events, ["userId"], [F.col("ts").isNull(), F.col("ts"), F.col("level")], ["level"]
    )
    variants = events.select("userId", "firstName", "lastName", "gender").distinct()
    return variants.join(latest, "userId").select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def build_artists(staged_songs: DataFrame) -> DataFrame:
    """One row per artist id with the attributes of the artist's newest song (null year first)."""
    rows = staged_songs.where(F.col("artist_id").isNotNull())
    payload = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    order = [F.col("year").isNull(), F.col("year"), *[F.col(p) for p in payload]]
    picked = pick_one_per_key(rows, ["artist_id"], order, payload)
    return picked.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )


def build_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows with a song id; year 0 becomes null, other years kept."""
    return staged_songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id",
        F.nullif(F.col("year"), F.lit(0)).try_cast("smallint").alias("year"),
        F.col("duration").cast("float").alias("duration"),
    ).distinct()


def build_time(staged_events: DataFrame) -> DataFrame:
    """Calendar parts, as short integers, of every distinct second of any event (Sunday = 0)."""
    seconds = staged_events.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_second("ts").alias("start_time")
    ).distinct()
    parts = calendar_parts(F.col("start_time"), weekday_first=0)
    return seconds.select("start_time", *[c.cast("smallint").alias(n) for n, c in parts.items()])


def build_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every play matched to all staged song records with its title and artist name."""
    p = staged_events.where(is_play() & F.col("ts").isNotNull()).select(
        epoch_ms_to_second("ts").alias("start_time"), "userId", "level", "song", "artist", "sessionId",
        "location", "userAgent",
    )
    s = staged_songs.select("song_id", "title", "artist_id", "artist_name")
    joined = p.join(s, (p.song == s.title) & (p.artist == s.artist_name), "left")
    return joined.select(
        surrogate_row_id().alias("songplay_id"), "start_time", F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
    )


def append_new_users(spark: SparkSession, users_table: str, staged_events: DataFrame) -> DataFrame:
    """Append users whose id is not yet in the users table; loaded users never change.

    The new rows are materialized before the append, since they are computed
    from the table they are appended to.
    """
    checkpoint_root(spark)
    new_rows = anti_join_new_keys(build_users(staged_events), spark.table(users_table), "user_id")
    new_rows = new_rows.checkpoint(eager=True)
    insert_into(spark, users_table, new_rows)
    return new_rows


def run_warehouse_load(
    spark: SparkSession, log: DataFrame, song_files: DataFrame, database: str, location: str
) -> DataFrame:
    """Reset the seven tables, stage both feeds, load four dimensions, then append the fact."""
    reset_tables(spark, database, location, TABLES)

    def t(name: str) -> str:
        return f"`{database}`.`{name}`"

    stage_table(spark, t("staging_events"), stage_listen_events(log))
    staged_songs = stage_song_files(song_files).select(*[f.name for f in STAGING_SONGS.fields])
    stage_table(spark, t("staging_songs"), staged_songs)
    set_aside_rejects(song_files, f"{location.rstrip('/')}/song_file_rejects")
    events, songs = spark.table(t("staging_events")), spark.table(t("staging_songs"))
    append_new_users(spark, t("users"), events)
    insert_into(spark, t("artists"), build_artists(songs))
    insert_into(spark, t("songs"), build_songs(songs))
    insert_into(spark, t("time"), build_time(events))
    fact = with_ids_after(spark, t("songplays"), build_songplays(events, songs), "songplay_id")
    load_fact(spark, t("songplays"), fact.select(*SONGPLAYS.fieldNames()))
    return spark.table(t("songplays"))


def _staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return stage_listen_events(feeds.listen_log(spark, root)), stage_song_files(feeds.song_files(spark, root))


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    return build_users(stage_listen_events(feeds.listen_log(spark, root)))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    return build_artists(stage_song_files(feeds.song_files(spark, root)))


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    return build_songs(stage_song_files(feeds.song_files(spark, root)))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    return build_time(stage_listen_events(feeds.listen_log(spark, root)))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    return build_songplays(*_staged(spark, root))


def warehouse_star_schema_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    location = run_folder(spark, "warehouse")
    db = database or "warehouse_" + location.rsplit("-", 1)[-1]
    return run_warehouse_load(spark, feeds.listen_log(spark, root), feeds.song_files(spark, root), db, location)
