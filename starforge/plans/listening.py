"""Reports over the listening log: activity, sessions, levels, rankings.

Unless a report says otherwise, repeated deliveries of one event (rows equal
in every column but the landing file) count once.  Signed-out visitors have
an empty user id and are not counted as users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.keys import hash_play_key
from starforge.functions.time import epoch_ms_to_second, epoch_ms_to_timestamp, week_start_monday
from starforge.operators.relational import dedup_keep_least
from starforge.operators.sequences import hour_bucket, sequence_context
from starforge.plans.music import CHURN_PAGE, is_play, signed_in, unique_events
from starforge.session import checkpoint_root, run_folder
from starforge.sources import feeds, schemas
from starforge.sources.staging import set_aside_rejects, song_file_rejects, stage_listen_events, stage_song_files
from starforge.sources.writers import reset_tables, stage_table

SESSION_GAP_MS = 30 * 60 * 1000


def _log(spark: SparkSession, root: str) -> DataFrame:
    return feeds.listen_log(spark, root)


def _listener():
    return F.when(signed_in(), F.col("userId"))


def _ts_rows(log: DataFrame, *columns: str, plays_only: bool = False) -> DataFrame:
    """Distinct events with a ts (plays only if asked), keeping ``columns``."""
    cond = F.col("ts").isNotNull() & (is_play() if plays_only else F.lit(True))
    return unique_events(log.where(cond), *columns)


def _user_rows(log: DataFrame, *columns: str, plays_only: bool = False) -> DataFrame:
    """Distinct signed-in events with a ts (plays only if asked), keeping ``columns``."""
    cond = F.col("ts").isNotNull() & signed_in() & (is_play() if plays_only else F.lit(True))
    return unique_events(log.where(cond), *columns)


# Delivery and catalogue checks.

def listen_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event, with the earliest landing file among its copies."""
    return dedup_keep_least(_log(spark, root), "log_file")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, rows without ts, rows of earlier days and the largest lateness."""
    log = _log(spark, root)
    file_date = F.try_to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    event_date = F.to_date(epoch_ms_to_timestamp("ts"))
    days_late = F.datediff(F.col("file_date"), F.col("event_date"))
    return (
        log.select("log_file", file_date.alias("file_date"), event_date.alias("event_date"), "ts")
        .groupBy("log_file", "file_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("ts").isNull()).alias("null_ts_rows"),
            F.count_if(F.col("event_date") < F.col("file_date")).alias("late_rows"),
            F.coalesce(F.max(F.when(days_late > 0, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def song_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids delivered with two or more distinct versions of their metadata."""
    songs = stage_song_files(feeds.song_files(spark, root)).where(F.col("song_id").isNotNull())
    version = F.struct("title", "artist_id", "artist_name", "year", "duration")
    return (
        songs.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("files"), F.count_distinct(version).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def artist_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose name, location or coordinates differ between their songs (null is a value)."""
    songs = stage_song_files(feeds.song_files(spark, root)).where(F.col("artist_id").isNotNull())
    return (
        songs.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("artist_name")).alias("names"),
            F.count_distinct(F.struct("artist_location")).alias("locations"),
            F.count_distinct(F.struct("artist_latitude", "artist_longitude")).alias("coordinates"),
        )
        .where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coordinates") > 1))
    )


def unmatched_plays_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Plays that find no song record by exact title and artist name, per artist."""
    p = unique_events(_log(spark, root).where(is_play()), "artist", "song")
    catalogue = stage_song_files(feeds.song_files(spark, root)).select(
        F.col("title"), F.col("artist_name")
    ).distinct()
    unmatched = p.join(catalogue, (p.song == catalogue.title) & (p.artist == catalogue.artist_name), "left_anti")
    return unmatched.groupBy("artist").agg(
        F.count(F.lit(1)).alias("unmatched_plays"), F.count_distinct("song").alias("distinct_songs")
    )


def play_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Hashed play keys carried by two or more distinct plays of one session and second."""
    p = _ts_rows(_log(spark, root), "sessionId", "ts", plays_only=True).select(
        "sessionId", epoch_ms_to_second("ts").alias("start_time")
    )
    keyed = p.withColumn("playid", hash_play_key(F.col("sessionId"), F.col("start_time")))
    return (
        keyed.groupBy("playid", F.col("sessionId").alias("session_id"), "start_time")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= 2)
    )


# Activity.

def plays_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    p = _ts_rows(_log(spark, root), "ts", "userId", plays_only=True)
    return p.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners")
    )


def plays_by_weekday_and_level(spark: SparkSession, root: str) -> DataFrame:
    p = _ts_rows(_log(spark, root), "ts", "level", plays_only=True)
    return p.groupBy(F.dayofweek(epoch_ms_to_timestamp("ts")).alias("weekday"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    e = _ts_rows(_log(spark, root), "ts", "userId", "page")
    return e.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day")).agg(
        F.count_distinct(_listener()).alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
    )


def plays_by_location_and_level(spark: SparkSession, root: str) -> DataFrame:
    p = unique_events(_log(spark, root).where(is_play()), "location", "level", "userId")
    return p.groupBy("location", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners")
    )


def listen_time_by_user_month(spark: SparkSession, root: str) -> DataFrame:
    p = _user_rows(_log(spark, root), "userId", "ts", "level", "length", plays_only=True)
    return p.groupBy(
        F.col("userId").alias("user_id"), F.date_format(epoch_ms_to_timestamp("ts"), "yyyy-MM").alias("month"),
        "level",
    ).agg(F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"))


def user_listening_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _user_rows(_log(spark, root), "userId", "song", "artist", "sessionId", "length", "ts", "level",
                   plays_only=True)
    song = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return p.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"),
        F.count_distinct("sessionId").alias("sessions"),
        F.sum("length").alias("listened_seconds"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        F.max_by("level", F.struct("ts", "level")).alias("last_level"),
    )


def build_session_summary(log: DataFrame) -> DataFrame:
    """One row per app session id over events with a ts (repeats once)."""
    e = _ts_rows(log, "sessionId", "userId", "ts", "page", "level")
    return e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("userId").alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("duration_seconds"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.min_by("level", F.struct("ts", "level")).alias("level_at_start"),
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_session_summary(_log(spark, root))


# Rankings.

def top_songs_per_month(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most played songs of each month, ties at the cut kept.

    The rank filter lets Spark keep only each task's local top rows per
    month before the shuffle.
    """
    log = _log(spark, root).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    p = _ts_rows(log, "ts", "song", "artist", plays_only=True)
    counts = p.groupBy(F.date_format(epoch_ms_to_timestamp("ts"), "yyyy-MM").alias("month"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("plays"))))
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def top_artists_by_listeners(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The artists with the most distinct listeners, ties at the cut kept.

    The cut value is found with a distributed top-N (one number comes back
    to the driver); rank is then computed only over the artists at or above it.
    """
    p = unique_events(_log(spark, root).where(is_play() & F.col("artist").isNotNull()), "artist", "userId")
    per_artist = p.groupBy("artist").agg(
        F.count_distinct(_listener()).alias("listeners"), F.count(F.lit(1)).alias("plays")
    ).persist()
    try:
        checkpoint_root(spark)
        head = per_artist.orderBy(F.desc("listeners")).limit(top).agg(F.min("listeners")).first()[0]
        if head is None:
            return per_artist.withColumn("rank", F.lit(1)).limit(0)
        leaders = per_artist.where(F.col("listeners") >= head).checkpoint(eager=True)
    finally:
        per_artist.unpersist()
    greater = leaders.select(F.col("listeners").alias("_l")).groupBy("_l").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc("_l")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = greater.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    return leaders.join(ranks, leaders.listeners == ranks._l).select("artist", "listeners", "plays", "rank")


def trending_songs_weekly(spark: SparkSession, root: str, min_plays: int = 20, factor: float = 3.0) -> DataFrame:
    """Song weeks with at least ``min_plays`` plays and ``factor`` times the average of the four weeks before."""
    log = _log(spark, root).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    p = _ts_rows(log, "ts", "song", "artist", plays_only=True)
    weekly = p.groupBy(week_start_monday(epoch_ms_to_timestamp("ts")).alias("week_start"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays_week")
    )
    week_no = F.floor(F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("song", "artist").orderBy(week_no).rangeBetween(-4, -1)
    with_prior = weekly.withColumn("prior_avg", F.coalesce(F.sum("plays_week").over(w), F.lit(0)) / F.lit(4.0))
    return with_prior.where(
        (F.col("plays_week") >= min_plays) & (F.col("plays_week") >= F.lit(factor) * F.col("prior_avg"))
    ).select("week_start", "song", "artist", "plays_week", "prior_avg")


# Users over time.

def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Spells of one subscription level per user, as validity ranges.

    Events are ordered by ts, then level; a spell is a maximal run of one
    level (null is a value).  Ordering is split by hour so that a very
    active user is not sorted by a single task.
    """
    e = _user_rows(_log(spark, root), "userId", "ts", "level")
    ctx = sequence_context(e, "userId", ["ts", "level"], hour_bucket(F.col("ts")), prev=["level"])
    starts = ctx.where((F.col("_idx") == 1) | ~F.col("level").eqNullSafe(F.col("_prev_level"))).select(
        "userId", "ts", "level", "_idx", "_key_rows"
    )
    spells = sequence_context(
        starts.withColumnRenamed("_idx", "start_idx").withColumnRenamed("_key_rows", "user_rows"),
        "userId", ["ts", "level"], hour_bucket(F.col("ts")), nxt=["ts", "start_idx"],
    )
    return spells.select(
        F.col("userId").alias("user_id"), "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("_next_ts").alias("valid_to"),
        (F.coalesce(F.col("_next_start_idx"), F.col("user_rows") + 1) - F.col("start_idx")).cast("long").alias("events"),
    )


def build_gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per user split where the gap to the previous event exceeds ``gap_ms``.

    ``events`` needs userId, ts and page.  A gap of exactly ``gap_ms``
    continues the session.
    """
    e = events.select("userId", "ts", F.when(is_play(), 1).otherwise(0).alias("is_play"))
    ctx = sequence_context(e, "userId", ["ts", "is_play"], hour_bucket(F.col("ts")), prev=["ts"], running=["is_play"])
    starts = ctx.where(F.col("_prev_ts").isNull() | ((F.col("ts") - F.col("_prev_ts")) > gap_ms)).select(
        "userId", F.col("ts").alias("start_ts"), F.col("_idx").alias("start_idx"),
        F.col("_prev_ts").alias("prev_ts"), (F.col("_cum_is_play") - F.col("is_play")).alias("plays_before"),
        F.col("_key_rows").alias("user_rows"),
    )
    totals = e.groupBy("userId").agg(F.max("ts").alias("user_last_ts"), F.sum("is_play").alias("user_plays"))
    # A session ends at the event just before the next session's start.
    with_next = sequence_context(
        starts, "userId", ["start_ts", "start_idx"], hour_bucket(F.col("start_ts")),
        nxt=["start_idx", "plays_before", "prev_ts"],
    ).join(totals, "userId")
    return with_next.select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("start_ts").alias("session_start"),
        epoch_ms_to_timestamp(F.coalesce(F.col("_next_prev_ts"), F.col("user_last_ts"))).alias("session_end"),
        (F.coalesce(F.col("_next_start_idx"), F.col("user_rows") + 1) - F.col("start_idx")).cast("long").alias("events"),
        (F.coalesce(F.col("_next_plays_before"), F.col("user_plays")) - F.col("plays_before")).cast("long").alias("plays"),
    )


def listening_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return build_gap_sessions(_user_rows(_log(spark, root), "userId", "ts", "page"))


def paid_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Users who had a ``paid`` event after a ``free`` one: first free, first such paid."""
    e = _log(spark, root).where(F.col("ts").isNotNull() & signed_in()).select("userId", "ts", "level")
    free = e.where(F.col("level") == "free").groupBy("userId").agg(F.min("ts").alias("free_ts"))
    paid = e.where(F.col("level") == "paid").join(free, "userId").where(F.col("ts") > F.col("free_ts"))
    conv = paid.groupBy("userId", "free_ts").agg(F.min("ts").alias("paid_ts"))
    return conv.select(
        F.col("userId").alias("user_id"), epoch_ms_to_timestamp("free_ts").alias("free_since"),
        epoch_ms_to_timestamp("paid_ts").alias("converted_at"),
        ((F.col("paid_ts") - F.col("free_ts")) / F.lit(86_400_000.0)).alias("days_to_convert"),
    )


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who confirmed a cancellation: when, at which level, after how many plays."""
    e = _user_rows(_log(spark, root), "userId", "ts", "level", "page")
    churn = e.where(F.col("page") == CHURN_PAGE).groupBy("userId").agg(
        F.min("ts").alias("churn_ts"), F.min_by("level", F.struct("ts", "level")).alias("level_at_churn")
    )
    before = (
        e.where(is_play()).select("userId", "ts").join(churn.select("userId", "churn_ts"), "userId")
        .where(F.col("ts") < F.col("churn_ts")).groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return churn.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"), epoch_ms_to_timestamp("churn_ts").alias("churned_at"), "level_at_churn",
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("long").alias("plays_before"),
    )


def user_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-week cohort active in each later week."""
    e = _log(spark, root).where(F.col("ts").isNotNull() & signed_in())
    weeks = e.select("userId", week_start_monday(epoch_ms_to_timestamp("ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId"
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


# Approximate reports.

def approx_listeners_per_artist(spark: SparkSession, root: str, log2_buckets: int = 14) -> DataFrame:
    """Distinct listeners per artist by a HyperLogLog sketch (exact for a few listeners, else about 1% off), exact play counts."""
    p = _log(spark, root).where(is_play() & F.col("artist").isNotNull())
    return p.groupBy("artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_listener(), log2_buckets)).alias("listeners_estimate"), F.count(F.lit(1)).alias("plays")
    )


def approx_session_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length by level at start."""
    s = build_session_summary(_log(spark, root)).where(F.col("user_id") != "")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy(F.col("level_at_start").alias("level")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select("level", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# Staging as tables.

def _staging_table(spark: SparkSession, name: str, schema, rows: DataFrame, location: str | None = None) -> DataFrame:
    """Create a staging table with its declared types, replace its rows, and return it."""
    location = location or run_folder(spark, name)
    database = "staging_" + location.rsplit("-", 1)[-1]
    reset_tables(spark, database, location, {name: schema})
    stage_table(spark, f"`{database}`.`{name}`", rows)
    return spark.table(f"`{database}`.`{name}`")


def stage_listen_events_table(spark: SparkSession, root: str) -> DataFrame:
    return _staging_table(spark, "stage_listen_events", schemas.STAGE_LISTEN_EVENTS, stage_listen_events(_log(spark, root)))


def stage_song_files_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage every song file that is one JSON object; list the others beside the table."""
    files = feeds.song_files(spark, root)
    location = run_folder(spark, "stage_song_files")
    set_aside_rejects(files, f"{location}/song_file_rejects")
    return _staging_table(spark, "stage_song_files", schemas.STAGE_SONG_FILES, stage_song_files(files), location)


def song_file_rejects_table(spark: SparkSession, root: str) -> DataFrame:
    return song_file_rejects(feeds.song_files(spark, root))



# Catalogue coverage.

def plays_by_song_release_decade(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners of the lake play fact by the release decade of the matched song.

    Unmatched plays, and songs of unknown year, form the rows with a null
    decade (``matched`` tells them apart), which sizes the lookup gap by
    catalogue age.
    """
    from starforge.plans import lake

    files = feeds.song_files(spark, root)
    chosen = lake.chosen_song_records(files)
    songs = lake.songs_from_records(chosen)
    fact = lake.build_songplays(_log(spark, root), songs, lake.artists_from_records(chosen))
    years = songs.select("song_id", "year")
    dated = fact.select("song_id", "user_id").join(years, "song_id", "left")
    return dated.groupBy(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), F.col("song_id").isNotNull().alias("matched")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("listeners"),
    )
