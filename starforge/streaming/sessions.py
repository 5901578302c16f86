"""Activity sessions split by inactivity, maintained as log files land.

Each micro-batch stores its new distinct events (see :mod:`events`), then
recomputes, for the users it touched only, the sessions from the earliest
one a new event can change: the first live session that ends within the
gap of the user's earliest new event, or that event itself.  Recomputed
sessions are appended with the batch id, and each live session they
replace gets a deletion marker.  The current sessions are the appended ones
without a marker.  Late events may therefore extend or merge sessions, and
the result stays equal to sessionizing the whole log at once.

Both logs are partitioned by the day a session ends.  Every session a batch
can replace ends no earlier than its earliest new event minus the gap, so a
batch reads only the days from there on, not the whole history.  A replayed
batch ignores what an earlier attempt of itself wrote and writes the same
rows again, which the current view reads once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans.listening import SESSION_GAP_MS, build_gap_sessions
from starforge.plans.music import signed_in
from starforge.sources.writers import write_parquet_partitioned
from starforge.streaming.events import append_new_events, read_store
from starforge.streaming.log_stream import read_log_stream, run_available

SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("plays", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("end_day", T.DateType()),
])
DELETIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("start_ms", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("deleted_by", T.LongType()),
    T.StructField("end_day", T.DateType()),
])
ROW_KEY = ["user_id", "start_ms", "batch_id"]


def _day(ms):
    return F.to_date(epoch_ms_to_timestamp(ms))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def live_sessions(
    spark: SparkSession, sessions_path: str, deletions_path: str, before_batch: int | None = None,
    from_day=None,
) -> DataFrame:
    """Sessions without a deletion marker, optionally as of before a batch and ending on or after a day."""
    s = _read(spark, sessions_path, SESSIONS)
    d = _read(spark, deletions_path, DELETIONS)
    if from_day is not None:
        s, d = s.where(F.col("end_day") >= from_day), d.where(F.col("end_day") >= from_day)
    if before_batch is not None:
        s, d = s.where(F.col("batch_id") < before_batch), d.where(F.col("deleted_by") < before_batch)
    return s.join(d.select(*ROW_KEY), ROW_KEY, "left_anti").distinct()


def update_sessions(
    spark: SparkSession, new_events: DataFrame, batch_id: int, store_path: str, sessions_path: str,
    deletions_path: str, gap_ms: int = SESSION_GAP_MS,
) -> None:
    touched = new_events.where(F.col("ts").isNotNull() & signed_in()).groupBy(F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("first_new")
    ).persist()
    try:
        first = touched.agg(F.min("first_new")).first()[0]
        if first is None:
            return
        horizon = _day(F.lit(first - gap_ms))
        live = live_sessions(spark, sessions_path, deletions_path, batch_id, horizon).join(touched, "user_id")
        reach = live.where(F.col("end_ms") >= F.col("first_new") - gap_ms).groupBy("user_id").agg(
            F.min("start_ms").alias("reach_start")
        )
        starts = touched.join(reach, "user_id", "left").select(
            "user_id", F.least("first_new", F.coalesce("reach_start", "first_new")).alias("from_ms")
        ).persist()
        earliest = starts.agg(F.min("from_ms")).first()[0]
        replaced = live.join(starts, "user_id").where(F.col("start_ms") >= F.col("from_ms")).select(
            *ROW_KEY, F.lit(batch_id).cast("long").alias("deleted_by"), "end_day"
        )
        store = read_store(spark, store_path).where(
            (F.col("event_day") >= _day(F.lit(earliest))) & (F.col("batch_id") <= batch_id)
        )
        events = store.where(F.col("ts").isNotNull() & signed_in()).join(
            starts.withColumnRenamed("user_id", "userId"), "userId"
        ).where(F.col("ts") >= F.col("from_ms")).select("userId", "ts", "page")
        sessions = build_gap_sessions(events, gap_ms).select(
            "user_id", F.unix_millis("session_start").alias("start_ms"), F.unix_millis("session_end").alias("end_ms"),
            "events", "plays", F.lit(batch_id).cast("long").alias("batch_id"),
        ).withColumn("end_day", _day(F.col("end_ms")))
        # An empty partitioned append would leave a file without a partition folder; skip it.
        replaced = replaced.persist()
        if not replaced.isEmpty():
            write_parquet_partitioned(replaced, deletions_path, ["end_day"], mode="append")
        replaced.unpersist()
        write_parquet_partitioned(sessions, sessions_path, ["end_day"], mode="append")
        starts.unpersist()
    finally:
        touched.unpersist()


def run_gap_sessions(
    spark: SparkSession, landing_dir: str, store_path: str, sessions_path: str, deletions_path: str,
    checkpoint: str, gap_ms: int = SESSION_GAP_MS, max_files_per_trigger: int | None = None,
) -> None:
    def batch(df: DataFrame, batch_id: int) -> None:
        new = append_new_events(spark, df, batch_id, store_path)
        update_sessions(spark, new, batch_id, store_path, sessions_path, deletions_path, gap_ms)

    query = (
        read_log_stream(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch).trigger(availableNow=True).start()
    )
    run_available(query)


def current_sessions(spark: SparkSession, sessions_path: str, deletions_path: str) -> DataFrame:
    live = live_sessions(spark, sessions_path, deletions_path)
    return live.select(
        "user_id", epoch_ms_to_timestamp("start_ms").alias("session_start"),
        epoch_ms_to_timestamp("end_ms").alias("session_end"), "events", "plays",
    )
