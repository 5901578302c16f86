"""Streaming jobs over landing files: two arrivals, a restart, and an empty run
give the same rows as the batch definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.plans import listening
from starforge.sources import feeds
from starforge.streaming.activity import current_daily_active_users, run_daily_active_pairs
from starforge.streaming.dedup import deduplicated_log, run_log_dedup
from starforge.streaming.events import append_new_events, read_store, unseen_events
from starforge.streaming.plays import current_plays_per_hour, run_plays_per_hour
from starforge.streaming.sessions import current_sessions, run_gap_sessions
from tests.compare import diff


def landed(spark, log, landing, files):
    day = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1)
    (log.where(F.col("log_file").isin(files)).withColumn("landing_day", day).repartition("landing_day")
     .write.mode("append").partitionBy("landing_day").json(landing))


def replay(spark, log, scratch, job):
    names = [r[0] for r in log.select("log_file").distinct().orderBy("log_file").collect()]
    half = len(names) // 2
    for part in (names[:half], names[half:], []):
        if part:
            landed(spark, log, f"{scratch}/landing", part)
        job(f"{scratch}/landing")


def same(a, b):
    extra, missing = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_plays_per_hour_and_daily_users(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    log = feeds.listen_log(spark, root)

    def jobs(landing):
        run_plays_per_hour(spark, landing, f"{scratch}/hours", f"{scratch}/cp_hours")
        run_daily_active_pairs(spark, landing, f"{scratch}/pairs", f"{scratch}/cp_pairs")

    replay(spark, log, scratch, jobs)
    plays = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    hours = plays.groupBy(F.window(F.timestamp_millis("ts"), "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    same(current_plays_per_hour(spark, f"{scratch}/hours"),
         hours.select(F.col("w.start"), F.col("w.end"), "plays"))
    dau = listening.daily_active_users(spark, root).where("active_users > 0").select("day", "active_users")
    same(current_daily_active_users(spark, f"{scratch}/pairs"), dau)


def test_log_dedup_and_gap_sessions(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    log = feeds.listen_log(spark, root)

    def jobs(landing):
        run_log_dedup(spark, landing, f"{scratch}/dedup", f"{scratch}/cp_dedup")
        run_gap_sessions(spark, landing, f"{scratch}/events", f"{scratch}/sessions", f"{scratch}/tomb", f"{scratch}/cp_s")

    replay(spark, log, scratch, jobs)
    same(deduplicated_log(spark, f"{scratch}/dedup"), listening.listen_log_dedup(spark, root))
    same(current_sessions(spark, f"{scratch}/sessions", f"{scratch}/tomb"), listening.listening_sessions_by_gap(spark, root))


def test_many_small_batches_merge_sessions_exactly(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    log = feeds.listen_log(spark, root)

    def jobs(landing):
        run_gap_sessions(spark, landing, f"{scratch}/events", f"{scratch}/sessions", f"{scratch}/tomb",
                         f"{scratch}/cp_s", max_files_per_trigger=12)

    replay(spark, log, scratch, jobs)
    same(current_sessions(spark, f"{scratch}/sessions", f"{scratch}/tomb"), listening.listening_sessions_by_gap(spark, root))
    batches = spark.read.parquet(f"{scratch}/sessions").select("batch_id").distinct().count()
    assert batches > 3


def test_arriving_events_move_once_and_are_stored_once(spark, data_dir, scratch):
    log = feeds.listen_log(spark, f"{data_dir}/odd")
    store, distinct = f"{scratch}/store", log.drop("log_file").distinct().count()
    for batch_id, new in ((0, distinct), (0, distinct), (1, 0)):
        assert append_new_events(spark, log, batch_id, store).count() == new
        assert read_store(spark, store).count() == distinct
    nothing = read_store(spark, f"{scratch}/none")
    in_pieces = unseen_events(log, nothing, pieces=5)
    same(in_pieces.select(*log.columns), listening.listen_log_dedup(spark, f"{data_dir}/odd").select(*log.columns))
    plan = unseen_events(log, nothing)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort [userId" in plan.split("Exchange hashpartitioning")[1]
