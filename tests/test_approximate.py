"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starforge.plans import listening


def test_listener_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.artist: (r.listeners_estimate, r.plays) for r in listening.approx_listeners_per_artist(spark, root).collect()}
    log = spark.read.parquet(f"{root}/listen_log.parquet").where("page = 'NextSong' and artist is not null")
    exact = log.groupBy("artist").agg(
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("n"), F.count(F.lit(1)).alias("p")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        est, plays = approx[r.artist]
        assert plays == r.p
        assert abs(est - r.n) <= 0.05 * r.n


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_session_length_quantiles_rank_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sessions = listening.session_summary(spark, root).where("user_id != ''").collect()
    for row in listening.approx_session_length_quantiles(spark, root).collect():
        durations = [s.duration_seconds for s in sessions if s.level_at_start == row.level]
        assert row.sessions == len(durations)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(durations, got, q)
