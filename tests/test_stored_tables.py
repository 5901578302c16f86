"""Wide plays, the stored user table and erasure on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.sequences import last_value_so_far
from starforge.plans import wide_plays, warehouse
from starforge.session import session_conf
from starforge.plans.erasure import erase_rows
from starforge.streaming import users
from tests.rows import log_frame


def test_last_value_is_carried_over_empty_slices(spark):
    rows = [(1, 5, None), (1, 6, "a"), (1, 25, None), (1, 47, None), (1, 48, "b"), (2, 50, None), (None, 3, "c"), (None, 44, None)]
    got = last_value_so_far(spark.createDataFrame(rows, "k long, at long, v string"), "k", ["at"], "v", F.floor(F.col("at") / 10))
    assert {(r.k, r.at): r._last_v for r in got.collect()} == {
        (1, 5): None, (1, 6): "a", (1, 25): "a", (1, 47): "a", (1, 48): "b", (2, 50): None, (None, 3): "c", (None, 44): None}


def test_wide_plays_keep_every_play_and_never_mix_rows(spark, data_dir, scratch):
    wide = wide_plays.wide_play_table(spark, f"{data_dir}/odd", scratch)
    fact = spark.read.parquet(f"{scratch}/songplays")
    assert wide.schema == wide_plays.WIDE_PLAYS and wide.count() == fact.count()
    assert wide.select(fact.columns).exceptAll(fact).isEmpty()
    dimensions = {"users": warehouse.warehouse_users, "songs": warehouse.warehouse_songs, "artists": warehouse.warehouse_artists}
    for name, build in dimensions.items():
        key, columns = wide_plays.ADDED[name]
        known = build(spark, f"{data_dir}/odd").select(key, *[F.col(old).alias(new) for old, new in columns.items()])
        used = wide.select(key, *columns.values()).distinct()
        assert used.where(F.col(key).isNotNull()).exceptAll(known.distinct()).isEmpty()
        assert used.where(F.col(key).isNull()).count() <= 1 and used.count() == used.select(key).distinct().count()
    parts = warehouse.warehouse_time(spark, f"{data_dir}/odd")
    assert wide.select(parts.columns).distinct().exceptAll(parts).isEmpty()


def test_plays_move_once_for_songs_and_artists(spark):
    fact = spark.createDataFrame([(1, None, 5, "free", s, a, 1, "x", "y") for s, a in (("S", "A"), ("S", None), (None, "A"), (None, None), ("?", "A"))],
                                 warehouse.SONGPLAYS)
    songs = spark.createDataFrame([("S", "title", "A", 2000, 1.0)], warehouse.SONGS)
    artists = spark.createDataFrame([("A", "name", None, 1.0, 2.0)], warehouse.ARTISTS)
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        wide = wide_plays.widen_plays(fact, spark.createDataFrame([], warehouse.USERS), songs, artists)
        lines = wide._jdf.queryExecution().executedPlan().toString().splitlines()
        got = {(r.song_id, r.artist_id): (r.title, r.artist_name) for r in wide.collect()}
    assert got == {("S", "A"): ("title", "name"), ("S", None): ("title", None), (None, "A"): (None, "name"), (None, None): (None, None),
                   ("?", "A"): (None, "name")}
    assert sum("Exchange hashpartitioning" in line and "songplay_id#" in below for line, below in zip(lines, lines[1:])) < 3


def _levels(spark, store: str) -> dict:
    return {r.user_id: r.level for r in users.current_users(spark, store).collect()}


def test_a_late_event_never_brings_back_an_old_level(spark, scratch):
    new = log_frame(spark, [{"userId": "1", "ts": 2000, "level": "paid"}, {"userId": "01", "ts": None}, {"userId": "", "ts": 9000}])
    late = log_frame(spark, [{"userId": "1", "ts": 1000}, {"userId": "2", "ts": 1}])
    for batch_id, arrived in enumerate([new, late, late]):
        users.merge_users(spark, arrived, batch_id, scratch, folders=2)
    assert _levels(spark, scratch) == {"1": "paid", "01": "free", "2": "free"}


def test_users_lost_while_folders_were_replaced_come_back(spark, scratch):
    users.merge_users(spark, log_frame(spark, [{"userId": "1", "level": "paid"}]), 0, scratch, folders=1)
    arrived = log_frame(spark, [{"userId": "2"}])
    users.merge_users(spark, arrived, 1, scratch, folders=1)
    # The state of a run that broke off after the old folder went away.
    spark.createDataFrame([], users.STORED).write.mode("overwrite").parquet(f"{scratch}/users")
    users.merge_users(spark, arrived, 1, scratch, folders=1)
    assert _levels(spark, scratch) == {"1": "paid", "2": "free"}


@pytest.mark.parametrize("folders", [[], ["day"], ["place", "day"]])
def test_erasure_empties_folders_and_can_be_resumed(spark, scratch, folders):
    schema = "who string, place string, day int, n int"
    rows = [("a", "x/y z+", 1, 1), ("a", "x/y z+", 1, 2), ("b", "q", 2, 3), ("a", "q", 2, 4), (None, None, None, 5), ("a", None, 3, 6), ("c", "r", 4, 7)]
    path = f"{scratch}/data"
    spark.createDataFrame(rows, schema).write.partitionBy(*folders).parquet(path)
    erased = spark.createDataFrame([("a",), ("nobody",)], "erased_id string")

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(path).select("who", "place", "day", "n")

    for _ in range(2):
        erase_rows(stored(), F.col("who"), erased, path, f"{scratch}/request", folders)
        assert sorted(map(tuple, stored().collect()), key=lambda r: r[3]) == [r for r in rows if r[0] != "a"]
