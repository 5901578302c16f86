"""How the lake, warehouse and hourly music models differ, case by case."""

from __future__ import annotations

from starforge.plans import  warehouse
from starforge.sources.staging import stage_listen_events, stage_song_files
from tests.rows import log_frame, song, song_files_frame

T0 = 1704067200000


def test_warehouse_latest_level_counts_null_ts_last(spark):
    log = log_frame(spark, [{"userId": "5", "level": "paid", "ts": T0, "page": "Home"},
                            {"userId": "5", "level": "free", "ts": None, "page": "Home"}])
    assert [r.level for r in warehouse.build_users(stage_listen_events(log)).collect()] == ["free"]


def test_loaded_user_is_never_updated(spark, scratch):
    from starforge.sources.writers import insert_into, reset_tables

    db = "users_append_test"
    reset_tables(spark, db, f"{scratch}/db", {"users": warehouse.USERS})
    first = stage_listen_events(log_frame(spark, [{"userId": "5", "level": "free", "page": "Home"}]))
    insert_into(spark, f"{db}.users", warehouse.build_users(first))
    later = stage_listen_events(log_frame(spark, [{"userId": "5", "level": "paid", "ts": T0 + 1},
                                                  {"userId": "6", "level": "paid", "ts": T0 + 2}]))
    appended = warehouse.append_new_users(spark, f"{db}.users", later)
    assert [r.user_id for r in appended.collect()] == [6]
    assert sorted((r.user_id, r.level) for r in spark.table(f"{db}.users").collect()) == [(5, "free"), (6, "paid")]


def test_newest_song_names_the_warehouse_artist(spark):
    files = song_files_frame(spark, [song("S1", "x", "A1", "Old Name", year=2000),
                                     song("S2", "y", "A1", "No Year Name", year=None)])
    assert [r.name for r in warehouse.build_artists(stage_song_files(files)).collect()] == ["No Year Name"]


def test_event_key_tells_null_positions_apart(spark):
    from starforge.plans.music import unique_events

    log = log_frame(spark, [{"artist": None, "song": "x"}, {"artist": "x", "song": None},
                            {"artist": "x", "song": None, "log_file": "log_data/2024/01/2024-01-03-events.json"}])
    assert unique_events(log).count() == 2
    assert unique_events(log, "artist").count() == 2
