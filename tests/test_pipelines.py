"""End-to-end jobs: files in, tables out, and what a rerun does."""

from __future__ import annotations

import pytest
from starforge.plans import  listening, warehouse
from starforge.sources import feeds

def rows_without(df, column):
    return sorted((tuple(r) for r in df.drop(column).collect()), key=str)


def test_warehouse_load_twice_gives_the_same_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    log, files = feeds.listen_log(spark, root), feeds.song_files(spark, root)
    first = rows_without(warehouse.run_warehouse_load(spark, log, files, "wh_test", f"{scratch}/wh"), "songplay_id")
    second = rows_without(warehouse.run_warehouse_load(spark, log, files, "wh_test", f"{scratch}/wh"), "songplay_id")
    assert first == second == rows_without(warehouse.warehouse_songplays(spark, root), "songplay_id")
    assert spark.table("wh_test.users").count() == warehouse.warehouse_users(spark, root).count()
    rejects = spark.read.parquet(f"{scratch}/wh/song_file_rejects")
    assert sorted(rejects.collect()) == sorted(listening.song_file_rejects_table(spark, root).collect())
