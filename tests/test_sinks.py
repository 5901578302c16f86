"""Readers and writers: round trips, save modes, reruns and co-located joins."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starforge.sources.writers import (
    insert_into, load_dimension, load_fact, reset_tables, write_colocated, write_parquet_by_month,
    write_table_set,
)

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("year", T.LongType()),
                       T.StructField("artist_id", T.StringType())])


def test_by_month_fails_on_rerun_unless_overwriting(spark, scratch):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3),)], "start_time timestamp")
    write_parquet_by_month(df, f"{scratch}/plays")
    with pytest.raises(Exception):
        write_parquet_by_month(df, f"{scratch}/plays")
    write_parquet_by_month(df, f"{scratch}/plays", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/plays").select("year", "month").first() == (2024, 1)


def test_table_set(spark, scratch):
    paths = write_table_set({"a": spark.range(2), "b": spark.range(3)}, scratch)
    assert {k: spark.read.parquet(v).count() for k, v in paths.items()} == {"a": 2, "b": 3}


def test_fact_appends_and_dimension_replaces(spark, scratch):
    reset_tables(spark, "sinks_test", f"{scratch}/db", {"fact": T.StructType([T.StructField("x", T.IntegerType())]),
                                                        "dim": T.StructType([T.StructField("x", T.IntegerType())])})
    load_fact(spark, "sinks_test.fact", spark.range(3).select(F.col("id").cast("string")))
    load_fact(spark, "sinks_test.fact", "select 7")
    assert spark.table("sinks_test.fact").count() == 4
    load_dimension(spark, "sinks_test.dim", spark.range(5))
    load_dimension(spark, "sinks_test.dim", spark.table("sinks_test.dim").where("x < 2"))
    assert sorted(r.x for r in spark.table("sinks_test.dim").collect()) == [0, 1]
    load_dimension(spark, "sinks_test.dim", spark.range(1), append=True)
    assert spark.table("sinks_test.dim").count() == 3
    with pytest.raises(ValueError):
        load_fact(spark, " ", "select 1")
    with pytest.raises(ValueError):
        load_dimension(spark, "sinks_test.dim", "")
    reset_tables(spark, "sinks_test", f"{scratch}/db", {"fact": T.StructType([T.StructField("x", T.IntegerType())])})
    assert spark.table("sinks_test.fact").count() == 0
    insert_into(spark, "sinks_test.fact", "select 'not a number'")
    assert spark.table("sinks_test.fact").first().x is None


def test_colocated_tables_join_without_exchange(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS coloc_test LOCATION '{scratch}/coloc'")
    a = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    b = spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    write_colocated(a, "coloc_test.a", "k", 4, f"{scratch}/coloc/a")
    write_colocated(b, "coloc_test.b", "k", 4, f"{scratch}/coloc/b")
    joined = spark.table("coloc_test.a").join(spark.table("coloc_test.b"), "k")
    with_no_broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_no_broadcast)
    assert "Exchange" not in plan
    assert joined.count() == 50


def test_appended_ids_continue_past_the_maximum(spark, scratch):
    from starforge.sources.writers import stage_table, with_ids_after

    reset_tables(spark, "ids_test", f"{scratch}/ids", {"fact": T.StructType([T.StructField("id", T.LongType()),
                                                                            T.StructField("v", T.StringType())])})
    for _ in range(2):
        rows = with_ids_after(spark, "ids_test.fact", spark.range(5).select(F.col("id").cast("string").alias("v")), "id")
        load_fact(spark, "ids_test.fact", rows.select("id", "v"))
    ids = [r.id for r in spark.table("ids_test.fact").collect()]
    assert len(ids) == len(set(ids)) == 10
    stage_table(spark, "ids_test.fact", spark.table("ids_test.fact").limit(0).checkpoint(eager=True))
    assert spark.table("ids_test.fact").count() == 0
