"""Column rules: damage amounts, dates, epoch seconds, weekdays and hashed keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions.amounts import damage_amount_is_unreadable, parse_damage_amount
from starforge.functions.dates import date_from_yearmonth_day, parse_iso_date
from starforge.functions.keys import hash_location_key, hash_play_key, normalize_text_key, truncate_to_whole
from starforge.functions.time import calendar_parts, epoch_ms_to_second

DAMAGE_CASES = [
    (None, None), ("67K", 67_000.0), ("3.4M", 3_400_000.0), ("1.2B", 1_200_000_000.0),
    ("$1,250.5k", 1_250_500.0), (".5K", 500.0), ("-5K", 5_000.0), ("K", 1_000.0), ("H", 1.0),
    ("5H", 5.0), ("2T", 2.0), ("0", 0.0), ("0?", 0.0), ("", 0.0), ("?", 0.0), ("10.00K", 10_000.0),
    ("1.2.3K", None), ("5KK", None), ("N/A", None), (".", None), ("1DK", None), ("1E3", None),
]


def test_damage_amounts(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(DAMAGE_CASES)], "i int, raw string")
    got = {r.i: r.v for r in df.select("i", parse_damage_amount(F.col("raw")).alias("v")).collect()}
    for i, (raw, want) in enumerate(DAMAGE_CASES):
        assert got[i] == (pytest.approx(want) if want is not None else None), raw


def test_unreadable_damage_flag(spark):
    df = spark.createDataFrame([("1.2.3K",), ("5K",), (None,), ("N/A",)], "raw string")
    flags = [r[0] for r in df.select(damage_amount_is_unreadable(F.col("raw"))).collect()]
    assert flags == [True, False, False, True]


def test_storm_start_dates(spark):
    rows = [("201902", "3"), ("201902", "30"), ("201902", "123"), ("202004", "31"), ("195001", "0"),
            ("195001", None), ("202002", "29"), ("202102", "29"), ("195001", " 3"), ("195001", "x")]
    df = spark.createDataFrame(rows, "ym string, d string")
    got = [r[0] for r in df.select(date_from_yearmonth_day(F.col("ym"), F.col("d"))).collect()]
    assert got == [dt.date(2019, 2, 3), None, None, None, None, None, dt.date(2020, 2, 29), None, None, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2013-09-01",), ("2013-9-01",), ("2013-02-30",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()] == [dt.date(2013, 9, 1), None, None, None]


def test_epoch_seconds_and_parts(spark):
    df = spark.createDataFrame([(1541289601796,), (-1500,)], "ts long")
    rows = df.select(epoch_ms_to_second("ts").alias("t")).collect()
    assert rows[0].t == dt.datetime(2018, 11, 4, 0, 0, 1)
    assert rows[1].t == dt.datetime(1969, 12, 31, 23, 59, 58)
    sunday = df.limit(1).select(epoch_ms_to_second("ts").alias("t"))
    lake = sunday.select(*[c.alias(n) for n, c in calendar_parts(F.col("t")).items()]).first()
    sql = sunday.select(*[c.alias(n) for n, c in calendar_parts(F.col("t"), weekday_first=0).items()]).first()
    assert (lake.weekday, sql.weekday, lake.hour, lake.day) == (1, 0, 0, 4)


def test_iso_week_at_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 12),)], "t timestamp")
    parts = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("t")).items()]).first()
    assert (parts.week, parts.year) == (1, 2018)


def test_hashed_keys(spark):
    df = spark.createDataFrame([("United States ", " texas", 7, dt.datetime(2018, 11, 4, 0, 0, 1))],
                               "country string, state string, s int, t timestamp")
    row = df.select(
        hash_location_key(normalize_text_key(F.col("country")), normalize_text_key(F.col("state"))).alias("loc"),
        hash_location_key(F.lit("UNITED STATES"), F.lit(None).cast("string")).alias("null_loc"),
        hash_play_key(F.col("s"), F.col("t")).alias("play"),
    ).first()
    assert row.loc == "c2010d3607b53e99abbcf41bea5608a1"
    assert row.null_loc is None
    assert row.play == "ad424ac8c2357e7a067e77536a280dea"


def test_whole_number_truncation(spark):
    df = spark.createDataFrame([(200.9,), (-65.7,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_to_whole(F.col("x")).cast("long")).collect()] == [200, -65, None]


def test_normalize_keeps_inner_and_tab_space(spark):
    df = spark.createDataFrame([("  new\tyork  ",), ("île-verte",)], "s string")
    assert [r[0] for r in df.select(normalize_text_key(F.col("s"))).collect()] == ["NEW\tYORK", "ÎLE-VERTE"]


def test_reading_a_feed_pins_utc(spark, data_dir):
    from starforge.sources import feeds

    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    feeds.listen_log(spark, f"{data_dir}/sf0.001")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
