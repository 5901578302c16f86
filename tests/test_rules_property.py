"""Generated damage figures and storm dates against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.amounts import parse_damage_amount
from starforge.functions.dates import date_from_yearmonth_day

NUMBER = re.compile(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
MULTIPLIER = {"K": 1e3, "M": 1e6, "B": 1e9}


def damage(raw):
    if raw is None:
        return None
    cleaned = re.sub(r"[^0-9A-Z.]", "", raw.upper())
    if cleaned == "":
        return 0.0
    if "A" <= cleaned[-1] <= "Z":
        rest = cleaned[:-1]
        base = 1.0 if rest == "" else (float(rest) if NUMBER.match(rest) else None)
        return None if base is None else base * MULTIPLIER.get(cleaned[-1], 1.0)
    return float(cleaned) if NUMBER.match(cleaned) else None


def start_date(ym, day):
    if day is None or not re.fullmatch(r"[0-9]+", day):
        return None
    text = ym + f"{int(day):02d}" if ym is not None else None
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


figures = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,$-KkMmBbHhT?/ N", max_size=8),
    st.builds(lambda n, s: f"{n}{s}", st.floats(0, 1e4, allow_nan=False).map(lambda x: f"{x:.2f}"),
              st.sampled_from(["", "K", "M", "B", "k", "H"])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(figures, min_size=50, max_size=200))
def test_damage_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = {r.i: r.v for r in df.select("i", parse_damage_amount(F.col("raw")).alias("v")).collect()}
    for i, raw in enumerate(values):
        want = damage(raw)
        assert (got[i] is None) == (want is None), raw
        if want is not None:
            assert abs(got[i] - want) <= 1e-9 * max(1.0, abs(want)), raw


days = st.one_of(st.none(), st.integers(0, 40).map(str), st.sampled_from(["", " 3", "x", "007", "123"]))
months = st.builds(lambda y, m: f"{y}{m:02d}", st.integers(1950, 2020), st.integers(0, 13))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(months, days), min_size=50, max_size=200))
def test_start_date_rule(spark, pairs):
    df = spark.createDataFrame([(i, ym, d) for i, (ym, d) in enumerate(pairs)], "i int, ym string, d string")
    got = {r.i: r.v for r in df.select("i", date_from_yearmonth_day(F.col("ym"), F.col("d")).alias("v")).collect()}
    for i, (ym, d) in enumerate(pairs):
        assert got[i] == start_date(ym, d), (ym, d)
