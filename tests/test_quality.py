"""Checks pass and fail as stated, and a failed climate check writes nothing."""

from __future__ import annotations

import os

import pytest

from starforge.operators.quality import CheckFailed, check_not_empty, require_passed
from starforge.plans import climate
from starforge.sources import schemas

STORM_DEFAULTS = {c: None for c in schemas.STORM_EVENT_COLUMNS}


def storms_frame(spark, rows):
    full = [tuple({**STORM_DEFAULTS, **r}[c] for c in schemas.STORM_EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.STORM_EVENTS)


def temps_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TEMPERATURE_READINGS)


# Storm and temperature rows made up for the test.
TEMPS = [("2019-02-01", "5.5", "0.2", "Texas", "United States")]


def test_not_empty_check(spark):
    full = spark.range(3)
    report = check_not_empty({"full": full, "empty": full.limit(0)})
    assert {r.table_name: r.passed for r in report.collect()} == {"full": True, "empty": False}
    with pytest.raises(CheckFailed, match="empty"):
        require_passed(report, "table_name")
    with pytest.raises(ValueError):
        check_not_empty({})


def report_of(spark, storms):
    s = climate.build_storms(storms_frame(spark, storms))
    t = temps_frame(spark, TEMPS)
    return {r.check_name: r for r in climate.quality_report(s, climate.build_locations(t), climate.build_dates(s, t)).collect()}


def test_location_overlap_passes_with_some_unmatched(spark):
    r = report_of(spark, [
        {"EVENT_ID": "1", "STATE": "TEXAS ", "BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "3"},
        {"EVENT_ID": "2", "STATE": "GULF OF MEXICO", "BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "3"},
    ])
    loc, dates = r["storm_locations"], r["storm_dates"]
    assert (loc.total_rows, loc.matched_rows, loc.missing_rows, loc.passed) == (2, 1, 1, True)
    assert (dates.missing_rows, dates.repeated_rows, dates.passed) == (0, 0, True)


def test_location_overlap_fails_when_nothing_matches(spark):
    r = report_of(spark, [{"EVENT_ID": "1", "STATE": "Texas", "BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "3"}])
    assert not r["storm_locations"].passed


def test_impossible_date_fails_and_nothing_is_written(spark, scratch):
    storms = storms_frame(spark, [{"EVENT_ID": "1", "STATE": "TEXAS", "BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "30"}])
    with pytest.raises(CheckFailed) as failure:
        climate.run_climate_pipeline(spark, storms, temps_frame(spark, TEMPS), f"{scratch}/model")
    assert any(r["check_name"] == "storm_dates" and not r["passed"] for r in failure.value.report)
    assert not os.path.exists(f"{scratch}/model")


def test_passing_checks_write_all_four_tables(spark, scratch):
    storms = storms_frame(spark, [{"EVENT_ID": "1", "STATE": "TEXAS", "BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "1",
                                   "DAMAGE_PROPERTY": "5K"}])
    build = climate.run_climate_pipeline(spark, storms, temps_frame(spark, TEMPS), f"{scratch}/model")
    assert build.passed
    assert sorted(os.listdir(f"{scratch}/model")) == ["dates", "locations", "storms", "temperatures"]
    again = climate.run_climate_pipeline(spark, storms, temps_frame(spark, TEMPS), f"{scratch}/model")
    assert again.passed
    assert spark.read.parquet(f"{scratch}/model/storms").first().damage_property == 5000.0


def test_climate_job_from_landed_csv_files(spark, scratch):
    import gzip

    # Storm and temperature files made up for the test; the second storm file has the columns in another order.
    os.makedirs(f"{scratch}/storms")
    header = ",".join(schemas.STORM_EVENT_COLUMNS)
    row = {c: "" for c in schemas.STORM_EVENT_COLUMNS}
    row.update({"BEGIN_YEARMONTH": "201902", "BEGIN_DAY": "3", "EVENT_ID": "1", "STATE": "TEXAS ", "YEAR": "2019",
                "EVENT_TYPE": "Hail", "DAMAGE_PROPERTY": "$1,250K"})
    with gzip.open(f"{scratch}/storms/2019.csv.gz", "wt") as f:
        f.write(header + "\n" + ",".join(f'"{row[c]}"' if row[c] else "" for c in schemas.STORM_EVENT_COLUMNS) + "\n")
    with open(f"{scratch}/temps.csv", "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,State,Country\n2019-02-01,5.5,0.2,Texas,United States\n")
    build = climate.climate_star_schema_from_files(spark, f"{scratch}/storms/*.csv.gz", f"{scratch}/temps.csv",
                                                   f"{scratch}/model")
    assert build.passed
    storm = spark.read.parquet(f"{scratch}/model/storms").first()
    assert storm.damage_property == 1_250_000.0 and storm.location_id == "c2010d3607b53e99abbcf41bea5608a1"
    with gzip.open(f"{scratch}/storms/2020.csv.gz", "wt") as f:
        f.write(",".join(reversed(schemas.STORM_EVENT_COLUMNS)) + "\n")
    with pytest.raises(Exception):
        climate.climate_star_schema_from_files(spark, f"{scratch}/storms/*.csv.gz", f"{scratch}/temps.csv",
                                               f"{scratch}/model2")
    assert not os.path.exists(f"{scratch}/model2")
