"""The climate model: storm and monthly temperature feeds to two facts and two
shared dimensions, checked before anything is written.

Storm and temperature rows share a location key without a lookup table: the
MD5 of country followed by state.  Storm states are trimmed but keep their
case, so a badly cased storm state matches no location.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.amounts import parse_damage_amount
from starforge.functions.dates import date_from_yearmonth_day, date_parts, parse_iso_date, year_month
from starforge.functions.keys import hash_location_key, normalize_text_key
from starforge.operators.quality import CheckFailed, check_keys_covered, check_keys_overlap
from starforge.operators.relational import union_distinct
from starforge.sources import feeds, schemas
from starforge.sources.readers import scan_csv_gzip_glob, scan_csv_header
from starforge.sources.writers import write_table_set

STORM_COUNTRY = "UNITED STATES"


def storm_start_date():
    return date_from_yearmonth_day(F.col("BEGIN_YEARMONTH"), F.col("BEGIN_DAY"))


def storm_location_key():
    return hash_location_key(F.lit(STORM_COUNTRY), F.trim(F.col("STATE")))


def temperature_location_key():
    return hash_location_key(normalize_text_key(F.col("Country")), normalize_text_key(F.col("State")))


def build_storms(storms_raw: DataFrame, *carried: str) -> DataFrame:
    """One row per storm row: start date, location key and damage in dollars. No shuffle.

    ``carried`` names further input columns to hand on.
    """
    return storms_raw.select(
        storm_start_date().alias("start_date"),
        F.col("EVENT_ID").alias("event_id"), F.col("EPISODE_ID").alias("episode_id"),
        storm_location_key().alias("location_id"),
        F.col("EVENT_TYPE").alias("event_type"), F.col("MAGNITUDE_TYPE").alias("magnitude_type"),
        F.col("MAGNITUDE").alias("magnitude"),
        parse_damage_amount(F.col("DAMAGE_PROPERTY")).alias("damage_property"),
        parse_damage_amount(F.col("DAMAGE_CROPS")).alias("damage_crops"),
        F.col("DEATHS_DIRECT").alias("deaths_direct"), F.col("INJURIES_DIRECT").alias("injuries_direct"),
        *carried,
    )


def build_locations(temps_raw: DataFrame) -> DataFrame:
    """Distinct normalized state and country pairs of the temperature feed, with their key."""
    return temps_raw.select(
        temperature_location_key().alias("location_id"),
        normalize_text_key(F.col("State")).alias("state"),
        normalize_text_key(F.col("Country")).alias("country"),
    ).distinct()


def build_temperatures(temps_raw: DataFrame) -> DataFrame:
    """One row per reading keyed by year-month and location; readings stay text. No shuffle."""
    return temps_raw.select(
        year_month(parse_iso_date(F.col("dt"))).alias("date_year_month"),
        temperature_location_key().alias("location_id"),
        F.col("AverageTemperature").alias("average_temperature"),
        F.col("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
    )


def build_dates(storms: DataFrame, temps_raw: DataFrame | None = None) -> DataFrame:
    """Every distinct observed date with its parts; a null date is one all-null row."""
    dates = storms.select(F.col("start_date").alias("date"))
    if temps_raw is not None:
        dates = union_distinct(dates.distinct(), temps_raw.select(parse_iso_date(F.col("dt")).alias("date")).distinct())
    else:
        dates = dates.distinct()
    return dates.select("date", *[c.alias(n) for n, c in date_parts(F.col("date")).items()])


def quality_report(storms: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Two checks: some storm matches a location; every storm has exactly one date row.

    Storms are counted once per (location, date); both checks read that one
    aggregate, so the storm fact is scanned and shuffled once.
    """
    per_key = storms.groupBy("location_id", "start_date").agg(F.count(F.lit(1)).alias("_storms"))
    loc = check_keys_overlap("storm_locations", per_key, "location_id", locations, "location_id", "_storms")
    dat = check_keys_covered("storm_dates", per_key, "start_date", dates, "date", "_storms")
    return loc.unionByName(dat)


@dataclass
class ClimateBuild:
    report: DataFrame
    passed: bool
    paths: dict


def run_climate_pipeline(
    spark: SparkSession, storms_raw: DataFrame, temps_raw: DataFrame, out_root: str, raise_on_failure: bool = True
) -> ClimateBuild:
    """Build the four tables, check them, and write all four only if both checks pass.

    The report is computed once and brought back (two rows).  On a failed
    check nothing is written; with ``raise_on_failure`` the run then raises
    :class:`CheckFailed` carrying the report.
    """
    storms = build_storms(storms_raw).persist()
    try:
        temperatures = build_temperatures(temps_raw)
        locations = build_locations(temps_raw)
        dates = build_dates(storms, temps_raw)
        checks = quality_report(storms, locations, dates)
        rows = checks.collect()
        report = spark.createDataFrame(rows, checks.schema)
        passed = all(r["passed"] for r in rows)
        paths = {}
        if passed:
            paths = write_table_set(
                {"storms": storms, "temperatures": temperatures, "locations": locations, "dates": dates}, out_root
            )
    finally:
        storms.unpersist()
    if not passed and raise_on_failure:
        failed = [r["check_name"] for r in rows if not r["passed"]]
        raise CheckFailed(f"climate checks failed: {', '.join(failed)}; nothing written", rows)
    return ClimateBuild(report, passed, paths)


def read_storm_files(spark: SparkSession, glob: str) -> DataFrame:
    """Yearly gzip CSV storm files with a header; a file whose header differs fails."""
    return scan_csv_gzip_glob(spark, glob, schemas.STORM_EVENTS)


def read_temperature_file(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_header(spark, path, schemas.TEMPERATURE_READINGS)


def climate_star_schema_from_files(
    spark: SparkSession, storm_glob: str, temperature_path: str, out_root: str, raise_on_failure: bool = True
) -> ClimateBuild:
    return run_climate_pipeline(
        spark, read_storm_files(spark, storm_glob), read_temperature_file(spark, temperature_path), out_root,
        raise_on_failure,
    )


def climate_storms(spark: SparkSession, root: str) -> DataFrame:
    return build_storms(feeds.storm_events(spark, root))


def climate_locations(spark: SparkSession, root: str) -> DataFrame:
    return build_locations(feeds.temperature_readings(spark, root))


def climate_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return build_temperatures(feeds.temperature_readings(spark, root))


def climate_dates(spark: SparkSession, root: str) -> DataFrame:
    return build_dates(build_storms(feeds.storm_events(spark, root)), feeds.temperature_readings(spark, root))


def climate_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    temps = feeds.temperature_readings(spark, root)
    storms = build_storms(feeds.storm_events(spark, root))
    return quality_report(storms, build_locations(temps), build_dates(storms, temps))
