"""Dates from the text fields of the storm and temperature feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_yearmonth_day(yearmonth: Column, day: Column) -> Column:
    """``yyyyMM`` text plus a day-of-month text as a date, or null.

    The day must be the text of a whole number; it is padded to two digits
    (a three-digit day stays three digits and so gives null).  Impossible
    dates (day 0, 31 April, 30 February) give null instead of failing.
    """
    whole_day = F.when(day.rlike(r"^[0-9]+$"), day.try_cast("int"))
    text = F.concat(yearmonth, F.format_string("%02d", whole_day))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when it is not a valid date in that form."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month and day of month of a date, and its ``yyyy-MM`` key."""
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "year_month": year_month(d)}
