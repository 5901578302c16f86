"""Event time: epoch milliseconds to whole-second timestamps and calendar parts.

Every part is computed in the session zone, which the library pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp cut down to the whole second (floor)."""
    return F.date_trunc("second", F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, milliseconds kept."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def weekday_from_sunday(ts: Column, first: int = 1) -> Column:
    """Day of week counted from Sunday: ``first`` for Sunday, ``first + 6`` for Saturday."""
    return F.dayofweek(ts) - F.lit(1 - first) if first != 1 else F.dayofweek(ts)


def calendar_parts(ts: Column, weekday_first: int = 1) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of a timestamp."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday_from_sunday(ts, weekday_first),
    }


def week_start_monday(ts: Column) -> Column:
    """Date of the Monday that starts the ISO week of a timestamp or date."""
    return F.date_trunc("week", ts).cast("date")
