"""Keys: normalized place names, hashed location and play keys, row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text_key(c: Column) -> Column:
    """Upper-case (Unicode rules) and strip leading and trailing spaces only."""
    return F.trim(F.upper(c))


def hash_location_key(country: Column, state: Column, separator: str = "") -> Column:
    """Lower-case hex MD5 of country followed by state; null when either is null.

    The default has no separator so that the storm and temperature feeds
    produce the same key for the same place without a lookup table.
    """
    parts = [country, F.lit(separator), state] if separator else [country, state]
    return F.md5(F.concat(*parts))


def hash_play_key(session_id: Column, start_time: Column) -> Column:
    """MD5 of the session id in decimal followed by the second as ``yyyy-MM-dd HH:mm:ss``.

    Two plays of one session in the same second share this key.
    """
    return F.md5(F.concat(session_id.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss")))


def surrogate_row_id() -> Column:
    """A unique long per row with no meaning; no shuffle and no global ordering."""
    return F.monotonically_increasing_id()


def truncate_to_whole(c: Column) -> Column:
    """A number cut toward zero to a whole number, as ``decimal(18,0)``.

    A plain cast to ``decimal(18,0)`` would round half up instead.
    """
    return c.try_cast("bigint").cast("decimal(18,0)")
