"""Dollar amounts written as figures with a suffix, such as ``67K`` or ``3.4M``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers of the known suffixes; any other trailing letter multiplies by 1.
SUFFIX_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}

_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_damage_amount(raw: Column) -> Column:
    """Dollars from a damage figure, or null when it cannot be read.

    Null stays null.  The text is upper-cased and stripped of everything but
    digits, ``A``-``Z`` and ``.``; nothing left gives 0.  A trailing letter
    is a multiplier (K, M, B; 1 for any other letter) on the rest, which is 1
    when empty.  A number part that is not digits with at most one point
    gives null (``1.2.3K``, ``N/A``, ``5KK``).
    """
    cleaned = F.regexp_replace(F.upper(raw), r"[^0-9A-Z.]", "")
    last = F.substring(cleaned, -1, 1)
    rest = F.substring(cleaned, F.lit(1), F.length(cleaned) - 1)
    multiplier = F.lit(1.0)
    for letter, factor in SUFFIX_MULTIPLIERS.items():
        multiplier = F.when(last == letter, F.lit(factor)).otherwise(multiplier)
    with_suffix = F.when(rest == "", F.lit(1.0)).otherwise(_number(rest)) * multiplier
    return (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(cleaned == "", F.lit(0.0))
        .when(last.rlike("^[A-Z]$"), with_suffix)
        .otherwise(_number(cleaned))
    )


def damage_amount_is_unreadable(raw: Column) -> Column:
    """True for a figure that is present but gives no amount."""
    return raw.isNotNull() & parse_damage_amount(raw).isNull()
