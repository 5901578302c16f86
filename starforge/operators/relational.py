"""Relational building blocks used by the models.

They take column names as arguments and know nothing about songs or storms.
One-row-per-key picks are aggregations (``max_by`` over a total order), so a
hot key is combined map-side instead of landing whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to_schema(df: DataFrame, schema: T.StructType, by_position: bool = False) -> DataFrame:
    """Cast a result to a table's column names and types.

    By name (default) or by position, like ``INSERT ... SELECT``.  Casts are
    lenient: a value that does not fit becomes null instead of failing.
    """
    sources = df.columns if by_position else [f.name for f in schema.fields]
    if by_position and len(sources) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(sources)}")
    return df.select(
        *[F.col(src).try_cast(f.dataType).alias(f.name) for src, f in zip(sources, schema.fields)]
    )


def pick_one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], largest: bool = True
) -> DataFrame:
    """One row per key: the payload of the row that is greatest (or least) in ``order``.

    ``order`` should be a total order (end it with a unique column) so that
    the pick is reproducible.  Runs as a partial aggregation.
    """
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    row = F.struct(*[F.col(p) for p in payload])
    pick = (F.max_by if largest else F.min_by)(row, rank).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def dedup_keep_least(log: DataFrame, column: str = "log_file") -> DataFrame:
    """One row per distinct value of the other columns, keeping the least ``column``."""
    others = [c for c in log.columns if c != column]
    return log.groupBy(*others).agg(F.min(column).alias(column)).select(*log.columns)


def anti_join_new_keys(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key is not yet in the target; existing keys are never updated."""
    existing = target.select(key).where(F.col(key).isNotNull()).distinct()
    return rows.where(F.col(key).isNotNull()).join(existing, key, "left_anti")


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, then remove repeated rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
