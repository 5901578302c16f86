"""Append-only changelog tables for streaming aggregates in update mode.

Each micro-batch appends the rows it updated, tagged with the batch id.  The
current value of a key is its row from the highest batch.  A replayed batch
appends the same rows again with the same id, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def latest_version(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The row of the highest batch per key (one aggregation, combined map-side)."""
    log = spark.read.parquet(path)
    payload = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])
