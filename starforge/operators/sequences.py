"""Ordered context within a key (previous and next row, position, running sums)
without putting a whole key into one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; one user holding a tenth of a log would then be sorted by a
single task.  Here rows are windowed within ``(key, bucket)`` - a bucket is a
slice of the order, such as an hour of event time - and the buckets are
stitched together through a small summary of one row per ``(key, bucket)``.
The result is exact: the same as the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def hour_bucket(ts_ms: Column) -> Column:
    """Hours since 1970 of an epoch-millisecond instant; a good default bucket."""
    return F.floor(ts_ms / F.lit(HOUR_MS))


def sequence_context(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add, per row of ``df`` within its ``key`` in ``order``:

    - ``_idx``: 1-based position in the key's sequence;
    - ``_prev_<c>`` / ``_next_<c>``: column ``c`` of the previous / next row (null at the ends);
    - ``_cum_<c>``: running sum of ``c`` up to and including the row;
    - ``_key_rows``: the number of rows of the key.

    ``bucket`` must not decrease along ``order`` (for example the hour of
    the first order column).  ``order`` should be a total order within a key.
    """
    b = "_bucket"
    # Dealt out explicitly: after a join on the key alone, Spark would keep all rows of a key in one task.
    data = df.withColumn(b, bucket).repartition(key, b)
    order_cols = [F.col(c) for c in order]
    w = Window.partitionBy(key, b).orderBy(*order_cols)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("_rn", F.row_number().over(w))
    for c in prev:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(w))
    for c in nxt:
        local = local.withColumn(f"_lnext_{c}", F.lead(c).over(w))
    for c in running:
        local = local.withColumn(f"_lcum_{c}", F.sum(c).over(w_run))

    rank = F.struct(*order_cols)
    aggs = [F.count(F.lit(1)).alias("_brows")]
    if prev:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in prev]), rank).alias("_blast"))
    if nxt:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in nxt]), rank).alias("_bfirst"))
    for c in running:
        aggs.append(F.sum(c).alias(f"_bsum_{c}"))
    # The summary is taken from the windowed rows: they are already clustered
    # by (key, bucket), so it needs no exchange of its own and reads nothing twice.
    summary = local.groupBy(key, b).agg(*aggs)
    ws = Window.partitionBy(key).orderBy(b)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    summary = summary.withColumn("_boffset", F.coalesce(F.sum("_brows").over(before), F.lit(0)))
    summary = summary.withColumn("_key_rows", F.sum("_brows").over(whole))
    if prev:
        summary = summary.withColumn("_bprev", F.lag("_blast").over(ws))
    if nxt:
        summary = summary.withColumn("_bnext", F.lead("_bfirst").over(ws))
    for c in running:
        summary = summary.withColumn(f"_boff_{c}", F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)))

    out = local.join(summary, [key, b])
    cols = {"_idx": F.col("_boffset") + F.col("_rn")}
    for c in prev:
        cols[f"_prev_{c}"] = F.when(F.col("_rn") == 1, F.col(f"_bprev.{c}")).otherwise(F.col(f"_lprev_{c}"))
    for c in nxt:
        cols[f"_next_{c}"] = F.when(F.col("_rn") == F.col("_brows"), F.col(f"_bnext.{c}")).otherwise(
            F.col(f"_lnext_{c}")
        )
    for c in running:
        cols[f"_cum_{c}"] = F.col(f"_boff_{c}") + F.col(f"_lcum_{c}")
    out = out.withColumns(cols)
    keep = [c for c in df.columns] + list(cols) + ["_key_rows"]
    return out.select(*keep)


def next_greater(df: DataFrame, key: str, column: str, bucket: Column) -> DataFrame:
    """Add ``_next_<column>``: the least greater value of ``column`` among the rows of the same ``key``.

    Rows with equal values share it.  It is null for the greatest value and for
    a null key.  ``bucket`` slices the values as in :func:`sequence_context`.
    """
    values = df.where(F.col(key).isNotNull()).select(key, column).distinct()
    after = sequence_context(values, key, [column], bucket, nxt=[column]).select(key, column, f"_next_{column}")
    return df.join(after, [key, column], "left")


def last_value_so_far(df: DataFrame, key: str, order: Sequence[str], column: str, bucket: Column) -> DataFrame:
    """Add ``_last_<column>``: the last value of ``column`` that isn't null among the rows of ``key`` up to this one.

    ``order`` and ``bucket`` are as in :func:`sequence_context`.  A row with a
    null key or bucket has only its own slice to look back on.
    """
    b, found = "_bucket", f"_last_{column}"
    local = df.withColumn(b, bucket).repartition(key, b)
    slice_so_far = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn(found, F.last(column, ignorenulls=True).over(slice_so_far))
    summary = local.groupBy(key, b).agg(F.max_by(found, F.struct(*order)).alias("_end"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, b, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return local.join(summary, [key, b], "left").select(*df.columns, F.coalesce(found, "_carried").alias(found))
