"""The bucket-split ordered context equals a plain window over the whole key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.sequences import sequence_context


def test_matches_unsplit_window(spark):
    rng = random.Random(5)
    # One hot key with most rows, a few cold ones, ties on the first order column.
    rows = [(("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 4)}"), rng.randint(0, 50), i, rng.randint(0, 1))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, tie long, x long")
    got = sequence_context(df, "k", ["t", "tie"], F.floor(F.col("t") / 7), prev=["t", "x"], nxt=["tie"], running=["x"])
    w = Window.partitionBy("k").orderBy("t", "tie")
    want = df.select(
        "k", "t", "tie", "x", F.row_number().over(w).alias("_idx"), F.lag("t").over(w).alias("_prev_t"),
        F.lag("x").over(w).alias("_prev_x"), F.lead("tie").over(w).alias("_next_tie"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum_x"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("_key_rows"),
    )
    cols = want.columns
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())
