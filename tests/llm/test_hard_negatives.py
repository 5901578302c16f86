"""Hard negatives against a comparison of every anchor with every row (all vectors made up)."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import hard_negatives

FORM = "vec_id long, label int, embedding array<float>, id string"


def vectors(count: int, seed: int, size: int = 6) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=(4, size))
    return [(i, int(rng.integers(4)), [float(np.float32(x)) for x in (centre[i % 4] + rng.normal(size=size) * 0.6)], "own") for i in range(count)]


def compared(rows: list[tuple], every: int) -> Counter:
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for anchor in {r[0]: r for r in whole if r[0] % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], v)), i, label) for i, label, v in whole if i != anchor[0])
        for score, positive, _ in [s for s in scored if s[2] == anchor[1]][:5]:
            inside = [s for s in scored if s[2] != anchor[1] and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            for rank, (other, negative, _) in enumerate(inside, 1):
                out[anchor[0], positive, rank, negative, -score, -other] += 1
    return out


@pytest.mark.parametrize("count, copies", [(900, 1), (5000, 900)])
def test_equals_full_comparison(spark, count, copies):
    rows = vectors(count, count)
    rows += [(count + k, k % 4, rows[3][2], "copy") for k in range(copies)]
    rows += [rows[8], (None, 1, rows[0][2], None), (-1, None, rows[0][2], None), (-2, 1, None, None), (-3, 1, [], None), (-50, 1, [1.0], None),
             (-4, 1, [float("nan")] + [0.0] * 5, None), (-100, 1, [None] + [0.0] * 5, None), (-150, 2, [0.0] * 6, None)]
    table = spark.createDataFrame(rows, FORM).repartition(3)
    got = hard_negatives.hard_negatives(table, table.where(F.col("vec_id") % 50 == 0))
    assert Counter(tuple(r) for r in got.collect()) == compared(rows, 50)


def test_empty_tables(spark):
    table = spark.createDataFrame(vectors(20, 1), FORM)
    assert hard_negatives.hard_negatives(table.where("false"), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.where("false")).count() == 0


def test_tree_leaves_out_what_cannot_be_returned():
    # Two far groups: an anchor in one of them never reads the other's rows.
    near, far = np.full((2000, 3), 100.0) + np.arange(2000)[:, None] % 7, np.full((2000, 3), -100.0)
    tree = hard_negatives.PackedTree(np.arange(4000), np.zeros(4000, int), np.concatenate([near, far]))
    tree.vectors[(tree.vectors < 0).all(axis=1)] = np.nan
    best = tree.best(np.ones(3), -1, 0, True, np.array([-np.inf]), np.array([np.inf]), 5)
    assert best == [[(-318.0, i) for i in (6, 13, 20, 27, 34)]]
