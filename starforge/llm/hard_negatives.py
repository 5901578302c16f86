"""Find, for pairs of an anchor and a positive, rows of other labels that score almost as high.

A row's score is its inner product with the anchor, taken over whole numbers:
each component x counts as floor(scale * x).  Higher scores come first, equal ones
in order of id.  An anchor's positives are its best rows of the same label; the
hard negatives of a positive are the best rows of other labels whose score lies
in a window below the positive's.

All rows are dealt into tiles of bounded size along their first component, and
each tile is packed into a tree: rows are sorted and halved by one component
after the other until they fit a leaf, and every node keeps the least and
greatest value of each component.  These bounds give an interval for the inner
product of an anchor with anything below the node.  A queue visits the nodes
with the highest bound first.  A node is left out if its interval misses all score
windows, or if its upper bound is strictly below the worst row that would still
be returned, so the result is exact.

Anchors visit the tiles in blocks, twice: for the positives, and then for the
negatives in the windows that the positives set.

Rows with a null label, a null vector or a component that is null or not finite take no part,
nor do vectors of another length than most.
Every repeated row counts, but rows with the anchor's own id are not among its
positives or negatives, and an anchor's id is asked for once.
Scores are exact up to 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm import tables

#: Rows of a leaf, leaves below an inner node, and anchors that travel together.
LEAF_ROWS, LEAVES, BLOCK = 256, 16, 256
#: A tile holds about this many rows at most; small tables are cut further so that all cores have work.
TILE_ROWS, LEAST_TILE_ROWS = 1 << 17, 1 << 10


class PackedTree:
    """Rows of one tile, packed by sorting and halving along one component after the other."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = self._packed(vectors, np.arange(len(ids)), 0)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.low, self.high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        inner = np.arange(0, len(starts), LEAVES)
        self.inner_low, self.inner_high = np.minimum.reduceat(self.low, inner), np.maximum.reduceat(self.high, inner)

    @staticmethod
    def _packed(vectors: np.ndarray, rows: np.ndarray, component: int) -> np.ndarray:
        if len(rows) <= LEAF_ROWS:
            return rows
        rows = rows[np.argsort(vectors[rows, component % vectors.shape[1]], kind="stable")]
        half = LEAF_ROWS * -(-len(rows) // (2 * LEAF_ROWS))
        return np.concatenate([PackedTree._packed(vectors, part, component + 1) for part in (rows[:half], rows[half:])])

    @staticmethod
    def _interval(anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return low @ up + high @ down, high @ up + low @ down

    def best(self, anchor: np.ndarray, own_id: int, label: int, same: bool, low: np.ndarray, high: np.ndarray, count: int) -> list[list[tuple]]:
        """For each score window the first ``count`` rows as (-score, id), of the same label or of others."""
        found: list[list[tuple]] = [[] for _ in low]
        least = low.astype(np.float64)

        def push(first: int, bottoms: np.ndarray, tops: np.ndarray, leaf: bool) -> None:
            useful = ((tops[:, None] >= least) & (bottoms[:, None] <= high)).any(axis=1)
            for k in np.flatnonzero(useful):
                heapq.heappush(queue, (-tops[k], leaf, first + int(k), bottoms[k]))

        queue: list[tuple] = []
        push(0, *self._interval(anchor, self.inner_low, self.inner_high), False)
        while queue:
            top, leaf, k, bottom = heapq.heappop(queue)
            if not ((-top >= least) & (bottom <= high)).any():
                continue
            if not leaf:
                below = slice(k * LEAVES, (k + 1) * LEAVES)
                push(k * LEAVES, *self._interval(anchor, self.low[below], self.high[below]), True)
                continue
            rows = slice(k * LEAF_ROWS, (k + 1) * LEAF_ROWS)
            scores = self.vectors[rows] @ anchor
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own_id) & (scores >= least.min())
            if not fits.any():
                continue
            scores, ids = scores[fits], self.ids[rows][fits]
            for w in range(len(low)):
                inside = (scores >= least[w]) & (scores <= high[w])
                if inside.any():
                    found[w] = heapq.nsmallest(count, found[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist())))
                    if len(found[w]) == count:
                        least[w] = -found[w][-1][0]
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(tiled: DataFrame, tiles: int, asked: DataFrame, same: bool, count: int) -> DataFrame:
    """The first ``count`` rows for every anchor and score window: ``id``, ``window``, ``found`` and ``score``.

    Each tile's rows reach one task ahead of the anchors, which are read block by block.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked.count() // BLOCK)))).alias("block")
    blocks = asked.groupBy(block).agg(F.collect_list(F.struct("id", "label", "vector", "low", "high")).alias("asked"))
    everywhere = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "asked")
    both = tiled.unionByName(everywhere, allowMissingColumns=True)
    dealt = both.repartitionById(tiles, F.col("tile")).sortWithinPartitions(F.col("asked").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tree = [], None
        for batch in batches:
            questions = batch.column("asked")
            row = batch.filter(questions.is_null())
            if row.num_rows:
                rows.append((row.column("id").to_numpy(), row.column("label").to_numpy(), _matrix(row.column("vector"))))
            if tree is None and rows and questions.null_count < batch.num_rows:
                tree = PackedTree(*map(np.concatenate, zip(*rows)))
                rows.clear()
            if tree is None:
                continue
            for block in questions.drop_null():
                block, out = block.values, []
                vectors, low, high = (_matrix(block.field(n)) for n in ("vector", "low", "high"))
                for k, (own, label) in enumerate(zip(block.field("id").to_pylist(), block.field("label").to_pylist())):
                    for window, best in enumerate(tree.best(vectors[k], own, label, same, low[k], high[k], count)):
                        out += [(own, window, found, int(-score)) for score, found in best]
                columns = np.array(out, dtype=np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "window", "found", "score"])

    local = dealt.select("asked", "id", "label", "vector").mapInArrow(run, "id long, window long, found long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, row_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` are rows of the same form, all of which are asked for.  A
    negative scores at most as high as the positive, and at least
    ``least_percent`` of it.  Pairs without such rows are absent.
    """
    length = rows.agg(F.mode(F.size(vector))).first()[0]

    def numbers(table: DataFrame) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double"))
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        usable = table.where(F.col(label).isNotNull() & F.col(row_id).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) == length))
        return usable.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))

    table = tables.stored(numbers(rows), "whole-vectors")
    asked = tables.stored(numbers(anchors).dropDuplicates(["id"]), "anchors")
    size = table.count()
    if not size:
        return _named(table.select(*(F.lit(None).cast("long").alias(n) for n in ("id", "positive", "rank", "found", "positive_score", "score"))))
    tiles = max(-(-size // TILE_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-size // LEAST_TILE_ROWS)))
    # Components are whole numbers, so a fraction taken from the row parts equal ones without changing their order.
    place = F.col("vector")[0] + F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    placed = tables.stored(table.withColumn("place", place), "placed-vectors")
    cuts = placed.agg(F.percentile_approx("place", [k / tiles for k in range(1, tiles)] or [1.0], 100 * tiles)).first()[0] if tiles > 1 else []
    tile = F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
    tiled = placed.select("id", "label", "vector", tile.alias("tile"))

    open_ended = asked.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    best = tables.stored(_search(tiled, tiles, open_ended, True, positives), "positives")
    # A missing positive leaves a window that nothing fits.
    of_anchor = best.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    each = lambda value, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda r: F.coalesce(value(F.try_element_at("scores", r).cast("double")), F.lit(none)))
    windows = asked.join(of_anchor, "id").select("id", "label", "vector", each(lambda s: F.ceil(s * least_percent / 100).cast("double"), float("inf")).alias("low"),
                                                 each(lambda s: s, float("-inf")).alias("high"))
    near = _search(tiled, tiles, tables.stored(windows, "score-windows"), False, negatives)
    chosen = best.select("id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    return _named(near.join(chosen, ["id", "window"]))


def _named(found: DataFrame) -> DataFrame:
    return found.select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).where("anchor_id is not null")
