"""Group texts that share most of their word shingles.

A text's set holds its distinct runs of ``words`` neighbouring words in lower
case (a shorter text is one shingle).  Two texts are linked when their sets
have a Jaccard similarity of ``percent`` or more; groups are the connected
components of the links.

MinHash values of a set are cut into bands, and texts that agree in a band meet
in a bucket.  The same values are folded into an odd sketch: each flips one
bit of a bitmap, so equal values cancel when two bitmaps are XORed, and the
bits left count the values that differ.  That is precise just where
similarities are high, and cheap enough to test every meeting.  Pairs that pass
are confirmed on the full sets.

Texts with equal sets are one node from the start.  Then every bucket is
compared with one central member, which joins the bulk of large groups with one
comparison for each member.  After that only texts that are not in their
bucket's largest group so far are compared with the others in the bucket.  No
bucket is capped.  With 36 bands of 5 values a pair at a similarity of 0.8 is
missed with a chance below one in a million.

Null and empty texts, and texts without words, have an empty set and are linked
with nothing.  Repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables
from starforge.llm.components import connected_components

BANDS, BAND_VALUES = 36, 5
SKETCH_BITS = 1024
_FACTORS, _SHIFTS = np.random.default_rng(7).integers(1, 2**63, size=(2, BANDS * BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: arrow_text.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of every row, in order of rows."""
    words = arrow_text.Words(block.lowered())
    at, hashes = words.windows(size)
    row = words.row[at]
    for short in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = words.hashes[words.bounds[short] : words.bounds[short + 1]]
        whole = np.uint64(len(own))
        for h in own:
            whole = arrow_text.mix(np.array([whole]) * np.uint64(arrow_text.MULTIPLIER) + h)[0]
        row, hashes = np.append(row, short), np.append(hashes, whole)
    first = np.unique(arrow_text.by_row(hashes, row), return_index=True)[1]
    first = first[np.argsort(row[first], kind="stable")]
    return row[first], hashes[first]


def signatures(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set key, band keys and odd sketch of every row; zeros for rows without shingles."""
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    filled = row[starts]
    least = np.zeros((len(starts), len(_FACTORS)), dtype=np.uint64)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)) if len(row) else ():
        least[:, k] = np.minimum.reduceat((hashes ^ shift) * factor, starts)
    bands = np.zeros((rows, BANDS), dtype=np.uint64)
    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(starts), 1))
    for k in range(BAND_VALUES):
        band = arrow_text.mix(band * np.uint64(arrow_text.MULTIPLIER) + least[:, k::BAND_VALUES])
    bands[filled] = band
    bit = (arrow_text.mix(least + np.arange(len(_FACTORS), dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((np.arange(len(starts))[:, None] * SKETCH_BITS + bit).ravel(), minlength=len(starts) * SKETCH_BITS)
    sketch = np.zeros((rows, SKETCH_BITS // 64), dtype=np.int64)
    sketch[filled] = np.packbits((flips & 1).astype(np.uint8).reshape(len(starts), SKETCH_BITS), axis=1).view(np.int64)
    keys = np.zeros(rows, dtype=np.uint64)
    if len(row):
        keys[filled] = arrow_text.mix(np.add.reduceat(arrow_text.mix(hashes), starts))
    return keys.view(np.int64), bands.view(np.int64), sketch


def most_different_bits(percent: int, slack: float = 0.15) -> int:
    """Bits in which sketches may differ for a pair that could be similar enough.

    Of k values a share of ``1 - similarity`` differs, and each of those flips
    a bit in both sketches.  ``slack`` is five standard deviations.
    """
    flips = 2 * BANDS * BAND_VALUES * (1 - percent / 100 + slack)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * flips / SKETCH_BITS)))


def _signed_texts(docs: DataFrame, text: str, words: int) -> DataFrame:
    def start():
        def work(batch: pa.RecordBatch) -> list:
            parts = []
            with np.errstate(over="ignore"):
                for block in arrow_text.text_blocks(batch.column(text)):
                    row, hashes = shingles(block, words)
                    parts.append((np.bincount(row, minlength=block.rows), *signatures(row, hashes, block.rows)))
            count, key, bands, sketch = map(np.concatenate, zip(*parts))
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
            return [count, key, lists(bands), lists(sketch)]

        return work

    return arrow_text.annotate(docs, "_n long, _set long, _bands array<long>, _sketch array<long>", start)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def start():
        def work(batch: pa.RecordBatch) -> list:
            sets = [[], []]
            for side, column in enumerate(("text_a", "text_b")):
                for block in arrow_text.text_blocks(batch.column(column)):
                    row, hashes = shingles(block, words)
                    sets[side].append((row + block.first_row, hashes))
            (row_a, a), (row_b, b) = (map(np.concatenate, zip(*s)) for s in sets)
            size = np.bincount(row_a, minlength=batch.num_rows) + np.bincount(row_b, minlength=batch.num_rows)
            keys = arrow_text.by_row(a, row_a)
            both = np.bincount(row_a[np.isin(keys, arrow_text.by_row(b, row_b))], minlength=batch.num_rows)
            return [100 * both >= percent * (size - both)]

        return work

    side = lambda s: texts.select(F.col("_set").alias(s), F.col("_text").alias(f"text_{s}"))
    return arrow_text.annotate(pairs.join(side("a"), "a").join(side("b"), "b"), "alike boolean", start, ["a", "b"]).where("alike").select("a", "b")


def _in_blocks(texts: DataFrame, side: str, size: int = 128) -> DataFrame:
    """Texts of every group in arrays of about ``size``."""
    count = texts.groupBy("group").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return texts.join(count, "group").groupBy("group", F.pmod(F.xxhash64("_set"), "blocks").alias(f"block_{side}")).agg(
        F.collect_list(F.struct("_set", "_sketch", "_text")).alias(side))


def _links_between(blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between the two arrays of every row; pairs are formed and dropped within the task."""
    limit = most_different_bits(percent)

    def read(texts: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        texts, sets = texts.values, []
        sketch = texts.field("_sketch").flatten().to_numpy().reshape(len(texts), -1)
        for block in arrow_text.text_blocks(texts.field("_text")):
            row, hashes = shingles(block, words)
            sets += np.split(hashes, np.searchsorted(row, np.arange(1, block.rows)))
        return texts.field("_set").to_numpy(), sketch, sets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (names, sketch, sets), (others, other_sketch, other_sets) = read(batch.column("a")[k]), read(batch.column("b")[k])
                found = []
                for i, own in enumerate(sets):
                    for j in np.flatnonzero(np.bitwise_count(other_sketch ^ sketch[i]).sum(axis=1) <= limit):
                        n, m = len(own), len(other_sets[j])
                        if 100 * min(n, m) >= percent * max(n, m):
                            both = len(np.intersect1d(own, other_sets[j], assume_unique=True))
                            if 100 * both >= percent * (n + m - both):
                                found.append((names[i], others[j]))
                a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return blocks.select("a", "b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (least id of the group) and ``keeper``; one row out for each row in.

    ``keeper`` is true for exactly one row of each group, one with the least id.
    """
    own = {"n_shingles", "component_id", "keeper"}
    kept = [c for c in docs.columns if c not in own and (keep is None or c in keep)]
    names = [f"_{i}_kept" for i in range(len(kept))]
    plain = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"),
                        *(F.col(c).alias(n) for c, n in zip(kept, names) if c != text))
    # Written with its row numbers, which are then the same for every later reader.
    signed = tables.stored(_signed_texts(plain, "_text", words), "signed-texts")

    nodes = tables.stored(signed.where("_n > 0").groupBy(F.col("_set").alias("node")).agg(F.min("_row").alias("_row")), "distinct-sets")
    members = signed.select("_row", "_bands").join(nodes, "_row").select("node", F.explode("_bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = tables.stored(members.join(shared, "band"), "buckets")
    # The text that meets most others is nearest to all of a group, often the original of its copies.
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size"))
    weight = buckets.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("weight"))
    heads = buckets.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("head"))
    met = buckets.select("node").distinct().join(nodes, "node").select("_row")
    # The only time that texts move; those that meet no other stay where they are.
    texts = tables.stored(signed.select("_row", "_set", "_n", "_sketch", "_text").join(met.hint("shuffle_hash"), "_row"), "texts-in-buckets")

    sketches = texts.select(F.col("_set").alias("node"), F.col("_n").alias("n"), F.col("_sketch").alias("sketch"))
    limit = most_different_bits(percent)

    def likely(n_a: Column, n_b: Column, a: Column, b: Column) -> Column:
        differing = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
        return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (differing <= limit)

    side = lambda s: sketches.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    alike = likely(F.col("n_a"), F.col("n_b"), F.col("sketch_a"), F.col("sketch_b"))
    first = buckets.join(heads, "band").where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    first = first.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b")
    links = tables.stored(_confirmed(first, texts, words, percent), "first-links")

    roots = connected_components(links)
    placed = buckets.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    open_buckets = tables.stored(placed.join(largest.select("band", "largest"), "band").join(sketches, "node"), "open-buckets")
    member = lambda s: open_buckets.select("band", F.col("node").alias(s), F.col("root").alias(f"root_{s}"), F.col("n").alias(f"n_{s}"),
                                           F.col("sketch").alias(f"sketch_{s}"), F.col("largest").alias(f"largest_{s}"))
    outside, others = member("a").where("root_a <> largest_a"), member("b")
    among = outside.join(others, (outside["band"] == others["band"]) & (F.col("root_a") != F.col("root_b")) & (F.col("root_b") != F.col("largest_b"))
                         & (F.col("a") < F.col("b")) & alike)
    more = _confirmed(among.select("a", "b").distinct(), texts, words, percent)
    # A large group may meet many texts that are just not similar enough, so those are compared block by block.
    body = texts.select("_set", "_sketch", "_text")
    near = outside.select(F.col("largest_a").alias("group"), F.col("a").alias("_set")).distinct()
    inside = placed.select(F.col("root").alias("group"), F.col("node").alias("_set")).distinct().join(near.select("group").distinct(), "group")
    blocks = _in_blocks(near.join(body, "_set"), "a").join(_in_blocks(inside.join(body, "_set"), "b"), "group")
    more = more.unionAll(_links_between(blocks.repartition("group", "block_a", "block_b"), words, percent))

    roots = connected_components(links.unionAll(more))
    grouped = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    ids = signed.where("_n > 0").groupBy(F.col("_set").alias("node")).agg(
        F.min("_id").alias("id"), F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_row")).alias("best"))
    ids = tables.stored(grouped.join(ids, "node"), "groups")
    whole = ids.groupBy("root").agg(F.min("id").alias("_component"), F.min("best")["_row"].alias("_keeper"))
    found = ids.select(F.col("node").alias("_set"), "root").join(whole, "root").drop("root")
    alone = F.col("_n") == 0
    return signed.drop("_bands", "_sketch").join(found.hint("shuffle_hash"), "_set", "left").select(
        *(F.col("_text" if c == text else n).alias(c) for c, n in zip(kept, names)), F.col("_n").alias("n_shingles"),
        F.when(alone, F.col("_id")).otherwise(F.col("_component")).alias("component_id"),
        (alone | (F.col("_row") == F.col("_keeper"))).alias("keeper"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document over pairs of neighbouring words."""
    found = near_duplicates(tables.documents(spark, root), words=2, keep=["doc_id"])
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
