"""Remove long passages that occur more than once in a corpus, byte for byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same text or another, is removed.

A suffix array shows repeats as neighbours with a long common prefix, but one
over the whole corpus can't be shared out.  Here content chooses where to
look.  Of each window of ``length`` bytes the 32-byte string with the least
hash is the anchor, so equal windows have the same anchor at the same place,
and a snippet around each anchor (under twice ``length``) holds all windows
that chose it.  Snippets with equal anchors meet in one partition, lined up.
There the suffix order is built column by column, from the right: each round
puts one more byte in front of every snippet, derives the new order and common
prefixes from those of the round before (which byte stands before which suffix
is the Burrows-Wheeler transform), and reads its bytes from a file on disk in
sequence.  A window is repeated when a neighbour shares ``length`` bytes.

Equal snippets are counted first and enter once.  Strings common enough to show
in a small sample of texts are anchors only for windows made of nothing else;
their snippets end where the common passage ends, so they are few, however many
texts hold the passage.  The sample decides how work is dealt, not what is found.

An anchor may still have very many different snippets.  A window reaches at least
half of its other bytes to one side of the anchor, so snippets of such an anchor
are dealt out twice, by that many bytes before it and by as many after it: two
equal windows meet at least once.

Null and empty texts have no bytes.  Repeated rows count as other places, so
their passages are repeats of each other.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables

ANCHOR_BYTES = 32
SAMPLE_DOCUMENTS, COMMON_IN_SAMPLE = 2_000, 20
#: An anchor with more different snippets than this is dealt out by what stands beside it.
MANY_SNIPPETS = 20_000


def _gram_hashes(block: arrow_text.Block) -> np.ndarray:
    starts = np.arange(max(0, len(block.data) - ANCHOR_BYTES + 1))
    return block.span_hashes(starts, starts + ANCHOR_BYTES)


def _least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of keys[i : i + width] for every i, by doubling."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


class Snippets:
    """Anchors of a block's windows and the snippet around each, as places in the block."""

    def __init__(self, block: arrow_text.Block, length: int, common: np.ndarray):
        grams, width = _gram_hashes(block), length - ANCHOR_BYTES + 1
        none = np.zeros(0, dtype=np.int64)
        self.anchor, self.place, self.row, self.first, self.end = grams[:0], none, none, none, none
        if len(grams) < width:
            return
        frequent = np.zeros(len(grams), dtype=bool)
        if len(common):
            likely = np.zeros(1 << 16, dtype=bool)
            likely[(common >> np.uint64(48)).astype(np.int64)] = True
            maybe = np.flatnonzero(likely[(grams >> np.uint64(48)).astype(np.int64)])
            frequent[maybe] = np.isin(grams[maybe], common)
        # Common strings last, then by hash, then by place.
        keys = (frequent.astype(np.uint64) << np.uint64(63)) | (grams >> np.uint64(33) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        chosen = (_least_in_window(keys, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(chosen))
        row = np.repeat(np.arange(block.rows), np.diff(block.offsets))[: len(chosen)]
        inside = starts + length <= block.offsets[row + 1]
        self.place = np.unique(chosen[inside])
        self.anchor = grams[self.place]
        self.row = np.searchsorted(block.offsets, self.place, side="right") - 1
        first = np.maximum(self.place - width + 1, block.offsets[self.row])
        end = np.minimum(self.place + length, block.offsets[self.row + 1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], frequent, [False]]).astype(np.int8)))
        run = np.searchsorted(edges, self.place, side="right")
        held = frequent[self.place]
        first[held] = np.maximum(first[held], edges[run[held] - 1])
        end[held] = np.minimum(end[held], edges[run[held]] - 1 + ANCHOR_BYTES)
        self.first, self.end = first, end


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _common_strings(docs: DataFrame) -> np.ndarray:
    """Hashes of the strings that many texts of a small sample share."""
    rows = docs.count()
    share = int(min(1.0, SAMPLE_DOCUMENTS / max(rows, 1)) * 1_000_000)
    sample = docs.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < share).select("text")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for text in batch.column("text"):
                block = next(arrow_text.text_blocks(pa.array([text.as_py()], pa.string())))
                found.append(np.unique(_gram_hashes(block)))
        grams, count = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(_signed(grams[count >= COMMON_IN_SAMPLE]))], names=["gram"])

    # Two thousand texts fit one task; at most a twentieth of their strings come back.
    return np.sort(np.array([r[0] for r in sample.coalesce(1).mapInArrow(shared, "gram long").collect()], dtype=np.int64).view(np.uint64))


def repeated_windows(batches: Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which parts of lined-up snippets are covered by windows that another snippet has in the same columns.

    A batch gives each snippet's number, the column where it starts, and its
    bytes.  Returns numbers, and from which column to which (exclusive) they
    are covered; all windows of a snippet overlap, so one stretch says it all.
    """
    columns = 2 * length - ANCHOR_BYTES
    numbers, blocks = [], []
    with tempfile.TemporaryFile() as file:
        for number, first, snippets in batches:
            # Two bytes a symbol, as 0 says that there is none.
            symbols = np.zeros((len(snippets), columns), dtype=np.uint16)
            for i, (at, snippet) in enumerate(zip(first, snippets)):
                symbols[i, at : at + len(snippet)] = np.frombuffer(snippet, dtype=np.uint8)
                symbols[i, at : at + len(snippet)] += 1
            blocks.append((file.tell(), len(snippets)))
            numbers.append(number)
            file.write(symbols[:, ::-1].T.tobytes())
        number = np.concatenate(numbers or [np.zeros(0, np.int64)])
        count = len(number)
        order, common = np.arange(count), np.zeros(count + 1, dtype=np.int16)
        low, high = np.full(count, columns), np.full(count, -1)
        for done in range(columns if count > 1 else 0):
            column = np.empty(count, dtype=np.uint16)
            at = 0
            for start, rows in blocks:
                file.seek(start + 2 * done * rows)
                column[at : at + rows] = np.frombuffer(file.read(2 * rows), dtype=np.uint16)
                at += rows
            transform = column[order]
            moved = np.argsort(transform, kind="stable")
            # Between neighbours that start alike lies the least common prefix of all suffixes once between them.
            between = np.minimum.reduceat(common, moved + 1)[:-1]
            ahead = transform[moved]
            common[1:count] = np.where((ahead[1:] == ahead[:-1]) & (ahead[1:] > 0), between + 1, 0)
            common[0] = common[count] = 0
            order = order[moved]
            if done >= length - 1:
                long = np.flatnonzero(common[1:count] >= length)
                found = np.concatenate([order[long], order[long + 1]])
                here = columns - 1 - done
                low[found] = here
                high[found] = np.maximum(high[found], here + length)
    covered = high > 0
    return number[covered], low[covered], high[covered]


def _cut_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every snippet asked for."""
    for batch in batches:
        for text, asked in zip(batch.column("text"), batch.column("asked")):
            data, asked = text.as_py().encode(), asked.as_py()
            yield pa.RecordBatch.from_pylist([
                {"anchor": a["anchor"], "content": a["content"], "many": a["many"], "before": a["before"], "bytes": data[a["start"] : a["start"] + a["size"]]}
                for a in asked
            ])


def _meeting_points(length: int) -> Column:
    """Where a snippet meets others: at its anchor, or for an anchor with many snippets at what stands on either side of it."""
    reach, after = (length - ANCHOR_BYTES + 1) // 2, F.col("before") + ANCHOR_BYTES
    left = F.when(F.col("before") >= reach, F.xxhash64("anchor", F.lit(0), F.substring("bytes", F.col("before") - reach + 1, F.lit(reach))))
    right = F.when(F.octet_length("bytes") - after >= reach, F.xxhash64("anchor", F.lit(1), F.substring("bytes", after + 1, F.lit(reach))))
    return F.when(F.col("many"), F.array_compact(F.array(left, right))).otherwise(F.array("anchor"))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the second copy of a snippet whose two meeting points fell into one partition, or it would repeat itself."""
    seen = set()
    for batch in batches:
        keep = np.ones(batch.num_rows, dtype=bool)
        for i in np.flatnonzero(batch.column("many").to_numpy(zero_copy_only=False)):
            snippet = batch.column("anchor")[i].as_py(), batch.column("content")[i].as_py()
            keep[i] = snippet not in seen
            seen.add(snippet)
        yield batch if keep.all() else batch.filter(pa.array(keep))


def _digests(with_bytes: bool):
    """Sizes and digest of each text without its spans, and what is left if asked for."""
    def work(batch: pa.RecordBatch) -> list:
        size, removed, runs, digests, left = [], [], [], [], []
        all_spans = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [()] * batch.num_rows
        for body, spans in zip(batch.column("text"), all_spans):
            data, at, cut, n, rest = body.as_py().encode(), 0, 0, 0, []
            for span in spans:
                if span["start"] > at or not n:
                    rest.append(data[at : span["start"]])
                    n += 1
                    at = span["start"]
                cut += max(0, span["end"] - at)
                at = max(at, span["end"])
            data_left = b"".join([*rest, data[at:]])
            size.append(len(data)), removed.append(cut), runs.append(n)
            digests.append(hashlib.sha256(data_left).hexdigest())
            left.append(data_left if with_bytes else None)
        return [*(pa.array(x, pa.int64()) for x in (size, removed, runs)), pa.array(digests, pa.string()), pa.array(left, pa.binary())]

    return work


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = 400, keep: list[str] | None = None,
                             cleaned: str | None = None, many_snippets: int = MANY_SNIPPETS) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` (digest of what is left).

    One row out for each row in.  ``cleaned`` names a column for what is left,
    as bytes, since a passage may begin within a character.
    """
    own = {"n_bytes", "n_removed", "n_spans", "kept_sha256", cleaned}
    kept = [c for c in docs.columns if c not in own and (keep is None or c in keep)]
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), *(F.col(c).alias(f"_{i}_kept") for i, c in enumerate(kept)))
    texts = texts.withColumn("row", F.xxhash64(*texts.columns))
    common, width = _common_strings(texts.select("row", "text")), length - ANCHOR_BYTES + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for block in arrow_text.text_blocks(batch.column("text")):
                s = Snippets(block, length, common)
                content = s.anchor[:0]
                if len(s.place):
                    content = arrow_text.by_row(block.span_hashes(s.first, s.end), s.place - s.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[block.first_row + s.row], s.first - block.offsets[s.row], s.place - s.first,
                                           s.end - s.first, _signed(s.anchor), _signed(content))],
                    names=["row", "start", "before", "size", "anchor", "content"])

    found = tables.stored(texts.select("row", "text").mapInArrow(anchors, "row long, start long, before long, size long, anchor long, content long"),
                          "snippets")
    # Written first, so that the join reads two plain shuffles and a hot anchor can be split.
    twice = tables.stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = tables.stored(found.join(twice, "anchor"), "repeated-snippets")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "before", "size")).alias("at"))
    several = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select(
        "anchor", (F.col("kinds") > many_snippets).alias("many"))
    asked = distinct.join(several, "anchor").groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("at.start", "at.before", "at.size", "anchor", "content", "many")).alias("asked"))
    # Most texts repeat nothing; only the others move, and only once in full.
    needed = found.select("row").distinct().join(asked, "row", "left")
    bodies = tables.stored(texts.select("row", "text").join(needed.hint("shuffle_hash"), "row"), "texts-with-repeats")
    snippets = bodies.where("asked is not null").mapInArrow(_cut_snippets, "anchor long, content long, many boolean, before long, bytes binary")
    snippets = snippets.withColumn("meets", F.explode(_meeting_points(length)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[tuple[np.ndarray, np.ndarray]] = []

        def lined_up():
            at = 0
            for batch in _first_copies(batches):
                first = width - 1 - batch.column("before").to_numpy()
                known.append((batch.column("anchor").to_numpy(), batch.column("content").to_numpy()))
                for k in range(0, batch.num_rows, 4096):
                    part = batch.column("bytes").slice(k, 4096).to_pylist()
                    yield np.arange(at + k, at + k + len(part)), first[k : k + 4096], part
                at += batch.num_rows

        number, low, high = repeated_windows(lined_up(), length)
        if len(number):
            anchor, content = map(np.concatenate, zip(*known))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[number], content[number], low, high)],
                                             names=["anchor", "content", "low", "high"])

    partly = snippets.repartition("meets").mapInArrow(compare, "anchor long, content long, low long, high long")
    whole = distinct.where("copies > 1").select("anchor", "content", F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    at_column = F.col("start") + F.col("before") - (width - 1)
    covered = found.join(partly.unionByName(whole), ["anchor", "content"]).select(
        "row", F.coalesce(at_column + F.col("low"), F.col("start")).alias("start"),
        F.coalesce(at_column + F.col("high"), F.col("start") + F.col("size")).alias("end"))
    spans = covered.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    digests = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, _left binary"
    names = [f"_{i}_kept" for i in range(len(kept))]
    cut = arrow_text.annotate(bodies.join(spans.hint("shuffle_hash"), "row"), digests, lambda: _digests(cleaned is not None), ["row"])
    cut = cut.dropDuplicates(["row"]).select("row", *(F.col(c).alias(f"cut_{c}") for c in ("n_removed", "n_spans", "kept_sha256", "_left")))
    whole = arrow_text.annotate(texts, digests, lambda: _digests(cleaned is not None), ["row", *names]).join(cut, "row", "left")
    changed = F.col("cut_n_removed").isNotNull()
    pick = lambda c: F.when(changed, F.col(f"cut_{c}")).otherwise(F.col(c))
    return whole.select(*(F.col(n).alias(c) for n, c in zip(names, kept)), "n_bytes", *(pick(c).alias(c) for c in ("n_removed", "n_spans", "kept_sha256")),
                        *([pick("_left").alias(cleaned)] if cleaned else []))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return remove_repeated_passages(tables.documents(spark, root), keep=["doc_id"])
