"""Find passages of test questions and answers inside texts.

Every run of ``window`` words of a benchmark item is a pattern (an item with
fewer words is one pattern).  All patterns go into one Aho-Corasick automaton
whose symbols are whole words: the words that occur in the benchmark are
numbered, any other word is symbol 0, and a text becomes a string with one
character for each word.  The automaton reads each text once, and word
positions lead back to places in the original text.

The benchmark is gathered in portions of at most ``portion_words`` words; a
benchmark larger than that gets several automata, read one after the other,
so what is sent to the executors is bounded and no item is left out.

A null or empty text has no words and no hits.  Items without words match
nothing, repeated items count once, and an item without an id marks words but
isn't named.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables

#: Every ASCII byte but digits and letters; texts are in lower case by then.
NOT_IN_WORDS = arrow_text.byte_set([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Runs of words covered by benchmark passages, with their places in the UTF-8 text, and the items found.
FOUND = (
    "n_words bigint, hit_spans array<struct<first_word:int,last_word:int,start_byte:bigint,end_byte:bigint>>, "
    "item_ids array<string>"
)


def _words(texts: pa.Array) -> Iterator[arrow_text.Words]:
    for block in arrow_text.text_blocks(texts):
        yield arrow_text.Words(block.lowered(), NOT_IN_WORDS)


def _as_string(numbers: np.ndarray) -> str:
    """One character for each number; the surrogate range, which no string may hold, is stepped over."""
    return np.where(numbers >= 0xD800, numbers + 0x800, numbers).astype("<u4").tobytes().decode("utf-32-le")


class _Patterns:
    """The numbered vocabulary of a portion of the benchmark, and its windows."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        per_item: list[tuple[str | None, np.ndarray]] = []
        at = 0
        for words in _words(pa.array([text for _, text in items], pa.string())):
            per_item += [(items[at + i][0], words.hashes[a:b]) for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]))]
            at += words.block.rows
        self.vocabulary = np.unique(np.concatenate([h for _, h in per_item] or [np.zeros(0, np.uint64)]))
        owners: dict[str, set[str | None]] = defaultdict(set)
        for item, hashes in per_item:
            symbols = _as_string(np.searchsorted(self.vocabulary, hashes) + 1)
            for k in range(max(1, len(symbols) - window + 1) if symbols else 0):
                owners[symbols[k : k + window]].add(item)
        self.windows = {w: (len(w), sorted(x for x in ids if x is not None)) for w, ids in owners.items()}

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for pattern, value in self.windows.items():
            found.add_word(pattern, value)
        found.make_automaton()
        return found

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def _cut_item(text: str, window: int, portion_words: int) -> Iterator[str]:
    """A text in pieces of at most ``portion_words`` words that together hold each of its windows."""
    if len(text) // 2 < portion_words:
        yield text
        return
    raw, step = text.encode(), max(1, portion_words - window + 1)
    words = arrow_text.Words(arrow_text.Block(0, np.frombuffer(raw, np.uint8), np.array([0, len(raw)])).lowered(), NOT_IN_WORDS)
    for k in range(0, max(1, len(words) - window + 1), step):
        yield raw[words.starts[k] : words.ends[min(k + portion_words, len(words)) - 1]].decode() if len(words) else ""


def _portions(benchmark: DataFrame, item_id: str, text: str, window: int, portion_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in portions of at most ``portion_words`` words, whose distinct ones can all be numbered."""
    rows, size = [], 0
    for item, body in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        for piece in _cut_item(body, window, portion_words):
            words = min(len(piece) // 2 + 1, portion_words)
            if rows and size + words > portion_words:
                yield rows
                rows, size = [], 0
            rows.append((item, piece))
            size += words
    if rows:
        yield rows


def _search(texts: DataFrame, text: str, patterns: _Patterns, keep: list[str] | None, earlier: bool) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(patterns)

    def start():
        known = shared.value
        automaton = known.automaton() if known.windows else None

        def work(batch: pa.RecordBatch) -> list:
            counts, spans, items = [], [], []
            for words in _words(batch.column(text)):
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                named: dict[int, set[str]] = defaultdict(set)
                rows = range(words.block.rows)
                if earlier:
                    for i in rows:
                        row = words.block.first_row + i
                        named[i].update(batch.column("item_ids")[row].as_py())
                        for x in batch.column("hit_spans")[row].as_py():
                            edges[words.bounds[i] + x["first_word"]] += 1
                            edges[words.bounds[i] + x["last_word"] + 1] -= 1
                if automaton and len(words):
                    # A zero between rows keeps a pattern from reaching across them.
                    place = np.arange(len(words)) + words.row
                    symbols = np.zeros(len(words) + words.block.rows, dtype=np.int64)
                    symbols[place] = known.numbered(words.hashes)
                    back = np.zeros(len(symbols), dtype=np.int64)
                    back[place] = np.arange(len(words))
                    for end, (length, ids) in automaton.iter(_as_string(symbols)):
                        last = back[end]
                        edges[last - length + 1] += 1
                        edges[last + 1] -= 1
                        named[words.row[last]].update(ids)
                hit = np.cumsum(edges[:-1]) > 0
                begins, ends = hit.copy(), hit.copy()
                begins[1:] &= ~hit[:-1] | (words.row[1:] != words.row[:-1])
                ends[:-1] &= ~hit[1:] | (words.row[1:] != words.row[:-1])
                found = [[] for _ in rows]
                for a, b in zip(np.flatnonzero(begins), np.flatnonzero(ends)):
                    i = words.row[a]
                    found[i].append({"first_word": a - words.bounds[i], "last_word": b - words.bounds[i],
                                     "start_byte": words.starts[a] - words.block.offsets[i],
                                     "end_byte": words.ends[b] - words.block.offsets[i]})
                counts.append(words.counts)
                spans += found
                items += [sorted(named[i]) if i in named else [] for i in rows]
            span = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                       ("start_byte", pa.int64()), ("end_byte", pa.int64())]))
            return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(spans, span),
                    pa.array(items, pa.list_(pa.string()))]

        return work

    return arrow_text.annotate(texts, FOUND, start, keep)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 10, keep: list[str] | None = None,
                            portion_words: int = 100_000) -> DataFrame:
    """Mark the words of every text that lie in a benchmark passage; one row out for each row in.

    Adds ``n_words``, ``hit_spans`` (covered runs of words, with places in the
    UTF-8 text), ``item_ids`` (sorted) and ``n_hit`` (covered words).  The
    automaton of a portion has up to ``window`` nodes for each of its words,
    and every Python worker holds one.
    """
    portions = _portions(benchmark, item_id, item_text, window, portion_words)
    found, patterns = docs, _Patterns(next(portions, []), window)
    earlier = False
    for portion in portions:
        found = _search(found, text, patterns, None if keep is None else [*keep, text], earlier)
        patterns, earlier = _Patterns(portion, window), True
    found = _search(found, text, patterns, keep, earlier)
    covered = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.withColumn("n_hit", covered)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document the words covered by benchmark passages and the items they come from."""
    found = find_benchmark_passages(tables.documents(spark, root), tables.read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
