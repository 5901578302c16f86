"""Find and collapse stretches in which a text repeats the same words over and over.

A run is a stretch of neighbouring words that has a smallest period q (words q
apart are identical), holds at least ``repeats`` periods and ``words`` words, and
can't be made longer on either side.  Collapsing keeps the first period of each
run and drops the words after it.

Runs are caught while words arrive.  Whenever a block of 2**k words that starts
at a multiple of 2**k is complete, a catcher watches for the same block to come
again between 2**k and 2**(k + 1) words later.  A run of at least three periods
holds such a block for the k with 2**k <= q < 2**(k + 1), so no run is missed.  A
block that comes again starts a comparison of the words around it with those one
period before.  The comparison goes on for as long as arriving words agree; once
it spans two periods it is a square, and squares that overlap are one run.

Work for a text of n words grows with n log n, and memory with n.  Words are
compared by 64-bit hashes.  Null and empty texts have no words and no runs.
Repeated rows are judged alike, each for itself.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables


class SquareCatcher:
    """The runs of a growing list of words; results don't depend on how the words are dealt over appends."""

    def __init__(self) -> None:
        #: Hash of the 2**k words from each position on, for k = 0, 1, ...
        self.windows = [np.zeros(0, np.uint64)]
        #: Start, end and period of all comparisons that span two periods or still go on.
        self.starts = self.ends = self.periods = np.zeros(0, np.int64)

    def append(self, words: np.ndarray) -> None:
        """Take the hashes of the next words."""
        done = [len(w) for w in self.windows]
        self.windows[0] = np.concatenate([self.windows[0], words])
        size = len(self.windows[0])
        levels = (size // 3).bit_length()
        for k in range(1, levels):
            self._complete_windows(k)
        going = self.ends == done[0]
        self.ends[going] = self._compare(self.ends[going], self.periods[going], 1)
        for k in range(levels):
            self._catch(k, max(1 << k, done[k] if k < len(done) else 0))
        whole = (self.ends - self.starts >= 2 * self.periods) | (self.ends == size)
        self.starts, self.ends, self.periods = self.starts[whole], self.ends[whole], self.periods[whole]

    def _complete_windows(self, k: int) -> None:
        if k == len(self.windows):
            self.windows.append(np.zeros(0, np.uint64))
        half, known = self.windows[k - 1], len(self.windows[k])
        left, right = half[known : len(half) - (1 << k - 1)], half[known + (1 << k - 1) :]
        with np.errstate(over="ignore"):
            new = arrow_text.mix(left * np.uint64(arrow_text.MULTIPLIER) + right)
        self.windows[k] = np.concatenate([self.windows[k], new])

    def _catch(self, k: int, first: int) -> None:
        """Blocks of 2**k words that came again in the windows from ``first`` on, and the comparisons they start."""
        block, windows = 1 << k, self.windows[k]
        base = first - first % block
        watched = np.repeat(windows[base - block : len(windows) - block : block], block)[: len(windows) - base]
        again = windows[base:] == watched
        # Where the block before came again at the same distance, the comparison has begun there.
        again[block:] &= ~again[:-block].copy()
        at = np.flatnonzero(again) + base
        at = at[at >= first]
        starts = at - at % block - block
        periods = at - starts
        # Inside a run of a shorter period the distance is a multiple of that period.
        shorter = np.flatnonzero(self.periods < block)
        shorter = shorter[np.argsort(self.starts[shorter])]
        reach = np.maximum.accumulate(np.append(0, self.ends[shorter]))
        new = reach[np.searchsorted(self.starts[shorter], starts, side="right")] < at + block
        starts, periods, at = starts[new], periods[new], at[new]
        ends = self._compare(at + block, periods, 1)
        starts = self._compare(starts, periods, -1)
        found = np.unique(np.stack([np.append(self.starts, starts), np.append(self.periods, periods), np.append(self.ends, ends)]), axis=1)
        self.starts, self.periods, self.ends = found

    def _compare(self, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """How far words agree with those one period before, onward from ``at`` or back from it."""
        at, size = at.copy(), len(self.windows[0])
        for k in reversed(range(len(self.windows))):
            step, windows = 1 << k, self.windows[k]
            open_ = np.arange(len(at))
            while len(open_):
                p = at[open_]
                low = p - period[open_] if way > 0 else p - step
                inside = (low >= 0) & (low + period[open_] + step <= size) & (low + period[open_] < len(windows))
                open_, low = open_[inside], low[inside]
                open_ = open_[windows[low] == windows[low + period[open_]]]
                at[open_] += way * step
        return at

    def runs(self, words: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and period of the runs so far, in order of start and period."""
        length = self.ends - self.starts
        long = length >= np.maximum(words, repeats * self.periods)
        order = np.lexsort((self.periods[long], self.starts[long]))
        return self.starts[long][order], length[long][order], self.periods[long][order]


def _runs_of_rows(block: arrow_text.Block, words: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Row, start, length and period of the runs of all rows.

    The rows of a block arrive as one list, with a word between them that
    occurs nowhere else, so that no run reaches from one row into another.
    """
    found = arrow_text.Words(block)
    place = np.arange(len(found)) + found.row
    stream = arrow_text.mix(np.arange(len(found) + block.rows, dtype=np.uint64) + np.uint64(1 << 63))
    stream[place] = found.hashes
    catcher = SquareCatcher()
    catcher.append(stream)
    start, length, period = catcher.runs(words, repeats)
    first = found.bounds[:-1] + np.arange(block.rows)
    row = np.searchsorted(first, start, side="right") - 1
    return row, start - first[row], length, period


def collapse_runs(docs: DataFrame, text: str = "text", words: int = 24, repeats: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` (start, length and period of each, words counted from 0) and ``collapsed``; one row out for each row in.

    ``collapsed`` holds the words that are kept, with one space between them.
    ``keep`` names the input columns to hand on (all by default).  An input
    column called ``runs`` or ``collapsed`` gives way to the new one.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods can be missed")

    def start():
        def work(batch: pa.RecordBatch) -> list:
            runs, collapsed = [], []
            for block in arrow_text.text_blocks(batch.column(text)):
                row, *found = _runs_of_rows(block, words, repeats)
                raw, bounds = block.data.tobytes(), np.searchsorted(row, np.arange(block.rows + 1))
                for k in range(block.rows):
                    own = raw[block.offsets[k] : block.offsets[k + 1]].split()
                    of_row = [x[bounds[k] : bounds[k + 1]] for x in found]
                    if len(of_row[0]):
                        dropped = np.zeros(len(own) + 1, np.int64)
                        np.add.at(dropped, of_row[0] + of_row[2], 1)
                        np.add.at(dropped, of_row[0] + of_row[1], -1)
                        own = itertools.compress(own, np.cumsum(dropped)[:-1] == 0)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in zip(*(x.tolist() for x in of_row))])
                    collapsed.append(b" ".join(own).decode())
            return [pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), collapsed]

        return work

    return arrow_text.annotate(docs, "runs array<struct<start: long, length: long, period: long>>, collapsed string", start, keep)


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equal ones; null without runs."""
    more = lambda best, run: F.coalesce(run["length"] * best["period"] > best["length"] * run["period"], F.lit(True))
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"),
                       lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document, the strongest of them, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs, keep=["doc_id"]).withColumn("_best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.*",
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the documents as they are."""
    return run_digests(tables.documents(spark, root))
