"""Vectorised work on the UTF-8 bytes of many texts at once.

A column of texts reaches a task as Arrow batches.  ``text_blocks`` cuts a
batch into blocks of neighbouring rows whose bytes fit the processor cache,
and ``Words`` finds the words of all rows of a block together, with a 64-bit
hash each.  One text is never cut, so memory for a task is bounded by its
longest text (about forty bytes for each byte of it) and not by the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 512
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        size = max(length, BLOCK_BYTES + 1)
        with np.errstate(over="ignore"):
            known = np.full(size, base, dtype=np.uint64)
            known[0] = 1
            known = np.multiply.accumulate(known)
        if length > 16 * BLOCK_BYTES:
            return known
        _powers[base] = known
    return known[:length]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Neighbouring rows of a batch: their bytes in one array, row i at offsets[i]:offsets[i + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        return Block(self.first_row, LOWER[self.data], self.offsets)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each row."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def _running_hash(self) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.concatenate([np.zeros(1, np.uint64),
                                   np.cumsum(_BYTE_VALUES[self.data] * powers(MULTIPLIER, len(self.data)))])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        with np.errstate(over="ignore"):
            h = (self._running_hash[ends] - self._running_hash[starts]) * powers(INVERSE, len(self.data) + 1)[starts]
            return mix(h + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Block]:
    """The rows of a text column in order; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, side="right")) - 1)
        yield Block(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


class Words:
    """The words of a block: maximal runs of bytes that are not separators."""

    def __init__(self, block: Block, separators: np.ndarray = WHITE_SPACE):
        inside = ~separators[block.data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[filled] = inside[filled]
        last = block.offsets[1:][np.diff(block.offsets) > 0] - 1
        closes[last] = inside[last]
        self.block, self.inside = block, inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, block.offsets)
        self.counts = np.diff(self.bounds)
        self.row = np.repeat(np.arange(block.rows), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.block.span_hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` neighbouring words of one row."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            h = self.hashes[:n].copy()
            for k in range(1, size):
                h = mix(h * np.uint64(MULTIPLIER) + self.hashes[k : n + k])
        whole = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return whole, h[whole]


def by_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Make hashes of different rows differ, so that one sort finds what repeats within each row."""
    with np.errstate(over="ignore"):
        return mix(hashes + row.astype(np.uint64) * np.uint64(MULTIPLIER))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def annotate(docs: DataFrame, columns: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
             keep: list[str] | None = None) -> DataFrame:
    """Add columns that Python computes from Arrow batches; every row stays, in its place.

    ``start`` runs once in each task and returns the function for a batch,
    which gives one array for each of the new ``columns`` (in DDL).  ``keep`` names the
    columns to hand on (all by default); a new column takes the place of an
    input column of the same name.
    """
    new = StructType.fromDDL(columns)
    names = set(new.fieldNames())
    kept = [f for f in docs.schema.fields if f.name not in names and (keep is None or f.name in keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for whole in batches:
            for k in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(k, BATCH_ROWS)
                columns = [batch.column(f.name) for f in kept] + [pa.array(a) for a in work(batch)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + new.fieldNames())

    return docs.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in kept + new.fields]))
