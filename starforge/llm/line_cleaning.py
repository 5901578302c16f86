"""Line-first cleaning of texts.

Each line is judged by itself: navigation rows, rows of symbols, shouted or
stuttering rows, unfinished fragments and rows that known boilerplate makes up a
good part of fail; a sentence that only mentions such words stays.  Failed
lines are cut out, and a text that loses too large a share of its words'
characters that way is rejected.  Texts that are very short or mostly repeat
their own three-word windows are rejected before that.

A null or empty text has no words and is rejected.  Repeated rows are judged
alike, other columns pass through, and memory is bounded by the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm import arrow_text, tables

SYMBOLS = arrow_text.byte_set(b"#*$%&|<>")
SEPARATORS = arrow_text.byte_set(b"|>")
UPPER, LETTERS = arrow_text.byte_set(range(65, 91)), arrow_text.byte_set([*range(65, 91), *range(97, 123)])
PUNCTUATION = arrow_text.byte_set([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
TERMINAL = arrow_text.byte_set(b".!?\"':;)")

#: Neighbouring words, in lower case, that page furniture is made of: notices, menus and buttons in four languages.
BOILERPLATE = (
    "privacy policy", "cookie policy", "use cookies", "uses cookies", "accept cookies", "accept all", "terms of use",
    "terms of service", "terms and conditions", "all rights reserved", "enable javascript", "requires javascript",
    "click here", "read more", "learn more", "load more", "see also", "sign in", "sign up", "log in", "log out",
    "forgot password", "contact us", "about us", "follow us", "subscribe now", "our newsletter", "skip to content",
    "back to top", "share this", "leave a comment", "related posts", "add to cart", "lorem ipsum",
    "alle rechte vorbehalten", "mehr lesen", "weiter lesen", "jetzt anmelden", "cookies akzeptieren", "nach oben",
    "tous droits réservés", "lire la suite", "en savoir plus", "se connecter", "accepter les cookies",
    "todos los derechos", "derechos reservados", "leer más", "iniciar sesión", "aceptar cookies",
)

VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_failed_lines bigint, lost_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words unless said otherwise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    separator_share: float = 0.25
    symbol_share: float = 0.5
    upper_share_of_letters: float = 0.6
    stutter_share: float = 0.3
    furniture_share: float = 0.3
    fragment_words: int = 3
    max_lost_share: float = 0.3


def _phrase_hashes() -> dict[int, np.ndarray]:
    """Hashes of the boilerplate phrases by their number of words."""
    block = next(arrow_text.text_blocks(pa.array(BOILERPLATE)))
    words = arrow_text.Words(block)
    return {n: np.unique(words.windows(n)[1][words.counts[words.row[words.windows(n)[0]]] == n]) for n in (2, 3)}


class _Lines:
    """The ``\\n``-separated lines of a block and the words in each."""

    def __init__(self, block: arrow_text.Block, words: arrow_text.Words):
        breaks = np.flatnonzero(block.data == 10)
        row_of_break = np.searchsorted(block.offsets, breaks, side="right") - 1
        self.starts = np.concatenate([block.offsets[:-1], breaks + 1])
        self.row = np.concatenate([np.arange(block.rows), row_of_break])
        order = np.lexsort((self.starts, self.row))
        self.starts, self.row = self.starts[order], self.row[order]
        last = np.append(self.row[1:] != self.row[:-1], True)
        self.ends = np.where(last, block.offsets[self.row + 1], np.append(self.starts[1:], 1) - 1)
        self.first = np.searchsorted(words.starts, self.starts)
        self.words = np.searchsorted(words.starts, self.ends) - self.first


def _counted(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _failed_lines(block: arrow_text.Block, words: arrow_text.Words, lines: _Lines, rules: LineRules,
                  phrases: dict[int, np.ndarray]) -> np.ndarray:
    data, n = block.data, np.maximum(lines.words, 1)
    stop = lines.first + lines.words
    share = lambda table: _counted(table[data], lines.starts, lines.ends) / n
    letters = np.maximum(_counted(LETTERS[data], lines.starts, lines.ends), 1)
    shouted = _counted(UPPER[data], lines.starts, lines.ends) / letters > rules.upper_share_of_letters
    lowered = arrow_text.Words(block.lowered())
    again = np.zeros(len(words), dtype=bool)
    again[1:] = lowered.hashes[1:] == lowered.hashes[:-1]
    stutter = _counted(again, lines.first, stop) / n > rules.stutter_share
    # Phrases are found whatever punctuation stands around their words.
    bare = arrow_text.Words(block.lowered(), PUNCTUATION)
    furniture = np.zeros(len(bare), dtype=bool)
    for size, known in phrases.items():
        at, hashes = bare.windows(size)
        for k in range(size):
            furniture[at[np.isin(hashes, known)] + k] = True
    bare_first, bare_stop = np.searchsorted(bare.starts, lines.starts), np.searchsorted(bare.starts, lines.ends)
    filled = lines.words > 0
    end = words.ends[np.maximum(stop - 1, 0)] if len(words) else np.zeros(len(stop), np.int64)
    tail = [data[np.maximum(end - k, 0)] if len(data) else np.zeros(len(end), np.uint8) for k in (1, 2, 3)]
    finished = TERMINAL[tail[0]] | ((tail[2] == 0xE2) & (tail[1] == 0x80)) | ((tail[1] == 0xC2) & (tail[0] == 0xBB))
    return filled & (
        (share(SEPARATORS) > rules.separator_share)
        | (share(SYMBOLS) > rules.symbol_share)
        | (shouted & (lines.words >= 2))
        | (stutter & (lines.words >= 4))
        | (_counted(furniture, bare_first, bare_stop) / np.maximum(bare_stop - bare_first, 1) > rules.furniture_share)
        | (~finished & (lines.words < rules.fragment_words))
    )


def _judge(block: arrow_text.Block, rules: LineRules, phrases: dict, with_text: bool) -> tuple[list, list | None]:
    words = arrow_text.Words(block)
    lines = _Lines(block, words)
    in_word = ((block.data & 0xC0) != 0x80) & words.inside
    word_chars = block.row_sums(in_word)

    full = np.flatnonzero(lines.words > 0)
    keys = arrow_text.by_row(block.span_hashes(lines.starts[full], lines.ends[full]), lines.row[full])
    first = np.unique(keys, return_index=True)[1]
    count = lambda rows: np.bincount(rows, minlength=block.rows)
    dup_lines = count(lines.row[full]) - count(lines.row[full[first]])

    at, hashes = words.windows(3)
    at = at[arrow_text.repeated(arrow_text.by_row(hashes, words.row[at]))]
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[at + k] = True
    repeat_words = count(words.row[covered])

    failed = _failed_lines(block, words, lines, rules, phrases)
    lost = np.bincount(lines.row, weights=np.where(failed, _counted(in_word, lines.starts, lines.ends), 0),
                       minlength=block.rows) / np.maximum(word_chars, 1)
    base = (words.counts < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * words.counts)
    verdict = [words.counts, word_chars, block.row_sums(SYMBOLS[block.data]), dup_lines, repeat_words,
               count(lines.row[failed]), lost, base, ~base & (lost <= rules.max_lost_share)]
    if not with_text:
        return verdict, None
    raw, cut = block.data.tobytes(), np.zeros(block.rows, dtype=bool)
    cut[lines.row[failed]] = True
    texts = [raw[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])]
    bounds = np.searchsorted(lines.row, np.arange(block.rows + 1))
    for i in np.flatnonzero(cut):
        own = range(bounds[i], bounds[i + 1])
        texts[i] = b"\n".join(raw[lines.starts[k] : lines.ends[k]] for k in own if not failed[k])
    return verdict, texts


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), keep: list[str] | None = None,
                cleaned: str | None = None) -> DataFrame:
    """Judge every text; one row out for each row in.

    ``cleaned`` names a column for the text without its failed lines (it may
    be the text column itself).  ``keep`` names the input columns to hand on.
    """
    columns = f"`{cleaned}` string, {VERDICT}" if cleaned else VERDICT

    def start():
        phrases = _phrase_hashes()

        def work(batch: pa.RecordBatch) -> list:
            parts, texts = [], []
            for block in arrow_text.text_blocks(batch.column(text)):
                verdict, own = _judge(block, rules, phrases, cleaned is not None)
                parts.append(verdict)
                texts += own or []
            kinds = [pa.int64()] * 6 + [pa.float64()] + [pa.bool_()] * 2
            verdicts = [pa.array(np.concatenate(x)).cast(kind) for x, kind in zip(zip(*parts), kinds)]
            return ([pa.array(texts, pa.binary()).cast(pa.string())] if cleaned else []) + verdicts

        return work

    return arrow_text.annotate(docs, columns, start, keep)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and line statistics of every document, and whether it is kept."""
    return clean_lines(tables.documents(spark, root), keep=["doc_id"])
