"""Score texts by prediction by partial matching (PPM) over bytes.

Learning counts which byte follows which context of up to ``order`` bytes; the
contexts form a trie.  A byte is predicted from the longest context seen
before.  If the byte never followed it, the model pays for an escape (method
C: as many escapes as different bytes were seen) and tries the context without
its first byte, where the bytes already ruled out are excluded.  Below the
empty context every remaining byte is equally likely.

A text is read as its words in lower case with one space between them and an
end mark, which is what a word model with an end token predicts too, so the
two scores compare.

Neither the counts nor the texts ever meet in one place.  Texts are dealt into
shards of bounded size.  A shard asks for the probabilities of the byte
strings and words it holds, the trie is worked out in subtrees (all contexts
with the same last two bytes, or the same last three where two are very
common), and the answers go back to the shard.

Null and empty texts consist of the end mark.  Repeated rows are scored alike.
A document without an id counts as a training document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import arrow_text, tables

#: Bytes that UTF-8 never uses mark where a text begins and ends.
BEGIN, END, SPACE = 0xFE, 0xFF, 0x20
#: Word key of the end token.
END_TOKEN = np.int64(-1)
GRAM, WORD = 0, 1
SCALE = 10_000_000


class _Symbols:
    """The normalised texts of a block as strings of ``order`` context bytes and the byte that follows."""

    def __init__(self, block: arrow_text.Block, order: int):
        words = arrow_text.Words(block.lowered())
        lengths = words.ends - words.starts
        letters = block.row_sums(words.inside)
        size = order + np.maximum(letters + words.counts, 1)
        base = np.concatenate([[0], np.cumsum(size)])
        before = np.concatenate([[0], np.cumsum(lengths)])
        first = words.bounds[:-1]
        place = (base[words.row] + order + before[:-1] - before[first][words.row] + np.arange(len(words)) - first[words.row])
        text = np.full(base[-1], BEGIN, dtype=np.uint8)
        text[np.repeat(place - before[:-1], lengths) + np.arange(before[-1])] = words.block.data[words.inside]
        text[place + lengths] = SPACE
        text[base[1:] - 1] = END
        keys = np.zeros(len(text), dtype=np.int64)
        for k in range(order + 1):
            keys[order:] |= text[order - k : len(text) - k].astype(np.int64) << (8 * k)
        predicted = np.ones(len(text), dtype=bool)
        predicted[(base[:-1, None] + np.arange(order)).ravel()] = False
        self.words, self.keys = words, keys[predicted]
        self.row = np.repeat(np.arange(block.rows), size - order)

    def word_keys(self) -> np.ndarray:
        return self.words.hashes.view(np.int64)


def _counted(keys: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=weight, minlength=len(distinct)).astype(np.int64)


def _merged(pairs: list[tuple[np.ndarray, np.ndarray]], most: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the same keys added up, once more than ``most`` entries wait after the first."""
    if sum(len(keys) for keys, _ in pairs[1:]) <= most:
        return pairs
    return [_counted(*map(np.concatenate, zip(*pairs)))]


def _count_shard(order: int):
    """What a shard holds, and how often in training documents."""
    def count(key: tuple, table: pa.Table) -> pa.Table:
        learned = ~table.column("held_out").to_numpy()
        found: dict[int, list] = {GRAM: [], WORD: [(np.array([END_TOKEN]), np.array([learned.sum()]))]}
        for block in arrow_text.text_blocks(table.column("text")):
            symbols, own = _Symbols(block, order), learned[block.first_row : block.first_row + block.rows]
            found[GRAM].append(_counted(symbols.keys, own[symbols.row]))
            found[WORD].append(_counted(symbols.word_keys(), own[symbols.words.row]))
            found = {kind: _merged(pairs, 1_000_000) for kind, pairs in found.items()}
        parts = {kind: _merged(pairs)[0] for kind, pairs in found.items()}
        kinds = np.repeat(np.array(list(parts), dtype=np.int8), [len(k) for k, _ in parts.values()])
        return pa.table({"shard": np.full(len(kinds), key[0].as_py(), dtype=np.int32), "kind": kinds,
                         "key": np.concatenate([k for k, _ in parts.values()]), "learned": np.concatenate([n for _, n in parts.values()])})

    return count


def escape_probabilities(keys: np.ndarray, learned: np.ndarray, order: int, pairs: np.ndarray, followed: np.ndarray | None = None) -> np.ndarray:
    """log10 P(last byte | the bytes before it) for byte strings whose contexts end in the same two bytes.

    ``learned`` has their counts, 0 for strings that only scored texts hold.
    ``pairs[a, b]`` is how often byte b followed byte a in all training texts.
    If the strings are only those whose contexts share a third byte too,
    ``followed[b]`` is how often b followed the last two in all training texts.
    """
    last, previous = keys & 0xFF, (keys >> 8) & 0xFF
    single = pairs.sum(axis=0)
    seen = np.full((order + 1, len(keys)), 0, dtype=np.float64)
    total, kinds, shadow = seen.copy(), seen.copy(), seen.copy()
    seen[0], total[0], kinds[0] = single[last], single.sum(), np.count_nonzero(single)
    if order:
        seen[1], total[1] = pairs[previous, last], pairs.sum(axis=1)[previous]
        kinds[1], shadow[1] = np.count_nonzero(pairs, axis=1)[previous], ((pairs > 0) @ single)[previous]
    if followed is not None:
        seen[2], total[2], kinds[2] = followed[last], followed.sum(), np.count_nonzero(followed)
        shadow[2] = ((followed > 0) * pairs[previous[:1]]).sum()
    for k in range(2 if followed is None else 3, order + 1):
        strings, example, of_string = np.unique(keys & ((1 << 8 * (k + 1)) - 1), return_index=True, return_inverse=True)
        count = np.bincount(of_string, weights=learned, minlength=len(strings))
        _, context = np.unique(strings >> 8, return_inverse=True)
        pick = context[of_string]
        seen[k], total[k] = count[of_string], np.bincount(context, weights=count)[pick]
        kinds[k] = np.bincount(context, weights=count > 0)[pick]
        shadow[k] = np.bincount(context, weights=np.where(count > 0, seen[k - 1][example], 0))[pick]

    score, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
    ruled_out, ruled_kinds = np.zeros(len(keys)), np.zeros(len(keys))
    for k in range(order, -1, -1):
        rest, escapes = total[k] - ruled_out, kinds[k] - ruled_kinds
        able = open_ & (total[k] > 0) & (rest + escapes > 0)
        found = able & (seen[k] > 0)
        part = np.where(found, seen[k], escapes)[able] / (rest + escapes)[able]
        score[able] += np.log10(part)
        open_ &= ~found
        known = total[k] > 0
        ruled_out, ruled_kinds = np.where(known, shadow[k], 0), np.where(known, kinds[k], 0)
    score[open_] -= np.log10(256 - ruled_kinds[open_])
    return score


def _score_shard(order: int, tokens: float):
    """Look up every predicted byte and every word of a shard and add up by document."""
    def score(key: tuple, docs: pa.Table, values: pa.Table) -> pa.Table:
        kind = values.column("kind").to_numpy()
        known = {}
        for k in (GRAM, WORD):
            own = np.flatnonzero(kind == k)
            keys = values.column("key").to_numpy()[own]
            rank = np.argsort(keys)
            known[k] = keys[rank], values.column("value").to_numpy()[own][rank]
        (grams, gram_score), (words, learned) = known[GRAM], known[WORD]
        word_score, word_known = np.log10((learned.astype(np.float64) + 1) / tokens), learned > 0
        end = np.searchsorted(words, END_TOKEN)
        sums = []
        for block in arrow_text.text_blocks(docs.column("text")):
            symbols = _Symbols(block, order)
            place = np.searchsorted(words, symbols.word_keys())
            add = lambda row, weight: np.bincount(row, weights=weight, minlength=block.rows)
            sums.append((symbols.words.counts + 1, add(symbols.words.row, word_known[place]).astype(np.int64) + int(word_known[end]),
                         add(symbols.words.row, word_score[place]) + word_score[end],
                         add(symbols.row, gram_score[np.searchsorted(grams, symbols.keys)]) / SCALE))
        n_tokens, n_known, base, model = map(np.concatenate, zip(*sums))
        return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": n_tokens,
                         "n_known": n_known, "base_score": base, "score": model})

    return score


def score_texts(docs: DataFrame, held_out: Column, order: int = 5, shard_bytes: int = 16 << 20, subtree_strings: int = 4_000_000) -> DataFrame:
    """Learn from the documents that are not held out and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word frequencies) and ``score`` (log10
    probability by this model).  ``order`` may be 1 to 6.
    A subtree of more than ``subtree_strings`` different strings is dealt out by one more byte.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1
    dealt = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"),
    )
    held = tables.stored(dealt.groupBy("shard").applyInArrow(_count_shard(order), "shard int, kind byte, key long, learned long"), "shard-strings")
    counts = tables.stored(held.groupBy("kind", "key").agg(F.sum("learned").alias("learned")), "string-counts")

    words = counts.where(F.col("kind") == WORD)
    tokens = words.agg(F.sum("learned").alias("n"), F.count_if(F.col("learned") > 0).alias("kinds")).first()
    train_tokens, kinds = tokens["n"] or 0, tokens["kinds"]
    # A word's count and a byte string's log10 probability (in steps of 1e-7) both travel as whole numbers.
    word_counts = words.select("kind", "key", F.col("learned").alias("value"))

    grams = counts.where(F.col("kind") == GRAM).select("key", "learned")
    pairs = np.zeros((256, 256))
    # At most 256 * 256 rows, whatever the corpus.
    for pair, n in grams.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("learned")).collect():
        pairs[pair >> 8, pair & 0xFF] = n

    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    # A subtree is large only if it holds a good part of all strings, so few are; each has at most 256 following bytes.
    large = [r[0] for r in grams.groupBy(ending).count().where(F.col("count") > subtree_strings).collect()] if order > 2 else []
    followed = {e: np.zeros(256) for e in large}
    if large:
        for triple, n in grams.where(ending.isin(large)).groupBy(F.col("key").bitwiseAND(0xFFFFFF)).agg(F.sum("learned")).collect():
            followed[triple >> 8][triple & 0xFF] = n

    def subtree(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        score = escape_probabilities(keys, table.column("learned").to_numpy(), order, pairs, followed.get(int(keys[0]) >> 8 & 0xFFFF))
        return pa.table({"kind": np.full(len(keys), GRAM, dtype=np.int8), "key": keys, "value": np.rint(score * SCALE).astype(np.int64)})

    third = F.when(ending.isin(large), F.shiftright("key", 24).bitwiseAND(0xFF)).otherwise(-1) if large else F.lit(-1)
    gram_scores = grams.groupBy(ending.alias("ending"), third.alias("third")).applyInArrow(subtree, "kind byte, key long, value long")
    values = held.select("shard", "kind", "key").join(gram_scores.unionByName(word_counts), ["kind", "key"])
    scored = dealt.groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        _score_shard(order, train_tokens + kinds + 1.0), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from six sevenths of them chosen by a checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(tables.documents(spark, root), held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
