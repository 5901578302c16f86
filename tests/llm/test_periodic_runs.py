"""Runs of repeated words against plain Python (all texts made up)."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starforge.llm import arrow_text, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list, least: int, repeats: int = 3) -> list[tuple[int, int, int]]:
    """Every period tried at every word, shortest first."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, repeats * q) and not any(q % p == 0 and s <= i and i + length <= s + n for s, n, p in found):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randint(0, 160):
        unit = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 20))]
        words += unit * rng.randint(1, 6) + unit[: rng.randint(0, len(unit))] if rng.random() < 0.6 else unit
    return words


@pytest.mark.parametrize("longest_append", [1, 7, 1000])
def test_runs_do_not_depend_on_how_words_arrive(longest_append):
    rng = random.Random(longest_append)
    for _ in range(150):
        words = repetitive(rng)
        hashes, catcher, at = arrow_text.mix(np.array(words, dtype=np.uint64) + np.uint64(9)), periodic_runs.SquareCatcher(), 0
        while at < len(words):
            step = rng.randint(1, longest_append)
            catcher.append(hashes[at : at + step])
            at += step
        assert list(zip(*(x.tolist() for x in catcher.runs(6, 3)))) == plain_runs(words, 6)


def test_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "word", "ha " * 40, "ha\tha\n" * 12, "ha " * 23, "é à " * 30 + "x", "ab " * 300_000]
    texts += [" ".join(map(str, repetitive(rng))) for _ in range(80)]
    texts += [texts[4]] * 3
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        want = plain_runs(words, 24) if len(words) < 1000 else [(0, 300_000, 1)]
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def test_strongest_run_is_the_first_of_equal_ones(spark):
    runs = "array(named_struct('start', 5L, 'length', 25L, 'period', 5L), named_struct('start', 40L, 'length', 50L, 'period', 10L))"
    row = spark.sql(f"select {runs} as runs").select(periodic_runs.strongest("runs").alias("best")).first()
    assert tuple(row.best) == (5, 25, 5)


def test_two_periods_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), repeats=2)
