"""Loads that run again, arrive late or break off (all rows made up)."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from starforge.sources import schemas
from starforge.sources.writers import load_fact, reset_tables, write_new_dataset, write_parquet
from tests.rows import song


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_existing_dataset_is_left_alone(spark, scratch):
    write = lambda n: lambda folder: write_parquet(spark.range(n), folder)
    write_new_dataset(spark, f"{scratch}/new", write(3))
    with pytest.raises(FileExistsError):
        write_new_dataset(spark, f"{scratch}/new", write(5))

    def overtaken(folder: str) -> None:
        write(5)(folder)
        write(4)(f"{scratch}/late")

    with pytest.raises(Exception):
        write_new_dataset(spark, f"{scratch}/late", overtaken)
    with pytest.raises(RuntimeError):
        write_new_dataset(spark, f"{scratch}/broken", lambda folder: (_ for _ in ()).throw(RuntimeError("made up")))
    assert spark.read.parquet(f"{scratch}/new").count() == 3 and spark.read.parquet(f"{scratch}/late").count() == 4
    assert not os.path.exists(f"{scratch}/broken")


def test_repeated_load_replaces_only_itself(spark, scratch):
    reset_tables(spark, "repeat_test", f"{scratch}/db", {"fact": schemas.struct(("x", schemas.I))}, by_load=["fact"])
    for load, count in (("a", 3), ("b", 4), ("a", 2), ("b", 0)):
        load_fact(spark, "repeat_test.fact", spark.range(count), load)
    assert rows(spark.table("repeat_test.fact")) == Counter([(0, "a"), (1, "a")])
    with pytest.raises(ValueError):
        load_fact(spark, "repeat_test.fact", spark.range(1), "a'b")
