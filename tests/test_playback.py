"""Name matching, storm periods and next instants against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from starforge.operators.sequences import next_greater
from starforge.plans import playback


def test_plain_names():
    # Names made up for the test, accents composed and decomposed.
    assert {playback.plain_name(t) for t in ("Béla  NIÑO", "béla niño", " Bela\tNino feat. Ann feat. Bob")} == {"bela nino"}
    assert playback.plain_name("́ ") == "" and playback.plain_name("A feat.") == "a feat."


def test_next_greater_crosses_slices_and_shares_ties(spark):
    rows = [(1, 5), (1, 5), (1, 12), (1, 39), (2, 7), (None, 1), (None, 2)]
    got = next_greater(spark.createDataFrame(rows, "k long, v long"), "k", "v", F.floor(F.col("v") / 10)).collect()
    assert Counter(map(tuple, got)) == Counter([(1, 5, 12), (1, 5, 12), (1, 12, 39), (1, 39, None), (2, 7, None), (None, 1, None), (None, 2, None)])


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_candidates(spark, data_dir, copy):
    root = f"{data_dir}/{copy}"
    columns = "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId"
    plays = Counter(duckdb.execute(f"select artist, song from (select distinct {columns} from '{root}/listen_log.parquet' where page = 'NextSong')").fetchall())
    from starforge.plans.listening import stage_song_files_table

    records = {(r.song_id, r.artist_name, r.title) for r in stage_song_files_table(spark, root).collect()}
    exact, by_name = {r[1:] for r in records if None not in r[1:]}, defaultdict(list)
    for r in records:
        if None not in r:
            by_name[playback.plain_name(r[1]), playback.plain_name(r[2])].append(r)
    want = Counter()
    for (artist, song), n in plays.items():
        if None not in (artist, song) and (artist, song) not in exact and playback.plain_name(artist) and playback.plain_name(song):
            for r in by_name[playback.plain_name(artist), playback.plain_name(song)]:
                want[artist, song, *r, n] += 1
    assert Counter(map(tuple, playback.unmatched_play_candidates(spark, root).collect())) == want
