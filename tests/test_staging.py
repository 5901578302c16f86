"""Staging of song documents and of the event log."""

from __future__ import annotations

import pathlib
from starforge.sources.staging import song_documents, song_file_rejects, stage_listen_events, stage_song_files

# Song documents made up for the test.
BODIES = [
    ("a.json", '{"song_id": "S1", "title": "T", "artist_id": "A", "year": 1990, "duration": 200.5, '
               '"artist_name": "N", "artist_location": "", "artist_latitude": null, "num_songs": 1}'),
    ("b.json", '{"song_id": "S2", "Title": "wrong case", "artist_id": "A", "year": "1991", "duration": "231.5"}'),
    ("c.json", '{"song_id": "S3", "title": "Ni\\u00f1o", "year": 1999.7, "extra": [1, 2]}'),
    ("d.json", '{"song_id": "S4", "title": '),
    ("e.json", ""),
    ("f.json", "   "),
    ("g.json", "[1, 2]"),
    ("h.json", "5"),
    ("i.json", '{"song_id": "S5", "year": true, "duration": "NaN", "artist_latitude": "1e1", "artist_longitude": " 2"}'),
]


def test_rejects_and_staging_cover_every_file(spark):
    files = spark.createDataFrame(BODIES, "path string, body string")
    staged = {r.path: r for r in stage_song_files(files).collect()}
    rejected = {r.path: r.body_chars for r in song_file_rejects(files).collect()}
    assert set(staged) == {"a.json", "b.json", "c.json", "i.json"}
    assert rejected == {"d.json": 27, "e.json": 0, "f.json": 3, "g.json": 6, "h.json": 1}
    a, b, c = staged["a.json"], staged["b.json"], staged["c.json"]
    assert (a.title, a.year, a.duration, a.artist_location, a.artist_latitude, a.num_songs) == ("T", 1990, 200.5, "", None, 1)
    assert (b.title, b.year, b.duration) == (None, 1991, 231.5)
    assert (c.title, c.year, c.artist_id) == ("Niño", 1999, None)
    i = staged["i.json"]
    assert (i.year, i.duration, i.artist_latitude, i.artist_longitude) == (None, None, 10.0, None)


def test_declared_document_reader_takes_only_json_numbers(spark):
    files = spark.createDataFrame(BODIES[:2], "path string, body string")
    docs = {r.path: r for r in song_documents(files).collect()}
    assert (docs["a.json"].year, docs["a.json"].duration) == (1990, 200.5)
    assert (docs["b.json"].year, docs["b.json"].duration) == (None, None)


def test_event_staging_types(spark):
    # Event rows made up for the test.
    rows = [("x", 3, 201.25, 1694298713426.0, 7, 200, 1541289601796, "42", "f"),
            ("y", None, None, None, 8, 404, None, "", "f"),
            ("z", 1, 1.0, 1.0, 9, 307, 1, "99999999999", "f")]
    log = spark.createDataFrame(rows, "artist string, itemInSession long, length double, registration double, "
                                      "sessionId long, status long, ts long, userId string, log_file string")
    for c in ["auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song", "userAgent"]:
        log = log.withColumn(c, log.artist)
    out = stage_listen_events(log).collect()
    assert out[0].userId == 42 and out[0].registration == "1694298713426" and out[0].status == 200
    assert abs(out[0].length - 201.25) < 1e-6 and out[0].sessionId == 7
    assert out[1].userId is None and out[1].registration is None and out[1].ts is None
    assert out[2].userId is None


def test_exactly_one_object(spark):
    # Bodies made up for the test: more than one value, text after it, and a repeated key.
    good = {"once": '{"song_id": "S"}', "spaces": ' \n{"song_id": "S"}\t\n', "twice the key": '{"song_id": "R", "song_id": "S"}'}
    bad = {"two": '{"song_id": "S"} {"song_id": "T"}', "tail": '{"song_id": "S"} xyz }', "comma": '{"song_id": "S"},{}',
           "bracket": '{"song_id": "S"}] []', "closed": '{"song_id": "S"},""] [', "null": None}
    files = spark.createDataFrame(list({**good, **bad}.items()), "path string, body string")
    assert {(r.path, r.song_id) for r in stage_song_files(files).collect()} == {(k, "S") for k in good}
    assert {(r.path, r.song_id) for r in song_documents(files).collect()} == {(k, "S") for k in good}
    assert {r.path for r in song_file_rejects(files).collect()} == set(bad)


def test_number_texts_are_no_numbers_for_the_document_reader(spark):
    body = '{"duration": "NaN", "artist_latitude": "1.5", "artist_longitude": 2, "num_songs": true, "year": 2001}'
    row = song_documents(spark.createDataFrame([("a", body)], "path string, body string")).first()
    assert (row.duration, row.artist_latitude, row.artist_longitude, row.num_songs, row.year) == (None, None, 2.0, None, 2001)
