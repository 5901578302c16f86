"""Builders of small feed tables for tests (all values made up)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from starforge.sources import schemas

EVENT_DEFAULTS = {
    "artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0, "lastName": "Lee",
    "length": None, "level": "free", "location": "Springfield, IL", "method": "PUT", "page": "NextSong",
    "registration": 1.7e12, "sessionId": 1, "song": None, "status": 200, "ts": 1704067200000,
    "userAgent": "agent", "userId": "1", "log_file": "log_data/2024/01/2024-01-01-events.json",
}


def log_frame(spark: SparkSession, events: list[dict]) -> DataFrame:
    names = schemas.LISTEN_LOG.fieldNames()
    rows = [tuple({**EVENT_DEFAULTS, **e}[n] for n in names) for e in events]
    return spark.createDataFrame(rows, schemas.LISTEN_LOG)


def song_files_frame(spark: SparkSession, docs: list[dict]) -> DataFrame:
    rows = [(f"song_data/{i:04d}.json", json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, body string")


def song(song_id, title, artist_id, artist_name, duration=200.0, year=2000, **extra) -> dict:
    return {"num_songs": 1, "artist_id": artist_id, "artist_latitude": extra.get("lat"),
            "artist_longitude": extra.get("lon"), "artist_location": extra.get("location", "Here"),
            "artist_name": artist_name, "song_id": song_id, "title": title, "duration": duration, "year": year}
