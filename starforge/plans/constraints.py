"""Declared-rule audit of the built model tables.

The model definitions declare not-null columns, unique and primary keys,
foreign keys and text lengths.  Parquet tables do not enforce these, so this
job counts, per table and rule, the rows that break them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.quality import NOT_NULL, PRIMARY_KEY, UNIQUE, references, rule_violations
from starforge.plans import hourly, warehouse
from starforge.session import run_folder
from starforge.sources import feeds
from starforge.sources.readers import scan_parquet
from starforge.sources.staging import stage_listen_events, stage_song_files
from starforge.sources.writers import write_table_set

#: Rules of the warehouse tables; a number is the greatest length of a text.
WAREHOUSE_RULES = {
    "warehouse.staging_events": {
        "auth": [128], "firstName": [128], "gender": [4], "lastName": [128], "level": [32], "method": [32], "page": [64],
        "registration": [128], "userAgent": [256],
    },
    "warehouse.staging_songs": {"song_id": [64], "artist_id": [64]},
    "warehouse.songplays": {
        "songplay_id": [PRIMARY_KEY],
        "start_time": [NOT_NULL, references("warehouse.time", "start_time")],
        "user_id": [NOT_NULL, references("warehouse.users", "user_id")],
        "level": [32],
        "song_id": [64, references("warehouse.songs", "song_id")],
        "artist_id": [64, references("warehouse.artists", "artist_id")],
        "location": [256], "user_agent": [256],
    },
    "warehouse.users": {"user_id": [NOT_NULL, PRIMARY_KEY], "first_name": [128], "last_name": [128], "gender": [4], "level": [32]},
    "warehouse.songs": {
        "song_id": [64, UNIQUE, NOT_NULL, PRIMARY_KEY],
        "artist_id": [64, NOT_NULL, references("warehouse.artists", "artist_id")],
    },
    "warehouse.artists": {"artist_id": [64, UNIQUE, NOT_NULL, PRIMARY_KEY]},
    "warehouse.time": {"start_time": [UNIQUE, NOT_NULL, PRIMARY_KEY]},
}

#: Rules of the hourly tables.
HOURLY_RULES = {
    "hourly.staging_events": {c: [256] for c in (
        "artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song", "userAgent")},
    "hourly.staging_songs": {c: [256] for c in ("artist_id", "artist_name", "artist_location", "song_id", "title")},
    "hourly.songplays": {
        "playid": [32, NOT_NULL, PRIMARY_KEY], "start_time": [NOT_NULL], "userid": [NOT_NULL],
        "level": [256], "songid": [256], "artistid": [256], "location": [256], "user_agent": [256],
    },
    "hourly.users": {"userid": [NOT_NULL, PRIMARY_KEY], "first_name": [256], "last_name": [256], "gender": [256], "level": [256]},
    "hourly.songs": {"songid": [256, NOT_NULL, PRIMARY_KEY], "title": [256], "artistid": [256]},
    "hourly.artists": {"artistid": [256, NOT_NULL], "name": [256], "location": [256]},
    "hourly.time": {"start_time": [NOT_NULL, PRIMARY_KEY], "month": [256], "weekday": [256]},
}


def declared_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations per model table and rule for the warehouse and hourly models built from the feeds.

    The tables are written first, and the audit reads what was written.
    """
    log, files = feeds.listen_log(spark, root), feeds.song_files(spark, root)
    folder = run_folder(spark, "audit")
    staged = write_table_set({"events": stage_listen_events(log), "songs": stage_song_files(files)}, f"{folder}/staging")
    events, songs = scan_parquet(spark, staged["events"]), scan_parquet(spark, staged["songs"])
    facts = write_table_set({"warehouse": warehouse.build_songplays(events, songs), "hourly": hourly.build_songplays(log, songs)}, f"{folder}/plays")
    hourly_plays = scan_parquet(spark, facts["hourly"])
    written = write_table_set({
        "warehouse.users": warehouse.build_users(events), "warehouse.artists": warehouse.build_artists(songs),
        "warehouse.songs": warehouse.build_songs(songs), "warehouse.time": warehouse.build_time(events),
        "hourly.users": hourly.build_users(log), "hourly.artists": hourly.build_artists(songs),
        "hourly.songs": hourly.build_songs(songs), "hourly.time": hourly.build_time(hourly_plays),
    }, folder)
    tables = {name: scan_parquet(spark, path) for name, path in written.items()}
    tables |= {"warehouse.songplays": scan_parquet(spark, facts["warehouse"]), "hourly.songplays": hourly_plays,
               "warehouse.staging_events": events, "hourly.staging_events": events,
               "warehouse.staging_songs": songs, "hourly.staging_songs": songs}
    return rule_violations(tables, WAREHOUSE_RULES | HOURLY_RULES)
