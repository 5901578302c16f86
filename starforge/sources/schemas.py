"""Declared schemas of the feeds and of the staging and model tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The app event log as delivered (JSON lines); also the schema of the log table.
LISTEN_LOG = struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L), ("lastName", S),
    ("length", D), ("level", S), ("location", S), ("method", S), ("page", S), ("registration", D),
    ("sessionId", L), ("song", S), ("status", L), ("ts", L), ("userAgent", S), ("userId", S), ("log_file", S),
)

LISTEN_EVENT_COLUMNS = [f.name for f in LISTEN_LOG.fields if f.name != "log_file"]

# Typed staging of the event log.
STAGE_LISTEN_EVENTS = struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I), ("lastName", S),
    ("length", T.FloatType()), ("level", S), ("location", S), ("method", S), ("page", S), ("registration", S),
    ("sessionId", I), ("song", S), ("status", T.ShortType()), ("ts", L), ("userAgent", S), ("userId", I),
    ("log_file", S),
)

# Song metadata document, as declared for the lake reader (numbers must be JSON numbers).
SONG_DOCUMENT = struct(
    ("artist_id", S), ("artist_latitude", D), ("artist_location", S), ("artist_longitude", D),
    ("artist_name", S), ("duration", D), ("num_songs", L), ("song_id", S), ("title", S), ("year", L),
)

# Typed staging of the song files.
STAGE_SONG_FILES = struct(
    ("path", S), ("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D),
    ("artist_name", S), ("artist_location", S), ("artist_latitude", D), ("artist_longitude", D), ("num_songs", I),
)

STORM_EVENT_COLUMNS = [
    "BEGIN_YEARMONTH", "BEGIN_DAY", "BEGIN_TIME", "END_YEARMONTH", "END_DAY", "EPISODE_ID", "EVENT_ID", "STATE",
    "STATE_FIPS", "YEAR", "MONTH_NAME", "EVENT_TYPE", "CZ_TYPE", "CZ_NAME", "INJURIES_DIRECT", "INJURIES_INDIRECT",
    "DEATHS_DIRECT", "DEATHS_INDIRECT", "DAMAGE_PROPERTY", "DAMAGE_CROPS", "SOURCE", "MAGNITUDE", "MAGNITUDE_TYPE",
    "EVENT_NARRATIVE",
]
STORM_EVENTS = struct(*[(c, S) for c in STORM_EVENT_COLUMNS])

TEMPERATURE_COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country"]
TEMPERATURE_READINGS = struct(*[(c, S) for c in TEMPERATURE_COLUMNS])
