"""Typed staging of the two music feeds.

Song files are one JSON document each.  A body counts as a record only when
it is one JSON object; everything else (empty, truncated, a list, a bare
number) is set aside as a reject.  Keys are matched by exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources import schemas

def json_object(body: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else null.

    A parser that stops after the first value would accept trailing text.  So
    the text is parsed as the first of two list elements, of which the second
    is the text's own digest: the text can't hold that itself, and therefore
    can't hold more than one value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    alone = body.rlike(r"^\s*\{") & (F.try_variant_get(listed, "$[1]", "string") == F.md5(body))
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def song_file_rejects(song_files: DataFrame) -> DataFrame:
    """Song files whose body is not one JSON object, with the body's length in characters."""
    return song_files.where(json_object(F.col("body")).isNull()).select(
        "path", F.char_length("body").cast("int").alias("body_chars")
    )


def set_aside_rejects(song_files: DataFrame, path: str) -> None:
    """Write the list of unparsable song files (path, length) where they can be fixed or resent."""
    song_file_rejects(song_files).write.mode("overwrite").parquet(path)


def _parsed(song_files: DataFrame) -> DataFrame:
    return song_files.select("path", json_object(F.col("body")).alias("_doc")).where(F.col("_doc").isNotNull())


def _text(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


# A decimal number written as text, optionally with an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(v: Column, key: str) -> Column:
    """A JSON number, or JSON text holding a valid number, as a double.

    Booleans, objects, lists and other text (``NaN``, ``abc``) give null.
    """
    text = F.try_variant_get(v, f"$.{key}", "string")
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def stage_song_files(song_files: DataFrame) -> DataFrame:
    """One typed row per song file whose body is a JSON object.

    Numbers may be JSON numbers or JSON text holding a number; anything else
    gives null.  Whole-number fields are cut toward zero.
    """
    v = F.col("_doc")
    parsed = _parsed(song_files)
    return parsed.select(
        "path",
        _text(v, "song_id").alias("song_id"),
        _text(v, "title").alias("title"),
        _text(v, "artist_id").alias("artist_id"),
        _number(v, "year").try_cast("int").alias("year"),
        _number(v, "duration").alias("duration"),
        _text(v, "artist_name").alias("artist_name"),
        _text(v, "artist_location").alias("artist_location"),
        _number(v, "artist_latitude").alias("artist_latitude"),
        _number(v, "artist_longitude").alias("artist_longitude"),
        _number(v, "num_songs").try_cast("int").alias("num_songs"),
    )


def song_documents(song_files: DataFrame) -> DataFrame:
    """Song files read with the declared document schema (the lake reader).

    Fields come from keys of exactly the declared name; a numeric field is
    null unless the value is a JSON number, so ``"231.5"`` and ``"NaN"`` give null.
    """
    def field(f: T.StructField) -> Column:
        path, kind = f"$.{f.name}", f.dataType.simpleString()
        value = F.try_variant_get("_doc", path, kind)
        if kind != "string":
            value = F.when(F.schema_of_variant(F.try_variant_get("_doc", path, "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value)
        return value.alias(f.name)

    return _parsed(song_files).select("path", *[field(f) for f in schemas.SONG_DOCUMENT.fields])


_WHOLE = r"^[+-]?[0-9]+$"


def stage_listen_events(log: DataFrame) -> DataFrame:
    """The event log converted to the staging types, one row per input row."""
    c = F.col
    return log.select(
        "artist", "auth", "firstName", "gender",
        c("itemInSession").try_cast("int").alias("itemInSession"),
        "lastName",
        c("length").cast("float").alias("length"),
        "level", "location", "method", "page",
        c("registration").try_cast("bigint").cast("string").alias("registration"),
        c("sessionId").try_cast("int").alias("sessionId"),
        "song",
        c("status").try_cast("smallint").alias("status"),
        c("ts").cast("bigint").alias("ts"),
        "userAgent",
        F.when(c("userId").rlike(_WHOLE), c("userId").try_cast("int")).alias("userId"),
        "log_file",
    )
