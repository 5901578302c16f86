"""A user table kept current while log files land.

The table holds one row per user: the values of the user's latest event.  It is
dealt into folders by a hash of the user id.  An arrival replaces the folders
of its users by a merge of stored and new rows, in which the later event wins,
so the order in which files land doesn't matter.

The merged folders are first written aside.  If a run breaks off while it
replaces folders, the next one repeats that step from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans.music import signed_in
from starforge.session import prepare
from starforge.sources import schemas
from starforge.sources.writers import path_exists
from starforge.streaming.log_stream import read_log_stream, run_available

#: Folders of users.  More of them make a small arrival touch less, and cost more files.
USER_FOLDERS = 64
_FOLDER = "user_folder"
_TEXT = T.StringType()
LATEST = schemas.struct(("ts", T.LongType()), ("itemInSession", T.LongType()), ("level", _TEXT), ("firstName", _TEXT), ("lastName", _TEXT),
                        ("gender", _TEXT))
STORED = schemas.struct(("user_id", _TEXT), ("latest", LATEST), (_FOLDER, T.IntegerType()))


def latest_events(log: DataFrame, folders: int = USER_FOLDERS) -> DataFrame:
    """For each signed-in user the greatest event by time, position in the session, then the values themselves; null is least."""
    return log.where(signed_in()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct(*LATEST.fieldNames())).alias("latest")
    ).withColumn(_FOLDER, F.pmod(F.xxhash64("user_id"), F.lit(folders)).cast("int"))


def merge_users(spark: SparkSession, arrived: DataFrame, batch_id: int, store: str, folders: int = USER_FOLDERS) -> None:
    """Bring the user table at ``store`` up to date with the events of one batch; repeating a batch changes nothing."""
    table, aside = f"{store}/users", f"{store}/merged"
    merged = spark.read.parquet(aside) if path_exists(spark, f"{aside}/_SUCCESS") else None
    if merged is None or merged.where(F.col("batch_id") == batch_id).isEmpty():
        new = latest_events(arrived, folders).persist()
        try:
            touched = [r[0] for r in new.select(_FOLDER).distinct().collect()]
            if not touched:
                return
            rows = new
            if path_exists(spark, table):
                rows = new.unionByName(spark.read.schema(STORED).parquet(table).where(F.col(_FOLDER).isin(touched)))
            rows = rows.groupBy("user_id", _FOLDER).agg(F.max("latest").alias("latest")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            rows.write.mode("overwrite").parquet(aside)
        finally:
            new.unpersist()
        merged = spark.read.parquet(aside)
    (merged.select(*STORED.fieldNames()).hint("rebalance", _FOLDER).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(_FOLDER).parquet(table))


def run_user_refresh(spark: SparkSession, landing_dir: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     folders: int = USER_FOLDERS) -> None:
    """Apply the log files that landed since the last run.  ``folders`` must stay the same for a store."""
    prepare(spark)
    stream = read_log_stream(spark, landing_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    run_available(stream.foreachBatch(lambda batch, batch_id: merge_users(spark, batch, batch_id, store, folders))
                  .trigger(availableNow=True).start())


def current_users(spark: SparkSession, store: str) -> DataFrame:
    rows = spark.read.schema(STORED).parquet(f"{store}/users")
    return rows.select("user_id", F.col("latest.firstName").alias("first_name"), F.col("latest.lastName").alias("last_name"),
                       "latest.gender", "latest.level", epoch_ms_to_timestamp(F.col("latest.ts")).alias("last_seen"))
