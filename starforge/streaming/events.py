"""A deduplicated event store fed by micro-batches.

Two log rows are the same event when they are equal in every column but
the landing file; they share a 128-bit content key.  Each micro-batch keeps
one copy per event (with the least landing file), drops events already
stored by earlier batches, and appends the rest with their key,
partitioned by event day.  Only the days present in the
batch are read back to find earlier copies, so a batch costs what it
touches, not the whole history.

Batches are idempotent: rows are tagged with the batch id, and a replayed
batch skips rows it already wrote.  The store is therefore also the output of the streaming
deduplication job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans.music import event_key
from starforge.sources import schemas

EVENT_COLUMNS = schemas.LISTEN_EVENT_COLUMNS
STORE_SCHEMA = T.StructType(
    schemas.LISTEN_LOG.fields
    + [T.StructField("event_h1", T.LongType()), T.StructField("event_h2", T.LongType()),
       T.StructField("batch_id", T.LongType()), T.StructField("event_day", T.DateType())]
)
KEY = ["event_h1", "event_h2"]
#: A day with more arriving events than this is compared and written by several tasks.
EVENTS_PER_TASK = 2_000_000


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored events; empty before the first batch has written any."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def unseen_events(batch: DataFrame, stored: DataFrame, pieces: int = 1) -> DataFrame:
    """One row for each event of ``batch`` whose key isn't among the ``stored`` ones, dealt out by day.

    Copies of an event share its day.  So the batch and the stored keys are
    dealt out by day once, each day in ``pieces``, and are compared and can be
    written from there: whole events move a single time.  They are sorted by user
    first, since rows of a user are much alike and so pack into fewer bytes.
    """
    arrived = batch.sortWithinPartitions("userId", "ts").select(F.to_date(epoch_ms_to_timestamp("ts")).alias("event_day"), event_key().alias("_k"), "log_file",
                           F.struct(*EVENT_COLUMNS).alias("event"))
    arrived = arrived.select("event_day", F.col("_k.h1").alias("event_h1"), F.col("_k.h2").alias("event_h2"), "log_file", "event")
    known = stored.select("event_day", *KEY, F.lit(True).alias("stored"))
    together = arrived.unionByName(known, allowMissingColumns=True).withColumn("piece", F.pmod("event_h1", F.lit(pieces)))
    return together.repartition("event_day", "piece").groupBy("event_day", "piece", *KEY).agg(
        F.min("log_file").alias("log_file"), F.first("event", ignorenulls=True).alias("event"), F.max("stored").alias("stored")
    ).where("stored is null").select("event.*", "log_file", *KEY, "event_day")


def append_new_events(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the batch's events that earlier batches did not store; return them, read back from the store."""
    per_day = {r[0]: r[1] for r in batch.groupBy(F.to_date(epoch_ms_to_timestamp("ts"))).count().collect()}
    in_days = F.col("event_day").isin([d for d in per_day if d is not None])
    if None in per_day:
        in_days = in_days | F.col("event_day").isNull()
    stored = read_store(spark, path).where(in_days & (F.col("batch_id") <= batch_id))
    new = unseen_events(batch, stored, 1 + max(per_day.values(), default=0) // EVENTS_PER_TASK)
    new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("event_day").parquet(path)
    return read_store(spark, path).where(in_days & (F.col("batch_id") == batch_id))


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated log: listen_log columns, one row per distinct event."""
    return read_store(spark, path).select(*schemas.LISTEN_LOG.fieldNames())
