"""Erase the users who left from everything that holds their rows.

The log files come last: they say who left, and as long as they do, a rebuild
of the other tables could bring those users back.

A request keeps its progress in a folder of its own.  It first stores the list
of users, then for each dataset the rows that stay in the folders that change,
and only then replaces those folders.  A request that broke off is run again
with the same folder and goes on from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import lake
from starforge.plans.music import CHURN_PAGE, signed_in
from starforge.sources.readers import scan_parquet
from starforge.sources.writers import path_exists


def departed_users(log: DataFrame) -> DataFrame:
    """Signed-in users who confirmed that they cancel."""
    return log.where((F.col("page") == CHURN_PAGE) & signed_in()).select(F.col("userId").alias("erased_id")).distinct()


def erase_rows(rows: DataFrame, user: Column, erased: DataFrame, path: str, progress: str, folders: Sequence[str] = (),
               file_format: str = "parquet", **options: str) -> None:
    """Rewrite a dataset without the rows of the ``erased`` users; rows without a user stay.

    ``rows`` is what ``path`` holds, in ``folders`` named by those columns.  Only folders
    with a row to erase are rewritten.  Their names come to the driver, which lists them anyway.
    """
    spark, theirs = rows.sparkSession, user == F.col("erased_id")
    if not path_exists(spark, f"{progress}/kept/_SUCCESS"):
        rows.join(erased, theirs, "left_semi").select(F.lit(True).alias("found"), *folders).distinct().write.mode("overwrite").parquet(f"{progress}/folders")
        touched = spark.read.parquet(f"{progress}/folders").withColumnsRenamed({c: f"_{c}" for c in folders})
        if folders:
            # The first column alone lets the scan skip folders; the join decides.
            first = [r[0] for r in touched.select(f"_{folders[0]}").distinct().collect()]
            rows = rows.where(F.col(folders[0]).isin([v for v in first if v is not None]) | F.col(folders[0]).isNull())
            same = F.lit(True)
            for c in folders:
                same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
            rows = rows.join(touched, same, "left_semi")
        rows.join(erased, theirs, "left_anti").write.mode("overwrite").parquet(f"{progress}/kept")
    touched, kept = spark.read.parquet(f"{progress}/folders"), spark.read.parquet(f"{progress}/kept")
    if touched.isEmpty():
        return
    if not folders:
        kept.write.mode("overwrite").format(file_format).options(**options).save(path)
        return
    (kept.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).format(file_format).options(**options).save(path))
    # Spark replaces only folders that get a row, so those that lost all of theirs are emptied one by one.
    name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for emptied in touched.select(*folders).exceptAll(kept.select(*folders).distinct()).collect():
        folder = "/".join(name(c, None if v is None else str(v)) for c, v in emptied.asDict().items())
        kept.drop(*folders).limit(0).write.mode("overwrite").format(file_format).save(f"{path}/{folder}")


def erase_departed_users(spark: SparkSession, log_path: str, model_path: str, request: str) -> DataFrame:
    """Erase departed users from JSON-lines log files and from the users and plays built from them; return the plays.

    Log files lie in folders ``file=<name>``.  Their remaining lines are kept
    as they are written, whatever fields they have; rewritten files are packed with gzip.
    """
    lines = spark.read.schema("value string, file string").text(log_path)
    event = F.from_json("value", "userId string, page string")
    if not path_exists(spark, f"{request}/erased/_SUCCESS"):
        departed_users(lines.select(event.alias("event")).select("event.*")).write.mode("overwrite").parquet(f"{request}/erased")
    erased = spark.read.parquet(f"{request}/erased")
    plays = scan_parquet(spark, f"{model_path}/songplays", lake.SONGPLAYS)
    erase_rows(plays, F.col("user_id"), erased, f"{model_path}/songplays", f"{request}/songplays", ["year", "month"])
    erase_rows(scan_parquet(spark, f"{model_path}/users"), F.col("user_id"), erased, f"{model_path}/users", f"{request}/users")
    erase_rows(lines, event["userId"], erased, log_path, f"{request}/log", ["file"], "text", compression="gzip")
    return scan_parquet(spark, f"{model_path}/songplays", lake.SONGPLAYS)
