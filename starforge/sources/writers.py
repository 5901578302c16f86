"""Table writers: Parquet datasets, catalog tables, and co-located (bucketed) tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.relational import conform_to_schema
from starforge.session import checkpoint_root, session_conf
from starforge.sources.readers import FOLDER_SUFFIX


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) an unpartitioned dataset."""
    df.write.mode(mode).parquet(path)


# Smallest shuffle partition adaptive execution may coalesce to before a partitioned write.
PARTITIONED_WRITE_MIN_TASK_BYTES = "1KB"


def write_parquet_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite", many_folders: bool = False) -> None:
    """Write a dataset partitioned on ``columns``; a null value gets its own folder.

    A folder name can't tell empty text from null.  So a text column stays in
    the files, and its folders are named by a copy (``artist_id__folder``, cut to 100
    characters) that only serves to skip folders; :func:`readers.scan_parquet`
    leaves it out.

    The rebalance hint groups each folder's rows into few tasks while letting
    adaptive execution split a hot folder over several tasks.  A partitioned
    write costs per file as much as per byte, so during the write the
    coalescing floor is lowered: small data spread over many folders is still
    written by all cores instead of one task.

    With ``many_folders`` each task moves its own files to their places when it
    ends.  Otherwise the driver moves all files one after another, which takes
    hours for millions of folders, but shows readers all files at once.
    """
    text = {c for c in columns if isinstance(df.schema[c].dataType, T.StringType)}
    df = df.withColumns({c + FOLDER_SUFFIX: F.left(F.col(c), F.lit(100)) for c in columns if c in text})
    folders = [c + FOLDER_SUFFIX if c in text else c for c in columns]
    with session_conf(df.sparkSession, **{
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": PARTITIONED_WRITE_MIN_TASK_BYTES,
    }):
        (df.hint("rebalance", *folders).write.mode(mode).partitionBy(*folders)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2" if many_folders else "1").parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_new_dataset(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Create a dataset that must not exist yet, whole or not at all.

    ``write`` gets a working folder next to the target, which takes the
    target's name when everything is written.  That last step fails if another
    run was faster, so rows that are already there are never touched, and a
    run that breaks off leaves no half-written dataset under the name.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; nothing written")
    working = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"
    write(working)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = getattr(hadoop.Options.Rename, "NONE")
    source, target = hadoop.Path(working), hadoop.Path(path)
    qualified = source.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(source).toUri()
    hadoop.FileContext.getFileContext(qualified, spark._jsc.hadoopConfiguration()).rename(source, target, options)


def write_parquet_by_month(
    df: DataFrame, path: str, ts_column: str = "start_time", mode: str = "errorifexists"
) -> None:
    """Derive ``year`` and ``month`` from a timestamp and partition on them.

    The default mode fails when the target exists, so a rerun is explicit.
    """
    out = df.withColumns({"year": F.year(ts_column), "month": F.month(ts_column)})
    if mode == "errorifexists":
        write_new_dataset(df.sparkSession, path, lambda folder: write_parquet_partitioned(out, folder, ["year", "month"], mode))
    else:
        write_parquet_partitioned(out, path, ["year", "month"], mode)


def write_table_set(tables: Mapping[str, DataFrame], root: str, mode: str = "overwrite") -> dict[str, str]:
    """Write several named tables under one root with one save mode.

    Writes are one after another, not atomic as a set: check first, then write.
    """
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(paths[name])
    return paths


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


#: Names the load that brought a row into a fact table whose loads can be repeated.
LOAD_ID = "load_id"


def reset_tables(spark: SparkSession, database: str, location: str, tables: Mapping[str, T.StructType],
                 by_load: Sequence[str] = ()) -> None:
    """Drop a model's tables if present and create them empty with declared types.

    Tables named in ``by_load`` get one more column, ``load_id``, and keep the rows
    of each load apart (see :func:`load_fact`).

    Each reset places the tables in a new folder under ``location``; the
    dropped tables' files are left where they were, never deleted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    generation = uuid.uuid4().hex[:12]
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        columns, parts = (f"{_ddl(schema)}, {LOAD_ID} string", f"PARTITIONED BY ({LOAD_ID})") if name in by_load else (_ddl(schema), "")
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet {parts} "
            f"LOCATION '{location.rstrip('/')}/{name}-{generation}'"
        )


def _require(table: str, rows: DataFrame | str | None) -> None:
    if not table or not str(table).strip():
        raise ValueError("a target table name is required")
    if rows is None or (isinstance(rows, str) and not rows.strip()):
        raise ValueError("a query or DataFrame is required")


def _rows(spark: SparkSession, rows: DataFrame | str) -> DataFrame:
    return spark.sql(rows) if isinstance(rows, str) else rows


def insert_into(spark: SparkSession, table: str, rows: DataFrame | str, overwrite: bool = False) -> None:
    """Insert a result into a catalog table by position, cast to the table's types."""
    _require(table, rows)
    schema = spark.table(table).schema
    conform_to_schema(_rows(spark, rows), schema, by_position=True).write.insertInto(table, overwrite=overwrite)


def stage_table(spark: SparkSession, table: str, rows: DataFrame, replace: bool = True) -> None:
    """Fill a staging table from loaded files: emptied first by default, or appended to."""
    insert_into(spark, table, rows, overwrite=replace)


def with_ids_after(spark: SparkSession, table: str, rows: DataFrame, id_column: str) -> DataFrame:
    """Give rows unique long ids above every id already in ``table``.

    One scalar (the current maximum) comes back to the driver; ids are
    assigned per partition without a shuffle or a global ordering.
    """
    current = spark.table(table).agg(F.max(id_column)).first()[0]
    offset = -1 if current is None else int(current)
    return rows.withColumn(id_column, F.monotonically_increasing_id() + F.lit(offset + 1))


def load_fact(spark: SparkSession, table: str, rows: DataFrame | str, load_id: str | None = None) -> None:
    """Append the result of a query (SQL text or a DataFrame) to a fact table.

    With a ``load_id``, repeating a load replaces what an earlier attempt of the
    same load had written, all, some or none of its rows, and touches no other load.
    """
    if load_id is None:
        insert_into(spark, table, rows, overwrite=False)
        return
    _require(table, rows)
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError("a load id is made of letters, digits, dots, dashes and underscores")
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != LOAD_ID])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_ID} = '{load_id}') SELECT * FROM {{rows}}",
              rows=conform_to_schema(_rows(spark, rows), schema, by_position=True))


def load_dimension(spark: SparkSession, table: str, rows: DataFrame | str, append: bool = False, reads_itself: bool = True) -> None:
    """Replace a dimension table with a result (default), or append to it.

    The result is materialized before the overwrite, so a table that the
    query reads is never truncated under it.  Pass ``reads_itself=False`` for a
    query over other tables only; its rows are then written once, not twice.
    """
    _require(table, rows)
    df = _rows(spark, rows)
    if not append and reads_itself:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    insert_into(spark, table, df, overwrite=not append)


def write_colocated(
    df: DataFrame, table: str, key: str, buckets: int, path: str, sort: bool = True
) -> None:
    """Store a table hash-distributed into ``buckets`` on ``key`` and sorted on it.

    Two tables bucketed the same way on their join key join without an
    exchange of either side.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(key)
    writer.option("path", path).saveAsTable(table)
