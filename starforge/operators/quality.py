"""Data-quality checks that return a small report, and a gate that raises on failure.

Each check aggregates on the executors and brings back only its report rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import checkpoint_root


class CheckFailed(ValueError):
    """Raised by :func:`require_passed`; carries the report rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and whether it has any rows.

    An empty list of tables is an error, not an empty report.
    """
    if not tables:
        raise ValueError("no tables to check")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long").alias("row_count")
        )
        for name, df in tables.items()
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("row_count") > 0)


def require_passed(report: DataFrame, name_column: str) -> list:
    """Raise :class:`CheckFailed` naming the first failed check; return the report rows."""
    rows = report.collect()
    for row in rows:
        if not row["passed"]:
            raise CheckFailed(f"data check failed: {row[name_column]}", rows)
    return rows


def key_match_counts(
    fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, rows_column: str | None = None
) -> DataFrame:
    """How fact rows match a dimension on a key: total, matched, missing and repeated.

    The fact is pre-aggregated to one row per key before the join, so the
    join moves one row per key value, not one per fact row, and a hot key
    costs nothing extra.  A null key matches nothing.  ``rows_column`` names
    a count column when the fact is itself already aggregated.
    """
    weight = F.col(rows_column) if rows_column else F.lit(1)
    per_key = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.sum(weight).alias("_rows"))
    dim_keys = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_dim_rows")
    )
    joined = per_key.join(dim_keys, "_k", "left")
    hits = F.coalesce(F.col("_dim_rows"), F.lit(0))
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(hits >= 1, F.col("_rows"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(hits == 0, F.col("_rows"))), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.sum(F.when(hits > 1, F.col("_rows"))), F.lit(0)).cast("long").alias("repeated_rows"),
    )


def check_keys_overlap(
    name: str, fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, rows_column: str | None = None
) -> DataFrame:
    """Passes when at least one fact row matches the dimension."""
    counts = key_match_counts(fact, fact_key, dim, dim_key, rows_column)
    return counts.select(F.lit(name).alias("check_name"), "*").withColumn("passed", F.col("matched_rows") > 0)


def check_keys_covered(
    name: str, fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, rows_column: str | None = None
) -> DataFrame:
    """Passes only when every fact row matches exactly one dimension row."""
    counts = key_match_counts(fact, fact_key, dim, dim_key, rows_column)
    return counts.select(F.lit(name).alias("check_name"), "*").withColumn(
        "passed", (F.col("missing_rows") == 0) & (F.col("repeated_rows") == 0)
    )


NOT_NULL, UNIQUE, PRIMARY_KEY = "not_null", "unique", "primary_key"


def references(table: str, column: str) -> tuple[str, str]:
    """The rule that a value, unless null, occurs in another table's column."""
    return table, column


def _with_zeros(declared: DataFrame, found: DataFrame, on: list[str]) -> DataFrame:
    """Every declared rule with its violations.  ``found`` holds sums, so no task gets all keys of a column."""
    return declared.join(found, on, "left").select("table_name", "rule", "column_name", F.coalesce("violations", F.lit(0)).alias("violations"))


def rule_violations(tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, Sequence]]) -> DataFrame:
    """Count the rows that break each declared rule: ``table_name``, ``rule``, ``column_name``, ``violations``.

    ``rules`` gives for each table and column a list of ``NOT_NULL``, ``UNIQUE``,
    ``PRIMARY_KEY``, :func:`references`, and whole numbers for the greatest length in
    characters.  A repeated key counts with all its rows; nulls only break ``NOT_NULL``.

    Each table is read once for what a row shows by itself and once for its
    keys.  All keys are counted in one table, which then answers unique,
    primary and foreign keys alike.
    """
    spark = next(iter(tables.values())).sparkSession
    declared = [(t, c, r) for t, columns in rules.items() for c, own in columns.items() for r in own]
    keyed = {(t, c) for t, c, r in declared if r in (UNIQUE, PRIMARY_KEY) or isinstance(r, tuple)} | {r for _, _, r in declared if isinstance(r, tuple)}
    by_row, keys = [], []
    for name, df in tables.items():
        own = [(c, r) for t, c, r in declared if t == name and (r == NOT_NULL or isinstance(r, int))]
        broken = [F.count_if(F.col(c).isNull() if r == NOT_NULL else F.char_length(c) > r) for c, r in own]
        if own:
            by_row.append(df.agg(F.array(*[
                F.struct(F.lit(r if r == NOT_NULL else f"varchar({r})").alias("rule"), F.lit(c).alias("column_name"), n.alias("violations"))
                for (c, r), n in zip(own, broken)]).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found")))
        columns = sorted(c for t, c in keyed if t == name)
        if columns:
            each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key")) for c in columns]))
            keys.append(df.select(F.lit(name).alias("table_name"), each.alias("k")).select("table_name", "k.*"))
    reports = by_row
    if keys:
        all_keys = reduce(DataFrame.unionByName, keys).where("key is not null")
        checkpoint_root(spark)
        counts = all_keys.groupBy("table_name", "column_name", "key").agg(F.count("*").alias("n")).checkpoint()
        own_keys = [(t, c, r) for t, c, r in declared if r in (UNIQUE, PRIMARY_KEY)]
        links = [(t, c, *r) for t, c, r in declared if isinstance(r, tuple)]
        if own_keys:
            listed = spark.createDataFrame(own_keys, "table_name string, column_name string, rule string")
            repeated = counts.where("n > 1").groupBy("table_name", "column_name").agg(F.sum("n").alias("violations"))
            reports.append(_with_zeros(listed, repeated, ["table_name", "column_name"]))
        if links:
            listed = spark.createDataFrame(links, "table_name string, column_name string, parent string, parent_column string")
            asked = listed.select(F.col("parent").alias("table_name"), F.col("parent_column").alias("column_name")).distinct()
            parents = counts.join(F.broadcast(asked), ["table_name", "column_name"]).select(
                F.col("table_name").alias("parent"), F.col("column_name").alias("parent_column"), "key")
            followed = counts.join(F.broadcast(listed), ["table_name", "column_name"]).join(parents, ["parent", "parent_column", "key"], "left_anti")
            unknown = followed.groupBy("table_name", "parent", "column_name").agg(F.sum("n").alias("violations"))
            named = listed.select("table_name", "parent", "column_name", F.concat(F.lit("references "), "parent").alias("rule")).distinct()
            reports.append(_with_zeros(named, unknown, ["table_name", "parent", "column_name"]))
    return reduce(DataFrame.unionByName, reports).select("table_name", "rule", "column_name", F.col("violations").cast("long").alias("violations"))
