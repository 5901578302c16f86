"""Turn raw documents into a training corpus.

Five steps, each over everything the one before kept: texts are cleaned line
by line and bad ones go, one document of each group of near copies stays,
documents that hold benchmark passages go, secrets are blacked out, and
toxic documents go while the others are mixed by rates.  Every step is written as Parquet under the
shared checkpoint folder and read again, so a lost executor costs one step's
tasks at most.

A step takes the session, the documents and the folder of the other tables.
It keeps the columns of ``documents``, whatever they are called (``n_chars`` follows
the text), and the last one adds ``rate``, how often to use the document, in
place of an input column of that name.

Documents without words go in the first step, null and empty texts among them.
Short ones stay if their lines are clean.  Of repeated rows one stays.  Very long
texts are read whole.  An empty table gives an empty corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import benchmark_overlap, line_cleaning, near_duplicates, secret_scan, source_mixing, tables

#: A short text is no bad text, so only its lines are judged.
CLEANING = line_cleaning.LineRules(min_words=1)
#: Toxic documents leave as a whole; good and poor ones stay and share the tokens like this.
MIXING = source_mixing.MixingPlan(weights={"good": 0.9, "poor": 0.1}, left_out="toxic")


def _apart(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Apply an operator while all columns but id and text have names that no operator uses."""
    aside = {c: f"_document_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = operator(docs.withColumnsRenamed(aside))
    if "n_chars" in aside:
        found = found.withColumn(aside["n_chars"], F.length("text").cast("long"))
    return found.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns if c not in added), *added)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _apart(docs, lambda d: line_cleaning.clean_lines(d, rules=CLEANING, cleaned="text").where("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _apart(docs, lambda d: near_duplicates.near_duplicates(d).where("keeper"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = tables.read_table(spark, sf_dir, "benchmark")
    return _apart(docs, lambda d: benchmark_overlap.find_benchmark_passages(d, benchmark).where("n_hit = 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _apart(docs, lambda d: secret_scan.scan_secrets(d).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The classifier learns from the documents as they were labelled, also from those that left in earlier steps."""
    labelled, labels = tables.documents(spark, sf_dir), tables.read_table(spark, sf_dir, "labels")
    return _apart(docs, lambda d: source_mixing.mix_sources(d, labelled, labels, MIXING).where("not left_out"), "rate")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = tables.documents(spark, sf_dir)
    for name, step in STAGES:
        docs = tables.stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
