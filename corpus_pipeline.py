"""The corpus pipeline: from raw documents to packed training batches.

Toxic documents go, one document of each near-duplicate group stays, repeated passages are
cut, sources are mixed to their weights, and what is left is packed into batches. Each
stage is written as Parquet before the next one reads it.

Stages decide about rows, not ids: rows without an id and rows that repeat one are treated
like all others. ``docs`` is a stored table, whose rows are read in the same order each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import mixing, packing, passages, simhash, toxicity
from pulsekit.session import new_work_dir


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The documents with a number for each row, their numbers (as ``doc_id``) with the texts, and the number's column."""
    row = _free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    return numbered, numbered.select(F.col(row).alias("doc_id"), "text"), row


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are not judged toxic."""
    model, severity = toxicity.fit_on_flags(docs, spark.read.parquet(f"{root}/labels.parquet")), _free_name(docs, "severity")
    return toxicity.with_severity(docs, model, severity).where(~F.col(severity)["toxic"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    numbered, texts, row = _numbered(docs)
    copies = simhash.near_duplicates(texts, words=3, distance=3).where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the words that an earlier document holds in the same 13-word window; ``n_chars`` follows the text."""
    numbered, texts, row = _numbered(docs)
    kept = _free_name(docs, "kept")
    cut = passages.remove_repeated_passages(texts, window=13).where("n_removed > 0").select(F.col("doc_id").alias(row), F.col("kept").alias(kept))
    n_chars = F.when(F.col(kept).isNotNull(), F.length(kept)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return numbered.join(cut, row, "left").withColumns({"text": F.coalesce(kept, "text"), "n_chars": n_chars}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents so that sources, in order of name, weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.mixed_documents(docs, F.col("rank") % 3 + 1)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign each document to a padded batch: the documents with the columns of ``packing.pack``."""
    numbered, texts, row = _numbered(docs)
    places = packing.pack(texts).withColumnRenamed("doc_id", row)
    places = places.withColumnsRenamed({c: _free_name(docs, c) for c in places.columns if c != row})
    return numbered.join(places, row).drop(row)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return its texts in packed batches."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
