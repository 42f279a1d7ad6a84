"""Corpus jobs over the tables ``documents``, ``labels`` and ``embeddings``.

Each takes the session and the folder that holds ``<table>.parquet``, works on all rows and
whole texts, and returns one row per document or vector, but for collocations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import (collocations, cotraining, cross_entropy, embeddings, licences, mixing, packing, passages, simhash,
                          token_counts, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    return toxicity.toxic_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def unigram_token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Tokens in each document under a unigram vocabulary; its file defaults to one in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, root, "documents"), token_counts.load_vocabulary(model_file))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when sources, in order of name, weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.mixture(_table(spark, root, "documents"), F.col("rank") % 3 + 1)


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Bucket, batch and place of each document in padded batches."""
    return packing.pack(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document and whether to keep it."""
    return cotraining.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine similarity of 0.98 or more."""
    return embeddings.near_vectors(_table(spark, root, "embeddings"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint over three-word shingles, and group within three bits, of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document in 13-word windows that an earlier document holds too."""
    return passages.remove_repeated_passages(_table(spark, root, "documents"), window=13).drop("kept")


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Loss of each document under a model of the good documents, less that under a model of all."""
    good = _table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy.score_documents(_table(spark, root, "documents"), good)


def stated_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states, and how freely they let it be used."""
    return licences.scan_licences(_table(spark, root, "documents"))


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together far more often than by chance."""
    return collocations.mine_collocations(_table(spark, root, "documents"), least=100, top=2000)
