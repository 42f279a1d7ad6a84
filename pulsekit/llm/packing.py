"""Packing documents into padded batches with little padding.

Documents are sorted into length buckets, and every document of a batch is padded to the
length of its bucket. A dynamic program over the lengths of all documents chooses the
bucket boundaries that make the padding least. Within a bucket, batches are filled up to
a budget of tokens, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.running import with_start, word_count
from pulsekit.session import materialize

#: Lengths are told apart to this many binary digits, which bounds the histogram: lengths up
#: to 1024 exactly, longer ones within a thousandth.
DIGITS = 10


def length_class(length: str) -> Column:
    """The length with all but its first ``DIGITS`` binary digits cleared."""
    spare = F.greatest(F.length(F.bin(length)) - DIGITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", F.col(length), spare), spare)


def best_boundaries(length: np.ndarray, count: np.ndarray, buckets: int) -> np.ndarray:
    """Upper ends of at most ``buckets`` buckets that make the padded total least.

    ``length`` rises. The best start of the last bucket never falls as its end rises, so each
    layer of the program halves the range of ends and of starts together.
    """
    size = len(length)
    before = np.append(0, np.cumsum(count)).astype(np.float64)
    least = np.where(np.arange(size + 1) == 0, 0.0, np.inf)  # padded total of the first i lengths
    starts = []
    for _ in range(min(buckets, size)):
        layer, start = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64)
        layer[0] = 0.0
        todo = [(1, size, 0, size - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            options = np.arange(first, min(last, end - 1) + 1)
            total = least[options] + (before[end] - before[options]) * length[end - 1]
            pick = int(total.argmin())
            layer[end], start[end] = total[pick], options[pick]
            todo += [(low, end - 1, first, start[end]), (end + 1, high, start[end], last)]
        least = layer
        starts.append(start)
    ends, at = [], size
    for start in reversed(starts):
        if at > 0:
            ends.append(length[at - 1])
            at = start[at]
    return np.array(ends[::-1])


def pack(docs: DataFrame, buckets: int = 16, budget: int = 65_536, length: Column | None = None) -> DataFrame:
    """Assign every document to a length bucket, a batch and a place in it.

    ``length`` is the number of tokens of a document, by default its words. Returns one row per
    input row: ``doc_id``, ``n_tokens``, ``bucket`` (from 0), ``padded_length``, ``batch`` (from 0
    within the bucket) and ``place``. A batch holds as many documents as fit the budget when
    padded, and at least one. Null and empty texts have length 0 and go to the first bucket;
    repeated rows are packed each; an empty table gives an empty result.
    """
    sizes = materialize(docs.select("doc_id", (word_count() if length is None else F.coalesce(length, F.lit(0)).cast("long")).alias(
        "n_tokens")).withColumn("row", F.monotonically_increasing_id()))
    histogram = sizes.groupBy(length_class("n_tokens").alias("class")).agg(
        F.max("n_tokens").alias("longest"), F.count("*").alias("docs")).orderBy("class").collect()
    ends = best_boundaries(np.array([h["longest"] for h in histogram], np.int64),
                           np.array([h["docs"] for h in histogram], np.int64), buckets).tolist() or [0]
    bounds = F.array(*[F.lit(int(e)) for e in ends]).cast("array<long>")
    placed = sizes.withColumn("bucket", F.size(F.filter(bounds, lambda e: e < F.col("n_tokens")))).withColumn(
        "padded_length", F.element_at(bounds, F.col("bucket") + 1)).withColumn("one", F.lit(1).cast("long"))
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return with_start(placed, "bucket", "one", "doc_id", ["n_tokens", "row"]).select(
        "doc_id", "n_tokens", "bucket", "padded_length", F.floor(F.col("start") / room).alias("batch"),
        (F.col("start") % room).alias("place"))
