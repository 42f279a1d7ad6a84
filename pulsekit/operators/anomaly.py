"""Per-user anomaly scoring of heart-rate readings.

Three scorers, each planned so that no user's readings have to sit in one
task (a single device can send a large share of all messages). Readings are
put in order within spans of ``SPAN_S`` seconds of one user:

* ``zscore`` - distance from the same user's readings in the preceding ten
  minutes. Each span also holds the last ten minutes of the one before it.
  What came in ten minutes is the difference of two running sums, so it costs
  the same however many readings they hold. Variance is taken from exact
  integer sums.
* ``ewma`` - an exponentially weighted moving average carried reading by
  reading. Within a span it starts from nothing; the value at the end of the
  spans before it is then carried forward from one row per span.
* ``robust_model`` - per-user median and median absolute deviation from
  how often a user had each rate, scoring each reading by its robust z-score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import materialize

PRIOR_S = 600
MIN_PRIOR = 5
Z_LIMIT = 3.0
ALPHA = 0.2
ORDER = ("time", "partition", "offset")
#: Seconds of a user that one window looks through.
SPAN_S = 1800
#: Squares of rates are summed in two parts, as their sum may pass 64 bits.
HALF = 2 ** 31


def zscore(readings: DataFrame, prior_s: int = PRIOR_S, min_prior: int = MIN_PRIOR,
           z_limit: float = Z_LIMIT) -> DataFrame:
    """Each reading with ``n_prior``, ``z`` and ``anomaly`` against the
    user's readings in ``[t - prior_s, t)``."""
    span = max(SPAN_S, prior_s)
    own, square = F.floor(F.col("_sec") / span), F.col("hr").cast("long") * F.col("hr")
    placed = readings.withColumn("_sec", F.unix_seconds("time")).withColumn("_own", own).withColumn("_span", F.explode(
        F.when(F.pmod("_sec", F.lit(span)) >= span - prior_s, F.array(own, own + 1)).otherwise(F.array(own))))
    by_time = Window.partitionBy("id", "_span").orderBy("_sec")
    before, too_old = (by_time.rangeBetween(Window.unboundedPreceding, -s) for s in (1, prior_s + 1))

    def prior(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0)) - F.coalesce(F.sum(value).over(too_old), F.lit(0))

    joined = placed.select("partition", "offset", "id", "time", "hr", "_own", "_span", prior(F.lit(1)).alias("n_prior"),
                           prior(F.col("hr").cast("long")).alias("_p1"), prior(F.floor(square / HALF)).alias("_high"),
                           prior(square % HALF).alias("_low")).where("_span = _own")
    n = F.col("n_prior").cast("decimal(38,0)")
    p1, p2 = F.col("_p1").cast("decimal(38,0)"), F.col("_high").cast("decimal(38,0)") * HALF + F.col("_low")
    spread = n * p2 - p1 * p1      # n^2 * population variance, exact
    usable = (F.col("n_prior") >= min_prior) & (spread > 0)
    z = F.when(usable, (F.col("hr").cast("double") * n.cast("double") - p1.cast("double"))
               / F.sqrt(spread.cast("double")))
    return joined.select("partition", "offset", "id", "time", "hr", "n_prior", z.alias("z"),
                         F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("anomaly"))


def block_length(alpha: float, eps: float = 1e-27) -> int:
    """Readings after which an older reading's weight falls below ``eps``."""
    return max(1, math.ceil(math.log(eps) / math.log(1.0 - alpha)))


def _from_span_start(readings: DataFrame, alpha: float, block: int, key: str) -> DataFrame:
    """Add ``_span``, the position ``_k`` in it and ``_local``, the average as if it stood at 0 before the span.

    Weights are taken relative to the start of a block of readings, as over a whole span they
    would leave the range of a double.
    """
    decay = F.lit(1.0 - alpha)
    numbered = readings.withColumn("_span", F.floor(F.unix_seconds("time") / SPAN_S)).withColumn(
        "_k", F.row_number().over(Window.partitionBy(key, "_span").orderBy(*ORDER)))
    placed = numbered.withColumn("_b", F.floor((F.col("_k") - 1) / block)).withColumn("_o", F.pmod(F.col("_k") - 1, F.lit(block)))
    in_block = Window.partitionBy(key, "_span", "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key, "_span").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, -1)
    summed = F.sum(F.lit(alpha) * F.col("hr") * F.pow(decay, -F.col("_o"))).over(in_block) * F.pow(decay, F.col("_o"))
    block_end = F.last(F.when(F.col("_o") == block - 1, F.col("_local")), ignorenulls=True).over(before)
    return placed.withColumn("_local", summed).withColumn("_before", F.coalesce(block_end, F.lit(0.0))).withColumn(
        "_local", F.col("_local") + F.col("_before") * F.pow(decay, F.col("_o") + 1)).drop("_b", "_o", "_before")


def ewma(readings: DataFrame, alpha: float = ALPHA, key: str = "id") -> DataFrame:
    """Each reading with ``seq`` and ``ewma``: ``s1 = hr1``,
    ``sk = alpha * hrk + (1 - alpha) * s(k-1)``, to nine decimals.

    Rounding keeps the average of equal rates equal to them."""
    alpha = min(max(alpha, 0.0), 1.0)
    decay, block = F.lit(1.0 - alpha), block_length(alpha) if 0.0 < alpha < 1.0 else 1
    rows = materialize(_from_span_start(readings, alpha, block, key))
    spans = rows.groupBy(key, "_span").agg(F.max("_k").alias("_n"), F.max_by("_local", "_k").alias("_end"), F.min_by("hr", "_k").alias("_hr"))
    along = Window.partitionBy(key).orderBy("_span")
    # a span holds a reading at least, so what is more than a block of spans ago has no weight
    carried = spans.select(
        key, "_span", F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.first("_hr").over(along).cast("double").alias("_first"),
        F.collect_list(F.struct("_n", "_end")).over(along.rowsBetween(-block, -1)).alias("_ends")).select(
        key, "_span", "_earlier", F.aggregate("_ends", F.col("_first"), lambda s, e: e["_end"] + s * F.pow(decay, e["_n"])).alias("_start"))
    return rows.join(carried, [key, "_span"]).withColumn("seq", F.col("_earlier") + F.col("_k")).withColumn(
        "ewma", F.round(F.col("_local") + F.col("_start") * F.pow(decay, F.col("_k")), 9)).drop("_span", "_k", "_local", "_earlier", "_start")


def _with_lower_median(counts: DataFrame, value: str, name: str, key: str) -> DataFrame:
    """Add ``name``, the lower median of ``value`` over the ``n`` readings of the key that ``counts`` stand for."""
    whole = Window.partitionBy(key)
    summed = counts.withColumn("_up_to", F.sum("_n").over(whole.orderBy(value))).withColumn("n", F.sum("_n").over(whole))
    return summed.withColumn(name, F.min(F.when(F.col("_up_to") * 2 >= F.col("n"), F.col(value))).over(whole)).drop("_up_to")


def robust_model(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per-user median and median absolute deviation of heart rate."""
    counts = readings.groupBy(key, "hr").agg(F.count(F.lit(1)).alias("_n"))
    centred = _with_lower_median(counts, "hr", "median_hr", key).withColumn("_off", F.abs(F.col("hr") - F.col("median_hr")))
    return _with_lower_median(centred, "_off", "mad_hr", key).select(key, "n", "median_hr", "mad_hr").distinct()


def robust_scores(readings: DataFrame, model: DataFrame, key: str = "id", limit: float = 3.5) -> DataFrame:
    """Robust z-score ``0.6745 * (hr - median) / MAD`` and an anomaly flag."""
    scored = readings.join(model, key)
    score = F.when(F.col("mad_hr") > 0,
                   F.lit(0.6745) * (F.col("hr") - F.col("median_hr")) / F.col("mad_hr"))
    return scored.select("partition", "offset", key, "time", "hr", "median_hr", "mad_hr",
                         score.alias("score"), F.coalesce(F.abs(score) > limit, F.lit(False)).alias("anomaly"))
