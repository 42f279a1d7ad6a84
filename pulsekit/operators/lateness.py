"""Late readings under a lateness bound, computed exactly in batch.

Readings are taken in arrival order. A reading with event time ``t`` and
arrival ``a`` is *dropped* when some reading that arrived strictly earlier
has an event time more than ``lateness`` after ``t``:
``exists q: q.arrival < a and q.time > t + lateness``.

Evaluating that as a running maximum over arrival order would need one
ordered pass over all rows. Instead, with ``first(T)`` = earliest arrival
among readings with event time ``T`` (a grouped aggregate), a reading is
dropped exactly when ``min(first(T) for T > t + lateness) < a``. That
suffix minimum is computed on the small per-event-time table in two
levels: within hour buckets (each window sees one bucket plus the next as
a halo) and across buckets. The result is joined back on ``time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.timefmt import MICROS
from pulsekit.operators import windows

LATENESS_S = 120
BUCKET_S = 3600


def drop_flags(readings: DataFrame, lateness_s: int = LATENESS_S, bucket_s: int = BUCKET_S) -> DataFrame:
    """``readings`` with a boolean ``dropped`` column."""
    bucket_s = max(bucket_s, 2 * lateness_s + 2)
    gap = lateness_s * MICROS + 1
    first = (readings.groupBy("time").agg(F.min("arrival_ts").alias("first_arrival"))
             .withColumn("_us", F.unix_micros("time"))
             .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_s * MICROS)).cast("long")))

    # Within a bucket and its successor (halo rows), the minimum first
    # arrival among event times at least ``gap`` later.
    own = first.select("_b", "_us", "first_arrival", F.lit(True).alias("_own"))
    halo = first.select((F.col("_b") - 1).alias("_b"), "_us", "first_arrival", F.lit(False).alias("_own"))
    w = Window.partitionBy("_b").orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -gap)
    near = (own.unionByName(halo)
            .withColumn("_near", F.min("first_arrival").over(w))
            .where("_own").select("_b", "_us", "_near"))

    # Across buckets: the minimum over every bucket at least two later.
    per_bucket = first.groupBy("_b").agg(F.min("first_arrival").alias("_bmin"))
    wb = Window.orderBy(-F.col("_b")).rangeBetween(Window.unboundedPreceding, -2)
    far = per_bucket.withColumn("_far", F.min("_bmin").over(wb)).select("_b", "_far")

    threshold = (near.join(far, "_b", "left")
                 .select(F.timestamp_micros("_us").alias("time"),
                         F.least("_near", "_far").alias("_earliest_later")))
    flagged = readings.join(threshold, "time", "left")
    dropped = F.coalesce(F.col("_earliest_later") < F.col("arrival_ts"), F.lit(False))
    return flagged.withColumn("dropped", dropped).drop("_earliest_later")


def window_stats_bounded(readings: DataFrame, lateness_s: int = LATENESS_S,
                         size: str = windows.SIZE, slide: str = windows.SLIDE) -> DataFrame:
    """Window statistics over readings kept under the lateness bound, for
    windows already closed by the final watermark (greatest event time
    less the lateness)."""
    kept = drop_flags(readings, lateness_s).where(~F.col("dropped"))
    horizon = readings.groupBy().agg(F.max("time")).scalar()
    closes = F.timestamp_micros(F.unix_micros(horizon) - F.lit(lateness_s * MICROS))
    return windows.window_aggregate(kept, size, slide).where(F.col("window_end") <= closes)


def late_row_impact(readings: DataFrame, lateness_s: int = LATENESS_S,
                    size: str = windows.SIZE, slide: str = windows.SLIDE) -> DataFrame:
    """Per user window touched by a dropped reading: how many were dropped
    and the mean with and without them."""
    flagged = windows.with_window(drop_flags(readings, lateness_s), size, slide)
    out = (flagged.groupBy("id", F.col("_w.start").alias("window_start"))
           .agg(F.count(F.when(F.col("dropped"), True)).alias("dropped"),
                F.avg("hr").alias("all_avg"),
                F.avg(F.when(~F.col("dropped"), F.col("hr"))).alias("kept_avg")))
    return out.where(F.col("dropped") > 0)
