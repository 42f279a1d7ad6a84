"""The known name closest in spelling to each unknown one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case and with single spaces."""
    def plain(name: str) -> str:
        letters = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(letters.lower().split())
    return names.map(plain, na_action="ignore")


def _piece(text: Column, length: Column, most: int, i: int, shift: int = 0) -> Column:
    """Piece ``i`` of the ``most`` + 1 pieces of a text of that ``length``, where it lies in ``text`` if moved by ``shift``."""
    start, end = F.floor(length * i / (most + 1)), F.floor(length * (i + 1) / (most + 1))
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.struct(length.cast("int").alias("length"), F.lit(i).alias("piece"), F.substring(
        text, (start + shift + 1).cast("int"), (end - start).cast("int")).alias("part")))


def suggest(unknown: DataFrame, known: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``suggestion`` and ``distance`` to each row of ``unknown``: the closest ``name`` of ``known``.

    Names are compared in their plain form by the fewest single-character edits; the first name
    in code-point order wins a tie, and both columns are null beyond ``max_distance``. ``unknown``
    has one row per ``name``.

    A known name is cut into one piece more than there may be edits. Some piece ``i`` is then left
    whole with at most ``i`` edits before it and at most ``max_distance - i`` after it, which bounds
    how far it can have moved. Names meet by these pieces alone, and a pair is judged where it meets.
    The pieces of ``known`` go to every task, since those of ``unknown`` are many more than its rows.
    """
    listed = known.select(F.col("name").alias("suggestion")).distinct().withColumn("close", plain_form("suggestion"))
    whole = [_piece(F.col("close"), F.length("close"), max_distance, i) for i in range(max_distance + 1)]
    moved = [_piece(F.col("plain"), F.length("plain") - shift - rest, max_distance, i, shift) for i in range(max_distance + 1)
             for shift in range(-i, i + 1) for rest in range(i - max_distance, max_distance - i + 1)]
    asked = unknown.withColumn("plain", plain_form("name")).withColumn("at", F.explode_outer(F.array_distinct(F.array_compact(F.array(*moved)))))
    met = asked.join(F.broadcast(listed.select("suggestion", "close", F.explode(F.array(*whole)).alias("at"))), "at", "left")
    distance = F.levenshtein("plain", "close", max_distance)
    best = met.select(*unknown.columns, "suggestion", distance.alias("distance")).groupBy(*unknown.columns).agg(
        F.min(F.when(F.col("distance") >= 0, F.struct("distance", "suggestion"))).alias("best"))
    return best.select(*unknown.columns, "best.suggestion", "best.distance")
