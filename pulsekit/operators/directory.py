"""Display-name directory: name lists, the alias pool and name lookups.

Display names are built from two ranked CSV name lists: first name ``i``
and surname ``j`` (0-based, lines ``i + 1`` and ``j + 1``) make ordinal
``i * 100 + j``; ordinal ``k`` below a cap names user
``user_<k div 1000 + 1>_<k mod 1000>``.

The pool is built by an equi-join on surname position, not a cross join:
each first name is exploded over the surname positions its ordinals need.
The directory holds at most ``cap`` rows; adaptive execution broadcasts it in
lookups when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_LIMIT = 100
CAP = 4000
GROUP_SIZE = 1000

# CSV layout of a name-list line: rank, quoted name, frequency.
NAME_LINE_SCHEMA = "rank string, name string"
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def scan_names(lists: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """``list_name, position, name`` for lines ``1..limit`` of each list."""
    rows = lists.where((F.col("line_no") >= 1) & (F.col("line_no") <= limit))
    parsed = rows.select("list_name", (F.col("line_no") - 1).cast("int").alias("position"),
                         F.from_csv(F.col("line"), NAME_LINE_SCHEMA, CSV_OPTIONS).alias("_r"))
    return parsed.select("list_name", "position", F.col("_r.name").alias("name"))


def alias_pool(lists: DataFrame, limit: int = LIST_LIMIT, max_ordinal: int | None = None,
               first_list: str = "firstname", last_list: str = "surname") -> DataFrame:
    """``ordinal, name`` for every first-name and surname pair (below ``max_ordinal``)."""
    names = scan_names(lists, limit)
    first = names.where(F.col("list_name") == first_list).select(F.col("position").alias("i"),
                                                                 F.col("name").alias("first"))
    last = names.where(F.col("list_name") == last_list).select(F.col("position").alias("j"),
                                                               F.col("name").alias("last"))
    top = F.lit(limit) if max_ordinal is None else F.least(F.lit(limit), F.lit(max_ordinal) - F.col("i") * limit)
    spread = (first.where(top > 0)
              .select("i", "first", F.explode(F.sequence(F.lit(0), top - 1)).alias("j")))
    pool = spread.join(F.broadcast(last), "j")
    return pool.select((F.col("i") * limit + F.col("j")).cast("int").alias("ordinal"),
                       F.concat_ws(" ", "first", "last").alias("name"))


def uid_of(ordinal: F.Column, group_size: int = GROUP_SIZE) -> F.Column:
    """``user_<group>_<n>`` for the ordinal of the k-th id, groups from 1."""
    return F.format_string("user_%d_%d", (F.floor(ordinal / group_size) + 1).cast("long"),
                           F.pmod(ordinal, F.lit(group_size)).cast("long"))


def assign_aliases(lists: DataFrame, cap: int = CAP, limit: int = LIST_LIMIT) -> DataFrame:
    """``ordinal, name, uid`` for the first ``cap`` pooled names (repeats kept)."""
    pool = alias_pool(lists, limit, max_ordinal=cap)
    return pool.where(F.col("ordinal") < cap).select("ordinal", "name", uid_of(F.col("ordinal")).alias("uid"))


def build_directory(lists: DataFrame, cap: int = CAP, limit: int = LIST_LIMIT) -> DataFrame:
    """``name, uid``: one row per distinct name; a repeated name keeps its highest ordinal."""
    aliases = assign_aliases(lists, cap, limit)
    return aliases.groupBy("name").agg(F.max_by("uid", "ordinal").alias("uid"))


def resolve_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests with the exact-match ``uid`` of their name, or null."""
    return requests.join(directory, "name", "left")


EXISTS = "Name Exists"
NOT_EXISTS = "Name Not Exists"
ALREADY = "Already Subscribed"
SUBSCRIBED = "Subscribed"


def check_label(found: F.Column) -> F.Column:
    return F.when(found, F.lit(EXISTS)).otherwise(F.lit(NOT_EXISTS))


def name_exists(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Each distinct non-null requested name: does it exist?"""
    names = requests.where(F.col("name").isNotNull()).select("name").distinct()
    marked = names.join(directory.withColumn("_hit", F.lit(True)), "name", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return marked.select("name", found.alias("exists"), check_label(found).alias("check"))


def name_search(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Search requests with their check label and JSON response."""
    searches = requests.where(F.col("route").isin("/search", "/"))
    resolved = resolve_names(searches, directory)
    check = check_label(F.col("uid").isNotNull())
    result = F.to_json(F.struct(F.struct(F.col("name").alias("name"), check.alias("check")).alias("result")),
                       {"ignoreNullFields": "false"})
    return resolved.select("request_id", "name", check.alias("check"), result.alias("result"))
