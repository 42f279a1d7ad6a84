"""Mixing sources to target weights.

The words of each source are packed end to end into blocks of fixed length. The mix is a
row of output shards of equally many slots. Each shard draws how many of its slots go to
each source from a multinomial distribution, stratified so that a count strays from its
mean by less than two. The slots of a source are numbered through all shards and mapped
to its blocks by a pseudorandom permutation, anew for each pass through the source, and
blocks are joined to slots by their index. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.running import with_start, word_count
from pulsekit.session import materialize

#: Words in a block.
BLOCK = 64
#: Slots in an output shard.
SHARD = 32_768
SEED = 42


def source_targets(sizes: DataFrame, weight: Column, limit: float) -> DataFrame:
    """Words that each source should give to a mix as large as all sources together.

    ``sizes`` has ``source`` and ``size``. ``weight`` may use ``rank``, the source's place
    from 0 by code point, null last. No source gives more than ``limit`` times its size; what
    that leaves over is shared again by weight. Returns ``source_no, source, source_size,
    target``. The windows here see one row per source.
    """
    one = Window.partitionBy(F.lit(0))
    by_name = one.orderBy(F.col("source").asc_nulls_last())
    by_room = one.orderBy("room", "rank")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "rank", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("most", limit * F.col("source_size")).withColumn("room", F.col("most") / F.col("weight"))
    # were the sources with less room than this one at their limit, the others would get this much per weight
    left = F.sum("source_size").over(one) - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("level") <= F.col("room") * (1 + 1e-12), F.col("level"))).over(one)
    return sources.withColumn("level", level).select(
        F.col("rank").alias("source_no"), "source", "source_size",
        F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _shuffled(index: Column, size: Column, bits: Column, low: Column, key: list[str]) -> Column:
    """Image of ``index`` in 0 .. size-1 under a permutation chosen by the ``key`` columns.

    ``low`` is two to the power ``bits``, the largest power that fits the size. That part is
    scrambled by steps that can be undone; then all is rotated so that the rest comes in reach
    of the next turn.
    """
    def turn(at: Column, by: Column) -> Column:
        mixed = (at * by["odd"] + by["add"]).bitwiseAND(low - 1)
        mixed = mixed.bitwiseXOR(F.call_function("shiftright", mixed, F.greatest(F.lit(1), F.floor(bits / 2).cast("int"))))
        return (F.when(at < low, mixed).otherwise(at) + size - low) % size

    turns = F.array(*[F.struct(
        F.xxhash64(*key, F.lit(SEED + i)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), 61 - bits) - 1).bitwiseOR(F.lit(1)).alias("odd"),
        F.xxhash64(*key, F.lit(-SEED - i)).bitwiseAND(low - 1).alias("add")) for i in range(4)])
    return F.aggregate(turns, index, turn)


def draw_slots(targets: DataFrame, limit: int) -> DataFrame:
    """The mix as ``shard, slot, source_no, block``: which block fills each slot of each shard.

    ``targets`` is the small table of ``source_targets``. Blocks repeat at most ``limit`` times.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK)
    wanted = targets.where("target > 0").withColumn("blocks", blocks).withColumn(
        "share", F.col("target") / F.col("source_size") * F.col("blocks"))
    total = round(wanted.agg(F.sum("share")).first()[0] or 0)
    shards = max(1, -(-total // SHARD))

    one = Window.partitionBy(F.lit(0)).orderBy("source_no")
    upto = F.sum("share").over(one) / F.sum("share").over(Window.partitionBy(F.lit(0)))
    last = F.lead("source_no").over(one).isNull()
    bounds = wanted.withColumn("upto", F.when(last, F.lit(1.0)).otherwise(upto)).withColumn(
        "since", F.coalesce(F.lag("upto").over(one), F.lit(0.0)))
    slots_of = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")

    def below(bound: str) -> Column:
        """Slots of the shard whose draw falls below the bound: slot j draws between j and j + 1."""
        at = F.col(bound) * F.col("slots")
        chance = F.xxhash64("shard", F.floor(at), F.lit(SEED)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
        return F.floor(at) + (chance < at - F.floor(at)).cast("int")

    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = bounds.withColumn("bits", F.length(F.bin("blocks")) - 1).withColumn("low", F.expr("shiftleft(1L, bits)"))
    counts = bounds.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("slots", slots_of).withColumn(
        "first", below("since")).withColumn("count", below("upto") - F.col("first"))
    numbered = counts.withColumn("number", F.sum("count").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("count"))
    slots = numbered.where("count > 0").repartition(spread, "shard", "source_no").select(
        "shard", "source_no", "blocks", "bits", "low", "number", "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i"))
    number = F.col("number") + F.col("i")
    slots = slots.where(number < limit * F.col("blocks")).withColumn("pass", F.floor(number / F.col("blocks")))
    return slots.select("shard", (F.col("first") + F.col("i")).alias("slot"), "source_no", _shuffled(
        number % F.col("blocks"), F.col("blocks"), F.col("bits"), F.col("low"), ["source_no", "pass"]).alias("block"))


def _pieces(sizes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Cut documents at the edges of blocks: ``row, first`` word, ``words``, and how often the mix ``uses`` them.

    ``sizes`` has one ``row`` number, ``doc_id``, ``source`` and ``size`` per document. Pieces that
    the mix leaves out are not returned.
    """
    numbered = sizes.where("size > 0").join(targets.select("source_no", F.col("source").alias("name")),
                                            F.col("source").eqNullSafe(F.col("name"))).select("row", "doc_id", "size", "source_no")
    end = F.col("start") + F.col("size")
    cut = with_start(numbered, "source_no", "size", "doc_id", ["size", "row"]).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))))
    begin = F.greatest("start", F.col("block") * BLOCK)
    uses = draw_slots(targets, limit).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    return cut.join(uses.hint("merge"), ["source_no", "block"]).select(
        "row", (begin - F.col("start")).alias("first"), (F.least(end, (F.col("block") + 1) * BLOCK) - begin).alias("words"), "uses")


def mixture(docs: DataFrame, weight: Column, limit: int = 3) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted.

    ``docs`` has ``doc_id, text, source``; see ``source_targets`` for ``weight``. Returns one
    row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its
    source should give) and ``taken``. No document is taken more than ``limit`` times over.
    Null texts have no words; a null source is a source; an empty table gives an empty result.
    The takings do not depend on how the rows are stored.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")).withColumn(
        "row", F.monotonically_increasing_id()))
    targets = materialize(source_targets(sizes, weight, limit))
    taken = _pieces(sizes, targets, limit).groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    named = targets.select(F.col("source").alias("name"), "source_size", "target")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, weight: Column, limit: int = 3) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document comes back once for each time that any of its words are taken: with its text
    unchanged if all of them are, else with the words taken, joined by single spaces. Documents
    of which nothing is taken do not come back; rows that repeat id, source and text are planned
    as one document and come back alike. ``n_chars``, if there is one, follows the text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    sizes = materialize(keyed.select("_key", "doc_id", "source", word_count().alias("size")).distinct().withColumn(
        "row", F.monotonically_increasing_id()))
    targets = materialize(source_targets(sizes, weight, limit))
    plan = _pieces(sizes, targets, limit).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first", "words", "uses"))).alias("_pieces")).join(
        sizes.select("row", "_key", F.col("size").alias("_size")), "row").drop("row")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    turns = F.sequence(F.lit(1), F.array_max(F.transform("_pieces", lambda p: p["uses"])).cast("int"))
    taken = keyed.join(plan, "_key").withColumn("_turn", F.explode(turns)).withColumn(
        "_pieces", F.filter("_pieces", lambda p: p["uses"] >= F.col("_turn")))
    whole = F.aggregate("_pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]) == F.col("_size")
    part = F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(
        F.col("_words"), (p["first"] + 1).cast("int"), p["words"].cast("int")))), " ")
    taken = taken.withColumn("_words", F.when(~whole, words)).withColumn("text", F.when(whole, F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)
