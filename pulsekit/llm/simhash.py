"""SimHash fingerprints, and near duplicates within a few bits of each other.

Fingerprints at most ``distance`` bits apart are found with the general
pigeonhole rule. The 64 bits are grouped into parts, correlated bits together,
and each part i gets a threshold t_i so that the thresholds sum to
``distance - parts + 1``. Two fingerprints within ``distance`` then differ in at
most t_i bits of some part i (t_i = -1 skips a part). Thresholds come from a
dynamic program over estimated candidate counts, so parts whose bits tell little
apart are probed narrowly or not at all. All choices only move cost: every link is
found and verified whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components, roots_of, unite
from pulsekit.llm.runs import whole_runs
from pulsekit.session import materialize

#: What it costs to shuffle and sort one probe row, counted in compared pairs.
ROW_COST = 300
#: Fingerprints of one probe key that one block holds.
BLOCK = 1024


def simhash(text: bytes | None, words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 if it has no words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens)] if len(tokens) < words else list(
        map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 8192):
        hashed = b"".join([xxhash.xxh64_digest(s, seed) for s in shingles[at:at + 8192]])
        ones += np.unpackbits(np.frombuffer(hashed, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` for every row; the text is lower-cased (A-Z) and split at ASCII white space."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def _bits(fingerprint: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprint.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def _bit_pairs(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits i and j set (64 x 64)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((64, 64)), 0
        for frame in frames:
            bits = _bits(frame["fingerprint"].to_numpy()).astype(np.float32)
            total, rows = total + bits.T @ bits, rows + len(bits)
        yield pd.DataFrame({"cell": np.arange(4097), "n": np.append(total.ravel(), rows).astype("int64")})

    cells = distinct.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(4097)
    for cell in cells:
        n[cell["cell"]] = cell["n"]
    return int(n[-1]), n[:-1].reshape(64, 64)


def _group_bits(likeness: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of near-equal size, like bits together."""
    left, groups = set(range(64)), []
    for part in range(parts):
        group = [max(sorted(left), key=lambda b: likeness[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < 64 * (part + 1) // parts - 64 * part // parts:
            group.append(max(sorted(left), key=lambda b: likeness[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def _part_costs(rows: int, pairs: np.ndarray, group: list[int], distance: int) -> list[float]:
    """Estimated cost of probing a part at thresholds -1, 0, ... ``distance``."""
    share = np.diag(pairs)[group] / max(rows, 1)
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)
    at_most = np.zeros(distance + 1)  # chance that two fingerprints differ in exactly k bits of the part
    at_most[0] = 1.0
    for q in differ:
        at_most[1:] = at_most[1:] * (1 - q) + at_most[:-1] * q
        at_most[0] *= 1 - q
    masks = [comb(len(group), t) for t in range(distance + 1)]
    return [0.0] + [rows * m * ROW_COST + rows * rows / 2 * p * (t + 1)
                    for t, (m, p) in enumerate(zip(masks, np.cumsum(at_most), strict=True))]


def _allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of the parts that sum to ``total`` at the least cost."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, -1):
                option = (cost + more, [*chosen, threshold])
                if used + threshold not in step or option < step[used + threshold]:
                    step[used + threshold] = option
        best = step
    return best[total]


def probe_masks(rows: int, pairs: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one of them."""
    share = np.diag(pairs) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs(pairs / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    options = []
    for parts in range(1, distance + 2):
        groups = _group_bits(likeness, parts)
        cost, thresholds = _allocate([_part_costs(rows, pairs, g, distance) for g in groups], distance - parts + 1)
        options.append((cost, groups, thresholds))
    _, groups, thresholds = min(options, key=lambda o: o[0])
    masks = []
    for group, threshold in zip(groups, thresholds, strict=True):
        for free in combinations(group, max(threshold, 0)) if threshold >= 0 else ():
            value = sum(1 << (63 - b) for b in group if b not in free)
            masks.append(value - (1 << 64) if value >> 63 else value)
    return masks


def _link_runs(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Link the fingerprints of each probe key that are near: a tree per group, not all pairs."""
    for frame in whole_runs(frames, "key"):
        key, value = frame["key"].to_numpy(), frame["fingerprint"].to_numpy()
        parent, at, gap = np.arange(len(key)), np.arange(len(key)), 1
        while len(at):
            at = at[at + gap < len(key)]
            at = at[key[at] == key[at + gap]]
            near = at[np.bitwise_count((value[at] ^ value[at + gap]).view(np.uint64)) <= distance]
            unite(parent, near, near + gap)
            gap += 1
        member = np.flatnonzero(parent != np.arange(len(key)))
        yield pd.DataFrame({"a": value[roots_of(parent, member)], "b": value[member]})


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join exactly the fingerprints reachable in steps of at most ``distance`` bits.

    ``distinct`` has one long column ``fingerprint`` without repeats. A key that
    more than ``BLOCK`` fingerprints share is split: they are dealt into blocks and
    every two blocks meet in a task of their own.
    """
    masks = probe_masks(*_bit_pairs(distinct), distance)
    probes = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    crowded = probes.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = probes.join(crowded, "key", "left").select("fingerprint", "key", "blocks", own.alias("own"), meets.alias("other"))
    tiles = tiles.select("fingerprint", F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"))
    return tiles.repartition("key").sortWithinPartitions("key", "fingerprint").mapInPandas(
        lambda frames: _link_runs(frames, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Returns one row per input row: ``doc_id, fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` reachable over fingerprints at most
    ``distance`` bits apart. Null and empty texts have fingerprint 0 and link like
    any other; repeated rows share their group; a null ``doc_id`` is kept and never
    names a group that has another id; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(materialize(classes.select("fingerprint")), distance))
    classes = classes.join(groups.toDF("fingerprint", "component"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
