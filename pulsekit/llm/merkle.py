"""A Merkle manifest of a document table, and proofs for single documents.

Every document is a leaf. The leaves of a language, in order of their id, form a tree in
which up to ``FAN`` neighbours hash to one node; the roots of the languages form one more
tree, whose root stands for the whole table. A document is proved by the other nodes of the
runs on its way to the root.

Proofs are made for many documents at once. Each block of leaves works out which nodes its
proofs need and its own leaves do not yield, fetches those once, derives the nodes that the
proofs share, and expands the proof of each document by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.running import with_place
from pulsekit.session import materialize

#: Nodes that hash to one.
FAN = 8
#: Neighbouring leaves whose proofs are made together.
BLOCK = FAN ** 4
#: Name of the tree over the languages' roots; theirs are empty or start with a dot.
TOP = "/"
#: Columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its number of bytes, a colon and its value, or ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: a row per document with its ``tree``, ``place``, ``digest`` and the ``size`` of the tree.
    ``trees``: ``tree``, its ``subroot``, and its ``rank`` among the ``trees`` of the table.
    ``nodes``: ``tree, level, place, digest`` of all nodes, the leaves at level 0.
    ``root``: the digest of the whole table; null if it has no rows.
    """
    leaves: DataFrame
    trees: DataFrame
    nodes: DataFrame
    root: str | None


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, leaves first, as ``tree, level, place, digest, size``; ``size`` is that of the level."""
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        levels.append(materialize(levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("up")).agg(
            F.sha2(F.array_join(run["digest"], ""), 256).alias("digest"), F.ceil(F.first("size") / FAN).alias("size")).select(
            "tree", F.lit(len(levels)).alias("level"), F.col("up").alias("place"), "digest", "size")))
        most = -(-most // FAN)
    return levels


def _all(levels: list[DataFrame]) -> DataFrame:
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    return nodes


def build_manifest(docs: DataFrame, **more: Column) -> Manifest:
    """Hash every document and build the trees above.

    ``docs`` has the columns ``FIELDS``. ``more`` names columns to keep with the leaves, besides
    ``doc_id``. A null language is a language of its own and comes first. Null ids come first;
    rows that repeat an id stand in the order of their digests.
    """
    tree = F.coalesce(F.concat(F.lit("."), F.col("lang")), F.lit(""))
    hashed = materialize(docs.select("doc_id", tree.alias("tree"), leaf_digest(*FIELDS).alias("digest"), *[c.alias(n) for n, c in more.items()]))
    leaves = with_place(hashed, "tree", ["doc_id", "digest"], size="size")
    levels = _grow(leaves)
    nodes = _all(levels)
    tops = nodes.where("size = 1").select(F.lit(TOP).alias("group"), "tree", "digest")
    ranked = materialize(with_place(tops, "group", ["tree"], size="size"))
    above = _grow(ranked.select(F.col("group").alias("tree"), "place", "digest", "size"))
    root = above[-1].select("digest").first()
    trees = ranked.select("tree", F.col("digest").alias("subroot"), F.col("place").alias("rank"), F.col("size").alias("trees"))
    return Manifest(leaves, trees, nodes.union(_all(above)).drop("size"), root and root[0])


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that proofs of the leaves at ``places`` need and the leaves do not yield."""
    level = 0
    while size > 1:
        up = np.unique(places // FAN)
        runs = (up[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(runs[runs < size], places)
        places, size, level = up, -(-size // FAN), level + 1


class Branch:
    """The part of a tree above some leaves, from their digests and the nodes fetched."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]):
        self.runs: list[dict[int, list[str]]] = []
        while size > 1:
            level = len(self.runs)
            self.runs.append({up: [leaves[p] if p in leaves else fetched[level, p] for p in range(up * FAN, min(up * FAN + FAN, size))]
                              for up in {p // FAN for p in leaves}})
            leaves, size = {up: digest_of("".join(run)) for up, run in self.runs[-1].items()}, -(-size // FAN)
        self.root = next(iter(leaves.values()))

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """What stands before and after the nodes on the way from a leaf to the root."""
        found = []
        for runs in self.runs:
            run, at = runs[place // FAN], place % FAN
            found.append(("".join(run[:at]), "".join(run[at + 1:])))
            place //= FAN
        return found


def fold(digest: str, siblings: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in siblings:
        digest = digest_of(before + digest + after)
    return digest


def _requests(frame: pd.DataFrame) -> pd.DataFrame:
    """The nodes that a block of leaves has to fetch."""
    tree, block, size, rank, trees = frame[["tree", "block", "size", "rank", "trees"]].iloc[0]
    wanted = [(tree, *w) for w in missing_nodes(np.unique(frame["place"].to_numpy()), size)]
    wanted += [(TOP, *w) for w in missing_nodes(np.array([rank]), trees)]
    rows = [(block, name, level, int(p)) for name, level, places in wanted for p in places]
    return pd.DataFrame(rows, columns=["block", "node_tree", "level", "place"])


def _prove(checked: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def of(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        nodes: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for name, level, place, digest in zip(*(fetched[c] for c in ("node_tree", "level", "place", "digest")), strict=True):
            nodes[name == TOP][level, place] = digest
        if leaves.empty:
            return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])
        size, rank, trees = leaves[["size", "rank", "trees"]].iloc[0]
        own = Branch(dict(zip(leaves["place"], leaves["digest"], strict=True)), size, nodes[False])
        above = Branch({rank: own.root}, trees, nodes[True]).siblings(rank)
        rows = []
        for doc_id, place, digest, held in zip(*(leaves[c] for c in ("doc_id", "place", "digest", checked)), strict=True):
            siblings = own.siblings(place) + above
            rows.append((doc_id, digest, own.root, digest_of("".join(map("".join, siblings))), fold(held, siblings)))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])
    return of


def prove(manifest: Manifest, leaves: DataFrame | None = None, checked: str = "digest") -> DataFrame:
    """Prove documents against the root of the manifest.

    ``leaves`` are all or some rows of ``manifest.leaves``; their column ``checked`` holds the
    digest of the copy to check. Returns one row per leaf: ``doc_id``, ``leaf``, the language's
    ``subroot``, ``root``, ``proof_sha256`` (hash of all siblings, from the leaf up and left to
    right), ``folded_root`` (what the copy and the siblings hash to) and ``verified``, whether
    that is the root. A table without rows gives none.
    """
    leaves = manifest.leaves if leaves is None else leaves
    # one name for a block, as rows dealt by their tree would stay together
    block = F.concat_ws(" ", F.floor(F.col("place") / BLOCK), "tree")
    blocks = leaves.join(manifest.trees, "tree").withColumn("block", block)
    asked = blocks.select("block", "tree", "place", "size", "rank", "trees").groupBy("block").applyInPandas(
        _requests, "block string, node_tree string, level int, place long")
    fetched = asked.join(manifest.nodes.withColumnRenamed("tree", "node_tree"), ["node_tree", "level", "place"])
    # ids go through pandas as text, which has a null of its own
    held = blocks.select("block", F.col("doc_id").cast("string"), "place", "digest", F.col(checked).alias("checked"), "size", "rank", "trees")
    proofs = held.groupBy("block").cogroup(fetched.groupBy("block")).applyInPandas(
        _prove("checked"), "doc_id string, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return proofs.select(F.col("doc_id").cast(leaves.schema["doc_id"].dataType), "leaf", "subroot", root.alias("root"),
                         "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
