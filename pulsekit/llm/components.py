"""Connected components of a link table, and of the links inside one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that links can reach.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node, component``, one row per node
    with a link to another node; without links the result is empty.

    Each round every node moves to the neighbour that a hash ranks first (or
    stays), and the links are rewritten between the places moved to. A chain
    halves per round on average whatever its order, so the number of rounds
    grows with the logarithm of the longest chain. A node with very many links
    is only ever aggregated or joined, never gathered.
    """
    def ranked(node: str, turn: int):
        return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("id"))

    links = links.select("a", "b").where("a <> b").distinct()
    edges, moves = materialize(links), []
    while not moves or not edges.isEmpty():
        turn = len(moves)
        both = edges.union(edges.select("b", "a"))
        move = both.groupBy("a").agg(F.min(ranked("b", turn)).alias("best")).select(
            F.col("a").alias("node"), F.least("best", ranked("a", turn))["id"].alias("place"))
        moves.append(move)
        edges = materialize(
            edges.join(move.toDF("a", "place_a"), "a").join(move.toDF("b", "place_b"), "b")
            .select(F.col("place_a").alias("a"), F.col("place_b").alias("b"))
            .where("a <> b").distinct())
    places = moves[0]
    for move in moves[1:]:
        places = places.join(move.toDF("place", "next"), "place", "left").select(
            "node", F.coalesce("next", "place").alias("place"))
    places = materialize(places)
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")


def roots_of(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Follow ``parent`` from each node to its root."""
    found = parent[nodes]
    while True:
        further = parent[found]
        if np.array_equal(further, found):
            return found
        found = further


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Record in ``parent`` that each left node is linked to its right node.

    ``parent`` starts as ``arange(n)`` and always points to a smaller or equal
    index, so the root of a group is its first member.
    """
    while len(left):
        a, b = roots_of(parent, left), roots_of(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
