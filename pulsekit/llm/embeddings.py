"""Near-duplicate vectors under cosine similarity, found with an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of codewords form a grid
of cells. A vector lies in the cell of its nearest codewords. A twin of it lies in
another cell only if the difference between the two crosses the planes that part the
codewords, so cells are ranked by the squared distance to those planes, summed over
both halves, and visited in that order up to a reach that no pair can escape. The
vectors of the visited cells are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components, roots_of, unite
from pulsekit.session import materialize

#: Vectors on which the codebooks are fitted; all vectors are indexed.
SAMPLE = 20_000
#: Vectors per cell that the size of the codebooks aims at.
CELL = 200
#: Most vectors of a cell, and most visitors to it, that one task compares.
BLOCK = 2048


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's k-means with a fixed start."""
    words = points[rng.choice(len(points), size, replace=False)]
    for _ in range(15):
        nearest = ((words ** 2).sum(1) - 2 * points @ words.T).argmin(1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return words


class Grid:
    """Two codebooks, and the reach within which cells are visited."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float):
        rng, half = np.random.default_rng(0), sample.shape[1] // 2
        self.half, self.books = half, [_codebook(part, size, rng) for part in (sample[:, :half], sample[:, half:])]
        self.gaps = [np.stack([np.linalg.norm(book - word, axis=1) for word in book]) for book in self.books]
        # The distances of two twins to a plane between them add up to at most their difference in that half. Its
        # square is 2 - 2 * cosine at most over both halves, so one of the twins has no more than half of that to go.
        self.reach = 1 - cosine + 1e-9

    def _halves(self, vectors: np.ndarray):
        return zip((vectors[:, :self.half], vectors[:, self.half:]), self.books, strict=True)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Nearest codeword of either half."""
        return np.stack([((b ** 2).sum(1) - 2 * v @ b.T).argmin(1) for v, b in self._halves(vectors)], axis=1)

    def offsets(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For either half, squared distance to the plane between the nearest and each codeword."""
        found = []
        for (part, book), gaps in zip(self._halves(vectors), self.gaps, strict=True):
            far = (book ** 2).sum(1) - 2 * part @ book.T
            nearest = far.argmin(1)
            gap = gaps[nearest]
            height = (far - far[np.arange(len(part)), nearest][:, None]) / (2 * np.maximum(gap, 1e-12))
            found.append(np.where(gap > 1e-12, height, 0.0) ** 2)
        return found

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell number of all visits: those a traversal in rising order makes up to the reach.

        Only codewords within the reach on their own are paired, so the grid is never laid out whole.
        """
        first, second = self.offsets(vectors)
        row, a = np.nonzero(first <= self.reach)
        partner, b = np.nonzero(second <= self.reach)
        start = np.searchsorted(partner, row)
        size = np.searchsorted(partner, row, side="right") - start
        place = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        row, a, b = np.repeat(row, size), np.repeat(a, size), b[place]
        near = first[row, a] + second[row, b] <= self.reach
        return row[near], a[near] * len(self.books[1]) + b[near]


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _probe(grid: Grid) -> Callable:
    """One row for the vector's own cell and one for each further cell that it visits."""
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for at in range(0, len(whole), 512):
                frame = whole.iloc[at:at + 512]
                vectors = unit_vectors(frame["embedding"])
                row, cell = grid.visits(vectors)
                own = grid.cells(vectors)
                yield pd.DataFrame({"vec_id": frame["vec_id"].to_numpy()[row], "label": frame["label"].to_numpy()[row],
                                    "copies": frame["copies"].to_numpy()[row],
                                    "cell": cell, "home": cell == (own[:, 0] * len(grid.books[1]) + own[:, 1])[row],
                                    "embedding": frame["embedding"].to_numpy()[row]})
    return of


def _compare(grid: Grid, cosine: float) -> Callable:
    """Count the links between a cell's vectors and its visitors, and link each group by a tree.

    A pair is counted for the visitor, and for the vector at home unless that one also visits
    the visitor's cell, where it will be counted; it counts once for each copy of the other side.
    Output: ``a, b, n``, n links of ``a``, and a link to ``b``.
    """
    def of(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("vec_id", ignore_index=True)
        ids, copies, vectors = tile["vec_id"].to_numpy(), tile["copies"].to_numpy(), unit_vectors(tile["embedding"])
        members, guests = np.flatnonzero(tile["member"]), np.flatnonzero(tile["guest"])
        count, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        offsets, cells = grid.offsets(vectors), grid.cells(vectors)
        for at in range(0, len(guests), 256):
            some = guests[at:at + 256]
            g, m = np.nonzero(vectors[some] @ vectors[members].T >= cosine)
            g, m = some[g], members[m]
            g, m = g[g != m], m[g != m]
            np.add.at(count, g, copies[m])
            back = offsets[0][m, cells[g, 0]] + offsets[1][m, cells[g, 1]] <= grid.reach
            np.add.at(count, m[~back], copies[g[~back]])
            unite(parent, g, m)
        root = roots_of(parent, np.arange(len(ids)))
        linked = (root != np.arange(len(ids))) | (count > 0)
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": count[linked]})
    return of


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine similarity is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (all usable ones of one length) and
    ``label``. Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable, itself included)
    and ``kept``, whether the two are equal. Vectors that are null, empty, zero or hold
    null or non-finite components, and those with a null label or id, link with nothing.
    ``vec_id`` is taken to be unique; rows that repeat one are one vector. Equal vectors of
    one label are compared as one, so a large group of copies costs no more than its rows.

    Every pair that passes the exact comparison is linked, and no other.
    """
    twin = F.md5(F.col("embedding").cast("string").cast("binary")).alias("twin")
    usable = materialize(vectors.where(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    ).select("vec_id", "label", "embedding", twin).dropDuplicates(["vec_id"]))
    distinct = materialize(usable.groupBy("label", "twin").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")))
    rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    everyone = vectors.select("vec_id")
    if not rows:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(np.clip(round((rows / CELL) ** 0.5), 1, min(1024, len(sample))))
    grid = Grid(unit_vectors(sample["embedding"]), size, cosine)

    kind = vectors.schema["embedding"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    visits = materialize(distinct.mapInPandas(_probe(grid), f"vec_id long, label {label}, copies long, cell int, home boolean, embedding {kind}"))
    # a crowded cell is dealt into blocks of members and of visitors; each pair of blocks is a task of its own
    blocks = visits.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("columns")).where("rows > 0")
    deal = F.xxhash64("vec_id")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own_row, own_column = F.pmod(deal, F.col("rows")).cast("int"), F.pmod(deal, F.col("columns")).cast("int")
    placed = visits.join(blocks, ["label", "cell"]).withColumn("tile", F.explode(F.array_union(
        F.transform(every("rows"), lambda r: F.struct(r.cast("int").alias("r"), own_column.alias("c"))),
        F.when(F.col("home"), F.transform(every("columns"), lambda c: F.struct(own_row.alias("r"), c.cast("int").alias("c"))))
        .otherwise(F.expr("cast(array() as array<struct<r:int,c:int>>)")))))
    tiles = placed.select("vec_id", "copies", "embedding", "label", "cell", F.col("tile.r").alias("r"), F.col("tile.c").alias("c"),
                          (F.col("home") & (F.col("tile.r") == own_row)).alias("member"), (F.col("tile.c") == own_column).alias("guest"))
    found = materialize(tiles.groupBy("label", "cell", "r", "c").applyInPandas(_compare(grid, cosine), "a long, b long, n long"))

    counts = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "vec_id")
    groups = connected_components(found.select("a", "b")).toDF("vec_id", "component")
    linked = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "twin", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    placed = usable.select("vec_id", "label", "twin").join(linked, ["label", "twin"]).drop("label", "twin")
    component = F.coalesce("component", "vec_id")
    return everyone.join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
