"""Document quality from two classifiers that teach each other.

One classifier sees the text's content, the other the page's metadata (source, language
and length). Each round, either labels the documents without a label that it is sure of for the
other one. Both are then calibrated on labelled documents that neither was trained on,
and their calibrated log-odds are combined into one quality score for every document.

The labelled documents are a bounded sample. Those without a label are all the others: Spark
adds up what each contributes to a step of the fit, so that even a rare source has its say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pulsekit.session import materialize

#: Confidence from which a view labels a document for the other one.
SURE = 0.97
#: Rounds of teaching, and steps of the fit in each.
ROUNDS, STEPS = 3, 2
#: Numbers in the view of the content and in both views.
CONTENT, BOTH = 259, 387

#: Per view: the number of documents, and the gradient and the Hessian of their loss.
Sums = list[tuple[float, np.ndarray, np.ndarray]]


def content_view(text: bytes | None) -> np.ndarray:
    """How often each byte value occurs, and how much of the text repeats itself."""
    text = text or b""
    view = np.zeros(259)
    if text:
        view[:256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
        words = text.split()
        if words:
            view[256] = sum(map(bytes.__eq__, words[1:], words)) / len(words)
            view[257] = len(set(words)) / len(words) ** 0.9
        view[258] = 1.0
    return view


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Source and language as hashed indicators, and the length's power of two."""
    view = np.zeros(128)
    view[crc32(repr(source).encode("utf-8", "replace")) % 64] = 1
    view[64 + crc32(repr(lang).encode("utf-8", "replace")) % 32] = 1
    view[96 + min(int(max(0 if pd.isna(n_chars) else n_chars, 0)).bit_length(), 31)] = 1
    return view


def _loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the logistic loss; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return x.T @ (p - y), (x * (p * (1 - p) + 1e-6)[:, None]).T @ x


def _step(weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """One step of Newton's method for ridge regression."""
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    return weights - np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * weights)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 8) -> np.ndarray:
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        weights = _step(weights, *_loss_sums(x, y, weights))
    return weights


def log_odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def taught_sums(views: list[np.ndarray], teachers: list[np.ndarray], weights: list[np.ndarray], sure_from: float = SURE) -> Sums:
    """What documents without a label add to a step: each view learns those that the other one is sure of."""
    sums = []
    for i, view in enumerate(views):
        odds = log_odds(views[1 - i], teachers[1 - i])
        sure = np.abs(odds) >= np.log(sure_from / (1 - sure_from))
        sums.append((float(sure.sum()), *_loss_sums(view[sure], (odds[sure] > 0).astype(float), weights[i])))
    return sums


class QualityModel:
    """The two views' weights and how their log-odds combine."""

    def __init__(self, views: list[np.ndarray], label: np.ndarray, others: Callable[[list[np.ndarray], list[np.ndarray]], Sums]):
        """``views``: one matrix per view over the labelled documents; ``label``: 1 or 0; ``others`` gives the
        ``taught_sums`` of all documents without a label.

        Every fourth label calibrates; both kinds must occur among those and among the others. What
        the views teach each other weighs as much as the labels, however many documents there are.
        """
        held_out = np.arange(len(label)) % 4 == 0
        taught, y = [v[~held_out] for v in views], label[~held_out].astype(float)
        self.weights = [fit_logistic(v, y) for v in taught]
        for _ in range(ROUNDS):
            teachers = self.weights
            for _ in range(STEPS):
                added, moved = others(teachers, self.weights), []
                for view, weights, (n, gradient, hessian) in zip(taught, self.weights, added, strict=True):
                    own, share = _loss_sums(view, y, weights), min(1.0, len(y) / max(n, 1))
                    moved.append(_step(weights, own[0] + share * gradient, own[1] + share * hessian))
                self.weights = moved
        odds = np.column_stack([log_odds(v[held_out], w) for v, w in zip(views, self.weights, strict=True)])
        self.mix = fit_logistic(odds, label[held_out].astype(float))

    def quality(self, views: list[np.ndarray]) -> np.ndarray:
        odds = np.column_stack([log_odds(v, w) for v, w in zip(views, self.weights, strict=True)])
        return 1 / (1 + np.exp(-log_odds(odds, self.mix)))


def _columns() -> list[Column]:
    return [F.col("text").cast("binary"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("double")]


def _views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> list[np.ndarray]:
    return [np.array([content_view(t) for t in text]).reshape(-1, 259),
            np.array([metadata_view(*m) for m in zip(source, lang, n_chars, strict=True)]).reshape(-1, 128)]


def _unpacked(packed: pd.Series) -> list[np.ndarray]:
    both = np.frombuffer(b"".join(packed), np.float16).reshape(-1, BOTH).astype(np.float64)
    return [both[:, :CONTENT], both[:, CONTENT:]]


def document_views(docs: DataFrame, labels: DataFrame, labelled: int) -> DataFrame:
    """``doc_id``, both ``views`` packed, and the ``label`` of at most ``labelled`` documents, chosen by a hash of their id."""
    given = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)

    @F.pandas_udf(BinaryType())
    def both(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        parts = [np.concatenate(_views(*(c.iloc[at:at + 1000] for c in (text, source, lang, n_chars))), axis=1).astype(np.float16)
                 for at in range(0, len(text), 1000)]
        return pd.Series([row.tobytes() for part in parts for row in part], dtype=object)

    return docs.select("doc_id", both(*_columns()).alias("views")).join(F.broadcast(chosen), "doc_id", "left")


def summed_over(free: DataFrame, sure_from: float = SURE) -> Callable[[list[np.ndarray], list[np.ndarray]], Sums]:
    """``taught_sums`` over all rows of a table with packed ``views``."""
    sizes = [CONTENT + 1, BOTH - CONTENT + 1]

    def over(teachers: list[np.ndarray], weights: list[np.ndarray]) -> Sums:
        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = [np.zeros(1 + size + size * size) for size in sizes]
            for frame in frames:
                for at in range(0, len(frame), 4000):
                    for whole, (n, *parts) in zip(total, taught_sums(_unpacked(frame["views"].iloc[at:at + 4000]), teachers, weights, sure_from), strict=True):
                        whole += np.concatenate([[n], *map(np.ravel, parts)])
            for view, whole in enumerate(total):
                cell = np.flatnonzero(whole)
                yield pd.DataFrame({"view": view, "cell": cell, "value": whole[cell]})

        total = [np.zeros(1 + size + size * size) for size in sizes]
        for row in free.select("views").mapInPandas(add_up, "view int, cell int, value double").groupBy("view", "cell").agg(F.sum("value")).collect():
            total[row[0]][row[1]] = row[2]
        return [(t[0], t[1:size + 1], t[size + 1:].reshape(size, size)) for t, size in zip(total, sizes, strict=True)]
    return over


def score_quality(docs: DataFrame, labels: DataFrame, labelled: int = 6000) -> DataFrame:
    """Quality of every document, 0 to 1, and whether to keep it.

    ``docs`` has ``doc_id, text, source, lang, n_chars``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). At most ``labelled`` labels are used; all other documents take part
    as those without a label. Returns one row per input row: ``doc_id``, ``quality`` and ``keep``
    (quality at least one half). Nulls in any column are a value of their own; of several labels
    for one id the lowest counts. An empty document table gives an empty result. Where the
    sample lacks good or bad documents, all get the share of good ones among the labelled, or
    one half without labels.
    """
    seen = materialize(document_views(docs, labels, labelled))
    sample = seen.where("label is not null").toPandas().sort_values(["doc_id", "views"], ignore_index=True)
    views, label = _unpacked(sample["views"]), sample["label"].to_numpy()
    if any(len(np.unique(part)) < 2 for part in (label[::4], np.delete(label, np.s_[::4]))):
        share = float(label.mean()) if len(label) else 0.5
        return seen.select("doc_id", F.lit(share).alias("quality"), F.lit(share >= 0.5).alias("keep"))
    shared = docs.sparkSession.sparkContext.broadcast(QualityModel(views, label, summed_over(seen.where("label is null"))))

    @F.pandas_udf("double")
    def quality(packed: pd.Series) -> pd.Series:
        return pd.Series(shared.value.quality(_unpacked(packed)))

    return seen.select("doc_id", quality("views").alias("quality")).withColumn("keep", F.col("quality") >= 0.5)
