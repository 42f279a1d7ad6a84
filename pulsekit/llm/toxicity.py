"""Severity of toxic language, by cumulative-link ordinal regression on words.

One weight per word is shared by all grades; ordered thresholds split the weighted sum of
a document's words into grades 0, 1, ... The severity of a document is the expected grade.
The model is fitted on a bounded sample of graded documents and scores every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Documents of the fitting sample that must hold a word before it can get a weight.
LEAST_DOCS = 5
#: Standard errors by which a word's mean grade must differ from the rest, to get a weight.
LEAST_SIGNAL = 4.0
#: Chance of a grade above 0 from which a document counts as toxic. Most toxic documents hold
#: few toxic words, while ordinary ones rarely come near this.
TOXIC_FROM = 0.3


def word_keys(text: str | None) -> np.ndarray:
    """Sorted 32-bit keys of the different words of a text, whatever their case."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.array([crc32(w.encode("utf-8", "replace")) for w in words], np.int64))


@dataclass(frozen=True)
class SeverityModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds 0, 1, ... for each weighted sum of words."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - total[:, None], -50, 50)))

    def total(self, keys: np.ndarray) -> float:
        if not len(self.words):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return float(self.weights[at][self.words[at] == keys].sum())


def grades_from_flags(keys: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grade documents known only as toxic or not: 0, or 1 to ``grades`` by how many marker words they hold.

    Marker words are those that documents flagged as toxic hold far more often; toxic documents
    are split at the quantiles of their number of different marker words.
    """
    toxic = np.asarray(toxic, bool)
    rows, columns, words = _incidence(keys)
    inside = np.bincount(columns, weights=toxic[rows], minlength=len(words))
    outside = np.bincount(columns, minlength=len(words)) - inside
    marker = (inside >= LEAST_DOCS) & ((inside + 0.5) / (toxic.sum() + 1) > 10 * (outside + 0.5) / ((~toxic).sum() + 1))
    held = np.bincount(rows, weights=marker[columns], minlength=len(keys))
    if not toxic.any():
        return np.zeros(len(keys), np.int64)
    cuts = np.quantile(held[toxic], np.arange(1, grades) / grades)
    return np.where(toxic, 1 + (held[:, None] > cuts[None, :]).sum(1), 0)


def _incidence(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, columns = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_inverse=True)
    return np.repeat(np.arange(len(keys)), [len(k) for k in keys]), columns, words


def fit_severity(keys: list[np.ndarray], grade: np.ndarray, l1: float = 0.0001, steps: int = 400) -> SeverityModel:
    """Fit weights and thresholds by proximal gradient steps with an L1 penalty.

    Words that fewer than ``LEAST_DOCS`` documents hold, or whose documents have ordinary
    grades, are left out beforehand. With no grade above 0 nothing is ever severe.
    """
    grade = np.asarray(grade, np.int64)
    top = int(grade.max(initial=0))
    if top == 0:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([50.0]))
    rows, columns, words = _incidence(keys)
    df = np.bincount(columns, minlength=len(words))
    spread = max(float(grade.std()), 1e-9)
    signal = (np.bincount(columns, weights=grade[rows] - grade.mean(), minlength=len(words))) / (spread * np.sqrt(np.maximum(df, 1)))
    chosen = np.flatnonzero((df >= LEAST_DOCS) & (np.abs(signal) >= LEAST_SIGNAL))
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns = rows[place[columns] >= 0], place[columns][place[columns] >= 0]

    n, weights = len(grade), np.zeros(len(chosen))
    share = np.array([np.clip((grade > k).mean(), 1e-4, 1 - 1e-4) for k in range(top)])
    thresholds = np.log((1 - share) / share)
    moved_w, moved_t = np.full(len(chosen), 1e-6), np.full(top, 1e-6)
    edge = np.arange(top)
    for _ in range(steps):
        total = np.bincount(rows, weights=weights[columns], minlength=n)
        below = 1 / (1 + np.exp(np.clip(total[:, None] - thresholds[None, :], -50, 50)))  # P(grade <= k)
        full = np.concatenate([np.zeros((n, 1)), below, np.ones((n, 1))], axis=1)
        lower, upper = full[np.arange(n), grade], full[np.arange(n), grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope = below * (1 - below) / chance[:, None]
        by_threshold = ((edge + 1 == grade[:, None]) * slope - (edge == grade[:, None]) * slope).mean(0)
        by_weight = np.bincount(columns, weights=(1 - upper - lower)[rows], minlength=len(chosen)) / n
        moved_w, moved_t = moved_w + by_weight ** 2, moved_t + by_threshold ** 2
        pace = 0.5 / np.sqrt(moved_w)
        weights = weights - pace * by_weight
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * l1, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(moved_t) * by_threshold + edge * 1e-6)
    return SeverityModel(words[chosen], weights, thresholds)


def flagged_sample(docs: DataFrame, flags: DataFrame, rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Words and flags of at most ``rows`` documents with a flag, chosen by a hash of their id.

    ``flags`` has ``doc_id`` and ``toxic``. Copies of one text count once.
    """
    chosen = flags.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(word_keys)

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", F.xxhash64("text").alias("copy"), keys("text").alias("keys")).toPandas()
    sample = sample.sort_values(["copy", "toxic"]).drop_duplicates("copy")
    return [np.asarray(k, np.int64) for k in sample["keys"]], sample["toxic"].to_numpy() > 0


def with_severity(docs: DataFrame, model: SeverityModel, name: str) -> DataFrame:
    """Add a column ``name`` with ``severity`` (0 to the highest grade), ``p_toxic`` (chance of a grade
    above 0) and ``toxic``, whether that is at least ``TOXIC_FROM``, of every whole text.

    Null and empty texts hold no words and score as such; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, p_toxic double, toxic boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        total = np.array([shared.value.total(word_keys(t)) for t in texts], np.float64)
        above = shared.value.above(total)
        return pd.DataFrame({"severity": above.sum(1), "p_toxic": above[:, 0], "toxic": above[:, 0] >= TOXIC_FROM})

    return docs.withColumn(name, of("text"))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per input row: ``doc_id`` and the fields of ``with_severity``. An empty table gives an empty result."""
    return with_severity(docs.select("doc_id", "text"), model, "scored").select("doc_id", "scored.*")


def fit_on_flags(docs: DataFrame, flags: DataFrame, sample: int = 6_000, grades: int = 3) -> SeverityModel:
    """Fit a model on at most ``sample`` flagged documents; without toxic ones nothing is ever severe."""
    keys, toxic = flagged_sample(docs, flags, sample)
    return fit_severity(keys, grades_from_flags(keys, toxic, grades))


def toxic_documents(docs: DataFrame, flags: DataFrame, sample: int = 6_000, grades: int = 3) -> DataFrame:
    """Fit on at most ``sample`` flagged documents and score all: see ``score_severity``."""
    return score_severity(docs, fit_on_flags(docs, flags, sample, grades))
