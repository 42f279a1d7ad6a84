"""Collocations and the word index against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulsekit.llm import collocations
from pulsekit.llm.word_index import WordIndex


@pytest.mark.parametrize("seed", range(6))
def test_index_lists_every_phrase_with_its_count(seed):
    rng = np.random.default_rng(seed)
    words = np.append(rng.integers(0, 2 + seed, 400 * seed + 1), 0)
    expected = Counter(tuple(words[i:i + k].tolist()) for k in range(1, 6) for i in range(len(words) - k + 1) if words[i:i + k].all())
    found = {tuple(p.tolist()): int(n) for phrases, counts in WordIndex(words, 5).phrases() for p, n in zip(phrases, counts, strict=True)}
    assert found == dict(expected)


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, n in total.items():
        f = counts[lang]
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        hidden = {p[i:i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        scored = []
        for p in set(candidates) - hidden:
            score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return result


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD", 2000)
    monkeypatch.setattr(collocations, "PIECE", 50)
    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "été", "a\x00b", "x", "(y)", "New York City", "new York city hall", "no", "\x1c", "z\t"]
    rows = [("en", None), ("en", ""), (None, " "), ("und", "x x"), ("en", "word " * 3000), ("fr", "seul ici")]
    for _ in range(400):
        words = rng.choices(vocabulary, [9, 9, 8, 3, 2, 5, 1, 4, 2, 1, 1, 1], k=rng.randint(1, 40))
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", "  ", ", ", ".\n", "\t"]) for w in words)))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string").repartition(5)
    for least, top in ((4, 50), (30, 2000)):
        expected = plain_collocations(rows, least, top)
        assert len(expected) > 20
        assert sorted(map(tuple, collocations.mine_collocations(docs, least, top).collect())) == sorted(expected)
    assert collocations.mine_collocations(docs.limit(0), 4, 50).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n = 40_000_000_007, 9_000_000_000_000_011
    counted = spark.createDataFrame([("en", "x y", a, 2), ("en", "x", a + 5, 1), ("en", "y", a + 9, 1)], "lang string, phrase string, n long, size int")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda docs, least: (counted, spark.createDataFrame([("en", n)], "lang string, n_words long")))
    assert collocations.mine_collocations(None, 1, 1).first()["score"] == 1000 * a * n // ((a + 5) * (a + 9))
