"""Corpus operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsekit.llm import (components, cotraining, cross_entropy, embeddings, mixing, packing, passages, phrases, simhash,
                          token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int"
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, shared passages and one very long text."""
    base, shared, line = prose(200), prose(60), prose(14)
    near = base.split()
    near[50] = "changed"
    return [None, "", " \t\n", "one", "one two", base, base, " ".join(near), base.upper(), prose(30) + " " + shared,
            shared + "\n" + prose(40), prose(5) + " " + shared + " " + prose(5) + " " + shared, prose(20_000) + " " + shared,
            *[prose(20) + "\n" + line for _ in range(8)], "été x " + prose(15), *[prose(RANDOM.randint(1, 90)) for _ in range(30)]]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Two columns more than needed have names that operators use themselves."""
    rows = [(3 * i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def groups(n: int, links) -> list[int]:
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    links = [*pairwise(range(100, 0, -1)), *[(200, i) for i in range(201, 260)], (300, 300), (5, 4), (4, 5)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 101), 1), **dict.fromkeys(range(200, 260), 200)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_all_pairs(docs, texts, nothing):
    def plain(text):
        tokens = (text or "").encode().lower().split()
        grams = [b" ".join(tokens[i:i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
        hashed = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))

    prints = [plain(t) for t in texts]
    root = groups(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {3 * i: (prints[i], 3 * root[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_fingerprints_in_crowded_keys_stay_linked(spark, monkeypatch):
    """Many neighbours of one fingerprint, among them pairs that differ in the highest bit."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    centre = 0x0F0F_3C3C_5A5A_9999
    values = [centre, *[centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)][::9], *[RANDOM.getrandbits(64) for _ in range(200)]]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3).collect()
    place = {v: i for i, v in enumerate(values)}
    near = [(i, j) for i in range(len(values)) for j in range(i) if ((values[i] ^ values[j]) % (1 << 64)).bit_count() <= 3]
    assert groups(len(values), near) == groups(len(values), [(place[r["a"]], place[r["b"]]) for r in links])


def test_passages_equal_every_window_compared(docs, texts, nothing, monkeypatch):
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        for at in range(len(words(text)) - 12):
            first.setdefault(b" ".join(words(text)[at:at + 13]), i)
    expected = {}
    for i, text in enumerate(texts):
        own = words(text)
        gone = {at + k for at in range(len(own) - 12) if first[b" ".join(own[at:at + 13])] < i for k in range(13)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[3 * i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode() if gone else None)
    for local_rows in (1_000_000, 50):
        monkeypatch.setattr(passages, "LOCAL_ROWS", local_rows)
        found = passages.remove_repeated_passages(docs).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 500
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_passages_keep_rows_without_id_and_repeated_rows(spark):
    text = prose(40)
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.remove_repeated_passages(rows).collect()) == [(0, 0), (1, 0), (1, 0), (2, 40)]


@pytest.mark.parametrize("period", range(1, 13))
def test_difference_cover_aligns_any_two_positions(period):
    cover = set(passages.difference_cover(period).tolist())
    assert all(any((i + s) % period in cover and (j + s) % period in cover for s in range(period)) for i in range(period) for j in range(period))


def test_run_hashes_agree_over_pieces():
    hashes = passages.word_hashes([b"a", b"b", b"c"] * 20_000)[:, 0]
    found = passages.run_hashes(hashes, 13)
    assert len(found) == len(hashes) - 12 and len(np.unique(found)) == 3


def test_mixture_comes_near_its_targets(spark, nothing):
    sizes = {"a": 90_000, "b": 30_000, "c": 30_000, None: 6_000}
    rows = [(i, prose(300), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 300))]
    rows += [(9_000, None, "a"), (9_001, "", "zero"), (9_002, prose(5), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in mixing.mixture(docs, F.col("rank") % 3 + 1).collect()}
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for doc_id, text, source in rows:
        row = found[doc_id]
        assert row["size"] == len(words(text)) and row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
    # weights 1, 2, 3, (1,) 2 over 156,005 words; the null source stops at three times its size
    assert target[None] == 18_000 and target["zero"] == 0
    assert sum(target.values()) == pytest.approx(156_005)
    assert target["b"] == pytest.approx(2 * target["a"]) and target["c"] == pytest.approx(3 * target["a"])
    assert all(abs(taken[s] - t) <= 0.02 * t + 64 for s, t in target.items())
    again = mixing.mixture(docs.repartition(5), F.col("rank") % 3 + 1).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {i: r["taken"] for i, r in found.items()}
    assert mixing.mixture(nothing, F.lit(1)).count() == 0


def test_mixed_documents_hold_the_words_taken(docs, nothing):
    planned = {r["doc_id"]: r["taken"] for r in mixing.mixture(docs, F.col("rank") % 3 + 1).collect()}
    mixed, held = mixing.mixed_documents(docs, F.col("rank") % 3 + 1), defaultdict(int)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        held[row["doc_id"]] += len(words(row["text"]))
        assert row["n_chars"] == len(row["text"])
    assert held == {i: n for i, n in planned.items() if n}
    assert mixing.mixed_documents(nothing, F.lit(1)).count() == 0


def test_packing_keeps_to_the_budget(docs, texts, nothing):
    rows = packing.pack(docs, buckets=5, budget=500).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == [(3 * i, len(words(t))) for i, t in enumerate(texts)]
    batches = defaultdict(list)
    for r in rows:
        assert r["n_tokens"] <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append(r)
    for batch in batches.values():
        assert sorted(r["place"] for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0]["padded_length"] <= 500
    assert packing.pack(nothing).count() == 0


def test_boundaries_are_the_best_of_all():
    from itertools import combinations
    length, count = np.array([1, 2, 5, 6, 7, 20, 21, 40]), np.array([9, 1, 4, 4, 1, 3, 3, 1])

    def padded(ends):
        return sum(n * min(e for e in ends if e >= size) for size, n in zip(length.tolist(), count.tolist(), strict=True))
    for buckets in (1, 2, 3, 4, 8, 20):
        ends = packing.best_boundaries(length, count, buckets).tolist()
        best = min(padded([*some, 40]) for some in combinations(length[:-1].tolist(), min(buckets, 8) - 1))
        assert len(ends) <= buckets and padded(ends) == best


def test_fingerprints_of_equal_and_edited_texts(spark, docs, texts):
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", phrases.fingerprint("text").alias("f")).collect()}
    assert found[0] == found[3] and found[15] == found[18] != found[21]
    seen: set[bytes] = set()
    phrase, data = b"", texts[5].encode()
    for i in range(len(data)):
        phrase += data[i:i + 1]
        if phrase not in seen:
            seen.add(phrase)
            phrase = b""
    assert len(set(phrases.phrases(data).tolist())) == len(seen)
    pairs = spark.createDataFrame([(found[15], found[18]), (found[15], found[21]), (found[15], found[36])], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(phrases.likeness("a", "b")).collect())
    assert same == 1 and 1 > near > far + 0.2 and far >= 0


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers
    for bytewise in (True, False):
        for _ in range(60):
            pieces = {RANDOM.choice(["", "▁"]) + "".join(RANDOM.choices("abé", k=RANDOM.randint(1, 3))): -float(RANDOM.randint(1, 4)) for _ in range(8)}
            count = token_counts.counter(token_counts.Vocabulary(pieces, bytewise))
            extra = [(f"<0x{b:02X}>", 0.0) for b in range(256)] if bytewise else []
            tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *extra, *pieces.items()], 0, bytewise))
            tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
            for text in ("", " ", "a  b", *["".join(RANDOM.choices("abé cd", k=RANDOM.randint(0, 12))) for _ in range(10)]):
                assert count(text) == len(tokenizer.encode(text).ids), (text, pieces)


def test_token_counts_of_a_table(docs, texts, nothing):
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = token_counts.counter(vocabulary)
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, vocabulary).collect()} == {3 * i: count(t) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(nothing, vocabulary).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16))
    close = np.repeat(base[:20], 12, axis=0) + 0.04 * rng.standard_normal((240, 16))
    vectors = np.concatenate([base, close, base[:5], np.repeat(close[:2], 40, axis=0)]).astype(np.float32)
    label = rng.integers(0, 2, len(vectors)).tolist()
    rows = [(i, v.tolist(), la) for i, (v, la) in enumerate(zip(vectors, label, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == np.array(label)[None])
    np.fill_diagonal(link, False)
    root = groups(len(vectors), zip(*np.nonzero(np.tril(link)), strict=True))
    expected = {i: (int(link[i].sum()), root[i], root[i] == i) for i in range(len(vectors))} | {r[0]: (0, r[0], True) for r in rows[len(vectors):]}
    assert link.sum() > 500
    for cell, block in ((200, 2048), (5, 8)):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(embeddings, "CELL", cell)
            patch.setattr(embeddings, "BLOCK", block)
            found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.near_vectors(table).collect()}
        assert found == expected
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_along_dominant_directions(spark, monkeypatch):
    """Pairs that differ only in the few directions that part the cells lie far beyond the planes between these."""
    rng = np.random.default_rng(5)
    angle = rng.uniform(0, 2 * np.pi, (400, 2))
    base = np.zeros((400, 64))
    base[:, [0, 1, 32, 33]] = np.concatenate([np.cos(angle), np.sin(angle)], axis=1)[:, [0, 2, 1, 3]]
    base += 0.01 * rng.standard_normal(base.shape)
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    monkeypatch.setattr(embeddings, "CELL", 4)
    found = embeddings.near_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(base)], "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(links.tolist()))


def labelled(spark, n: int):
    """Prose of which a fifth holds made-up insults, and another fifth is shouted junk."""
    rows, labels = [], []
    for i in range(n):
        text, toxic, good = prose(60), int(i % 5 == 0), int(i % 5 != 1)
        if toxic:
            text += " " + " ".join(RANDOM.sample(["Zorgface", "blunkhead", "snarfwit"], RANDOM.randint(1, 3)))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", f"s{i % 3}", len(text)))
        labels.append((i, good, toxic))
    return (spark.createDataFrame([*rows, (n, None, None, None, None), (n + 1, "", "en", "s1", 0)], "doc_id long, text string, lang string, source string, n_chars long"),
            spark.createDataFrame([*labels, (n, None, None)], "doc_id long, quality int, toxic int"))


def test_severity_on_documents_held_out(spark):
    docs, labels = labelled(spark, 600)
    found = {r["doc_id"]: r for r in toxicity.toxic_documents(docs, labels.where("doc_id < 400")).collect()}
    assert len(found) == 602 and not found[600]["toxic"] and not found[601]["toxic"]
    right = sum(found[i]["toxic"] == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195
    assert all(0 <= r["severity"] <= 3 for r in found.values())
    assert toxicity.toxic_documents(docs.limit(0), labels).count() == 0
    assert not any(r["toxic"] for r in toxicity.toxic_documents(docs, labels.limit(0)).collect())


def test_quality_on_documents_held_out(spark):
    docs, labels = labelled(spark, 600)
    found = {r["doc_id"]: r["keep"] for r in cotraining.score_quality(docs, labels.where("doc_id < 300")).collect()}
    assert len(found) == 602 and sum(found[i] == (i % 5 != 1) for i in range(300, 600)) >= 295
    assert cotraining.score_quality(docs.limit(0), labels).count() == 0
    for some, keep in ((labels.limit(0), True), (labels.where("quality = 1"), True), (labels.where("quality = 0"), False)):
        assert {r["keep"] for r in cotraining.score_quality(docs, some).collect()} == {keep}


def test_every_document_without_a_label_teaches(spark):
    """The sums over a table equal those over its rows, and one rare source changes the model."""
    docs, labels = labelled(spark, 400)
    rare = docs.where("doc_id >= 300").withColumn("source", F.lit("rare"))
    seen = cotraining.document_views(docs.where("doc_id < 300").union(rare), labels.where("doc_id < 200"), 150).cache()
    sample = seen.where("label is not null").toPandas().sort_values("doc_id")
    assert len(sample) == 150
    free = seen.where("label is null")
    views, every = cotraining._unpacked(sample["views"]), cotraining._unpacked(free.toPandas()["views"])
    plain = cotraining.QualityModel(views, sample["label"].to_numpy(), lambda teachers, weights: cotraining.taught_sums(every, teachers, weights, 0.7))
    models = [cotraining.QualityModel(views, sample["label"].to_numpy(), cotraining.summed_over(some, 0.7)) for some in (free, free.where("doc_id < 300"))]
    for one, other in zip(plain.weights, models[0].weights, strict=True):
        assert np.allclose(one, other, atol=1e-6)
    assert np.abs(models[0].weights[1] - models[1].weights[1]).max() > 1e-3
    seen.unpersist()


def test_losses_equal_a_plain_count(spark, monkeypatch):
    texts = ["abcabc abd", "abab, x_1", None, "", " \t\n", "the cat. the hat", "abd abcabc the", "été 漢字 été", "the cat. the cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = [re.findall(r"[漢字]|\w+|[^\w\s]", t or "") for t in texts]
    for block in (1 << 20, 8):  # one block, and more blocks than documents
        monkeypatch.setattr(cross_entropy, "BLOCK", block)
        found = {r["doc_id"]: r for r in cross_entropy.score_documents(docs, docs.where("doc_id < 2")).collect()}
        assert len(found) == len(texts)
        corpus = Counter(w for t in every for w in t)
        for target, some in (("target_loss", every[:2]), ("background_loss", every)):
            single, double = Counter(w for t in some for w in t), Counter(p for t in some for p in pairwise(["", *t]))
            single[""] = sum(map(bool, some))

            def loss(before, word, single=single, double=double):
                common, one = corpus[word] / corpus.total(), single[word] / (single.total() - single[""])
                two = double[before, word] / single[before] if single[before] else one
                return -np.log(0.7 * two + 0.2 * one + 0.1 * common)
            for i, words in enumerate(every):
                assert found[i]["n_tokens"] == len(words)
                if words:
                    assert found[i][target] == pytest.approx(np.mean([loss(*p) for p in pairwise(["", *words])]), rel=1e-9)
        assert all(found[i]["score"] is None and found[i]["target_loss"] is None for i in (2, 3, 4))
        assert found[0]["score"] < found[5]["score"]
    assert cross_entropy.score_documents(docs.limit(0), docs).count() == 0
    assert all(r["target_loss"] is None or r["target_loss"] > 0 for r in cross_entropy.score_documents(docs, docs.limit(0)).collect())


def test_scores_tell_phrases_apart(spark):
    """Texts of the same words, and so of the same letters, differ in how the words follow each other."""
    ring = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    forward = [" ".join((ring * 3)[i:i + 40]) for i in range(30)]
    backward = [" ".join(t.split()[::-1]) for t in forward]
    docs = spark.createDataFrame([(None if i == 59 else 2**60 + i, t) for i, t in enumerate(forward + backward)], "doc_id long, text string")
    found = cross_entropy.score_documents(docs, docs.where(f"doc_id < {2**60 + 10}")).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert set(score) == {None, *range(2**60, 2**60 + 59)}
    assert max(score[2**60 + i] for i in range(10, 30)) + 1.5 < min(score[2**60 + i] for i in range(30, 59))


def test_words_of_long_texts_do_not_depend_on_the_pieces(monkeypatch):
    texts = [("%s été, 漢字 " % prose(50)).encode() * 3, b"", None, b"one", prose(300).encode()]
    whole = [np.concatenate(x) for x in zip(*cross_entropy._pieces(texts), strict=True)]
    monkeypatch.setattr(cross_entropy, "PIECE", 64)
    cut = [np.concatenate(x) for x in zip(*cross_entropy._pieces(texts), strict=True)]
    assert all(np.array_equal(a, b) for a, b in zip(whole, cut, strict=True))
