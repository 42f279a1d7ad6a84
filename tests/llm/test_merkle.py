"""The Merkle manifest against a plain recursive one. All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pulsekit.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, tree string, digest string"


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars) -> str:
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands before and after it and the nodes above it."""
    paths, above = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[i:i + 8] for i in range(0, len(digests), 8)]
        for i, leaves in enumerate(above):
            for leaf in leaves:
                paths[leaf].append(("".join(runs[i // 8][:i % 8]), "".join(runs[i // 8][i % 8 + 1:])))
        above = [sum(above[i:i + 8], []) for i in range(0, len(above), 8)]
        digests = [plain_hash("".join(run)) for run in runs]
    return digests[0], paths


def plain_proofs(rows: list[tuple], held: dict[int, str]) -> dict[int, tuple]:
    """What ``prove`` should return, by id."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    grown = [plain_tree([plain_leaf(*r[:5]) for r in tree]) for tree in trees]
    root, tops = plain_tree([top for top, _ in grown])
    found = {}
    for tree, (subroot, paths), top in zip(trees, grown, tops, strict=True):
        for row, path in zip(tree, paths, strict=True):
            path, digest = path + top, held.get(row[0], plain_leaf(*row[:5]))
            for before, after in path:
                digest = plain_hash(before + digest + after)
            found[row[0]] = (plain_leaf(*row[:5]), subroot, root, plain_hash("".join(map("".join, path))), digest, digest == root)
    return found


def documents(n: int) -> list[tuple]:
    langs = [None, "", "de", "en", "en", "en", "en", "é", "z"]
    rows = [(7 * i - 50, None if i % 11 == 0 else "" if i % 13 == 0 else f"Été {i} " * (i % 5), langs[i % 9] if i % 100 else "lonely" if i else "x",
             None if i % 3 == 0 else f"s{i % 4}", None if i % 17 == 0 else i) for i in range(n)]
    return [(*row, 1, "t", "d") for row in rows]


@pytest.mark.parametrize("n, block", [(1, 64), (9, 8), (700, 64), (700, 4096), (700, 20)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, n, block):
    """Whatever the blocks, also where they cut through runs."""
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = documents(n)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    manifest = merkle.build_manifest(docs, held=merkle.leaf_digest("doc_id", "source", "lang", "n_chars", changed))
    held = {r[0]: plain_leaf(r[0], r[1] + "!", *r[2:5]) for r in rows if r[0] % 5 == 0 and r[1] is not None}
    found = {r[0]: tuple(r[1:]) for r in merkle.prove(manifest, checked="held").collect()}
    assert found == plain_proofs(rows, held)


def test_some_documents_are_proved_with_the_nodes_of_all(spark):
    rows = documents(300)
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA))
    some = merkle.prove(manifest, manifest.leaves.where("doc_id % 4 = 0")).collect()
    expected = plain_proofs(rows, {})
    assert {r[0]: tuple(r[1:]) for r in some} == {i: p for i, p in expected.items() if i % 4 == 0} and all(r["verified"] for r in some)


def test_repeated_null_and_missing_rows(spark):
    twice = [(None, "a", "en", None, 1), (5, "b", "en", None, 1), (5, "b", "en", None, 1), (5, "c", "en", None, 1), (1 << 60, "d", "en", None, 1)]
    docs = spark.createDataFrame([(*r, 1, "t", "d") for r in twice], SCHEMA)
    found = merkle.prove(merkle.build_manifest(docs)).collect()
    digests = [plain_leaf(*r) for r in twice]
    root = plain_hash(digests[0] + "".join(sorted(digests[1:4])) + digests[4])
    assert {r["root"] for r in found} == {root} and all(r["verified"] for r in found)
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 5, 5, 5, 1 << 60]
    empty = merkle.build_manifest(docs.limit(0))
    assert empty.root is None and merkle.prove(empty).count() == 0
