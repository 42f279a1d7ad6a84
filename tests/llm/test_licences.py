"""Licence scans against a plain search, and licence expressions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from pulsekit.llm import licences
from pulsekit.llm.licences import BASE_NOTICES, parse, scan_licences


@pytest.mark.parametrize("expression, binding, freedom, named", [
    ("MIT", {"mit"}, 0.9, {"mit"}),
    ("GPL-2.0-only OR MIT", {"mit"}, 0.9, {"gpl-2", "mit"}),
    ("GPL-3.0-or-later AND MIT", {"gpl-3", "mit"}, 0.5, {"gpl-3", "mit"}),
    ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", {"mit"}, 0.9, {"mit", "gpl-2", "cc-by-nc"}),
    ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", {"mit", "cc-by-nc"}, 0.2, {"mit", "gpl-2", "cc-by-nc"}),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR AGPL-3.0", {"gpl-2"}, 0.75, {"gpl-2", "agpl-3"}),
    ("((Apache-2.0))", {"apache-2"}, 0.9, {"apache-2"}),
    ("LicenseRef-house", {"licenseref-house"}, 0.1, {"licenseref-house"}),
    ("MIT. More text, or none.", {"mit"}, 0.9, {"mit"}),
    ("MIT */", {"mit"}, 0.9, {"mit"}),
    ("MIT AND (GPL-2.0", {"mit"}, 0.9, {"mit"}),
    ("MIT) OR GPL-2.0", {"mit"}, 0.9, {"mit"}),
])
def test_expressions(expression, binding, freedom, named):
    terms, labels = parse(expression)
    assert (terms.licences, terms.freedom, labels) == (binding, freedom, named)


@pytest.mark.parametrize("expression", ["", "OR MIT", "()", "(MIT", "<identifier>", "12"])
def test_what_is_no_expression(expression):
    assert parse(expression) is None


def plain_scan(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in BASE_NOTICES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


def test_scan_equals_a_plain_search(spark):
    rng, parts = random.Random(3), ["under", "the", "MIT", "License", "license,", "Apache", "version", "2", "2.0", "CC", "BY-NC", "by", "nc", "É", "x\x00y", "0"]
    texts = [None, "", " \n", "Under the MIT License.", "under the mit license under the mit license", "CC BY-NC-SA", "underthe mit license",
             "é under\nTHE mit-license é", "CC BY NC" * 3, "word " * 50_000 + "apache license, version 2.0",
             *[" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, n_words int")
    found = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    assert {i: tuple(r[1:6]) for i, r in found.items()} == {i: plain_scan(t) for i, t in enumerate(texts)}
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) or not r["base_labels"] for r in found.values())
    assert all((r["score"] > 0) == bool(r["labels"]) for r in found.values())
    assert scan_licences(docs.limit(0)).count() == 0


def test_tags_and_notices_count_together(spark):
    text = "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note OR MIT */\nLicensed under CC BY-NC 4.0.\nspdx-license-identifier = nothing"
    row = scan_licences(spark.createDataFrame([(1, text), (1, text), (None, "SPDX-License-Identifier: MIT")], "doc_id long, text string")).collect()
    assert tuple(row[0][1:]) == (24, 1, 15, 15, "cc-by-nc", "cc-by-nc,gpl-2,mit", "cc-by-nc,mit", 0.2)
    assert row[0] == row[1] and tuple(row[2][1:]) == (4, 0, None, None, "", "mit", "mit", 0.9)
    assert licences.statements(text.encode(), ["licensed under"])[1][-1][:2] == (13, "licensed under")
