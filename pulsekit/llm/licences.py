"""Licences that a text states, by identifier tag or by notice.

An Aho-Corasick automaton over the words of a text finds notice phrases, such as "under the
MIT license", and the tag ``SPDX-License-Identifier``. What follows a tag is an expression of
identifiers with ``AND``, ``OR``, ``WITH`` and brackets; a shunting-yard parser brings it
into postfix order and evaluates it to the terms that bind the reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How freely a text under each licence may be used, from 0 to 1. Labels are identifiers in
#: lower case without trailing zeros and without ``-only`` and ``-or-later``.
FREEDOM = {
    "0bsd": 1.0, "cc0-1": 1.0, "unlicense": 1.0, "wtfpl": 1.0,
    "apache-2": 0.9, "bsd-2-clause": 0.9, "bsd-3-clause": 0.9, "cc-by": 0.9, "isc": 0.9, "mit": 0.9, "zlib": 0.9,
    "cc-by-sa": 0.6, "epl-2": 0.6, "gfdl-1.3": 0.6, "lgpl-2.1": 0.6, "lgpl-3": 0.6, "mpl-2": 0.6, "odbl-1": 0.6,
    "agpl-3": 0.5, "gpl-2": 0.5, "gpl-3": 0.5,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1,
    "all-rights-reserved": 0.05,
}
#: Freedom under an identifier that is not listed.
UNKNOWN = 0.1
#: Phrases that a statement must hold whatever else is looked for, and their labels.
BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: More phrases, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd-2-clause",
    "neither the name of the copyright holder nor the names of its contributors": "bsd-3-clause",
    "mozilla public license version 2": "mpl-2", "mozilla public license v 2": "mpl-2",
    "gnu general public license version 2": "gpl-2", "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3", "gnu affero general public license version 3": "agpl-3",
    "gnu free documentation license version 1 3": "gfdl-1.3",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution 4 0": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
    "all rights reserved": "all-rights-reserved",
}
#: Words of the tag that an expression follows.
TAG = "spdx license identifier"

#: Bytes of words stay, in lower case; all others become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: Operators by how tightly they bind.
BINDS = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Terms:
    """Licences that bind the reader, and how freely they let a text be used."""
    licences: frozenset[str]
    freedom: float


def label_of(identifier: str) -> str:
    """One label for all spellings of a licence: ``GPL-3.0-or-later`` and ``gpl-3.0+`` are ``gpl-3``."""
    name = re.sub(r"(\.0)+$", "", re.sub(r"(\+|-only|-or-later)$", "", identifier.lower()))
    return re.sub(r"-\d[\d.]*$", "", name) if name.startswith("cc-") else name


def _joined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "or":  # the reader may choose; the first of equals
        return max(left, right, key=lambda t: t.freedom)
    if operator == "and":
        return Terms(left.licences | right.licences, min(left.freedom, right.freedom))
    return Terms(left.licences, (left.freedom + 1) / 2)  # an exception lifts some of the conditions


def parse(expression: str) -> tuple[Terms, frozenset[str]] | None:
    """Evaluate a licence expression: its terms, and the labels of all licences it names.

    Reading stops where the expression ends, so text may follow. None if there is no whole
    expression at the start.
    """
    operators: list[str] = []
    values: list[Terms] = []
    named: set[str] = set()
    done, end, operand = None, 0, True  # whether an operand comes next

    def reduce(least: int) -> None:
        while operators and operators[-1] != "(" and BINDS[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_joined(operators.pop(), left, right))

    for match in TOKEN.finditer(expression):
        token, word = match[0], match[0].lower()
        if expression[end:match.start()].strip(" \t"):
            break
        end = match.end()
        if operand:
            if token == "(":
                operators.append(token)
                continue
            if token == ")" or word in BINDS or not re.search("[a-z]", word):
                break
            label = label_of(word.rstrip(".:"))
            if operators and operators[-1] == "with":
                values.append(Terms(frozenset(), 1.0))
            else:
                named.add(label)
                values.append(Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN)))
            operand = False
        elif token == ")":
            reduce(1)
            if not operators:
                break
            operators.pop()
        elif word in BINDS:
            reduce(BINDS[word])
            operators.append(word)
            operand = True
            continue
        else:
            break
        if "(" not in operators:  # all that was read so far is a whole expression
            done = list(operators), list(values), frozenset(named)
    if not done:
        return None
    operators, values, labels = done
    reduce(1)
    return values[0], labels


@lru_cache(4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*phrases, TAG):
        # words are compared as bytes, each taken for a character
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def statements(text: bytes, notices: Iterable[str]) -> tuple[int, list[tuple[int, str, tuple[Terms, frozenset[str]] | None]]]:
    """Number of words in a text, and the places of notices and of tags with their expressions."""
    spaced = text.translate(WORD_BYTES)
    words = b" ".join([b"", *spaced.split(), b""]).decode("latin-1")
    found, ends, at, before = [], None, 0, 0
    hits = [(end - len(phrase.encode()) - 1, phrase) for end, phrase in _automaton(tuple(notices)).iter(words)]
    for start, phrase in sorted(hits):
        before += words.count(" ", at, start)
        at = start
        if phrase != TAG:
            found.append((before, phrase, None))
            continue
        ends = ends or [m.end() for m in re.finditer(rb"[^ ]+", spaced)]
        end = ends[before + len(TAG.split()) - 1]
        line = text.find(b"\n", end)
        rest = text[end:line if line >= 0 else len(text)].decode("utf-8", "replace")
        parsed = parse(rest.lstrip(" \t\"'").removeprefix(":").lstrip(" \t\"'"))
        if parsed:
            found.append((before, phrase, parsed))
    return max(words.count(" ") - 1, 0), found


def scan_licences(docs: DataFrame, base: dict[str, str] | None = None) -> DataFrame:
    """Licences stated anywhere in each whole text.

    ``base`` are the phrases that are counted, with their labels, by default ``BASE_NOTICES``.
    Words are runs of digits, letters and signs beyond ASCII, A-Z in lower case. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_base`` (places where a base phrase stands),
    ``first_word`` and ``last_word`` (the first words of the first and last such place, from 0;
    else null), ``base_labels``, ``labels`` (also those of other notices and of tags; both
    distinct, sorted, joined by commas), ``binding`` (the licences left when the reader takes
    the freest choice that each expression offers) and ``score``: how freely the text may be
    used under all statements together, 0 where there is none. Null and empty texts have no
    words; repeated rows are scanned each; an empty table gives an empty result.
    """
    base = BASE_NOTICES if base is None else base
    notices = NOTICES | base

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, binding string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = statements(text or b"", notices)
            places = [at for at, phrase, _ in found if phrase in base]
            terms = [expression[0] if expression else Terms(frozenset([notices[phrase]]), FREEDOM.get(notices[phrase], UNKNOWN))
                     for _, phrase, expression in found]
            labels = {label for _, phrase, expression in found for label in (expression[1] if expression else [notices[phrase]])}
            rows.append((n_words, len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted({base[phrase] for _, phrase, _ in found if phrase in base})), ",".join(sorted(labels)),
                         ",".join(sorted(frozenset().union(*(t.licences for t in terms)))), min((t.freedom for t in terms), default=0.0)))
        columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "binding", "score"]
        return pd.DataFrame(rows, columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
