"""Line positions, activity bouts and name suggestions against plain Python. All lines and names are made up for the tests."""

import os
import random
import re
import unicodedata

import pytest

from pulsekit.operators import bouts
from pulsekit.operators.spelling import suggest
from pulsekit.sources.lines import read_lines


@pytest.fixture()
def logs(scratch):
    rng, files = random.Random(2), {}
    for g in range(3):
        lines = []
        for i in range(3000 * g + 10):
            tokens = [f"{i}", rng.choice(["1", "1", "1", "2", "24"]), rng.choice(["NaN", "NaN", "88", "104.0", "91", "99999999999"]), "x" * rng.randint(0, 40)]
            lines.append(rng.choice([" ", "\t", "  "]).join(tokens[:rng.choice([4, 4, 4, 3, 2, 1])]) + rng.choice(["", "\r", " "]) if rng.random() < 0.98 else "")
        files[f"s{g}"] = lines
        os.makedirs(f"{scratch}/logs/name=s{g}")
        with open(f"{scratch}/logs/name=s{g}/a.dat", "w", newline="") as out:
            out.write("\n".join(lines) + ("\n" if g else ""))
    return files


@pytest.mark.parametrize("block", ["128m", "7000b"])
def test_positions_do_not_depend_on_the_blocks(spark, scratch, logs, block):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        lines = read_lines(spark, f"{scratch}/logs")
        assert (lines.rdd.getNumPartitions() > 10) == (block != "128m")
        found = sorted((r["name"], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(name, i, line) for name, lines in sorted(logs.items()) for i, line in enumerate(lines)]


@pytest.mark.parametrize("stretch", [7, 50_000])
def test_bouts_equal_a_plain_pass(spark, scratch, logs, monkeypatch, stretch):
    monkeypatch.setattr(bouts, "STRETCH", stretch)
    expected = []
    for name, lines in logs.items():
        runs = []
        for i, line in enumerate(lines):
            tokens = re.findall(r"[^ \t\r]+", line)
            if len(tokens) < 2:
                continue
            if not runs or runs[-1][2] != tokens[1]:
                runs.append([i, i, tokens[1], []])
            runs[-1][1] = i
            if len(tokens) > 2 and re.fullmatch(r"-?\d+", tokens[2]) and abs(int(tokens[2])) < 2**31:
                runs[-1][3].append(int(tokens[2]))
        expected += [(name, a, b, act, len(hr), sum(hr) / len(hr) if hr else None, hr[0] if hr else None, hr[-1] if hr else None) for a, b, act, hr in runs]
    found = bouts.activity_bouts(read_lines(spark, f"{scratch}/logs"), "name")
    assert found.columns == ["name", "first_line", "last_line", "activity", "readings", "avg_hr", "first_hr", "last_hr"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(4)
    known = [f"{''.join(rng.choices('abcé', k=rng.randint(1, 5)))} {''.join(rng.choices('abÀd', k=rng.randint(0, 5)))}" for _ in range(150)]
    asked = {"", "a", " A  b ", "zzzzzzzzzz", "Ábc", *("".join(rng.choices("abcdÉ ", k=rng.randint(1, 12))) for _ in range(200))}

    def plain(name):
        return " ".join("".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M").lower().split())

    expected = {}
    for name in asked:
        distance, best = min((edits(plain(name), plain(k)), k) for k in known)
        expected[name] = (best, distance) if distance <= 3 else (None, None)
    found = suggest(spark.createDataFrame([(a, 1) for a in asked], "name string, requests int"), spark.createDataFrame([(k,) for k in known], "name string"))
    assert {r["name"]: (r["suggestion"], r["distance"]) for r in found.collect()} == expected


def test_only_known_names_are_sent_to_every_task(spark):
    asked = spark.createDataFrame([("Jon Smith", 1)], "name string, requests int")
    plan = suggest(asked, spark.createDataFrame([("John Smith",)], "name string"))
    assert [tuple(r) for r in plan.collect()] == [("Jon Smith", 1, "John Smith", 1)]
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join ") == 1 and "rightHint=(strategy=broadcast)" in text
