"""Each stage of the corpus pipeline on rows with null and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, row int, batch int"
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("klmnoprstu", k=RANDOM.randint(3, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture()
def store(spark, scratch):
    """Write rows of ``doc_id, text`` as a table in one file and read it back."""
    def stored(rows, name="docs"):
        made = [(i, t, "en", f"s{n % 3}" if n % 5 else None, None if t is None else len(t), "mine", n, 7) for n, (i, t) in enumerate(rows)]
        spark.createDataFrame(made, SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        return spark.read.parquet(f"{scratch}/{name}.parquet")
    return stored


def test_toxic_rows_go_whatever_their_id(spark, store, scratch):
    insults = ["zzvile", "zzfoul", "zznasty"]
    toxic = [f"{prose(20)} {' '.join(insults)} {prose(5)}" for _ in range(60)]
    clean = [prose(30) for _ in range(60)]
    rows = [*enumerate(toxic + clean), (None, toxic[0]), (None, clean[0]), (5, clean[1]), (100, toxic[1]), (None, None), (7, "")]
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = store(rows)
    left = pipeline.drop_toxic(spark, docs, scratch)
    assert left.schema == docs.schema
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(r for r in rows if "zzvile" not in (r[1] or ""))


def test_one_row_of_each_near_duplicate_group_stays(spark, store):
    one, two = prose(3000), prose(300)
    near = one.replace(one.split()[150], "changed")
    rows = [(9, one), (9, one), (None, one), (3, near), (None, two), (None, two), (1, prose(50)), (2, None), (None, ""), (4, prose(50))]
    docs = store(rows)
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["row"] for r in left.collect()) == [0, 4, 6, 7, 9]


def test_repeated_passages_are_cut_from_later_rows_alone(spark, store):
    passage, own = prose(40), [prose(30) for _ in range(4)]
    rows = [(5, f"{own[0]} {passage}"), (5, f"{own[1]}\n{passage}  {own[2]}"), (None, f"{passage} {own[3]}"), (5, own[0]), (1, None), (2, " a  b ")]
    docs = store(rows)
    left = {r["row"]: r for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i]["text"] for i in range(6)] == [rows[0][1], f"{own[1]} {own[2]}", own[3], "", None, " a  b "]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) and r["kept"] == "mine" for r in left.values())


def test_packed_rows_keep_their_text_and_fit_their_batch(spark, store):
    rows = [(i % 7 or None, prose(RANDOM.randint(0, 400)) if i % 11 else None) for i in range(300)]
    docs = store(rows)
    found = pipeline.pack_batches(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    batches = defaultdict(list)
    for r in found:
        assert r["n_tokens"] == len((r["text"] or "").split()) <= r["padded_length"] and r["batch"] == 7
        batches[r["bucket"], r["batch_"]].append(r)
    assert all(sorted(r["place"] for r in b) == list(range(len(b))) for b in batches.values())
    assert all(len(b) * b[0]["padded_length"] <= 65_536 for b in batches.values())


def test_all_stages_in_a_row(spark, store, scratch):
    shared = prose(60)
    texts = [prose(120) for _ in range(40)]
    rows = [(i, f"{t} {shared}" if i % 4 == 0 else t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(texts[1:4])]
    store(rows, "documents")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = pipeline.run(spark, scratch).collect()
    words = {i: Counter((t or "").split()) for i, t in rows}
    assert found and all(not Counter(r["text"].split()) - words[r["doc_id"]] for r in found)
    assert not any(r["doc_id"] >= 100 for r in found)
    assert len({r["doc_id"] for r in found if shared[:80] in r["text"]}) <= 1
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "source_mixing", "packing"]


def test_no_documents(spark, store, scratch):
    store([], "documents")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert pipeline.run(spark, scratch).count() == 0
