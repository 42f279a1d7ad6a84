"""Phrases whose words stand together more often than by chance.

Documents are cut into shards of one language, stored as word numbers. Each shard gets an
FM-index (``word_index``), which lists its phrases with their counts, and the counts are added
up over the shards. A phrase that occurs often enough has only parts that do. So words are
counted first, then pairs of frequent words, then longer phrases in what is left of the shards
when they are cut between all other pairs.

Phrases are counted by a 64-bit hash, and one shard names each frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.word_index import WordIndex
from pulsekit.session import materialize

#: Most words in a phrase.
LONGEST = 5
#: Bytes of text in a shard, about.
SHARD = 1 << 24
#: Bytes of one text that are split into words at once.
PIECE = 1 << 20
#: Stands for the end of a piece of text. It is one of the signs that end them, so it is in no word.
BREAK = b"."
#: A-Z become lower-case, tabs become spaces, and all signs that end a piece become ``BREAK``.
LETTERS = bytes(ord(BREAK) if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Shard(dict):
    """Texts as numbers of their words: 0 for the end of a piece, then each new word the next one."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.numbers = [np.zeros(1, np.int32)]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def add(self, text: bytes) -> None:
        text, at = text.translate(LETTERS).replace(BREAK, b" . "), 0
        while at < len(text):
            end = text.find(b" ", at + PIECE)
            words = text[at:end if end >= 0 else len(text)].split(b" ")
            self.numbers.append(np.fromiter(map(self.__getitem__, filter(None, words)), np.int32))
            at = end if end >= 0 else len(text)
        self.numbers.append(np.zeros(1, np.int32))

    def packed(self) -> tuple[int, bytes, bytes]:
        numbers, pack = np.concatenate(self.numbers), zstandard.ZstdCompressor(level=1).compress
        return int(np.count_nonzero(numbers)), pack(b" ".join(self)), pack(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T))


def _unpack(words: bytes, numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The words of a shard by number, and its text as numbers."""
    unpack = zstandard.ZstdDecompressor().decompress
    planes = np.frombuffer(unpack(numbers), np.uint8).reshape(4, -1)
    return np.array(unpack(words).split(b" "), object), np.ascontiguousarray(planes.T).view(np.int32)[:, 0]


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, Shard] = {}
    size = 0

    def done() -> pd.DataFrame:
        return pd.DataFrame([(lang, *shard.packed()) for lang, shard in held.items()], columns=["lang", "n", "words", "numbers"])

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            held.setdefault(lang, Shard()).add(text)
            size += len(text)
            if size >= SHARD:
                yield done()
                held, size = {}, 0
    yield done()


def _hashes(lang: str, words: np.ndarray) -> np.ndarray:
    """A hash of each word of a language, by number."""
    seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "replace"))
    return np.frombuffer(b"".join([xxhash.xxh3_64_digest(w, seed) for w in words]), np.uint64)


def _joined(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys of phrases that are one word longer, from those of the phrases and the hashes of the words."""
    keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _places(hashes: np.ndarray, numbers: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``longest``, where the phrases of a text start and their keys."""
    at = np.flatnonzero(numbers)
    keys = hashes[numbers[at]]
    yield at, keys.view(np.int64)
    for further in range(1, longest):
        word = numbers[at + further]  # the text ends with 0, so there is a next place
        inside = word > 0
        at, keys = at[inside], _joined(keys[inside], hashes[word[inside]])
        yield at, keys.view(np.int64)


def _each(shards: pd.DataFrame) -> Iterator[tuple[int, str, np.ndarray, np.ndarray, np.ndarray]]:
    for shard, lang, packed, numbers in zip(*(shards[c] for c in ("shard", "lang", "words", "numbers")), strict=True):
        words, numbers = _unpack(packed, numbers)
        yield shard, lang, words, numbers, _hashes(lang, words)


def _together(frames: list[pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    return pd.concat(frames) if frames else pd.DataFrame(columns=columns)


def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each shard has each word."""
    for frame in frames:
        for shard, _, words, numbers, hashes in _each(frame):
            yield pd.DataFrame({"shard": shard, "key": hashes[1:].view(np.int64), "n": np.bincount(numbers, minlength=len(words))[1:]})


def _cut(numbers: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """What phrases of ``size`` words that start ``at`` these places cover, with 0 between words that none holds together."""
    if size == 1:
        text = np.zeros_like(numbers)
        text[at] = numbers[at]
        return text
    linked = np.zeros(len(numbers), bool)
    for word in range(size - 1):
        linked[at + word] = True
    kept = np.flatnonzero(linked | np.append(False, linked[:-1]))
    place = np.arange(len(kept)) + np.cumsum(~linked[kept]) - ~linked[kept]
    text = np.zeros(place[-1] + 2 if len(kept) else 1, np.int32)
    text[place] = numbers[kept]
    return text


def _longer_counts(known_size: int, longest: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """How often a shard has each phrase of up to ``longest`` words whose parts of ``known_size`` words are known."""
    def longer_counts(shards: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        for shard, _, _, numbers, hashes in _each(shards):
            *_, (at, keys) = _places(hashes, numbers, known_size)
            text = _cut(numbers, at[np.isin(keys, known["key"].to_numpy(np.int64))], known_size)
            for phrases, n in WordIndex(text, longest).phrases():
                if phrases.shape[1] > known_size:
                    keys = hashes[phrases[:, 0]]
                    for word in phrases.T[1:]:
                        keys = _joined(keys, hashes[word])
                    found.append(pd.DataFrame({"shard": shard, "key": keys.view(np.int64), "n": n}))
        return _together(found, ["shard", "key", "n"])
    return longer_counts


def _names(shards: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The phrases that have the known keys, with their counts over all shards."""
    found, known = [], known.sort_values("key")
    keys, total = known["key"].to_numpy(np.int64), known["total"].to_numpy(np.int64)
    for _, lang, words, numbers, hashes in _each(shards) if len(keys) else ():
        for size, (at, held) in enumerate(_places(hashes, numbers, LONGEST), 1):
            hit = np.isin(held, keys)
            held, first = np.unique(held[hit], return_index=True)
            phrases = words[numbers[at[hit][first][:, None] + np.arange(size)]]
            found.append(pd.DataFrame({"lang": lang, "phrase": [b" ".join(p) for p in phrases], "size": size, "n": total[np.searchsorted(keys, held)]}))
    return _together(found, ["lang", "phrase", "size", "n"])


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    """Keys with at least ``least`` occurrences over all shards, for each shard that has them; the first one ``names`` them."""
    same = Window.partitionBy("key")
    return materialize(counts.select("shard", "key", F.sum("n").over(same).alias("total"), (
        F.min("shard").over(same) == F.col("shard")).alias("names")).where(F.col("total") >= least))


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words with at least ``least`` occurrences, per language.

    Returns ``lang, phrase, size, n`` (``size`` in words) and ``lang, n_words``, all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shards = materialize(texts.mapInPandas(_shards, "lang string, n long, words binary, numbers binary").withColumn(
        "shard", F.monotonically_increasing_id()))
    whole, grouped, counts = shards.groupBy("lang").agg(F.sum("n").alias("n_words")), shards.groupBy("shard"), "shard long, key long, n long"
    known = _frequent(shards.mapInPandas(_word_counts, counts), least)
    named = known.where("names")
    for known_size, longest in ((1, 2), (2, LONGEST)):
        known = _frequent(grouped.cogroup(known.groupBy("shard")).applyInPandas(_longer_counts(known_size, longest), counts), least)
        named = named.union(known.where("names"))
    phrases = grouped.cogroup(named.groupBy("shard")).applyInPandas(_names, "lang string, phrase binary, size int, n long")
    return materialize(phrases.withColumn("phrase", F.col("phrase").cast("string"))), whole


def _part(first: int, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def mine_collocations(docs: DataFrame, least: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than by chance.

    Texts are cut into pieces at punctuation and line ends, and those into words at spaces and
    tabs; A-Z count as lower-case. A phrase has 2 to ``LONGEST`` words and occurs ``a`` times,
    at least ``least``. Cut in two parts that occur ``l`` and ``r`` times, it scores
    ``1000 * a * n / (l * r)``, rounded down, with ``n`` words in the language; the cut with the
    lowest score counts, the first of equals. A phrase that only ever occurs inside a longer one
    is left out. Returns ``lang, rank`` (from 1) ``, phrase, a, l, r, n, score``. A null language
    is ``und``; null and empty texts have no words; repeated rows count each; an empty table
    gives an empty result.
    """
    counted, whole = frequent_phrases(docs, least)
    candidates = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    # in a longer phrase means in one that is a word longer, as all phrases between the two occur equally often
    size = F.col("size")
    inner = candidates.where("size > 2").select("lang", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cut = free.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")).withColumn(
        "rest", F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " "))
    of = counted.select("lang", "phrase", "n")
    cut = cut.join(of.toDF("lang", "first", "l"), ["lang", "first"]).join(of.toDF("lang", "rest", "r"), ["lang", "rest"]).join(
        whole.withColumnRenamed("n_words", "n"), "lang")
    score = F.expr("cast(1000 * a as decimal(19)) * cast(n as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
