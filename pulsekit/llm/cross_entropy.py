"""Scoring documents by the difference between two language models.

A target model and a background model share one vocabulary (every word of the corpus), one
order (two words) and one smoothing, and differ only in the texts they count. What the
target model loses per word of a document, less what the background model loses, is low
for texts that resemble the target texts more than the corpus at large.

The counts of words and word pairs grow with the corpus, so no machine holds them all. The
documents are dealt into blocks. Each block sends every distinct word and pair that it holds
once, with its counts, to the part of the table that the hash belongs to, and gets back
the counts over all blocks in the same order. However common a word is, a part reads it
once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

#: Weights of the word pair, of the word, and of the word in the whole corpus in a smoothed probability.
WEIGHTS = (0.7, 0.2, 0.1)
#: Bytes of text in a block, on average.
BLOCK = 1 << 23
#: Bytes of text that are split into words at once.
PIECE = 1 << 20
#: Keys that stand for the place before a text's first word, and for all words together.
START, ALL = np.uint64(1), np.uint64(2)

SPACE, WORD, ALONE, REST = range(4)
#: What each byte is: a space, part of a word, or a sign of its own.
KINDS = np.array([SPACE if b <= 32 or b == 127 else WORD if b >= 128 or chr(b).isalnum() or b == 95 else ALONE for b in range(256)], np.uint8)
#: A random number for each byte that is no space.
VALUES = np.where(KINDS == SPACE, np.uint64(0), np.random.default_rng(0).integers(1, 1 << 64, 256, np.uint64))
#: Bytes that begin a character which may stand alone.
LEADS = (np.arange(256) == 0xC2) | (np.arange(256) >= 0xE0)
#: Code points at which scripts without spaces between words, and signs, begin and end by turns.
UNSPACED = np.array([0xE00, 0x10A0, 0x1780, 0x1800, 0x2000, 0xAC00, 0xD7C0])


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for every place of a piece."""
    both = []
    for base in (0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)):
        factors = np.full(2 * PIECE + 8, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _split(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in UTF-8 bytes that end with four line feeds.

    A word is a run of letters, digits and underscores. Any other visible sign, and each
    character of a script that puts no spaces between words, is a word of its own.
    """
    kind = KINDS[data]
    lead = np.flatnonzero(LEADS[data])
    first = data[lead].astype(np.int32)
    point = (first & 15) << 12 | (data[lead + 1] & 63).astype(np.int32) << 6
    alone = (first == 0xC2) | (first >= 0xF0) | (np.searchsorted(UNSPACED, point, side="right") % 2 == 1)
    lead, first = lead[alone], first[alone]
    kind[lead] = ALONE
    for i, least in enumerate((0xC2, 0xE0, 0xF0), 1):
        kind[lead[first >= least] + i] = REST
    begins = kind == WORD
    begins[1:] &= kind[:-1] != WORD
    starts = np.flatnonzero(begins | (kind == ALONE))
    powers, inverse = _powers()
    total = np.append(np.uint64(0), np.cumsum(VALUES[data] * powers[:len(data)]))
    return _mixed((total[np.append(starts[1:], len(data))] - total[starts]) * inverse[starts]), starts


def _parts(text: bytes) -> Iterator[bytes]:
    """The text in parts of at most ``PIECE`` bytes, cut at a space or else between two characters."""
    at = 0
    while len(text) - at > PIECE:
        end = max(text.rfind(b" ", at + 1, at + PIECE), text.rfind(b"\n", at + 1, at + PIECE))
        if end < 0:
            end = next((e for e in range(at + PIECE, at + PIECE - 4, -1) if text[e] & 0xC0 != 0x80), at + PIECE)
        yield text[at:end]
        at = end
    yield text[at:]


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of the texts, the word before each and the row of each, a bounded piece at a time."""
    held, rows, size, last = [], [], 0, (-1, START)

    def piece():
        nonlocal last
        found, starts = _split(np.frombuffer(b"\n".join([*held, b"\n\n\n\n"]), np.uint8))
        ends = np.cumsum([len(h) + 1 for h in held])
        row = np.array(rows)[np.searchsorted(ends, starts, side="right")]
        before = np.append(last[1], found)[:-1]
        before[row != np.append(last[0], row)[:-1]] = START
        last = (row[-1], found[-1]) if len(row) else last
        return found, before, row

    for at, text in enumerate(texts):
        for part in _parts(text or b""):
            held.append(part)
            rows.append(at)
            size += len(part) + 1
            if size >= PIECE:
                yield piece()
                held, rows, size = [], [], 0
    if held:
        yield piece()


def _pairs(before: np.ndarray, found: np.ndarray) -> np.ndarray:
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + found)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in rising order, the sums of their counts, and each given key's place among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], np.add.reduceat(counts[:, order], np.flatnonzero(new), axis=1), place


def _counted(texts: list[bytes | None], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and word pairs in rising order, and their counts in all texts and in target texts."""
    keys, counts = [np.array([ALL])], [np.zeros((2, 1), np.int64)]
    for found, before, rows in _pieces(texts):
        for i, some in enumerate((slice(None), target[rows])):
            word, previous = found[some], before[some]
            own, n = np.unique(np.concatenate([word, _pairs(previous, word), previous[previous == START]]), return_counts=True)
            keys.append(own)
            counts.append(np.zeros((2, len(own)), np.int64))
            counts[-1][i] = n
            counts[0][i] += len(word)
    return _summed(np.concatenate(keys), np.concatenate(counts, axis=1))[:2]


def _pack(numbers: np.ndarray) -> bytes:
    """Compress rows of 64-bit numbers, like bytes together."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(rows, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _ask(blocks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a block sends to each part of the table: its keys there, as steps from one to the next, and their counts."""
    bounds = np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)

    def of(docs: pa.Table, targets: pa.Table) -> pa.Table:
        parts, sent = [], []
        if docs.num_rows:
            target = pc.is_in(docs["doc_id"], value_set=targets["doc_id"].combine_chunks()).to_numpy()
            keys, counts = _counted(docs["text"].to_pylist(), target)
            cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if a < b:
                    parts.append(part)
                    sent.append(_pack(np.stack([np.diff(keys[a:b], prepend=np.uint64(0)), *counts[:, a:b].astype(np.uint64)])))
        block = (docs if docs.num_rows else targets)["block"][0].as_py()
        return pa.table({"block": pa.array([block] * len(parts), pa.int32()), "part": pa.array(parts, pa.int32()),
                         "counts": pa.array(sent, pa.binary())})
    return of


def _answer(asked: pa.Table) -> pa.Table:
    """For each block, the counts of its keys over all blocks."""
    sent = [_unpack(s, 3) for s in asked["counts"].to_pylist()]
    _, total, place = _summed(np.concatenate([np.cumsum(s[0]) for s in sent]), np.concatenate([s[1:] for s in sent], axis=1))
    ends = np.cumsum([s.shape[1] for s in sent])
    answers = [_pack(total[:, place[end - s.shape[1]:end]]) for s, end in zip(sent, ends, strict=True)]
    return asked.select(["block", "part"]).append_column("counts", pa.array(answers, pa.binary()))


def _losses(keys: np.ndarray, counts: np.ndarray, found: np.ndarray, before: np.ndarray) -> list[np.ndarray]:
    """Loss in nats of each word given the one before it, under the target and the background model."""
    word, previous, pair = (np.searchsorted(keys, k) for k in (found, before, _pairs(before, found)))
    whole = counts[:, np.searchsorted(keys, ALL)]
    common = counts[0, word] / whole[0]

    def loss(count: np.ndarray, n: float) -> np.ndarray:
        single = count[word] / n if n else common
        double = np.divide(count[pair], count[previous], out=single.copy(), where=count[previous] > 0)
        return -np.log(WEIGHTS[0] * double + WEIGHTS[1] * single + WEIGHTS[2] * common)

    return [loss(counts[1], whole[1]), loss(counts[0], whole[0])]


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Words of each document and its mean losses, from the counts that its block got back."""
    texts, total = docs["text"].to_pylist(), np.zeros((3, docs.num_rows))
    if texts:
        keys, _ = _counted(texts, np.zeros(len(texts), bool))
        counts = np.concatenate([_unpack(c, 2) for c in answers.sort_by("part")["counts"].to_pylist()], axis=1).astype(np.float64)
        if counts.shape[1] != len(keys):
            raise ValueError("the documents changed while they were scored")
        for found, before, rows in _pieces(texts):
            for i, weights in enumerate((None, *_losses(keys, counts, found, before))):
                total[i] += np.bincount(rows, weights, len(texts))
    empty = total[0] == 0
    target, background = total[1:] / np.maximum(total[0], 1)
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(total[0].astype(np.int64))} | {
        name: pa.array(loss, mask=empty) for name, loss in (
            ("target_loss", target), ("background_loss", background), ("score", target - background))})


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per-word loss under both models, and their difference, for every whole text.

    ``target_ids`` has the ``doc_id`` of the documents whose texts the target model counts;
    the background model counts all documents. Returns one row per input row: ``doc_id``,
    ``n_tokens`` (words and signs), ``target_loss``, ``background_loss`` and ``score``, the
    first less the second. Null, empty and blank texts have no tokens, and nulls for the rest.
    A model that never met the word before, or has no texts, goes by how common the word is.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, kind = size // BLOCK + 1, docs.schema["doc_id"].dataType
    block = lambda key: F.pmod(key, F.lit(blocks)).cast("int").alias("block")
    # rows without an id are dealt by their text
    dealt = docs.select("doc_id", F.col("text").cast("binary").alias("text"), block(
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")))).groupBy("block")
    targets = target_ids.select(F.col("doc_id").cast(kind)).where("doc_id is not null").select("doc_id", block(F.xxhash64("doc_id")))

    message = "block int, part int, counts binary"
    asked = dealt.cogroup(targets.groupBy("block")).applyInArrow(_ask(blocks), message)
    answers = asked.groupBy("part").applyInArrow(_answer, message)
    scores = StructType().add("doc_id", kind).add("n_tokens", LongType())
    for name in ("target_loss", "background_loss", "score"):
        scores = scores.add(name, DoubleType())
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(_score, scores)
