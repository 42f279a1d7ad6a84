"""Removing word passages that an earlier document already holds.

A window is ``window`` consecutive words. Hashing every window would shuffle a row
per word, so only anchors are hashed: shorter word runs at positions that lie in a
difference cover modulo ``period``. For any two positions a cover has a common shift
below the period that puts both on covered positions, so two equal windows always
share an aligned anchor of ``window - period + 1`` words. Only around anchors that
two documents share are whole windows built and compared, by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pulsekit.llm.runs import whole_runs

#: Anchors or windows that one task compares among its own rows before they are shuffled.
LOCAL_ROWS = 1_000_000
#: Words whose runs are hashed at once.
SPAN = 1 << 15


def difference_cover(period: int) -> np.ndarray:
    """Fewest residues whose differences give every residue modulo ``period``."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return np.array(cover)
    raise ValueError("the period must be at least 1")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of each word, as columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for ``SPAN`` positions."""
    both = []
    for base in (0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)):
        factors = np.full(SPAN, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from one hash per word.

    It is the polynomial in the base with the word hashes as coefficients, taken from
    running sums.
    """
    count = max(len(hashes) - length + 1, 0)
    found, (powers, inverse), step = np.empty(count, np.uint64), _powers(), SPAN - length + 1
    for at in range(0, count, step):
        some = hashes[at:at + SPAN]
        total = np.append(np.uint64(0), np.cumsum(some * powers[:len(some)]))
        size = min(step, count - at)
        found[at:at + size] = (total[length:length + size] - total[:size]) * inverse[:size]
    return found ^ (found >> np.uint64(31))


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the runs in which all keys stay equal."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(new)))


def _gathered(rows: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stack per-document arrays into blocks of about ``LOCAL_ROWS`` rows with their document ids."""
    ids, blocks, held = [], [], 0
    for doc_id, block in rows:
        ids.append(np.full(len(block), doc_id, np.int64))
        blocks.append(block)
        held += len(block)
        if held >= LOCAL_ROWS:
            yield np.concatenate(ids), np.concatenate(blocks)
            ids, blocks, held = [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(blocks)


def _is_copy(text: bytes, copied: np.ndarray | None) -> bool:
    return copied is not None and hashlib.md5(text, usedforsecurity=False).digest() in list(copied)


@F.pandas_udf(BinaryType())
def _pack(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: pack(t or b""))


def _anchors(window: int, period: int) -> Callable:
    """Hashes of each document's anchors; ``met`` marks those already seen in two documents."""
    cover, length = difference_cover(period), window - period + 1

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for frame in frames:
                for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                    words = (text or b"").split()
                    if len(words) >= window:
                        found = run_hashes(word_hashes(words)[:, 0], length)
                        yield doc_id, np.unique(np.concatenate([found[c::period] for c in cover]))

        for doc, key in _gathered(rows()):
            order = np.argsort(key)
            doc, key = doc[order], key[order].view(np.int64)
            start, size = _runs(key)
            first = np.minimum.reduceat(doc, start)
            shared = np.repeat(first != np.maximum.reduceat(doc, start), size)
            later = doc != np.repeat(first, size)
            # one row per key goes on to meet other tasks; the rest need no meeting and stay by document
            yield pd.DataFrame({"place": np.where(later, doc * 0x5851F42D4C957F2D, key), "doc_id": doc,
                                "key": np.where(later, key, 0), "met": shared.astype("int8") + later})
    return of


def _shared_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the anchors that two documents have."""
    for frame in whole_runs(frames, "place"):
        place, doc, met = (frame[c].to_numpy() for c in ("place", "doc_id", "met"))
        start, size = _runs(place)
        several = (np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)) | np.logical_or.reduceat(met == 1, start)
        keep = np.repeat(several, size) | (met == 2)
        yield pd.DataFrame({"doc_id": doc[keep], "anchor": np.where(met == 2, frame["key"].to_numpy(), place)[keep]})


def _windows(window: int, period: int) -> Callable:
    """Hashes of the whole windows around each document's shared anchors, but for copies of whole texts."""
    length = window - period + 1

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress

        def rows():
            for frame in frames:
                for doc_id, packed, anchors, copied in zip(*(frame[c] for c in ("doc_id", "text", "anchors", "copied")), strict=True):
                    text = unpack(packed)
                    words = text.split()
                    if len(words) < window or _is_copy(text, copied):
                        continue
                    hashes = word_hashes(words)
                    at = np.flatnonzero(np.isin(run_hashes(hashes[:, 0], length).view(np.int64), anchors))
                    near = np.zeros(len(words) + period, bool)
                    for back in range(period):
                        near[at + period - 1 - back] = True  # the window that starts ``back`` words before the anchor
                    start = np.flatnonzero(near[period - 1:][:len(words) - window + 1])
                    one, other = (run_hashes(hashes[:, i], window)[start] for i in (0, 1))
                    one, kept = np.unique(one, return_index=True)
                    yield doc_id, np.stack([one, other[kept]], axis=1)

        for doc, both in _gathered(rows()):
            order = np.argsort(both[:, 0])
            doc, one, other = doc[order], both[order, 0].view(np.int64), both[order, 1].view(np.int64)
            start, size = _runs(one, other)
            later = doc != np.repeat(np.minimum.reduceat(doc, start), size)
            yield pd.DataFrame({"place": np.where(later, doc * 0x5851F42D4C957F2D, one), "other": np.where(later, 0, other),
                                "doc_id": doc, "key": np.where(later, one, 0), "later": later})
    return of


def _later_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the windows that a smaller document id has too."""
    for frame in whole_runs(frames, "place"):
        place, other, doc, later = (frame[c].to_numpy() for c in ("place", "other", "doc_id", "later"))
        new = np.append(True, (place[1:] != place[:-1]) | (other[1:] != other[:-1]) | later[1:] | later[:-1])
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        keep = later | (doc != first)
        yield pd.DataFrame({"doc_id": doc[keep], "start": np.where(later, frame["key"].to_numpy(), place)[keep]})


def _covered(hashes: np.ndarray, window: int, removed: np.ndarray) -> np.ndarray:
    """Which words lie in a window whose hash is in ``removed``."""
    start = np.flatnonzero(np.isin(run_hashes(hashes, window).view(np.int64), removed))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + window, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 13, period: int = 7) -> DataFrame:
    """Cut from each text the words covered by a window that a smaller ``doc_id`` also holds.

    Words are runs without ASCII white space, compared unchanged; windows are judged
    on the input, not on what is left. Returns one row per input row: ``doc_id``,
    ``n_words`` and ``n_removed`` (long), ``kept_sha256`` of the kept words joined by
    one space, and ``kept``, that text where words were removed and null where the
    text stands as it was. Null and empty texts have no words. Repeated rows of one
    id are one document to each other, so they remove nothing from one another. Rows
    with a null ``doc_id`` neither lose words nor make others lose any.
    """
    plain = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    named = plain.where("doc_id is not null")
    anchors = named.mapInPandas(_anchors(window, period), "place long, doc_id long, key long, met byte")
    shared = anchors.repartition("place").sortWithinPartitions("place").mapInPandas(
        _shared_anchors, "doc_id long, anchor long").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # a copy of a whole earlier text loses all its windows and needs no comparison
    digests = named.where("text is not null").select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    copies = digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").where("doc_id > first").groupBy(
        "doc_id").agg(F.collect_set("digest").alias("copied"))
    packed = named.select("doc_id", _pack("text").alias("text"))
    found = packed.join(shared.join(copies, "doc_id", "left"), "doc_id").mapInPandas(
        _windows(window, period), "place long, other long, doc_id long, key long, later boolean")
    removed = found.repartition("place").sortWithinPartitions("place", "other", "doc_id").mapInPandas(
        _later_windows, "doc_id long, start long").groupBy("doc_id").agg(F.collect_list("start").alias("removed"))

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string, kept string")
    def cut(texts: pd.Series, removed: pd.Series, copied: pd.Series) -> pd.DataFrame:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for packed_text, gone, copy in zip(texts, removed, copied, strict=True):
            text = unpack(packed_text)
            words = kept = text.split()
            if len(words) >= window and _is_copy(text, copy):
                kept = []
            elif len(words) >= window and gone is not None:
                covered = _covered(word_hashes(words)[:, 0], window, gone)
                kept = [w for w, c in zip(words, covered.tolist(), strict=True) if not c]
            text = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest(),
                         text.decode("utf-8", "replace") if len(kept) < len(words) else None))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])

    nameless = plain.where("doc_id is null").select("doc_id", _pack("text").alias("text"), F.lit(None).cast("array<long>").alias("removed"),
                                                    F.lit(None).cast("array<binary>").alias("copied"))
    return packed.join(removed, "doc_id", "left").join(copies, "doc_id", "left").union(nameless).select(
        "doc_id", cut("text", "removed", "copied").alias("cut")).select("doc_id", "cut.*")
