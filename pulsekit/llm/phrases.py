"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as LZ78 does: each phrase is the longest phrase seen so far plus one
byte. Texts that would compress well together share phrases, so the Jaccard
likeness of their phrase sets, estimated from minimum hashes, measures how alike they
are without comparing the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Minimum hashes in a fingerprint; each is kept as one byte.
SLOTS = 128
#: Bytes after which the phrase dictionary starts anew, which bounds the memory of a very long text.
SPAN = 1 << 20


def phrases(data: bytes) -> np.ndarray:
    """Hashes of the LZ78 phrases of ``data``, in the order in which they were met.

    A phrase is stored as the number of the phrase it extends and its last byte. An
    unfinished last phrase is one that was met before.
    """
    seen: dict[int, int] = {}
    get, known, count = seen.get, 0, 0
    for byte in data:
        step = known | byte
        known = get(step)
        if known is None:
            count += 256
            seen[step] = count
            known = 0
    steps = np.fromiter(seen, np.int64, len(seen))
    before = np.append(0, steps >> 8)
    hashed = np.append(0, (steps & 255) + 1).astype(np.uint64)
    power = np.full(len(before), 0x9E3779B97F4A7C15, np.uint64)
    while before.any():  # each turn doubles the stretch of the phrase that its hash covers
        hashed += power * hashed[before]
        power *= power[before]
        before = before[before]
    return hashed[1:]


def signature(text: bytes | None) -> str:
    """Minimum-hash signature of a UTF-8 text's phrase set as ``2 * SLOTS`` hexadecimal digits.

    Each phrase falls in one slot. An empty slot takes the value of the next filled one,
    mixed with the distance to it, as two texts do alike where they agree. Null counts as
    the empty text, whose signature is all zeros.
    """
    if not text:
        return "00" * SLOTS
    found = np.concatenate([phrases(text[at:at + SPAN]) for at in range(0, len(text), SPAN)])
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    empty = np.iinfo(np.uint64).max
    least = np.full(SLOTS, empty, np.uint64)
    np.minimum.at(least, (found % np.uint64(SLOTS)).astype(np.int64), found // np.uint64(SLOTS))
    slots, filled = np.arange(SLOTS), np.flatnonzero(least != empty)
    source = filled[np.searchsorted(filled, slots) % len(filled)]
    away = ((source - slots) % SLOTS).astype(np.uint64)
    mixed = (least[source] + away * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD1342543DE82EF95)
    return (mixed >> np.uint64(56)).astype(np.uint8).tobytes().hex()


@F.pandas_udf(StringType())
def _signatures(texts: pd.Series) -> pd.Series:
    return pd.Series([signature(t) for t in texts], dtype=object)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of each whole text; equal texts have equal fingerprints."""
    return _signatures((F.col(text) if isinstance(text, str) else text).cast("binary"))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of minimum hashes that two fingerprints have in common, 0 to 1.

    Unlike hashes agree by chance once in 256 slots; that share is taken off.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    a, b = F.unhex(left), F.unhex(right)
    same = F.aggregate(F.sequence(F.lit(1), F.lit(SLOTS)), F.lit(0),
                       lambda n, i: n + (F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))).cast("int"))
    return F.greatest(F.lit(0.0), (same / SLOTS - 1 / 256) / (1 - 1 / 256))
