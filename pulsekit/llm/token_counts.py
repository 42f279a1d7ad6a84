"""Token counts of a unigram (SentencePiece) tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character, and
a Viterbi pass carries only the best score and the number of pieces on that path. Ties
go to the path whose last piece starts first, as the tokenizers do. Characters that no
piece covers cost the lowest score less ten and count as one token for each UTF-8 byte
(byte fallback) or, without it, one for each unbroken stretch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Words whose counts a task remembers before it starts anew.
REMEMBERED = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``bytewise`` if uncovered characters fall back to bytes."""

    pieces: dict[str, float]
    bytewise: bool


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the ordinary pieces of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)))


def counter(vocabulary: Vocabulary) -> Callable[[str | None], int]:
    """Build the counting function; null and empty texts have no tokens."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.pieces.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(vocabulary.pieces.values()) - 10.0
    bytewise = vocabulary.bytewise

    single_pieces = {piece for piece in vocabulary.pieces if len(piece) == 1}

    def covered_viterbi(text: str) -> int:
        """The same pass for a text whose every character is a piece of its own."""
        score, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        for last, (length, worth) in automaton.iter(text):
            start = last + 1 - length
            reached = score[start] + worth
            if reached > score[last + 1]:
                score[last + 1] = reached
                count[last + 1] = count[start] + 1
        return count[-1]

    def viterbi(text: str) -> int:
        if single_pieces.issuperset(text):
            return covered_viterbi(text)
        size = len(text)
        score, count, open_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        end = 0

        def close(at: int, best: float | None, pieces: int, single: bool) -> None:
            """Settle the best path to ``at``; the uncovered character is the last candidate."""
            lone = score[at - 1] + unknown
            if not single and (best is None or lone > best):
                more = len(text[at - 1].encode("utf-8", "replace")) if bytewise else int(not open_unknown[at - 1])
                score[at], count[at], open_unknown[at] = lone, count[at - 1] + more, True
            else:
                score[at], count[at] = best, pieces

        best, pieces, single = None, 0, False
        for last, (length, worth) in automaton.iter(text):
            while end < last:
                end += 1
                close(end, best, pieces, single)
                best, single = None, False
            start = last + 1 - length
            reached = score[start] + worth
            if best is None or reached > best:
                best, pieces = reached, count[start] + 1
            single = single or length == 1
        while end < size:
            end += 1
            close(end, best, pieces, single)
            best, single = None, False
        return count[size]

    # words can be counted one by one where no piece or stretch reaches over the start of a word
    apart = bytewise and not any(re.search("[^▁]▁", piece) for piece in vocabulary.pieces)
    known: dict[str, int] = {}

    def count_tokens(text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(" ", "▁")
        text = text if text[0] == "▁" else "▁" + text
        if not apart:
            return viterbi(text)
        total = 0
        for word in re.findall("▁*[^▁]*", text):
            tokens = known.get(word)
            if tokens is None:
                tokens = viterbi(word)
                if len(word) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = tokens
            total += tokens
        return total
    return count_tokens


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text, one row per input row.

    Spaces become the word mark and one is put before the first word; nothing else is
    normalised. The vocabulary is sent to the executors once; its size bounds it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    built: list[Callable] = []

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(counter(shared.value))
        return pd.Series([built[0](t) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("n_tokens"))
