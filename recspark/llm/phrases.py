"""Repeated word passages, located by Aho-Corasick automata.

Passages that recur are confirmed by content first (see ``repeats``). The
stretches round their edges are compiled, shard by shard, into an automaton of
word windows, through which the pieces of all documents in the shard stream to
locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.repeats import repeated_windows, without_repeats, word_windows
from recspark.llm.tables import read_corpus


def earlier_phrases(window: int):
    """A comparer of pieces: marks the word windows that occur in the pieces before them."""

    def same(pieces: list[bytes], windows: np.ndarray) -> list[np.ndarray]:
        numbers: dict[bytes, int] = {}
        coded = [tuple(numbers.setdefault(w, len(numbers) + 1) for w in piece.split()) for piece in pieces]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        starts = np.cumsum(windows) - windows
        for piece, first, n in zip(coded, starts.tolist(), windows.tolist(), strict=True):
            for k in range(n):
                phrase = piece[k : k + window]
                if not automaton.exists(phrase):
                    automaton.add_word(phrase, first + k)
        if not len(automaton):
            return []
        automaton.make_automaton()
        marks = []
        for piece, first, n in zip(coded, starts.tolist(), windows.tolist(), strict=True):
            own = np.zeros(n, bool)
            for end, earliest in automaton.iter(piece):
                own[end - window + 1] = earliest < first + end - window + 1
            marks.append(own)
        return marks

    return same


def without_repeated_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Texts without the words covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller key, or further left in the same
    one; windows are judged on the texts as given. Words are separated by space
    and the control characters tab to carriage return. Returns the key, n_words,
    n_removed and kept (the words left, joined by spaces, as UTF-8 bytes). Null
    texts have no words. Repeated rows count as one document and all get its
    result; a key must not have two texts. Rows with a null key are left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    unit = word_windows(window)
    rest = without_repeats(docs, repeated_windows(docs, unit, earlier_phrases(window)), unit, b" ")
    return rest.select(F.col("id").alias(key), F.col("n_units").alias("n_words"), "n_removed", "kept")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated 20-word passages: counts and the digest of the words kept."""
    rest = without_repeated_phrases(read_corpus(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
