"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over a bounded sample of
labelled texts. A text is then parsed greedily against each automaton: a phrase
is the longest stretch that occurs in the sample, so a text of the automaton's
own language falls into fewer, longer phrases. The language that needs the
fewest phrases per character wins.

The automata become dense transition tables, one language after another, and
all stretches of a batch walk them in step, one character at a time, as NumPy
arrays. A task holds a single table, however many languages there are. Texts are cut into
stretches of ``STRETCH`` characters for that (a phrase also ends there, in
every language alike); no part of a text is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recspark.llm.buffers import text_slices
from recspark.llm.tables import read_corpus

UNKNOWN = "und"
STRETCH = 256


@dataclass
class Automaton:
    """Transitions in the order of their states: how many each state has, their symbols and their targets."""

    counts: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


@dataclass
class LanguageModel:
    """``symbols`` maps a byte to its column; ``automata`` holds one automaton per language.

    Automata are sent to the tasks as they are. The dense tables, many times as
    large, are made one at a time where texts are parsed, and not kept.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    automata: list[Automaton]

    @property
    def tables(self) -> Iterator[np.ndarray]:
        return (parse_table(automaton, self.width) for automaton in self.automata)


def symbol_runs(data: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Symbols of the bytes with runs of non-letters cut to one gap, and the texts' new bounds."""
    coded = symbols[data]
    keep = np.ones(len(coded), bool)
    keep[1:] = (coded[1:] != 0) | (coded[:-1] != 0)
    keep[starts[starts < ends]] = True
    sums = np.zeros(len(coded) + 1, np.int64)
    np.cumsum(keep, out=sums[1:])
    return coded[keep], sums[starts], sums[ends]


def suffix_automaton(symbols: list[int]) -> Automaton:
    """The smallest automaton that accepts every substring of the sequence."""
    nexts, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(nexts)
        nexts.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in nexts[at]:
            nexts[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = nexts[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and nexts[at].get(symbol) == target:
                    nexts[at][symbol] = copy
                    at = links[at]
                links[target] = links[state] = copy
        last = state
    n = sum(map(len, nexts))
    return Automaton(
        np.fromiter(map(len, nexts), np.uint8, len(nexts)), np.fromiter((s for x in nexts for s in x), np.uint8, n),
        np.fromiter((t for x in nexts for t in x.values()), np.int32, n))


def parse_table(automaton: Automaton, width: int) -> np.ndarray:
    """Dense table of the greedy parse: 2 * (first cell of the next state's row) + (1 if a phrase ended).

    A missing transition ends the phrase and starts one with the symbol.
    """
    first = automaton.counts[0]
    moved = automaton.targets * np.int32(2 * width)
    missing = np.ones(width, np.int32)
    missing[automaton.symbols[:first]] += moved[:first]
    table = np.tile(missing, len(automaton.counts))
    table[np.repeat(np.arange(len(automaton.counts)) * width, automaton.counts) + automaton.symbols] = moved
    return table


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 60,
    characters_per_text: int = 4000,
) -> LanguageModel:
    """Fit one automaton per language on a bounded sample of labelled texts.

    The sample holds ``texts_per_language`` different texts per language, whatever
    their length: those with the smallest content hash, so copies count once and
    a run on the same rows draws the same texts. Up to ``characters_per_text``
    characters of each enter the automaton, which bounds its size.
    Rows without text or language are not used.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    rows = rows.withColumn("content", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("content")
    drawn = (
        rows.select("lang", "content").distinct()
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= texts_per_language).drop("place")
    )
    sample = (
        rows.join(F.broadcast(drawn), ["lang", "content"]).groupBy("lang", "content").agg(
            F.min(F.substring("text", 1, characters_per_text)).alias("text"))
        .orderBy("lang", "content").collect()
    )
    return fit_model({name: [r.text for r in sample if r.lang == name] for name in sorted({r.lang for r in sample})})


def fit_model(texts: dict[str, list[str]]) -> LanguageModel:
    """The model of given texts per language."""
    joined = {k: pc.utf8_lower(pa.scalar(" ".join(v))).as_py().encode() for k, v in texts.items()}
    letters = sorted({b for v in joined.values() for b in v if b >= 0x80 or chr(b).isalpha()})
    symbols = np.zeros(256, np.uint8)
    symbols[0x80:] = symbols[0x61:0x7B] = len(letters) + 1  # a letter that no sample has
    symbols[letters] = np.arange(1, len(letters) + 1)
    width = len(letters) + 2
    automata = []
    for text in joined.values():
        data = np.frombuffer(text, np.uint8)
        coded, _, _ = symbol_runs(data, symbols, np.array([0]), np.array([len(data)]))
        automata.append(suffix_automaton(coded.tolist()))
    return LanguageModel(list(joined), symbols, width, automata)


def _stretches(column: pa.Array, model: LanguageModel, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The column's stretches, slice by slice: symbols, text and first place of each, and how many are left at every step.

    Fills in ``sizes``, the symbols of each text.
    """
    for texts in text_slices(pc.utf8_lower(column)):
        coded, starts, ends = symbol_runs(texts.data, model.symbols, texts.starts, texts.ends)
        sizes[texts.first : texts.first + len(texts)] = ends - starts
        pieces = -(-(ends - starts) // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        begin = starts[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(begin + STRETCH, ends[owner]) - begin
        order = np.argsort(-length, kind="stable")  # longest first: the walkers left at a step are a prefix
        yield coded, texts.first + owner[order], begin[order], np.searchsorted(-length[order], -np.arange(STRETCH), "left")


def phrase_counts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of every text under each language (texts x languages), and the symbols parsed."""
    counts = np.zeros((len(column), len(model.automata)), np.int64)
    sizes = np.zeros(len(column), np.int64)
    slices = list(_stretches(column, model, sizes))
    for k, table in enumerate(model.tables):
        for coded, owner, begin, left in slices:
            state = np.zeros(len(owner), np.int32)
            ended = np.zeros(len(owner), np.int32)
            for step in range(STRETCH):
                if not (n := left[step]):
                    break
                moved = table[state[:n] + coded[begin[:n] + step]]
                ended[:n] += moved & 1
                state[:n] = moved >> 1
            np.add.at(counts[:, k], owner, ended + 1)
        del table  # before the next one is made
    return counts, sizes


def language_column(spark: SparkSession, model: LanguageModel, text: str | Column = "text") -> Column:
    """Column struct(lang_pred, score, phrase_rate) of a text column.

    ``lang_pred`` is a learned language, or ``und`` when the text is null or has
    no letter (score 0). ``score`` is the share of phrases that the best
    language saves against the next best (1 when only one is learned); ties go
    to the language that comes first by name.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = "lang_pred string, score double, phrase_rate double"

    @arrow_udf(kind)
    def predict(column: pa.Array) -> pa.Array:
        learned = shared.value
        known = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))
        if not learned.languages:
            known &= False
        counts, sizes = phrase_counts(column, learned)
        if known.any():
            ranked = np.sort(counts, axis=1)
            best = counts.argmin(axis=1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if counts.shape[1] > 1 else np.ones(len(counts))
            rate = ranked[:, 0] / np.maximum(sizes, 1)
            names = np.array(learned.languages, object)[best]
        else:
            names, score, rate = np.full(len(known), UNKNOWN, object), np.zeros(len(known)), np.zeros(len(known))
        names = np.where(known, names, UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, rate, 0.0))],
            ["lang_pred", "score", "phrase_rate"],
        )

    return predict(F.col(text) if isinstance(text, str) else text)


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds.

    Columns doc_id, held_out, lang_pred, score. Nothing but the text enters a
    prediction. Empty tables give no rows.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold_of("doc_id", 3) != 1))
    return (
        docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), language_column(spark, model).alias("_l"))
        .select("doc_id", "held_out", "_l.lang_pred", "_l.score", "_l.phrase_rate")
    )
