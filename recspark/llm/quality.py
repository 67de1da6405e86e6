"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a row of transformed statistics (shares of character kinds,
word lengths, sentence ends, repetition). Each class has its own mean and a
covariance shrunk towards its diagonal and towards the pooled one; a text's
score is the posterior of class 1, from the difference of the two Gaussian log
densities. Their Cholesky factors are inverted once and kept with the model.

The class moments are sums over all labelled rows, added up by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recspark.llm.buffers import Texts, per_text, text_slices, words
from recspark.llm.language import fold_of
from recspark.llm.tables import read_corpus

# Each statistic with its value in ordinary prose. Short texts say little about themselves, so every
# text is measured as if PRIOR_BYTES bytes (PRIOR_WORDS words) of ordinary prose came with it.
ORDINARY = {
    "letters": 0.82, "capitals": 0.02, "digits": 0.002, "signs": 0.02, "exclamations": 0.0, "bars": 0.0,
    "line_breaks": 0.005, "signs_after_signs": 0.0,
    "word_length": 6.0, "long_words": 0.005, "repeated_next": 0.002, "repeated_words": 0.3, "sentence_ends": 0.1,
}
PRIOR_BYTES, PRIOR_WORDS = 200, 30
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
LETTERS = np.array([chr(b).isalpha() and b < 0x80 or b >= 0xC0 for b in range(256)])
CAPITALS = np.array([0x41 <= b <= 0x5A for b in range(256)])
DIGITS = np.array([0x30 <= b <= 0x39 for b in range(256)])
SIGNS = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])


def statistics(texts: Texts) -> np.ndarray:
    """Square roots of the ``ORDINARY`` statistics, one row per text (empty texts: those of ordinary prose)."""
    data, a, b = texts.data, texts.starts, texts.ends
    found = words(texts)
    n_words = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    signs = SIGNS[data]
    doubled = signs.copy()
    doubled[1:] &= signs[:-1]
    doubled[:1] = False
    next_same = np.zeros(len(owner), bool)
    next_same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((found.hashes, owner))
    seen = np.zeros(len(owner), bool)
    seen[1:] = (found.hashes[order][1:] == found.hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    lengths = found.ends - found.starts
    by_word = lambda x: np.bincount(owner, x, len(texts))
    sums = {
        "letters": per_text(LETTERS[data], a, b), "capitals": per_text(CAPITALS[data], a, b),
        "digits": per_text(DIGITS[data], a, b), "signs": per_text(signs, a, b),
        "exclamations": per_text(data == ord("!"), a, b), "bars": per_text(data == ord("|"), a, b),
        "line_breaks": per_text(data == ord("\n"), a, b), "signs_after_signs": per_text(doubled, a, b),
        "word_length": by_word(lengths), "long_words": by_word(lengths > 20), "repeated_next": by_word(next_same),
        "repeated_words": by_word(seen), "sentence_ends": per_text(SENTENCE_ENDS[data], a, b),
    }
    of_words = {"word_length", "long_words", "repeated_next", "repeated_words", "sentence_ends"}
    columns = []
    for name, usual in ORDINARY.items():
        size, prior = (n_words, PRIOR_WORDS) if name in of_words else (b - a, PRIOR_BYTES)
        columns.append(np.sqrt((sums[name] + usual * prior) / (size + prior)))
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """Scaling, and for classes 0 and 1: mean, inverse Cholesky factor, log prior minus half the log determinant."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = (rows - self.centre) / self.scale
        density = [
            c - 0.5 * np.square((z - m) @ f.T).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


@dataclass
class ConstantQuality:
    """One score for all texts, where labels do not tell two classes apart."""

    share: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), self.share)


def fit_moments(counts: list[float], sums: list[np.ndarray], squares: list[np.ndarray],
                to_diagonal: float = 0.1, to_pooled: float = 0.2, floor: float = 1e-3) -> QualityModel | ConstantQuality:
    """The model of two classes' counts, sums and sums of outer products.

    ``to_diagonal`` and ``to_pooled`` are the shares of the diagonal and of the
    pooled covariance in each class covariance; ``floor`` is added to the
    variances. With rows of one class only, every text gets that class's label as
    its score; without rows, 0.5.
    """
    total = sum(counts)
    if min(counts) < 1:
        return ConstantQuality(counts[1] / total if total else 0.5)
    centre = sum(sums) / total
    variance = np.diag(sum(squares) / total - np.outer(centre, centre))
    scale = np.sqrt(np.maximum(variance, 1e-6))
    means = [(s / n - centre) / scale for n, s in zip(counts, sums, strict=True)]
    spreads = [(q / n - np.outer(s / n, s / n)) / np.outer(scale, scale) for n, s, q in zip(counts, sums, squares, strict=True)]
    pooled = sum(n * c for n, c in zip(counts, spreads, strict=True)) / total
    factors, offsets = [], []
    for n, own in zip(counts, spreads, strict=True):
        own = (1 - to_pooled) * own + to_pooled * pooled
        own = (1 - to_diagonal) * own + to_diagonal * np.diag(np.diag(own)) + floor * np.eye(len(own))
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        offsets.append(float(np.log(n / total) - np.log(np.diag(lower)).sum()))
    return QualityModel(centre, scale, means, factors, offsets)


def statistics_column(text: str = "text") -> Column:
    """Column with the statistics of a text column (array<double>)."""

    @arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        parts = [statistics(texts) for texts in text_slices(column)]
        values = np.concatenate(parts).ravel() if parts else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(ORDINARY), values)

    return measure(F.col(text))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel | ConstantQuality:
    """Fit on all documents whose label is 0 or 1 (others are ignored; null text counts as empty).

    Only statistics are joined with the labels, so no text is shuffled.
    """
    labels = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    rows = docs.select(F.col(key).alias("id"), statistics_column(text).alias("x")).join(labels, "id").select("x", "label")
    width = len(ORDINARY) + 1

    def moments(batches):
        total = np.zeros((2, width, width))
        for batch in batches:
            own = np.asarray(batch.column("label"))
            x = np.column_stack([np.ones(len(own)), np.asarray(batch.column("x").flatten()).reshape(len(own), -1)])
            for k in (0, 1):
                total[k] += x[own == k].T @ x[own == k]
        k, i, j = np.indices(total.shape).reshape(3, -1)
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"k": k, "i": i, "j": j, "v": total.ravel()}), preserve_index=False)

    sums = rows.mapInArrow(moments, "k long, i long, j long, v double").groupBy("k", "i", "j").agg(F.sum("v").alias("v"))
    total = np.zeros((2, width, width))
    for r in sums.collect():  # 2 x 14 x 14 numbers, whatever the corpus
        total[r.k, r.i, r.j] = r.v
    return fit_moments([t[0, 0] for t in total], [t[0, 1:] for t in total], [t[1:, 1:] for t in total])


def quality_column(spark: SparkSession, model: QualityModel, text: str | Column = "text") -> Column:
    """Column with the probability of label 1 for a text column (null counts as empty; empty texts are scored too)."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.score(statistics(texts)) for texts in text_slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text) if isinstance(text, str) else text)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labels of three of four folds.

    Columns doc_id, held_out, score, predicted (1 from ``threshold`` on). Only
    the text enters a score.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality").where(fold_of("doc_id", 4) != 2)
    model = learn_quality(docs, labels)
    scored = docs.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), quality_column(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
