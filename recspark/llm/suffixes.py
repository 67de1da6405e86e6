"""Repeated byte passages, found by sorting suffixes with bucket-pointer refinement.

The pieces of a shard are sorted by their first ``window`` bytes: suffixes start
in buckets of equal 8-byte grams, and each round refines the buckets by the
bucket of the suffix further on. As those were refined by the same rounds, the
sorted depth doubles every time. Suffixes alone in a bucket are settled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.repeats import byte_windows, repeated_windows, without_repeats
from recspark.llm.tables import read_corpus


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """Bucket of every suffix by its first ``depth`` bytes, numbered in sorted order (the last depth - 1 have none)."""
    gram = min(8, depth)
    keys = np.zeros(len(data) - gram + 1, np.uint64)
    for k in range(gram):
        keys = (keys << np.uint64(8)) | data[k : len(keys) + k]
    buckets, sorted_to = np.unique(keys, return_inverse=True)[1].astype(np.int64), gram
    while sorted_to < depth:
        step = min(sorted_to, depth - sorted_to)
        now, later = buckets[: len(buckets) - step], buckets[step:]
        crowded = np.bincount(buckets)[now] > 1
        # A refined bucket keeps its place: ids leave room for as many parts as it has suffixes.
        room = np.append(0, np.cumsum(np.bincount(now, minlength=buckets.max() + 1)))
        refined = room[now]
        pairs = now[crowded] * (buckets.max() + 1) + later[crowded]
        distinct, part = np.unique(pairs, return_inverse=True)
        head = np.searchsorted(distinct, (distinct // (buckets.max() + 1)) * (buckets.max() + 1))
        refined[crowded] += part - head[part]
        buckets, sorted_to = refined, sorted_to + step
    return buckets


def earlier_suffixes(window: int):
    """A comparer of pieces: marks the byte windows that occur in the pieces before them."""

    def same(pieces: list[bytes], windows: np.ndarray) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        if len(data) < window:
            return []
        sizes = windows + window - 1
        begin = np.repeat(np.cumsum(sizes) - sizes, windows)
        place = begin + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        _, first, bucket = np.unique(suffix_buckets(data, window)[place], return_index=True, return_inverse=True)
        return np.split(first[bucket] != np.arange(len(place)), np.cumsum(windows)[:-1])

    return same


def without_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 100) -> DataFrame:
    """Texts without the bytes covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller key, or further left in the same
    one; overlaps count, matches never cross documents, and strings are judged
    on the texts as given. Returns the key, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the bytes left, which may cut a character). Null
    counts as empty. Repeated rows count as one document and all get its result;
    a key must not have two texts. Rows with a null key are left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    unit = byte_windows(window)
    rest = without_repeats(docs, repeated_windows(docs, unit, earlier_suffixes(window)), unit, b"")
    return rest.select(F.col("id").alias(key), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept")


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated 100-byte strings: counts and the digest of the bytes kept."""
    rest = without_repeated_bytes(read_corpus(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
