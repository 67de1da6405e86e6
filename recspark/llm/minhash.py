"""Near-duplicate documents by circulant MinHash.

Signatures come from two permutations only: one scatters the shingles, the
other is shifted round by one place for each further coordinate. Documents that
agree on a band of coordinates are candidates; the full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.buffers import Texts, gram_hashes, mix, text_slices, words
from recspark.llm.components import components
from recspark.llm.tables import read_corpus
from recspark.session import materialize

SHINGLE = 5
BANDS, ROWS = 32, 4
UNIVERSE = 1 << 20


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text as sorted hashes, one after another, and the first of each text.

    A text with fewer words has its whole word sequence as its only shingle, a
    text without words has none. A-Z count as a-z.
    """
    found = words(texts, fold_ascii_case=True)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    parts, owners = [], []
    if len(found.hashes) >= size:
        whole = owner[: len(owner) - size + 1] == owner[size - 1 :]
        parts.append(gram_hashes(found.hashes, size)[whole])
        owners.append(owner[: len(whole)][whole])
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            value = np.full(len(short), n, np.uint64)
            for k in range(n):
                value = mix(value + found.hashes[found.first[short] + k])
            parts.append(value)
            owners.append(short)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values, owners = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


class CirculantPermutation:
    """Two permutations that give any number of MinHash coordinates.

    The first scatters shingles over ``UNIVERSE`` places; the second, shifted
    round by k places, orders them for coordinate k.
    """

    def __init__(self, coordinates: int = BANDS * ROWS, universe: int = UNIVERSE):
        self.coordinates, self.universe = coordinates, universe
        order = np.argsort(mix(np.arange(universe, dtype=np.uint64)), kind="stable").astype(np.int32)
        self.ring = np.append(order, order[:coordinates])

    def signatures(self, values: np.ndarray, first: np.ndarray, step: int = 1 << 14) -> np.ndarray:
        """Signature of every set (sets x coordinates); empty sets have the largest value everywhere."""
        out = np.full((len(first) - 1, self.coordinates), self.universe, np.int32)
        places = (mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)) & np.uint64(self.universe - 1)).astype(np.int64)
        shifted = np.lib.stride_tricks.sliding_window_view(self.ring, self.coordinates)
        filled = np.flatnonzero(np.diff(first))
        at = 0
        while at < len(filled):
            stop = max(at + 1, int(np.searchsorted(first[filled + 1], first[filled[at]] + step, "right")))
            rows = filled[at:stop]
            begin, end = first[rows[0]], first[rows[-1] + 1]
            for low in range(begin, end, 8 * step):  # a very long text in pieces
                high = min(end, low + 8 * step)
                cuts = np.maximum(first[rows], low) - low
                mins = np.minimum.reduceat(shifted[places[low:high]], cuts, axis=0) if len(rows) > 1 else shifted[places[low:high]].min(axis=0)[None]
                out[rows] = np.minimum(out[rows], mins)
            at = stop
        return out


def linked_sets(ids: np.ndarray, values: np.ndarray, first: np.ndarray, share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that connect the given sets exactly as all pairs with ``share[1] * common >= share[0] * union`` would.

    One set at a time is compared with all others; sets outside the largest
    component go first. Once all sets not yet compared lie in one component,
    no further comparison can change anything.
    """
    sizes = np.diff(first)
    label = np.arange(len(ids))
    waiting = np.ones(len(ids), bool)
    codes = np.unique(values, return_inverse=True)[1]
    has = np.zeros(len(values) + 1, bool)
    links = []
    while True:
        left = np.bincount(label[waiting], minlength=len(ids))
        main = left.argmax()
        if left[main] == waiting.sum():
            return links
        outside = np.flatnonzero(waiting & (label != main)) if links else np.flatnonzero(waiting)
        one = outside[0]
        waiting[one] = False
        own = codes[first[one] : first[one + 1]]
        has[own] = True
        common = np.add.reduceat(has[codes], first[:-1], dtype=np.int64)
        has[own] = False
        for other in np.flatnonzero(share[1] * common >= share[0] * (sizes + sizes[one] - common)):
            if label[other] != label[one]:
                links.append((int(ids[one]), int(ids[other])))
                label[label == label[other]] = label[one]


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", share: tuple[int, int] = (75, 100), block: int = 4000
) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``share`` (common / union) or more.

    Returns one row per document: the key, n_shingles, component_id (smallest
    key reachable, itself included) and kept (whether the key is that one).
    Keys must be unique; rows with a null key are left out. Documents without
    words are linked with nothing.

    Documents with equal sets are first merged into one. The others meet in the
    buckets of their MinHash bands, only ever with a bucket's smallest document,
    which yields groups that are small but may be joined by chance. Within a
    group the full sets decide. Groups of more than ``block`` sets are dealt out
    as pairs of blocks, so that no task holds more than two blocks.

    Two documents at the threshold share no band with a chance of 5 in a million.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def describe(batches):
        permutation = CirculantPermutation()
        salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, first = shingle_sets(texts)
                rows = permutation.signatures(values, first).astype(np.uint64).reshape(len(texts), BANDS, ROWS)
                bands = np.broadcast_to(salts, rows.shape[:2])
                for k in range(ROWS):
                    bands = mix(bands + rows[:, :, k])
                sums = [np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(k)))) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[texts.first : texts.first + len(texts)], pa.array(np.diff(first)),
                    *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                    pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64)),
                ], ["id", "n_shingles", "set_a", "set_b", "bands"])

    described = materialize(
        docs.mapInArrow(describe, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures"
    )
    same = ["n_shingles", "set_a", "set_b"]
    merged = materialize(
        described.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("first_id"), F.min("bands").alias("bands")), "sets"
    )
    members = merged.select("first_id", F.explode("bands").alias("band"))
    smallest = members.groupBy("band").agg(F.min("first_id").alias("leader"), F.max("first_id").alias("last"))
    meetings = members.join(smallest.where("leader < last"), "band").select("leader", "first_id").where("leader < first_id")
    groups = materialize(components(meetings.distinct(), "leader", "first_id"), "groups")

    def gather(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, first = shingle_sets(texts)
                rows = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[rows], batch.column("component")[rows],
                     pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))], ["id", "component", "shingles"])

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks")
    sets = docs.join(placed.drop("blocks").hint("shuffle_hash"), "id").mapInArrow(gather, "id long, component long, shingles array<long>")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    sets = sets.join(placed.select("id", "blocks"), "id").withColumn("own", own)
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "shingles"
    )

    def decide(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("shingles").combine_chunks()
        first = np.asarray(lists.offsets).astype(np.int64)
        values = np.asarray(lists.values)[first[0] : first[-1]]
        found = linked_sets(np.asarray(table.column("id")), values, first - first[0], share)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    links = sets.groupBy("component", "i", "j").applyInArrow(decide, "a long, b long")
    joined = components(links, "a", "b").toDF("first_id", "component_id")
    classes = merged.select(*same, "first_id").join(joined, "first_id", "left").select(
        *same, F.coalesce("component_id", "first_id").alias("component_id")
    )
    return described.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.75 on five-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
