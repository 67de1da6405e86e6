"""Passages that occur earlier in the corpus, found without comparing texts pairwise.

Both exact substring operators share this plan; they differ in the unit (words
or bytes) and in the method that compares passages inside a task.

1. Every window of ``window`` units has an anchor: its ``gram`` units with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a text shrinks to a few stretches per hundred units.
2. Stretches with equal content are all repeats but the first. Copies met
   within one slice of a task are settled there, so that a passage found in a
   third of all documents reaches the shuffle a few times only.
3. Stretches that share an anchor but differ in content may still share some
   windows: those are the edges of repeated passages. They are cut from the
   texts, dealt to shards by anchor and compared in full.

An anchor with very many different surroundings is dealt out as pairs of
blocks, so a shard holds a bounded number of pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recspark.llm.buffers import BYTE_VALUES, Texts, gram_hashes, mix, span_hashes, text_slices, words
from recspark.session import materialize

PLACE_BITS = np.uint64(30)
PLACE = np.uint64((1 << 30) - 1)


@dataclass(frozen=True)
class Unit:
    """What a window counts: ``split`` gives (values, first unit of each text, byte starts, byte ends)."""

    window: int
    gram: int
    split: Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _words(texts: Texts):
    found = words(texts)
    return found.hashes, found.first, found.starts, found.ends


def _bytes(texts: Texts):
    places = np.arange(len(texts.data))
    return BYTE_VALUES[texts.data], np.append(texts.starts, len(texts.data)), places, places + 1


def word_windows(window: int = 20) -> Unit:
    return Unit(window, max(1, window * 2 // 5), _words)


def byte_windows(window: int = 100) -> Unit:
    return Unit(window, max(1, window * 8 // 25), _bytes)


def stretches(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text, first window (in units), windows, anchor and content hash."""
    none = np.zeros(0, np.int64)
    starts = len(values) - window + 1
    if starts < 1:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    grams = gram_hashes(values, gram)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - gram + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchors = (np.minimum(least[:starts], least[width - size :][:starts]) & PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = owner[:starts] == owner[window - 1 :]
    change = np.ones(starts, bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:starts] != owner[: starts - 1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], starts)
    begin, end = begin[whole[begin]], end[whole[begin]]
    content = span_hashes(values, begin, end + window - 1)
    return owner[begin], begin - first[owner[begin]], end - begin, grams[anchors[begin]], content


def packed(text: Column) -> Column:
    """Texts compressed for the shuffle (null stays null)."""

    @arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([None if not v.is_valid else pack(v.as_buffer()) for v in column.cast(pa.binary())], pa.binary())

    return pack(text)


def unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([None if not v.is_valid else unpack(v.as_buffer()) for v in column], pa.binary())


def pieces_of(batch: pa.RecordBatch, size: int = 512):
    """A batch of packed texts in parts of ``size`` rows, unpacked."""
    for at in range(0, batch.num_rows, size):
        part = batch.slice(at, size)
        yield part, unpacked(part.column("text"))


def _ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row of every element of a list column, the offsets, and the elements."""
    offsets = np.asarray(column.offsets).astype(np.int64)
    counts = np.diff(offsets)
    return np.repeat(np.arange(len(column)), counts), counts, column.values.slice(offsets[0], offsets[-1] - offsets[0])


def repeated_windows(
    docs: DataFrame, unit: Unit, same: Callable[[list[bytes], np.ndarray], list[np.ndarray]], shard: int = 8000
) -> DataFrame:
    """Runs of windows that start earlier too: (id, runs array<struct<start, n>>), in units of the text.

    ``docs`` has columns id and text; rows with one id have one text and count
    as one document. ``same(pieces, windows)`` gets pieces in
    document order and the number of windows of each, and marks, for each
    piece, the windows that a window before them equals.
    """
    window, gram, split = unit.window, unit.gram, unit.split

    def scan(batches):
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for texts in text_slices(batch.column("text")):
                values, first, _, _ = split(texts)
                owner, start, n, anchor, content = stretches(values, first, window, gram)
                own = ids[texts.first + owner]
                order = np.lexsort((start, own, content, anchor))
                owner, start, n, anchor, content, own = (x[order] for x in (owner, start, n, anchor, content, own))
                new = np.ones(len(own), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
                earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
                # A repeated row has the same id and start: one occurrence, not a repeat of itself.
                again = (own != own[earliest]) | (start != start[earliest])
                anchor[again] = mix(own[again].astype(np.uint64))
                content[again] = mix(start[again].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(own),
                     pa.array(start.astype(np.int32)), pa.array(np.where(again, -n, n).astype(np.int32))],
                    ["anchor", "content", "id", "start", "n"])

    found = docs.mapInArrow(scan, "anchor long, content long, id long, start int, n int")
    found.createOrReplaceTempView(view := f"stretches_{id(found)}")
    judged = docs.sparkSession.sql(f"""
        SELECT anchor, id, start, abs(n) AS n, (n < 0 OR place > 1) AS repeated
        FROM (SELECT *, min(content) OVER (PARTITION BY anchor) AS low, max(content) OVER (PARTITION BY anchor) AS high
              FROM (SELECT *, rank() OVER (PARTITION BY anchor, content ORDER BY id, start) AS place
                    FROM (SELECT /*+ REPARTITION(anchor) */ * FROM {view})))
        WHERE n < 0 OR place > 1 OR low < high""")
    judged = materialize(judged, "stretches")
    docs.sparkSession.catalog.dropTempView(view)

    edges = judged.where("NOT repeated")
    crowded = edges.groupBy("anchor").agg(F.ceil(F.count("*") / shard).cast("int").alias("blocks")).where("blocks > 1")
    shards = max(1, -(-edges.count() // shard))
    # At most one crowded anchor for every ``shard`` edges.
    edges = edges.join(F.broadcast(crowded), "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    wanted = edges.groupBy("id").agg(F.collect_set(F.struct("anchor", "start", "n", "blocks")).alias("edges"))
    texts = docs.select("id", packed(F.col("text")).alias("text"))

    def cut(batches):
        for batch in batches:
            for part, column in pieces_of(batch):
                lists, ids = part.column("edges"), np.asarray(part.column("id"))
                row, _, fields = _ragged(lists)
                anchor, start, n, blocks = (fields.field(k) for k in range(4))
                first_unit, n_units = np.asarray(start).astype(np.int64), np.asarray(n).astype(np.int64)
                out = np.empty(len(row), object)
                for texts in text_slices(column):
                    _, first, begins, ends = split(texts)
                    mine = np.flatnonzero((row >= texts.first) & (row < texts.first + len(texts)))
                    at = first[row[mine] - texts.first] + first_unit[mine]
                    data = texts.data.tobytes()
                    for k, a, b in zip(mine, begins[at], ends[at + n_units[mine] + window - 2], strict=True):
                        out[k] = data[a:b]
                yield pa.RecordBatch.from_arrays(
                    [anchor, pa.array(ids[row]), start, n, blocks, pa.array(out, pa.binary())],
                    ["anchor", "id", "start", "n", "blocks", "piece"])

    pieces = texts.join(wanted.hint("shuffle_hash"), "id").mapInArrow(
        cut, "anchor long, id long, start int, n int, blocks int, piece binary")
    own = F.pmod(F.xxhash64("id", "start"), F.col("blocks")).cast("int")
    pieces = pieces.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        # Blocks of a crowded anchor have shards of their own.
        F.when(F.col("blocks") > 1, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shards))).alias("shard"),
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "anchor", "id", "start", "n", "piece")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("id", "ascending"), ("start", "ascending")])
        ids, start = np.asarray(table.column("id")), np.asarray(table.column("start"))
        # Repeated rows bring the same piece again.
        table = table.filter(pa.array(np.append(True, (ids[1:] != ids[:-1]) | (start[1:] != start[:-1])))).combine_chunks()
        n, start = np.asarray(table.column("n")).astype(np.int64), np.asarray(table.column("start"))
        marks = same(table.column("piece").to_pylist(), n)
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = np.concatenate(marks) if marks else np.zeros(0, bool)
        row, place = row[hit], place[hit]
        return pa.table({"id": table.column("id").combine_chunks().take(pa.array(row)),
                         "start": pa.array((start[row] + place).astype(np.int32)), "n": pa.array(np.ones(len(row), np.int32))})

    compared = pieces.groupBy("shard", "i", "j").applyInArrow(compare, "id long, start int, n int")
    repeated = judged.where("repeated").select("id", "start", "n").union(compared)
    return repeated.groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def without_repeats(docs: DataFrame, runs: DataFrame, unit: Unit, joiner: bytes) -> DataFrame:
    """Every text without the units covered by its runs: (id, n_units, n_removed, n_spans, kept binary)."""
    window, split = unit.window, unit.split

    def rest(batches):
        for batch in batches:
            for part, column in pieces_of(batch):
                lists = part.column("runs")
                row, _, fields = _ragged(lists.fill_null([]))
                start, n = (np.asarray(fields.field(k)).astype(np.int64) for k in range(2))
                for texts in text_slices(column):
                    _, first, begins, ends = split(texts)
                    mine = (row >= texts.first) & (row < texts.first + len(texts))
                    at = first[row[mine] - texts.first] + start[mine]
                    steps = np.zeros(first[-1] + 1, np.int64)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + n[mine] + window - 1, -1)
                    gone = np.cumsum(steps)[:-1] > 0
                    data, kept, spans = texts.data, [], []
                    for k in range(len(texts)):
                        a, b = first[k], first[k + 1]
                        own = gone[a:b]
                        spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                        if joiner:
                            raw = data.data
                            kept.append(joiner.join([bytes(raw[x:y]) for x, y in zip(begins[a:b][~own], ends[a:b][~own], strict=True)]))
                        else:
                            kept.append(data[a:b][~own].tobytes())
                    counts = np.add.reduceat(np.append(gone, False), np.minimum(first[:-1], len(gone)), dtype=np.int64)
                    counts[np.diff(first) == 0] = 0
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id")[texts.first : texts.first + len(texts)], pa.array(np.diff(first)), pa.array(counts),
                         pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                        ["id", "n_units", "n_removed", "n_spans", "kept"])

    texts = docs.select("id", packed(F.col("text")).alias("text")).join(runs.hint("shuffle_hash"), "id", "left")
    return texts.mapInArrow(rest, "id long, n_units long, n_removed long, n_spans long, kept binary")
