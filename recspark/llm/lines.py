"""Line de-duplication by aligning documents that overlap.

A document is aligned with the first holder of each line it shares, never with
all other holders, so the pairs grow with the lines and not with the square of a
group of copies. Patience diff anchors the alignment at lines that occur once in
both; where only repeated lines are common, their longest common subsequence
takes over. The aligned common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.buffers import BYTE_VALUES, text_hashes, text_slices, words
from recspark.llm.tables import read_corpus
from recspark.session import materialize

LINE_FEED = 0x0A


def repeated_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, ascending in both lists.

    After each line of ``b``, the bits that are 0 mark the places of ``a`` where the
    longest common subsequence grows by one. Every so many lines these bits are
    kept, and the lines between are gone through again on the way back, so long
    lists of equal lines need neither all their pairs nor the bits of every line.
    """
    places, whole = defaultdict(list), (1 << len(a)) - 1
    for k, line in enumerate(a):
        places[line].append(k)

    @lru_cache(256)
    def mask(line: int) -> int:
        at = np.zeros(len(a), bool)
        at[places[line]] = True
        return int.from_bytes(np.packbits(at, bitorder="little").tobytes(), "little")

    def after(bits: int, line: int) -> int:
        if line not in places:
            return bits
        equal = bits & mask(line)
        return (bits + equal | bits - equal) & whole

    step = isqrt(len(b)) + 1
    kept, bits = [], whole
    for y, line in enumerate(b):
        if y % step == 0:
            kept.append(bits)
        bits = after(bits, line)
    x, found = (bits ^ whole).bit_length() - 1, []
    for block in range(len(kept) - 1, -1, -1):
        before = [kept[block]]
        lines = b[block * step : (block + 1) * step]
        for line in lines[:-1]:
            before.append(after(before[-1], line))
        for y in range(len(lines) - 1, -1, -1):
            if x >= 0 and lines[y] == a[x]:
                found.append((x, block * step + y))
                x = ((before[y] ^ whole) & ((1 << x) - 1)).bit_length() - 1
    return found[::-1]


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of aligned equal lines, ascending in both lists."""
    aligned, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {line: k for k, line in enumerate(a[a0:a1], a0) if in_a[line] == 1}
        pairs = [(at[line], k) for k, line in enumerate(b[b0:b1], b0) if in_b[line] == 1 and line in at]
        if not pairs:
            pairs = [(a0 + x, b0 + y) for x, y in repeated_pairs(a[a0:a1], b[b0:b1])]
        # Longest run of pairs that ascends in both lists.
        tops, piles, before = [], [], []
        for k, (place, _) in enumerate(pairs):
            pile = bisect_left(tops, place)
            tops[pile : pile + 1] = [place]
            piles[pile : pile + 1] = [k]
            before.append(piles[pile - 1] if pile else -1)
        k, anchors = piles[-1] if piles else -1, []
        while k >= 0:
            anchors.append(pairs[k])
            k = before[k]
        if anchors:
            a_end, b_end = a1, b1
            for x, y in anchors:
                spans.append((x, a_end, y, b_end))  # starts with the anchor itself
                a_end, b_end = x, y
            spans.append((a0, a_end, b0, b_end))
    return sorted(aligned)


def common_lines(a: list[int], b: list[int], words: list[int], least_words: int) -> list[int]:
    """Lines of ``b`` in aligned blocks (neighbours in both) of at least ``least_words`` words.

    What is left of ``b`` is aligned again until the two have nothing in common,
    so blocks that stand in another order are found too. Further copies of an
    aligned line count as aligned with the same place.
    """
    known, out = set(a), []
    left = [k for k, line in enumerate(b) if line in known]
    while sum(words[k] for k in left) >= least_words:
        common = {b[k] for k in left}
        places = [k for k, line in enumerate(a) if line in common]
        aligned = {left[y]: places[x] for x, y in patience([a[k] for k in places], [b[k] for k in left])}
        place = {b[y]: x for y, x in aligned.items()}
        found, block = set(), []
        for x, y in [*((aligned.get(k, place[b[k]]), k) for k in left if b[k] in place), (-9, -9)]:
            if block and (x, y) != (block[-1][0] + 1, block[-1][1] + 1):
                if sum(words[k] for _, k in block) >= least_words:
                    found.update(k for _, k in block)
                block = []
            block.append((x, y))
        out += found
        # Short lines wait for another neighbour as long as blocks are found.
        left = [k for k in left if k not in found and (found or b[k] not in place)]
    return sorted(out)


def without_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 5) -> DataFrame:
    """All columns of ``docs`` with the aligned lines deleted from the text, plus n_lines and n_removed_lines.

    Every line of at least ``least_words`` words goes if a document with a smaller
    key has it too, and shorter ones go with the block they are aligned in; blocks
    of fewer words stay. Null texts stay null and have no lines; rows
    with a null key are returned as they are. Keys must be unique. Columns of
    ``docs`` that are called n_lines or n_removed_lines are replaced.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def scan(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                # Every text ends a line, also when it is empty or ends with a line feed.
                feeds = np.flatnonzero(texts.data == LINE_FEED)
                counts = np.searchsorted(feeds, texts.ends) - np.searchsorted(feeds, texts.starts) + 1
                owner = np.repeat(np.arange(len(texts)), counts)
                first = np.cumsum(counts) - counts
                ends = np.empty(len(owner), np.int64)
                last = first + counts - 1
                inner = np.ones(len(owner), bool)
                inner[last] = False
                ends[inner], ends[last] = feeds, texts.ends
                starts = np.empty(len(owner), np.int64)
                starts[1:] = ends[:-1] + 1
                starts[first] = texts.starts
                word_starts = words(texts).starts
                sizes = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
                offsets = pa.array(np.append(first, len(owner)).astype(np.int32))
                hashes = text_hashes(BYTE_VALUES[texts.data], starts, ends).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[texts.first : texts.first + len(texts)],
                     pa.ListArray.from_arrays(offsets, pa.array(hashes)),
                     pa.ListArray.from_arrays(offsets, pa.array(sizes.astype(np.int32)))], ["id", "lines", "words"])

    lines = materialize(rows.where("text is not null").mapInArrow(scan, "id long, lines array<long>, words array<int>"), "lines")
    held = lines.select("id", F.explode(F.array_distinct("lines")).alias("line"))
    holders = held.groupBy("line").agg(F.min("id").alias("holder"), F.max("id").alias("last")).where("holder < last")
    pairs = held.join(holders, "line").where("holder < id").select("holder", "id").distinct()
    pairs = pairs.join(lines, "id").join(lines.select(F.col("id").alias("holder"), F.col("lines").alias("earlier")), "holder")

    def align(batches):
        for batch in batches:
            found = [common_lines(*x, least_words) for x in zip(
                batch.column("earlier").to_pylist(), batch.column("lines").to_pylist(), batch.column("words").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int32()))], ["id", "gone"])

    gone = pairs.select("id", "earlier", "lines", "words").mapInArrow(align, "id long, gone array<int>").where("size(gone) > 0")
    names = ["_id", "_gone"]
    while set(names) & set(docs.columns):
        names = ["_" + name for name in names]
    own, deleted = names
    gone = gone.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias(deleted)).withColumnRenamed("id", own)
    joined = docs.join(gone.hint("shuffle_hash"), F.col(key).cast("long") == F.col(own), "left")
    split = F.split(F.col(text), "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), deleted)
    kept = F.array_join(F.transform(places, lambda k: F.get(split, k)), "\n")
    return joined.withColumns({
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(split)),
        "n_removed_lines": F.when(F.col(deleted).isNull(), 0).otherwise(F.size(deleted)),
        text: F.when(F.col(deleted).isNull(), F.col(text)).otherwise(kept),
    }).drop(*names)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it has in common with earlier ones."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return without_common_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")
