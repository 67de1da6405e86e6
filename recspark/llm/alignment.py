"""How the tokens of two tokenizers line up in the same texts, and how often their ids meet.

Texts are shuffled by their full content, so each distinct text is encoded and
aligned once, however many documents hold it; counts are weighted by its number
of documents, and every document then takes over the measures of its text.

Neither tokenizer has a token that goes on after a space behind another sign.
Texts are cut there, and the ids of a stretch are remembered by its text.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
import uuid

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recspark.llm.bpe import byte_letters, take_runs
from recspark.llm.tables import read_corpus
from recspark.llm.uneven import join_classes
from recspark.session import materialize

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CUT = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
SPACE_SIGN = "▁"
BLOCK_LINKS = 1 << 20
SLICE_CHARS = 1 << 20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def alignment_of(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray):
    """How two tokenizations of the same bytes overlap, from the sizes of their tokens.

    Returns the places in ``a`` and in ``b`` of the two tokens of every link, and
    for both sides the number of earlier groups at every token. A group is a
    shortest run of bytes that ends with a token on both sides.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    in_b, in_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    closes_a, closes_b = b_ends[in_b] == a_ends, a_ends[in_a] == b_ends
    # A stretch of bytes between two ends, of whichever side, lies in one token of each.
    links_a = np.concatenate([np.arange(len(a)), in_a[~closes_b]])
    links_b = np.concatenate([in_b, np.flatnonzero(~closes_b)])
    return links_a, links_b, np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b


class Aligner:
    """Aligns texts under a byte-level BPE (A) and a piece model that marks spaces (B).

    Keeps the ids of up to ``remembered`` stretches of text between calls.
    """

    def __init__(self, byte_definition: str, piece_model: bytes, remembered: int = 500_000):
        definition = json.loads(byte_definition)
        steps = definition["pre_tokenizer"]
        if definition["normalizer"] or steps["type"] != "ByteLevel" or steps["add_prefix_space"] or not steps["use_regex"]:
            raise ValueError("a byte-level BPE vocabulary that keeps texts as they are is needed")
        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError("pieces must not go on after a space")
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(value[x] for x in token) if all(x in value for x in token) else token.encode()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.sizes = [np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes)]
        self.written = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(pieces))) for sign in ",|;"]
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lost = np.zeros(0, bool)  # stretches that the tokens do not give back
        self.ids = [np.zeros(0, np.int32)] * 2
        self.first, self.counts = ([np.zeros(0, np.int64)] * 2 for _ in range(2))

    def _learn(self, stretches: list[str]) -> None:
        spaced = [" " + x for x in stretches]
        a = [x.ids for x in self.a.encode_batch(spaced, add_special_tokens=False)]
        b = self.b.encode(stretches, num_threads=1)
        same = [
            b"".join([self.a_bytes[i] for i in x]) == text.encode() == b"".join([self.b_bytes[i] for i in y])
            for text, x, y in zip(spaced, a, b, strict=True)
        ]
        self.lost = np.append(self.lost, ~np.array(same))
        for side, ids in enumerate((a, b)):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self.first[side] = np.append(self.first[side], len(self.ids[side]) + np.cumsum(counts) - counts)
            self.counts[side] = np.append(self.counts[side], counts)
            self.ids[side] = np.append(self.ids[side], np.fromiter(itertools.chain.from_iterable(ids), np.int32, counts.sum()))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For every text its four ``MEASURES``, its groups, and a number for each link (A id * size of B + B id).

        A text that is empty, or that the tokens of either side do not give back, has none.
        """
        stretches = [CUT.split(text) if text else [] for text in texts]
        if len(self.known) > self.remembered:
            self._forget()
        if new := [x for x in dict.fromkeys(itertools.chain.from_iterable(stretches)) if x not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self._learn(new)
        owner = np.repeat(np.arange(len(texts)), [*map(len, stretches)])
        codes = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(stretches)), np.int64, len(owner))
        kept = np.bincount(owner, self.lost[codes], len(texts))[owner] == 0
        owner, codes = owner[kept], codes[kept]
        if not len(codes):
            return np.zeros((len(texts), 4), np.int64), [""] * len(texts), [np.zeros(0, np.int64)] * len(texts)
        (a, text_a), (b, text_b) = (
            (take_runs(ids, first[codes], counts[codes]), np.repeat(owner, counts[codes]))
            for ids, first, counts in zip(self.ids, self.first, self.counts, strict=True)
        )
        links_a, links_b, group_a, group_b = alignment_of(a, b, self.sizes[0][a], self.sizes[1][b])
        groups = np.arange(group_a[-1] + 1)
        last_a, last_b = np.searchsorted(group_a, groups, "right"), np.searchsorted(group_b, groups, "right")
        # Ids as written, with the sign behind each: the A ids of a group, then its B ids.
        signs = np.empty(len(a) + len(b), np.int64)
        places_a = np.arange(len(a)) + np.append(0, last_b)[group_a]
        signs[places_a] = a.astype(np.int64) * 3
        signs[np.arange(len(b)) + last_a[group_b]] = b.astype(np.int64) * 3
        signs[last_a + np.append(0, last_b[:-1]) - 1] += 1
        signs[last_a + last_b - 1] += 2
        written = [*map(self.written.__getitem__, signs.tolist())]
        n_a, n_b = np.bincount(text_a, minlength=len(texts)), np.bincount(text_b, minlength=len(texts))
        ends = np.cumsum(n_a + n_b)
        texts_written = ["".join(written[end - n : end])[:-1] for end, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]
        of_link = text_a[links_a]
        order = np.argsort(of_link, kind="stable")
        n_links = np.bincount(of_link, minlength=len(texts))
        pairs = np.split((a[links_a].astype(np.int64) * len(self.b_bytes) + b[links_b])[order], np.cumsum(n_links)[:-1])
        n_groups = np.bincount(text_a[last_a - 1], minlength=len(texts))
        return np.stack([n_a, n_b, n_groups, n_links], axis=1), texts_written, pairs


class _Shared:
    """Broadcast tokenizer files, whose aligner is built once in each Python worker."""

    aligners: dict[str, Aligner] = {}

    def __init__(self, spark: SparkSession, folder: str):
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            files = a.read(), b.read()
        self.name = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
        self.files = spark.sparkContext.broadcast(files)

    def aligner(self) -> Aligner:
        if self.name not in self.aligners:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
            self.aligners.clear()
            self.aligners[self.name] = Aligner(*self.files.value)
        return self.aligners[self.name]


def token_alignments(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text line up between a byte-level BPE (A) and a piece model (B).

    Returns a row per row of ``docs``: the key, n_a and n_b (tokens), n_groups
    (shortest runs of bytes that end with a token on both sides), n_links (pairs
    of an A and a B token that share a byte), n_best (links whose pair of ids is
    held by as many documents as any pair of that A id), count_sum (documents
    that hold the pair, summed over the links) and groups_sha256, of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Both sides encode the text behind one space. Texts that are null, empty or
    changed by a tokenizer have zeros and an empty groups_sha256. Every row
    counts as a document, also with a null or repeated key. ``folder`` holds the
    tokenizer files; by default TOKENIZER_DIR names it.
    """
    shared = _Shared(docs.sparkSession, folder or os.environ["TOKENIZER_DIR"])
    content = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    distinct = content.groupBy("text").agg(F.count("*").alias("copies"))

    def slices(batches):
        """Texts and their copies, about a million characters at a time."""
        texts, copies, size = [], [], 0
        for batch in batches:
            for text, n in zip(batch.column("text"), batch.column("copies"), strict=True):
                texts.append(text.as_py())
                copies.append(n.as_py())
                size += len(texts[-1])
                if size >= SLICE_CHARS:
                    yield texts, copies
                    texts, copies, size = [], [], 0
        if texts:
            yield texts, copies

    def align(batches):
        """Rows of texts in blocks; a block's first row lists its distinct pairs and the documents that hold them."""
        rows, links, size = [], [], 0

        def block():
            pairs, codes = np.unique(np.concatenate(links), return_inverse=True)
            holders = np.zeros(len(pairs), np.int64)
            ends = np.cumsum([0, *map(len, links)])
            for row, start, end in zip(rows, ends, ends[1:], strict=False):
                row["codes"] = codes[start:end]
                holders[np.unique(row["codes"])] += row["copies"]
            name = uuid.uuid4().int >> 65
            table = pa.RecordBatch.from_pylist(rows, schema)
            first = np.append(0, np.full(len(rows), len(pairs), np.int32)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [*table.columns, pa.array(np.full(len(rows), name)), pa.ListArray.from_arrays(first, pairs), pa.ListArray.from_arrays(first, holders)],
                [*schema.names, "block", "pairs", "holders"])

        for texts, copies in slices(batches):
            for content, n, numbers, groups, pairs in zip(texts, copies, *shared.aligner().align(texts), strict=True):
                rows.append({
                    "digest": hashlib.sha256(content.encode()).digest(), "copies": n, **dict(zip(MEASURES, numbers.tolist(), strict=True)),
                    "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                })
                links.append(pairs)
                size += len(pairs) + 100
                if size >= BLOCK_LINKS:
                    yield block()
                    rows, links, size = [], [], 0
        if rows:
            yield block()

    schema = pa.schema([
        ("digest", pa.binary()), ("copies", pa.int64()), *[(x, pa.int64()) for x in MEASURES], ("groups_sha256", pa.string()), ("codes", pa.list_(pa.int32())),
    ])
    described = materialize(distinct.mapInArrow(
        align, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "codes array<int>, block long, pairs array<long>, holders array<long>"), "alignments")
    held = described.where("size(pairs) > 0").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("code", "_x")).select(
        "block", "code", F.col("_x.pairs").alias("pair"), F.col("_x.holders").alias("holders"))
    counts = materialize(held.groupBy("pair").agg(F.sum("holders").alias("count")), "pair-counts")
    a_id = F.expr(f"pair div {sentencepiece.SentencePieceProcessor(model_proto=shared.files.value[1]).vocab_size()}")
    counts = counts.withColumn("a", a_id)
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    values = held.select("block", "code", "pair").join(counts, "pair").select(F.col("block").alias("of_block"), "code", "count", "best")

    def measure(texts: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(values.column("code")))
        lists = texts.column("codes").combine_chunks()
        first = np.asarray(lists.offsets).astype(np.int64)
        codes = np.asarray(lists.values)[first[0] : first[-1]]
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            of_code = values.column(value).to_numpy().astype(np.int64)[order]
            sums = np.append(0, np.cumsum(of_code[codes]))[first - first[0]]
            texts = texts.append_column(name, pa.array(np.diff(sums)))
        return texts.select(measured_names)

    texts = described.drop("pairs", "holders")
    measured_names = ["digest", "copies", *MEASURES, "n_best", "count_sum", "groups_sha256"]
    measured = texts.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(
        measure, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    documents = materialize(content.select("key", F.unhex(F.sha2("text", 256)).alias("digest")), "text-digests")
    return join_classes(documents, materialize(measured, "measures"), "digest").select(F.col("key").alias(key), *measured_names[2:])


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment measures of all documents."""
    return token_alignments(read_corpus(spark, data_dir, "documents"))
