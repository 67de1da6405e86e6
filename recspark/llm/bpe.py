"""BPE encoding and decoding with word ends, by batched merge rounds.

The distinct words of many texts are merged together: all their symbols lie in
one flat array, the rank of every neighbouring pair is found by binary search
over the sorted pair keys, and each round merges the lowest-ranked pair of
every word at once. A word leaves the array when none of its pairs can merge.

Vocabulary files are those of the ``tokenizers`` library (JSON): NFC, white
space, lower case; words split into letters, single numbers and other signs;
byte-level symbols with an end-of-word mark. Files of another make are refused.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from recspark.llm.tables import read_corpus

VOCABULARY_FILE = "word_bpe_49k.json"
NO_RANK = np.iinfo(np.int32).max
SLICE_CHARS = 1 << 20
# Separators for str.split, but ordinary signs to the vocabulary's own white-space rule.
INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[starts[i]:starts[i]+lengths[i]]`` for every i, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = code = len(self)
        return code


class WordBpe:
    """An encoder and decoder; it keeps the ids of up to ``remembered`` words between batches."""

    def __init__(self, definition: dict, remembered: int = 300_000):
        model, steps = definition["model"], definition["pre_tokenizer"]["pretokenizers"]
        kinds = [x["type"] for x in definition["normalizer"]["normalizers"]] + [x["type"] for x in steps]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or model["type"] != "BPE" or definition["decoder"]:
            raise ValueError("a byte-level BPE vocabulary with word ends is needed")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        added = {x["content"]: x["id"] for x in definition["added_tokens"]}
        tokens = {i: t for t, i in (vocabulary | added).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.string())
        self.inside = np.array([vocabulary[c] for c in byte_letters()], np.int32)
        self.last = np.array([vocabulary[c + end] for c in byte_letters()], np.int32)
        self.size = np.int64(len(tokens))
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.pieces_or_gap = regex.compile(steps[0]["pattern"]["Regex"] + "| ")
        self.added, self.remembered = added, remembered
        self.cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes({"\n" + token: k for k, token in enumerate(self.added)})
        self.flat = np.array(list(self.added.values()), np.int32)
        self.starts, self.lengths = np.arange(len(self.flat)), np.ones(len(self.flat), np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given non-empty words, one after another, and how many each has."""
        raw = [p.encode() for p in pieces]
        data = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.inside[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(raw)), lengths)
        rank = np.full(len(data), NO_RANK, np.int32)  # of the pair that starts here
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(symbols[inner].astype(np.int64), symbols[inner + 1])
        done_words, done_symbols = [], []
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = lowest == NO_RANK
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                word, symbols, rank, lowest = word[~over], symbols[~over], rank[~over], lowest[~over]
                if not len(word):
                    break
            hits = np.flatnonzero(rank == lowest)
            # A run of one symbol hits at every place; its pairs are taken from the left.
            joined = np.append(False, (hits[1:] == hits[:-1] + 1) & (word[hits[1:]] == word[hits[:-1]]))
            first = np.maximum.accumulate(np.where(joined, 0, np.arange(len(hits))))
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            stays = np.ones(len(word), bool)
            stays[hits + 1] = False
            moved = hits - np.arange(len(hits))
            word, symbols, rank = word[stays], symbols[stays], rank[stays]
            touched = np.zeros(len(word) + 1, bool)  # the last place takes the one before the first
            touched[moved] = touched[moved - 1] = True
            fresh = np.flatnonzero(touched[:-1])
            right = np.minimum(fresh + 1, len(word) - 1)
            pair = (right > fresh) & (word[fresh] == word[right])
            rank[fresh] = np.where(pair, self._rank(symbols[fresh].astype(np.int64), symbols[right]), NO_RANK)
        word = np.concatenate(done_words or [np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols or [np.zeros(0, np.int32)])[order], np.bincount(word, minlength=len(raw))

    def _normal(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _split(self, text: str) -> list[str]:
        """Words between white space; added tokens stand alone, marked by a leading line feed."""
        if self.cut and "<" in text and len(parts := self.cut.split(text)) > 1:
            return [w for k, part in enumerate(parts) for w in (["\n" + part] if k % 2 else self._split(part))]
        if INFORMATION_SEPARATORS.search(text):
            return [w for w in WHITE_SPACE.split(self._normal(text)) if w]
        return self._normal(text).split()

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words that were not seen before."""
        found = self.pieces_or_gap.findall(" ".join(words))
        distinct = _Codes({" ": 0})
        codes = np.fromiter(map(distinct.__getitem__, found), np.int64, len(found))
        ids, counts = self.merge(list(distinct)[1:])
        lengths = np.append(0, counts)
        starts = np.cumsum(lengths) - lengths
        size = np.bincount(np.cumsum(codes == 0), lengths[codes], len(words)).astype(np.int64)
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(size) - size)
        self.lengths = np.append(self.lengths, size)
        self.flat = np.append(self.flat, take_runs(ids, starts[codes], lengths[codes]))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of every text (null: none); ids of added tokens where a text holds their strings."""
        words, sizes = [], []
        for text in texts:
            own = self._split(text) if text else []
            words += own
            sizes.append(len(own))
        if len(self.codes) > self.remembered:
            self._forget()
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:])
        counts = self.lengths[codes]
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(np.array(sizes, np.int64)))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(take_runs(self.flat, self.starts[codes], counts)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens of every row joined by spaces, with their end-of-word marks, as the vocabulary has no decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def load_vocabulary(path: str | None = None) -> dict:
    """The vocabulary at ``path``, by default the word vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return json.load(f)


def _slices(column: pa.Array):
    """Texts of a batch in lists of about a million characters."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


class _Shared:
    """A broadcast vocabulary whose encoder is built once in each Python worker."""

    encoders: dict[str, WordBpe] = {}

    def __init__(self, spark: SparkSession, definition: dict):
        self.name = hashlib.sha256(json.dumps(definition, sort_keys=True).encode()).hexdigest()
        self.definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> WordBpe:
        if self.name not in self.encoders:
            self.encoders.clear()
            self.encoders[self.name] = WordBpe(self.definition.value)
        return self.encoders[self.name]


def encode_column(spark: SparkSession, definition: dict, text: str | Column = "text") -> Column:
    """Column with the token ids of a text column (array<int>; null text: empty)."""
    shared = _Shared(spark, definition)

    @arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        parts = [shared.encoder().encode(part) for part in _slices(column)]
        return pa.concat_arrays(parts).cast(pa.list_(pa.int32())) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(spark: SparkSession, definition: dict, ids: str | Column = "ids") -> Column:
    """Column with the text of a column of token ids (null: empty)."""
    shared = _Shared(spark, definition)

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        parts = [shared.encoder().decode(column.slice(at, 256).fill_null([])) for at in range(0, len(column), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def digest_column(spark: SparkSession, definition: dict, text: str | Column = "text") -> Column:
    """Column struct(n_tokens, ids_sha256, decoded_sha256) of a text column.

    The ids are encoded and decoded again inside one task, and only digests of
    the decimal ids joined by spaces and of the decoded text leave it.
    """
    shared = _Shared(spark, definition)
    digest = lambda values: pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in values.cast(pa.large_binary())])

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(column: pa.Array) -> pa.Array:
        encoder, parts = shared.encoder(), []
        for part in _slices(column):
            ids = encoder.encode(part)
            joined = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
            counts = pc.list_value_length(ids)
            parts.append((counts, digest(joined), digest(encoder.decode(ids))))
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        if not parts:
            return pa.StructArray.from_arrays([pa.array([], pa.int64()), *[pa.array([], pa.string())] * 2], names)
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in zip(*parts, strict=True)], names)

    return digests(F.col(text) if isinstance(text, str) else text)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document (null text: no tokens)."""
    docs = read_corpus(spark, data_dir, "documents")
    digests = digest_column(spark, load_vocabulary(vocabulary))
    return docs.select("doc_id", digests.alias("_t")).select("doc_id", "_t.*")
