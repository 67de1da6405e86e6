"""Benchmark passages in documents, found by SimHash windows.

All work is DataFrame expressions. A document's windows are as long as the
benchmark items they may hold, and are laid where document and items have a
word shingle in common; a window without one cannot be similar. Each window
gets a 64-bit SimHash. The fingerprints are cut into blocks, and items are
indexed under every block with up to one bit changed: of two fingerprints that
differ in at most ``RADIUS`` bits, one block differs in one bit or none, so none
within the radius is missed. Candidates are then verified by the exact weighted
similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.tables import read_corpus
from recspark.session import materialize

SHINGLE = 5
BLOCKS = (0, 7, 14, 21, 28, 34, 40, 46, 52, 58, 64)  # first bits of ten blocks, and the end
RADIUS = 2 * (len(BLOCKS) - 1) - 1
BROADCAST_SHINGLES = 1_000_000


def words() -> Column:
    return F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_places(rows: DataFrame) -> DataFrame:
    """One row for every shingle of every text: (id, at, hash)."""
    hashed = rows.select("id", F.explode(F.array(F.transform(words(), lambda w: F.xxhash64(w)))).alias("h"))
    firsts = F.slice("h", 1, F.greatest(F.size("h") - SHINGLE + 1, F.lit(0)))
    placed = hashed.select("id", "h", F.posexplode(firsts).alias("at", "first"))
    return placed.select("id", "at", F.xxhash64("first", *[F.get("h", F.col("at") + k) for k in range(1, SHINGLE)]).alias("hash"))


def shingled(rows: DataFrame) -> DataFrame:
    """Adds n_words and shingles array<struct<hash, weight>>; the weight is the number of letters in the shingle."""
    both = F.transform(words(), lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).alias("n")))
    hashed = rows.select("*", F.explode(F.array(both)).alias("words"))  # as a row: else split again for every shingle
    places = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE)).otherwise(F.array().cast("array<int>"))
    word = lambda i, k: F.get("words", i + k)
    parts = range(SHINGLE)
    return hashed.withColumns({
        "n_words": F.size("words"),
        "shingles": F.transform(places, lambda i: F.struct(
            F.xxhash64(*[word(i, k)["h"] for k in parts]).alias("hash"), sum((word(i, k)["n"] for k in parts), F.lit(0)).alias("weight"))),
    }).drop("words")


# Every shingle votes with its weight for its own value of each bit.
SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    aggregate(set, 0L, (votes, s) -> votes + if((shiftright(s.hash, b) & 1) = 1, s.weight, -s.weight)) > 0,
    shiftleft(1L, b), 0L))"""


def with_simhash(rows: DataFrame) -> DataFrame:
    """Adds the SimHash of the shingles in ``set``."""
    return rows.withColumn("simhash", F.expr(SIMHASH))


def block_keys(near: bool) -> Column:
    """Array of struct(block, value) of a fingerprint; ``near`` adds all values with one bit changed."""
    keys = []
    for k, (low, high) in enumerate(zip(BLOCKS, BLOCKS[1:], strict=False)):
        value = F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        changes = [0, *(1 << b for b in range(high - low))] if near else [0]
        keys += [F.struct(F.lit(k).alias("block"), value.bitwiseXOR(F.lit(c)).alias("value")) for c in changes]
    return F.array(*keys)


def weight_of(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s["weight"])


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", least: float = 0.75,
) -> DataFrame:
    """Pairs of documents and benchmark items that they hold: (key, item, start, similarity).

    One row per pair, with the best window's first word and its similarity: the
    letters in common five-word shingles over those in all shingles of either.
    Words are runs of letters and digits, in lower case. Null and shorter texts
    and rows with a null key take no part; repeated rows count once.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    items = materialize(shingled(items.distinct()).where(F.size("shingles") > 0).drop("text"), "benchmark-items")
    known = items.select("n_words", F.posexplode("shingles").alias("place", "s")).select(
        F.col("s.hash").alias("hash"), "n_words", "place").distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    windows = shingle_places(docs).join(known, "hash").select("id", "n_words", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")).distinct()
    windows = windows.groupBy("id").agg(F.collect_list(F.struct("n_words", "start")).alias("windows"))
    texts = shingled(docs.join(windows.hint("shuffle_hash"), "id")).drop("n_words")
    window = F.slice("shingles", F.col("w.start") + 1, F.col("w.n_words") - SHINGLE + 1)
    laid = texts.select("id", "shingles", F.explode("windows").alias("w")).select(
        "id", "w.n_words", "w.start", F.array_distinct(window).alias("set"))
    laid = materialize(with_simhash(laid), "benchmark-windows")

    indexed = materialize(with_simhash(items.withColumn("set", F.array_distinct("shingles"))), "benchmark-fingerprints")
    indexed = indexed.select("item", "n_words", F.col("set").alias("item_set"), F.col("simhash").alias("item_simhash"), F.explode(block_keys(True)).alias("k"))
    probes = laid.select("*", F.explode(block_keys(False)).alias("k"))
    near = probes.join(indexed, ["n_words", "k"]).where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS)
    common = weight_of(F.array_intersect("set", "item_set"))
    similarity = common / (weight_of(F.col("set")) + weight_of(F.col("item_set")) - common)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    found = near.withColumn("similarity", similarity).where(F.col("similarity") >= least).groupBy("id", "item").agg(best)
    return found.select(F.col("id").alias(key), F.col("item").alias(item), "best.start", "best.similarity")


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
