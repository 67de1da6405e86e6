"""Exact top-k inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. A query
expands the rings round a pivot in the order of what they could still offer: by
the triangle inequality no vector of a ring is closer to the query than the gap
between their distances to the pivot, which bounds the inner product from above.
Rings that cannot reach the query's k-th best score are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.tables import read_corpus
from recspark.operators.core import top_k
from recspark.session import materialize

EXACT = float(1 << 53)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as int64, missing components at the end as 0."""
    offsets = np.asarray(lists.offsets).astype(np.int64)
    counts = np.diff(offsets)
    out = np.zeros((len(lists), width), np.int64)
    values = np.asarray(lists.values)[offsets[0] : offsets[-1]]
    row = np.repeat(np.arange(len(lists)), counts)
    out[row, np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], counts)] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; through floating point where every sum fits its mantissa."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < EXACT else a @ b.T


def search_rings(queries, query_ids, vectors, ids, pivot, k: int, ring: int = 256):
    """The k best vectors of one pivot for every query: (query row, vector row, score), own id left out."""
    away = np.sqrt(np.square(vectors.astype(float) - pivot).sum(axis=1))
    order = np.argsort(away, kind="stable")
    cuts = np.arange(0, len(order), ring)
    near, far = away[order[cuts]], away[order[np.append(cuts[1:], len(order)) - 1]]
    lengths = np.square(vectors.astype(float)).sum(axis=1)
    longest = np.maximum.reduceat(lengths[order], cuts)
    own = np.square(queries.astype(float)).sum(axis=1)
    gap = np.sqrt(np.square(queries.astype(float) - pivot).sum(axis=1))[:, None]
    least = np.maximum(0, np.maximum(gap - far, near - gap))
    bound = (own[:, None] + longest - np.square(least)) / 2
    bound += 1 + 1e-9 * np.abs(bound)  # for rounding
    visits = np.argsort(-bound, axis=1, kind="stable")
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_row = np.full((len(queries), k), -1)
    for step in range(len(cuts)):
        wanted = visits[:, step]
        active = (bound[np.arange(len(queries)), wanted] >= best[:, -1]) | (best_row[:, -1] < 0)
        if not active.any():
            break
        for r in np.unique(wanted[active]):
            q = np.flatnonzero(active & (wanted == r))
            rows = order[cuts[r] : cuts[r] + ring]
            scores = products(queries[q], vectors[rows])
            scores = np.concatenate([best[q], scores], axis=1)
            rows = np.concatenate([best_row[q], np.broadcast_to(rows, (len(q), len(rows)))], axis=1)
            missing = (rows < 0) | (ids[rows] == query_ids[q][:, None])
            keep = np.lexsort((ids[rows], -scores, missing), axis=1)[:, :k]
            best[q] = np.take_along_axis(np.where(missing, np.iinfo(np.int64).min, scores), keep, axis=1)
            best_row[q] = np.take_along_axis(np.where(missing, -1, rows), keep, axis=1)
    row, place = np.nonzero(best_row >= 0)
    return row, best_row[row, place], best[row, place]


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, pivots: int = 48, block: int = 8192
) -> DataFrame:
    """The k highest integer inner products of every query: (query_id, rank, vec_id, score).

    Both tables have columns id and vector. Components become
    floor(scale * x). Ties go to the smaller id; a vector with the query's own
    id is no candidate; queries with fewer candidates get all of them. Vectors
    that are null, empty or hold a null or non-finite component, and rows with a
    null id, take no part. A shorter vector counts as ending in zeros. Scores
    must fit in 64 bits.

    ``pivots`` vectors, those with the smallest hash, serve as pivots. Vectors
    round one pivot are dealt into blocks of about ``block``, and the queries
    too, so that a task never holds more than two blocks, however many vectors
    coincide.
    """
    spark = vectors.sparkSession

    def scaled(rows: DataFrame) -> DataFrame:
        usable = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        return rows.where(usable).select(F.col("id").cast("long").alias("id"), F.expr(f"transform(vector, x -> floor({scale} * double(x)))").alias("vector"))

    rows, asked = scaled(vectors), scaled(queries)
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("vector"), "id").limit(pivots).collect()]
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    centres = np.zeros((max(1, len(chosen)), width))
    for k_, vector in enumerate(chosen):
        centres[k_, : len(vector)] = vector
    shared = spark.sparkContext.broadcast(centres)

    def nearest(batches):
        for batch in batches:
            x, p = matrix(batch.column("vector"), width).astype(float), shared.value
            pivot = (np.square(p).sum(axis=1) - 2 * (x @ p.T)).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32))], ["id", "vector", "pivot"])

    indexed = materialize(rows.mapInArrow(nearest, "id long, vector array<long>, pivot int"), "pivot-index")
    sizes = {r.pivot: -(-r["count"] // block) for r in indexed.groupBy("pivot").count().collect()}  # one row per pivot
    query_blocks = max(1, -(-asked.count() // block))
    part = F.pmod(F.xxhash64("id"), F.element_at(F.create_map(*[F.lit(int(x)) for kv in (sizes or {0: 1}).items() for x in kv]), F.col("pivot")))
    dealt = indexed.withColumn("part", part.cast("int")).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    places = F.array(*[F.struct(F.lit(int(p)).alias("pivot"), F.lit(n).alias("part")) for p, blocks in (sizes or {0: 1}).items() for n in range(blocks)])
    asking = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("share"), F.explode(places).alias("at"))
    asking = asking.select("id", "vector", "share", "at.pivot", "at.part")

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if not len(left) or not len(right):
            return none
        left, right = left.combine_chunks(), right.combine_chunks()
        ids, query_ids = np.asarray(right.column("id")), np.asarray(left.column("id"))
        found = search_rings(matrix(left.column("vector").combine_chunks(), width), query_ids,
                             matrix(right.column("vector").combine_chunks(), width), ids, shared.value[key[0].as_py()], k)
        return pa.table({"query_id": query_ids[found[0]], "vec_id": ids[found[1]], "score": found[2]})

    keys = ["pivot", "part", "share"]
    found = asking.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best inner products of every hundredth embedding against all others."""
    rows = read_corpus(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_products(rows, rows.where("id % 100 = 0"))
