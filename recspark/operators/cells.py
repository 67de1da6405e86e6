"""A stored index for similar vectors: coarse cells, and in each cell one-byte codes of what the cell's centre leaves.

A search looks into the cells nearest to a vector, ranks their members by the
codes and scores the best of them by the true cosine. How many cells that takes
is found when the index is built, from the exact neighbours of a sample of
bounded size; the search itself never compares a vector with all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.vectors import cosine, l2_normalize
from recspark.operators.blocked import blocked_topk
from recspark.operators.core import top_k
from recspark.session import materialize

MOST_CELLS = 4096
SAMPLE = 500
RERANKED = 5  # candidates scored exactly, for each one returned
CELLS = "cell INT, centre ARRAY<DOUBLE>, probes INT"
CODES = "cell INT, id BIGINT, scale DOUBLE, code BINARY"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def nearest_cells(vectors: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """(id, u, cells): the ``probes`` cells whose centres are nearest to each unit vector, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)  # MOST_CELLS rows at most

    def look(batches):
        for batch in batches:
            if len(batch):
                c = shared.value
                order = np.argsort((c * c).sum(axis=1) - 2 * _matrix(batch["u"]) @ c.T, axis=1, kind="stable")[:, :probes]
                yield batch.assign(cells=list(order.astype(np.int32)))

    return vectors.select("id", "u").mapInPandas(look, "id bigint, u array<double>, cells array<int>")


def _unit(vectors: DataFrame) -> DataFrame:
    unit = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    return unit.select("id", l2_normalize("vector").alias("u")).where("exists(u, x -> x <> 0)")


def build_cell_index(vectors: DataFrame, k: int = 10, recall: float = 0.97, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The tables (``CELLS``, ``CODES``) of an index over ``vectors`` (id, vector); vectors of length 0 are left out.

    ``recall`` is the share of a sample's exact ``k`` neighbours that must lie in the probed cells.
    """
    spark = vectors.sparkSession
    unit = materialize(_unit(vectors), "unit-vectors")
    n = unit.count()
    if not n:
        return spark.createDataFrame([], CELLS), spark.createDataFrame([], CODES)
    share = min(1.0, 100.0 * MOST_CELLS / n)
    cells = min(MOST_CELLS, max(2, round(math.sqrt(n))))
    different = [r.u for r in unit.select("u").distinct().limit(2).collect()]
    if len(different) == 1:  # nothing to cluster
        centres = np.array(different, np.float64)
    else:
        fitted = KMeans(k=cells, maxIter=15, seed=seed, featuresCol="v").fit(unit.sample(share, seed).select(array_to_vector("u").alias("v")))
        centres = np.array(fitted.clusterCenters())
    placed = materialize(nearest_cells(unit, centres, len(centres)).select("id", "u", F.col("cells")[0].alias("cell")), "cells")

    sample = unit.orderBy(F.xxhash64("id")).limit(SAMPLE)
    exact = blocked_topk(sample.select(F.col("id").alias("qid"), F.col("u").alias("q_vec")),
                         unit.select(F.col("id").alias("iid"), F.col("u").alias("i_vec")), k, cosine=True, exclude_self=True)
    ranked = nearest_cells(sample, centres, len(centres)).select(F.col("id").alias("qid"), "cells")
    found = exact.join(placed.select(F.col("id").alias("iid"), "cell"), "iid").join(ranked, "qid")
    depth = found.select(F.array_position("cells", F.col("cell")).cast("int").alias("depth"))
    probes = depth.agg(F.percentile("depth", F.lit(recall))).first()[0]
    rows = [(i, centre.tolist(), math.ceil(probes or 1)) for i, centre in enumerate(centres)]
    shared = spark.sparkContext.broadcast(centres)

    def encode(batches):
        for batch in batches:
            if len(batch):
                rest = _matrix(batch["u"]) - shared.value[batch["cell"]]
                scale = np.maximum(np.abs(rest).max(axis=1), 1e-300) / 127
                codes = np.rint(rest / scale[:, None]).astype(np.int8)
                yield pd.DataFrame({"cell": batch["cell"], "id": batch["id"], "scale": scale, "code": [c.tobytes() for c in codes]})

    return spark.createDataFrame(rows, CELLS), placed.mapInPandas(encode, CODES)


def search_cells(cells: DataFrame, codes: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` similar vectors for each of ``queries`` (id, vector): (qid, rank, iid, score), scores being true cosines.

    ``vectors`` holds the true vectors of the indexed ids; ids that it lacks are not returned.
    """
    table = cells.orderBy("cell").collect()  # MOST_CELLS rows at most
    if not table:
        return queries.sparkSession.createDataFrame([], "qid BIGINT, rank INT, iid BIGINT, score DOUBLE")
    centres, probes, wanted = np.array([r.centre for r in table]), table[0].probes, RERANKED * k
    asked = nearest_cells(_unit(queries), centres, probes).select(F.col("id").alias("qid"), "u", F.explode("cells").alias("at"))
    shared = queries.sparkSession.sparkContext.broadcast(centres)

    def rank(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"qid": np.zeros(0, np.int64), "iid": np.zeros(0, np.int64), "near": np.zeros(0)})
        ids = right["id"].to_numpy()
        members = np.frombuffer(b"".join(right["code"]), np.int8).reshape(len(right), -1) * right["scale"].to_numpy()[:, None] + shared.value[key[0]]
        found = []
        for at in range(0, len(left), 1024):
            part = left.iloc[at : at + 1024]
            scores, own = _matrix(part["u"]) @ members.T, part["qid"].to_numpy()
            scores[own[:, None] == ids[None]] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :wanted]
            near = np.take_along_axis(scores, best, axis=1)
            row, column = np.nonzero(np.isfinite(near))
            found.append(pd.DataFrame({"qid": own[row], "iid": ids[best[row, column]], "near": near[row, column]}))
        return pd.concat(found)

    near = asked.groupBy("at").cogroup(codes.groupBy("cell")).applyInPandas(rank, "qid bigint, iid bigint, near double")
    near = top_k(near, ["qid"], [F.desc("near"), F.asc("iid")], wanted).select("qid", "iid")
    true = near.join(queries.select(F.col("id").cast("bigint").alias("qid"), F.col("vector").alias("_q")), "qid").join(
        vectors.select(F.col("id").cast("bigint").alias("iid"), F.col("vector").alias("_i")), "iid")
    scored = true.select("qid", "iid", cosine("_q", "_i").alias("score"))
    return top_k(scored, ["qid"], [F.desc("score"), F.asc("iid")], k).select("qid", "rank", "iid", "score")


def recall_of(found: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 10) -> float:
    """Mean share of the exact ``k`` neighbours of ``queries`` that ``found`` (qid, iid) holds; an exact search, for tests and reports."""
    exact = blocked_topk(queries.select(F.col("id").cast("bigint").alias("qid"), F.col("vector").alias("q_vec")),
                         vectors.select(F.col("id").cast("bigint").alias("iid"), F.col("vector").alias("i_vec")), k, cosine=True, exclude_self=True)
    hits = exact.select("qid", "iid").join(found.select("qid", "iid", F.lit(1).alias("hit")), ["qid", "iid"], "left")
    share = hits.groupBy("qid").agg((F.count("hit") / F.count("*")).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share
