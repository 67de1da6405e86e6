"""Factor models: implicit ALS (MLlib), factor scoring, K-means cohorts, logistic MF.

Factor tables are DataFrames (id, features ARRAY<FLOAT>); nothing is
collected to the driver. The logistic matrix factorisation keeps both factor
tables distributed. Its examples lie in blocks of some users and some games,
each of which sums its share of a gradient, so a game seen by most users never
gathers its examples in one task.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.vectors import dot
from recspark.operators.blocked import blocked_topk
from recspark.session import materialize

log = logging.getLogger(__name__)

ROWS_PER_BLOCK = 500_000
EXAMPLES_PER_BLOCK = 32 << 20  # of 24 bytes
BATCH = 1 << 18  # examples worked on at a time


@dataclass
class AlsParams:
    rank: int = 32
    max_iter: int = 8
    alpha: float = 20.0
    reg: float = 0.05
    nonnegative: bool = True
    seed: int = 42
    blocks: int | None = None  # partitions of users and of games; None: as many as ALS makes by default


ALS_GRID = [
    AlsParams(rank=rank, reg=reg, alpha=alpha, max_iter=max_iter)
    for rank in (32, 64, 128) for reg in (0.01, 0.05) for alpha in (10.0, 40.0) for max_iter in (10, 15)
]


def fit_als(train: DataFrame, params: AlsParams, user: str = "user_idx", item: str = "game_idx", rating: str = "confidence") -> ALSModel:
    """Implicit-preference ALS on training confidences (rows hashed by user for a stable layout)."""
    als = ALS(
        rank=params.rank, maxIter=params.max_iter, alpha=params.alpha, regParam=params.reg,
        nonnegative=params.nonnegative, implicitPrefs=True, seed=params.seed,
        userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="drop",
    )
    if params.blocks:
        als = als.setNumUserBlocks(params.blocks).setNumItemBlocks(params.blocks)
    data = train.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item), F.col(rating).cast("float").alias(rating))
    return als.fit(data)


def factor_rows(model: ALSModel) -> DataFrame:
    """(entity, idx, features) rows of a fitted model's user and game factors."""
    users = model.userFactors.select(F.lit("user").alias("entity"), F.col("id").alias("idx"), "features")
    games = model.itemFactors.select(F.lit("game").alias("entity"), F.col("id").alias("idx"), "features")
    return users.unionByName(games)


def pair_scores(pairs: DataFrame, users: DataFrame, games: DataFrame, user: str = "user_idx", item: str = "game_idx") -> DataFrame:
    """Dot product of user and game vectors for given pairs (pairs lacking a vector are absent)."""
    u = users.select(F.col("idx").alias(user), F.col("features").alias("_u"))
    g = games.select(F.col("idx").alias(item), F.col("features").alias("_g"))
    return pairs.join(u, user).join(g, item).select(user, item, dot("_u", "_g").alias("score"))


def rmse_of(scored: DataFrame, target: str = "confidence") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg((F.col("score") - F.col(target)) ** 2)).alias("rmse"),
    )


def known_items(train: DataFrame, user: str = "user_idx", item: str = "game_idx") -> DataFrame:
    return train.groupBy(user).agg(F.collect_set(F.col(item).cast("long")).alias("known"))


def vector_topk(
    users: DataFrame, games: DataFrame, known: DataFrame | None, k: int, zero_based: bool = False,
    user: str = "user_idx", item: str = "game_idx",
) -> DataFrame:
    """Top ``k`` games per user vector by dot product, skipping the user's known games (exact)."""
    q = users.select(F.col("idx").cast("long").alias("qid"), F.col("features").alias("q_vec"))
    if known is not None:
        q = q.join(known.select(F.col(user).cast("long").alias("qid"), "known"), "qid", "left")
    i = games.select(F.col("idx").cast("long").alias("iid"), F.col("features").alias("i_vec"))
    out = blocked_topk(q, i, k, exclude_col="known" if known is not None else None, zero_based=zero_based)
    return out.select(F.col("qid").cast("int").alias(user), "rank", F.col("iid").cast("int").alias(item), "score")


def held_out_rmse(model: ALSModel, held: DataFrame, rating: str = "confidence") -> float | None:
    """Root mean squared error of a model on ``held``; rows without factors are skipped, None if no row is left."""
    return model.transform(held).agg(F.sqrt(F.avg((F.col("prediction") - F.col(rating)) ** 2))).first()[0]


def grid_search(
    train: DataFrame, configs: list[AlsParams], folds: int = 3, seed: int = 42, parallelism: int = 8,
    user: str = "user_idx", item: str = "game_idx", rating: str = "confidence",
):
    """Mean held-out RMSE over ``folds`` folds per configuration; returns (rows, best params).

    Folds are assigned by a seeded hash of (user, game), so they do not
    depend on partitioning; rows of a fold whose user or game lacks factors
    are skipped. ``parallelism`` fits run at a time: a fit is a long chain of
    short stages, which alone would leave most of the cluster idle.
    """
    fold = F.pmod(F.xxhash64(user, item, F.lit(seed)), F.lit(folds)).cast("int")
    data = train.select(
        F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item), F.col(rating).cast("float").alias(rating), fold.alias("_fold")
    ).persist()
    blocks = max(2, -(-data.count() // ROWS_PER_BLOCK))

    def error(task: tuple[AlsParams, int]) -> float | None:
        params, k = task
        model = fit_als(data.filter(F.col("_fold") != k), replace(params, blocks=params.blocks or blocks), user, item, rating)
        return held_out_rmse(model, data.filter(F.col("_fold") == k), rating)

    tasks = [(params, k) for params in configs for k in range(folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        errors = list(pool.map(inheritable_thread_target(train.sparkSession)(error), tasks))
    data.unpersist()
    results = []
    for at, params in enumerate(configs):
        found = [x for x in errors[at * folds : (at + 1) * folds] if x is not None]
        rmse = sum(found) / len(found) if found else float("nan")
        log.info("als grid %s: rmse %.6f", params, rmse)
        results.append((params, rmse))
    best = min(results, key=lambda r: (r[1] != r[1], r[1]))[0]
    return results, best


def fit_kmeans(vectors: DataFrame, k: int = 16, max_iter: int = 30, seed: int = 42):
    """K-means on factor vectors (array -> ml vector with the built-in converter)."""
    data = vectors.select("idx", array_to_vector("features").alias("v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="v", predictionCol="cluster").fit(data)
    return model, model.transform(data).select("idx", F.col("cluster").cast("int").alias("cluster"))


# ---------------------------------------------------------------- logistic MF


def _first_factors(ids: DataFrame, col: str, dim: int, seed: int, lead: float) -> DataFrame:
    """Small random vectors whose first value is ``lead``."""
    noise = F.transform(
        F.sequence(F.lit(1), F.lit(dim - 1)),
        lambda p: (F.pmod(F.xxhash64(F.col(col), p, F.lit(seed)), F.lit(2000003)) / F.lit(2000003.0) - 0.5) * 0.5,
    )
    return ids.select(F.col(col).alias("idx"), F.concat(F.array(F.lit(lead)), noise).alias("features"))


def _grid(n_examples: int, n_users: int, n_items: int, cores: int) -> tuple[int, int]:
    """Parts of users and of items whose pairs hold some of the examples each.

    A user vector is sent once per part of items, an item vector once per part of
    users; the longer table gets more parts, so that fewer vectors travel.
    """
    blocks = max(math.ceil(n_examples / EXAMPLES_PER_BLOCK), min(cores, math.ceil(n_examples / 50_000)), 1)
    by_item = min(blocks, max(1, round(math.sqrt(blocks * n_items / max(1, n_users)))))
    return math.ceil(blocks / by_item), by_item


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(parts)).cast("int")


def _pulls_fn(own: str, other: str, dim: int):
    """Sums of one block of examples for each ``own`` vector: where they pull it, and how quickly that pull gives way."""

    def fn(examples: pa.Table, vectors: pa.Table) -> pa.Table:
        def side(is_own: bool) -> tuple[np.ndarray, np.ndarray]:
            rows = vectors.filter(pc.equal(vectors["own"], is_own)).sort_by("idx").combine_chunks()
            values = pc.list_flatten(rows["features"]).to_numpy()
            return rows["idx"].to_numpy(), values.reshape(-1, dim)

        (ids, mine), (met_ids, met) = side(True), side(False)
        pulls, bend, seen = np.zeros(len(ids) * dim), np.zeros(len(ids)), np.zeros(len(ids), bool)
        for part in examples.to_batches(BATCH):
            at = np.searchsorted(ids, part[own].to_numpy())
            near = met[np.searchsorted(met_ids, part[other].to_numpy())]
            weight = part["weight"].to_numpy()
            chance = np.exp(-np.logaddexp(0, -np.einsum("ij,ij->i", mine[at], near)))
            pull = weight * (part["label"].to_numpy() - chance)
            cells = at[:, None] * dim + np.arange(dim)
            pulls += np.bincount(cells.ravel(), (near * pull[:, None]).ravel(), len(pulls))
            bend += np.bincount(at, weight * np.einsum("ij,ij->i", near, near), len(ids))
            seen[at] = True
        used = np.flatnonzero(seen)
        offsets = pa.array(np.arange(len(used) + 1, dtype=np.int32) * dim)
        pulls = pa.ListArray.from_arrays(offsets, pa.array(pulls.reshape(-1, dim)[used].ravel()))
        return pa.table({"idx": pa.array(ids[used], pa.int64()), "pull": pulls, "bend": bend[used]})

    return fn


def _improved(blocks: DataFrame, grid: tuple[int, int], users: DataFrame, items: DataFrame, own: str, dim: int, reg: float) -> DataFrame:
    """The ``own`` vectors ("user" or "item") after one step that cannot raise their loss.

    The logistic loss of one vector bends by at most a quarter of the squared
    lengths of the vectors it meets, so a gradient step divided by that sum
    never overshoots, whatever the number of examples. Vectors travel to the
    blocks of examples and sums come back; the examples stay where they are.
    """
    by_user, by_item = grid
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    vector = lambda name: [F.lit(own == name).alias("own"), F.col("idx").cast("bigint").alias("idx"), "features"]
    sent = users.select(_part("idx", by_user).alias("_a"), every(by_item).alias("_b"), *vector("user")).unionByName(
        items.select(every(by_user).alias("_a"), _part("idx", by_item).alias("_b"), *vector("item")))
    sent = sent.select((F.col("_a") * by_item + F.col("_b")).alias("block"), "own", "idx", "features")
    sums = blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        _pulls_fn(own, "item" if own == "user" else "user", dim), "idx BIGINT, pull ARRAY<DOUBLE>, bend DOUBLE")
    sums = sums.groupBy("idx").agg(
        F.array(*[F.sum(F.col("pull")[k]) for k in range(dim)]).alias("_pull"), (F.sum("bend") / 4 + reg).alias("_bend"))
    moved = F.zip_with("features", "_pull", lambda x, pull: x + (pull - reg * x) / F.col("_bend"))
    return (users if own == "user" else items).join(sums, "idx").select("idx", moved.alias("features"))


def logistic_loss(examples: DataFrame, users: DataFrame, games: DataFrame, user: str = "user_idx", item: str = "game_idx") -> float:
    """Mean log loss of the pair classifier over weighted examples."""
    scored = examples.join(users.select(F.col("idx").alias(user), F.col("features").alias("_p")), user).join(
        games.select(F.col("idx").alias(item), F.col("features").alias("_q")), item
    )
    loss = F.log1p(F.exp(F.when(F.col("label") > 0, -dot("_p", "_q")).otherwise(dot("_p", "_q"))))
    return scored.agg(F.sum(F.col("weight") * loss) / F.sum("weight")).first()[0]


def logistic_mf(
    examples: DataFrame, dim: int = 16, epochs: int = 5, reg: float = 1.0, seed: int = 42,
    user: str = "user_idx", item: str = "game_idx", on_epoch=None,
):
    """Factorised pair classifier: P(label=1 | u, i) = sigmoid(p_u . q_i).

    examples: (user, item, label, weight); those with a null are left out. An
    epoch improves the game vectors, then the user vectors. Users start with a
    common first value, so games learn their popularity first. Examples are dealt
    to blocks of users and items once and kept there on disk. Each epoch's tables
    are written to the shared checkpoint folder so the plan stays linear.
    ``on_epoch(epoch, users, games)`` may return True to stop. Returns (user
    factors, game factors) as (idx, features) tables.
    """
    spark = examples.sparkSession
    ex = materialize(examples.select(user, item, "label", "weight").dropna(), "lmf-examples")
    U = materialize(_first_factors(ex.select(user).distinct(), user, dim, seed, 1.0), "lmf-u")
    V = materialize(_first_factors(ex.select(item).distinct(), item, dim, seed + 1, 0.0), "lmf-v")
    grid = _grid(ex.count(), U.count(), V.count(), spark.sparkContext.defaultParallelism)
    blocks = ex.select(
        (_part(user, grid[0]) * grid[1] + _part(item, grid[1])).alias("block"), F.col(user).alias("user"), F.col(item).alias("item"),
        F.col("label").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"))
    # At least as many partitions as a shuffle makes, or the examples would be dealt anew in every step.
    partitions = max(4 * grid[0] * grid[1], int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = blocks.repartition(partitions, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
    try:
        for epoch in range(1, epochs + 1):
            V = materialize(_improved(blocks, grid, U, V, "item", dim, reg), "lmf-v")
            U = materialize(_improved(blocks, grid, U, V, "user", dim, reg), "lmf-u")
            if on_epoch is not None and on_epoch(epoch, U, V):
                break
    finally:
        blocks.unpersist()
    return U, V
