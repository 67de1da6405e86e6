"""Vectors of new users from fixed game vectors, without fitting the model again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nonnegative_solution(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises x'Ax / 2 - b'x for a positive definite A.

    Values enter one at a time while that lowers the sum; those that would turn
    negative leave again. It ends with the exact solution on the values left.
    """
    x = np.zeros(len(b))
    free = np.zeros(len(b), bool)
    tolerance = 1e-10 * max(1.0, np.abs(b).max())
    while True:
        gain = np.where(free, -np.inf, b - a @ x)
        if gain.max() <= tolerance:
            return x
        new = gain.argmax()
        free[new] = True
        while True:
            target = np.zeros(len(b))
            target[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            if free[new] and x[new] == 0 and target[new] <= 0:  # the gain was a rounding error
                return x
            below = free & (target <= 0)
            if not below.any():
                x = target
                break
            step = (x[below] / (x[below] - target[below])).min()
            x = np.maximum(x + step * (target - x), 0)
            free &= ~(below & (x <= 1e-15))
            x[~free] = 0


def fold_in(ratings: DataFrame, games: DataFrame, alpha: float, reg: float, user: str = "user_id", item: str = "steam_appid") -> DataFrame:
    """Non-negative vector of each user that minimises the implicit-feedback loss while game vectors stay fixed.

    ``ratings`` (user, item, rating) may repeat a pair, and each row counts, as
    in the fit; ``games`` is (item, features). All games count as not preferred with weight
    1, rated ones as preferred with weight 1 + alpha * rating. Users without a
    rating above 0 for a game with a vector are absent. Returns (user, features).

    The sum over all games is one small matrix; a user then costs one small
    system, from no more rows than the user has.
    """
    size = games.select(F.size("features")).first()
    if size is None:
        return ratings.select(user, F.array().cast("array<double>").alias("features")).limit(0)
    size = size[0]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = np.array(batch["features"].tolist(), np.float64).reshape(-1, size)
            total += vectors.T @ vectors
        yield pd.DataFrame({"part": [total.ravel()]})

    # One row of size * size numbers per partition, added up by Spark.
    cells = games.select("features").mapInPandas(products, "part array<double>").select(F.posexplode("part").alias("cell", "value"))
    common = np.zeros(size * size)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        common[cell] = value
    common = common.reshape(size, size)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for rated in batch["rated"]:
                vectors = np.array([r["features"] for r in rated], np.float64)
                weights = alpha * np.array([r["rating"] for r in rated], np.float64)
                left = common + (vectors.T * weights) @ vectors + reg * len(rated) * np.eye(size)
                found.append(nonnegative_solution(left, vectors.T @ (1 + weights)))
            yield pd.DataFrame({user: batch[user], "features": found})

    rated = ratings.where("rating > 0").join(games, item).groupBy(user).agg(F.collect_list(F.struct("features", "rating")).alias("rated"))
    return rated.mapInPandas(solve, f"{user} string, features array<double>")
