"""Per-user hold-out splits, written as one window pass with a ``split`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validate_fractions(val_frac: float, test_frac: float) -> None:
    """Both fractions in (0, 1) and their sum below 1, else ``ValueError``."""
    for name, frac in (("val_frac", val_frac), ("test_frac", test_frac)):
        if not 0.0 < frac < 1.0:
            raise ValueError(f"{name} must lie in (0, 1), got {frac}")
    if val_frac + test_frac >= 1.0:
        raise ValueError(f"val_frac + test_frac must be below 1, got {val_frac + test_frac}")


def recency_split(
    df: DataFrame,
    user_col: str,
    order: Sequence[Column],
    val_frac: float = 0.1,
    test_frac: float = 0.1,
) -> DataFrame:
    """Newest rows of each user to test, the next ones to val, the rest to train.

    Rows are ranked rn = 1.. in ``order`` (newest first). With n rows,
    test_cut = max(1, ceil(n*test_frac)) and val_cut = max(1, ceil(n*(test_frac+val_frac))),
    both in double precision. Rank and count share one window sort.
    """
    validate_fractions(val_frac, test_frac)
    w = Window.partitionBy(user_col).orderBy(*order)
    whole = Window.partitionBy(user_col)
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(whole)
    test_cut = F.greatest(F.lit(1), F.ceil(n.cast("double") * F.lit(test_frac)))
    val_cut = F.greatest(F.lit(1), F.ceil(n.cast("double") * F.lit(test_frac + val_frac)))
    return (
        df.withColumn("_rn", rn)
        .withColumn("_test_cut", test_cut)
        .withColumn("_val_cut", val_cut)
        .withColumn(
            "split",
            F.when(F.col("_rn") <= F.col("_test_cut"), F.lit("test"))
            .when(F.col("_rn") <= F.col("_val_cut"), F.lit("val"))
            .otherwise(F.lit("train")),
        )
        .drop("_rn", "_test_cut", "_val_cut")
    )


def most_played_split(
    df: DataFrame,
    user_col: str,
    item_col: str,
    play_col: str,
    val_frac: float = 0.1,
    test_frac: float = 0.1,
    min_rows: int = 3,
) -> DataFrame:
    """Each user's most-played rows to test, the next ones to val, the rest to train.

    Rows are ordered by ``play_col`` ascending, then by the tie key
    user*1000003 + item. Users with fewer than ``min_rows`` rows are all train.
    n_test = max(1, round_half_even(n*test_frac)), n_val likewise; when they
    leave no train row, n_val = max(1, n - n_test - 1). The last n_test rows are
    test and the n_val before them val.
    """
    validate_fractions(val_frac, test_frac)
    tie = F.col(user_col).cast("long") * F.lit(1000003) + F.col(item_col).cast("long")
    w = Window.partitionBy(user_col).orderBy(F.col(play_col).asc(), tie.asc())
    whole = Window.partitionBy(user_col)
    n = F.col("_n")
    n_test = F.greatest(F.lit(1.0), F.rint(n.cast("double") * F.lit(test_frac)))
    n_val0 = F.greatest(F.lit(1.0), F.rint(n.cast("double") * F.lit(val_frac)))
    n_val = F.when(F.col("_nt") + n_val0 >= n, F.greatest(F.lit(1.0), n - F.col("_nt") - 1)).otherwise(n_val0)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_nt", n_test)
        .withColumn("_nv", n_val)
        .withColumn(
            "split",
            F.when(n < F.lit(min_rows), F.lit("train"))
            .when(F.col("_rn") > n - F.col("_nt"), F.lit("test"))
            .when(F.col("_rn") > n - F.col("_nt") - F.col("_nv"), F.lit("val"))
            .otherwise(F.lit("train")),
        )
        .drop("_rn", "_n", "_nt", "_nv")
    )
