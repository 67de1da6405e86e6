"""Generic operators shared by the jobs: latest row per key, dense ids, top-K."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.session import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (ties: any one).

    Written as a ``max_by`` aggregate rather than a ranking window, so Spark
    combines partial maxima before the shuffle and a key holding a large share
    of the rows costs one partial row per task instead of one huge sort.
    """
    value_cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    if not value_cols:
        return df.select(*keys).distinct()
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_key).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def dense_index(
    keys: DataFrame,
    order: Sequence[str],
    out_col: str,
    num_partitions: int | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Attach a 0-based dense position of each row in ascending ``order``.

    Positions are counted as BIGINT; ``dtype`` is the type of the result. Id
    columns are INT, positions of log lines and the like need "bigint".

    ``keys`` must hold distinct rows. Instead of an unpartitioned
    ``row_number()`` window (one task for the whole key set), the keys are
    range-partitioned and sorted, each partition is tagged with its id and a
    within-partition position, the tagged table is written once to the shared
    checkpoint folder so both passes see the same layout, and per-partition offsets (one row per partition,
    bounded by the partition count) are added back.
    """
    spark = keys.sparkSession
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = list(keys.columns)
    tagged = (
        keys.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            *cols,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    tagged = materialize(tagged, "dense-index")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_offset") + F.col("_mid") - F.col("_base")).cast(dtype).alias(out_col)
    )


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    zero_based: bool = False,
) -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them.

    The filter is on ``row_number() <= k`` with a literal k, which Spark plans
    as a partial and a final window group limit, so only k rows per group and
    task reach the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= F.lit(k))
    rank = F.col("_rn") - 1 if zero_based else F.col("_rn")
    return ranked.withColumn(rank_col, rank.cast("int")).drop("_rn")


def round_half_even(c: Column) -> Column:
    """Round to the nearest integer, halves to even (as DOUBLE)."""
    return F.rint(c)
