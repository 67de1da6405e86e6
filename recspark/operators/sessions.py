"""Gap-based sessions that stay parallel when one key owns a large share of rows.

A session of a key starts when a row comes ``gap`` seconds or more after the
previous row of that key. A plain ``lag`` window partitioned by key would send
all rows of a hot key to one task, so rows are windowed per (key, time
bucket) instead; the only cross-bucket facts needed (the last time of the
previous non-empty bucket and how many sessions start before a bucket) come
from a per-(key, bucket) summary, which has one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600, tie: str | None = None
) -> DataFrame:
    """Add ``session_id`` (0-based per key, in time order) to every row."""
    t = F.unix_micros(F.col(ts))
    order = [F.col("_t")] + ([F.col(tie)] if tie else [])
    rows = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    local = Window.partitionBy(key, "_b").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag("_t").over(local))
    # One row per (key, bucket): time span and the previous bucket's last time.
    buckets = rows.groupBy(key, "_b").agg(F.max("_t").alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(per_key))
    rows = rows.join(buckets.select(key, "_b", "_prev_last"), [key, "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    gap = F.lit(gap_seconds * 1_000_000)
    rows = rows.withColumn("_start", (prev.isNull() | ((F.col("_t") - prev) >= gap)).cast("int"))
    rows = rows.withColumn(
        "_local", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = rows.groupBy(key, "_b").agg(F.sum("_start").alias("_n_starts"))
    starts = starts.withColumn(
        "_before",
        F.coalesce(F.sum("_n_starts").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    rows = rows.join(starts.select(key, "_b", "_before"), [key, "_b"])
    return rows.withColumn("session_id", (F.col("_before") + F.col("_local") - 1).cast("long")).drop(
        "_t", "_b", "_prev", "_prev_last", "_start", "_local", "_before"
    )
