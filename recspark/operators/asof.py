"""As-of matching: for every point in time the nearest event of its key before or after it.

Points and events are put on one timeline per key, so no point meets more than
its own event. Timelines are cut into time buckets; what lies beyond a bucket
comes from a summary with one row per key and bucket. A key with a large share
of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_event(
    points: DataFrame, events: DataFrame, key: str, at: str, event_at: str, forward: bool, bucket_seconds: int = 7 * 86_400
) -> DataFrame:
    """Distinct (``key``, ``at``) of ``points``, each with the time ``event_at`` of its nearest event.

    ``forward``: the first event at or after the point, else the last one at or
    before it. Points without such an event, or with a null key or time, are
    absent. Events are told apart by their times only: join their rows on
    ``key`` and ``event_at``, and rows that share a time all match.
    """
    sides = [(points, at, F.lit(None).cast("timestamp"), F.lit(True)), (events, event_at, F.col(event_at), F.lit(False))]
    line = None
    for rows, time, event, is_point in sides:
        part = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(time).alias("_t"), event.alias("_event"), is_point.alias("_point")
        ).distinct()
        line = part if line is None else line.unionByName(part)
    line = line.withColumn("_bucket", F.floor(F.unix_seconds("_t") / bucket_seconds))
    towards = (lambda c: F.col(c).desc()) if forward else (lambda c: F.col(c).asc())
    nearest = F.min if forward else F.max
    buckets = line.groupBy("_key", "_bucket").agg(nearest("_event").alias("_edge"))
    # The window runs away from the event sought, so the last one seen that way is the nearest.
    others = Window.partitionBy("_key").orderBy(towards("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_key", "_bucket", nearest("_edge").over(others).alias("_beyond"))
    own = Window.partitionBy("_key", "_bucket").orderBy(towards("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_own", nearest("_event").over(own)).where("_point").join(buckets, ["_key", "_bucket"])
    return found.select(
        F.col("_key").alias(key), F.col("_t").alias(at), F.coalesce("_own", "_beyond").alias(event_at)
    ).where(F.col(event_at).isNotNull())
