"""Chains of events in which each one decides which later one counts next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.operators.asof import nearest_event
from recspark.operators.sessions import assign_sessions
from recspark.session import materialize


def renewal_times(requests: DataFrame, key: str, at: str, ttl_seconds: int) -> DataFrame:
    """Distinct (``key``, ``at``) at which an entry that lives ``ttl_seconds`` is written anew.

    The first request of a key writes an entry, and so does the first one at or
    after each expiry. Every time is linked to the one that would follow if it
    wrote. The links are followed from the requests that surely write, those
    after a pause of ``ttl_seconds`` or more. Each round doubles the links'
    length, so a chain of a million renewals takes twenty rounds, spread over
    the cluster even if all belong to one key.
    """
    times = materialize(requests.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct(), "request-times")
    reached = assign_sessions(times, key, at, ttl_seconds).groupBy(key, "session_id").agg(F.min(at).alias(at)).select(key, at)
    reached = materialize(reached, "renewals")
    life = F.make_dt_interval(secs=F.lit(ttl_seconds))
    follower = nearest_event(
        times.select(key, (F.col(at) + life).alias("_due")), times.select(key, F.col(at).alias("_next")), key, "_due", "_next", forward=True)
    links = follower.select(key, (F.col("_due") - life).alias(at), "_next")
    links = materialize(links.join(reached.select(key, F.col(at).alias("_next")), [key, "_next"], "left_anti").select(key, at, "_next"), "renewal-links")
    while not links.isEmpty():
        found = reached.join(links, [key, at]).select(key, F.col("_next").alias(at))
        reached = materialize(reached.unionByName(found).distinct(), "renewals")
        onward = links.select(key, F.col(at).alias("_next"), F.col("_next").alias("_far"))
        links = materialize(links.join(onward, [key, "_next"]).select(key, at, F.col("_far").alias("_next")), "renewal-links")
    return reached
