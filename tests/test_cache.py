"""Cached recommendation lists: reading, expiry, invalidation."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from recspark.plans.serving import CACHE_TABLE, cached_cascade_of, cached_lists, invalidate_cached, payloads_of
from recspark.session import run_dir
from recspark.sources.lake import publish_table
from recspark.sources.tables import ROUTE_RECOMMENDATIONS

START = datetime(2024, 5, 1)


def test_cached_lists_are_read_until_they_expire_or_are_invalidated(spark):
    recs = [("ann", 2, 20, 0.5), ("ann", 1, 10, 0.75), ("bob", 1, 30, 0.25)]
    payloads = payloads_of(spark.createDataFrame(recs, "user_id STRING, rank INT, steam_appid BIGINT, score DOUBLE"))
    entries = payloads.withColumn("expires_at", F.when(F.col("user_id") == "ann", F.lit("2024-05-01 12:15:00")).otherwise("2024-05-01 12:30:00").cast("timestamp"))
    publish_table(entries, CACHE_TABLE, f"{run_dir(spark, 'cache')}/entries")

    read = lambda minute: sorted(map(tuple, cached_lists(spark, datetime(2024, 5, 1, 12, minute)).collect()))
    assert read(14) == [("ann", 1, 10, 0.75), ("ann", 2, 20, 0.5), ("bob", 1, 30, 0.25)]
    assert read(15) == [("bob", 1, 30, 0.25)]

    left = invalidate_cached(spark, spark.createDataFrame([("bob",), ("eve",)], "user_id STRING"))
    assert [r.user_id for r in left.collect()] == ["ann"]
    assert read(14) == [("ann", 1, 10, 0.75), ("ann", 2, 20, 0.5)]


def test_requests_are_served_as_one_after_another(spark):
    draw = random.Random(11)
    users = ["hot"] * 400 + ["calm"] * 20 + ["new"] * 20
    log = [(f"r{k:04d}", user, START + timedelta(seconds=draw.randint(0, 60_000) // 60 * 60)) for k, user in enumerate(users)]
    rows = [(r, u, t, ROUTE_RECOMMENDATIONS) for r, u, t in log + log[:50]] + [("x", None, START, ROUTE_RECOMMENDATIONS), ("y", "hot", START, "/global")]
    answers = [(u, p, 10 * p, 1.0 / p, "global_fallback" if u == "new" else "personal") for u in ("hot", "calm", "new") for p in (2, 1)]
    got = cached_cascade_of(
        spark.createDataFrame(rows, "request_id string, user_id string, ts timestamp, route string"),
        spark.createDataFrame(answers, "user_id string, position int, steam_appid bigint, score double, served_from string"), ttl=900).collect()
    expires, expected = {}, {}
    for request, user, ts in sorted(log, key=lambda r: (r[2], r[0])):
        if user == "new":
            expected[request] = "global_fallback"
        elif ts < expires.get(user, START):
            expected[request] = "cache"
        else:
            expected[request], expires[user] = "personal", ts + timedelta(seconds=900)
    assert {r.request_id: r.served_from for r in got} == expected and len(got) == len(expected)
    assert all([tuple(g) for g in r.games] == [(10, 1.0), (20, 0.5)] for r in got)
