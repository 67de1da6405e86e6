"""Operators checked against brute-force computations on small frames built here (odd rows included)."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from recspark.functions import text
from recspark.operators.core import dense_index, latest_per_key, top_k
from recspark.operators.sessions import assign_sessions
from recspark.operators.splits import most_played_split, recency_split, validate_fractions


def test_dense_index_orders_by_code_point(spark):
    keys = ["b", "a", "Z", "é", "aa", "", "41000000000000003", "410"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    got = {r["k"]: r["i"] for r in dense_index(df, ["k"], "i", num_partitions=3).collect()}
    expected = {k: i for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_latest_per_key_takes_greatest_order(spark):
    rows = [("u", 1, "a"), ("u", 3, "b"), ("u", 2, "c"), ("v", 5, None), ("v", 4, "x")]
    df = spark.createDataFrame(rows, "k STRING, t INT, v STRING")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"u": (3, "b"), "v": (5, None)}


def test_top_k_numbers_rows_within_groups(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 2.0), ("b", 1.0)], "g STRING, s DOUBLE")
    got = sorted((r["g"], r["rank"], r["s"]) for r in top_k(df, ["g"], [F.col("s").desc()], 2).collect())
    assert got == [("a", 1, 3.0), ("a", 2, 2.0), ("b", 1, 1.0)]


def test_fractions_are_validated():
    for bad in ((0.0, 0.1), (0.1, 1.0), (0.5, 0.5), (-0.1, 0.2)):
        with pytest.raises(ValueError):
            validate_fractions(*bad)


def test_recency_split_cut_points(spark):
    rows = []
    for user, n in ((0, 1), (1, 5), (2, 10), (3, 11)):
        rows += [(user, g, n - g) for g in range(n)]
    df = spark.createDataFrame(rows, "u INT, g INT, t INT")
    out = recency_split(df, "u", [F.col("t").desc(), F.col("g").asc()]).collect()
    counts = defaultdict(lambda: defaultdict(int))
    for r in out:
        counts[r["u"]][r["split"]] += 1
    assert dict(counts[0]) == {"test": 1}
    assert dict(counts[1]) == {"test": 1, "train": 4}
    assert dict(counts[2]) == {"test": 1, "val": 1, "train": 8}
    assert dict(counts[3]) == {"test": 2, "val": 1, "train": 8}


def test_most_played_split_rules(spark):
    rows = []
    for user, n in ((0, 2), (1, 3), (2, 10), (3, 25)):
        rows += [(user, g, float(g)) for g in range(n)]
    df = spark.createDataFrame(rows, "u INT, g INT, h DOUBLE")
    out = most_played_split(df, "u", "g", "h").collect()
    by = defaultdict(dict)
    for r in out:
        by[r["u"]][r["g"]] = r["split"]
    assert set(by[0].values()) == {"train"}
    assert by[1] == {0: "train", 1: "val", 2: "test"}
    assert [by[2][g] for g in (9, 8, 7)] == ["test", "val", "train"]
    # n = 25: round_half_even(2.5) = 2 test, 2 val.
    assert [by[3][g] for g in range(20, 25)] == ["train", "val", "val", "test", "test"]


def test_price_and_year_parsing(spark):
    # Made-up catalogue texts for the parsing rules.
    rows = [
        ("19.99", "2024-08-12"), ("Free to Play", "Coming soon"), ("Starting at $4.99", "Jan 7, 2011"),
        ("Third-party", "build 1024 of 1979"), (None, None), ("Play for Free!", "Q3 2029"), ("0.99", "Mar 9, 1980"),
    ]
    df = spark.createDataFrame(rows, "p STRING, d STRING")
    got = [(r[0], r[1]) for r in df.select(text.parse_price("p"), text.release_year("d")).collect()]
    assert got == [(19.99, 2024), (0.0, None), (4.99, 2011), (None, None), (None, None), (0.0, None), (0.99, 1980)]


def _brute_topk(q, items, k, exclude=None):
    out = {}
    for qid, qv in q.items():
        scores = [(float(np.dot(qv, iv)), iid) for iid, iv in items.items() if not exclude or iid not in exclude.get(qid, ())]
        scores.sort(key=lambda s: (-s[0], s[1]))
        out[qid] = [iid for _, iid in scores[:k]]
    return out


def test_sessions_match_sequential_scan(spark):
    rng = random.Random(11)
    start = datetime(2026, 1, 1)
    rows = []
    for user, n in (("hot", 300), ("a", 20), ("b", 1)):
        t = start
        for i in range(n):
            t += timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90]))
            rows.append((user, t, f"{user}-{i}"))
    df = spark.createDataFrame(rows, "user_id STRING, ts TIMESTAMP, rid STRING")
    got = {(r["user_id"], r["rid"]): r["session_id"] for r in assign_sessions(df, "user_id", "ts", 1800, tie="rid").collect()}
    expected = {}
    for user in ("hot", "a", "b"):
        seq = sorted((t, rid) for u, t, rid in rows if u == user)
        sid, prev = -1, None
        for t, rid in seq:
            if prev is None or (t - prev).total_seconds() >= 1800:
                sid += 1
            expected[(user, rid)] = sid
            prev = t
    assert got == expected
