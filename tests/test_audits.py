"""As-of matching and the checks of published lists built on it."""

import random
from datetime import datetime, timedelta

import pytest

from recspark.operators.asof import nearest_event
from recspark.plans.audits import list_faults_of, uptake_of
from recspark.sources.feeds import players_to_ingest
from recspark.sources.tables import CRAWL_PAGES, OWNED_GAMES, REC_UPDATES

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("forward", [True, False])
def test_nearest_event_equals_a_scan(spark, forward):
    draw = random.Random(5)
    moment = lambda: START + timedelta(hours=draw.randint(0, 2000))
    points = [("hot" if k % 3 else f"u{k % 7}", moment()) for k in range(300)] + [(None, START), ("u1", None), ("alone", START)]
    events = [("hot" if k % 3 else f"u{k % 5}", moment()) for k in range(60)] + [(None, START), ("u1", None)]
    got = nearest_event(
        spark.createDataFrame(points, "k string, at timestamp"), spark.createDataFrame(events, "k string, seen timestamp"),
        "k", "at", "seen", forward, bucket_seconds=86_400 * 5)
    expected = set()
    for key, at in points:
        times = [t for k, t in events if key and at and t and k == key and (t >= at if forward else t <= at)]
        if times:
            expected.add((key, at, min(times) if forward else max(times)))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def snapshot(user, day, games):
    games = None if games is None else [(appid, None, minutes, recent, None) for appid, minutes, recent in games]
    return (user, 0, games, START + timedelta(days=day))


def entry(user, rank, game, version="v1", day=10):
    return (user, rank, game, 0.5, version, START + timedelta(days=day))


def test_uptake_counts_the_first_snapshot_two_weeks_later(spark):
    snapshots = [
        snapshot("ann", 23, [(1, 50, 50)]), snapshot("ann", 24, [(1, 50, 0)]), snapshot("ann", 24, [(1, 60, 5)]), snapshot("ann", 90, [(2, 9, 9)]),
        snapshot("bob", 24, None), snapshot("bob", 30, []), snapshot("eve", 23, [(1, 1, 1)]), snapshot(None, 30, [(1, 1, 1)]),
    ]
    updates = [entry(u, rank, rank) for u in ("ann", "bob", "eve") for rank in (1, 2)]
    got = uptake_of(spark.createDataFrame(updates + updates[:3], REC_UPDATES), spark.createDataFrame(snapshots * 2, OWNED_GAMES))
    assert sorted(map(tuple, got.collect())) == [("v1", 1, 2, 1, 0.5), ("v1", 2, 2, 0, 0.0)]


def test_faults_of_published_lists(spark):
    snapshots = [snapshot("ann", 5, [(1, 0, None)]), snapshot("ann", 10, [(2, 0, None)]), snapshot("ann", 10, [(3, 0, None)]),
                 snapshot("ann", 11, [(4, 0, None)]), snapshot("bob", 10, None)]
    updates = [entry("ann", r, g) for r, g in enumerate([1, 2, 3, 4, 9, 4, 4], 1)] + [entry("bob", 1, 1), entry("ann", 3, 4, "v2")]
    games = spark.createDataFrame([(g,) for g in (1, 2, 3, 4, 4)], "steam_appid bigint")
    got = list_faults_of(spark.createDataFrame(updates * 2, REC_UPDATES), spark.createDataFrame(snapshots, OWNED_GAMES), games)
    assert sorted((r.user_id, r.model_version, r["rank"], r.fault) for r in got.collect()) == [
        ("ann", "v1", 2, "owned"), ("ann", "v1", 3, "owned"), ("ann", "v1", 5, "unknown_game"), ("ann", "v1", 6, "repeated"), ("ann", "v1", 7, "repeated")]


def test_players_to_ingest(spark):
    a, b, c = ("7656119800000000" + x for x in "123")
    link = "<a href='/profiles/{}'>x</a>"
    pages = [(1, "", START, link.format(a) * 2 + link.format(b)), (2, "", START, link.format(a) + link.format(c + "9")), (3, "", START, "")]
    requests = spark.createDataFrame([(a, "r1"), (a, "r1"), (c, "r2"), (c, "r3"), ("probe", "r4"), (c + "\n", "r5"), (None, "r6")], "user_id string, request_id string")
    got = players_to_ingest(spark.createDataFrame(pages, CRAWL_PAGES), requests, spark.createDataFrame([(b,), (None,)], "steamid string"))
    assert sorted(map(tuple, got.collect())) == [(a, 2, 1), (c, 0, 2)]
