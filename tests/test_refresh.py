"""Saved models, vectors of new users, and the refresh of all serving tables."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from recspark.operators.factors import AlsParams, fit_als
from recspark.operators.foldin import fold_in, nonnegative_solution
from recspark.plans import lake, refresh, serving, training
from recspark.session import materialize
from recspark.sources.lake import current_path, read_current, replace_table


def test_nonnegative_solution_is_the_best_of_all_supports():
    draw = np.random.default_rng(3)
    for _ in range(200):
        root, b = draw.normal(size=(5, 5)), draw.normal(size=5)
        a = root @ root.T + 0.1 * np.eye(5)
        best = np.zeros(5)
        for free in map(list, itertools.chain.from_iterable(itertools.combinations(range(5), n) for n in range(1, 6))):
            x = np.zeros(5)
            x[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            if (x >= 0).all() and x @ a @ x / 2 - b @ x < best @ a @ best / 2 - b @ best:
                best = x
        assert np.allclose(nonnegative_solution(a, b), best, atol=1e-8)


def test_fold_in_gives_known_users_the_vectors_of_the_fit(spark, tiny):
    train = materialize(lake.gold_rows(spark, tiny).where("split = 'train'"), "train")
    params = AlsParams(rank=6, max_iter=4)
    model = fit_als(train, params)
    games = model.itemFactors.withColumnRenamed("id", "game_idx")
    ratings = train.select(F.col("user_idx").cast("string").alias("user_id"), "game_idx", F.col("confidence").alias("rating"))
    got = {r.user_id: r.features for r in fold_in(ratings, games, params.alpha, params.reg, item="game_idx").collect()}
    expected = {str(r.id): r.features for r in model.userFactors.collect() if str(r.id) in got}
    assert len(expected) == len(got) > 10
    for user, vector in expected.items():
        assert np.allclose(got[user], vector, atol=0.02)


def test_a_new_player_gets_the_same_list_alone_or_among_others(spark, tiny):
    owned = materialize(lake.owned_snapshots(spark, tiny), "owned")
    times = sorted(r[0] for r in owned.select("ingested_at").collect())
    since = times[len(times) // 3]
    vectors = refresh.saved_game_vectors(spark, tiny, since)
    rows = [tuple(r) for r in refresh.lists_of_new_players(owned, since, vectors).collect()]
    new = {r.steamid for r in owned.groupBy("steamid").agg(F.min("ingested_at").alias("t")).collect() if r.t > since}
    users = {r[0] for r in rows}
    assert users and users <= new
    one = min(users)
    alone = refresh.lists_of_new_players(owned.where(F.col("steamid") == one), since, vectors).collect()
    own = sorted(r for r in rows if r[0] == one)
    assert [x[:3] for x in own] == sorted(tuple(r)[:3] for r in alone)
    assert [x[1] for x in own] == list(range(1, len(own) + 1)) and [x[3] for x in own] == sorted((x[3] for x in own), reverse=True)
    named = {r[0] for r in owned.where(F.col("steamid") == one).select(F.explode("games.appid")).collect()}
    assert not named & {x[2] for x in own}


def test_refresh_repeats_without_a_fit_and_leaves_one_version(spark, tiny, monkeypatch):
    first = sorted(map(tuple, refresh.serving_refresh(spark, tiny).collect()))
    before = {name: current_path(spark, f"serving/{name}") for name, _ in first if name != "cache"}
    monkeypatch.setattr(refresh, "fit_als", None)  # a second fit would fail
    assert sorted(map(tuple, refresh.serving_refresh(spark, tiny).collect())) == first
    for name, path in before.items():
        assert current_path(spark, f"serving/{name}") != path and spark.read.parquet(path).isEmpty()
    found = dict(first)
    assert found["user_recommendations"] == serving.merged_recs(spark, tiny).count()
    assert found["games"] == lake.silver_games(spark, tiny).count() and found["cache"] > 0


def test_a_replaced_table_may_be_made_from_its_current_version(spark):
    for expected in (1, 2, 4):
        now = read_current(spark, "doubling")
        replace_table(spark.range(1) if now is None else now.union(now), "doubling")
        assert read_current(spark, "doubling").count() == expected


def test_games_that_got_another_number_do_not_stay_under_the_old_one(spark):
    table = lambda rows: spark.createDataFrame(rows, "game_idx int, steam_appid int, name string")
    state = table([(0, 10, "a"), (1, 20, "b"), (2, 30, "c")])
    changes = table([(1, 30, "C")])  # game 20 is gone, so 30 moved up; game 10 has no details this time
    index = spark.createDataFrame([(0, 10), (1, 30)], "game_idx int, steam_appid int")
    got = training.upserted_games(state, changes, index)
    assert sorted(map(tuple, got.collect())) == [(0, 10, "a"), (1, 30, "C")]


def test_only_users_whose_lists_differ_are_stale(spark):
    lists = lambda rows: spark.createDataFrame(rows, "user_id string, rank int")
    before, after = lists([("a", 1), ("b", 1), ("c", 1)]), lists([("a", 1), ("b", 2), ("d", 1)])
    assert sorted(r[0] for r in refresh.changed_users(before, after).collect()) == ["b", "c", "d"]
    assert refresh.changed_users(None, after).count() == 0
