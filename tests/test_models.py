"""Learned jobs checked by their laws (results are learned, so values are not fixed)."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from recspark.operators import factors
from recspark.plans import lake, training


def test_als_topk_laws(spark, tiny):
    top = training.als_topk(spark, tiny).collect()
    train = lake.gold_rows(spark, tiny).filter(F.col("split") == "train").select("user_idx", "game_idx").collect()
    owned = {(r["user_idx"], r["game_idx"]) for r in train}
    lists = defaultdict(list)
    for r in top:
        assert (r["user_idx"], r["game_idx"]) not in owned
        lists[r["user_idx"]].append((r["rank"], r["score"]))
    for entries in lists.values():
        entries.sort()
        assert len(entries) <= 10
        assert [rk for rk, _ in entries] == list(range(1, len(entries) + 1))
        assert all(a[1] >= b[1] - 1e-9 for a, b in zip(entries, entries[1:]))


def test_ranker_user_split_keeps_users_whole(spark, tiny):
    rows = training.ranker_user_split(spark, tiny).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r["user_idx"]].add(r["group"])
    assert all(len(g) == 1 for g in groups.values())


def test_feature_importances_sum_to_one(spark, tiny):
    rows = training.ranker_feature_importance(spark, tiny).collect()
    total = sum(r["importance"] for r in rows)
    assert len(rows) == 5 and all(r["importance"] >= 0 for r in rows)
    assert total == 0 or abs(total - 1) < 1e-6


def test_grid_search_reports_every_configuration_and_its_best(spark, tiny):
    configs = [factors.AlsParams(rank=4, max_iter=2, reg=reg, alpha=alpha) for reg in (0.01, 5.0) for alpha in (1.0, 20.0)]
    rows = training.als_grid_search(spark, tiny, configs).collect()
    assert {(r["rank"], r.reg, r.alpha, r.max_iter) for r in rows} == {(c.rank, c.reg, c.alpha, c.max_iter) for c in configs}
    assert [r.rmse for r in rows if r.chosen] == [min(r.rmse for r in rows)]


def test_pair_scorer_step_equals_the_plain_gradient(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = [(int(u), int(i), float(y), 1.0 + float(y)) for u, i, y in zip(draw.integers(0, 9, 300), draw.integers(0, 7, 300), draw.integers(0, 2, 300))]
    examples = spark.createDataFrame([*rows, (1, None, 1.0, 1.0)], "user_idx INT, game_idx INT, label DOUBLE, weight DOUBLE")
    monkeypatch.setattr(factors, "EXAMPLES_PER_BLOCK", 40)
    history = []
    factors.logistic_mf(examples, dim=3, epochs=2, on_epoch=lambda _, *tables: history.append([{r.idx: np.array(r.features) for r in t.collect()} for t in tables]))
    (users, games), (_, found) = history
    for game, vector in games.items():
        met = [(users[u], y, w) for u, i, y, w in rows if i == game]
        pull = sum(w * (y - 1 / (1 + np.exp(-vector @ p))) * p for p, y, w in met)
        assert np.allclose(found[game], vector + (pull - vector) / (sum(w * p @ p for p, _, w in met) / 4 + 1), atol=1e-6)


def test_vectors_travel_in_proportion_to_the_examples():
    per_example = []
    for size in (1, 10):
        n, users, games = 10**7 * size, 10**5 * size, 10**4 * size
        by_user, by_item = factors._grid(n, users, games, 12)
        per_example.append((users * by_item + games * by_user) / n)
        assert by_user * by_item * factors.EXAMPLES_PER_BLOCK >= n
    assert per_example[1] <= per_example[0] < 0.05
