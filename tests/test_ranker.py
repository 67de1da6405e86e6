"""The boosted pairwise ranker, and the hybrid lists made with it."""

import random
import re
from recspark.plans import training


def test_known_games_leave_the_lists(spark):
    lists = spark.createDataFrame([(1, g, r) for r, g in enumerate([5, 6, 7, 8], 1)], "user_idx int, game_idx int, rank int")
    known = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, 6)], "user_idx int, game_idx int")
    assert sorted((r.game_idx, r["rank"]) for r in training.without_known(lists, known, 2).collect()) == [(6, 1), (8, 2)]


def test_hybrid_lists_beat_their_own_retrievers_on_test_rows(spark, data_root):
    rows = training.hybrid_training_run(spark, f"{data_root}/sf0.01").where("split = 'test' AND metric = 'ndcg'").collect()
    found = {r.model: r.value for r in rows}
    assert found["hybrid"] > max(found["als"], found["pair_scorer"])


def test_candidates_move_once_for_users_and_once_for_games(spark, capsys):
    rows = [(u, g, f"p{u}", 100 + g, 10 * g, "val" if g == u else "train") for u in range(4) for g in range(6) if (u + g) % 2 == 0]
    played = spark.createDataFrame(rows, "user_idx int, game_idx int, user_id string, steam_appid int, playtime_minutes int, split string")
    lists = spark.createDataFrame([(0, 0, 3.0), (0, 1, 2.0), (1, 5, 1.0), (9, 2, 4.0)], "user_idx int, game_idx int, score double")
    cohorts = spark.createDataFrame([("p0", 7), ("p2", 7), ("p1", 8)], "user_id string, cohort_id int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = training.ranker_features_of(played, lists, cohorts)
        found.explain("formatted")
        moves = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*als_score", capsys.readouterr().out)
        table = sorted((r.user_idx, r.game_idx, r.user_cluster, r.cluster_popularity, r.label) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert table == [(0, 0, 7, 1, 1), (0, 1, 7, 0, 0), (1, 5, 8, 1, 0), (9, 2, -1, 0, 0)]
    assert len(moves) == 2
