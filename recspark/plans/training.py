"""Training jobs: factorisation, cohorts, vectors, candidates, ranker, learned retrievers.

Everything trains on the gold split of the ownership data (or the content data
set for the content model) and reads and writes DataFrames only; models are
saved with MLlib writers under the lake root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.vectors import resize
from recspark.operators import factors as FX
from recspark.operators import metrics as M
from recspark.operators import ranking as RK
from recspark.operators.core import top_k
from recspark.operators.retrieval import cooccurrence_topk as cooc_topk
from recspark.operators.retrieval import popularity_topk
from recspark.plans.lake import gold_rows, silver_games_of, silver_layer
from recspark.plans.serving import cohort_popularity_of, cohorts
from recspark.session import materialize, run_dir
from recspark.sources.feeds import parse_app_details
from recspark.sources.lake import publish_table, read_current, write_table
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)

DEPTH = 50  # entries of the lists that are compared, so that known games can be taken out


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(gold_rows(spark, data_dir), "gold")


def _train(g: DataFrame) -> DataFrame:
    return g.filter(F.col("split") == "train")


def _factors(spark: SparkSession, data_dir: str, params: FX.AlsParams | None = None):
    g = gold(spark, data_dir)
    model = FX.fit_als(_train(g), params or FX.AlsParams())
    rows = materialize(FX.factor_rows(model), "als-factors")
    return g, model, rows


def _split_factors(rows: DataFrame):
    return rows.filter(F.col("entity") == "user"), rows.filter(F.col("entity") == "game")


# ---------------------------------------------------------------- factorisation


def als_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factors(spark, data_dir)[2]


def als_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g, _, rows = _factors(spark, data_dir)
    users, games = _split_factors(rows)
    return FX.vector_topk(users, games, FX.known_items(_train(g)), k)


def factor_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    g, _, rows = _factors(spark, data_dir)
    users, games = _split_factors(rows)
    pairs = g.filter(F.col("split") == "val").select("user_idx", "game_idx").distinct()
    return FX.pair_scores(pairs, users, games)


def implicit_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    g, _, rows = _factors(spark, data_dir)
    users, games = _split_factors(rows)
    val = g.filter(F.col("split") == "val").select("user_idx", "game_idx", "confidence")
    scores = FX.pair_scores(val.select("user_idx", "game_idx").distinct(), users, games)
    return FX.rmse_of(val.join(scores, ["user_idx", "game_idx"]))


def als_grid_search(spark: SparkSession, data_dir: str, configs: list[FX.AlsParams] | None = None) -> DataFrame:
    """Per-configuration mean fold RMSE, the best one marked; the chosen model is refit and saved."""
    g = gold(spark, data_dir)
    results, best = FX.grid_search(_train(g), configs or FX.ALS_GRID)
    out = run_dir(spark, "als_grid")
    FX.fit_als(_train(g), best).write().overwrite().save(f"{out}/model")
    rows = [(p.rank, float(p.reg), float(p.alpha), p.max_iter, float(r), p == best) for p, r in results]
    table = spark.createDataFrame(rows, "rank INT, reg DOUBLE, alpha DOUBLE, max_iter INT, rmse DOUBLE, chosen BOOLEAN")
    return write_table(table, f"{out}/runs")


def vector_topk(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    g, _, rows = _factors(spark, data_dir)
    users, games = _split_factors(rows)
    return FX.vector_topk(users, games, FX.known_items(_train(g)), k, zero_based=True)


# ---------------------------------------------------------------- cohorts and vectors


def user_cohort_kmeans(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    _, _, rows = _factors(spark, data_dir)
    users, _ = _split_factors(rows)
    model, assigned = FX.fit_kmeans(users, k=k)
    out = run_dir(spark, "cohorts")
    model.write().overwrite().save(f"{out}/kmeans")
    table = assigned.select(F.col("idx").alias("user_idx"), F.col("cluster").alias("user_cluster"))
    return write_table(table, f"{out}/user_cohorts")


def indexed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of the games that have an index."""
    layer = silver_layer(spark, data_dir)
    details = parse_app_details(read_table(spark, data_dir, "app_details")).details
    return silver_games_of(details, layer.game_index).filter(F.col("game_idx").isNotNull() & F.col("steam_appid").isNotNull())


def published_vectors(spark: SparkSession, data_dir: str, dim: int = 64) -> DataFrame:
    _, _, rows = _factors(spark, data_dir)
    _, games = _split_factors(rows)
    return indexed_games(spark, data_dir).join(games.select(F.col("idx").alias("game_idx"), "features"), "game_idx").select(
        "game_idx", F.col("steam_appid").cast("bigint"), resize("features", dim).alias("embedding")
    )


def publish_game_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the indexed games on game_idx and replace the published vectors."""
    out = run_dir(spark, "vectors")
    games = upserted_games(read_current(spark, "indexed_games"), indexed_games(spark, data_dir), silver_layer(spark, data_dir).game_index)
    publish_table(games, "indexed_games", f"{out}/indexed_games")
    return publish_table(published_vectors(spark, data_dir), "game_embeddings", f"{out}/game_embeddings")


def upserted(state: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """``changes``, and the rows of ``state`` whose key they do not hold."""
    if state is None:
        return changes
    return changes.unionByName(state.join(changes.select(key), key, "left_anti"))


def upserted_games(state: DataFrame | None, changes: DataFrame, index: DataFrame) -> DataFrame:
    """``changes`` upserted into ``state`` on game_idx, where ``index`` (game_idx, steam_appid) is the present numbering.

    Games are numbered anew whenever the catalogue changes. A row of ``state``
    stays only if its number still belongs to the same game.
    """
    if state is not None:
        state = state.join(index.select("game_idx", F.col("steam_appid").cast(state.schema["steam_appid"].dataType)), ["game_idx", "steam_appid"], "left_semi")
        state = state.select(changes.columns)
    return upserted(state, changes, "game_idx")


# ---------------------------------------------------------------- popularity features


def game_global_popularity_of(train: DataFrame) -> DataFrame:
    return train.groupBy("game_idx").agg(F.log1p(F.sum(F.col("playtime_minutes").cast("double"))).alias("log_global_popularity"))


def user_play_volume_of(train: DataFrame) -> DataFrame:
    return train.groupBy("user_idx").agg(F.log1p(F.sum(F.col("playtime_minutes").cast("double"))).alias("log_playtime_user"))


def game_global_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_global_popularity_of(_train(gold_rows(spark, data_dir)))


def user_play_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_play_volume_of(_train(gold_rows(spark, data_dir)))


# ---------------------------------------------------------------- candidates and ranker


def candidate_union_of(first: DataFrame, second: DataFrame, k_first: int, k_second: int) -> DataFrame:
    """Union of two candidate lists per user; on overlap the first source's score wins.

    first/second: (user_idx, game_idx, score, rank 0-based). Absent ranks
    default to the list length; flags tell which retriever proposed the game.
    """
    a = first.select("user_idx", "game_idx", F.col("score").alias("_s1"), F.col("rank").alias("_r1"))
    b = second.select("user_idx", "game_idx", F.col("score").alias("_s2"), F.col("rank").alias("_r2"))
    u = a.join(b, ["user_idx", "game_idx"], "full_outer")
    return u.select(
        "user_idx", "game_idx",
        F.coalesce("_s1", "_s2").alias("score"),
        F.when(F.col("_s1").isNotNull(), "first").otherwise("second").alias("source"),
        F.col("_r1").isNotNull().cast("int").alias("source_first"),
        F.col("_r2").isNotNull().cast("int").alias("source_second"),
        F.coalesce("_r1", F.lit(k_first)).cast("int").alias("first_rank"),
        F.coalesce("_r2", F.lit(k_second)).cast("int").alias("second_rank"),
        F.col("_s2").alias("second_score"),
    )


def candidate_union(spark: SparkSession, data_dir: str, k_first: int = 150, k_second: int = 50) -> DataFrame:
    g, _, rows = _factors(spark, data_dir)
    users, games = _split_factors(rows)
    train = _train(g)
    als = FX.vector_topk(users, games, FX.known_items(train), k_first, zero_based=True)
    co = cooc_topk(train, k_second, True, "user_idx", "game_idx").withColumn("rank", F.col("rank") - 1)
    return candidate_union_of(als, co, k_first, k_second)


def ranker_features_of(g: DataFrame, candidates: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Candidate rows with retriever score, cohort, popularity features and the val label.

    Candidates outnumber everything else, so they are moved once, to what is
    known of their user. The candidate games are few; what is known of a game,
    its popularity in every cohort included, is one row.
    """
    train = _train(g)
    candidates = materialize(candidates.select("user_idx", "game_idx", F.col("score").cast("double").alias("als_score")), "ranker-candidates")
    users = g.select("user_idx", "user_id").distinct()
    games = g.select("game_idx", "steam_appid").distinct().join(candidates.select("game_idx").distinct(), "game_idx", "left_semi")
    cohort_of = users.join(user_cohorts, "user_id").select("user_idx", "cohort_id")
    liked = g.filter(F.col("split") == "val").groupBy("user_idx").agg(F.collect_set("game_idx").alias("_liked"))
    by_user = users.select("user_idx").distinct().join(cohort_of, "user_idx", "left").join(
        user_play_volume_of(train), "user_idx", "left").join(liked, "user_idx", "left")
    cpop = cohort_popularity_of(train, user_cohorts).groupBy("steam_appid").agg(
        F.collect_list(F.struct("cohort_id", "cluster_popularity")).alias("_cohorts"))
    by_game = materialize(games.join(cpop, "steam_appid", "left").join(game_global_popularity_of(train), "game_idx", "left").select(
        "game_idx", "log_global_popularity", "_cohorts"), "ranker-games")
    rows = candidates.join(by_user, "user_idx", "left").join(by_game, "game_idx", "left").withColumns({
        "cluster_popularity": F.get(F.filter("_cohorts", lambda c: c["cohort_id"] == F.col("cohort_id")), F.lit(0))["cluster_popularity"],
        "_l": F.array_contains("_liked", F.col("game_idx")).cast("int"),
    })
    return rows.select(
        "user_idx", "game_idx", "als_score",
        F.coalesce("cohort_id", F.lit(-1)).cast("int").alias("user_cluster"),
        F.coalesce("cluster_popularity", F.lit(0)).cast("bigint").alias("cluster_popularity"),
        F.coalesce("log_playtime_user", F.lit(0.0)).alias("log_playtime_user"),
        F.coalesce("log_global_popularity", F.lit(0.0)).alias("log_global_popularity"),
        F.coalesce("_l", F.lit(0)).cast("int").alias("label"),
    )


def hybrid_features_of(g: DataFrame, candidates: DataFrame, users: DataFrame, games: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Ranker rows of a candidate union, all scored by the same factors.

    ``als_score`` is the product of the user and game vectors whichever
    retriever proposed the game (0 where one has no vector). Flags, ranks and
    the second retriever's score (0 where it did not propose the game) are kept.
    """
    pairs = candidates.select("user_idx", "game_idx")
    scored = pairs.join(FX.pair_scores(pairs, users, games), ["user_idx", "game_idx"], "left").na.fill(0.0, ["score"])
    proposed = candidates.select("user_idx", "game_idx", *RK.PROPOSAL_FEATURES).na.fill(0.0, ["second_score"])
    return ranker_features_of(g, scored, user_cohorts).join(proposed, ["user_idx", "game_idx"])


def ranker_rows(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    g = gold(spark, data_dir)
    cands = cooc_topk(_train(g), k, True, "user_idx", "game_idx")
    return materialize(ranker_features_of(g, cands, cohorts(spark, data_dir)), "ranker-rows")


def ranker_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranker_rows(spark, data_dir)


def ranker_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return RK.user_groups(ranker_rows(spark, data_dir)).select("user_idx", "game_idx", "group")


def ranker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RK.within_user_pairs(ranker_rows(spark, data_dir))


def _fitted_pointwise(spark: SparkSession, data_dir: str):
    rows = RK.user_groups(ranker_rows(spark, data_dir))
    model = RK.fit_pointwise(rows.filter(F.col("group") == "train"))
    return rows, model


def pointwise_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _fitted_pointwise(spark, data_dir)
    held = rows.filter(F.col("group") == "holdout")
    return RK.score_pointwise(model, held).select("user_idx", "game_idx", "label", "ranker_score")


def pairwise_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = RK.user_groups(ranker_rows(spark, data_dir))
    model = RK.fit_pairwise(RK.within_user_pairs(rows.filter(F.col("group") == "train")))
    return RK.score_pairwise(model, rows).select("user_idx", "game_idx", "group", "label", "ranker_score")


def hybrid_rerank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rows, model = _fitted_pointwise(spark, data_dir)
    return RK.rerank(RK.score_pointwise(model, rows), k)


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fitted_pointwise(spark, data_dir)
    return spark.createDataFrame(RK.importances(model), "feature STRING, importance DOUBLE")


def retriever_baseline_of(rows: DataFrame, k: int = 10) -> DataFrame:
    preds = rows.select("user_idx", F.col("game_idx"), F.col("als_score"))
    ranked = preds.withColumn("rank", -F.col("als_score"))
    truth = rows.filter(F.col("label") == 1).select("user_idx", "game_idx")
    acc = M.ranking_accuracy(ranked.select("user_idx", "rank", "game_idx"), truth, k, "user_idx", "game_idx")
    return acc.select(F.col("n_users_scored").alias("n_users"), F.col("ndcg").alias("baseline_ndcg"))


def retriever_baseline_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    return retriever_baseline_of(ranker_rows(spark, data_dir))


# ---------------------------------------------------------------- end-to-end runs


def without_known(lists: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The first ``k`` entries of every list that are not among the user's ``known`` games, ranked from 1."""
    left = lists.join(known.select("user_idx", "game_idx").distinct(), ["user_idx", "game_idx"], "left_anti")
    return top_k(left, ["user_idx"], [F.col("rank").asc()], k)


def evaluate_lists(lists: dict[str, DataFrame], split_rows: DataFrame, k: int = 10) -> DataFrame:
    """Long metric rows (model, split, metric, value) for several ranked lists on val and test.

    On test the games of val are known, so they are taken out of all lists and
    the next ones move up. Lists should be longer than ``k`` for that.
    """
    from recspark.plans.evaluation import metric_rows

    train = split_rows.filter(F.col("split") == "train")
    n_items = split_rows.agg(F.countDistinct("game_idx").alias("n_items"))
    pop = train.groupBy("game_idx").agg(F.count(F.lit(1)).alias("pop"))
    rows = None
    for model, preds in lists.items():
        for split in ("val", "test"):
            truth = split_rows.filter(F.col("split") == split).select("user_idx", "game_idx")
            shown = preds if split == "val" else without_known(preds, split_rows.filter(F.col("split") == "val"), k)
            reach = M.catalogue_reach(shown, n_items, pop, k, "user_idx", "game_idx")
            acc = M.ranking_accuracy(shown, truth, k, "user_idx", "game_idx").drop("n_users_scored")
            part = metric_rows(model, split, acc, reach)
            rows = part if rows is None else rows.unionByName(part)
    return rows


def run_hybrid(
    split_rows: DataFrame, second_users: DataFrame, second_games: DataFrame, k: int = 10,
    n_first: int = 150, n_second: int = 50, params: FX.AlsParams | None = None, n_cohorts: int = 16,
):
    """ALS + a second retriever -> candidate union -> cohort and popularity features -> boosted pairwise trees -> lists.

    Returns (named lists of up to ``n_second`` games, fitted ALS model, cohort table, candidate rows).
    """
    train = split_rows.filter(F.col("split") == "train")
    model = FX.fit_als(train, params or FX.AlsParams())
    rows = materialize(FX.factor_rows(model), "run-als")
    users, games = _split_factors(rows)
    known = materialize(FX.known_items(train), "run-known")
    als_lists = materialize(FX.vector_topk(users, games, known, n_first, zero_based=True), "run-als-top")
    second = materialize(FX.vector_topk(second_users, second_games, known, n_second, zero_based=True), "run-second-top")
    cands = materialize(candidate_union_of(als_lists, second, n_first, n_second), "run-candidates")
    _, clusters = FX.fit_kmeans(users, k=n_cohorts)
    id_map = split_rows.select("user_idx", "user_id").distinct()
    user_cohorts = clusters.select(F.col("idx").alias("user_idx"), F.col("cluster").alias("cohort_id")).join(id_map, "user_idx").select(
        "user_id", "cohort_id"
    )
    feats = materialize(hybrid_features_of(split_rows, cands, users, games, user_cohorts), "run-ranker-rows")
    groups = RK.user_groups(feats)
    inputs = RK.RANKER_FEATURES + RK.PROPOSAL_FEATURES
    ranker = RK.fit_pairwise_trees(groups.filter(F.col("group") == "train"), inputs)
    hybrid = materialize(RK.rerank(RK.score_pairwise_trees(ranker, feats, inputs), n_second), "run-hybrid")
    lists = {
        "als": als_lists.filter(F.col("rank") < n_second).withColumn("rank", F.col("rank") + 1),
        "second": second.withColumn("rank", F.col("rank") + 1),
        "hybrid": hybrid,
    }
    return lists, model, user_cohorts, feats


def hybrid_training_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Full training job on the ownership data; publishes lists, cohorts and cohort tops; returns metrics.

    The ranker learns from the validation games of most users, so the hybrid's
    validation figures are optimistic; compare models by their test figures.
    """
    from recspark.plans.learned import pair_examples
    from recspark.plans.serving import cohort_top_of

    g = gold(spark, data_dir)
    train = _train(g)
    n_items = g.agg(F.max("game_idx")).first()[0] + 1
    U, V = FX.logistic_mf(pair_examples(train, n_items), dim=16, epochs=5)
    lists, model, user_cohorts, _ = run_hybrid(g, U, V, k)
    out = run_dir(spark, "training")
    model.write().overwrite().save(f"{out}/als_model")
    steam = g.select("user_idx", "user_id").distinct()
    games = g.select("game_idx", "steam_appid").distinct()
    recs = without_known(lists["hybrid"], g.filter(F.col("split") != "train"), k).join(steam, "user_idx").join(games, "game_idx").select(
        "user_id", "rank", F.col("steam_appid").cast("bigint"), "score", F.lit("hybrid-" + out.rsplit("-", 1)[-1]).alias("model_version")
    )
    write_table(recs, f"{out}/user_recommendations")
    write_table(user_cohorts, f"{out}/user_cohorts")
    write_table(cohort_top_of(cohort_popularity_of(train, user_cohorts)), f"{out}/cohort_top")
    pop = materialize(
        popularity_topk(train, DEPTH, "user_idx", "game_idx"), "run-pop"
    )
    metrics = evaluate_lists({"popularity": pop, "als": lists["als"], "pair_scorer": lists["second"], "hybrid": lists["hybrid"]}, g, k)
    from recspark.plans.evaluation import with_lift

    return write_table(with_lift(metrics, "als"), f"{out}/metrics")


def content_benchmark_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Content data set benchmark: popularity, co-occurrence, ALS, content towers and hybrid, with lifts.

    As in ``hybrid_training_run``, only the test figures compare the hybrid fairly.
    """
    from recspark.plans.evaluation import with_lift
    from recspark.plans.learned import two_tower_vectors

    _, split, tower_users, tower_games, _, _ = two_tower_vectors(spark, data_dir)
    rows = split.withColumnRenamed("app_id", "steam_appid")
    rows = materialize(rows, "content-run")
    train = rows.filter(F.col("split") == "train")
    lists, _, _, _ = run_hybrid(rows, tower_users, tower_games, k, params=FX.AlsParams(rank=32, max_iter=8, alpha=20.0, reg=0.05), n_cohorts=12)
    base = {
        "popularity": materialize(popularity_topk(train, DEPTH, "user_idx", "game_idx"), "content-pop"),
        "cooccurrence": materialize(cooc_topk(train, DEPTH, True, "user_idx", "game_idx"), "content-cooc"),
        "als": lists["als"],
        "two_tower": lists["second"],
        "hybrid": lists["hybrid"],
    }
    metrics = evaluate_lists(base, rows, k)
    out = run_dir(spark, "content_benchmark")
    return write_table(with_lift(metrics, "popularity"), f"{out}/metrics")
