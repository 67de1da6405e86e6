"""Serving from saved models: the nightly refresh of all serving tables, and lists for players the model has not seen."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.vectors import resize
from recspark.operators.blocked import blocked_topk
from recspark.operators.cells import build_cell_index, recall_of, search_cells
from recspark.operators.core import dense_index
from recspark.operators.factors import AlsParams, factor_rows, fit_als
from recspark.operators.foldin import fold_in
from recspark.plans import serving
from recspark.plans.lake import build_silver_layer, gold_split_of, owned_elements, owned_snapshots, silver_games_of
from recspark.plans.training import indexed_games, upserted_games
from recspark.session import materialize
from recspark.sources.feeds import parse_app_details
from recspark.sources.lake import read_current, replace_table
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)

MODEL = AlsParams()


def model_name(data_dir: str, until=None, params: AlsParams = MODEL) -> str:
    return "models/als-" + hashlib.sha256(f"{data_dir.rstrip('/')} {until} {params}".encode()).hexdigest()[:16]


def saved_game_vectors(spark: SparkSession, data_dir: str, until=None, params: AlsParams = MODEL) -> DataFrame:
    """(steam_appid, features) of the saved factor model; it is fitted and saved if there is none.

    A model belongs to a feed folder and, with ``until``, to the snapshots
    ingested up to that time. Vectors are kept under the games' catalogue ids, as their dense
    numbers change with the catalogue.
    """
    name = model_name(data_dir, until, params) + "/games"
    saved = read_current(spark, name)
    if saved is not None:
        return saved
    owned = owned_snapshots(spark, data_dir)
    if until is not None:
        owned = owned.where(F.col("ingested_at") <= F.lit(until))
    layer = build_silver_layer(owned)
    train = materialize(gold_split_of(layer.interactions).where("split = 'train'").select("user_idx", "game_idx", "confidence"), "train")
    games = layer.game_index.select(F.col("steam_appid").cast("bigint").alias("steam_appid"), F.col("game_idx").alias("idx"))
    if train.isEmpty():
        vectors = games.limit(0).select("steam_appid", F.array().cast("array<float>").alias("features"))
    else:
        vectors = games.join(factor_rows(fit_als(train, params)).where("entity = 'game'"), "idx").select("steam_appid", "features")
    return replace_table(vectors, name)


# ---------------------------------------------------------------- new players


def lists_of_new_players(owned: DataFrame, since, vectors: DataFrame, k: int = 10, params: AlsParams = MODEL) -> DataFrame:
    """Top ``k`` games of every player all of whose snapshots are later than ``since``.

    A player's vector follows from the games played and the fixed game
    ``vectors``; games that any of the player's snapshots names are left out.
    Players without playtime in a game with a vector have no list.
    """
    firsts = owned.groupBy("steamid").agg(F.min("ingested_at").alias("_first")).where(F.col("_first") > F.lit(since))
    rows = materialize(owned.join(firsts.select("steamid"), "steamid"), "new-players")
    play = owned_elements(rows).select(
        "user_id", F.col("steam_appid").cast("bigint").alias("steam_appid"), F.log1p(F.col("playtime_minutes").cast("double")).alias("rating"))
    users = dense_index(fold_in(play, vectors, params.alpha, params.reg), ["user_id"], "qid", dtype="bigint")
    named = rows.select(F.col("steamid").alias("user_id"), F.explode("games.appid").alias("appid")).groupBy("user_id").agg(
        F.collect_set("appid").alias("known"))
    queries = materialize(users.join(named, "user_id").select("user_id", "qid", F.col("features").alias("q_vec"), "known"), "new-vectors")
    items = vectors.select(F.col("steam_appid").alias("iid"), F.col("features").alias("i_vec"))
    best = blocked_topk(queries.drop("user_id"), items, k, exclude_col="known")
    return queries.select("user_id", "qid").join(best, "qid").select("user_id", "rank", F.col("iid").alias("steam_appid"), "score")


def new_player_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lists for players who landed after the last training run, from the model saved for that run."""
    last_run = read_table(spark, data_dir, "rec_updates").agg(F.max("published_at")).first()[0]
    if last_run is None:
        lists = spark.createDataFrame([], "user_id STRING, rank INT, steam_appid BIGINT, score DOUBLE")
    else:
        vectors = saved_game_vectors(spark, data_dir, last_run)
        lists = lists_of_new_players(owned_snapshots(spark, data_dir), last_run, vectors)
    return replace_table(lists, "serving/new_player_lists")


# ---------------------------------------------------------------- nightly refresh


def changed_users(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Users (user_id) whose lists differ between two versions of the lists."""
    if before is None:
        return after.select("user_id").limit(0)
    return before.subtract(after).unionByName(after.subtract(before)).select("user_id").distinct()


def serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all serving tables and the cache, switch readers to them, and count what readers now find.

    Each table is switched in one step and keeps no earlier version. Vectors come
    from the saved factor model. Cached lists of users whose list changed go as soon as
    the new lists are current; then the cache is warmed anew.
    """
    layer = build_silver_layer(owned_snapshots(spark, data_dir))
    details = parse_app_details(read_table(spark, data_dir, "app_details")).details
    games = silver_games_of(details, layer.game_index)
    games = replace_table(upserted_games(read_current(spark, "serving/games"), games, layer.game_index), "serving/games")
    vectors = saved_game_vectors(spark, data_dir)
    embeddings = games.withColumn("steam_appid", F.col("steam_appid").cast("bigint")).join(vectors, "steam_appid").select(
        "game_idx", "steam_appid", resize("features", 64).alias("embedding"))
    replace_table(embeddings, "serving/game_embeddings")

    lists = materialize(serving.merged_recs(spark, data_dir), "lists")
    stale = materialize(changed_users(read_current(spark, "serving/user_recommendations"), lists), "changed-users")
    replace_table(lists, "serving/user_recommendations")
    serving.invalidate_cached(spark, stale)
    cohorts = replace_table(serving.cohorts(spark, data_dir), "serving/user_cohorts")
    train = gold_split_of(layer.interactions).where("split = 'train'")
    replace_table(serving.cohort_top_of(serving.cohort_popularity_of(train, cohorts)), "serving/cohort_top")

    now = read_table(spark, data_dir, "access_log").agg(F.max("ts")).first()[0]
    serving.cache_warm(spark, data_dir, as_of=now)
    names = ["games", "game_embeddings", "user_recommendations", "user_cohorts", "cohort_top"]
    found = [(name, read_current(spark, f"serving/{name}").count()) for name in names]
    found.append(("cache", serving.cached_lists(spark, now).select("user_id").distinct().count()))
    return spark.createDataFrame(found, "table_name STRING, rows BIGINT")


# ---------------------------------------------------------------- similar games from a stored index


def game_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(game_idx, steam_appid, embedding) of the games with details and a vector in the saved model."""
    games = indexed_games(spark, data_dir).withColumn("steam_appid", F.col("steam_appid").cast("bigint"))
    return games.join(saved_game_vectors(spark, data_dir), "steam_appid").select("game_idx", "steam_appid", resize("features", 64).alias("embedding"))


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = 10, sample: int = 500) -> DataFrame:
    """Up to ``k`` similar games for every published game, from the index stored with the saved model.

    The index is built once for a model. Recall is reported for a sample of
    games, apart from the search. Games are indexed under their catalogue ids;
    those that came after the index was built are searched for, but not found.
    """
    games = materialize(game_embeddings(spark, data_dir), "game-embeddings")
    vectors = games.select(F.col("steam_appid").alias("id"), F.col("embedding").alias("vector"))
    name = model_name(data_dir)
    cells, codes = read_current(spark, f"{name}/cells"), read_current(spark, f"{name}/codes")
    if cells is None or codes is None:
        cells, codes = build_cell_index(vectors, k)
        codes = replace_table(codes, f"{name}/codes")
        cells = replace_table(cells, f"{name}/cells")
    found = materialize(search_cells(cells, codes, vectors, vectors, k), "similar-games")
    asked = vectors.orderBy(F.xxhash64("id", F.lit("recall"))).limit(sample)
    log.info("similar games: recall@%d %.3f on a sample of up to %d games", k, recall_of(found, asked, vectors, k), sample)
    number = games.select("steam_appid", "game_idx")
    base = number.select(F.col("steam_appid").alias("qid"), F.col("game_idx").alias("base_game_idx"))
    return found.join(base, "qid").join(number.withColumnRenamed("steam_appid", "iid"), "iid").select("base_game_idx", "rank", "game_idx", "score")
