"""Why a game is recommended: the played game that resembles it most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.plans.content import CATALOGUE_SQL
from recspark.plans.serving import MERGED_RECS_SQL, content_vectors, merged_recs
from recspark.sources.feeds import parse_catalogue
from recspark.sources.tables import read_table

TIE = 1e-9


def reasons_of(recs: DataFrame, owned: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every row of ``recs`` with the most similar other game its user has played, and their cosine.

    ``vectors`` are the games' content sets (iid, i_idx). Similarities closer
    than 1e-9 are ties, which the smallest game id wins. Rows stay, with nulls,
    if nothing played has a term in common with the game. A user's games are
    compared in one row each, so a user costs list length times library size.
    """
    sets = vectors.select(F.col("iid").alias("appid"), F.col("i_idx").alias("terms"))
    games = owned.where("steamid IS NOT NULL").select(
        F.col("steamid").alias("user_id"), F.explode(F.filter("games", lambda g: g["playtime_forever"] > 0)).alias("g"))
    played = games.select("user_id", "g.appid").distinct().join(recs.select("user_id").distinct(), "user_id", "left_semi").join(sets, "appid")
    played = played.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("appid", "terms"))).alias("played"))
    listed = recs.join(sets.withColumnRenamed("appid", "steam_appid"), "steam_appid", "left")
    listed = listed.groupBy("user_id").agg(F.collect_list(F.struct("rank", "steam_appid", "terms")).alias("listed"))

    def best(rec):
        def better(found, game):
            common = F.size(F.array_intersect(game["terms"], rec["terms"]))
            cosine = common / F.sqrt(F.size(game["terms"]).cast("double") * F.size(rec["terms"]))
            wins = (game["appid"] != rec["steam_appid"]) & (cosine > found["similarity"] + TIE)
            return F.when(wins, F.struct(game["appid"].alias("appid"), cosine.alias("similarity"))).otherwise(found)

        nothing = F.struct(F.lit(None).cast("bigint").alias("appid"), F.lit(0.0).alias("similarity"))
        return F.struct(rec["rank"].alias("rank"), rec["steam_appid"].alias("steam_appid"), F.aggregate("played", nothing, better).alias("why"))

    rows = listed.join(played, "user_id", "left").select("user_id", F.explode(F.transform("listed", best)).alias("r"))
    return rows.select(
        "user_id", "r.rank", "r.steam_appid", F.col("r.why.appid").alias("because_appid"),
        F.when(F.col("r.why.appid").isNotNull(), F.col("r.why.similarity")).alias("similarity"))


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every current recommendation by a game that the player knows."""
    vectors = content_vectors(parse_catalogue(read_table(spark, data_dir, "game_meta")))
    return reasons_of(merged_recs(spark, data_dir).select("user_id", "rank", "steam_appid"), read_table(spark, data_dir, "owned_games"), vectors)


REASONS_SQL = f"""
WITH t AS (
  SELECT app_id, list_distinct(list_concat(
    list_transform(list_filter(genres, lambda x: x IS NOT NULL), lambda x: 'genre ' || x),
    list_transform(list_filter(tags, lambda x: x IS NOT NULL), lambda x: 'tag ' || x))) AS terms FROM ({CATALOGUE_SQL})
),
r AS (SELECT user_id, rank, steam_appid FROM ({MERGED_RECS_SQL})),
p AS (SELECT DISTINCT steamid, g.appid AS appid FROM (SELECT steamid, unnest(games) AS g FROM owned_games) WHERE g.playtime_forever > 0),
s AS (
  SELECT r.*, p.appid, len(list_intersect(a.terms, b.terms)) / sqrt(len(a.terms) * len(b.terms)) AS similarity
  FROM r JOIN p ON p.steamid = r.user_id AND p.appid <> r.steam_appid JOIN t a ON a.app_id = r.steam_appid JOIN t b ON b.app_id = p.appid
  WHERE len(list_intersect(a.terms, b.terms)) > 0
),
b AS (SELECT user_id, rank, arg_min(appid, (-round(similarity, 9), appid)) AS because_appid, max(similarity) AS similarity FROM s GROUP BY ALL)
SELECT r.user_id, r.rank, r.steam_appid, because_appid, similarity FROM r LEFT JOIN b USING (user_id, rank)
"""
