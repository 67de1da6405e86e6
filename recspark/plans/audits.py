"""Checks of published lists against what players owned, could see and went on to play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.asof import nearest_event
from recspark.plans.lake import owned_snapshots
from recspark.plans.serving import GAME_DIMENSION_SQL, game_dimension
from recspark.sources.tables import read_table

FOLLOW_UP_DAYS = 14  # playtime_2weeks then lies wholly after the publication
ENTRY = ["user_id", "model_version", "rank", "steam_appid"]


def games_at(snapshots: DataFrame, moments: DataFrame, wanted=lambda g: F.lit(True)) -> DataFrame:
    """Distinct (user_id, ingested_at, steam_appid) of the ``wanted`` games in snapshots taken at given moments of a user."""
    appids = F.transform(F.filter("games", wanted), lambda g: g["appid"])
    rows = snapshots.select(F.col("steamid").alias("user_id"), "ingested_at", F.array_distinct(appids).alias("appids"))
    kept = rows.join(moments.select("user_id", "ingested_at").distinct(), ["user_id", "ingested_at"])
    return kept.select("user_id", "ingested_at", F.explode("appids").alias("steam_appid")).distinct()


def uptake_of(updates: DataFrame, snapshots: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Share of the entries at each rank of a run's lists that their users played in the two weeks after.

    A list is followed up by its user's first snapshot with games taken at least
    ``days`` days after its last publication; lists without one are left out. Of
    snapshots taken at the same time, any may show that a game was played.
    """
    snapshots = snapshots.where("games IS NOT NULL")
    entries = updates.select(*ENTRY, "published_at").distinct()
    due = F.max("published_at") + F.make_dt_interval(F.lit(days))
    lists = entries.groupBy("user_id", "model_version").agg(due.alias("due_at"))
    times = snapshots.select(F.col("steamid").alias("user_id"), "ingested_at")
    lists = lists.join(nearest_event(lists, times, "user_id", "due_at", "ingested_at", forward=True), ["user_id", "due_at"])
    played = games_at(snapshots, lists, lambda g: g["playtime_2weeks"] > 0).withColumn("_played", F.lit(1))
    followed = entries.join(lists, ["user_id", "model_version"]).join(played, ["user_id", "ingested_at", "steam_appid"], "left")
    return followed.groupBy("model_version", "rank").agg(
        F.count("*").alias("entries"), F.count("_played").alias("played"), (F.count("_played") / F.count("*")).alias("uptake")
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often players go on to play the games recommended to them, per training run and rank."""
    return uptake_of(read_table(spark, data_dir, "rec_updates"), owned_snapshots(spark, data_dir))


def list_faults_of(updates: DataFrame, snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """One row per entry of a published list and fault.

    owned: the user's last snapshot with games before the publication holds the
    game; unknown_game: the game is not among ``games``, so it cannot be shown;
    repeated: the same list has the game at a smaller rank as well.
    """
    snapshots = snapshots.where("games IS NOT NULL")
    entries = updates.select(*ENTRY, "published_at").distinct()
    times = snapshots.select(F.col("steamid").alias("user_id"), "ingested_at")
    known = nearest_event(entries, times, "user_id", "published_at", "ingested_at", forward=False)
    owned = known.join(games_at(snapshots, known), ["user_id", "ingested_at"]).select(
        "user_id", "published_at", "steam_appid", F.lit("owned").alias("_owned"))
    first = entries.groupBy("user_id", "model_version", "steam_appid").agg(F.min("rank").alias("_first"))
    shown = games.select("steam_appid", F.lit(True).alias("_shown")).distinct()
    checked = entries.join(owned, ["user_id", "published_at", "steam_appid"], "left").join(shown, "steam_appid", "left").join(
        first, ["user_id", "model_version", "steam_appid"])
    faults = F.array_compact(F.array(
        "_owned", F.when(F.col("_shown").isNull(), "unknown_game"), F.when(F.col("rank") > F.col("_first"), "repeated")))
    return checked.select(*ENTRY, F.explode(faults).alias("fault"))


def published_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of published lists that should not have been shown, with the reason."""
    return list_faults_of(read_table(spark, data_dir, "rec_updates"), owned_snapshots(spark, data_dir), game_dimension(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

UPTAKE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM rec_updates),
l AS (SELECT user_id, model_version, max(published_at) + INTERVAL {FOLLOW_UP_DAYS} DAY AS due FROM e GROUP BY ALL),
f AS (
  SELECT l.user_id, model_version, min(ingested_at) AS at FROM l JOIN owned_games o
  ON o.steamid = l.user_id AND o.games IS NOT NULL AND o.ingested_at >= l.due GROUP BY ALL
),
p AS (
  SELECT DISTINCT steamid, ingested_at, g.appid AS appid
  FROM (SELECT steamid, ingested_at, unnest(games) AS g FROM owned_games) WHERE g.playtime_2weeks > 0
)
SELECT model_version, rank, count(*) AS entries, count(p.appid) AS played, count(p.appid) / count(*) AS uptake
FROM e JOIN f USING (user_id, model_version)
LEFT JOIN p ON p.steamid = user_id AND p.ingested_at = f.at AND p.appid = steam_appid GROUP BY ALL
"""

LIST_FAULTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM rec_updates),
s AS (
  SELECT e.user_id, e.published_at, max(ingested_at) AS at FROM e JOIN owned_games o
  ON o.steamid = e.user_id AND o.games IS NOT NULL AND o.ingested_at <= e.published_at GROUP BY ALL
),
g AS (SELECT DISTINCT steamid, ingested_at, g.appid AS appid FROM (SELECT steamid, ingested_at, unnest(games) AS g FROM owned_games))
SELECT e.user_id, model_version, rank, steam_appid, 'owned' AS fault FROM e JOIN s USING (user_id, published_at)
JOIN g ON g.steamid = e.user_id AND g.ingested_at = s.at AND g.appid = steam_appid
UNION ALL
SELECT user_id, model_version, rank, steam_appid, 'unknown_game' FROM e
WHERE NOT EXISTS (SELECT 1 FROM ({GAME_DIMENSION_SQL}) d WHERE d.steam_appid = e.steam_appid)
UNION ALL
SELECT user_id, model_version, rank, steam_appid, 'repeated' FROM e
WHERE EXISTS (SELECT 1 FROM e b WHERE b.user_id = e.user_id AND b.model_version = e.model_version
              AND b.steam_appid = e.steam_appid AND b.rank < e.rank)
"""
