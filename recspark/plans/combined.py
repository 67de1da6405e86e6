"""One interaction table from the players' libraries and the purchase/play export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.text import game_key
from recspark.plans.content import CATALOGUE_KEY_SQL
from recspark.plans.purchase_play import PLAY_COLLAPSE_SQL, purchase_play_collapse
from recspark.plans.serving import APP_DETAIL_PARSE_SQL
from recspark.session import materialize, run_dir
from recspark.sources.feeds import catalogue_names, parse_app_details
from recspark.sources.lake import publish_table, write_counted
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)


def library_interactions(owned: DataFrame) -> DataFrame:
    """(source, user_id, steam_appid, playtime_minutes) of every game that any snapshot of a player names."""
    elements = owned.where("steamid IS NOT NULL").select(F.col("steamid").alias("user_id"), F.explode("games").alias("g"))
    played = F.greatest(F.coalesce(F.max("g.playtime_forever"), F.lit(0)), F.lit(0))
    return elements.where("g.appid IS NOT NULL").groupBy("user_id", F.col("g.appid").alias("steam_appid")).agg(
        played.alias("playtime_minutes")
    ).select(F.lit("library").alias("source"), "user_id", "steam_appid", "playtime_minutes")


def apps_by_name(names: DataFrame) -> DataFrame:
    """(game_key, steam_appid, apps): every name with the number of apps that bear it, and the app if it is one."""
    keyed = names.select(game_key("name").alias("game_key"), F.col("appid")).where("game_key <> '' AND appid IS NOT NULL").distinct()
    return keyed.groupBy("game_key").agg(F.min("appid").alias("steam_appid"), F.count("*").alias("apps"))


def resolved_export(collapsed: DataFrame, apps: DataFrame) -> DataFrame:
    """Collapsed purchase/play rows with the apps that bear the game's name (apps 0: none)."""
    return collapsed.withColumn("game_key", game_key("game_name")).join(apps, "game_key", "left").na.fill(0, ["apps"])


def export_interactions(resolved: DataFrame) -> DataFrame:
    """(source, user_id, steam_appid, playtime_minutes) of the rows whose name belongs to one app."""
    hours = F.col("play_hours")
    minutes = F.when((hours > 0) & (hours < float("inf")), F.rint(hours * 60)).otherwise(0).cast("bigint")
    return resolved.where("apps = 1").groupBy("user_id", "steam_appid").agg(F.max(minutes).alias("playtime_minutes")).select(
        F.lit("export").alias("source"), "user_id", "steam_appid", "playtime_minutes")


def combined_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged table; rows with unknown and with ambiguous names are set aside in two tables."""
    details = parse_app_details(read_table(spark, data_dir, "app_details")).details.select("appid", "name")
    names = details.unionByName(catalogue_names(read_table(spark, data_dir, "game_meta")))
    resolved = materialize(resolved_export(purchase_play_collapse(spark, data_dir), apps_by_name(names)), "resolved-names")
    out = run_dir(spark, "combined")
    for reason, rows in (("unknown", resolved.where("apps = 0")), ("ambiguous", resolved.where("apps > 1"))):
        _, n = write_counted(rows.select("user_id", "game_name", "play_hours", "purchased"), f"{out}/quarantine/{reason}", reason)
        log.info("combined interactions: %d rows with %s names", n, reason)
    merged = library_interactions(read_table(spark, data_dir, "owned_games")).unionByName(export_interactions(resolved))
    return publish_table(merged, "combined_interactions", f"{out}/interactions")


COMBINED_SQL = rf"""
WITH names AS (
  SELECT appid, name FROM ({APP_DETAIL_PARSE_SQL})
  UNION ALL SELECT key, coalesce(app_name, title, '') FROM ({CATALOGUE_KEY_SQL})
),
keyed AS (SELECT DISTINCT appid, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS k FROM names WHERE appid IS NOT NULL),
one AS (SELECT k, min(appid) AS appid FROM keyed WHERE k <> '' GROUP BY k HAVING count(*) = 1),
lib AS (SELECT steamid, unnest(games) AS g FROM owned_games WHERE steamid IS NOT NULL)
SELECT 'library' AS source, steamid AS user_id, g.appid AS steam_appid, greatest(coalesce(max(g.playtime_forever), 0), 0) AS playtime_minutes
FROM lib WHERE g.appid IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'export', user_id, appid, max(CASE WHEN isfinite(play_hours) AND play_hours > 0 THEN CAST(round_even(play_hours * 60, 0) AS BIGINT) ELSE 0 END)
FROM ({PLAY_COLLAPSE_SQL}) JOIN one ON k = lower(trim(regexp_replace(game_name, '\s+', ' ', 'g'))) GROUP BY ALL
"""
