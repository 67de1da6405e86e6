"""Purchase/play export: load, collapse, silver table and most-played split.

The export has one 'purchase' row per owned game and 'play' rows carrying
hours played; games are told apart by trimmed name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.core import dense_index
from recspark.operators.splits import most_played_split
from recspark.session import materialize, run_dir
from recspark.sources.feeds import load_play_log
from recspark.sources.lake import write_counted
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)

SILVER_COLUMNS = (
    "user_idx INT, game_idx INT, user_id STRING, game_name STRING, play_hours DOUBLE, "
    "playtime_minutes BIGINT, confidence DOUBLE, purchased BOOLEAN"
)


def purchase_play_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_play_log(read_table(spark, data_dir, "play_log"))


def collapse(rows: DataFrame) -> DataFrame:
    """One row per (user, game) with max play hours (0 without play rows) and a purchase flag.

    A plain ``groupBy`` with conditional aggregates: partial aggregation
    folds a shared account's many repeated play rows before the shuffle.
    """
    is_play = F.col("behavior") == "play"
    is_purchase = F.col("behavior") == "purchase"
    return (
        rows.filter(is_play | is_purchase)
        .groupBy("user_id", "game_name")
        .agg(
            F.coalesce(F.max(F.when(is_play, F.col("value"))), F.lit(0.0)).alias("play_hours"),
            F.max(is_purchase).alias("purchased"),
        )
    )


def purchase_play_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse(purchase_play_load(spark, data_dir))


def silver_of(collapsed: DataFrame, min_user_rows: int = 3, min_game_rows: int = 2) -> DataFrame:
    """User and game floors counted on all collapsed rows (one pass), dense ids, minutes, confidence.

    Ids are positions among the users and games that are left, so they need the
    finished rows of the step before. These are written, not computed again for
    every count and join. A game's id also tells that the game is kept.
    """
    collapsed = materialize(collapsed, "purchase-play-collapsed")
    users_ok = collapsed.groupBy("user_id").count().filter(F.col("count") >= min_user_rows).select("user_id")
    games_ok = collapsed.groupBy("game_name").count().filter(F.col("count") >= min_game_rows).select("game_name")
    of_users = materialize(collapsed.join(users_ok, "user_id", "left_semi"), "purchase-play-users")
    games = of_users.select("game_name").distinct().join(games_ok, "game_name", "left_semi")
    game_index = dense_index(games, ["game_name"], "game_idx")
    kept = materialize(of_users.join(game_index, "game_name"), "purchase-play-kept")
    user_index = dense_index(kept.select("user_id").distinct(), ["user_id"], "user_idx")
    minutes = F.rint(F.col("play_hours") * F.lit(60.0)).cast("bigint")
    conf = F.log1p(F.col("playtime_minutes").cast("double"))
    return (
        kept.join(user_index, "user_id")
        .withColumn("playtime_minutes", minutes)
        .withColumn(
            "confidence",
            F.when((conf == 0.0) & F.col("purchased"), F.log1p(F.lit(1.0))).otherwise(conf),
        )
        .select(
            "user_idx", "game_idx", "user_id", "game_name", "play_hours",
            "playtime_minutes", "confidence", "purchased",
        )
    )


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_of(purchase_play_collapse(spark, data_dir))


def build_purchase_play_silver(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the purchase/play silver table (an empty input gives an empty table)."""
    written, rows = write_counted(silver_rows(spark, data_dir), f"{out_dir}/silver", "purchase_play_silver")
    log.info("purchase/play silver: %d rows", rows)
    return written


def purchase_play_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_purchase_play_silver(spark, data_dir, run_dir(spark, "purchase_play"))


def split_of(silver: DataFrame, val_frac: float = 0.1, test_frac: float = 0.1) -> DataFrame:
    return most_played_split(silver, "user_idx", "game_idx", "play_hours", val_frac, test_frac)


def purchase_play_split(spark: SparkSession, data_dir: str, val_frac: float = 0.1, test_frac: float = 0.1) -> DataFrame:
    return split_of(silver_rows(spark, data_dir), val_frac, test_frac)


# ---------------------------------------------------------------- reference SQL

PLAY_LOAD_SQL = """
SELECT trim(user_id) AS user_id, trim(game_name) AS game_name, lower(trim(behavior)) AS behavior, value
FROM play_log
"""

PLAY_COLLAPSE_SQL = f"""
SELECT user_id, game_name,
       coalesce(max(CASE WHEN behavior = 'play' THEN value END), 0.0) AS play_hours,
       bool_or(behavior = 'purchase') AS purchased
FROM ({PLAY_LOAD_SQL}) WHERE behavior IN ('play', 'purchase')
GROUP BY user_id, game_name
"""

PLAY_SILVER_SQL = f"""
WITH c AS ({PLAY_COLLAPSE_SQL}),
k AS (
  SELECT * FROM c
  WHERE user_id IN (SELECT user_id FROM c GROUP BY user_id HAVING count(*) >= 3)
    AND game_name IN (SELECT game_name FROM c GROUP BY game_name HAVING count(*) >= 2)
),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM k)),
g AS (SELECT game_name, row_number() OVER (ORDER BY game_name) - 1 AS game_idx FROM (SELECT DISTINCT game_name FROM k)),
m AS (SELECT k.*, CAST(round_even(play_hours * 60.0, 0) AS BIGINT) AS playtime_minutes FROM k)
SELECT CAST(user_idx AS INT) AS user_idx, CAST(game_idx AS INT) AS game_idx, user_id, game_name, play_hours,
       playtime_minutes,
       CASE WHEN ln(1 + playtime_minutes) = 0 AND purchased THEN ln(2) ELSE ln(1 + playtime_minutes) END
         AS confidence,
       purchased
FROM m JOIN u USING (user_id) JOIN g USING (game_name)
"""

PLAY_SPLIT_SQL = f"""
WITH s AS ({PLAY_SILVER_SQL}),
r AS (
  SELECT s.*,
    row_number() OVER (PARTITION BY user_idx ORDER BY play_hours, CAST(user_idx AS BIGINT) * 1000003 + game_idx) AS rn,
    count(*) OVER (PARTITION BY user_idx) AS n
  FROM s
),
c AS (
  SELECT r.*, greatest(1, round_even(n * 0.1, 0)) AS nt, greatest(1, round_even(n * 0.1, 0)) AS nv0 FROM r
),
d AS (SELECT c.*, CASE WHEN nt + nv0 >= n THEN greatest(1, n - nt - 1) ELSE nv0 END AS nv FROM c)
SELECT user_idx, game_idx, user_id, game_name, play_hours, playtime_minutes, confidence, purchased,
  CASE WHEN n < 3 THEN 'train' WHEN rn > n - nt THEN 'test' WHEN rn > n - nt - nv THEN 'val' ELSE 'train' END
    AS split
FROM d
"""
