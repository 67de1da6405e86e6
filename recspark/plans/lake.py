"""Bronze, silver and gold layers of the ownership feed.

bronze: raw feeds landed unchanged with an ingestion time.
silver: one implicit-feedback row per owned game element, dense ids,
        confidence and a synthetic event time, plus user and game dimensions.
gold:   per-user recency split of silver into train, val and test.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.core import dense_index, latest_per_key
from recspark.operators.splits import recency_split, validate_fractions
from recspark.session import run_dir
from recspark.sources.feeds import parse_app_details, players_to_ingest
from recspark.sources.lake import make_current, publish_table, write_counted, write_table
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)

# Two weeks in seconds: the window of the recent-playtime counter.
TWO_WEEKS_SECONDS = 1_209_600


# ---------------------------------------------------------------- bronze


def land_bronze(spark: SparkSession, data_dir: str, out_dir: str, ingested_at=None) -> DataFrame:
    """Land ownership, profile and app-detail feeds; one row per feed with rows written.

    Ownership rows without steamid are dropped (repeats kept), profiles are
    kept whole, and app details keep one row per appid (latest fetched_at).
    A feed that lands no rows is an error, and the bronze tables then keep their
    earlier contents; else readers of the current tables find the new ones.
    """
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    owned = read_table(spark, data_dir, "owned_games").filter(F.col("steamid").isNotNull())
    profiles = read_table(spark, data_dir, "player_profiles")
    details = latest_per_key(read_table(spark, data_dir, "app_details"), ["appid"], ["fetched_at"])
    details = details.withColumn("ingested_at", stamp)
    counts = []
    for feed, df in (("owned_games", owned), ("player_profiles", profiles), ("app_details", details)):
        _, rows = write_counted(df, f"{out_dir}/bronze/{feed}", feed)
        if rows == 0:
            raise RuntimeError(f"bronze feed {feed} landed zero rows")
        log.info("bronze %s: %d rows", feed, rows)
        counts.append((feed, rows))
    for feed, _ in counts:
        make_current(spark, f"bronze/{feed}", f"{out_dir}/bronze/{feed}")
    return spark.createDataFrame(counts, "feed STRING, rows BIGINT")


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_bronze(spark, data_dir, run_dir(spark, "bronze"))


# ---------------------------------------------------------------- snapshots


def owned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owned_games").filter(F.col("steamid").isNotNull())


def latest_snapshots(owned: DataFrame) -> DataFrame:
    """Newest snapshot per player (ties: any one); all columns unchanged."""
    latest = latest_per_key(owned.filter(F.col("steamid").isNotNull()), ["steamid"], ["ingested_at"])
    return latest.select(*owned.columns)


def latest_snapshot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshots(owned_snapshots(spark, data_dir))


def snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """users, owned game elements and recently played elements of a snapshot set."""
    n_games = F.when(F.col("games").isNull(), F.lit(0)).otherwise(F.size("games"))
    recent = F.when(F.col("games").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("games", lambda g: g["playtime_2weeks"] > 0))
    )
    return snapshots.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(n_games), F.lit(0)).cast("bigint").alias("owned_games"),
        F.coalesce(F.sum(recent), F.lit(0)).cast("bigint").alias("recently_played"),
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: latest snapshots, their game elements, recent ones, and profiled players."""
    totals = snapshot_totals(latest_snapshots(owned_snapshots(spark, data_dir)))
    profiles = read_table(spark, data_dir, "player_profiles").agg(
        F.countDistinct("steamid").cast("bigint").alias("profiles")
    )
    return totals.crossJoin(profiles)


# ---------------------------------------------------------------- silver


@dataclass
class SilverLayer:
    interactions: DataFrame
    user_index: DataFrame
    game_index: DataFrame


def owned_elements(owned: DataFrame) -> DataFrame:
    """One row per owned-game element with a key and non-negative playtime."""
    g = F.explode("games").alias("g")
    return (
        owned.filter(F.col("steamid").isNotNull())
        .select(F.col("steamid").alias("user_id"), "ingested_at", g)
        .filter(F.col("g.appid").isNotNull() & (F.col("g.playtime_forever") >= 0))
        .select(
            "user_id",
            F.col("g.appid").cast("int").alias("steam_appid"),
            F.col("g.playtime_forever").cast("int").alias("playtime_minutes"),
            F.coalesce(F.col("g.playtime_2weeks"), F.lit(0)).cast("int").alias("playtime_2weeks"),
            "ingested_at",
        )
    )


def build_silver_layer(owned: DataFrame, min_user_rows: int = 3) -> SilverLayer:
    """Implicit-feedback interactions with an activity floor and dense ids.

    Rows per user are counted with a partially aggregated ``groupBy``; the
    qualified-user table doubles as the dense user index, so the floor and the
    id join are one join. confidence = ln(1 + minutes); event_ts = ingest time
    minus (two weeks - recent minutes capped at two weeks) seconds.
    """
    rows = owned_elements(owned)
    users = (
        rows.groupBy("user_id").count().filter(F.col("count") >= F.lit(min_user_rows)).select("user_id")
    )
    user_index = dense_index(users, ["user_id"], "user_idx")
    kept = rows.join(user_index, "user_id")
    games = kept.select("steam_appid").distinct()
    game_index = dense_index(games, ["steam_appid"], "game_idx")
    secs = F.lit(TWO_WEEKS_SECONDS) - F.least(F.col("playtime_2weeks"), F.lit(TWO_WEEKS_SECONDS))
    interactions = kept.join(game_index, "steam_appid").select(
        "user_idx",
        "game_idx",
        "user_id",
        "steam_appid",
        "playtime_minutes",
        "playtime_2weeks",
        F.log1p(F.col("playtime_minutes").cast("double")).alias("confidence"),
        F.timestamp_micros(F.unix_micros("ingested_at") - secs.cast("long") * F.lit(1_000_000)).alias("event_ts"),
    )
    return SilverLayer(interactions, user_index, game_index)


def silver_layer(spark: SparkSession, data_dir: str) -> SilverLayer:
    return build_silver_layer(owned_snapshots(spark, data_dir))


def silver_users_of(profiles: DataFrame, user_index: DataFrame) -> DataFrame:
    """Profile rows of kept users (exact id match), each with its user_idx."""
    return profiles.join(user_index, profiles["steamid"] == user_index["user_id"]).select(
        "user_idx", "user_id", "personaname", "loccountrycode", "timecreated"
    )


def latest_details(details: DataFrame) -> DataFrame:
    """Latest successful parse per requested appid (ties: any one)."""
    return latest_per_key(details, ["appid"], ["fetched_at"])


def silver_games_of(details: DataFrame, game_index: DataFrame) -> DataFrame:
    """Parsed details of silver games, with their dense game_idx; games without details are absent."""
    latest = latest_details(details).drop("steam_appid")
    return game_index.join(latest, game_index["steam_appid"].cast("bigint") == latest["appid"]).select(
        "game_idx",
        "steam_appid",
        "name",
        "header_image",
        "short_description",
        "genres",
        "categories",
        "release_date",
        F.col("metacritic_score").alias("metacritic"),
    )


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = silver_layer(spark, data_dir)
    return silver_users_of(read_table(spark, data_dir, "player_profiles"), layer.user_index)


def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = silver_layer(spark, data_dir)
    details = parse_app_details(read_table(spark, data_dir, "app_details")).details
    return silver_games_of(details, layer.game_index)


def build_silver(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write silver interactions, users and games; report counts; fail when empty."""
    layer = silver_layer(spark, data_dir)
    interactions, n_rows = write_counted(layer.interactions, f"{out_dir}/silver/interactions", "interactions")
    if n_rows == 0:
        raise RuntimeError("silver interactions are empty")
    users = silver_users_of(read_table(spark, data_dir, "player_profiles"), layer.user_index)
    details = parse_app_details(read_table(spark, data_dir, "app_details")).details
    games = silver_games_of(details, layer.game_index)
    _, n_users = write_counted(users, f"{out_dir}/silver/users", "users")
    _, n_games = write_counted(games, f"{out_dir}/silver/games", "games")
    log.info("silver: %d interactions, %d user rows, %d game rows", n_rows, n_users, n_games)
    return interactions


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(spark, data_dir, run_dir(spark, "silver"))


# ---------------------------------------------------------------- gold


def gold_split_of(interactions: DataFrame, val_frac: float = 0.1, test_frac: float = 0.1) -> DataFrame:
    """Recency split of silver rows (newest first, deterministic tie-break)."""
    order = [
        F.col("event_ts").desc(),
        F.col("game_idx").asc(),
        F.col("playtime_minutes").asc(),
        F.col("playtime_2weeks").asc(),
    ]
    return recency_split(interactions, "user_idx", order, val_frac, test_frac)


def gold_rows(spark: SparkSession, data_dir: str, val_frac: float = 0.1, test_frac: float = 0.1) -> DataFrame:
    """Gold rows as a plan (no write): silver interactions with their split."""
    validate_fractions(val_frac, test_frac)
    return gold_split_of(silver_layer(spark, data_dir).interactions, val_frac, test_frac)


def build_gold(
    spark: SparkSession, data_dir: str, out_dir: str, val_frac: float = 0.1, test_frac: float = 0.1
) -> DataFrame:
    """Validate fractions, write gold partitioned by split, and report rows per split."""
    validate_fractions(val_frac, test_frac)
    gold = gold_rows(spark, data_dir, val_frac, test_frac)
    written = write_table(gold, f"{out_dir}/gold/interactions", partition_by=["split"])
    for row in written.groupBy("split").count().collect():
        log.info("gold %s: %d rows", row["split"], row["count"])
    return written


def gold_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold(spark, data_dir, run_dir(spark, "gold"))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_rows(spark, data_dir).filter(F.col("split") == "train")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over the raw tables, used by the
# tests to check the Spark plans row for row.

OWNED_ELEMENTS_SQL = """
SELECT steamid AS user_id, g.appid AS appid, g.playtime_forever AS pf,
       coalesce(g.playtime_2weeks, 0) AS p2, ingested_at
FROM (SELECT steamid, ingested_at, unnest(games) AS g FROM owned_games WHERE steamid IS NOT NULL)
WHERE g.appid IS NOT NULL AND g.playtime_forever >= 0
"""

SILVER_INTERACTIONS_SQL = f"""
WITH rows AS ({OWNED_ELEMENTS_SQL}),
users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT user_id FROM rows GROUP BY user_id HAVING count(*) >= 3)
),
kept AS (SELECT r.*, u.user_idx FROM rows r JOIN users u USING (user_id)),
games AS (
  SELECT appid, row_number() OVER (ORDER BY appid) - 1 AS game_idx
  FROM (SELECT DISTINCT appid FROM kept)
)
SELECT CAST(user_idx AS INT) AS user_idx, CAST(game_idx AS INT) AS game_idx, user_id,
       CAST(appid AS INT) AS steam_appid, CAST(pf AS INT) AS playtime_minutes,
       CAST(p2 AS INT) AS playtime_2weeks, ln(1 + pf) AS confidence,
       ingested_at - to_seconds(1209600 - least(p2, 1209600)) AS event_ts
FROM kept JOIN games USING (appid)
"""

GOLD_SPLIT_SQL = f"""
WITH s AS ({SILVER_INTERACTIONS_SQL}),
r AS (
  SELECT s.*,
    row_number() OVER (PARTITION BY user_idx ORDER BY event_ts DESC, game_idx, playtime_minutes, playtime_2weeks) AS rn,
    count(*) OVER (PARTITION BY user_idx) AS n
  FROM s
)
SELECT user_idx, game_idx, user_id, steam_appid, playtime_minutes, playtime_2weeks, confidence, event_ts,
  CASE WHEN rn <= greatest(1, ceil(n * 0.1)) THEN 'test'
       WHEN rn <= greatest(1, ceil(n * (0.1 + 0.1))) THEN 'val' ELSE 'train' END AS split
FROM r
"""

SILVER_USERS_SQL = f"""
WITH s AS ({SILVER_INTERACTIONS_SQL}),
u AS (SELECT DISTINCT user_id, user_idx FROM s)
SELECT u.user_idx, u.user_id, p.personaname, p.loccountrycode, p.timecreated
FROM player_profiles p JOIN u ON p.steamid = u.user_id
"""

LATEST_SNAPSHOT_KEYS_SQL = """
SELECT steamid, max(ingested_at) AS ingested_at FROM owned_games
WHERE steamid IS NOT NULL GROUP BY steamid
"""

INGEST_STATS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY steamid ORDER BY ingested_at DESC) AS rn
    FROM owned_games o WHERE steamid IS NOT NULL) WHERE rn = 1
)
SELECT CAST(count(*) AS BIGINT) AS users,
       CAST(coalesce(sum(coalesce(len(games), 0)), 0) AS BIGINT) AS owned_games,
       CAST(coalesce(sum(coalesce(len(list_filter(games, lambda g: g.playtime_2weeks > 0)), 0)), 0) AS BIGINT)
         AS recently_played,
       (SELECT CAST(count(DISTINCT steamid) AS BIGINT) FROM player_profiles) AS profiles
FROM latest
"""


# ---------------------------------------------------------------- ingestion feeds


def app_detail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app details; malformed bodies are written to a quarantine table, unsuccessful lookups counted."""
    from recspark.sources.feeds import parse_app_details as _parse

    parsed = _parse(read_table(spark, data_dir, "app_details"))
    out = run_dir(spark, "app_details")
    _, n_bad = write_counted(parsed.quarantine, f"{out}/quarantine", "quarantine")
    n_unsuccessful = parsed.unsuccessful.count()
    log.info("app details: %d quarantined bodies, %d unsuccessful lookups", n_bad, n_unsuccessful)
    return parsed.details


def profile_id_discovery(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    from recspark.sources.feeds import discover_profile_ids

    return discover_profile_ids(read_table(spark, data_dir, "crawl_pages"), target)


def ingest_seed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the players to ingest next: linked on community pages or asking for lists, but never landed."""
    seeds = players_to_ingest(*(read_table(spark, data_dir, name) for name in ("crawl_pages", "access_log", "owned_games")))
    return publish_table(seeds, "ingest_seeds", f"{run_dir(spark, 'ingest')}/seeds")


INGEST_SEEDS_SQL = """
WITH p AS (
  SELECT steamid, count(DISTINCT page_id) AS pages FROM (
    SELECT page_id, unnest(regexp_extract_all(html, '/profiles/([0-9]{17})([^0-9]|$)', 1)) AS steamid FROM crawl_pages) GROUP BY 1
),
r AS (
  SELECT user_id AS steamid, count(DISTINCT request_id) AS requests FROM access_log
  WHERE regexp_full_match(user_id, '[0-9]{17}') GROUP BY 1
)
SELECT steamid, coalesce(pages, 0) AS pages, coalesce(requests, 0) AS requests FROM p FULL JOIN r USING (steamid)
WHERE steamid NOT IN (SELECT steamid FROM owned_games WHERE steamid IS NOT NULL)
"""

PROFILE_IDS_SQL = """
WITH m AS (
  SELECT page_id, unnest(regexp_extract_all(html, '/profiles/([0-9]{17})([^0-9]|$)', 1)) AS steamid,
         generate_subscripts(regexp_extract_all(html, '/profiles/([0-9]{17})([^0-9]|$)', 1), 1) AS pos
  FROM crawl_pages
),
f AS (SELECT steamid, arg_min(page_id, (page_id, pos)) AS first_page_id, min((page_id, pos)) AS k FROM m GROUP BY 1)
SELECT steamid, first_page_id, row_number() OVER (ORDER BY k) AS seen_order FROM f
"""
