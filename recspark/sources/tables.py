"""Explicit schemas of the raw feeds and a typed Parquet scan.

Every feed is read with its declared schema (no inference pass), so a scan
only reads the columns a plan keeps and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OWNED_GAMES = (
    "steamid STRING, game_count INT, games ARRAY<STRUCT<appid: BIGINT, name: STRING, "
    "playtime_forever: BIGINT, playtime_2weeks: BIGINT, img_icon_url: STRING>>, "
    "ingested_at TIMESTAMP"
)
PLAYER_PROFILES = (
    "steamid STRING, personaname STRING, profileurl STRING, avatar STRING, "
    "loccountrycode STRING, timecreated BIGINT, ingested_at TIMESTAMP"
)
APP_DETAILS = "appid BIGINT, fetched_at TIMESTAMP, body STRING"
GAME_META = (
    "id STRING, app_id STRING, app_name STRING, title STRING, genres ARRAY<STRING>, "
    "tags ARRAY<STRING>, specs ARRAY<STRING>, price STRING, release_date STRING, "
    "developer STRING, publisher STRING, sentiment STRING, early_access BOOLEAN"
)
USER_REVIEWS = (
    "user_id STRING, user_url STRING, reviews ARRAY<STRUCT<item_id: STRING, "
    "recommend: BOOLEAN, review: STRING, posted: STRING, helpful: STRING>>"
)
PLAY_LOG = "user_id STRING, game_name STRING, behavior STRING, value DOUBLE, _zero INT"
ACCESS_LOG = (
    "ts TIMESTAMP, logged_at TIMESTAMP, request_id STRING, method STRING, route STRING, "
    "path STRING, status INT, duration_ms DOUBLE, served_from STRING, user_id STRING"
)
REC_UPDATES = (
    "user_id STRING, rank INT, steam_appid BIGINT, score DOUBLE, model_version STRING, "
    "published_at TIMESTAMP"
)
COHORT_UPDATES = "user_id STRING, cohort_id INT, model_version STRING, published_at TIMESTAMP"
ONBOARD_REQUESTS = "request_id STRING, ts TIMESTAMP, seeds ARRAY<BIGINT>, max_items INT"
CRAWL_PAGES = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING"

SCHEMAS: dict[str, str] = {
    "owned_games": OWNED_GAMES,
    "player_profiles": PLAYER_PROFILES,
    "app_details": APP_DETAILS,
    "game_meta": GAME_META,
    "user_reviews": USER_REVIEWS,
    "play_log": PLAY_LOG,
    "access_log": ACCESS_LOG,
    "rec_updates": REC_UPDATES,
    "cohort_updates": COHORT_UPDATES,
    "onboard_requests": ONBOARD_REQUESTS,
    "crawl_pages": CRAWL_PAGES,
}

# Route templates written by the service into the request log.
ROUTE_RECOMMENDATIONS = "/recommendations/{user_id}"
ROUTE_SIMILAR = "/similar/{steam_appid}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
