"""Parsers of the raw feeds into typed rows.

All parsing is JVM-side (``from_json``, regular expressions, higher-order
array functions); nothing is parsed row by row in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.text import (
    blank_to_null,
    empty_if_null_array,
    first_chars,
    int_or_null,
    parse_price,
    release_year,
    trimmed,
)
from recspark.operators.core import dense_index

# Envelope of one app-detail response: {"<appid>": {"success": bool, "data": {...}}}.
APP_DETAIL_ENVELOPE = (
    "map<string, struct<success: boolean, data: struct<"
    "name: string, steam_appid: bigint, is_free: boolean, header_image: string, "
    "short_description: string, "
    "genres: array<struct<description: string>>, "
    "categories: array<struct<description: string>>, "
    "release_date: struct<coming_soon: boolean, date: string>, "
    "metacritic: struct<score: int>, "
    "price_overview: struct<final: bigint>>>>"
)


@dataclass
class ParsedAppDetails:
    details: DataFrame
    quarantine: DataFrame
    unsuccessful: DataFrame


def _descriptions(arr):
    kept = F.filter(arr, lambda g: g["description"].isNotNull())
    return F.coalesce(F.transform(kept, lambda g: g["description"]), F.array().cast("array<string>"))


def parse_app_details(app_details: DataFrame) -> ParsedAppDetails:
    """Typed game-detail rows, a quarantine of malformed bodies, and unsuccessful lookups.

    A body that is not JSON, or has no entry under its own appid, is
    quarantined with appid, fetched_at and the raw body. Entries whose success
    is not true, or that carry no data, are dropped (kept aside for counting).
    """
    key = F.col("appid").cast("string")
    env = app_details.select(
        "appid", "fetched_at", "body", F.from_json("body", APP_DETAIL_ENVELOPE).alias("_m")
    )
    well_formed = F.col("_m").isNotNull() & F.map_contains_key("_m", key)
    quarantine = env.filter(~F.coalesce(well_formed, F.lit(False))).select("appid", "fetched_at", "body")
    entries = env.filter(well_formed).select(
        "appid", "fetched_at", F.element_at("_m", key).alias("_e")
    )
    ok = F.coalesce(F.col("_e.success"), F.lit(False)) & F.col("_e.data").isNotNull()
    unsuccessful = entries.filter(~ok).select("appid", "fetched_at")
    d = "_e.data"
    details = entries.filter(ok).select(
        "appid",
        "fetched_at",
        F.col(f"{d}.steam_appid").alias("steam_appid"),
        F.coalesce(F.col(f"{d}.name"), F.lit("")).alias("name"),
        F.col(f"{d}.header_image").alias("header_image"),
        F.col(f"{d}.short_description").alias("short_description"),
        _descriptions(F.col(f"{d}.genres")).alias("genres"),
        _descriptions(F.col(f"{d}.categories")).alias("categories"),
        F.col(f"{d}.release_date.date").alias("release_date"),
        F.col(f"{d}.metacritic.score").alias("metacritic_score"),
        F.col(f"{d}.is_free").alias("is_free"),
        F.col(f"{d}.price_overview.final").alias("price_final"),
    )
    return ParsedAppDetails(details, quarantine, unsuccessful)


def _catalogue_key():
    return int_or_null(F.coalesce(blank_to_null(F.col("id")), F.col("app_id")))


def _catalogue_name():
    return F.coalesce(F.col("app_name"), F.col("title"), F.lit(""))


def catalogue_names(game_meta: DataFrame) -> DataFrame:
    """(appid, name) of every catalogue line with an integer key, also of later lines of the same game."""
    return game_meta.select(_catalogue_key().alias("appid"), _catalogue_name().alias("name")).where("appid IS NOT NULL")


def parse_catalogue(game_meta: DataFrame, year_lo: int = 1980, year_hi: int = 2028) -> DataFrame:
    """One typed row per catalogue game.

    Key = ``id`` when present and non-empty, else ``app_id``; non-integer keys
    are skipped. Among lines sharing a key the first in scan order is kept
    (``min_by`` over the scan position, combined map-side).
    """
    typed = game_meta.select(
        _catalogue_key().alias("app_id"),
        _catalogue_name().alias("name"),
        empty_if_null_array("genres").alias("genres"),
        empty_if_null_array("tags").alias("tags"),
        empty_if_null_array("specs").alias("specs"),
        parse_price("price").alias("price"),
        release_year("release_date", year_lo, year_hi).alias("release_year"),
        F.coalesce(F.col("developer"), F.lit("")).alias("developer"),
        F.coalesce(F.col("publisher"), F.lit("")).alias("publisher"),
        F.coalesce(F.col("sentiment"), F.lit("")).alias("sentiment"),
        F.coalesce(F.col("early_access"), F.lit(False)).alias("early_access"),
        F.monotonically_increasing_id().alias("_pos"),
    ).filter(F.col("app_id").isNotNull())
    fields = [c for c in typed.columns if c not in ("app_id", "_pos")]
    first = F.min_by(F.struct(*fields), F.col("_pos")).alias("_f")
    return typed.groupBy("app_id").agg(first).select("app_id", *[F.col(f"_f.{c}").alias(c) for c in fields])


def load_play_log(play_log: DataFrame) -> DataFrame:
    """Named, trimmed purchase/play rows (the trailing zero column dropped)."""
    return play_log.select(
        trimmed("user_id").alias("user_id"),
        trimmed("game_name").alias("game_name"),
        F.lower(trimmed("behavior")).alias("behavior"),
        F.col("value"),
    )


def flatten_reviews(user_reviews: DataFrame, text_chars: int = 1000) -> DataFrame:
    """One row per review element with an integer item id; text cut to ``text_chars``."""
    return (
        user_reviews.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .select("user_id", F.explode("reviews").alias("r"))
        .select(
            "user_id",
            int_or_null(F.col("r.item_id")).alias("app_id"),
            F.col("r.recommend").alias("recommend"),
            first_chars(F.col("r.review"), text_chars).alias("review_text"),
        )
        .filter(F.col("app_id").isNotNull())
    )


PLAYER_ID = r"^[0-9]{17}\z"
# A player id: exactly 17 digits right after '/profiles/' (absolute or relative link).
PROFILE_ID_PATTERN = r"/profiles/([0-9]{17})(?![0-9])"


def _linked_players(html: str):
    return F.regexp_extract_all(html, F.lit(PROFILE_ID_PATTERN), 1)


def players_to_ingest(pages: DataFrame, requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Players linked on ``pages`` or named in ``requests`` that are not among ``landed`` (steamid).

    pages counts the pages that link to a player, requests the distinct
    request_ids; 0 where a source does not know the player.
    """
    linked = pages.select(F.explode(F.array_distinct(_linked_players("html"))).alias("steamid"))
    linked = linked.groupBy("steamid").agg(F.count("*").alias("pages"))
    asking = requests.where(F.col("user_id").rlike(PLAYER_ID)).select(F.col("user_id").alias("steamid"), "request_id").distinct()
    asking = asking.groupBy("steamid").agg(F.count("request_id").alias("requests"))
    known = linked.join(asking, "steamid", "full_outer").na.fill(0, ["pages", "requests"])
    return known.join(landed.select("steamid").distinct(), "steamid", "left_anti").select("steamid", "pages", "requests")


def discover_profile_ids(pages: DataFrame, target: int | None = None) -> DataFrame:
    """Distinct player ids in crawled pages, numbered by first occurrence.

    Occurrences are ordered by page_id, then position in the page. Each id
    keeps its first occurrence (a ``min`` aggregate, combined map-side), and
    the first occurrences are numbered with the range-partitioned dense index.
    """
    occurrences = pages.select("page_id", F.posexplode(_linked_players("html")).alias("pos", "steamid"))
    firsts = occurrences.groupBy("steamid").agg(F.min(F.struct("page_id", "pos")).alias("_f")).select(
        "steamid", F.col("_f.page_id").alias("first_page_id"), F.col("_f.pos").alias("first_pos")
    )
    numbered = dense_index(firsts, ["first_page_id", "first_pos"], "_idx", dtype="bigint")
    out = numbered.select(
        "steamid", "first_page_id", (F.col("_idx") + 1).cast("bigint").alias("seen_order")
    )
    if target is not None:
        out = out.filter(F.col("seen_order") <= F.lit(int(target)))
    return out
