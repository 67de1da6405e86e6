"""Serving tables and the batch forms of the serving queries.

Published model outputs (per-user lists, cohort assignments) are merged into
current-state tables; the request-time answers (cold-start cascade, cache,
similar games, onboarding) are computed for a whole table of requests at once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.blocked import blocked_topk
from recspark.operators.chains import renewal_times
from recspark.operators.core import dense_index, latest_per_key, top_k
from recspark.plans.lake import gold_rows
from recspark.session import materialize, run_dir
from recspark.sources.feeds import parse_app_details, parse_catalogue
from recspark.sources.lake import publish_table, read_current, replace_table
from recspark.sources.tables import ROUTE_RECOMMENDATIONS, ROUTE_SIMILAR, read_table

log = logging.getLogger(__name__)

LIST_LIMIT = 10
CACHE_TTL_SECONDS = 900
CACHE_TABLE = "cached_payloads"


# ---------------------------------------------------------------- current state


def merge_recommendations(updates: DataFrame) -> DataFrame:
    """Serving state of per-user lists: per (user_id, rank) the latest publication wins.

    Latest = greatest published_at, then greatest model_version. Because the
    winner of each key is a maximum, replaying a batch or receiving batches out
    of order gives the same state.
    """
    return latest_per_key(
        updates.select("user_id", "rank", "steam_appid", "score", "model_version", "published_at"),
        ["user_id", "rank"],
        ["published_at", "model_version"],
    ).select("user_id", "rank", "steam_appid", "score", "model_version")


def merged_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_recommendations(read_table(spark, data_dir, "rec_updates"))


def rec_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged serving table; readers switch from the earlier state at once."""
    return publish_table(merged_recs(spark, data_dir), "user_recommendations", f"{run_dir(spark, 'serving')}/user_recommendations")


def latest_cohorts_of(updates: DataFrame) -> DataFrame:
    return latest_per_key(
        updates.select("user_id", "cohort_id", "published_at", "model_version"),
        ["user_id"],
        ["published_at", "model_version"],
    ).select("user_id", "cohort_id")


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_cohorts_of(read_table(spark, data_dir, "cohort_updates"))


def latest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "serving")
    return publish_table(cohorts(spark, data_dir), "user_cohorts", f"{out}/user_cohorts")


def cohort_popularity_of(train: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Training rows of cohort members per (cohort, game); repeats count."""
    return (
        train.select("user_id", "steam_appid")
        .join(user_cohorts, "user_id")
        .groupBy("cohort_id", "steam_appid")
        .agg(F.count(F.lit(1)).alias("cluster_popularity"))
    )


def cohort_game_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    train = gold_rows(spark, data_dir).filter(F.col("split") == "train")
    return cohort_popularity_of(train, cohorts(spark, data_dir))


def cohort_top_of(popularity: DataFrame, k: int = LIST_LIMIT) -> DataFrame:
    ranked = top_k(popularity, ["cohort_id"], [F.col("cluster_popularity").desc(), F.col("steam_appid").asc()], k)
    return ranked.select(
        "cohort_id", "rank", F.col("steam_appid").cast("bigint"), F.col("cluster_popularity").cast("double").alias("score")
    )


def cohort_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_top_of(cohort_game_popularity(spark, data_dir))


def cohort_top_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "serving")
    return publish_table(cohort_top(spark, data_dir), "cohort_top", f"{out}/cohort_top")


def global_top_of(recs: DataFrame, k: int = LIST_LIMIT) -> DataFrame:
    """Games with the highest average score over all current list rows (a ``k``-row table)."""
    avg = recs.groupBy("steam_appid").agg(F.avg("score").alias("score"))
    best = avg.orderBy(F.col("score").desc(), F.col("steam_appid").asc()).limit(k)
    # k rows at most: numbering them in one partition is bounded by k.
    return top_k(best.withColumn("_all", F.lit(0)), ["_all"], [F.col("score").desc(), F.col("steam_appid").asc()], k).select(
        "rank", "steam_appid", "score"
    )


def global_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_top_of(merged_recs(spark, data_dir))


# ---------------------------------------------------------------- cascade


def requested_users(log_df: DataFrame) -> DataFrame:
    return (
        log_df.filter((F.col("route") == ROUTE_RECOMMENDATIONS) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def cascade_of(
    users: DataFrame, recs: DataFrame, user_cohorts: DataFrame, cohort_lists: DataFrame, global_list: DataFrame,
    limit: int = LIST_LIMIT,
) -> DataFrame:
    """First non-empty of personal, cohort and global lists for every user.

    Each layer is a join restricted (by anti-joins) to the users the earlier
    layers left unanswered, so no user's candidate rows are produced twice.
    The global list has at most ``limit`` rows and is broadcast to the users
    that fall through to it.
    """
    personal = top_k(recs, ["user_id"], [F.col("rank").asc()], limit, rank_col="position")
    p_rows = users.join(personal, "user_id").select(
        "user_id", "position", "steam_appid", "score", F.lit("personal").alias("served_from"),
        F.lit(None).cast("int").alias("cohort_id"),
    )
    rest = users.join(personal.select("user_id").distinct(), "user_id", "left_anti")
    with_cohort = rest.join(user_cohorts, "user_id")
    c_rows = with_cohort.join(cohort_lists.filter(F.col("rank") <= limit), "cohort_id").select(
        "user_id", F.col("rank").alias("position"), "steam_appid", "score",
        F.lit("cohort").alias("served_from"), "cohort_id",
    )
    last = rest.join(c_rows.select("user_id").distinct(), "user_id", "left_anti").join(user_cohorts, "user_id", "left")
    g = global_list.filter(F.col("rank") <= limit).select(F.col("rank").alias("position"), "steam_appid", "score")
    g_rows = last.crossJoin(F.broadcast(g)).select(
        "user_id", "position", "steam_appid", "score", F.lit("global_fallback").alias("served_from"), "cohort_id"
    )
    return p_rows.unionByName(c_rows).unionByName(g_rows)


def cold_start_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = merged_recs(spark, data_dir)
    user_cohorts = cohorts(spark, data_dir)
    return cascade_of(
        requested_users(read_table(spark, data_dir, "access_log")),
        recs,
        user_cohorts,
        cohort_top(spark, data_dir),
        global_top_of(recs),
    )


# ---------------------------------------------------------------- cache


def payloads_of(recs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """JSON payload per user: [{"steam_appid": .., "score": ..}, ...] in rank order."""
    first = top_k(recs, ["user_id"], [F.col("rank").asc()], limit, rank_col="_pos")
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "steam_appid", "score")))
    return first.groupBy("user_id").agg(
        F.to_json(F.transform(ordered, lambda x: F.struct(x["steam_appid"].alias("steam_appid"), x["score"].alias("score")))).alias(
            "payload"
        )
    )


def cache_warm_of(log_df: DataFrame, recs: DataFrame, top_n: int = 200, limit: int = LIST_LIMIT) -> DataFrame:
    """Payloads of the ``top_n`` most active requesting users that have a list.

    The most active users are a global ``orderBy(...).limit(top_n)``: each task
    keeps its own top ``top_n`` before the final merge.
    """
    activity = (
        log_df.filter((F.col("route") == ROUTE_RECOMMENDATIONS) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = activity.orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(top_n).select("user_id")
    return top.join(payloads_of(recs, limit), "user_id")


def cache_warm(
    spark: SparkSession, data_dir: str, as_of=None, top_n: int = 200, limit: int = LIST_LIMIT,
    ttl: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Replace the cached payloads; they expire ``ttl`` seconds after ``as_of`` (default: the log's last request)."""
    log_df = read_table(spark, data_dir, "access_log")
    warmed = cache_warm_of(log_df, merged_recs(spark, data_dir), top_n, limit)
    if as_of is None:
        stamp = log_df.agg(F.max("ts").alias("_as_of"))
    else:
        stamp = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    # A one-row table: a broadcast of proven size.
    warmed = warmed.crossJoin(F.broadcast(stamp)).select(
        "user_id", "payload",
        (F.col("_as_of") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl))).alias("expires_at"),
    )
    return replace_table(warmed, CACHE_TABLE)


def cached_lists(spark: SparkSession, at) -> DataFrame | None:
    """Games of every cached list that is still valid at ``at``: (user_id, rank, steam_appid, score); None without a cache."""
    entries = read_current(spark, CACHE_TABLE)
    if entries is None:
        return None
    games = F.from_json("payload", "ARRAY<STRUCT<steam_appid: BIGINT, score: DOUBLE>>")
    valid = entries.where(F.col("expires_at") > F.lit(at).cast("timestamp"))
    return valid.select("user_id", F.posexplode(games).alias("_place", "_game")).select(
        "user_id", (F.col("_place") + 1).alias("rank"), "_game.steam_appid", "_game.score"
    )


def invalidate_cached(spark: SparkSession, users: DataFrame) -> DataFrame | None:
    """Drop the cached lists of ``users`` (user_id), whose next request is answered afresh; returns what is left."""
    entries = read_current(spark, CACHE_TABLE)
    if entries is None:
        return None
    kept = entries.join(users.select("user_id"), "user_id", "left_anti").select(entries.columns)
    return replace_table(kept, CACHE_TABLE)


def cached_cascade_of(log_df: DataFrame, answers: DataFrame, ttl: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Serve recommendation requests in time order through a TTL cache; one row per request with its list.

    ``answers`` are the rows of the cascade for every user. Only personal
    answers are written back: the first request of a user, and the first one
    after each expiry, is answered by the personal list, and those in between
    by the cache. Of requests at the same time the smallest request_id comes
    first. games holds the served list in order.
    """
    asked = (F.col("route") == ROUTE_RECOMMENDATIONS) & F.col("user_id").isNotNull()
    requests = log_df.where(asked).dropDuplicates(["request_id"]).select("request_id", "user_id", "ts")
    game = F.struct("position", "steam_appid", "score")
    lists = answers.groupBy("user_id").agg(
        F.max("served_from").alias("layer"),
        F.transform(F.array_sort(F.collect_list(game)), lambda g: g.dropFields("position")).alias("games"),
    )
    served = materialize(requests.join(lists, "user_id", "left"), "requests")
    personal = served.where("layer = 'personal'")
    first = personal.groupBy("user_id", "ts").agg(F.min("request_id").alias("request_id"))
    written = renewal_times(personal, "user_id", "ts", ttl).join(first, ["user_id", "ts"]).select("request_id", F.lit(True).alias("_written"))
    source = F.when((F.col("layer") == "personal") & F.col("_written").isNull(), "cache").otherwise(F.coalesce("layer", F.lit("global_fallback")))
    return served.join(written, "request_id", "left").select("request_id", "user_id", "ts", source.alias("served_from"), "games")


def cached_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation request of the log with the layer that answered it and the list it got."""
    return cached_cascade_of(read_table(spark, data_dir, "access_log"), cold_start_cascade(spark, data_dir))


# ---------------------------------------------------------------- game dimension


def game_dimension_of(details: DataFrame) -> DataFrame:
    """Latest parsed fetch per steam_appid (ties: any one); apps without a parse are absent."""
    keyed = details.filter(F.col("steam_appid").isNotNull()).select(
        "steam_appid", "fetched_at", "name", "header_image", "short_description"
    )
    return latest_per_key(keyed, ["steam_appid"], ["fetched_at"]).select(
        "steam_appid", "name", "header_image", "short_description"
    )


def game_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_dimension_of(parse_app_details(read_table(spark, data_dir, "app_details")).details)


def game_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "serving")
    return publish_table(game_dimension(spark, data_dir), "games", f"{out}/games")


def recs_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    games = game_dimension(spark, data_dir).select("steam_appid", "name", "header_image")
    return merged_recs(spark, data_dir).join(games, "steam_appid").select(
        "user_id", "rank", "steam_appid", "score", "name", "header_image"
    )


# ---------------------------------------------------------------- similar games


def content_vectors(catalogue: DataFrame) -> DataFrame:
    """Sparse multi-hot vector of each game over its distinct (kind, term) set.

    Returns (iid, i_idx, i_val, dim); games with an empty set have no row.
    """
    terms = catalogue.select(
        "app_id", F.explode(F.array_union(
            F.transform("genres", lambda t: F.struct(F.lit("genre").alias("kind"), t.alias("term"))),
            F.transform("tags", lambda t: F.struct(F.lit("tag").alias("kind"), t.alias("term"))),
        )).alias("_kt")
    ).filter(F.col("_kt.term").isNotNull()).select("app_id", F.col("_kt.kind").alias("kind"), F.col("_kt.term").alias("term")).distinct()
    vocab = dense_index(terms.select("kind", "term").distinct(), ["kind", "term"], "_ti")
    return (
        terms.join(vocab, ["kind", "term"])
        .groupBy("app_id")
        .agg(F.array_sort(F.collect_list("_ti")).alias("i_idx"))
        .select(F.col("app_id").alias("iid"), "i_idx", F.transform("i_idx", lambda _: F.lit(1.0)).alias("i_val"))
    )


def vocab_width(vectors: DataFrame) -> int:
    top = vectors.select(F.max(F.array_max("i_idx")).alias("m")).first()["m"]
    return int(top) + 1 if top is not None else 1


def similar_to(bases: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each base id with a vector: the ``k`` most similar other games by set cosine."""
    dim = vocab_width(vectors)
    q = bases.join(vectors, bases["base"] == vectors["iid"]).select(
        F.col("base").alias("qid"), F.col("i_idx").alias("q_idx"), F.col("i_val").alias("q_val")
    )
    return blocked_topk(q, vectors, k, sparse=True, dim=dim, cosine=True, exclude_self=True)


def similar_bases(log_df: DataFrame) -> DataFrame:
    digits = F.regexp_extract("path", r"/similar/([0-9]+)", 1)
    return (
        log_df.filter(F.col("route") == ROUTE_SIMILAR)
        .select(F.when(digits != "", digits.try_cast("bigint")).alias("base"))
        .filter(F.col("base").isNotNull())
        .distinct()
    )


def similar_items(spark: SparkSession, data_dir: str, k: int = LIST_LIMIT) -> DataFrame:
    vectors = content_vectors(parse_catalogue(read_table(spark, data_dir, "game_meta")))
    bases = similar_bases(read_table(spark, data_dir, "access_log"))
    return similar_to(bases, vectors, k).select(
        F.col("qid").alias("base_appid"), "rank", F.col("iid").alias("steam_appid"), "score"
    )


def onboarding_of(requests: DataFrame, vectors: DataFrame, global_list: DataFrame, default_limit: int = LIST_LIMIT) -> DataFrame:
    """Blend seed neighbours per request: drop seeds, best score per game, top ``limit``; global fallback."""
    reqs = requests.select("request_id", F.coalesce(F.col("max_items"), F.lit(default_limit)).alias("limit"), "seeds")
    k_max = reqs.agg(F.max("limit").alias("m")).first()["m"] or default_limit
    seeds = reqs.select("request_id", "limit", F.explode(F.array_distinct("seeds")).alias("seed")).filter(
        F.col("seed").isNotNull()
    )
    neighbours = similar_to(seeds.select(F.col("seed").alias("base")).distinct(), vectors, int(k_max))
    cand = (
        seeds.join(neighbours, seeds["seed"] == neighbours["qid"])
        .filter(F.col("rank") <= F.col("limit"))
        .select("request_id", "limit", F.col("iid").alias("steam_appid"), "score")
        .join(seeds.select("request_id", F.col("seed").alias("steam_appid")), ["request_id", "steam_appid"], "left_anti")
        .groupBy("request_id", "limit", "steam_appid")
        .agg(F.max("score").alias("score"))
    )
    w_rows = top_k(cand, ["request_id"], [F.col("score").desc(), F.col("steam_appid").asc()], int(k_max), rank_col="position")
    blended = w_rows.filter(F.col("position") <= F.col("limit")).select(
        "request_id", "position", "steam_appid", "score", F.lit("onboarding").alias("served_from")
    )
    fallback_reqs = reqs.join(blended.select("request_id").distinct(), "request_id", "left_anti")
    g = global_list.select(F.col("rank").alias("position"), "steam_appid", "score")
    fallback = (
        fallback_reqs.crossJoin(F.broadcast(g))
        .filter(F.col("position") <= F.col("limit"))
        .select("request_id", "position", "steam_appid", "score", F.lit("global_fallback").alias("served_from"))
    )
    return blended.unionByName(fallback)


def onboarding_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = content_vectors(parse_catalogue(read_table(spark, data_dir, "game_meta")))
    return onboarding_of(
        read_table(spark, data_dir, "onboard_requests"), vectors, global_top_of(merged_recs(spark, data_dir))
    )


# ---------------------------------------------------------------- reference SQL

MERGED_RECS_SQL = """
SELECT user_id, rank, steam_appid, score, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, rank ORDER BY published_at DESC, model_version DESC) AS rn
  FROM rec_updates) WHERE rn = 1
"""

LATEST_COHORTS_SQL = """
SELECT user_id, cohort_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY published_at DESC, model_version DESC) AS rn
  FROM cohort_updates) WHERE rn = 1
"""

GLOBAL_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, steam_appid) AS INT) AS rank, steam_appid, score FROM (
  SELECT steam_appid, avg(score) AS score FROM ({MERGED_RECS_SQL}) GROUP BY 1
  ORDER BY score DESC, steam_appid LIMIT 10)
"""

RECS_WITH_METADATA_SQL_TEMPLATE = """
SELECT r.user_id, r.rank, r.steam_appid, r.score, g.name, g.header_image
FROM ({merged}) r JOIN ({games}) g ON r.steam_appid = g.steam_appid
"""

APP_ENTRIES_SQL = """
SELECT appid, fetched_at, body, json_valid(body) AS ok,
  CASE WHEN json_valid(body) THEN json_extract(body, '$."' || CAST(appid AS VARCHAR) || '"') END AS e
FROM app_details
"""

APP_DETAIL_PARSE_SQL = f"""
WITH p AS ({APP_ENTRIES_SQL}),
ok AS (
  SELECT appid, fetched_at, e -> '$.data' AS d FROM p
  WHERE e IS NOT NULL AND json_type(e) = 'OBJECT' AND CAST(e ->> '$.success' AS BOOLEAN) IS TRUE
    AND json_type(e -> '$.data') = 'OBJECT'
)
SELECT appid, fetched_at, CAST(d ->> '$.steam_appid' AS BIGINT) AS steam_appid,
  coalesce(d ->> '$.name', '') AS name, d ->> '$.header_image' AS header_image,
  d ->> '$.short_description' AS short_description,
  coalesce(list_transform(list_filter(from_json(d -> '$.genres', '[{{"description":"VARCHAR"}}]'),
           lambda x: x.description IS NOT NULL), lambda x: x.description), []::VARCHAR[]) AS genres,
  coalesce(list_transform(list_filter(from_json(d -> '$.categories', '[{{"description":"VARCHAR"}}]'),
           lambda x: x.description IS NOT NULL), lambda x: x.description), []::VARCHAR[]) AS categories,
  d ->> '$.release_date.date' AS release_date,
  CAST(d ->> '$.metacritic.score' AS INT) AS metacritic_score,
  CAST(d ->> '$.is_free' AS BOOLEAN) AS is_free,
  CAST(d ->> '$.price_overview.final' AS BIGINT) AS price_final
FROM ok
"""

GAME_DIMENSION_SQL = f"""
SELECT steam_appid, name, header_image, short_description FROM (
  SELECT *, row_number() OVER (PARTITION BY steam_appid ORDER BY fetched_at DESC) AS rn
  FROM ({APP_DETAIL_PARSE_SQL}) WHERE steam_appid IS NOT NULL) WHERE rn = 1
"""

RECS_WITH_METADATA_SQL = RECS_WITH_METADATA_SQL_TEMPLATE.format(merged=MERGED_RECS_SQL, games=GAME_DIMENSION_SQL)

COLD_START_CASCADE_SQL_TEMPLATE = """
WITH recs AS ({merged}), coh AS ({cohorts}),
cpop AS (
  SELECT c.cohort_id, t.steam_appid, count(*) AS n
  FROM (SELECT * FROM ({gold}) WHERE split = 'train') t JOIN coh c ON t.user_id = c.user_id GROUP BY ALL
),
ctop AS (
  SELECT cohort_id, rank, CAST(steam_appid AS BIGINT) AS steam_appid, CAST(n AS DOUBLE) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY n DESC, steam_appid) AS rank FROM cpop)
  WHERE rank <= 10
),
gtop AS ({global_top}),
req AS (SELECT DISTINCT user_id FROM access_log WHERE route = '/recommendations/{{user_id}}' AND user_id IS NOT NULL),
pers AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS position, steam_appid, score FROM recs
),
p AS (SELECT q.user_id, position, steam_appid, score, 'personal' AS served_from, CAST(NULL AS INT) AS cohort_id
      FROM req q JOIN pers USING (user_id) WHERE position <= 10),
c AS (SELECT q.user_id, t.rank AS position, t.steam_appid, t.score, 'cohort' AS served_from, h.cohort_id
      FROM req q JOIN coh h USING (user_id) JOIN ctop t ON t.cohort_id = h.cohort_id
      WHERE q.user_id NOT IN (SELECT user_id FROM p)),
g AS (SELECT q.user_id, gt.rank AS position, gt.steam_appid, gt.score, 'global_fallback' AS served_from, h.cohort_id
      FROM req q LEFT JOIN coh h USING (user_id) CROSS JOIN gtop gt
      WHERE q.user_id NOT IN (SELECT user_id FROM p) AND q.user_id NOT IN (SELECT user_id FROM c))
SELECT user_id, CAST(position AS INT) AS position, steam_appid, score, served_from, cohort_id FROM p
UNION ALL SELECT user_id, CAST(position AS INT), steam_appid, score, served_from, cohort_id FROM c
UNION ALL SELECT user_id, CAST(position AS INT), steam_appid, score, served_from, cohort_id FROM g
"""

SIMILAR_ITEMS_SQL_TEMPLATE = """
WITH c AS ({catalogue}),
t AS (
  SELECT DISTINCT app_id, kind, term FROM (
    SELECT app_id, 'genre' AS kind, unnest(genres) AS term FROM c
    UNION ALL SELECT app_id, 'tag' AS kind, unnest(tags) AS term FROM c) WHERE term IS NOT NULL
),
n AS (SELECT app_id, count(*) AS n FROM t GROUP BY 1),
b AS (
  SELECT DISTINCT CAST(regexp_extract(path, '/similar/([0-9]+)', 1) AS BIGINT) AS base FROM access_log
  WHERE route = '/similar/{{steam_appid}}' AND regexp_extract(path, '/similar/([0-9]+)', 1) <> ''
),
common AS (
  SELECT b.base, o.app_id AS other, count(*) AS k
  FROM b JOIN t bt ON bt.app_id = b.base JOIN t o ON o.kind = bt.kind AND o.term = bt.term AND o.app_id <> b.base
  GROUP BY ALL
),
s AS (
  SELECT b.base, o.app_id AS other, coalesce(cm.k, 0) / sqrt(nb.n * o.n) AS score
  FROM b JOIN n nb ON nb.app_id = b.base JOIN n o ON o.app_id <> b.base
  LEFT JOIN common cm ON cm.base = b.base AND cm.other = o.app_id
)
SELECT base AS base_appid, CAST(rank AS INT) AS rank, other AS steam_appid, score FROM (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY score DESC, other) AS rank FROM s) WHERE rank <= 10
"""

def _reference_sql():
    from recspark.plans.content import CATALOGUE_SQL
    from recspark.plans.lake import GOLD_SPLIT_SQL

    cascade = COLD_START_CASCADE_SQL_TEMPLATE.format(
        merged=MERGED_RECS_SQL, cohorts=LATEST_COHORTS_SQL, gold=GOLD_SPLIT_SQL, global_top=GLOBAL_TOP_SQL
    )
    similar = SIMILAR_ITEMS_SQL_TEMPLATE.format(catalogue=CATALOGUE_SQL)
    return cascade, similar


COLD_START_CASCADE_SQL, SIMILAR_ITEMS_SQL = _reference_sql()

COHORT_POPULARITY_SQL_TEMPLATE = """
SELECT c.cohort_id, t.steam_appid, count(*) AS cluster_popularity
FROM (SELECT * FROM ({gold}) WHERE split = 'train') t JOIN ({cohorts}) c ON t.user_id = c.user_id GROUP BY ALL
"""


def _cohort_sql():
    from recspark.plans.lake import GOLD_SPLIT_SQL

    pop = COHORT_POPULARITY_SQL_TEMPLATE.format(gold=GOLD_SPLIT_SQL, cohorts=LATEST_COHORTS_SQL)
    top = f"""
SELECT cohort_id, CAST(rank AS INT) AS rank, CAST(steam_appid AS BIGINT) AS steam_appid,
  CAST(cluster_popularity AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY cluster_popularity DESC, steam_appid) AS rank
  FROM ({pop})) WHERE rank <= 10
"""
    return pop, top


COHORT_POPULARITY_SQL, COHORT_TOP_SQL = _cohort_sql()


def cohort_entropy_of(user_cohorts: DataFrame) -> DataFrame:
    """Shannon entropy (natural log, +1e-12) of cohort sizes, with user and non-empty cohort counts."""
    sizes = user_cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.sum("_n").alias("_t"))
    return sizes.crossJoin(F.broadcast(total)).agg(
        F.coalesce(F.max("_t"), F.lit(0)).cast("bigint").alias("n_users"),
        F.count(F.lit(1)).alias("n_cohorts"),
        F.coalesce(F.sum(-(F.col("_n") / F.col("_t")) * F.log(F.col("_n") / F.col("_t") + F.lit(1e-12))), F.lit(0.0)).alias("entropy"),
    )


def cohort_balance_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_entropy_of(cohorts(spark, data_dir))


COHORT_ENTROPY_SQL = f"""
WITH c AS ({LATEST_COHORTS_SQL}), s AS (SELECT cohort_id, count(*) AS n FROM c GROUP BY 1),
t AS (SELECT sum(n) AS t FROM s)
SELECT CAST(coalesce((SELECT t FROM t), 0) AS BIGINT) AS n_users, count(*) AS n_cohorts,
  coalesce(sum(-(n / t.t) * ln(n / t.t + 1e-12)), 0) AS entropy
FROM s CROSS JOIN t
"""
