"""Content-aware data set: interactions, game and user features, reviews, split.

Built from the latest ownership snapshot per player, the catalogue metadata
lines and the nested review export. Also the feature vocabularies, scalers
and per-entity feature rows used by the content model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.core import dense_index
from recspark.operators.splits import most_played_split
from recspark.plans.lake import latest_snapshots, owned_snapshots
from recspark.session import materialize, run_dir
from recspark.sources.feeds import flatten_reviews, parse_catalogue
from recspark.sources.lake import write_counted
from recspark.sources.tables import read_table

log = logging.getLogger(__name__)


def catalogue_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalogue(read_table(spark, data_dir, "game_meta"))


def snapshot_elements(snapshots: DataFrame) -> DataFrame:
    """Elements of latest snapshots with a key; negative or missing playtimes read as 0."""
    def nonneg(c):
        return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(c).cast("bigint")

    return (
        snapshots.select(F.col("steamid").alias("user_id"), F.explode("games").alias("g"))
        .filter(F.col("g.appid").isNotNull())
        .select(
            "user_id",
            F.col("g.appid").alias("app_id"),
            nonneg(F.col("g.playtime_forever")).alias("playtime_forever"),
            nonneg(F.col("g.playtime_2weeks")).alias("playtime_2weeks"),
        )
    )


def prune(rows: DataFrame, min_user_rows: int = 5, min_game_rows: int = 3, max_passes: int = 3) -> DataFrame:
    """Repeated user and game floors, counted on the current rows, at most ``max_passes`` passes.

    Each pass is written once to the shared checkpoint folder, which keeps the
    plan linear; a pass that removes nothing ends the loop (another pass would
    compute the same counts and remove nothing either).
    """
    current = materialize(rows, "content-rows")
    n_before = current.count()
    for _ in range(max_passes):
        users_ok = current.groupBy("user_id").count().filter(F.col("count") >= min_user_rows).select("user_id")
        games_ok = current.groupBy("app_id").count().filter(F.col("count") >= min_game_rows).select("app_id")
        current = materialize(
            current.join(users_ok, "user_id", "left_semi").join(games_ok, "app_id", "left_semi"),
            "content-prune",
        )
        n_after = current.count()
        if n_after == n_before:
            break
        n_before = n_after
    return current


def interactions_of(owned: DataFrame, min_user_rows: int = 5, min_game_rows: int = 3, max_passes: int = 3) -> DataFrame:
    """Pruned interactions with confidence and dense ids; empty result is an error."""
    rows = snapshot_elements(latest_snapshots(owned))
    survivors = prune(rows, min_user_rows, min_game_rows, max_passes)
    if survivors.isEmpty():
        raise RuntimeError("no interaction survives the user and game floors")
    user_index = dense_index(survivors.select("user_id").distinct(), ["user_id"], "user_idx")
    game_index = dense_index(survivors.select("app_id").distinct(), ["app_id"], "game_idx")
    conf = F.log1p(F.col("playtime_forever").cast("double"))
    return survivors.join(user_index, "user_id").join(game_index, "app_id").select(
        "user_idx",
        "game_idx",
        "user_id",
        "app_id",
        "playtime_forever",
        "playtime_2weeks",
        F.col("playtime_forever").alias("playtime_minutes"),
        F.when(conf == 0.0, F.log1p(F.lit(1.0))).otherwise(conf).alias("confidence"),
    )


def content_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions_of(owned_snapshots(spark, data_dir))


def game_features_of(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every game of the data set with its catalogue fields, or placeholders when it has none."""
    games = interactions.select("game_idx", "app_id").distinct()
    empty = F.array().cast("array<string>")
    found = F.col("_found")
    return games.join(catalogue.withColumn("_found", F.lit(True)), "app_id", "left").select(
        "game_idx",
        "app_id",
        F.when(found, F.col("name")).otherwise(F.concat(F.lit("app_"), F.col("app_id").cast("string"))).alias("name"),
        F.when(found, F.col("genres")).otherwise(empty).alias("genres"),
        F.when(found, F.col("tags")).otherwise(empty).alias("tags"),
        F.when(found, F.col("specs")).otherwise(empty).alias("specs"),
        "price",
        "release_year",
        F.when(found, F.col("developer")).otherwise(F.lit("")).alias("developer"),
        F.when(found, F.col("publisher")).otherwise(F.lit("")).alias("publisher"),
        F.when(found, F.col("sentiment")).otherwise(F.lit("")).alias("sentiment"),
        F.when(found, F.col("early_access")).otherwise(F.lit(False)).alias("early_access"),
    )


def content_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_features_of(content_interactions(spark, data_dir), catalogue_parse(spark, data_dir))


def reviews_of(user_reviews: DataFrame, interactions: DataFrame) -> DataFrame:
    """Flattened reviews kept only when both user and game map to dense ids."""
    users = interactions.select("user_id", "user_idx").distinct()
    games = interactions.select("app_id", "game_idx").distinct()
    return (
        flatten_reviews(user_reviews)
        .join(users, "user_id")
        .join(games, "app_id")
        .select("user_id", "app_id", "recommend", "review_text", "user_idx", "game_idx")
    )


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_of(read_table(spark, data_dir, "user_reviews"), content_interactions(spark, data_dir))


def user_features_of(interactions: DataFrame, reviews: DataFrame) -> DataFrame:
    per_user = interactions.groupBy("user_idx", "user_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum("playtime_forever").cast("bigint").alias("total_playtime"),
        F.count(F.when(F.col("playtime_2weeks") > 0, True)).alias("active_recent"),
    )
    counts = reviews.groupBy("user_idx").agg(F.count(F.lit(1)).alias("reviews_count"))
    return per_user.join(counts, "user_idx", "left").select(
        "user_idx",
        "user_id",
        "items_count",
        "total_playtime",
        "active_recent",
        F.coalesce(F.col("reviews_count"), F.lit(0)).cast("bigint").alias("reviews_count"),
    )


@dataclass
class ContentDataset:
    interactions: DataFrame
    games: DataFrame
    users: DataFrame
    reviews: DataFrame


def content_dataset(spark: SparkSession, data_dir: str) -> ContentDataset:
    interactions = materialize(content_interactions(spark, data_dir), "content-interactions")
    games = game_features_of(interactions, catalogue_parse(spark, data_dir))
    reviews = reviews_of(read_table(spark, data_dir, "user_reviews"), interactions)
    users = user_features_of(interactions, reviews)
    return ContentDataset(interactions, games, users, reviews)


def content_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_dataset(spark, data_dir).users


def split_of(interactions: DataFrame, val_frac: float = 0.1, test_frac: float = 0.1) -> DataFrame:
    return most_played_split(interactions, "user_idx", "game_idx", "playtime_forever", val_frac, test_frac)


def content_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(content_interactions(spark, data_dir))


def build_content_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the four content tables (split interactions, games, users, reviews); one row per table."""
    ds = content_dataset(spark, data_dir)
    out = []
    for name, df in (
        ("interactions", split_of(ds.interactions)),
        ("games", ds.games),
        ("users", ds.users),
        ("reviews", ds.reviews),
    ):
        path = f"{out_dir}/content/{name}"
        _, rows = write_counted(df, path, name)
        log.info("content %s: %d rows", name, rows)
        out.append((name, rows, path))
    return spark.createDataFrame(out, "table STRING, rows BIGINT, path STRING")


def content_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_content_dataset(spark, data_dir, run_dir(spark, "content"))


# ---------------------------------------------------------------- features


def vocab_of(games: DataFrame, top_tags: int = 200) -> DataFrame:
    """Genre vocabulary (all terms) and tag vocabulary (``top_tags`` most frequent), alphabetical index."""
    def counts(col: str) -> DataFrame:
        return games.select(F.explode(col).alias("term")).filter(F.col("term").isNotNull()).groupBy("term").agg(
            F.count(F.lit(1)).alias("term_count")
        )

    genres = counts("genres")
    tags = counts("tags").orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(top_tags)
    out = []
    for kind, df in (("genre", genres), ("tag", tags)):
        indexed = dense_index(df, ["term"], "term_index")
        out.append(indexed.select(F.lit(kind).alias("kind"), "term", "term_index", F.col("term_count").cast("bigint")))
    return out[0].unionByName(out[1])


def content_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocab_of(content_dataset(spark, data_dir).games)


def scalers_of(games: DataFrame) -> DataFrame:
    """Mean and population std of price and release year, with fallbacks (0/1 and 2010/5)."""
    price = F.when(F.abs("price") < float("inf"), F.col("price"))  # neither infinite nor NaN
    year = F.col("release_year").cast("double")
    agg = games.agg(
        F.avg(price).alias("pm"), F.stddev_pop(price).alias("ps"),
        F.avg(year).alias("ym"), F.stddev_pop(year).alias("ys"),
    )
    return agg.select(
        F.coalesce(F.col("pm"), F.lit(0.0)).alias("price_mean"),
        F.when(F.col("ps").isNull() | (F.col("ps") == 0), F.lit(1.0)).otherwise(F.col("ps")).alias("price_std"),
        F.coalesce(F.col("ym"), F.lit(2010.0)).alias("year_mean"),
        F.when(F.col("ys").isNull() | (F.col("ys") == 0), F.lit(5.0)).otherwise(F.col("ys")).alias("year_std"),
    )


def numeric_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scalers_of(content_dataset(spark, data_dir).games)


def item_features_of(games: DataFrame, vocab: DataFrame, scalers: DataFrame) -> DataFrame:
    """Vocabulary indices of each game's genres and tags plus five dense features."""
    def indices(col: str, kind: str) -> DataFrame:
        terms = vocab.filter(F.col("kind") == kind).select(F.col("term").alias("_t"), "term_index")
        return (
            games.select("game_idx", F.explode(col).alias("_t"))
            .join(terms, "_t")
            .groupBy("game_idx")
            .agg(F.array_sort(F.collect_set("term_index")).alias(f"{kind}_indices"))
        )

    empty = F.array().cast("array<int>")
    # scalers is one aggregate row: a broadcast of proven size.
    base = games.join(F.broadcast(scalers), how="cross")
    price_ok = F.col("price").isNotNull() & ~F.isnan(F.col("price"))
    year_ok = F.col("release_year").isNotNull()
    return (
        base.join(indices("genres", "genre"), "game_idx", "left")
        .join(indices("tags", "tag"), "game_idx", "left")
        .select(
            "game_idx",
            F.coalesce(F.col("genre_indices"), empty).alias("genre_indices"),
            F.coalesce(F.col("tag_indices"), empty).alias("tag_indices"),
            F.when(price_ok, (F.col("price") - F.col("price_mean")) / F.col("price_std")).otherwise(0.0).alias("price_z"),
            F.when(year_ok, (F.col("release_year") - F.col("year_mean")) / F.col("year_std")).otherwise(0.0).alias("year_z"),
            F.when(price_ok, 1.0).otherwise(0.0).alias("has_price"),
            F.when(year_ok, 1.0).otherwise(0.0).alias("has_year"),
            F.when(F.col("early_access"), 1.0).otherwise(0.0).alias("early_access"),
        )
    )


def item_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    games = content_dataset(spark, data_dir).games
    return item_features_of(games, vocab_of(games), scalers_of(games))


USER_DENSE_SOURCES = ("items_count", "total_playtime", "active_recent", "reviews_count")


def user_dense_of(users: DataFrame) -> DataFrame:
    """ln(1 + value) of four activity counts, standardised with population std (0 std -> 1)."""
    logs = users.select("user_idx", *[F.log1p(F.col(c).cast("double")).alias(c) for c in USER_DENSE_SOURCES])
    stats = logs.agg(
        *[F.avg(c).alias(f"{c}_m") for c in USER_DENSE_SOURCES],
        *[F.stddev_pop(c).alias(f"{c}_s") for c in USER_DENSE_SOURCES],
    )
    joined = logs.join(F.broadcast(stats), how="cross")

    def z(c: str):
        std = F.when(F.col(f"{c}_s").isNull() | (F.col(f"{c}_s") == 0), F.lit(1.0)).otherwise(F.col(f"{c}_s"))
        return ((F.col(c) - F.col(f"{c}_m")) / std).alias(f"log_{c}")

    return joined.select("user_idx", *[z(c) for c in USER_DENSE_SOURCES])


def user_dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dense_of(content_dataset(spark, data_dir).users)


def positive_weights_of(train: DataFrame, min_playtime: int = 0) -> DataFrame:
    """Kept positives with weight = ln(1 + minutes) / its mean (1.0 when the mean is 0)."""
    kept = train if min_playtime <= 0 else train.filter(F.col("playtime_minutes") >= min_playtime)
    raw = kept.select("user_idx", "game_idx", "playtime_minutes", F.log1p(F.col("playtime_minutes").cast("double")).alias("_raw"))
    mean = raw.agg(F.avg("_raw").alias("_mean"))
    return raw.join(F.broadcast(mean), how="cross").select(
        "user_idx",
        "game_idx",
        "playtime_minutes",
        F.when(F.coalesce(F.col("_mean"), F.lit(0.0)) == 0.0, F.lit(1.0)).otherwise(F.col("_raw") / F.col("_mean")).alias("weight"),
    )


def content_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(content_interactions(spark, data_dir)).filter(F.col("split") == "train")


def positive_weights(spark: SparkSession, data_dir: str, min_playtime: int = 0) -> DataFrame:
    return positive_weights_of(content_train(spark, data_dir), min_playtime)


def item_log_probability_of(positives: DataFrame, games: DataFrame) -> DataFrame:
    """Smoothed probability (positives + 1) / total of every game, and its log."""
    counts = positives.groupBy("game_idx").agg(F.count(F.lit(1)).alias("_n"))
    smoothed = games.select("game_idx").distinct().join(counts, "game_idx", "left").select(
        "game_idx", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("bigint").alias("count")
    )
    total = smoothed.agg(F.sum("count").alias("_total"))
    return smoothed.join(F.broadcast(total), how="cross").select(
        "game_idx",
        "count",
        (F.col("count") / F.col("_total")).alias("prob"),
        F.log(F.col("count") / F.col("_total")).alias("log_prob"),
    )


def item_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    interactions = materialize(content_interactions(spark, data_dir), "content-interactions")
    train = split_of(interactions).filter(F.col("split") == "train")
    return item_log_probability_of(positive_weights_of(train), interactions)


# ---------------------------------------------------------------- reference SQL

CATALOGUE_KEY_SQL = r"""
SELECT *, row_number() OVER () AS pos,
  CASE WHEN regexp_matches(coalesce(nullif(id, ''), app_id), '^\s*[+-]?[0-9]+\s*$')
       THEN CAST(trim(coalesce(nullif(id, ''), app_id)) AS BIGINT) END AS key
FROM game_meta
"""

CATALOGUE_SQL = rf"""
WITH keyed AS ({CATALOGUE_KEY_SQL}),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos) AS rn FROM keyed WHERE key IS NOT NULL)
  WHERE rn = 1
)
SELECT key AS app_id, coalesce(app_name, title, '') AS name,
  coalesce(genres, []::VARCHAR[]) AS genres, coalesce(tags, []::VARCHAR[]) AS tags,
  coalesce(specs, []::VARCHAR[]) AS specs,
  CASE WHEN price IS NULL THEN NULL
       WHEN contains(lower(price), 'free') THEN 0.0
       WHEN regexp_extract(price, '([0-9]+(\.[0-9]+)?)', 1) <> ''
         THEN CAST(regexp_extract(price, '([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS price,
  CASE WHEN CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INT) BETWEEN 1980 AND 2028
       THEN CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INT) END AS release_year,
  coalesce(developer, '') AS developer, coalesce(publisher, '') AS publisher,
  coalesce(sentiment, '') AS sentiment, coalesce(early_access, false) AS early_access
FROM firsts
"""

CONTENT_INTERACTIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY steamid ORDER BY ingested_at DESC) AS rn
    FROM owned_games o WHERE steamid IS NOT NULL) WHERE rn = 1
),
e AS (
  SELECT steamid AS user_id, g.appid AS app_id,
    CASE WHEN g.playtime_forever IS NULL OR g.playtime_forever < 0 THEN 0 ELSE g.playtime_forever END AS pf,
    CASE WHEN g.playtime_2weeks IS NULL OR g.playtime_2weeks < 0 THEN 0 ELSE g.playtime_2weeks END AS p2
  FROM (SELECT steamid, unnest(games) AS g FROM latest) WHERE g.appid IS NOT NULL
),
p1 AS (SELECT * FROM e WHERE user_id IN (SELECT user_id FROM e GROUP BY 1 HAVING count(*) >= 5)
                         AND app_id IN (SELECT app_id FROM e GROUP BY 1 HAVING count(*) >= 3)),
p2 AS (SELECT * FROM p1 WHERE user_id IN (SELECT user_id FROM p1 GROUP BY 1 HAVING count(*) >= 5)
                          AND app_id IN (SELECT app_id FROM p1 GROUP BY 1 HAVING count(*) >= 3)),
p3 AS (SELECT * FROM p2 WHERE user_id IN (SELECT user_id FROM p2 GROUP BY 1 HAVING count(*) >= 5)
                          AND app_id IN (SELECT app_id FROM p2 GROUP BY 1 HAVING count(*) >= 3)),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM p3)),
g AS (SELECT app_id, row_number() OVER (ORDER BY app_id) - 1 AS game_idx FROM (SELECT DISTINCT app_id FROM p3))
SELECT CAST(user_idx AS INT) AS user_idx, CAST(game_idx AS INT) AS game_idx, user_id, app_id,
  pf AS playtime_forever, p2 AS playtime_2weeks, pf AS playtime_minutes,
  CASE WHEN pf = 0 THEN ln(2) ELSE ln(1 + pf) END AS confidence
FROM p3 JOIN u USING (user_id) JOIN g USING (app_id)
"""

CONTENT_GAMES_SQL = f"""
WITH i AS ({CONTENT_INTERACTIONS_SQL}), c AS ({CATALOGUE_SQL}),
g AS (SELECT DISTINCT game_idx, app_id FROM i)
SELECT g.game_idx, g.app_id,
  CASE WHEN c.app_id IS NULL THEN 'app_' || CAST(g.app_id AS VARCHAR) ELSE c.name END AS name,
  CASE WHEN c.app_id IS NULL THEN []::VARCHAR[] ELSE c.genres END AS genres,
  CASE WHEN c.app_id IS NULL THEN []::VARCHAR[] ELSE c.tags END AS tags,
  CASE WHEN c.app_id IS NULL THEN []::VARCHAR[] ELSE c.specs END AS specs,
  c.price, c.release_year,
  coalesce(c.developer, '') AS developer, coalesce(c.publisher, '') AS publisher,
  coalesce(c.sentiment, '') AS sentiment, coalesce(c.early_access, false) AS early_access
FROM g LEFT JOIN c ON g.app_id = c.app_id
"""

REVIEW_ROWS_SQL = rf"""
WITH i AS ({CONTENT_INTERACTIONS_SQL}),
u AS (SELECT DISTINCT user_id, user_idx FROM i), g AS (SELECT DISTINCT app_id, game_idx FROM i),
r AS (
  SELECT user_id, x.item_id AS item_id, x.recommend AS recommend, x.review AS review
  FROM (SELECT user_id, unnest(reviews) AS x FROM user_reviews WHERE user_id IS NOT NULL AND user_id <> '')
),
t AS (
  SELECT user_id,
    CASE WHEN regexp_matches(item_id, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(item_id) AS BIGINT) END AS app_id,
    recommend, substr(coalesce(review, ''), 1, 1000) AS review_text
  FROM r
)
SELECT t.user_id, t.app_id, t.recommend, t.review_text, u.user_idx, g.game_idx
FROM t JOIN u ON t.user_id = u.user_id JOIN g ON t.app_id = g.app_id
"""

CONTENT_USERS_SQL = f"""
WITH i AS ({CONTENT_INTERACTIONS_SQL}), r AS ({REVIEW_ROWS_SQL}),
rc AS (SELECT user_idx, count(*) AS n FROM r GROUP BY 1)
SELECT i.user_idx, i.user_id, count(*) AS items_count, CAST(sum(playtime_forever) AS BIGINT) AS total_playtime,
  count(*) FILTER (WHERE playtime_2weeks > 0) AS active_recent, CAST(coalesce(max(rc.n), 0) AS BIGINT) AS reviews_count
FROM i LEFT JOIN rc ON i.user_idx = rc.user_idx
GROUP BY i.user_idx, i.user_id
"""

CONTENT_SPLIT_SQL = f"""
WITH s AS ({CONTENT_INTERACTIONS_SQL}),
r AS (
  SELECT s.*,
    row_number() OVER (PARTITION BY user_idx ORDER BY playtime_forever, CAST(user_idx AS BIGINT) * 1000003 + game_idx) AS rn,
    count(*) OVER (PARTITION BY user_idx) AS n
  FROM s
),
c AS (SELECT r.*, greatest(1, round_even(n * 0.1, 0)) AS nt, greatest(1, round_even(n * 0.1, 0)) AS nv0 FROM r),
d AS (SELECT c.*, CASE WHEN nt + nv0 >= n THEN greatest(1, n - nt - 1) ELSE nv0 END AS nv FROM c)
SELECT user_idx, game_idx, user_id, app_id, playtime_forever, playtime_2weeks, playtime_minutes, confidence,
  CASE WHEN n < 3 THEN 'train' WHEN rn > n - nt THEN 'test' WHEN rn > n - nt - nv THEN 'val' ELSE 'train' END
    AS split
FROM d
"""

CONTENT_VOCAB_SQL = f"""
WITH g AS ({CONTENT_GAMES_SQL}),
gc AS (SELECT term, count(*) AS term_count FROM (SELECT unnest(genres) AS term FROM g) WHERE term IS NOT NULL GROUP BY 1),
tc AS (SELECT term, count(*) AS term_count FROM (SELECT unnest(tags) AS term FROM g) WHERE term IS NOT NULL GROUP BY 1),
tt AS (SELECT * FROM tc ORDER BY term_count DESC, term LIMIT 200)
SELECT 'genre' AS kind, term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index, term_count FROM gc
UNION ALL
SELECT 'tag' AS kind, term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index, term_count FROM tt
"""

NUMERIC_SCALERS_SQL = f"""
WITH g AS ({CONTENT_GAMES_SQL}),
a AS (
  SELECT avg(price) FILTER (WHERE NOT isnan(price)) AS pm, stddev_pop(price) FILTER (WHERE NOT isnan(price)) AS ps,
         avg(release_year) AS ym, stddev_pop(release_year) AS ys FROM g
)
SELECT coalesce(pm, 0.0) AS price_mean, CASE WHEN ps IS NULL OR ps = 0 THEN 1.0 ELSE ps END AS price_std,
       coalesce(ym, 2010.0) AS year_mean, CASE WHEN ys IS NULL OR ys = 0 THEN 5.0 ELSE ys END AS year_std
FROM a
"""

ITEM_FEATURES_SQL = f"""
WITH g AS ({CONTENT_GAMES_SQL}), v AS ({CONTENT_VOCAB_SQL}), s AS ({NUMERIC_SCALERS_SQL}),
gi AS (
  SELECT game_idx, list_sort(list_distinct(list(v.term_index))) AS ix
  FROM (SELECT game_idx, unnest(genres) AS t FROM g) x JOIN v ON v.kind = 'genre' AND v.term = x.t GROUP BY 1
),
ti AS (
  SELECT game_idx, list_sort(list_distinct(list(v.term_index))) AS ix
  FROM (SELECT game_idx, unnest(tags) AS t FROM g) x JOIN v ON v.kind = 'tag' AND v.term = x.t GROUP BY 1
)
SELECT g.game_idx, coalesce(gi.ix, []::INT[]) AS genre_indices, coalesce(ti.ix, []::INT[]) AS tag_indices,
  CASE WHEN g.price IS NOT NULL AND NOT isnan(g.price) THEN (g.price - s.price_mean) / s.price_std ELSE 0.0 END AS price_z,
  CASE WHEN g.release_year IS NOT NULL THEN (g.release_year - s.year_mean) / s.year_std ELSE 0.0 END AS year_z,
  CASE WHEN g.price IS NOT NULL AND NOT isnan(g.price) THEN 1.0 ELSE 0.0 END AS has_price,
  CASE WHEN g.release_year IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_year,
  CASE WHEN g.early_access THEN 1.0 ELSE 0.0 END AS early_access
FROM g CROSS JOIN s LEFT JOIN gi ON g.game_idx = gi.game_idx LEFT JOIN ti ON g.game_idx = ti.game_idx
"""

USER_DENSE_SQL = f"""
WITH u AS ({CONTENT_USERS_SQL}),
l AS (SELECT user_idx, ln(1 + items_count) AS a, ln(1 + total_playtime) AS b, ln(1 + active_recent) AS c,
             ln(1 + reviews_count) AS d FROM u),
s AS (SELECT avg(a) am, stddev_pop(a) asd, avg(b) bm, stddev_pop(b) bsd, avg(c) cm, stddev_pop(c) csd,
             avg(d) dm, stddev_pop(d) dsd FROM l)
SELECT user_idx,
  (a - am) / CASE WHEN asd = 0 THEN 1 ELSE asd END AS log_items_count,
  (b - bm) / CASE WHEN bsd = 0 THEN 1 ELSE bsd END AS log_total_playtime,
  (c - cm) / CASE WHEN csd = 0 THEN 1 ELSE csd END AS log_active_recent,
  (d - dm) / CASE WHEN dsd = 0 THEN 1 ELSE dsd END AS log_reviews_count
FROM l CROSS JOIN s
"""

POSITIVE_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({CONTENT_SPLIT_SQL}) WHERE split = 'train'),
r AS (SELECT user_idx, game_idx, playtime_minutes, ln(1 + playtime_minutes) AS raw FROM t),
m AS (SELECT avg(raw) AS mean FROM r)
SELECT user_idx, game_idx, playtime_minutes,
  CASE WHEN coalesce(mean, 0) = 0 THEN 1.0 ELSE raw / mean END AS weight
FROM r CROSS JOIN m
"""

ITEM_LOG_PROB_SQL = f"""
WITH p AS ({POSITIVE_WEIGHTS_SQL}), i AS ({CONTENT_INTERACTIONS_SQL}),
c AS (
  SELECT g.game_idx, CAST(coalesce(n, 0) + 1 AS BIGINT) AS count
  FROM (SELECT DISTINCT game_idx FROM i) g LEFT JOIN (SELECT game_idx, count(*) AS n FROM p GROUP BY 1) x USING (game_idx)
)
SELECT game_idx, count, count / sum(count) OVER () AS prob, ln(count / sum(count) OVER ()) AS log_prob FROM c
"""
