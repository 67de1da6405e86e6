"""Request-log telemetry: counters, latency histogram and percentiles, sessions.

Log lines re-shipped by the collector repeat a whole row under the same
request_id, so every figure de-duplicates on request_id first (a shuffle on a
uniformly spread key; the probe account's share does not concentrate it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.core import dense_index
from recspark.operators.sessions import assign_sessions
from recspark.sources.tables import ROUTE_RECOMMENDATIONS, read_table

# Upper bounds (seconds) of the cumulative latency histogram buckets.
LATENCY_BUCKETS = (0.01, 0.025, 0.05, 0.1, 0.185, 0.25, 0.5, 1.0, 2.5, 5.0)
PERCENTILES = (("p50_ms", 0.50), ("p90_ms", 0.90), ("p95_ms", 0.95), ("p99_ms", 0.99))


def unique_requests(log: DataFrame) -> DataFrame:
    """One line per request_id (copies of a request_id are identical)."""
    return log.dropDuplicates(["request_id"])


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def counters_of(log: DataFrame) -> DataFrame:
    return unique_requests(log).groupBy("method", "route", "status").agg(F.count(F.lit(1)).alias("requests"))


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters_of(access_log(spark, data_dir))


def served_from_of(log: DataFrame) -> DataFrame:
    return (
        unique_requests(log.filter(F.col("served_from").isNotNull() & (F.col("served_from") != "")))
        .groupBy("served_from")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def served_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return served_from_of(access_log(spark, data_dir))


def histogram_of(log: DataFrame, bounds=LATENCY_BUCKETS) -> DataFrame:
    """Cumulative bucket counts per (method, route), all buckets present, plus sum and count.

    All bucket counts are conditional sums of one aggregation pass; the
    per-group row is then unpivoted into one row per bound.
    """
    secs = F.col("duration_ms") / F.lit(1000.0)
    aggs = [F.sum(F.when(secs <= F.lit(b), 1).otherwise(0)).alias(f"_c{i}") for i, b in enumerate(bounds)]
    grouped = unique_requests(log).groupBy("method", "route").agg(
        *aggs, F.sum(secs).alias("latency_sum"), F.count(F.lit(1)).alias("request_count")
    )
    labels = [repr(float(b)) for b in bounds]
    entries = [F.struct(F.lit(lbl).alias("le"), F.col(f"_c{i}").alias("n")) for i, lbl in enumerate(labels)]
    entries.append(F.struct(F.lit("+Inf").alias("le"), F.col("request_count").alias("n")))
    return grouped.select(
        "method", "route", F.explode(F.array(*entries)).alias("_e"), "latency_sum", "request_count"
    ).select(
        "method", "route", F.col("_e.le").alias("le"), F.col("_e.n").cast("bigint").alias("bucket_count"),
        "latency_sum", F.col("request_count").cast("bigint"),
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_of(access_log(spark, data_dir))


def _with_all(log: DataFrame) -> DataFrame:
    lines = unique_requests(log).select("route", "duration_ms", "request_id")
    return lines.unionByName(lines.withColumn("route", F.lit("ALL")))


def summary_of(log: DataFrame) -> DataFrame:
    """Exact index percentiles v[floor(n*X)] overall ('ALL') and per route.

    Positions come from the range-partitioned dense index over
    (route, duration, request_id): a busy route is spread over many sorted
    partitions instead of one window task. Each percentile is then an
    equi-join on its global position.
    """
    lines = _with_all(log)
    pos = dense_index(lines, ["route", "duration_ms", "request_id"], "_pos", dtype="bigint")
    stats = pos.groupBy("route").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("_pos").alias("_base"),
        F.avg("duration_ms").alias("_mean"),
        F.max("duration_ms").alias("_max"),
    )
    out = stats
    by_pos = pos.select(F.col("_pos").alias("_p"), "duration_ms")
    for name, x in PERCENTILES:
        idx = F.least(F.floor(F.col("count") * F.lit(x)), F.col("count") - 1)
        target = stats.select("route", (F.col("_base") + idx).cast("bigint").alias("_p"))
        picked = target.join(by_pos, "_p").select("route", F.col("duration_ms").alias(name))
        out = out.join(picked, "route")
    return out.select(
        "route",
        F.col("count").cast("bigint"),
        F.round("_mean", 3).alias("mean_ms"),
        *[F.round(name, 3).alias(name) for name, _ in PERCENTILES],
        F.round("_max", 3).alias("max_ms"),
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_of(access_log(spark, data_dir))


def approx_percentiles_of(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles (rank error about 1/accuracy of n), exact counts.

    ``percentile_approx`` merges per-task sketches, so a hot route costs a
    fixed-size sketch per task rather than a sort of all its lines.
    """
    # The sketch returns the value at position ceil(n*X), counted from 1. A hair more than X makes that
    # the value after it when n*X is whole, which is the exact summary's index floor(n*X) counted from 0.
    qs = F.percentile_approx("duration_ms", [x + 1e-6 for _, x in PERCENTILES], accuracy)
    grouped = _with_all(log).groupBy("route").agg(F.count(F.lit(1)).alias("count"), qs.alias("_q"))
    return grouped.select(
        "route", F.col("count").cast("bigint"), *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)]
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_percentiles_of(access_log(spark, data_dir))


SESSION_GAP_SECONDS = 30 * 60


def sessions_of(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions of each user's requests (gap of ``gap_seconds`` or more starts one)."""
    rows = unique_requests(log.filter(F.col("user_id").isNotNull())).select("user_id", "ts", "status", "request_id")
    tagged = assign_sessions(rows, "user_id", "ts", gap_seconds, tie="request_id")
    return tagged.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("session_start"),
        (F.max("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_seconds // 60))).alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("status").alias("distinct_status"),
    ).select("user_id", "session_start", "session_end", "requests", "distinct_status")


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(access_log(spark, data_dir))


def recommendation_requests(log: DataFrame) -> DataFrame:
    return log.filter((F.col("route") == ROUTE_RECOMMENDATIONS) & F.col("user_id").isNotNull())


# ---------------------------------------------------------------- reference SQL

REQUEST_COUNTERS_SQL = """
SELECT method, route, status, count(DISTINCT request_id) AS requests FROM access_log GROUP BY ALL
"""

SERVED_FROM_SQL = """
SELECT served_from, count(DISTINCT request_id) AS responses FROM access_log
WHERE served_from IS NOT NULL AND served_from <> '' GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM access_log),
b AS (SELECT * FROM (VALUES ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1), ('0.185', 0.185),
  ('0.25', 0.25), ('0.5', 0.5), ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0), ('+Inf', 'inf'::DOUBLE)) t(le, ub)),
g AS (SELECT method, route, sum(duration_ms / 1000.0) AS latency_sum, count(*) AS request_count FROM r GROUP BY ALL)
SELECT g.method, g.route, b.le,
  CAST((SELECT count(*) FROM r WHERE r.method = g.method AND r.route = g.route AND r.duration_ms / 1000.0 <= b.ub)
    AS BIGINT) AS bucket_count,
  g.latency_sum, CAST(g.request_count AS BIGINT) AS request_count
FROM g CROSS JOIN b
"""

LATENCY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) route, duration_ms, request_id FROM access_log),
a AS (SELECT route, duration_ms, request_id FROM r UNION ALL SELECT 'ALL', duration_ms, request_id FROM r),
s AS (SELECT route, list(duration_ms ORDER BY duration_ms, request_id) AS v, count(*) AS n, avg(duration_ms) AS m
      FROM a GROUP BY route)
SELECT route, n AS count, round(m, 3) AS mean_ms,
  round(v[CAST(floor(n * 0.5) AS BIGINT) + 1], 3) AS p50_ms,
  round(v[CAST(floor(n * 0.9) AS BIGINT) + 1], 3) AS p90_ms,
  round(v[CAST(floor(n * 0.95) AS BIGINT) + 1], 3) AS p95_ms,
  round(v[least(CAST(floor(n * 0.99) AS BIGINT), n - 1) + 1], 3) AS p99_ms,
  round(v[n], 3) AS max_ms
FROM s
"""

REQUEST_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) user_id, ts, status, request_id FROM access_log WHERE user_id IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, request_id) AS prev FROM r),
f AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st FROM l),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS requests, count(DISTINCT status) AS distinct_status
FROM s GROUP BY user_id, sid
"""
