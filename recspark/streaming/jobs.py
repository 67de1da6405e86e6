"""Streaming jobs over file streams of the feeds.

Each job reads its feed as a file stream with an explicit schema, keeps its
progress in a checkpoint folder (a restart resumes where it stopped) and
writes either an append-only Parquet table (exactly-once file sink) or, for
keyed state, micro-batches merged idempotently into tables of which only the
touched buckets are rewritten.
Calls use ``trigger(availableNow=True)`` so a run processes what has arrived
and stops; the same code runs continuously with another trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.operators.core import latest_per_key
from recspark.operators.sessions import assign_sessions
from recspark.plans.telemetry import SESSION_GAP_SECONDS
from recspark.session import path_exists, run_dir
from recspark.sources.buckets import change_buckets, read_buckets
from recspark.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """File stream of one feed, picked up as it lands.

    The feed is whatever ``data_dir`` holds under its name: single files
    (``feed.parquet``, ``feed-2.parquet``) or folders of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_with_state_on_disk(spark: SparkSession, writer):
    """Start a query whose state can outgrow memory; other queries of the session keep their setting."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- landing


def land_owned_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Append every ownership row with a steamid to the bronze table, exactly once across restarts."""
    rows = read_stream(spark, data_dir, "owned_games").filter(F.col("steamid").isNotNull())
    q = (
        rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    _run(q)
    return spark.read.schema(SCHEMAS["owned_games"]).parquet(out_dir)


def owned_games_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-landing")
    return land_owned_stream(spark, data_dir, f"{base}/bronze_owned_games", f"{base}/_checkpoint")


# ---------------------------------------------------------------- log de-duplication


def dedupe_log_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """First line of every request_id, late lines included; seen ids live in the checkpointed state."""
    lines = read_stream(spark, data_dir, "access_log").dropDuplicates(["request_id"])
    writer = lines.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    _run(_start_with_state_on_disk(spark, writer.outputMode("append").trigger(availableNow=True)))
    return spark.read.schema(SCHEMAS["access_log"]).parquet(out_dir)


def access_log_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-dedupe")
    return dedupe_log_stream(spark, data_dir, f"{base}/access_log", f"{base}/_checkpoint")


# ---------------------------------------------------------------- windowed counts


def windowed_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, lateness: str = "10 minutes"
) -> DataFrame:
    """Per-minute request counts by route with a lateness limit.

    Lines whose ts is more than ``lateness`` behind the stream's greatest ts
    are dropped by the watermark; copies of a request are removed within the
    watermark. Each micro-batch's updated windows are written as a new
    versioned part keyed by batch id (idempotent on replay); the result is
    the latest count per (window, route).
    """
    lines = read_stream(spark, data_dir, "access_log").withWatermark("ts", lateness).dropDuplicatesWithinWatermark(
        ["request_id"]
    )
    counts = lines.groupBy(F.window("ts", "1 minute").alias("w"), "route").agg(F.count(F.lit(1)).alias("requests"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route", "requests",
            F.lit(epoch).cast("long").alias("epoch"),
        ).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    q = (
        counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _run(q)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "window_start TIMESTAMP, window_end TIMESTAMP, route STRING, requests BIGINT")
    parts = spark.read.parquet(out_dir)
    latest = latest_per_key(parts.select("window_start", "route", "window_end", "requests", "epoch"), ["window_start", "route"], ["epoch"])
    return latest.select("window_start", "window_end", "route", F.col("requests").cast("bigint"))


def windowed_request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-windows")
    return windowed_counts_stream(spark, data_dir, f"{base}/counts", f"{base}/_checkpoint")


# ---------------------------------------------------------------- latency history

SKETCH_SIZE = 2000  # rank error of about 0.1 %; groups of fewer values are kept whole
PERCENTILES = (0.50, 0.90, 0.95, 0.99)
JUST_ABOVE = 1e-5  # a whole n * X then means the value behind it, also after rounding
MINUTE, HOUR, DAY = 60, 3600, 86_400


def latency_summaries_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append latency summaries per minute of ts and route; returns all summaries so far.

    A summary holds the number of requests and a quantile sketch. Each request_id counts
    once, however late its line or a copy arrives. A minute gets a further
    summary from every micro-batch with lines of it; readers add them up. A micro-batch
    that runs again after a restart replaces its own summaries.
    """
    lines = read_stream(spark, data_dir, "access_log", max_files).select("request_id", "ts", "route", "duration_ms").dropDuplicates(["request_id"])

    def summarise(batch: DataFrame, epoch: int) -> None:
        minute = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / MINUTE) * MINUTE)
        batch.groupBy(minute.alias("minute"), "route").agg(
            F.count("*").alias("requests"), F.kll_sketch_agg_double("duration_ms", F.lit(SKETCH_SIZE)).alias("sketch")
        ).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    writer = lines.writeStream.foreachBatch(summarise).option("checkpointLocation", checkpoint)
    _run(_start_with_state_on_disk(spark, writer.trigger(availableNow=True)))
    schema = "minute TIMESTAMP, route STRING, requests BIGINT, sketch BINARY"
    return spark.read.schema(schema).parquet(out_dir) if path_exists(spark, out_dir) else spark.createDataFrame([], schema)


def latency_history(summaries: DataFrame) -> DataFrame:
    """Requests and latency percentiles per route for every hour, day and month (UTC), from minute summaries alone.

    A percentile X is a latency whose place in the sorted group is within 1 % of
    the group's size of floor(n * X).
    """
    seconds = F.unix_seconds("minute")
    first_of_month = F.unix_date(F.trunc(F.date_from_unix_date(F.floor(seconds / DAY).cast("int")), "month")).cast("long") * DAY
    starts = {"hour": F.floor(seconds / HOUR) * HOUR, "day": F.floor(seconds / DAY) * DAY, "month": first_of_month}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.timestamp_seconds(start).alias("period_start")) for name, start in starts.items()])
    merged = summaries.withColumn("_p", F.explode(periods)).groupBy("_p.period", "_p.period_start", "route").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    return merged.select(
        "period", "period_start", "route", "requests",
        *[F.kll_sketch_get_quantile_double("_sketch", F.lit(x + JUST_ABOVE)).alias(f"p{round(100 * x)}_ms") for x in PERCENTILES])


def latency_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles of past hours, days and months from summaries kept by a stream over the log."""
    base = run_dir(spark, "stream-latency")
    return latency_history(latency_summaries_stream(spark, data_dir, f"{base}/summaries", f"{base}/_checkpoint"))


# ---------------------------------------------------------------- keyed upserts


def rec_upsert_from_stream(spark: SparkSession, data_dir: str, table_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Merge each micro-batch of published lists into the serving state, keyed by (user_id, rank).

    A key keeps its row with the greatest (published_at, model_version), so late
    old batches never overwrite newer rows. Only the buckets of users in the
    batch are rewritten. ``checkpoint`` belongs to the table: start both afresh or neither.
    """
    cols = ["user_id", "rank", "steam_appid", "score", "model_version", "published_at"]
    newest = lambda rows: latest_per_key(rows, ["user_id", "rank"], ["published_at", "model_version"]).select(*cols)

    def merge(batch: DataFrame, epoch: int) -> None:
        change_buckets(batch.select(*cols), table_dir, "user_id", epoch, newest)

    lists = read_stream(spark, data_dir, "rec_updates", max_files)
    _run(lists.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return (read_buckets(spark, table_dir) or spark.createDataFrame([], SCHEMAS["rec_updates"])).select(*cols[:-1])


def rec_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-recs")
    return rec_upsert_from_stream(spark, data_dir, f"{base}/user_recommendations", f"{base}/_checkpoint")


# ---------------------------------------------------------------- sessions


def joined_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of a user that lie less than ``gap_seconds`` apart, or overlap, become one."""
    in_time = Window.partitionBy("user_id").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) >= gap_seconds * 1_000_000)
    numbered = sessions.withColumn("_new", apart.cast("int")).withColumn("_id", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
        F.array_distinct(F.flatten(F.collect_list("statuses"))).alias("statuses"),
    ).drop("_id")


def sessions_from_stream(
    spark: SparkSession, data_dir: str, table_dir: str, checkpoint: str, max_files: int | None = None, gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Activity sessions kept up to date by a stream over the log; returns all sessions so far.

    Lines of a micro-batch first become sessions of their own, which then join
    the stored ones of the same users: a late line may extend a session or make
    two into one. Each request_id counts once. ``checkpoint`` belongs to the table.
    """
    lines = read_stream(spark, data_dir, "access_log", max_files).where("user_id IS NOT NULL")
    lines = lines.select("user_id", "ts", "status", "request_id").dropDuplicates(["request_id"])

    def merge(batch: DataFrame, epoch: int) -> None:
        found = assign_sessions(batch.persist(), "user_id", "ts", gap_seconds, tie="request_id").groupBy("user_id", "session_id").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("requests"), F.collect_set("status").alias("statuses"))
        change_buckets(found.drop("session_id"), table_dir, "user_id", epoch, lambda rows: joined_sessions(rows, gap_seconds))
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    _run(_start_with_state_on_disk(spark, writer.trigger(availableNow=True)))
    stored = read_buckets(spark, table_dir) or spark.createDataFrame(
        [], "user_id STRING, first TIMESTAMP, last TIMESTAMP, requests BIGINT, statuses ARRAY<INT>")
    return stored.select(
        "user_id", F.col("first").alias("session_start"), (F.col("last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        "requests", F.size("statuses").cast("bigint").alias("distinct_status"))


def request_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions of players, kept by a stream over the log."""
    base = run_dir(spark, "stream-sessions")
    return sessions_from_stream(spark, data_dir, f"{base}/sessions", f"{base}/_checkpoint")


# ---------------------------------------------------------------- ingestion progress


def ingest_progress_from_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, every: int = 500) -> DataFrame:
    """Running totals of the snapshot stream, logged once for every further ``every`` users counted.

    Files are taken one at a time. The marks already logged follow from the
    totals written before, so a restart goes on where the last run stopped.
    """
    rows = read_stream(spark, data_dir, "owned_games", max_files=1).filter(F.col("steamid").isNotNull())
    n_games = F.when(F.col("games").isNull(), F.lit(0)).otherwise(F.size("games"))
    recent = F.when(F.col("games").isNull(), F.lit(0)).otherwise(F.size(F.filter("games", lambda g: g["playtime_2weeks"] > 0)))
    totals = rows.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(n_games), F.lit(0)).cast("bigint").alias("owned_games"),
        F.coalesce(F.sum(recent), F.lit(0)).cast("bigint").alias("recently_played"),
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        before = spark.read.parquet(out_dir).where(F.col("epoch") < epoch).agg(F.max("users")).first()[0] if path_exists(spark, out_dir) else 0
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")
        row = batch.first()
        for mark in range((before or 0) // every + 1, row["users"] // every + 1):
            log.info("ingestion progress: %d users reached; %d users, %d games, %d recently played so far", mark * every, *row)

    q = (
        totals.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _run(q)
    parts = spark.read.parquet(out_dir)
    last = parts.agg(F.max("epoch")).first()[0]
    return parts.filter(F.col("epoch") == last).select("users", "owned_games", "recently_played")


def ingest_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-progress")
    return ingest_progress_from_stream(spark, data_dir, f"{base}/totals", f"{base}/_checkpoint")
