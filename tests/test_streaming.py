"""Streaming jobs: batch-equal results and restarts that neither lose nor repeat rows."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from recspark import oracle
from recspark.plans import serving, telemetry
from recspark.sources.buckets import change_buckets, read_buckets
from recspark.sources.tables import SCHEMAS
from recspark.streaming import jobs


def test_rec_upsert_stream_equals_batch_merge(spark, tiny):
    assert oracle.diff(jobs.rec_upsert_stream(spark, tiny), serving.MERGED_RECS_SQL, tiny) is None


def test_landing_restart_does_not_duplicate(spark, tiny, tmp_path):
    out, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = jobs.land_owned_stream(spark, tiny, out, ckpt).count()
    again = jobs.land_owned_stream(spark, tiny, out, ckpt).count()
    expected = spark.read.parquet(f"{tiny}/owned_games.parquet").filter("steamid IS NOT NULL").count()
    assert first == again == expected


def test_dedupe_stream_keeps_one_line_per_request(spark, tiny):
    df = jobs.access_log_dedupe_stream(spark, tiny)
    assert df.count() == df.select("request_id").distinct().count()
    assert df.count() == spark.read.parquet(f"{tiny}/access_log.parquet").select("request_id").distinct().count()


def test_windowed_counts_bounded_by_exact_counts(spark, tiny):
    got = {(r["window_start"], r["route"]): r["requests"] for r in jobs.windowed_request_counts_stream(spark, tiny).collect()}
    exact = spark.read.parquet(f"{tiny}/access_log.parquet").dropDuplicates(["request_id"]).selectExpr(
        "window(ts, '1 minute').start AS s", "route"
    ).groupBy("s", "route").count().collect()
    exact = {(r["s"], r["route"]): r["count"] for r in exact}
    assert set(got) <= set(exact)
    assert all(0 < got[k] <= exact[k] for k in got)


def test_latency_history_survives_a_restart_within_its_rank_error(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.01/access_log.parquet")
    feed, out, state = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "state")
    half = F.pmod(F.xxhash64("request_id", "logged_at"), F.lit(2))
    for part in (0, 1):  # the second half arrives after the first run has stopped
        log.where(half == part).unionByName(log.limit(50)).coalesce(1).write.parquet(str(feed / f"access_log-{part}.parquet"))
        summaries = jobs.latency_summaries_stream(spark, str(feed), out, state, max_files=1)
    found = {(r.period, r.period_start, r.route): r for r in jobs.latency_history(summaries).collect()}
    groups = defaultdict(list)
    for r in log.dropDuplicates(["request_id"]).select("ts", "route", "duration_ms").collect():
        for period, start in (("hour", r.ts.replace(minute=0, second=0, microsecond=0)), ("day", r.ts.replace(hour=0, minute=0, second=0, microsecond=0)),
                              ("month", r.ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0))):
            groups[period, start, r.route].append(r.duration_ms)
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        assert found[key].requests == len(values)
        for share in jobs.PERCENTILES:
            got, place = found[key][f"p{round(100 * share)}_ms"], int(len(values) * share)
            first, last = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            assert first <= last and first - 0.01 * len(values) <= place <= last + 0.01 * len(values)


def test_progress_is_logged_once_per_mark(spark, tmp_path, caplog):
    row = lambda k: (str(k), 1, [(1, None, 5, k % 2, None)], None)
    feed, out, state = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "state")
    with caplog.at_level("INFO", logger=jobs.log.name):
        for part in range(3):
            rows = spark.createDataFrame([row(k) for k in range(part * 4, part * 4 + 4)], SCHEMAS["owned_games"])
            rows.coalesce(1).write.parquet(str(feed / f"owned_games-{part}.parquet"))
            totals = jobs.ingest_progress_from_stream(spark, str(feed), out, state, every=5).collect()
    assert [tuple(r) for r in totals] == [(12, 12, 6)]
    assert [m.split(";")[0] for m in caplog.messages] == ["ingestion progress: 5 users reached", "ingestion progress: 10 users reached"]


def test_sessions_join_over_late_lines_and_a_restart(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{source}/access_log.parquet")
    feed, out, state = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "state")
    part_of = F.pmod(F.xxhash64("request_id", "logged_at"), F.lit(3))  # lines of one session arrive in any order
    for part in range(3):
        log.where(part_of == part).unionByName(log.limit(20)).coalesce(1).write.parquet(str(feed / f"access_log-{part}.parquet"))
        sessions = jobs.sessions_from_stream(spark, str(feed), out, state, max_files=1)
    assert oracle.diff(sessions, telemetry.REQUEST_SESSIONS_SQL, source) is None


def test_a_small_change_rewrites_its_buckets_only(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "user STRING, n INT"
    greatest = lambda rows: rows.groupBy("user").agg(F.max("n").alias("n"))
    first = spark.createDataFrame([(str(k), k) for k in range(500)], schema)
    assert len(change_buckets(first, table, "user", 0, greatest, buckets=16)) == 16
    before = read_buckets(spark, table)
    small = spark.createDataFrame([("7", 1000), ("8", 1), ("new", 5)], schema)
    assert 1 <= len(change_buckets(small, table, "user", 1, greatest)) <= 3
    assert change_buckets(small.withColumn("n", F.col("n") * 2), table, "user", 1, greatest) == []  # a replay
    assert change_buckets(small.limit(0), table, "user", 2, greatest) == []
    expected = {str(k): k for k in range(500)}
    assert {r.user: r.n for r in before.collect()} == expected  # a reader from before the change
    # A change that was cut off before its last step stays unseen, and is made again.
    small.withColumn("bucket", F.lit(3)).write.partitionBy("bucket").parquet(f"{table}/data/3")
    assert {r.user: r.n for r in read_buckets(spark, table).collect()} == expected | {"7": 1000, "new": 5}
    change_buckets(spark.createDataFrame([("9", 90)], schema), table, "user", 3, greatest)
    assert {r.user: r.n for r in read_buckets(spark, table).collect()} == expected | {"7": 1000, "new": 5, "9": 90}
