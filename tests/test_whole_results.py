"""No row lost: folder tables in streams, the full number of negatives, percentile ranks of small groups."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from recspark.plans import telemetry
from recspark.streaming import jobs


def test_stream_reads_folder_tables_and_new_files(spark, tiny, tmp_path):
    feed = spark.read.parquet(f"{tiny}/owned_games.parquet").where("steamid IS NOT NULL")
    folder = tmp_path / "feeds" / "owned_games.parquet"
    feed.repartition(3).write.parquet(str(folder))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    assert jobs.land_owned_stream(spark, str(tmp_path / "feeds"), out, checkpoint).count() == feed.count()
    feed.limit(5).coalesce(1).write.mode("append").parquet(str(folder))
    assert jobs.land_owned_stream(spark, str(tmp_path / "feeds"), out, checkpoint).count() == feed.count() + 5


def test_approximate_percentiles_stay_within_one_percent_of_ranks(spark, tiny):
    log = telemetry.access_log(spark, tiny)
    values = telemetry._with_all(log).groupBy("route").agg(F.sort_array(F.collect_list("duration_ms")).alias("v"))
    groups = {r.route: r.v for r in values.collect()}
    for r in telemetry.approx_percentiles_of(log).collect():
        v = groups[r.route]
        for name, x in telemetry.PERCENTILES:
            ranks = [k for k, d in enumerate(v) if d == r[name]]
            assert min(abs(k - int(len(v) * x)) for k in ranks) <= 0.01 * len(v)
