"""Tables that are changed a little at a time, of which only the touched part is rewritten.

Rows are dealt to buckets by the hash of a key. A change reads the buckets that
it touches, merges them with the new rows and writes them to a folder of its own.
One small file then names the folder that holds each bucket from now on. Readers
follow the last such file, so they see a change whole or not at all. Superseded
buckets stay for readers that still scan them; remove them by the retention
rules of the lake.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.session import path_exists

log = logging.getLogger(__name__)

PLACES = "bucket INT, folder BIGINT, buckets INT"


def _places(spark: SparkSession, table: str) -> tuple[int, dict[int, int], int | None]:
    """Version of the last finished change, folder of each bucket, and number of buckets."""
    versions = f"{table}/versions"
    if not path_exists(spark, versions):
        return -1, {}, None
    found = spark.read.schema(PLACES + ", version BIGINT").parquet(versions)
    last = found.agg(F.max("version")).first()[0]
    if last is None:
        return -1, {}, None
    rows = found.where(F.col("version") == last).collect()  # one row per bucket
    return last, {r["bucket"]: r["folder"] for r in rows}, rows[0]["buckets"]


def _read(spark: SparkSession, table: str, places: dict[int, int]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(places.items())])


def read_buckets(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as the last finished change left it; None before the first one."""
    _, places, _ = _places(spark, table)
    return _read(spark, table, places) if places else None


def change_buckets(
    new: DataFrame, table: str, key: str, version: int, merge: Callable[[DataFrame], DataFrame], buckets: int = 64,
) -> list[int]:
    """Merge ``new`` rows into ``table`` and return the buckets written.

    ``merge`` turns the kept and the new rows of some keys, together, into the
    rows to keep, with the same columns. Changes have rising versions; one that
    was finished before is not made again, so a micro-batch may be replayed.
    The number of buckets is fixed by the first change.
    """
    spark = new.sparkSession
    last, places, fixed = _places(spark, table)
    if version <= last:
        return []
    buckets = fixed or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    new = new.persist()
    try:
        touched = sorted(r[0] for r in new.select(bucket).distinct().collect())  # at most ``buckets`` numbers
        if not touched:
            return []
        kept = {b: places[b] for b in touched if b in places}
        rows = _read(spark, table, kept).unionByName(new) if kept else new
        merged = merge(rows).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/data/{version}")
    finally:
        new.unpersist()
    places |= dict.fromkeys(touched, version)
    listed = spark.createDataFrame([(b, folder, buckets) for b, folder in places.items()], PLACES)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{table}/versions/version={version}")
    log.info("%s: %d of %d buckets rewritten", table, len(touched), buckets)
    return touched
