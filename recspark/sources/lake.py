"""Writes of lake tables with read-back, and the current version of published tables.

A published table is written to a folder of its own and becomes the current
version by one row appended to the table's log of versions. Readers see the old
version or the new one, never a part. Earlier versions stay for running readers;
remove them by the retention rules of the lake. Tables written by
``replace_table`` keep no earlier version.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recspark.session import lake_dir, path_exists

log = logging.getLogger(__name__)

VERSION_LOG = "path STRING, published_at TIMESTAMP"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later steps do not
    recompute the plan that produced it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def write_counted(df: DataFrame, path: str, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` and count the rows written in the same pass (``observe``)."""
    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    rows = int(obs.get["rows"])
    return df.sparkSession.read.schema(df.schema).parquet(path), rows


def _version_log(spark: SparkSession, table: str) -> str:
    return f"{lake_dir(spark)}/current/{table}"


def make_current(spark: SparkSession, table: str, path: str) -> None:
    """Let readers of ``table`` find the finished version at ``path`` from now on."""
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").parquet(_version_log(spark, table))


def current_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the version of ``table`` published last; None before the first one."""
    versions = _version_log(spark, table)
    if not path_exists(spark, versions):
        return None
    return spark.read.schema(VERSION_LOG).parquet(versions).agg(F.max_by("path", "published_at")).first()[0]


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The version of ``table`` published last; None before the first one."""
    path = current_path(spark, table)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the current version of ``table``, empty the superseded one, and return what was written.

    The table has two folders that take turns. ``df`` may read the current
    version: it is written to the other folder, readers are switched in one
    step, and only then is the earlier folder overwritten with an empty table.
    A reader that still scans the earlier version then has to start again.
    """
    spark = df.sparkSession
    before = current_path(spark, table)
    folders = [f"{lake_dir(spark)}/tables/{table}/{name}" for name in ("a", "b")]
    path = folders[before == folders[0]]
    written = write_table(df, path)
    make_current(spark, table, path)
    if before in folders:
        write_table(written.limit(0), before)
    return written


def publish_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` to the fresh folder ``path``, make it the current version of ``table`` and return it."""
    written = write_table(df, path, mode="errorifexists")
    log.info("%s: %d rows published", table, written.count())
    make_current(df.sparkSession, table, path)
    return written
