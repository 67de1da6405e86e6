"""Session construction and shared-storage helpers.

Jobs never pick a machine-local temporary folder on a cluster: lineage is cut
with ``DataFrame.checkpoint`` into the folder named by ``spark.checkpoint.dir``
and tables are written under a lake folder derived from it (or from
``recspark.lake.dir`` when set).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "recspark.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "recspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with AQE, UTC session time, Arrow transfer and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) when the
    cluster names one. Only a local-mode session without one gets a fresh
    private folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="recspark-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs (``recspark.lake.dir`` or under the checkpoint dir)."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/lake"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the lake root."""
    return f"{lake_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def strip_scheme(path: str) -> str:
    """Local path of a ``file:`` URI (other schemes are returned as given)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "build_session",
    "checkpoint_dir",
    "lake_dir",
    "run_dir",
    "path_exists",
    "strip_scheme",
]


def materialize(df, name: str):
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` but computes the input a single time;
    a lost executor re-reads the written files instead of recomputing.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
