"""Session helpers: a local session for development and a shared scratch root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings the jobs are sized for on a large cluster: many shuffle partitions
# that adaptive execution coalesces to ~256 MB each, 256 MB scan splits,
# skew-join splitting, UTC time, and Arrow batches of at most 1,000 rows for
# the pandas stages (sitemap documents and prompts are large rows).
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def cluster_session(app: str = "sieveworks", extra: dict[str, str] | None = None) -> SparkSession:
    """A session on the cluster the job was submitted to, with :data:`CLUSTER_SETTINGS`.

    ``spark.checkpoint.dir`` must name a shared folder (see :func:`shared_root`).
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sieveworks") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own (as in tests); a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    path = tempfile.mkdtemp(prefix="sieveworks-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads ``path`` from."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scratch(spark: SparkSession, name: str) -> str:
    """A new path under the shared root for one run of one job; its writer creates it."""
    return "/".join([shared_root(spark).rstrip("/"), name, f"run-{uuid.uuid4().hex}"])


def stage(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    The columns ``parts`` divide the files, so that a part is read alone.

    This cuts the lineage: later reads see the same rows in every branch,
    also when an executor is lost or a plan would run twice with different
    partitions.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(parts) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
