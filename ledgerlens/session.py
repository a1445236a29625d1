"""Session settings the jobs rely on.

All day, hour and minute buckets are UTC, so every job pins the session
time zone to UTC.  Jobs that cut lineage or keep state write under the
folder named by ``spark.checkpoint.dir``; on a cluster that setting must
name a shared folder, in local mode a private scratch folder is made when
it is unset.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TABLES_CONF = "ledgerlens.tables.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session configured for the jobs of this library."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (every bucket in this library is UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job state and published tables.

    Read from ``spark.checkpoint.dir`` (or from a checkpoint folder already
    set on the context).  Only a local-mode session without either gets a
    fresh private folder; a cluster session without it is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # The context nests checkpoints in a per-context sub-folder.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has its shared folder; return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def tables_dir(spark: SparkSession) -> str:
    """Folder under which the jobs publish their tables and keep job state.

    ``ledgerlens.tables.dir`` when set, else ``ledgerlens-tables`` inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get(TABLES_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/ledgerlens-tables"


def materialise(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job reads the same intermediate result several times (a
    ledger filtered out of a very large table, a wallet x day grid): later
    reads take the written files instead of recomputing the input scans,
    and a lost executor does not replay the whole chain.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
