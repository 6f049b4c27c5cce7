"""Session helpers: a tuned local session and the shared output folder.

Jobs that must write a table write it under the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; only a local
session without it gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "learntrace", cores: int | str = "*",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with settings suited to this package."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without one gets a fresh private folder; a
    cluster session without one is an error, since a machine-local folder
    would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = sc._jsc.sc().getCheckpointDir()
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        # setCheckpointDir adds a unique child folder; its parent is the root.
        return os.path.dirname(current.get().rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that write tables on a cluster")
    root = tempfile.mkdtemp(prefix="learntrace-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job's written tables."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and fixes values that would differ between
    recomputations, such as task ids.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
