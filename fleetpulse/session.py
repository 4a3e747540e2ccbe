"""Spark session and shared work folders.

Jobs that write intermediate tables (landing tables, report versions,
streaming checkpoints) place them under the cluster's shared checkpoint
folder, read from ``spark.checkpoint.dir``; each run takes a fresh,
uniquely named sub-folder so that runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "fleetpulse", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the queries assume (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Let Spark remove checkpoint files once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetpulse/{job}-{uuid.uuid4().hex}"


def materialize(df, name: str = "intermediate"):
    """Checkpoint ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate feeds several branches of a plan (column
    pruning makes the branches differ, so Spark cannot reuse their
    shuffles). The reliable checkpoint cuts the lineage, so a lost executor
    costs a re-read rather than a recomputation from the raw tables. (A
    written Parquet table was measured slower for these small key tables.)
    ``name`` documents the intermediate at the call site.
    """
    return df.checkpoint(eager=True)
