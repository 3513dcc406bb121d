"""Session settings the jobs rely on, and the shared working folder.

The library uses whatever session it is given. `recommended_conf` lists the
settings a cluster session should carry: adaptive execution with skew-join
splitting (hot sellers, products and people), ANSI mode, and a shared
checkpoint folder for the lineage cuts that dense numbering needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "ordermart.work.dir"
BROADCAST_ROWS_CONF = "ordermart.broadcast.maxRows"
# About 25-40 MB as a hashed broadcast relation of 32-character IDs and display IDs.
DEFAULT_BROADCAST_ROWS = 250_000


def recommended_conf() -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or one in the warehouse when none is configured.

    Jobs cut lineage with reliable `checkpoint()` only, so a lost executor never
    forces a recount that could renumber keys.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        # The warehouse is shared by all executors too, whatever the master.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        found = spark.sparkContext.getCheckpointDir()
    return found


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs when the caller names none.

    `ordermart.work.dir` if set, else a folder beside the checkpoints.
    """
    try:
        configured = spark.conf.get(WORK_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ordermart-work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Removes a working folder; only for the run that made it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_row_limit(spark: SparkSession) -> int:
    try:
        value = spark.conf.get(BROADCAST_ROWS_CONF)
    except Exception:
        value = None
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
