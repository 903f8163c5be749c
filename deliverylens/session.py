"""Spark session settings the library is tuned for.

On a cluster the session comes from the platform; :func:`tune` only fills in
settings the reports rely on (adaptive execution with skew-join splitting,
small tasks, UTC session zone for wall-clock timestamps) when
they are unset.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Order and event rows are short: what is 1 MB in a shuffle takes some 40 MB where it is grouped and joined.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Compressed just as well in files, they are counted per order before the first shuffle.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_A_PARTITION = 4 << 20  # of a table's files; a shuffle of its rows takes up to four times as much


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED` settings that the session leaves unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def deal_finely(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles start with enough partitions for a table of that size; adaptive execution merges small ones.

    It never splits them, so with a fixed number tasks would grow with the tables.  The number is never lowered.
    """
    wanted = table_bytes // BYTES_A_PARTITION
    if wanted > int(spark.conf.get(INITIAL, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL, str(wanted))


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName("deliverylens")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_folder(spark: SparkSession) -> str:
    """The folder for tables that jobs write on the way: the shared checkpoint folder, or the warehouse of a local session.

    On a cluster without a shared folder this raises an error: executors would write where others cannot read.
    """
    found = shared_dir(spark)
    if found is None and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return found or spark.conf.get("spark.sql.warehouse.dir")


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None
