"""Small result tables kept as numbered versions: a reader takes the newest, a repeated batch replaces its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.streaming.ingest import read_if_exists


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as ``<path>/version=<n>``, replacing only an earlier attempt of that same version.

    A version without rows leaves no folder, so every version is also noted in ``<path>_versions``.
    """
    def write(rows: DataFrame, to: str) -> None:
        (rows.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(to))

    write(df, path)
    write(df.sparkSession.range(1), f"{path}_versions")


def read_latest_version(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows (``schema``) of the newest version under ``path``, optionally older than ``before``; none if it has none."""
    versions, table = read_if_exists(spark, f"{path}_versions"), read_if_exists(spark, path)
    if versions is not None and before is not None:
        versions = versions.filter(F.col("version") < before)
    newest = None if versions is None else versions.agg(F.max("version")).first()[0]
    if table is None or newest is None:
        return spark.createDataFrame([], schema)
    return table.filter(F.col("version") == newest).drop("version")
