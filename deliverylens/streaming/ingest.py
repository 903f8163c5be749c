"""Streaming ingestion of the raw tables.

Event logs: each micro-batch is validated; malformed rows are written to the
quarantine folder of that batch (rewritten whole on a replay), and valid rows
not already stored are appended to the clean log, partitioned by event hour.
The "already stored" check reads only the hours the batch touches, so late rows
of any age are still deduplicated against what was ingested before.

Orders: each micro-batch is written as its own batch folder of a merge-on-read
table; reading the table keeps, per ``order_id``, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from deliverylens.sources import validate as val
from deliverylens.sources.schemas import SCHEMAS

_LOG_VALIDATORS = {
    "user_actions": val.validate_user_actions,
    "courier_actions": val.validate_courier_actions,
}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when no rows were written there yet.

    Any other failure to read it is raised: taking an unreadable store for an
    empty one would store its rows again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<root>/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def append_new_log_rows(spark: SparkSession, good: DataFrame, clean_path: str) -> None:
    """Append distinct rows of ``good`` that ``clean_path`` does not hold yet (partitioned by ``hour``).

    Copies of a row share its exact time, so only the hours of the new rows are read.
    """
    rows = good.distinct().withColumn("hour", F.date_format("time", "'h'yyyy-MM-dd-HH"))
    stored = read_if_exists(spark, clean_path)
    if stored is not None:
        hours = [r["hour"] for r in rows.select("hour").distinct().collect()]
        rows = rows.join(stored.filter(F.col("hour").isin(hours)), rows.columns, "left_anti")
    rows.write.mode("append").partitionBy("hour").parquet(clean_path)


def ingest_log(spark: SparkSession, source: str, target: str, kind: str, checkpoint: str,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream a raw event log (``user_actions`` or ``courier_actions``) into its clean log.

    Writes ``<target>/<kind>`` (clean, partitioned by ``hour``) and
    ``<target>/<kind>_quarantine`` (one folder per micro-batch).
    """
    validator = _LOG_VALIDATORS[kind]
    clean_path = os.path.join(target, kind)
    quarantine = os.path.join(target, f"{kind}_quarantine")
    reader = spark.readStream.schema(SCHEMAS[kind])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        good, bad = validator(batch)
        write_batch_folder(bad, quarantine, batch_id)
        append_new_log_rows(spark, good, clean_path)

    writer = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_log(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """The clean log written by :func:`ingest_log`, in the declared schema; empty if no row was valid."""
    log = read_if_exists(spark, os.path.join(target, kind))
    if log is None:
        return spark.createDataFrame([], SCHEMAS[kind])
    return log.select([f.name for f in SCHEMAS[kind]])


def upsert_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  compact_every: int = 20) -> StreamingQuery:
    """Stream order rows into the order table keyed by ``order_id``; merge its log every ``compact_every`` batches.

    Each micro-batch keeps its last row per ``order_id`` and lands in
    ``<target>/delivery_orders_log/batch=<id>``; rows without id or time go
    to ``<target>/delivery_orders_quarantine``.
    """
    log = os.path.join(target, "delivery_orders_log")
    quarantine = os.path.join(target, "delivery_orders_quarantine")
    reader = spark.readStream.schema(SCHEMAS["delivery_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        good, bad = val.split_orders(batch.withColumn("seq", F.monotonically_increasing_id()))
        write_batch_folder(bad.drop("seq"), quarantine, batch_id)
        last = (good.groupBy("order_id")
                .agg(F.max_by(F.struct("creation_time", "product_ids"), "seq").alias("row"))
                .select("order_id", "row.creation_time", "row.product_ids"))
        write_batch_folder(last, log, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_orders(spark, target)

    writer = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_per_order(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("order_id")
            .agg(F.max_by(F.struct("creation_time", "product_ids"), "batch").alias("row"))
            .select("order_id", "row.creation_time", "row.product_ids"))


def read_order_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged order table: per ``order_id``, the row of the latest batch.

    Reads the newest compacted base (if any) and only the batch folders after
    it; the ``batch`` partition column prunes the older ones.
    """
    log = spark.read.parquet(os.path.join(target, "delivery_orders_log"))
    base = read_if_exists(spark, os.path.join(target, "delivery_orders_base"))
    if base is None:
        return _latest_per_order(log)
    newest = base.agg(F.max("upto").alias("upto")).first()["upto"]
    base_rows = (base.filter(F.col("upto") == newest)
                 .select("order_id", "creation_time", "product_ids", F.lit(newest).cast("long").alias("batch")))
    recent = log.filter(F.col("batch") > newest).select("order_id", "creation_time", "product_ids", "batch")
    return _latest_per_order(base_rows.unionByName(recent))


def compact_orders(spark: SparkSession, target: str) -> int:
    """Write the merged order table as a new base ``upto=<last batch>``; returns that batch id.

    Later reads combine this base with newer batches only.  The base is
    appended as its own partition and written once: a repeated call for the
    same last batch finds it present and writes nothing.
    """
    log = spark.read.parquet(os.path.join(target, "delivery_orders_log"))
    upto = log.agg(F.max("batch").alias("b")).first()["b"]
    base = read_if_exists(spark, os.path.join(target, "delivery_orders_base"))
    if base is not None and base.filter(F.col("upto") == upto).limit(1).count() > 0:
        return upto
    merged = read_order_table(spark, target).withColumn("upto", F.lit(upto).cast("long"))
    merged.write.mode("append").partitionBy("upto").parquet(os.path.join(target, "delivery_orders_base"))
    return upto
