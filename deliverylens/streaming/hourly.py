"""Hourly cancel rate, kept current from streams.

An order belongs to the hour of its creation and counts there as delivered or
cancelled, whichever its events say by now.  They may come long before or after
its order row.  No streaming state is kept for them: the ledger (:mod:`.ledger`)
looks the batch's orders up in stored blocks, and each hour's counts change by
what these orders count now less what they counted before.  So memory does not
grow with the history, and a cancel of any age still turns a delivered order into
a cancelled one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deliverylens.functions.money import pct
from deliverylens.sources.schemas import PRODUCTS
from deliverylens.streaming.changes import run_on_changes
from deliverylens.streaming.ledger import ORDERS_PER_BLOCK, OrderLedger
from deliverylens.streaming.versions import read_latest_version, write_version

HOURLY_SCHEMA = "hour int, orders long, delivered long, canceled long"


def hour_changes(states: DataFrame) -> DataFrame:
    """By how much each hour's counts change, from the ledger's changes."""
    orders = (states.where("source = 'order'").groupBy("sign", "order_id")
              .agg(F.min("date").alias("date"), F.min_by("hour", F.struct("date", "hour")).alias("hour"),
                   F.max("cancelled").alias("cancelled"), F.max("delivered").alias("delivered")))

    def signed(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("sign")).otherwise(0))

    return orders.groupBy("hour").agg(F.sum("sign").alias("orders"), signed("delivered and not cancelled").alias("delivered"),
                                      signed("cancelled").alias("canceled"))


def latest_hourly(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Newest version of the hourly counts (optionally older than version ``before``)."""
    return read_latest_version(spark, os.path.join(root, "hourly"), HOURLY_SCHEMA, before)


def hourly_report(counts: DataFrame) -> DataFrame:
    """``hour, delivered, canceled, cancel_rate`` from hourly counts."""
    return (counts.filter(F.col("orders") > 0)
            .select(F.col("hour").cast("int").alias("hour"), "delivered", "canceled",
                    pct("canceled", "orders").alias("cancel_rate"))
            .orderBy("hour"))


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table written by :func:`live_hourly_cancel_rate` after its latest micro-batch."""
    schema = hourly_report(latest_hourly(spark, root)).schema
    return (read_latest_version(spark, os.path.join(root, "report"), schema)
            .select("hour", "delivered", "canceled", "cancel_rate").orderBy("hour"))


def live_hourly_cancel_rate(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            orders_per_block: int = ORDERS_PER_BLOCK) -> StreamingQuery:
    """Streaming job keeping ``<root>/hourly`` (versioned counts) and ``<root>/report`` current."""
    ledger = OrderLedger(spark, root, orders_per_block)
    no_prices = spark.createDataFrame([], PRODUCTS)

    def apply(batch_id: int, *rows: DataFrame) -> None:
        changes = hour_changes(ledger.changes(batch_id, *rows, no_prices))
        summed = (latest_hourly(spark, root, before=batch_id).unionByName(changes).groupBy("hour")
                  .agg(*[F.sum(c).alias(c) for c in ("orders", "delivered", "canceled")]))
        write_version(summed, os.path.join(root, "hourly"), batch_id)
        write_version(hourly_report(latest_hourly(spark, root)), os.path.join(root, "report"), batch_id)

    return run_on_changes(spark, sources, apply, checkpoint, max_files_per_trigger, available_now)
