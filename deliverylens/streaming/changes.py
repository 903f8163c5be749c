"""The three growing tables as one stream of changes, so that one checkpoint orders all arrivals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deliverylens.sources.schemas import SCHEMAS

CHANGE_SCHEMA = ("kind string, actor_id bigint, order_id bigint, action string, time timestamp_ntz, "
                 "creation_time timestamp_ntz, product_ids array<bigint>")


def as_changes(df: DataFrame, kind: str) -> DataFrame:
    """Project rows of one raw table onto the common change schema."""
    def typed(c: str, t: str):
        return F.lit(None).cast(t).alias(c)
    if kind == "user_actions":
        return df.select(F.lit(kind).alias("kind"), F.col("user_id").alias("actor_id"), "order_id", "action",
                         "time", typed("creation_time", "timestamp_ntz"), typed("product_ids", "array<bigint>"))
    if kind == "courier_actions":
        return df.select(F.lit(kind).alias("kind"), F.col("courier_id").alias("actor_id"), "order_id", "action",
                         "time", typed("creation_time", "timestamp_ntz"), typed("product_ids", "array<bigint>"))
    return df.select(F.lit(kind).alias("kind"), typed("actor_id", "bigint"), "order_id", typed("action", "string"),
                     typed("time", "timestamp_ntz"), "creation_time", "product_ids")


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Back from the change schema to ``user_actions, courier_actions, delivery_orders`` rows."""
    k = F.col("kind")
    ua = changes.filter(k == "user_actions").select(F.col("actor_id").alias("user_id"), "order_id", "action", "time")
    ca = changes.filter(k == "courier_actions").select(F.col("actor_id").alias("courier_id"), "order_id",
                                                        "action", "time")
    o = changes.filter(k == "delivery_orders").select("order_id", "creation_time", "product_ids")
    return ua, ca, o


def change_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of changes from the three raw tables (paths by table name)."""
    streams = []
    for kind in ("user_actions", "courier_actions", "delivery_orders"):
        reader = spark.readStream.schema(SCHEMAS[kind])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(as_changes(reader.parquet(sources[kind]), kind))
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


def run_on_changes(spark: SparkSession, sources: dict[str, str], apply: Callable[[int, DataFrame, DataFrame, DataFrame], None],
                   checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a job that calls ``apply(batch id, user events, courier events, orders)`` for every micro-batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        apply(batch_id, *split_changes(batch))
        batch.unpersist()

    writer = (change_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
