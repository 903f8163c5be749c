"""The four-table snapshot every report reads.

``load_tables`` scans parquet tables with their declared schemas, so a file
with a wider or differently typed schema is cast on read, and Catalyst prunes
the columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deliverylens.session import deal_finely
from deliverylens.sources.folders import stored_bytes
from deliverylens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class DeliveryTables:
    """User events, courier events, orders and products of one snapshot."""

    user_actions: DataFrame
    courier_actions: DataFrame
    orders: DataFrame
    products: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.user_actions.sparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (file or directory) with its declared schema."""
    path = os.path.join(folder, f"{name}.parquet")
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    deal_finely(spark, stored_bytes(spark, path))
    return table


def load_tables(spark: SparkSession, folder: str) -> DeliveryTables:
    """Scan the four raw tables of a folder as one snapshot."""
    return DeliveryTables(
        user_actions=read_table(spark, folder, "user_actions"),
        courier_actions=read_table(spark, folder, "courier_actions"),
        orders=read_table(spark, folder, "delivery_orders"),
        products=read_table(spark, folder, "products"),
    )


def load_catalog_tables(spark: SparkSession, database: str | None = None) -> DeliveryTables:
    """Read the four tables by name from the session catalog, cast to the declared schemas."""
    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}" if database else name)
    return from_frames(table("user_actions"), table("courier_actions"), table("delivery_orders"), table("products"))


def from_frames(user_actions: DataFrame, courier_actions: DataFrame,
                orders: DataFrame, products: DataFrame) -> DeliveryTables:
    """Bundle DataFrames already in memory, casting them to the declared schemas."""
    def cast(df: DataFrame, name: str) -> DataFrame:
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
    return DeliveryTables(cast(user_actions, "user_actions"), cast(courier_actions, "courier_actions"),
                          cast(orders, "delivery_orders"), cast(products, "products"))
