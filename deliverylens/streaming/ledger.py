"""A ledger of what every order adds to the live metrics, so that late events change those orders alone.

Each order's events are kept as a few facts: how often which actor did what to it
in which hour, and what its basket is worth.  The facts of later batches add up.
When a batch arrives, the ledger gives the orders it names twice: with the facts
before, to be subtracted, and with those after, to be added.  So a cancel that
comes days after its delivery takes back exactly what that order had added, and
no day is computed again.

The facts lie in blocks of neighbouring ``order_id``; a batch opens the blocks of
its own orders.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.operators.events import COUNTS, SUMS, order_events
from deliverylens.sources.folders import FolderTable

ORDERS_PER_BLOCK = 1_000_000
_KEYS = ["block", "order_id", "source", "actor_id", "date", "hour"]
_KINDS = {**dict.fromkeys(COUNTS, "long"), **dict.fromkeys(SUMS, "decimal(28,2)")}
FACTS = ", ".join(["block long, order_id long, source string, actor_id long, date date, hour int",
                   *[f"{c} {kind}" for c, kind in _KINDS.items()]])


def block_of(order_id: str | Column, orders_per_block: int = ORDERS_PER_BLOCK) -> Column:
    """The number of the block that an order belongs to."""
    return F.floor((F.col(order_id) if isinstance(order_id, str) else order_id) / orders_per_block).cast("long")


def added_up(facts: DataFrame) -> DataFrame:
    """One row per order, source, actor and hour."""
    return facts.groupBy(_KEYS).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _KINDS.items()])


def facts_of(user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame, products: DataFrame,
             orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """The facts (:data:`FACTS`) that some rows of the three growing tables state; rows without an order state none.

    They are not added up: few events of an order share their hour, so that would shuffle all of them to save little.
    """
    rows = order_events(user_actions, courier_actions, orders, products).where("order_id is not null")
    return rows.select(block_of("order_id", orders_per_block).alias("block"), *_KEYS[1:],
                       *[F.col(c).cast(kind).alias(c) for c, kind in _KINDS.items()])


class OrderLedger:
    """The facts of all orders, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, orders_per_block: int = ORDERS_PER_BLOCK):
        self.orders_per_block = orders_per_block
        self.facts = FolderTable(spark, os.path.join(root, "ledger"), FACTS, "block", fold=added_up)

    def changes(self, batch_id: int, user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame,
                products: DataFrame) -> DataFrame:
        """Enter a batch and return the facts of the orders it names, before (``sign`` -1) and after it (1).

        Every fact carries its order's standing: ``user_rows``, whether it is
        ``listed`` in the order table, ``cancelled`` and ``delivered``.  An order's facts
        may come in several rows that add up.  A batch that is entered again gives the
        same changes.
        """
        self.facts.write(facts_of(user_actions, courier_actions, orders, products, self.orders_per_block), batch_id)
        block = block_of("order_id", self.orders_per_block).alias("block")
        named = user_actions.select(block).unionByName(courier_actions.select(block)).unionByName(orders.select(block))
        blocks = [r["block"] for r in named.distinct().collect() if r["block"] is not None]
        new = self.facts.read_batch(blocks, batch_id)
        known = self.facts.read(blocks, batch_id).join(new.select("order_id"), "order_id", "left_semi")
        states = (known.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1))))
                  .unionByName(new.withColumn("sign", F.lit(1))))
        order = Window.partitionBy("sign", "order_id")
        self.facts.tidy(blocks, batch_id)
        return states.select(
            "*", F.coalesce(F.sum(F.when(F.col("source") == "user", F.col("rows"))).over(order), F.lit(0)).alias("user_rows"),
            F.max(F.col("source") == "order").over(order).alias("listed"),
            (F.coalesce(F.max("cancels").over(order), F.lit(0)) > 0).alias("cancelled"),
            (F.coalesce(F.max("delivers").over(order), F.lit(0)) > 0).alias("delivered"))
