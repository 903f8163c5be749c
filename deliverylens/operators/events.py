"""The three growing tables as one list of what happened to each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.orders import order_totals
from deliverylens.sources.schemas import ACCEPT, CANCEL, CREATE, DELIVER

COUNTS = ["rows", "creates", "cancels", "accepts", "delivers", "units"]
SUMS = ["value", "tax"]


def order_events(user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per event of either log, and one per order and hour of creation; each table is scanned once.

    ``source`` is ``user``, ``courier`` or ``order``.  Events have their ``actor_id``,
    ``time`` and a 1 in the column of their action; orders have the ``units``,
    ``value`` and ``tax`` of their baskets and their number of ``rows``.
    """
    def events(log: DataFrame, source: str, actor: str) -> DataFrame:
        actions = {"creates": CREATE, "cancels": CANCEL, "accepts": ACCEPT, "delivers": DELIVER}
        return log.select("order_id", F.lit(source).alias("source"), F.col(actor).alias("actor_id"), "time",
                          F.to_date("time").alias("date"), F.hour("time").alias("hour"), F.lit(1).alias("rows"),
                          *[(F.col("action") == action).cast("long").alias(name) for name, action in actions.items()])

    baskets = (order_totals(orders, products, by=("date", "hour"))
               .select("order_id", F.lit("order").alias("source"), "date", "hour", F.col("copies").alias("rows"), "units", "value", "tax"))
    return (events(user_actions, "user", "user_id").unionByName(events(courier_actions, "courier", "courier_id"))
            .unionByName(baskets, allowMissingColumns=True))
