"""Courier activity, bonuses and delivery times.

Two notions of an active courier are kept apart: the paying-and-active report
counts couriers who delivered (or accepted an order someone delivered),
ignoring cancellations; the courier-load report counts couriers who accepted
or delivered a live order, with no delivery required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.tariff import DEFAULT_TARIFF, MonthTariff, DatedTariff, term
from deliverylens.operators.finance import courier_daily_deliveries
from deliverylens.operators.orders import cancelled_orders, distinct_orders, live_orders
from deliverylens.sources.schemas import ACCEPT, DELIVER


def daily_active_couriers(ca: DataFrame) -> DataFrame:
    """``date, active_couriers``: delivered that day, or accepted an order delivered at any time."""
    deliveries = ca.filter(F.col("action") == DELIVER)
    accepts = (ca.filter(F.col("action") == ACCEPT)
               .join(deliveries.select("order_id"), "order_id", "left_semi"))
    active = (deliveries.select("time", "courier_id").unionByName(accepts.select("time", "courier_id")))
    return (active.groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("courier_id").alias("active_couriers")))


def live_order_rows(ua: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows (repeats kept) of orders never cancelled in the user log."""
    return orders.join(cancelled_orders(ua), "order_id", "left_anti")


def daily_engaged_couriers(ua: DataFrame, ca: DataFrame, orders: DataFrame) -> DataFrame:
    """``date, couriers``: distinct couriers accepting or delivering a live order that day."""
    live = live_order_rows(ua, orders).select("order_id")
    return (ca.filter(F.col("action").isin(ACCEPT, DELIVER))
            .join(live, "order_id", "left_semi")
            .groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("courier_id").alias("couriers")))


def courier_bonus_payouts(ua: DataFrame, ca: DataFrame,
                          tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF) -> DataFrame:
    """``date, courier_id, delivered, bonus`` for couriers reaching the daily threshold."""
    return (courier_daily_deliveries(ua, ca)
            .filter(F.col("delivered") >= tariff.bonus_threshold)
            .withColumn("bonus", term(tariff, F.col("date"), "bonus").cast("long")))


def delivered_orders(ua: DataFrame, ca: DataFrame, orders: DataFrame) -> DataFrame:
    """Live orders with a delivery: ``order_id, date, minutes`` from creation to first delivery."""
    first_delivery = (ca.filter(F.col("action") == DELIVER)
                      .groupBy("order_id").agg(F.min("time").alias("deliver_time")))
    once = (distinct_orders(orders.select("order_id", "creation_time"))
            .join(cancelled_orders(ua), "order_id", "left_anti"))
    micros = F.timestamp_diff("MICROSECOND", F.col("creation_time"), F.col("deliver_time"))
    return (once.join(first_delivery, "order_id")
            .select("order_id", F.to_date("creation_time").alias("date"),
                    (micros.cast("double") / F.lit(60_000_000.0)).alias("minutes")))


def daily_delivery_time(ua: DataFrame, ca: DataFrame, orders: DataFrame) -> DataFrame:
    """``date, delivered_orders, avg_minutes, max_minutes`` by creation day."""
    return (delivered_orders(ua, ca, orders).groupBy("date")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg("minutes").alias("avg_minutes"), F.max("minutes").alias("max_minutes")))


def delivery_time_quantiles(ua: DataFrame, ca: DataFrame, orders: DataFrame,
                            accuracy: int = 20_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per creation day.

    ``percentile_approx`` keeps a mergeable sketch per day, so the aggregate is
    partial per task and needs no sort of the day's values.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (delivered_orders(ua, ca, orders).groupBy("date")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
            .select("date", "delivered_orders", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p90_minutes")))


def courier_daily_load(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """Per courier and day: live orders accepted, live orders delivered, and mean accept-to-delivery minutes.

    ``date`` is the courier event's day.  The minutes run from the courier's
    earliest accept of an order to their earliest delivery of it, counted on
    the day of that delivery; NULL when the courier delivered nothing that day
    with a known accept.  Aggregates are keyed by courier and order first, so a
    pool account with a large share of all rows is spread over many tasks.
    """
    live = ca.join(live_orders(ua).select("order_id"), "order_id", "left_semi") \
        .filter(F.col("action").isin(ACCEPT, DELIVER))
    # Distinct (day, courier, order, action) first: two filtered distinct counts would duplicate every row.
    counts = (live.select(F.to_date("time").alias("date"), "courier_id", "order_id", "action").distinct()
              .groupBy("date", "courier_id")
              .agg(F.count(F.when(F.col("action") == ACCEPT, F.lit(1))).alias("accepted"),
                   F.count(F.when(F.col("action") == DELIVER, F.lit(1))).alias("delivered")))
    spans = (live.groupBy("courier_id", "order_id")
             .agg(F.min(F.when(F.col("action") == ACCEPT, F.col("time"))).alias("accept_time"),
                  F.min(F.when(F.col("action") == DELIVER, F.col("time"))).alias("deliver_time"))
             .filter(F.col("accept_time").isNotNull() & F.col("deliver_time").isNotNull()))
    micros = F.timestamp_diff("MICROSECOND", F.col("accept_time"), F.col("deliver_time"))
    minutes = (spans.groupBy(F.to_date("deliver_time").alias("date"), "courier_id")
               .agg(F.avg(micros.cast("double") / F.lit(60_000_000.0)).alias("avg_accept_to_deliver_minutes")))
    return counts.join(minutes, ["date", "courier_id"], "left")
