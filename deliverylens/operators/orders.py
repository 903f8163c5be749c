"""Order status and baskets.

An order is *live* when the user log has a row for it and no row whose action
is exactly ``cancel_order``, at any time: a cancel days later still removes
the order from every day it touched.  All steps stay lazy; the live-order set
is an aggregate keyed by ``order_id``, so every later join on ``order_id``
reuses its hash partitioning instead of shuffling it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.vat import REDUCED_VAT_NAMES, unit_vat, vat_rate
from deliverylens.sources.schemas import CANCEL, CREATE


def cancelled_orders(ua: DataFrame) -> DataFrame:
    """``order_id`` of every exact ``cancel_order`` row (repeats kept; only used in anti joins)."""
    return ua.filter(F.col("action") == CANCEL).select("order_id")


def order_event_counts(ua: DataFrame) -> DataFrame:
    """Per order named in the user log: its row count and whether it was ever cancelled."""
    return (ua.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("user_rows"),
                 F.max((F.col("action") == CANCEL).cast("int")).alias("cancels")))


def live_orders(ua: DataFrame) -> DataFrame:
    """``(order_id, user_rows)`` of orders with a user row and no exact cancel."""
    return (order_event_counts(ua).filter(F.col("cancels") == 0)
            .select("order_id", "user_rows"))


def live_create_rows(ua: DataFrame) -> DataFrame:
    """Exact ``create_order`` rows of live orders, repeats kept, with ``date = date(time)``."""
    return (ua.filter(F.col("action") == CREATE)
            .join(cancelled_orders(ua), "order_id", "left_anti")
            .withColumn("date", F.to_date("time")))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order; repeated rows of an order are identical copies.

    Keyed on ``order_id`` alone, so the result is hash-partitioned by
    ``order_id`` and later joins on it need no further shuffle.
    """
    return orders.dropDuplicates(["order_id"])


def priced_products(products: DataFrame, reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """The catalogue with each product's VAT rate and the VAT inside one unit."""
    return (products.select("product_id", "name", "price")
            .withColumn("vat_rate", vat_rate("name", reduced_names))
            .withColumn("unit_vat", unit_vat("price", "vat_rate")))


def basket_units(orders: DataFrame, products: DataFrame, reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """One row per basket element that names a catalogue product.

    Columns ``order_id, date, product_id, name, price, unit_vat``.  Repeated
    elements and repeated order rows give repeated units; empty or NULL
    baskets and unknown ids give none.
    """
    units = orders.select("order_id", F.to_date("creation_time").alias("date"),
                          F.explode("product_ids").alias("product_id"))
    return units.join(priced_products(products, reduced_names), "product_id")


def order_totals(orders: DataFrame, products: DataFrame, reduced_names=REDUCED_VAT_NAMES, by: Sequence[str] = ("date",)) -> DataFrame:
    """Per order and creation day, matched or not: ``copies`` (its rows) and ``value, tax, units, priced_units`` over them all.

    Empty and NULL baskets and unknown ids keep the order with ``units = 0``
    and NULL value, so one aggregate serves both revenue and order counts.
    ``by`` may ask for the ``hour`` of creation (0-23) beside the ``date``.
    """
    units = orders.select("order_id", F.to_date("creation_time").alias("date"), F.hour("creation_time").alias("hour"),
                          F.posexplode_outer("product_ids").alias("unit", "product_id"))
    return (units.join(priced_products(products, reduced_names), "product_id", "left")
            .groupBy("order_id", *by)
            .agg(F.count(F.when(F.coalesce("unit", F.lit(0)) == 0, F.lit(1))).alias("copies"), F.sum("price").alias("value"), F.sum("unit_vat").alias("tax"),
                 F.count("name").alias("units"), F.count("price").alias("priced_units")))


def order_values(orders: DataFrame, products: DataFrame, reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """Per order with a matched unit: ``date, value, tax, units, priced_units`` over all its rows.

    Units of one order row sit in one task, so the partial aggregate collapses
    them before the shuffle on ``order_id``.
    """
    return (basket_units(orders, products, reduced_names)
            .groupBy("order_id", "date")
            .agg(F.sum("price").alias("value"), F.sum("unit_vat").alias("tax"),
                 F.count(F.lit(1)).alias("units"), F.count("price").alias("priced_units")))


def order_items(ua: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One priced row per unit in the basket of a live order (``order_id, date, product_id, name, price``)."""
    live = live_orders(ua).select("order_id")
    return (basket_units(orders.join(live, "order_id", "left_semi"), products)
            .select("order_id", "date", "product_id", "name", "price"))
