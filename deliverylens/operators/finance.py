"""Revenue, VAT and operating costs.

Revenue and VAT follow the service's profit report: every basket element of
every order row of a live order is one unit, counted once per user-log row of
that order, so repeated rows multiply (``dedupe=True`` counts each live order's
basket once instead).  The day of revenue is the order's creation day; the day
of a delivery is the courier event's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.money import MONEY
from deliverylens.functions.tariff import DEFAULT_TARIFF, MonthTariff, DatedTariff, term
from deliverylens.functions.vat import REDUCED_VAT_NAMES
from deliverylens.operators.orders import (
    distinct_orders, live_create_rows, live_orders, order_totals, order_values, priced_products,
)
from deliverylens.sources.schemas import DELIVER


def live_order_values(ua: DataFrame, orders: DataFrame, products: DataFrame, dedupe: bool = False,
                      reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """Per live order with a matched unit: ``order_id, date, value, tax, units`` and its ``weight``.

    ``weight`` is how many times the order's units count: its number of
    user-log rows, or 1 with ``dedupe``.  ``value``/``tax`` cover all order
    rows, or one copy with ``dedupe``.
    """
    live = live_orders(ua)
    if dedupe:
        vals = order_values(distinct_orders(orders), products, reduced_names)
        return vals.join(live.select("order_id"), "order_id").withColumn("weight", F.lit(1).cast("long"))
    vals = order_values(orders, products, reduced_names)
    return vals.join(live, "order_id").withColumnRenamed("user_rows", "weight")


def daily_sales(ua: DataFrame, orders: DataFrame, products: DataFrame, dedupe: bool = False,
                reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """``date, revenue, tax, priced_orders`` per creation day with a matched unit."""
    w = F.col("weight").cast("decimal(18,0)")
    return (live_order_values(ua, orders, products, dedupe, reduced_names)
            .groupBy("date")
            .agg(F.sum(F.col("value") * w).cast(MONEY).alias("revenue"),
                 F.sum(F.col("tax") * w).cast(MONEY).alias("tax"),
                 F.count(F.lit(1)).alias("priced_orders")))


def daily_order_totals(ua: DataFrame, orders: DataFrame, products: DataFrame, dedupe: bool = False,
                       reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """``date, revenue, tax, priced_orders, orders`` per creation day of a live order.

    One pass over the orders yields both the revenue side and the count of
    live orders created (the assembly cost driver), with one shuffle on
    ``order_id`` and one small one on ``date``.
    """
    live = live_orders(ua)
    if dedupe:
        totals = order_totals(distinct_orders(orders), products, reduced_names)
        j = totals.join(live.select("order_id"), "order_id").withColumn("weight", F.lit(1).cast("long"))
    else:
        j = order_totals(orders, products, reduced_names).join(live, "order_id") \
            .withColumnRenamed("user_rows", "weight")
    w = F.col("weight").cast("decimal(18,0)")
    return (j.groupBy("date")
            .agg(F.sum(F.col("value") * w).cast(MONEY).alias("revenue"),
                 F.sum(F.col("tax") * w).cast(MONEY).alias("tax"),
                 F.count(F.when(F.col("units") > 0, F.lit(1))).alias("priced_orders"),
                 F.count(F.lit(1)).alias("orders")))


def daily_revenue(ua: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct priced orders by creation day (``date, revenue, priced_orders``)."""
    return daily_sales(ua, orders, products).select("date", "revenue", "priced_orders")


def daily_vat(ua: DataFrame, orders: DataFrame, products: DataFrame,
              reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """VAT inside each day's revenue, rounded per unit before summing (``date, tax``)."""
    return daily_sales(ua, orders, products, reduced_names=reduced_names).select("date", "tax")


def user_daily_revenue(ua: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue credited to the buyer of each live create row (``date, user_id, revenue``).

    Each create row credits the whole value of its order's rows, so repeated
    create rows or order rows multiply.
    """
    creates = live_create_rows(ua).select("order_id", "user_id")
    vals = order_values(orders, products).select("order_id", "date", "value")
    return (creates.join(vals, "order_id")
            .groupBy("date", "user_id")
            .agg(F.sum("value").cast(MONEY).alias("revenue")))


def live_order_days(ua: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``(order_id, date)`` of order rows of live orders, by creation day."""
    live = live_orders(ua).select("order_id")
    return (orders.select("order_id", F.to_date("creation_time").alias("date"))
            .join(live, "order_id", "left_semi").distinct())


def daily_orders(ua: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct live orders by creation day (``date, orders``)."""
    return live_order_days(ua, orders).groupBy("date").agg(F.count(F.lit(1)).alias("orders"))


def live_courier_rows(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """Courier rows of live orders, any action, with ``date = date(time)``."""
    live = live_orders(ua).select("order_id")
    return ca.join(live, "order_id", "left_semi").withColumn("date", F.to_date("time"))


def _delivered() -> F.Column:
    return F.count_distinct(F.when(F.col("action") == DELIVER, F.col("order_id")))


def daily_deliveries(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """Distinct live orders delivered per courier-event day, 0 on days with only other events."""
    return (live_courier_rows(ua, ca).groupBy("date").agg(_delivered().alias("delivered")))


def courier_daily_deliveries(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """Distinct live orders each courier delivered each day (``date, courier_id, delivered``).

    The distinct count first shuffles on ``(date, courier_id, order_id)``, so a
    pool account with a large share of all rows is spread over many tasks.
    """
    return (live_courier_rows(ua, ca).groupBy("date", "courier_id")
            .agg(_delivered().alias("delivered")))


def bonus_couriers(ua: DataFrame, ca: DataFrame, threshold: int = 5) -> DataFrame:
    """Couriers with at least ``threshold`` live deliveries, per courier-event day."""
    return (courier_daily_deliveries(ua, ca).groupBy("date")
            .agg(F.count(F.when(F.col("delivered") >= threshold, F.lit(1))).alias("couriers")))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _cost(tariff, date, orders, delivered, couriers) -> F.Column:
    return (term(tariff, date, "fixed") + term(tariff, date, "assembly") * orders
            + term(tariff, date, "delivery") * delivered
            + term(tariff, date, "bonus") * couriers).cast(MONEY)


def courier_days(ua: DataFrame, ca: DataFrame, threshold: int = 5) -> DataFrame:
    """``date, delivered, couriers`` per day with a courier event on a live order."""
    return daily_deliveries(ua, ca).join(bonus_couriers(ua, ca, threshold), "date", "left")


def cost_inputs(ua: DataFrame, ca: DataFrame, orders: DataFrame,
                tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF) -> tuple[DataFrame, DataFrame]:
    """Daily live orders created, and daily ``delivered``/``couriers`` from courier events."""
    return daily_orders(ua, orders), courier_days(ua, ca, tariff.bonus_threshold)


def costs_of(tariff: MonthTariff | DatedTariff, zero_missing: bool = False) -> F.Column:
    """Cost of a day from its ``date, orders, delivered, couriers`` columns.

    NULL counts make the cost NULL unless ``zero_missing`` takes them as zero.
    """
    if zero_missing:
        return _cost(tariff, F.col("date"), _zero("orders"), _zero("delivered"), _zero("couriers"))
    return _cost(tariff, F.col("date"), F.col("orders"), F.col("delivered"), F.col("couriers"))


def daily_costs(ua: DataFrame, ca: DataFrame, orders: DataFrame,
                tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF, all_days: DataFrame | None = None) -> DataFrame:
    """Fixed plus variable costs per day (``date, costs``).

    By default one row per day with live orders created, NULL when that day has
    no courier event on a live order.  Given ``all_days`` (a ``date`` column),
    one row per such day with every missing count taken as zero.
    """
    created, by_courier = cost_inputs(ua, ca, orders, tariff)
    if all_days is None:
        return created.join(by_courier, "date", "left").select("date", costs_of(tariff).alias("costs"))
    j = all_days.join(created, "date", "left").join(by_courier, "date", "left")
    return j.select("date", costs_of(tariff, zero_missing=True).alias("costs"))


def unit_vat_table(products: DataFrame, reduced_names=REDUCED_VAT_NAMES) -> DataFrame:
    """VAT rate and VAT inside one unit of each product (``product_id, vat_rate, unit_vat``)."""
    return priced_products(products, reduced_names).select("product_id", "vat_rate", "unit_vat")


def revenue_by_product(ua: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and VAT per product over live orders, each basket counted once.

    Units are counted per product before the catalogue join, so the join sees
    one row per product however popular it is.
    """
    live = live_orders(ua).select("order_id")
    units = (distinct_orders(orders).join(live, "order_id", "left_semi")
             .select(F.explode("product_ids").alias("product_id"))
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("units")))
    p = priced_products(products)
    u = F.col("units").cast("decimal(18,0)")
    return (units.join(p, "product_id")
            .select("product_id", "name", "units",
                    (u * F.col("price")).cast(MONEY).alias("revenue"),
                    (u * F.col("unit_vat")).cast(MONEY).alias("vat")))


def user_lifetime_revenue(ua: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Live orders and revenue per buyer over the whole history, each order once."""
    user_orders = live_create_rows(ua).select("user_id", "order_id").distinct()
    once = distinct_orders(orders)
    days = once.select("order_id", F.to_date("creation_time").alias("date"))
    vals = order_values(once, products).select("order_id", "value")
    per_order = days.join(vals, "order_id", "left")
    return (user_orders.join(per_order, "order_id", "left")
            .groupBy("user_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.min("date").alias("first_order_date"),
                 F.max("date").alias("last_order_date")))
