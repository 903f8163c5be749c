"""Orders whose rows disagree between the tables, with the fault that distorts report figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.orders import distinct_orders
from deliverylens.operators.skew import spread_join
from deliverylens.sources.schemas import ACCEPT, CANCEL, CREATE, DELIVER
from deliverylens.sources.tables import DeliveryTables


def _unpriced(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id`` of orders with a basket element that names no priced product."""
    units = distinct_orders(orders).select("order_id", F.explode(F.array_distinct("product_ids")).alias("product_id"))
    priced = products.filter(F.col("price").isNotNull()).select("product_id", F.lit(True).alias("priced"))
    return spread_join(units, priced, ["product_id"]).filter(F.col("priced").isNull()).select("order_id").distinct()


def order_faults(t: DeliveryTables) -> DataFrame:
    """``order_id, fault, date``: one row per order and fault; sound orders have none.

    Both logs and the order table are folded by ``order_id`` in one aggregation.
    ``counted_again`` marks live orders whose revenue the profit report multiplies
    because their rows repeat.
    """
    users = t.user_actions.select("order_id", "action", "time", F.lit("user").alias("kind"))
    couriers = t.courier_actions.select("order_id", "action", "time", F.lit("courier").alias("kind"))
    orders = t.orders.select("order_id", F.lit(None).cast("string").alias("action"), F.col("creation_time").alias("time"),
                             F.lit("order").alias("kind"), (F.coalesce(F.size("product_ids"), F.lit(0)) <= 0).alias("empty"))

    def rows(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1))

    def earliest(kind: str, action: str):
        return F.min(F.when((F.col("kind") == kind) & (F.col("action") == action), F.col("time")))

    folded = (users.unionByName(couriers).unionByName(orders, allowMissingColumns=True).groupBy("order_id")
              .agg(rows("user").alias("user_rows"), rows("order").alias("order_rows"), F.max("empty").alias("empty"),
                   F.to_date(F.min(F.when(F.col("kind") == "order", F.col("time")))).alias("date"),
                   earliest("user", CREATE).alias("created"), earliest("user", CANCEL).alias("cancelled"),
                   earliest("courier", ACCEPT).alias("accepted"), earliest("courier", DELIVER).alias("delivered"))
              .join(_unpriced(t.orders, t.products).withColumn("unpriced", F.lit(True)), "order_id", "left"))
    known = F.col("order_rows") > 0
    faults = {
        "missing_order": ~known,
        "no_buyer": known & F.col("created").isNull(),
        "empty_basket": F.col("empty"),
        "unpriced_item": F.col("unpriced"),
        "counted_again": F.col("cancelled").isNull() & (F.col("user_rows") * F.col("order_rows") > 1),
        "unaccepted_delivery": F.col("delivered").isNotNull() & F.col("accepted").isNull(),
        "canceled_after_delivery": F.col("delivered") < F.col("cancelled"),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in faults.items()]))
    return folded.select("order_id", F.explode(found).alias("fault"), "date")
