"""Declared schemas of the four raw tables.

Times are wall-clock timestamps without a time zone; ``date(time)`` sets the
day of every event.  Prices include VAT and are exact decimals.
"""

from pyspark.sql import types as T

USER_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
])

COURIER_ACTIONS = T.StructType([
    T.StructField("courier_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
])

DELIVERY_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("creation_time", T.TimestampNTZType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
    "delivery_orders": DELIVERY_ORDERS,
    "products": PRODUCTS,
}

# Event names of the two logs.
CREATE = "create_order"
CANCEL = "cancel_order"
ACCEPT = "accept_order"
DELIVER = "deliver_order"
USER_ACTION_NAMES = (CREATE, CANCEL)
COURIER_ACTION_NAMES = (ACCEPT, DELIVER)
