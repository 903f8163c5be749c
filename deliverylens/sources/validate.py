"""Validation of the raw tables.

Each validator splits a raw table into the rows the reports may use and the
rows set aside, with a ``reason``.  Actions are matched exactly: no trimming
or case folding, so ``'CREATE_ORDER'`` or ``'cancel-order'`` are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.vat import REDUCED_VAT_NAMES, vat_rate
from deliverylens.sources.schemas import COURIER_ACTION_NAMES, USER_ACTION_NAMES


def _split(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    reason = F.lit(None).cast("string")
    for ok, why in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def _not_null(df: DataFrame, cols) -> list[tuple[Column, str]]:
    return [(F.col(c).isNotNull(), f"null {c}") for c in cols]


def validate_log(log: DataFrame, id_col: str, actions) -> tuple[DataFrame, DataFrame]:
    """Well-formed events once each, and the malformed ones with their reason.

    Identical repeated rows collapse; rows differing only in time (re-sent
    events) are all kept, as are events for unknown orders.
    """
    checks = _not_null(log, [id_col, "order_id", "action", "time"])
    checks.append((F.col("action").isin(list(actions)), "unknown action"))
    good, bad = _split(log, checks)
    return good.distinct(), bad


def validate_user_actions(ua: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean user log and quarantined rows."""
    return validate_log(ua, "user_id", USER_ACTION_NAMES)


def validate_courier_actions(ca: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean courier log and quarantined rows."""
    return validate_log(ca, "courier_id", COURIER_ACTION_NAMES)


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an id and a creation time, repeats included, and quarantined rows."""
    return _split(orders, _not_null(orders, ["order_id", "creation_time"]))


def validate_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per order with an id and a creation time; baskets kept exactly as given."""
    good, bad = split_orders(orders)
    return good.dropDuplicates(["order_id"]), bad


def validate_products(products: DataFrame, reduced_names=REDUCED_VAT_NAMES) -> tuple[DataFrame, DataFrame]:
    """Products with an id, a name and no negative price, with their VAT rate."""
    checks = _not_null(products, ["product_id", "name"])
    checks.append((F.col("price").isNull() | (F.col("price") >= 0), "negative price"))
    good, bad = _split(products, checks)
    return good.withColumn("vat_rate", vat_rate("name", reduced_names)), bad
