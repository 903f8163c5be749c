"""What drives cancels: a logistic regression of cancelled orders on hour, courier load, basket and buyer.

Orders that are alike in every factor are counted together first, so the fit runs
over one row per kind of order.  Each Newton step adds up one small matrix per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.audience import first_day
from deliverylens.operators.orders import cancelled_orders, distinct_orders, order_totals
from deliverylens.sources.schemas import CREATE
from deliverylens.sources.tables import DeliveryTables

FACTORS = ("base", *[f"hour_{h}" for h in range(24)], "units", "unavailable", "new_user", "courier_load")
_KIND = ["hour", "units", "unavailable", "new_user", "courier_load"]


def order_kinds(t: DeliveryTables) -> DataFrame:
    """The factors of all orders, with how many ``orders`` share them and how many of these were ``cancelled``."""
    once = distinct_orders(t.orders)
    priced = order_totals(once, t.products).select("order_id", "priced_units")
    creators = t.user_actions.filter(F.col("action") == CREATE).select("order_id", "user_id").distinct()
    firsts = (creators.join(first_day(t.user_actions, "user_id"), "user_id").groupBy("order_id").agg(F.max("first_date").alias("first_date")))
    cancelled = cancelled_orders(t.user_actions).distinct().withColumn("cancelled", F.lit(1))
    clock = [F.to_date("time").alias("date"), F.hour("time").alias("hour")]
    couriers = t.courier_actions.select(*clock, "courier_id").distinct().groupBy("date", "hour").agg(F.count("courier_id").alias("couriers"))
    orders = (once.select("order_id", F.to_date("creation_time").alias("date"), F.hour("creation_time").alias("hour"),
                          F.coalesce(F.size("product_ids"), F.lit(0)).alias("size"))
              .join(priced, "order_id").join(firsts, "order_id", "left").join(cancelled, "order_id", "left"))
    kinds = (orders.select("date", "hour", F.greatest("size", F.lit(0)).alias("size"), (F.col("size") > F.col("priced_units")).alias("unavailable"),
                           F.coalesce(F.col("first_date") >= F.col("date"), F.lit(False)).alias("new_user"), "cancelled")
             .groupBy("date", "hour", "size", "unavailable", "new_user").agg(F.count("*").alias("orders"), F.count("cancelled").alias("cancelled")))
    created = kinds.groupBy("date", "hour").agg(F.sum("orders").alias("created"))
    load = F.log((F.col("created") + 1) / (F.coalesce("couriers", F.lit(0)) + 1))
    return (kinds.join(created, ["date", "hour"]).join(couriers, ["date", "hour"], "left")
            .select("hour", F.log1p("size").alias("units"), *[F.col(c).cast("double").alias(c) for c in ("unavailable", "new_user")],
                    load.alias("courier_load"), "orders", "cancelled"))


def _design(batch: pa.RecordBatch) -> np.ndarray:
    columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in _KIND]
    hours = (columns[0][:, None] == np.arange(24)).astype(float)
    return np.column_stack((np.ones(batch.num_rows), hours, *columns[1:]))


def _derivatives(kinds: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised loss at ``weights``, its gradient and its second derivatives."""
    size = len(weights)

    def add(batches):
        total = np.zeros((size + 2, size))
        for batch in batches:
            x, n, k = _design(batch), batch.column("orders").to_numpy(), batch.column("cancelled").to_numpy()
            z = x @ weights
            p = np.exp(-np.logaddexp(0, -z))
            total[0, 0] += (n * np.logaddexp(0, z) - k * z).sum()
            total[1] += x.T @ (n * p - k)
            total[2:] += x.T @ (x * (n * p * (1 - p))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = sum((np.frombuffer(r["total"]).reshape(size + 2, size) for r in kinds.mapInArrow(add, "total binary").collect()), np.zeros((size + 2, size)))
    return sums[0, 0] + weights @ weights / 2, sums[1] + weights, sums[2:] + np.eye(size)


def cancel_drivers(t: DeliveryTables, most_steps: int = 100) -> DataFrame:
    """``factor, odds_ratio, std_error``: by how much each factor changes the odds of a cancel, the others held equal.

    The weights minimise the logistic loss plus half their squares.  Every order
    counts once; without orders all odds ratios are 1.
    """
    kinds = order_kinds(t).persist()
    weights = np.zeros(len(FACTORS))
    loss, gradient, curvature = _derivatives(kinds, weights)
    for _ in range(most_steps):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-10:
            break
        found = _derivatives(kinds, weights - step)
        while found[0] > loss + 1e-9 * abs(loss):  # too far: the loss is convex, so a shorter step lowers it
            step /= 2
            found = _derivatives(kinds, weights - step)
        weights, (loss, gradient, curvature) = weights - step, found
    kinds.unpersist()
    errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    rows = [(name, float(np.exp(w)), float(e)) for name, w, e in zip(FACTORS, weights, errors)]
    return t.spark.createDataFrame(rows, "factor string, odds_ratio double, std_error double")
