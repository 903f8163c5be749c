"""Daily distinct users and couriers, and first orders, kept current as rows arrive.

A distinct count cannot be added up, and a late cancel can take a user out of a
day or move their first order to a later one.  So two stores stay beside the order
ledger (:mod:`.ledger`):

* ``presence``: for how many orders each actor counts on a day.  An actor is
  present while that number is above zero.  Present ids are kept as bitmaps of
  32,768 neighbouring ids each; a batch renews the bitmaps of its own actors, and
  a day's count is the number of set bits.  Bitmaps of several days merge into
  exact counts over any period (:func:`distinct_over`).
* ``payer_days``: each user's days with live orders, in blocks of neighbouring
  ``user_id``.  The first of these days is the user's first order, whatever was
  cancelled before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deliverylens.sources.folders import FolderTable, folder_names
from deliverylens.sources.schemas import PRODUCTS
from deliverylens.streaming.changes import run_on_changes
from deliverylens.streaming.ledger import ORDERS_PER_BLOCK, OrderLedger
from deliverylens.streaming.versions import read_latest_version, write_version

USERS_PER_BLOCK = 1_000_000
#: When an order counts its actors as present on a day.
KINDS = {
    "paying_users": "source = 'user' and creates > 0 and not cancelled",
    "active_couriers": "source = 'courier' and (delivers > 0 or accepts > 0 and delivered)",
    "engaged_couriers": "source = 'courier' and accepts + delivers > 0 and listed and not cancelled",
}
DAILY = "date date, " + ", ".join(f"{kind} long" for kind in KINDS) + ", new_payers long"


def _summed(rows: DataFrame) -> DataFrame:
    keys = [c for c in rows.columns if c != "orders"]
    return rows.groupBy(keys).agg(F.sum("orders").alias("orders")).where("orders <> 0")


def _newest(bitmaps: DataFrame) -> DataFrame:
    return (bitmaps.groupBy("date", "kind", "bucket").agg(F.max_by(F.struct("version", "ids"), "version").alias("last"))
            .select("date", "kind", "bucket", "last.*"))


class AudienceStore:
    """The stores of one audience job, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        def table(name: str, schema: str, key: str, fold) -> FolderTable:
            return FolderTable(spark, os.path.join(root, name), schema, key, fold)

        self.presence = table("presence", "date date, kind string, actor_id long, orders long", "date", _summed)
        self.bitmaps = table("bitmaps", "date date, kind string, bucket long, version long, ids binary", "date", _newest)
        self.payer_days = table("payer_days", "block long, user_id long, date date, orders long", "block", _summed)


def presence_changes(states: DataFrame) -> DataFrame:
    """By how many orders each actor's days change (``date, kind, actor_id, orders``), from the ledger's changes."""
    kinds = F.explode(F.array_compact(F.array(*[F.when(F.expr(when), F.lit(kind)) for kind, when in KINDS.items()])))
    days = states.groupBy("sign", "order_id", "source", "actor_id", "date", "cancelled", "delivered", "listed").agg(
        *[F.sum(c).alias(c) for c in ("creates", "accepts", "delivers")])
    return _summed(days.select("date", kinds.alias("kind"), "actor_id", F.col("sign").cast("long").alias("orders")))


def first_days(payer_days: DataFrame) -> DataFrame:
    """``user_id, first_order_date`` from users' days with live orders."""
    return _summed(payer_days.drop("block")).groupBy("user_id").agg(F.min("date").alias("first_order_date"))


def refresh(spark: SparkSession, root: str, batch_id: int, user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame,
            orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """Apply one batch and return the daily counts (:data:`DAILY`); a repeated batch changes nothing."""
    store, no_prices = AudienceStore(spark, root), spark.createDataFrame([], PRODUCTS)
    states = OrderLedger(spark, root, orders_per_block).changes(batch_id, user_actions, courier_actions, orders, no_prices)
    changes = presence_changes(states).persist()
    store.presence.write(changes, batch_id)
    days = [r["date"] for r in changes.select("date").distinct().collect()]

    bucket = F.bitmap_bucket_number("actor_id").alias("bucket")
    touched = changes.select("date", "kind", bucket).distinct()
    present = _summed(store.presence.read(days, batch_id + 1).withColumn("bucket", bucket)
                      .join(touched, ["date", "kind", "bucket"], "left_semi"))
    bitmaps = present.groupBy("date", "kind", "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("actor_id")).alias("ids"))
    # A bucket that has lost all its actors gets an empty bitmap.
    store.bitmaps.write(touched.join(bitmaps, ["date", "kind", "bucket"], "left").withColumn("version", F.lit(batch_id)), batch_id)
    counts = (_newest(store.bitmaps.read(days, batch_id + 1)).groupBy("date")
              .pivot("kind", list(KINDS)).agg(F.sum(F.bitmap_count("ids"))))

    payers = changes.where("kind = 'paying_users'").select(
        F.floor(F.col("actor_id") / USERS_PER_BLOCK).cast("long").alias("block"), F.col("actor_id").alias("user_id"), "date", "orders")
    store.payer_days.write(payers, batch_id)
    blocks = [r["block"] for r in payers.select("block").distinct().collect()]
    users = payers.select("user_id").distinct()
    before, after = (first_days(store.payer_days.read(blocks, upto).join(users, "user_id", "left_semi")) for upto in (batch_id, batch_id + 1))
    moved = (after.withColumn("new_payers", F.lit(1)).unionByName(before.withColumn("new_payers", F.lit(-1)))
             .groupBy(F.col("first_order_date").alias("date")).agg(F.sum("new_payers").alias("new_payers")))

    old = read_latest_version(spark, os.path.join(root, "daily"), DAILY, batch_id)
    kept = old.select("date", *[F.when(~F.col("date").isin(days), F.col(kind)).alias(kind) for kind in KINDS], "new_payers")
    daily = (kept.unionByName(counts, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
             .groupBy("date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*KINDS, "new_payers")]))
    write_version(daily.where(" + ".join([*KINDS, "abs(new_payers)"]) + " > 0"), os.path.join(root, "daily"), batch_id)
    for table, values in ((store.presence, days), (store.bitmaps, days), (store.payer_days, blocks)):
        table.tidy(values, batch_id)
    changes.unpersist()
    return daily_counts(spark, root)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest daily counts, one row per day with any of them."""
    return read_latest_version(spark, os.path.join(root, "daily"), DAILY).orderBy("date")


def distinct_over(spark: SparkSession, root: str, kind: str, days: list) -> int:
    """How many different actors of a kind (:data:`KINDS`) were present on any of ``days``: the merged bitmaps' set bits."""
    bitmaps = _newest(AudienceStore(spark, root).bitmaps.read(days)).where(F.col("kind") == kind)
    merged = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    return merged.agg(F.sum(F.bitmap_count("ids"))).first()[0] or 0


def first_order_dates(spark: SparkSession, root: str, blocks: list[int] | None = None) -> DataFrame:
    """``user_id, first_order_date`` of all users, or of some blocks of a million neighbouring ids."""
    table = AudienceStore(spark, root).payer_days
    if blocks is None:
        blocks = [int(name.removeprefix("block=")) for name in folder_names(spark, table.path) if name.removeprefix("block=").lstrip("-").isdigit()]
    return first_days(table.read(blocks))


def live_audience(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True, orders_per_block: int = ORDERS_PER_BLOCK) -> StreamingQuery:
    """Streaming job keeping the daily counts and first orders below ``root`` current."""
    def apply(batch_id: int, *rows: DataFrame) -> None:
        refresh(spark, root, batch_id, *rows, orders_per_block=orders_per_block)

    return run_on_changes(spark, sources, apply, checkpoint, max_files_per_trigger, available_now)
