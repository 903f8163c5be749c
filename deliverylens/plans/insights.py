"""Dashboard metrics built on the reports: cancellations, per-day unit
economics, break-even and tariff comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.money import MONEY, pct, r2_ratio
from deliverylens.functions.tariff import DEFAULT_TARIFF, MonthTariff, DatedTariff
from deliverylens.operators import audience as aud
from deliverylens.operators import finance as fin
from deliverylens.operators.orders import cancelled_orders, distinct_orders, live_create_rows, order_totals, order_values
from deliverylens.operators.skew import exact_quantiles, with_previous
from deliverylens.sources.schemas import ACCEPT, CANCEL, CREATE, DELIVER
from deliverylens.sources.tables import DeliveryTables


def order_status(t: DeliveryTables) -> DataFrame:
    """``order_id, creation_time, cancelled, delivered`` per distinct order of the order table.

    The order rows and the cancel and delivery events are unioned and folded
    by ``order_id`` in a single aggregation, so the three inputs share one
    shuffle instead of two joins.  Delivered means not cancelled and delivered.
    """
    o = t.orders.select("order_id", "creation_time", F.lit(1).alias("is_order"),
                        F.lit(0).alias("c"), F.lit(0).alias("d"))
    c = t.user_actions.filter(F.col("action") == CANCEL).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("creation_time"),
        F.lit(0).alias("is_order"), F.lit(1).alias("c"), F.lit(0).alias("d"))
    d = t.courier_actions.filter(F.col("action") == DELIVER).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("creation_time"),
        F.lit(0).alias("is_order"), F.lit(0).alias("c"), F.lit(1).alias("d"))
    flags = (o.unionByName(c).unionByName(d).groupBy("order_id")
             .agg(F.max("is_order").alias("is_order"), F.min("creation_time").alias("creation_time"),
                  F.max("c").alias("c"), F.max("d").alias("d")))
    return flags.filter(F.col("is_order") == 1).select(
        "order_id", "creation_time", (F.col("c") == 1).alias("cancelled"),
        ((F.col("c") == 0) & (F.col("d") == 1)).alias("delivered"))


def hourly_cancel_rate(t: DeliveryTables) -> DataFrame:
    """Delivered and cancelled orders and the cancel rate by hour of creation (0-23)."""
    s = order_status(t)
    return (s.groupBy(F.hour("creation_time").alias("hour"))
            .agg(F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered"),
                 F.count(F.when(F.col("cancelled"), F.lit(1))).alias("canceled"),
                 F.count(F.lit(1)).alias("orders"))
            .select("hour", "delivered", "canceled", pct("canceled", "orders").alias("cancel_rate"))
            .orderBy("hour"))


def daily_arpu(t: DeliveryTables) -> DataFrame:
    """Each day's revenue per active user, per paying user and per priced order."""
    ua = t.user_actions
    sales = fin.daily_sales(ua, t.orders, t.products).select("date", "revenue", "priced_orders")
    j = (sales.join(aud.daily_active_users(ua), "date", "left")
         .join(aud.daily_paying_users(ua), "date", "left"))
    return (j.select("date", "revenue", "active_users", "paying_users",
                     r2_ratio("revenue", "active_users").alias("arpu"),
                     r2_ratio("revenue", "paying_users").alias("arppu"),
                     r2_ratio("revenue", "priced_orders").alias("aov"))
            .orderBy("date"))


def break_even(report: DataFrame) -> DataFrame:
    """First profitable day, first day of unbroken profit, and first day of positive cumulative profit.

    One aggregate row over the daily report; a NULL gross profit is neither a
    profit nor a loss.
    """
    whole = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    j = report.withColumn("last_loss", F.max(F.when(F.col("gross_profit") <= 0, F.col("date"))).over(whole))
    return j.agg(
        F.min(F.when(F.col("gross_profit") > 0, F.col("date"))).alias("first_profit_date"),
        F.min(F.when((F.col("gross_profit") > 0)
                     & (F.col("last_loss").isNull() | (F.col("date") > F.col("last_loss"))),
                     F.col("date"))).alias("sustained_from"),
        F.min(F.when(F.col("total_gross_profit") > 0, F.col("date"))).alias("payback_date"))


def tariff_savings(t: DeliveryTables, tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF) -> DataFrame:
    """Assembly savings of the new tariff against its higher fixed cost, per day under it."""
    saving = tariff.old.assembly - tariff.new.assembly
    rise = tariff.new.fixed - tariff.old.fixed
    d = fin.daily_orders(t.user_actions, t.orders).filter(tariff.is_new(F.col("date")))
    return (d.select("date", "orders",
                     (F.col("orders") * F.lit(saving)).cast("long").alias("assembly_savings"),
                     F.lit(rise).cast("long").alias("fixed_increase"))
            .withColumn("net_savings", F.col("assembly_savings") - F.col("fixed_increase"))
            .orderBy("date"))


def profit_by_tariff_period(report: DataFrame, tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF) -> DataFrame:
    """Revenue, gross profit and margin before (``old``) and after (``new``) the tariff change."""
    known = report.filter(F.col("costs").isNotNull())
    period = F.when(tariff.is_new(F.col("date")), F.lit("new")).otherwise(F.lit("old"))
    return (known.groupBy(period.alias("period"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("gross_profit").cast(MONEY).alias("gross_profit"))
            .withColumn("margin", pct("gross_profit", "revenue"))
            .orderBy(F.col("period").desc()))


def profit_change_drivers(t: DeliveryTables, tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF) -> DataFrame:
    """What changed the mean daily profit between the two tariffs (``driver, amount``), and the total change.

    Each driver is priced with the others as they were before it: volumes at the old
    tariff, tariffs at the new volumes.  Every order counts once.  There are no rows
    unless both tariffs saw live orders.
    """
    live = distinct_orders(t.orders).join(cancelled_orders(t.user_actions), "order_id", "left_anti")
    delivered = (t.courier_actions.filter(F.col("action") == DELIVER).join(live.select("order_id"), "order_id", "left_semi")
                 .select("order_id", "courier_id", F.to_date("time").alias("date")).distinct())
    per_courier = delivered.groupBy("date", "courier_id").agg(F.count("*").alias("n")).filter(F.col("n") >= tariff.bonus_threshold)
    parts = [order_totals(live, t.products).groupBy("date").agg(F.count("*").alias("orders"), F.sum("value").alias("revenue"), F.sum("tax").alias("vat")),
             delivered.select("order_id", "date").distinct().groupBy("date").agg(F.count("*").alias("deliveries")),
             per_courier.groupBy("date").agg(F.count("*").alias("bonuses"))]
    daily = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = ("orders", "revenue", "vat", "deliveries", "bonuses")

    def mean(name: str, new: bool) -> F.Column:
        own = tariff.is_new(F.col("date")) == F.lit(new)
        days = F.count(F.when(own & (F.col("orders") > 0), F.lit(1)))
        return F.try_divide(F.coalesce(F.sum(F.when(own, F.col(name))), F.lit(0)).cast("double"), days).alias(f"{name}{int(new)}")

    old, new = tariff.old, tariff.new
    amounts = {
        "orders": "(orders1 - orders0) * revenue0 / orders0", "basket_value": "revenue1 - orders1 * revenue0 / orders0", "vat": "vat0 - vat1",
        "assembly_volume": f"{old.assembly} * (orders0 - orders1)", "assembly_tariff": f"{old.assembly - new.assembly} * orders1",
        "delivery_volume": f"{old.delivery} * (deliveries0 - deliveries1)", "bonus_volume": f"{old.bonus} * (bonuses0 - bonuses1)",
        "bonus_tariff": f"{old.bonus - new.bonus} * bonuses1", "fixed_costs": f"{old.fixed - new.fixed}"}
    if old.delivery != new.delivery:
        amounts["delivery_tariff"] = f"{old.delivery - new.delivery} * deliveries1"
    amounts["total"] = " + ".join(f"({a})" for a in amounts.values())
    rows = [F.struct(F.lit(name).alias("driver"), F.expr(amount).cast("double").alias("amount")) for name, amount in amounts.items()]
    return daily.agg(*[mean(c, n) for c in sums for n in (False, True)]).filter("orders0 > 0 and orders1 > 0").select(F.inline(F.array(*rows)))


def orders_per_paying_user(t: DeliveryTables) -> DataFrame:
    """Cumulative live orders per cumulative new payer, per day with a live order."""
    ua = t.user_actions
    orders = live_create_rows(ua).groupBy("date").agg(F.count(F.lit(1)).alias("orders"))
    daily = orders.join(aud.daily_new_payers(ua), "date", "left").na.fill(0, ["new_payers"])
    return (daily.select("date", r2_ratio(aud.running_sum("orders"), aud.running_sum("new_payers"))
                         .alias("orders_per_payer"))
            .orderBy("date"))


def _growth(arrivals: DataFrame, actor: str) -> DataFrame:
    agg = arrivals.agg(F.min_by("n", "date").alias("first_arrivals"),
                       F.max_by("n", "date").alias("last_arrivals"),
                       F.max("n").alias("peak_arrivals"), F.count(F.lit(1)).alias("days"))
    return agg.filter(F.col("days") > 0).select(
        F.lit(actor).alias("actor"), "first_arrivals", "last_arrivals", "peak_arrivals",
        pct(F.col("last_arrivals") - F.col("first_arrivals"), F.col("first_arrivals")).alias("growth"),
        pct(F.col("peak_arrivals") - F.col("first_arrivals"), F.col("first_arrivals")).alias("peak_growth"))


def acquisition_growth(t: DeliveryTables) -> DataFrame:
    """Growth of daily arrivals from the first day to the last day and to the peak."""
    users = aud.new_per_day(aud.first_day(t.user_actions, "user_id"), "first_date", "n")
    couriers = aud.new_per_day(aud.first_day(t.courier_actions, "courier_id"), "first_date", "n")
    return _growth(users, "users").unionByName(_growth(couriers, "couriers"))


def payers_per_active_courier(share_report: DataFrame) -> DataFrame:
    """Daily paying users per active courier, from the paying-and-active share report."""
    return share_report.select("date", r2_ratio("paying_users", "active_couriers").alias("ratio")).orderBy("date")


def order_lifecycle(t: DeliveryTables) -> DataFrame:
    """One fact row per order: basket size and value, buyer, cancellation and courier times.

    Events of both logs are folded per ``order_id`` in one aggregation; the
    earliest create row's user and earliest accept's courier are taken with a
    struct minimum, which breaks time ties by the smaller id.
    """
    ua, ca = t.user_actions, t.courier_actions
    ev_u = ua.filter(F.col("action").isin(CREATE, CANCEL)).select(
        "order_id", "action", "time", F.col("user_id").alias("actor"))
    ev_c = ca.filter(F.col("action").isin(ACCEPT, DELIVER)).select(
        "order_id", "action", "time", F.col("courier_id").alias("actor"))

    def first_of(action: str):
        return F.min(F.when(F.col("action") == action, F.struct("time", "actor")))

    events = (ev_u.unionByName(ev_c).groupBy("order_id")
              .agg(first_of(CREATE).alias("create"), first_of(CANCEL).alias("cancel"),
                   first_of(ACCEPT).alias("accept"), first_of(DELIVER).alias("deliver")))
    once = distinct_orders(t.orders)
    values = order_values(once, t.products).select("order_id", "priced_units", "value")
    j = once.join(events, "order_id", "left").join(values, "order_id", "left")
    return j.select(
        "order_id", "creation_time",
        F.col("create.actor").alias("user_id"),
        F.col("cancel").isNotNull().alias("cancelled"),
        F.col("cancel.time").alias("cancel_time"),
        F.col("accept.actor").alias("courier_id"),
        F.col("accept.time").alias("accept_time"),
        F.col("deliver.time").alias("deliver_time"),
        F.when(F.col("product_ids").isNull(), F.lit(0)).otherwise(F.size("product_ids")).cast("int").alias("units"),
        F.coalesce("priced_units", F.lit(0)).cast("int").alias("priced_units"),
        F.coalesce("value", F.lit(0)).cast(MONEY).alias("basket_value"))


__all__ = [
    "order_status", "hourly_cancel_rate", "daily_arpu", "break_even", "tariff_savings",
    "profit_by_tariff_period", "orders_per_paying_user", "acquisition_growth",
    "payers_per_active_courier", "order_lifecycle",
]


def _micros(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def cancel_lag(t: DeliveryTables) -> DataFrame:
    """Per creation day, how long after creation orders are cancelled, before and after a courier took them.

    An order counts as taken from its first accept or delivery on, since a few deliveries lack their accept.
    """
    cancels = t.user_actions.filter(F.col("action") == CANCEL).groupBy("order_id").agg(F.min("time").alias("cancel_time"))
    taken = (t.courier_actions.filter(F.col("action").isin(ACCEPT, DELIVER))
             .groupBy("order_id").agg(F.min("time").alias("taken_time")))
    lags = (distinct_orders(t.orders).select("order_id", "creation_time").join(cancels, "order_id").join(taken, "order_id", "left")
            .select(F.to_date("creation_time").alias("date"),
                    F.when(F.col("taken_time") <= F.col("cancel_time"), "after_accept").otherwise("before_accept").alias("stage"),
                    (_micros("creation_time", "cancel_time") / 60e6).alias("minutes")))
    keys = ["date", "stage"]
    quantiles = exact_quantiles(lags, keys, "minutes", (50, 90, 99), bin_width=1.0)
    each = [F.max(F.when(F.col("percent") == p, F.col("minutes"))).alias(f"p{p}_minutes") for p in (50, 90, 99)]
    totals = lags.groupBy(keys).agg(F.count("*").alias("canceled"), F.max("minutes").alias("max_minutes"))
    return (totals.join(quantiles.groupBy(keys).agg(*each), keys)
            .select(*keys, "canceled", "p50_minutes", "p90_minutes", "p99_minutes", "max_minutes").orderBy(keys))


def repeat_purchase_interval(t: DeliveryTables, crowded: int = 1_000_000) -> DataFrame:
    """Per day, the days since the buyer's previous live order, for every live order but a buyer's first.

    The orders of a buyer with more than ``crowded`` of them are put in order hour by hour.
    """
    placed = live_create_rows(t.user_actions).groupBy("user_id", "order_id").agg(F.min("time").alias("time"))
    gaps = (with_previous(placed, ["user_id"], ["time", "order_id"], "time", "before", crowded=crowded).filter(F.col("before").isNotNull())
            .select(F.to_date("time").alias("date"), (_micros("before", "time") / 86400e6).alias("days")))
    percents = (25, 50, 75, 90)
    quantiles = exact_quantiles(gaps, ["date"], "days", percents, bin_width=1 / 1440)
    each = [F.max(F.when(F.col("percent") == p, F.col("days"))).alias(f"p{p}_days") for p in percents]
    return (gaps.groupBy("date").agg(F.count("*").alias("intervals")).join(quantiles.groupBy("date").agg(*each), "date")
            .select("date", "intervals", *[f"p{p}_days" for p in percents]).orderBy("date"))
