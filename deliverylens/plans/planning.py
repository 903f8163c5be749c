"""Figures for planning the courier fleet: shortages, idle time and expected orders.

A trip is an order under way with a courier: from their first accept up to, not
including, their first delivery.  Trips are cut at hour or day ends, so running
counts need only the rows of one hour or one courier's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.money import pct
from deliverylens.operators.orders import distinct_orders
from deliverylens.operators.skew import with_running_total
from deliverylens.sources.schemas import ACCEPT, CANCEL, DELIVER
from deliverylens.sources.sinks import stored
from deliverylens.sources.tables import DeliveryTables

PROFILE_DAYS = 7


def _hour(time: str) -> F.Column:
    """Start of the clock hour, without going through a time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")


def _minutes(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60e6


def courier_orders(ca: DataFrame) -> DataFrame:
    """``courier_id, order_id, accepted, delivered``: each courier's earliest event of both kinds per order."""
    return (ca.filter(F.col("action").isin(ACCEPT, DELIVER)).groupBy("courier_id", "order_id")
            .agg(F.min(F.when(F.col("action") == ACCEPT, F.col("time"))).alias("accepted"),
                 F.min(F.when(F.col("action") == DELIVER, F.col("time"))).alias("delivered")))


def _fleet_by_hour(trips: DataFrame) -> DataFrame:
    """``hour, couriers, peak_trips`` for each hour with a trip under way.

    The peak is the trips carried into the hour plus the highest running sum of
    starts and ends: first within each minute, then over the hour's minutes.
    """
    one_hour = F.expr("INTERVAL '1' HOUR")
    hours = (trips.withColumn("last", F.expr("delivered - INTERVAL '0.000001' SECOND"))
             .withColumn("hour", F.explode(F.sequence(_hour("accepted"), _hour("last"), one_hour))))
    fleet = hours.groupBy("hour").agg(F.count_distinct("courier_id").alias("couriers"))
    carried = hours.groupBy("hour").agg(F.count(F.when(F.col("accepted") < F.col("hour"), 1)).alias("carried"))
    starts = F.when(F.col("accepted") >= F.col("hour"), F.struct(F.col("accepted").alias("time"), F.lit(1).alias("change")))
    ends = F.when(F.col("delivered") < F.col("hour") + one_hour, F.struct(F.col("delivered").alias("time"), F.lit(-1).alias("change")))
    changes = (hours.select("hour", F.inline(F.array_compact(F.array(starts, ends))))
               .groupBy("hour", "time").agg(F.sum("change").alias("change")).withColumn("minute", F.minute("time")))
    within = Window.partitionBy("hour", "minute").orderBy("time")
    minutes = (changes.withColumn("running", F.sum("change").over(within)).groupBy("hour", "minute")
               .agg(F.max("running").alias("highest"), F.sum("change").alias("change")))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    peaks = (minutes.withColumn("highest", F.col("highest") + F.coalesce(before, F.lit(0)))
             .groupBy("hour").agg(F.max("highest").alias("highest")))
    return (fleet.join(carried, "hour").join(peaks, "hour", "left")
            .select("hour", "couriers", (F.col("carried") + F.greatest(F.lit(0), F.coalesce("highest", F.lit(0)))).alias("peak_trips")))


def courier_shortage_by_hour(t: DeliveryTables) -> DataFrame:
    """Orders, cancels and waiting times of each hour beside the couriers and trips under way in it."""
    cancels = t.user_actions.filter(F.col("action") == CANCEL).select("order_id", F.lit(True).alias("cancelled")).distinct()
    trips = courier_orders(t.courier_actions)
    accepts = trips.groupBy("order_id").agg(F.min("accepted").alias("accepted"))
    orders = (distinct_orders(t.orders).select("order_id", "creation_time")
              .join(cancels, "order_id", "left").join(accepts, "order_id", "left")
              .groupBy(_hour("creation_time").alias("hour"))
              .agg(F.count("*").alias("orders"), F.count("cancelled").alias("canceled"),
                   F.avg(_minutes("creation_time", "accepted")).alias("accept_minutes")))
    fleet = _fleet_by_hour(trips.filter(F.col("accepted") < F.col("delivered")))
    counts = ["orders", "canceled", "couriers", "peak_trips"]
    return (orders.join(fleet, "hour", "full").na.fill(0, counts)
            .select("hour", "orders", "canceled", pct("canceled", "orders").alias("cancel_rate"), "accept_minutes",
                    "couriers", "peak_trips").orderBy("hour"))


def courier_idle_time(ca: DataFrame) -> DataFrame:
    """Idle gaps of each courier and day: from a delivery that leaves them without an order to their next accept.

    Gaps end with the day.  One task orders an hour of a courier's events: what the hours
    before and after it add (orders still held, the next accept and delivery) is carried over.
    """
    orders = courier_orders(ca)
    under_way = F.col("accepted") < F.col("delivered")
    events = (orders.select("courier_id", F.inline(F.array(
        F.struct(F.col("accepted").alias("time"), F.lit(True).alias("accept"), under_way.alias("trip")),
        F.struct(F.col("delivered").alias("time"), F.lit(False).alias("accept"), under_way.alias("trip")))))
        .filter(F.col("time").isNotNull()))
    moments = (events.groupBy("courier_id", F.to_date("time").alias("date"), "time")
               .agg(F.max("accept").alias("accepts"), F.max(~F.col("accept")).alias("delivers"),
                    F.count(F.when(F.col("accept") & F.col("trip"), 1)).alias("begun"),
                    F.count(F.when(~F.col("accept") & F.col("trip"), 1)).alias("ended")))
    held_over = (orders.filter(under_way & (F.to_date("accepted") < F.to_date("delivered")))
                 .select("courier_id", F.explode(F.sequence(F.date_add(F.to_date("accepted"), 1), F.to_date("delivered"))).alias("date"))
                 .groupBy("courier_id", "date").agg(F.count("*").alias("held_over")))
    moments = moments.withColumns({"hour": F.hour("time"), "accept_time": F.when(F.col("accepts"), F.col("time")),
                                   "delivery_time": F.when(F.col("delivers"), F.col("time"))})
    hours = ["courier_id", "date", "hour"]
    # What comes later is ordered backwards: Spark adds a row at a time to a frame that begins with the first row,
    # but goes through a frame that ends with the last row anew for every row.
    others = (Window.unboundedPreceding, -1)
    before, after = (Window.partitionBy("courier_id", "date").orderBy(o).rowsBetween(*others) for o in (F.asc("hour"), F.desc("hour")))
    carried = (moments.groupBy(hours).agg(F.sum(F.col("begun") - F.col("ended")).alias("n"), F.min("accept_time").alias("a"),
                                          F.min("delivery_time").alias("d"))
               .join(held_over, ["courier_id", "date"], "left")
               .select(*hours, (F.coalesce("held_over", F.lit(0)) + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("held_before"),
                       F.min("a").over(after).alias("accept_after"), F.min("d").over(after).alias("delivery_after")))
    hour = Window.partitionBy(hours).orderBy("time")
    earlier, later = hour.rowsBetween(*others), Window.partitionBy(hours).orderBy(F.desc("time")).rowsBetween(*others)
    held = (F.col("held_before") + F.coalesce(F.sum("begun").over(earlier), F.lit(0))
            - F.sum("ended").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    gaps = (moments.join(carried, hours)
            .withColumn("held", held)
            .withColumn("next_accept", F.coalesce("accept_time", F.min("accept_time").over(later), "accept_after"))
            .withColumn("next_delivery", F.coalesce(F.min("delivery_time").over(later), "delivery_after"))
            .withColumn("idle", F.when(F.col("delivers") & (F.col("held") == 0)
                                       & (F.col("next_delivery").isNull() | (F.col("next_delivery") > F.col("next_accept"))),
                                       _minutes("time", "next_accept"))))
    return (gaps.groupBy("courier_id", "date")
            .agg(F.count("idle").alias("gaps"), F.coalesce(F.sum("idle"), F.lit(0.0)).alias("idle_minutes"),
                 F.max("idle").alias("longest_minutes")))


def dispatch_plan(ca: DataFrame, folder: str) -> DataFrame:
    """Each day's trips dealt to the fewest couriers that can serve them, who wait for the next trip in a queue.

    An order's trip lasts from its first accept to its first delivery, whoever made them, and
    belongs to the day it starts on.  As the queue keeps its order, nobody has to replay it: with
    ``couriers`` waiting at first, the day's trip number n goes to courier n or, beyond those, to
    whoever ended the day's trip number n - couriers, counted by their ends.  These links from
    trip to earlier trip are followed twice as far each time, until all lead to a day's first
    trips.  Tables written on the way lie below ``folder``.
    """
    action, one = F.col("action"), F.lit(1)
    trips = (ca.filter(action.isin(ACCEPT, DELIVER)).groupBy("order_id")
             .agg(F.min(F.when(action == ACCEPT, F.col("time"))).alias("start_time"),
                  F.min(F.when(action == DELIVER, F.col("time"))).alias("end_time"))
             .filter("start_time < end_time").withColumn("date", F.to_date("start_time")))
    trips = with_running_total(trips, ["date"], ["start_time", "order_id"], one, "nth_start")
    trips = stored(with_running_total(trips, ["date"], ["end_time", "order_id"], one, "nth_end"), folder, "trips")

    changes = (trips.select("date", F.inline(F.array(F.struct(F.col("start_time").alias("time"), one.alias("change")),
                                                     F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("change")))))
               .groupBy("date", "time").agg(F.sum("change").alias("change")))
    fleet = (with_running_total(changes, ["date"], ["time"], F.col("change"), "under_way")
             .groupBy("date").agg(F.max("under_way").alias("couriers")))
    trips = trips.join(fleet, "date")
    ended = trips.select("date", (F.col("nth_end") + F.col("couriers")).alias("nth_start"), F.col("nth_start").alias("courier"))
    links = stored(trips.select("date", "nth_start", "couriers").join(ended, ["date", "nth_start"], "left")
                   .withColumn("courier", F.coalesce("courier", "nth_start")), folder, "links-0")
    step = 0
    while not links.filter("courier > couriers").isEmpty():
        step += 1
        further = links.select("date", F.col("nth_start").alias("courier"), F.col("courier").alias("further"))
        links = stored(links.join(further, ["date", "courier"]).select("date", "nth_start", "couriers", F.col("further").alias("courier")),
                       folder, f"links-{step}")
    return (trips.drop("couriers").join(links, ["date", "nth_start"])
            .select("date", "order_id", "start_time", "end_time", "courier", "couriers"))


def hourly_order_forecast(orders: DataFrame) -> DataFrame:
    """Expected orders per hour of the latest day, as a test, and of the day after it.

    The day's total continues the change between the two days before it; the last
    week's orders spread it over the hours.  Only orders from before the day count.
    """
    hourly = (distinct_orders(orders).groupBy(F.to_date("creation_time").alias("date"), F.hour("creation_time").alias("hour"))
              .agg(F.count("*").alias("actual")))
    days = F.explode(F.array(F.col("last"), F.date_add("last", 1)))
    grid = (hourly.agg(F.max("date").alias("last")).filter(F.col("last").isNotNull()).select("last", days.alias("date"))
            .select("last", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    # One row per day and hour: each serves the days of the week after it.
    past = hourly.select(F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", PROFILE_DAYS))).alias("day"),
                         "date", "hour", F.col("actual").alias("n"))
    age = F.datediff("day", "date")
    yesterday, before = (F.sum(F.when(age == a, F.col("n")).otherwise(0)) for a in (1, 2))
    totals = past.groupBy(F.col("day").alias("date")).agg(F.sum("n").alias("week"), yesterday.alias("one"), before.alias("two"))
    level = F.when((F.col("one") == 0) | (F.col("two") == 0), F.greatest("one", "two")).otherwise(
        F.greatest(F.lit(0), 2 * F.col("one") - F.col("two")))
    profile = past.groupBy(F.col("day").alias("date"), "hour").agg(F.sum("n").alias("n"))
    return (grid.join(totals, "date", "left").join(profile, ["date", "hour"], "left").join(hourly, ["date", "hour"], "left")
            .select("date", "hour", F.coalesce(level * F.col("n") / F.col("week"), F.lit(0.0)).alias("forecast"),
                    F.when(F.col("date") == F.col("last"), F.coalesce("actual", F.lit(0))).alias("actual"))
            .orderBy("date", "hour"))


def metric_alerts(t: DeliveryTables) -> DataFrame:
    """Clock hours whose orders, cancels, deliveries or working couriers leave their usual range.

    An hour is judged by its share of the 24 hours before it, against the shares of
    the same hour on the seven days before; the range is that of all but the most
    extreme of these, widened by half as much again on both sides.  Hours without a
    full week before them are not judged.
    """
    def events(log: DataFrame, metric: str, what: str, *actions: str) -> DataFrame:
        return (log.filter(F.col("action").isin(*actions)).select(_hour("time").alias("hour"), what).distinct()
                .groupBy("hour").agg(F.lit(metric).alias("metric"), F.count("*").alias("value")))

    created = (distinct_orders(t.orders.select("order_id", "creation_time")).groupBy(_hour("creation_time").alias("hour"))
               .agg(F.lit("orders").alias("metric"), F.count("*").alias("value")))
    counts = (created.unionByName(events(t.user_actions, "cancels", "order_id", CANCEL))
              .unionByName(events(t.courier_actions, "deliveries", "order_id", DELIVER))
              .unionByName(events(t.courier_actions, "couriers", "courier_id", ACCEPT, DELIVER)))
    first, last = (F.to_date(f("creation_time")).cast("timestamp_ntz") for f in (F.min, F.max))
    hours = (t.orders.agg(first.alias("first"), last.alias("last")).filter("first is not null")
             .select(F.explode(F.expr("sequence(first, last + INTERVAL '23' HOUR, INTERVAL '1' HOUR)")).alias("hour"))
             .select("hour", F.explode(F.array(*map(F.lit, ("orders", "cancels", "deliveries", "couriers")))).alias("metric")))
    series = Window.partitionBy("metric").orderBy("hour")  # one row per hour
    before = series.rowsBetween(-24, -1)
    shares = (hours.join(counts, ["hour", "metric"], "left").na.fill(0, ["value"])
              .withColumn("total", F.when(F.count("*").over(before) == 24, F.sum("value").over(before)))
              .withColumn("share", F.when(F.col("total") > 0, F.col("value") / F.col("total"))))
    usual = shares.withColumn("usual", F.array_sort(F.array_compact(F.array(*[F.lag("share", 24 * day).over(series) for day in range(1, 8)]))))
    judged = usual.filter("share is not null and size(usual) = 7").withColumns({"a": F.col("usual")[1], "b": F.col("usual")[5]})
    margin = 1.5 * (F.col("b") - F.col("a"))
    ranged = judged.withColumns({"low": F.round((F.col("a") - margin) * F.col("total"), 6), "high": F.round((F.col("b") + margin) * F.col("total"), 6)})
    # A value that equals a bound but for rounding is no alert.
    alert = F.when(F.col("value") < F.col("low") - 1e-6, "low").when(F.col("value") > F.col("high") + 1e-6, "high").otherwise("none")
    return ranged.select("hour", "metric", "value", "low", "high", alert.alias("alert")).orderBy("hour", "metric")
