"""Users and couriers: arrivals, payers, cohorts and running totals.

An actor exists from their first event: a user's first day is the date of
their earliest user-log row of any action, a courier's of their earliest
courier-log row.  Per-actor minima are plain aggregates, so each task folds
its rows before the shuffle and a heavy account costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.money import pct, percent_change
from deliverylens.operators.orders import live_create_rows
from deliverylens.operators.skew import pair_up, spread_join


def first_day(log: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, first_date)``: the date of each actor's earliest row."""
    return log.groupBy(id_col).agg(F.to_date(F.min("time")).alias("first_date"))


def first_seen(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """``actor, id, first_date`` for every user (``'user'``) and courier (``'courier'``)."""
    users = first_day(ua, "user_id").select(F.lit("user").alias("actor"), F.col("user_id").alias("id"), "first_date")
    couriers = first_day(ca, "courier_id").select(F.lit("courier").alias("actor"),
                                                  F.col("courier_id").alias("id"), "first_date")
    return users.unionByName(couriers)


def first_order_date(ua: DataFrame) -> DataFrame:
    """``user_id, first_order_date``: day of each user's earliest live create row."""
    return live_create_rows(ua).groupBy("user_id").agg(F.min("date").alias("first_order_date"))


def new_per_day(first: DataFrame, date_col: str, name: str) -> DataFrame:
    """Count the actors of a first-day table per day (``date, name``)."""
    return first.groupBy(F.col(date_col).alias("date")).agg(F.count(F.lit(1)).alias(name))


def daily_new_actors(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """``actor, date, new_actors``: users and couriers first seen each day."""
    users = new_per_day(first_day(ua, "user_id"), "first_date", "new_actors").select(
        F.lit("user").alias("actor"), "date", "new_actors")
    couriers = new_per_day(first_day(ca, "courier_id"), "first_date", "new_actors").select(
        F.lit("courier").alias("actor"), "date", "new_actors")
    return users.unionByName(couriers)


def daily_new_payers(ua: DataFrame) -> DataFrame:
    """``date, new_payers``: users whose first live order falls on the day."""
    return new_per_day(first_order_date(ua), "first_order_date", "new_payers")


def new_user_revenue(user_revenue: DataFrame, ua: DataFrame) -> DataFrame:
    """Revenue of buyers on their first day (``date, new_users_revenue``); no row for days without."""
    first = first_day(ua, "user_id")
    return (user_revenue.join(first, "user_id")
            .filter(F.col("date") == F.col("first_date"))
            .groupBy("date").agg(F.sum("revenue").alias("new_users_revenue")))


def event_dates(log: DataFrame) -> DataFrame:
    """Distinct ``date`` of a log's rows."""
    return log.select(F.to_date("time").alias("date")).distinct()


def activity_dates(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """Days with a row in either event log (``date``)."""
    return event_dates(ua).unionByName(event_dates(ca)).distinct()


def running_sum(c: str) -> F.Column:
    """Running sum of a daily column up to and including the row's date."""
    return F.sum(c).over(Window.orderBy(F.col("date").asc_nulls_last()))


def cumulative_actors(ua: DataFrame, ca: DataFrame) -> DataFrame:
    """``date, new_users, new_couriers, total_users, total_couriers`` on every active day."""
    users = new_per_day(first_day(ua, "user_id"), "first_date", "new_users")
    couriers = new_per_day(first_day(ca, "courier_id"), "first_date", "new_couriers")
    daily = (activity_dates(ua, ca).join(users, "date", "left").join(couriers, "date", "left")
             .select("date", F.coalesce("new_users", F.lit(0)).alias("new_users"),
                     F.coalesce("new_couriers", F.lit(0)).alias("new_couriers")))
    return daily.select("date", "new_users", "new_couriers",
                        running_sum("new_users").alias("total_users"),
                        running_sum("new_couriers").alias("total_couriers"))


def daily_paying_users(ua: DataFrame) -> DataFrame:
    """``date, paying_users``: distinct users with a live create row that day."""
    return live_create_rows(ua).groupBy("date").agg(F.count_distinct("user_id").alias("paying_users"))


def daily_active_users(ua: DataFrame) -> DataFrame:
    """``date, active_users``: distinct users with any row that day."""
    return (ua.groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("active_users")))


def user_daily_orders(ua: DataFrame) -> DataFrame:
    """``date, user_id, orders``: live create rows per user and day, repeats counted."""
    return live_create_rows(ua).groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("orders"))


def order_cohort_tags(ua: DataFrame) -> DataFrame:
    """Each live create row with its buyer's first-seen day and first-order day."""
    firsts = first_day(ua, "user_id").join(first_order_date(ua), "user_id")
    return (spread_join(live_create_rows(ua), firsts, ["user_id"], "inner")
            .select("date", "user_id", "order_id", "first_date", "first_order_date"))


def coincident_pairs(ua: DataFrame, ca: DataFrame, crowded: int = 10_000) -> DataFrame:
    """Distinct ``(date, user_id, courier_id)`` whose events share an exact timestamp.

    Both sides are reduced to distinct ``(time, id)`` first.  An instant that more
    than ``crowded`` actors of a side share is paired up in parts.
    """
    u = ua.select("time", "user_id").distinct()
    c = ca.select("time", "courier_id").distinct()
    return pair_up(u, c, "time", crowded).select(F.to_date("time").alias("date"), "user_id", "courier_id").distinct()


def coincident_actors(ua: DataFrame, ca: DataFrame, crowded: int = 10_000) -> DataFrame:
    """Pairs acting at the same instant, with each side's earliest pair day.

    There can be far more pairs than events, so what a pair needs is known before it is
    made.  Only a user with several shared instants on a day can meet a courier twice:
    the pairs of all others are distinct as they are and need no shuffle.
    """
    u = _shared_instants(ua, ca, "user_id", "user_first")
    c = _shared_instants(ca, ua, "courier_id", "courier_first").drop("instants", "date")
    columns = ["date", "user_id", "courier_id", "user_first", "courier_first"]
    once, several = (pair_up(u.where(which).drop("instants"), c, "time", crowded).select(columns) for which in ("instants = 1", "instants > 1"))
    return once.unionByName(several.distinct())


def _shared_instants(log: DataFrame, other: DataFrame, actor: str, first: str) -> DataFrame:
    """An actor's distinct times that the other log has too, with their number on that day and the actor's first such day."""
    rows = (log.select("time", actor).distinct().join(other.select("time").distinct(), "time", "left_semi")
            .withColumn("date", F.to_date("time")))
    days = (rows.groupBy(actor, "date").agg(F.count("*").alias("instants"))
            .withColumn(first, F.min("date").over(Window.partitionBy(actor))))
    return spread_join(rows, days, [actor, "date"], "inner")


def coincident_first_days(ua: DataFrame, ca: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """First shared-timestamp day of each user and courier, and the days with a shared timestamp.

    A user's first pair day is the earliest day of their rows whose timestamp
    also occurs in the courier log, so two semi joins suffice and no pair is
    ever materialised.
    """
    u = ua.select("time", "user_id").distinct()
    c = ca.select("time", "courier_id").distinct()
    u_shared = u.join(c.select("time").distinct(), "time", "left_semi")
    c_shared = c.join(u.select("time").distinct(), "time", "left_semi")
    users = first_day(u_shared, "user_id")
    couriers = first_day(c_shared, "courier_id")
    days = u_shared.select(F.to_date("time").alias("date")).distinct()
    return users, couriers, days


CHANGE_COLUMNS = {
    "new_users": "new_users_change",
    "new_couriers": "new_couriers_change",
    "total_users": "total_users_growth",
    "total_couriers": "total_couriers_growth",
}


def period_change(daily: DataFrame, columns: Sequence[str] | dict[str, str] = CHANGE_COLUMNS,
                  keep: bool = False) -> DataFrame:
    """Percent change of daily columns from the previous row, as unrounded doubles.

    ``columns`` maps each input column to its output name.  The previous row is
    the previous reported day, not the previous calendar day; the first row and
    a zero previous value give NULL.  With ``keep`` the input columns stay.
    """
    mapping = columns if isinstance(columns, dict) else {c: f"{c}_change" for c in columns}
    w = Window.orderBy(F.col("date").asc_nulls_last())
    changes = [percent_change(F.col(c), F.lag(c).over(w)).alias(out) for c, out in mapping.items()]
    base = [F.col(c) for c in daily.columns] if keep else [F.col("date")]
    return daily.select(*base, *changes)


def retention_by_cohort(ua: DataFrame) -> DataFrame:
    """Share of each first-day cohort ordering (live) ``day_offset`` days later."""
    cohorts = first_day(ua, "user_id").withColumnRenamed("first_date", "cohort_date")
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = live_create_rows(ua).select("user_id", "date").distinct()
    retained = (active.join(cohorts, "user_id")
                .groupBy("cohort_date", F.datediff("date", "cohort_date").cast("int").alias("day_offset"))
                .agg(F.count(F.lit(1)).alias("retained_users")))
    return (retained.join(sizes, "cohort_date")
            .select("cohort_date", "day_offset", "cohort_size", "retained_users",
                    pct("retained_users", "cohort_size").alias("retention")))


def new_user_conversion(ua: DataFrame) -> DataFrame:
    """Per first-day cohort: users, eventual payers, same-day payers and conversion."""
    cohorts = first_day(ua, "user_id").withColumnRenamed("first_date", "cohort_date")
    j = cohorts.join(first_order_date(ua), "user_id", "left")
    agg = j.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("first_order_date").alias("payers"),
        F.count(F.when(F.col("first_order_date") == F.col("cohort_date"), F.lit(1))).alias("same_day_payers"))
    return agg.withColumn("conversion", pct("payers", "users"))


def approx_daily_paying_users(ua: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct paying users per day, plus a NULL-date row for the whole period."""
    return (live_create_rows(ua).rollup("date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("paying_users_estimate")))
