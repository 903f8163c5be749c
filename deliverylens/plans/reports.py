"""The eight daily reports of the delivery service.

Each report is a lazy DataFrame over one :class:`DeliveryTables` snapshot,
sorted by date.  By default every report returns what the service's own
report definitions return, quirks included; keyword switches give the
corrected forms (``dedupe``, ``all_days``, ``independent_logs`` and a dated
tariff).  Running totals and period changes are windows over daily rows only,
never over event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.money import MONEY, pct, r2, r2_ratio
from deliverylens.functions.tariff import DEFAULT_TARIFF, DatedTariff, MonthTariff
from deliverylens.functions.vat import REDUCED_VAT_NAMES
from deliverylens.operators import audience as aud
from deliverylens.operators import couriers as cour
from deliverylens.operators import finance as fin
from deliverylens.sources.tables import DeliveryTables

GROSS_PROFIT_COLUMNS = [
    "date", "revenue", "costs", "tax", "gross_profit", "total_revenue", "total_costs",
    "total_tax", "total_gross_profit", "gross_profit_ratio", "total_gross_profit_ratio",
]


def all_report_days(t: DeliveryTables) -> DataFrame:
    """Every day with a row in either log or an order created."""
    created = t.orders.select(F.to_date("creation_time").alias("date")).distinct()
    return aud.activity_dates(t.user_actions, t.courier_actions).unionByName(created).distinct()


def profit_columns(daily: DataFrame) -> DataFrame:
    """Add gross profit, running totals and margins to ``date, revenue, costs, tax`` rows."""
    gp = r2(F.col("revenue") - F.col("costs") - F.col("tax"))
    with_totals = daily.select(
        "date", *money_cols("revenue", "costs", "tax"),
        gp.alias("gross_profit"),
        r2(aud.running_sum("revenue")).alias("total_revenue"),
        r2(aud.running_sum("costs")).alias("total_costs"),
        r2(aud.running_sum("tax")).alias("total_tax"))
    return (with_totals
            .withColumn("total_gross_profit",
                        r2(F.col("total_revenue") - F.col("total_tax") - F.col("total_costs")))
            .withColumn("gross_profit_ratio", pct("gross_profit", "revenue"))
            .withColumn("total_gross_profit_ratio", pct("total_gross_profit", "total_revenue"))
            .select(GROSS_PROFIT_COLUMNS))


def money_cols(*names: str) -> list[F.Column]:
    """Each named column cast to money, keeping its name."""
    return [F.col(n).cast(MONEY).alias(n) for n in names]


def gross_profit(t: DeliveryTables, tariff: MonthTariff | DatedTariff = DEFAULT_TARIFF,
                 reduced_names=REDUCED_VAT_NAMES, dedupe: bool = False, all_days: bool = False) -> DataFrame:
    """Daily and cumulative revenue, VAT, costs, gross profit and margin.

    One row per creation day with a priced unit.  Costs are NULL on a day
    without a courier event on a live order, and running totals skip that day.
    ``all_days`` reports every active day with missing counts taken as zero;
    ``dedupe`` counts each live order's basket once.
    """
    ua, ca, o, p = t.user_actions, t.courier_actions, t.orders, t.products
    totals = fin.daily_order_totals(ua, o, p, dedupe=dedupe, reduced_names=reduced_names)
    by_courier = fin.courier_days(ua, ca, tariff.bonus_threshold)
    if all_days:
        j = all_report_days(t).join(totals, "date", "left").join(by_courier, "date", "left")
        daily = j.select("date", F.coalesce("revenue", F.lit(0)).alias("revenue"),
                         fin.costs_of(tariff, zero_missing=True).alias("costs"),
                         F.coalesce("tax", F.lit(0)).alias("tax"))
    else:
        j = totals.filter(F.col("priced_orders") > 0).join(by_courier, "date", "left")
        daily = j.select("date", "revenue", fin.costs_of(tariff).alias("costs"), "tax")
    return profit_columns(daily).orderBy("date")


def gross_profit_for_period(t: DeliveryTables, start, end, **kwargs) -> DataFrame:
    """Rows of the full gross profit report whose date lies in ``[start, end]``."""
    return gross_profit(t, **kwargs).filter(F.col("date").between(F.lit(start), F.lit(end))).orderBy("date")


def new_user_revenue_share(t: DeliveryTables) -> DataFrame:
    """Daily revenue split between buyers on their first day and returning buyers."""
    udr = fin.user_daily_revenue(t.user_actions, t.orders, t.products)
    first = aud.first_day(t.user_actions, "user_id")
    daily = (udr.join(first, "user_id").groupBy("date")
             .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                  F.coalesce(F.sum(F.when(F.col("date") == F.col("first_date"), F.col("revenue"))),
                             F.lit(0)).cast(MONEY).alias("new_users_revenue")))
    share = pct("new_users_revenue", "revenue")
    return (daily.withColumn("new_users_revenue_share", share)
            .withColumn("old_users_revenue_share", (F.lit(100) - F.col("new_users_revenue_share")).cast(MONEY))
            .orderBy("date"))


def _unit_economics_inputs(t: DeliveryTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    ua = t.user_actions
    sales = fin.daily_sales(ua, t.orders, t.products).select("date", "revenue", "priced_orders")
    new_users = aud.new_per_day(aud.first_day(ua, "user_id"), "first_date", "new_users")
    new_payers = aud.daily_new_payers(ua)
    return sales, new_users, new_payers


def running_unit_economics(t: DeliveryTables, all_days: bool = False) -> DataFrame:
    """Running ARPU, ARPPU and AOV.

    By default only days having revenue, a new user and a new payer are kept
    before the running sums, so another day's revenue and arrivals are lost;
    ``all_days`` keeps every active day with absent quantities as zero.
    """
    sales, new_users, new_payers = _unit_economics_inputs(t)
    if all_days:
        daily = (all_report_days(t).join(sales, "date", "left").join(new_users, "date", "left")
                 .join(new_payers, "date", "left").na.fill(0, ["priced_orders", "new_users", "new_payers"])
                 .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY))))
    else:
        daily = sales.join(new_users, "date").join(new_payers, "date")
    rev = aud.running_sum("revenue")
    return (daily.select("date",
                         r2_ratio(rev, aud.running_sum("new_users")).alias("running_arpu"),
                         r2_ratio(rev, aud.running_sum("new_payers")).alias("running_arppu"),
                         r2_ratio(rev, aud.running_sum("priced_orders")).alias("running_aov"))
            .orderBy("date"))


def audience_growth(t: DeliveryTables, independent_logs: bool = False) -> DataFrame:
    """New and total users and couriers per day, with percent change from the previous row.

    By default an actor counts only from the first day one of their events
    shares an exact timestamp with an event in the other log, and only such
    days appear.  ``independent_logs`` counts each log on its own over every
    active day.
    """
    ua, ca = t.user_actions, t.courier_actions
    if independent_logs:
        daily = aud.cumulative_actors(ua, ca)
    else:
        users, couriers, days = aud.coincident_first_days(ua, ca)
        nu = aud.new_per_day(users, "first_date", "new_users")
        nc = aud.new_per_day(couriers, "first_date", "new_couriers")
        base = (days.join(nu, "date", "left").join(nc, "date", "left")
                .select("date", F.coalesce("new_users", F.lit(0)).alias("new_users"),
                        F.coalesce("new_couriers", F.lit(0)).alias("new_couriers")))
        daily = base.select("date", "new_users", "new_couriers",
                            aud.running_sum("new_users").alias("total_users"),
                            aud.running_sum("new_couriers").alias("total_couriers"))
    return aud.period_change(daily, keep=True).orderBy("date")


def paying_and_active_share(t: DeliveryTables) -> DataFrame:
    """Daily paying users and active couriers, as shares of all actors seen so far."""
    ua, ca = t.user_actions, t.courier_actions
    totals = aud.cumulative_actors(ua, ca)
    j = (totals.join(aud.daily_paying_users(ua), "date", "left")
         .join(cour.daily_active_couriers(ca), "date", "left"))
    return (j.select("date", "paying_users", "active_couriers",
                     pct("paying_users", "total_users").alias("paying_users_share"),
                     pct("active_couriers", "total_couriers").alias("active_couriers_share"))
            .orderBy("date"))


def order_frequency_share(t: DeliveryTables) -> DataFrame:
    """Shares of each day's paying users with one live order that day and with several."""
    udo = aud.user_daily_orders(t.user_actions)
    daily = udo.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("orders") == 1, F.lit(1))).alias("single"),
        F.count(F.when(F.col("orders") > 1, F.lit(1))).alias("several"))
    return (daily.select("date", pct("single", "users").alias("single_order_users_share"),
                         pct("several", "users").alias("several_orders_users_share"))
            .orderBy("date"))


def first_and_new_user_orders(t: DeliveryTables) -> DataFrame:
    """Daily live orders, first orders and new users' orders, with their shares.

    Live create rows are counted per day and user before the join to each
    user's first day, so a heavy account adds one row per day to the join.
    """
    ua = t.user_actions
    per_user = aud.user_daily_orders(ua).join(aud.first_day(ua, "user_id"), "user_id")
    daily = per_user.groupBy("date").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("date") == F.col("first_date"), F.col("orders"))),
                   F.lit(0)).alias("new_users_orders"))
    firsts = aud.new_per_day(aud.first_order_date(ua), "first_order_date", "first_orders")
    j = daily.join(firsts, "date", "left").withColumn("first_orders", F.coalesce("first_orders", F.lit(0)))
    return (j.select("date", F.col("orders").cast("long").alias("orders"), "first_orders",
                     F.col("new_users_orders").cast("long").alias("new_users_orders"),
                     pct("first_orders", "orders").alias("first_orders_share"),
                     pct("new_users_orders", "orders").alias("new_users_orders_share"))
            .orderBy("date"))


def courier_load(t: DeliveryTables) -> DataFrame:
    """Paying users and orders per engaged courier, on days present in all three counts.

    Orders are counted as pairs of an order row and a live order row with the
    same id, so an order stored ``k`` times counts ``k * k`` times.
    """
    ua, ca, o = t.user_actions, t.courier_actions, t.orders
    live_rows = cour.live_order_rows(ua, o)
    users = (ua.join(live_rows.select("order_id"), "order_id", "left_semi")
             .groupBy(F.to_date("time").alias("date"))
             .agg(F.count_distinct("user_id").alias("users")))
    copies = (live_rows.groupBy("order_id", F.to_date("creation_time").alias("date"))
              .agg(F.count(F.lit(1)).alias("copies")))
    orders = copies.groupBy("date").agg(F.sum(F.col("copies") * F.col("copies")).alias("orders"))
    couriers = cour.daily_engaged_couriers(ua, ca, o)
    j = users.join(couriers, "date").join(orders, "date")
    return (j.select("date", r2_ratio("users", "couriers").alias("users_per_courier"),
                     r2_ratio("orders", "couriers").alias("orders_per_courier"))
            .orderBy("date"))


REPORTS = {
    "gross_profit": gross_profit,
    "new_user_revenue_share": new_user_revenue_share,
    "running_unit_economics": running_unit_economics,
    "audience_growth": audience_growth,
    "paying_and_active_share": paying_and_active_share,
    "order_frequency_share": order_frequency_share,
    "first_and_new_user_orders": first_and_new_user_orders,
    "courier_load": courier_load,
}
