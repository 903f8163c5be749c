"""Every query as a function of ``(spark, folder)``.

``folder`` holds the four raw tables as ``<name>.parquet``.  Queries that
write tables or run streams put their output under :func:`output_root`: the
``deliverylens.output.dir`` setting when present, else a ``deliverylens``
folder inside the cluster's shared checkpoint folder, else inside a local
session's warehouse folder.  Each such run gets a fresh sub-folder, so runs over
different inputs never mix.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.tariff import DatedTariff
from deliverylens.operators import audience as aud
from deliverylens.operators import couriers as cour
from deliverylens.operators import finance as fin
from deliverylens.operators import orders as ords
from deliverylens.plans import customers as cust
from deliverylens.plans import drivers
from deliverylens.plans import insights as ins
from deliverylens.plans import jobs
from deliverylens.plans import planning
from deliverylens.plans import reports as rep
from deliverylens.session import work_folder
from deliverylens.sources.tables import load_tables, read_table
from deliverylens.streaming import audience as audience_stream
from deliverylens.streaming import hourly as hourly_stream
from deliverylens.streaming import ingest
from deliverylens.streaming import refresh


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream stores and checkpoints."""
    configured = spark.conf.get("deliverylens.output.dir", None)
    if configured:
        return configured
    return os.path.join(work_folder(spark), "deliverylens")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing query."""
    return os.path.join(output_root(spark), name, f"run-{uuid.uuid4().hex}")


def stream_source(folder: str, name: str) -> str:
    """Path that streams the rows of ``<folder>/<name>.parquet``, a single file or a folder of files."""
    return os.path.join(folder, f"{name}.parque[t]")


def _t(spark, folder):
    return load_tables(spark, folder)


# Shared operators
def live_orders(spark, folder):
    return ords.live_orders(read_table(spark, folder, "user_actions")).select("order_id")


def order_items(spark, folder):
    t = _t(spark, folder)
    return ords.order_items(t.user_actions, t.orders, t.products)


def daily_revenue(spark, folder):
    t = _t(spark, folder)
    return fin.daily_revenue(t.user_actions, t.orders, t.products)


def user_daily_revenue(spark, folder):
    t = _t(spark, folder)
    return fin.user_daily_revenue(t.user_actions, t.orders, t.products)


def daily_vat(spark, folder):
    t = _t(spark, folder)
    return fin.daily_vat(t.user_actions, t.orders, t.products)


def daily_orders(spark, folder):
    t = _t(spark, folder)
    return fin.daily_orders(t.user_actions, t.orders)


def daily_deliveries(spark, folder):
    t = _t(spark, folder)
    return fin.daily_deliveries(t.user_actions, t.courier_actions)


def courier_daily_deliveries(spark, folder):
    t = _t(spark, folder)
    return fin.courier_daily_deliveries(t.user_actions, t.courier_actions)


def bonus_couriers(spark, folder):
    t = _t(spark, folder)
    return fin.bonus_couriers(t.user_actions, t.courier_actions)


def daily_costs(spark, folder):
    t = _t(spark, folder)
    return fin.daily_costs(t.user_actions, t.courier_actions, t.orders)


def unit_vat(spark, folder):
    return fin.unit_vat_table(read_table(spark, folder, "products"))


def first_seen(spark, folder):
    t = _t(spark, folder)
    return aud.first_seen(t.user_actions, t.courier_actions)


def first_order_date(spark, folder):
    return aud.first_order_date(read_table(spark, folder, "user_actions"))


def daily_new_actors(spark, folder):
    t = _t(spark, folder)
    return aud.daily_new_actors(t.user_actions, t.courier_actions)


def daily_new_payers(spark, folder):
    return aud.daily_new_payers(read_table(spark, folder, "user_actions"))


def new_user_revenue(spark, folder):
    t = _t(spark, folder)
    udr = fin.user_daily_revenue(t.user_actions, t.orders, t.products)
    return aud.new_user_revenue(udr, t.user_actions)


def activity_dates(spark, folder):
    t = _t(spark, folder)
    return aud.activity_dates(t.user_actions, t.courier_actions)


def cumulative_actors(spark, folder):
    t = _t(spark, folder)
    return aud.cumulative_actors(t.user_actions, t.courier_actions)


def daily_paying_users(spark, folder):
    return aud.daily_paying_users(read_table(spark, folder, "user_actions"))


def daily_active_couriers(spark, folder):
    return cour.daily_active_couriers(read_table(spark, folder, "courier_actions"))


def daily_engaged_couriers(spark, folder):
    t = _t(spark, folder)
    return cour.daily_engaged_couriers(t.user_actions, t.courier_actions, t.orders)


def user_daily_orders(spark, folder):
    return aud.user_daily_orders(read_table(spark, folder, "user_actions"))


def order_cohort_tags(spark, folder):
    return aud.order_cohort_tags(read_table(spark, folder, "user_actions"))


def coincident_actors(spark, folder):
    t = _t(spark, folder)
    return aud.coincident_actors(t.user_actions, t.courier_actions)


def period_change(spark, folder):
    t = _t(spark, folder)
    return aud.period_change(aud.cumulative_actors(t.user_actions, t.courier_actions))


# Reports
def gross_profit(spark, folder):
    return jobs.gross_profit_table(spark, folder, run_folder(spark, "gross_profit"))


def gross_profit_all_days(spark, folder):
    return rep.gross_profit(_t(spark, folder), all_days=True)


def gross_profit_deduped(spark, folder):
    return rep.gross_profit(_t(spark, folder), dedupe=True)


def gross_profit_dated_tariff(spark, folder):
    return rep.gross_profit(_t(spark, folder), tariff=DatedTariff())


def gross_profit_for_period(spark, folder, start=dt.date(2022, 8, 25), end=dt.date(2022, 9, 8)):
    return rep.gross_profit_for_period(_t(spark, folder), start, end)


def new_user_revenue_share(spark, folder):
    return rep.new_user_revenue_share(_t(spark, folder))


def running_unit_economics(spark, folder):
    return rep.running_unit_economics(_t(spark, folder))


def running_unit_economics_all_days(spark, folder):
    return rep.running_unit_economics(_t(spark, folder), all_days=True)


def audience_growth(spark, folder):
    return rep.audience_growth(_t(spark, folder))


def audience_growth_independent(spark, folder):
    return rep.audience_growth(_t(spark, folder), independent_logs=True)


def paying_and_active_share(spark, folder):
    return rep.paying_and_active_share(_t(spark, folder))


def order_frequency_share(spark, folder):
    return rep.order_frequency_share(_t(spark, folder))


def first_and_new_user_orders(spark, folder):
    return rep.first_and_new_user_orders(_t(spark, folder))


def courier_load(spark, folder):
    return rep.courier_load(_t(spark, folder))


# Dashboard metrics
def hourly_cancel_rate(spark, folder):
    return ins.hourly_cancel_rate(_t(spark, folder))


def daily_arpu(spark, folder):
    return ins.daily_arpu(_t(spark, folder))


def break_even(spark, folder):
    return ins.break_even(rep.gross_profit(_t(spark, folder)))


def tariff_savings(spark, folder):
    return ins.tariff_savings(_t(spark, folder))


def profit_by_tariff_period(spark, folder):
    return ins.profit_by_tariff_period(rep.gross_profit(_t(spark, folder)))


def profit_change_drivers(spark, folder):
    return ins.profit_change_drivers(_t(spark, folder))


def orders_per_paying_user(spark, folder):
    return ins.orders_per_paying_user(_t(spark, folder))


def acquisition_growth(spark, folder):
    return ins.acquisition_growth(_t(spark, folder))


def payers_per_active_courier(spark, folder):
    return ins.payers_per_active_courier(rep.paying_and_active_share(_t(spark, folder)))


def main_dashboard(spark, folder):
    return jobs.dashboard_table(spark, folder, run_folder(spark, "main_dashboard"))


def order_lifecycle(spark, folder):
    return jobs.order_fact_table(spark, folder, run_folder(spark, "order_lifecycle"))


def revenue_by_product(spark, folder):
    t = _t(spark, folder)
    return fin.revenue_by_product(t.user_actions, t.orders, t.products)


def courier_daily_load(spark, folder):
    t = _t(spark, folder)
    return cour.courier_daily_load(t.user_actions, t.courier_actions)


def courier_bonus_payouts(spark, folder):
    t = _t(spark, folder)
    return cour.courier_bonus_payouts(t.user_actions, t.courier_actions)


def retention_by_cohort(spark, folder):
    return aud.retention_by_cohort(read_table(spark, folder, "user_actions"))


def cancel_lag(spark, folder):
    return ins.cancel_lag(_t(spark, folder))


def repeat_purchase_interval(spark, folder):
    return ins.repeat_purchase_interval(_t(spark, folder))


def new_user_conversion(spark, folder):
    return aud.new_user_conversion(read_table(spark, folder, "user_actions"))


def user_lifetime_revenue(spark, folder):
    t = _t(spark, folder)
    return fin.user_lifetime_revenue(t.user_actions, t.orders, t.products)


def daily_delivery_time(spark, folder):
    t = _t(spark, folder)
    return cour.daily_delivery_time(t.user_actions, t.courier_actions, t.orders)


def delivery_time_quantiles(spark, folder):
    t = _t(spark, folder)
    return cour.delivery_time_quantiles(t.user_actions, t.courier_actions, t.orders)


def approx_daily_paying_users(spark, folder):
    return aud.approx_daily_paying_users(read_table(spark, folder, "user_actions"))


# Customers and products
def loyalty_scores(spark, folder):
    return cust.loyalty_scores(_t(spark, folder))


def cohort_lifetime_value(spark, folder):
    return cust.cohort_lifetime_value(_t(spark, folder))


def product_companions(spark, folder):
    return cust.product_companions(_t(spark, folder))


def next_order_probability(spark, folder):
    return cust.next_order_probability(_t(spark, folder))


def personal_offers(spark, folder):
    return cust.personal_offers(_t(spark, folder))


def basket_mix(spark, folder):
    return cust.basket_mix(_t(spark, folder))


# Fleet planning
def courier_shortage_by_hour(spark, folder):
    return planning.courier_shortage_by_hour(_t(spark, folder))


def cancel_drivers(spark, folder):
    return drivers.cancel_drivers(_t(spark, folder))


def metric_alerts(spark, folder):
    return planning.metric_alerts(_t(spark, folder))


def courier_idle_time(spark, folder):
    return planning.courier_idle_time(read_table(spark, folder, "courier_actions"))


def dispatch_plan(spark, folder):
    return planning.dispatch_plan(read_table(spark, folder, "courier_actions"), run_folder(spark, "dispatch_plan"))


def hourly_order_forecast(spark, folder):
    return planning.hourly_order_forecast(read_table(spark, folder, "delivery_orders"))


# Validation and publishing jobs
def order_reconciliation(spark, folder):
    return jobs.fault_table(spark, folder, run_folder(spark, "order_reconciliation"))


def clean_user_actions(spark, folder):
    return jobs.clean_table(spark, folder, run_folder(spark, "clean_user_actions"), "user_actions")


def clean_courier_actions(spark, folder):
    return jobs.clean_table(spark, folder, run_folder(spark, "clean_courier_actions"), "courier_actions")


def clean_delivery_orders(spark, folder):
    return jobs.clean_table(spark, folder, run_folder(spark, "clean_delivery_orders"), "delivery_orders")


def clean_products(spark, folder):
    return jobs.clean_table(spark, folder, run_folder(spark, "clean_products"), "products")


def publish_reports(spark, folder):
    return jobs.publish_reports(spark, load_tables(spark, folder), run_folder(spark, "publish_reports"))


# Streaming and refresh jobs
def _stream_log(spark, folder, kind):
    out = run_folder(spark, f"stream_ingest_{kind}")
    q = ingest.ingest_log(spark, stream_source(folder, kind), out, kind, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return ingest.read_clean_log(spark, out, kind)


def stream_ingest_user_actions(spark, folder):
    return _stream_log(spark, folder, "user_actions")


def stream_ingest_courier_actions(spark, folder):
    return _stream_log(spark, folder, "courier_actions")


def stream_upsert_delivery_orders(spark, folder):
    out = run_folder(spark, "stream_upsert_delivery_orders")
    q = ingest.upsert_orders(spark, stream_source(folder, "delivery_orders"), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return ingest.read_order_table(spark, out)


def _sources(folder):
    return {k: stream_source(folder, k) for k in ("user_actions", "courier_actions", "delivery_orders")}


def live_gross_profit(spark, folder):
    out = run_folder(spark, "live_gross_profit")
    q = refresh.live_gross_profit(spark, _sources(folder), read_table(spark, folder, "products"), out,
                                  os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return refresh.read_report(spark, out)


def live_hourly_cancel_rate(spark, folder):
    out = run_folder(spark, "live_hourly_cancel_rate")
    q = hourly_stream.live_hourly_cancel_rate(spark, _sources(folder), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return hourly_stream.read_report(spark, out)


def live_audience(spark, folder):
    out = run_folder(spark, "live_audience")
    q = audience_stream.live_audience(spark, _sources(folder), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return audience_stream.daily_counts(spark, out)


def incremental_gross_profit(spark, folder, batches: int = 4):
    """Apply the three growing tables in ``batches`` creation-time slices, cancels last.

    Orders and their events are split by the order's creation time, and every
    cancel is held back to the final batch, so earlier days are revised by
    late cancels exactly as the refresh must handle.
    """
    t = _t(spark, folder)
    out = run_folder(spark, "incremental_gross_profit")
    bounds = t.orders.agg(F.min("creation_time").alias("lo"), F.max("creation_time").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    report = None
    if lo is None:
        return rep.gross_profit(t)
    step = (hi - lo) / batches
    cuts = [lo + step * i for i in range(1, batches)]

    def slice_of(df, col, i):
        c = F.col(col)
        cond = F.lit(True)
        if i > 0:
            cond = cond & (c >= F.lit(cuts[i - 1]))
        if i < batches - 1:
            cond = cond & (c < F.lit(cuts[i]))
        return df.filter(cond)

    is_cancel = F.col("action") == "cancel_order"
    for i in range(batches):
        ua = slice_of(t.user_actions.filter(~is_cancel), "time", i)
        ca = slice_of(t.courier_actions, "time", i)
        o = slice_of(t.orders, "creation_time", i)
        if i == batches - 1:
            ua = ua.unionByName(t.user_actions.filter(is_cancel))
        report = refresh.apply_batch(spark, out, t.products, i, ua, ca, o)
    return report
