"""The reports on a hand-checked fixture, including each documented quirk."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from deliverylens.plans import insights as ins
from deliverylens.plans import reports as rep
from tests.fixture import d, rows, tables, ts


def values(df):
    return [tuple(r) for r in df.collect()]


def test_gross_profit_golden(spark):
    got = values(rep.gross_profit(tables(spark)))
    assert got == [
        (d("08-31"), D("285.03"), D("120430.00"), D("43.35"), D("-120188.32"), D("285.03"), D("120430.00"),
         D("43.35"), D("-120188.32"), D("-42166.90"), D("-42166.90")),
        (d("09-01"), D("210.00"), D("151710.00"), D("26.67"), D("-151526.67"), D("495.03"), D("272140.00"),
         D("70.02"), D("-271714.99"), D("-72155.56"), D("-54888.59")),
        (d("09-02"), D("100.00"), None, D("16.67"), None, D("595.03"), D("272140.00"), D("86.69"),
         D("-271631.66"), None, D("-45650.08")),
        (d("09-03"), D("155.00"), D("150115.00"), D("21.67"), D("-149981.67"), D("750.03"), D("422255.00"),
         D("108.36"), D("-421613.33"), D("-96762.37"), D("-56212.86")),
    ]


def test_repeated_event_multiplies_revenue_unless_deduped(spark):
    ua, ca, o = rows()
    ua = ua + [(2, 4, "create_order", ts("09-01", "10:00"))]
    t = tables(spark, ua=ua)
    row = {r["date"]: r for r in rep.gross_profit(t).collect()}[d("09-01")]
    assert (row["revenue"], row["tax"], row["costs"]) == (D("265.00"), D("31.67"), D("151710.00"))
    row = {r["date"]: r for r in rep.gross_profit(t, dedupe=True).collect()}[d("09-01")]
    assert (row["revenue"], row["tax"]) == (D("210.00"), D("26.67"))


def test_late_cancel_of_empty_basket_removes_its_costs(spark):
    ua, ca, o = rows()
    ua = ua + [(1, 7, "cancel_order", ts("09-05", "09:00"))]
    row = {r["date"]: r for r in rep.gross_profit(tables(spark, ua=ua)).collect()}[d("09-01")]
    assert row["costs"] == D("150945.00")


def test_cancelling_the_only_order_of_a_day_drops_the_day(spark):
    ua, ca, o = rows()
    ua = ua + [(1, 8, "cancel_order", ts("09-05", "09:00"))]
    days = [r["date"] for r in rep.gross_profit(tables(spark, ua=ua)).collect()]
    assert d("09-02") not in days


def test_all_days_never_leaves_costs_null(spark):
    got = rep.gross_profit(tables(spark), all_days=True).collect()
    assert all(r["costs"] is not None for r in got)
    assert {r["date"] for r in got} >= {d("08-31"), d("09-01"), d("09-02"), d("09-03")}


def test_new_user_revenue_share_golden(spark):
    got = values(rep.new_user_revenue_share(tables(spark)))
    assert got == [
        (d("08-31"), D("285.03"), D("285.03"), D("100.00"), D("0.00")),
        (d("09-01"), D("210.00"), D("155.00"), D("73.81"), D("26.19")),
        (d("09-02"), D("100.00"), D("0.00"), D("0.00"), D("100.00")),
        (d("09-03"), D("155.00"), D("155.00"), D("100.00"), D("0.00")),
    ]


def test_running_unit_economics_golden(spark):
    t = tables(spark)
    assert values(rep.running_unit_economics(t)) == [
        (d("08-31"), D("142.52"), D("285.03"), D("142.52")),
        (d("09-01"), D("165.01"), D("165.01"), D("99.01")),
        (d("09-03"), D("162.51"), D("162.51"), D("108.34")),
    ]
    all_days = {r[0]: r[1:] for r in values(rep.running_unit_economics(t, all_days=True))}
    assert all_days[d("09-02")] == (D("198.34"), D("198.34"), D("99.17"))
    assert all_days[d("09-03")] == (D("187.51"), D("187.51"), D("107.15"))


def test_audience_growth_counts_shared_timestamps(spark):
    got = values(rep.audience_growth(tables(spark)))
    assert [r[:5] for r in got] == [
        (d("08-31"), 1, 1, 1, 1), (d("09-01"), 1, 0, 2, 1), (d("09-03"), 1, 1, 3, 2)]
    assert got[0][5:] == (None, None, None, None)
    assert got[1][5:] == (0.0, -100.0, 100.0, 0.0)
    assert got[2][5:] == (0.0, None, 50.0, 100.0)
    independent = values(rep.audience_growth(tables(spark), independent_logs=True))
    assert [r[1] for r in independent] == [2, 1, 0, 1]
    assert [r[2] for r in independent] == [2, 0, 0, 1]


def test_paying_and_active_share_golden(spark):
    assert values(rep.paying_and_active_share(tables(spark))) == [
        (d("08-31"), 1, 1, D("50.00"), D("50.00")),
        (d("09-01"), 3, 1, D("100.00"), D("50.00")),
        (d("09-02"), 1, None, D("33.33"), None),
        (d("09-03"), 1, None, D("25.00"), None),
    ]


def test_order_frequency_share_golden(spark):
    assert values(rep.order_frequency_share(tables(spark))) == [
        (d("08-31"), D("0.00"), D("100.00")), (d("09-01"), D("66.67"), D("33.33")),
        (d("09-02"), D("100.00"), D("0.00")), (d("09-03"), D("100.00"), D("0.00")),
    ]


def test_first_and_new_user_orders_golden(spark):
    assert values(rep.first_and_new_user_orders(tables(spark))) == [
        (d("08-31"), 2, 1, 2, D("50.00"), D("100.00")),
        (d("09-01"), 4, 2, 2, D("50.00"), D("50.00")),
        (d("09-02"), 1, 0, 0, D("0.00"), D("0.00")),
        (d("09-03"), 1, 1, 1, D("100.00"), D("100.00")),
    ]


def test_courier_load_golden(spark):
    assert values(rep.courier_load(tables(spark))) == [
        (d("08-31"), D("1.00"), D("2.00")), (d("09-01"), D("3.00"), D("4.00")), (d("09-03"), D("1.00"), D("1.00")),
    ]


def test_hourly_cancel_rate_golden(spark):
    got = {r[0]: r[1:] for r in values(ins.hourly_cancel_rate(tables(spark)))}
    assert got[10] == (2, 1, D("20.00"))
    for hour in (11, 12, 13, 23):
        assert got[hour] == (1, 0, D("0.00"))


def test_break_even_on_losses_is_all_null(spark):
    assert values(ins.break_even(rep.gross_profit(tables(spark)))) == [(None, None, None)]


def test_empty_tables_keep_their_schema(spark):
    t = tables(spark, ua=[], ca=[], o=[], products=[])
    for name, build in rep.REPORTS.items():
        df = build(t)
        assert df.count() == 0, name
        assert df.columns, name
