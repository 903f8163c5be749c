"""Operators for keys that hold most rows give the same rows when these are cut up; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from deliverylens.operators import audience as aud
from deliverylens.operators.skew import pair_up, spread_join, with_previous

START = dt.datetime(2022, 8, 25, 10)
LOG = "id long, order_id long, action string, time timestamp_ntz"


def test_previous_rows_of_a_heavy_account(spark):
    rng = random.Random(4)
    rows = [(1 if rng.random() < 0.8 else rng.randrange(2, 30), i, START + dt.timedelta(minutes=rng.randrange(60 * 24 * 9) // 7 * 7))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id long, order_id long, time timestamp_ntz").repartition(4)
    found = with_previous(df, ["user_id"], ["time", "order_id"], "order_id", "before", crowded=100)
    last, want = {}, set()
    for user, order, time in sorted(rows, key=lambda r: (r[2], r[1])):
        want.add((user, order, time, last.get(user)))
        last[user] = order
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(rows)
    # The account's rows are ordered hour by hour, none of which has many.
    hours = df.where("user_id = 1").groupBy(F.date_trunc("hour", "time")).count().agg(F.max("count")).first()[0]
    assert hours < 40 < 1500 < df.where("user_id = 1").count()


def test_one_instant_with_most_rows_of_both_logs(spark):
    rng = random.Random(6)

    def log(name, n):
        rows = [(rng.randrange(n), i, "x", START if rng.random() < 0.8 else START + dt.timedelta(hours=rng.randrange(60))) for i in range(n)]
        return rows, spark.createDataFrame(rows, LOG).withColumnRenamed("id", name).repartition(3)

    (users, ua), (couriers, ca) = log("user_id", 150), log("courier_id", 90)
    pairs = {(t.date(), u, c) for u, _, _, t in users for c, _, _, s in couriers if s == t}
    first = lambda i, x: min(p[0] for p in pairs if p[i] == x)
    found = aud.coincident_actors(ua, ca, crowded=20)
    assert sorted(map(tuple, found.collect())) == sorted((*p, first(1, p[1]), first(2, p[2])) for p in pairs)


def test_pairs_that_meet_once_are_not_shuffled(spark):
    log = spark.createDataFrame([(1, 1, "x", START), (2, 2, "x", START), (2, 3, "x", START + dt.timedelta(hours=1))], LOG)
    found = aud.coincident_actors(log.withColumnRenamed("id", "user_id"), log.withColumnRenamed("id", "courier_id"))
    day = START.date()
    assert sorted(map(tuple, found.collect())) == [(day, u, c, day, day) for u in (1, 2) for c in (1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    above_the_pairs = plan.children().apply(0).toString().split("Join")[0]
    assert "Aggregate" not in above_the_pairs and "Aggregate" in plan.children().apply(1).toString().split("Join")[0]


def test_hot_key_is_cut_up_while_joining(spark):
    many = spark.range(200_000).select(F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 1000).alias("k"), "id").repartition(16)
    few = many.groupBy("k").agg(F.min("id").alias("least")).where("k <> 3")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = spread_join(many, few, ["k"])
        rows = joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert joined.columns == ["k", "id", "least"] and len(rows) == 200_000
    assert all(r.least == (None if r.k == 3 else 0 if r.k == 7 else r.k) for r in rows)


def test_paired_rows_keep_repeats_and_drop_lone_keys(spark):
    left = spark.createDataFrame([(1, "a")] * 5 + [(2, "b"), (None, "n")], "k long, x string")
    right = spark.createDataFrame([(1, "c")] * 4 + [(3, "d"), (None, "n")], "k long, y string")
    for crowded in (2, 100):
        assert [tuple(r) for r in pair_up(left, right, "k", crowded).collect()] == [(1, "a", "c")] * 20
