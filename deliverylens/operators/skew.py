"""Operators that keep their balance when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_join(many: DataFrame, few: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``many`` with ``few``, whose keys are unique, when single keys may hold a large share of ``many``.

    Adaptive execution cuts up the rows of a hot key, wherever shuffling shows one, and
    copies only that part of ``few``.  It can do so only where both sides are shuffled for
    this very join; a hash of the key as one more key makes sure of that, also when ``few``
    was just aggregated by the same key.
    """
    again = F.xxhash64(*on)
    return many.withColumn("_again", again).join(few.withColumn("_again", again), [*on, "_again"], how).drop("_again")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], bin_width: float) -> DataFrame:
    """``keys, percent, <value>``: for each percent the smallest value that at least so many percent do not exceed.

    Values are first counted in bins of ``bin_width``; only the bins that hold a
    wanted rank are then ordered, each on its own, so no group is sorted whole.
    """
    keys = list(keys)
    binned = df.select(*keys, value, F.floor(F.col(value) / bin_width).alias("_bin"))
    groups = Window.partitionBy(*keys)
    counts = (binned.groupBy(*keys, "_bin").agg(F.count("*").alias("n"))
              .withColumn("upto", F.sum("n").over(groups.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("total", F.sum("n").over(groups)))
    rank = F.floor((F.col("total") * F.col("percent") + 99) / 100)
    wanted = (counts.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
              .where((rank <= F.col("upto")) & (rank > F.col("upto") - F.col("n")))
              .select(*keys, "_bin", "percent", (rank - F.col("upto") + F.col("n")).alias("_rank")))
    ranked = (binned.join(wanted.select(*keys, "_bin").distinct(), [*keys, "_bin"], "left_semi")
              .withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(value)).cast("long")))
    return ranked.join(wanted, [*keys, "_bin", "_rank"]).select(*keys, "percent", value)


def smaller_share(df: DataFrame, value: str, parts: int, bin_width: int | None = None) -> DataFrame:
    """``<value>, part`` per distinct value: the whole part of ``parts * b / n``, where ``b`` of ``n`` rows are smaller.

    Only counts per bin are summed in one task: bins of ``bin_width``, or the
    distinct values themselves where these are few.
    """
    place = F.col(value) if bin_width is None else F.floor(F.col(value) / bin_width)
    counts = df.groupBy(value).agg(F.count("*").alias("n")).withColumn("_bin", place)
    before = (Window.unboundedPreceding, -1)
    bins = (counts.groupBy("_bin").agg(F.sum("n").alias("in_bin"))
            .select("_bin", F.coalesce(F.sum("in_bin").over(Window.orderBy("_bin").rowsBetween(*before)), F.lit(0)).alias("below"),
                    F.sum("in_bin").over(Window.partitionBy()).alias("total")))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("_bin").orderBy(value).rowsBetween(*before)), F.lit(0))
    return (counts.withColumn("within", within).join(bins, "_bin")
            .select(value, F.floor(parts * (F.col("below") + F.col("within")) / F.col("total")).alias("part")))


def _segment(time: str, seconds: int) -> F.Column:
    """The number of the stretch of so many ``seconds`` that a wall-clock time lies in."""
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time)) / seconds)


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: F.Column, name: str, seconds: int = 60) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of the same ``keys`` up to this one, in ``order``.

    ``order`` begins with a time and leaves no ties.  One task sums a stretch of
    ``seconds``; the totals of the stretches before it are added.
    """
    keys = list(keys)
    own = Window.partitionBy(*keys, "_segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_segment", _segment(order[0], seconds)).withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_segment").agg(F.sum("_value").alias("_total"))
              .select(*keys, "_segment", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    return (rows.withColumn(name, F.sum("_value").over(own)).join(before, [*keys, "_segment"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_segment", "_value", "_before"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str, seconds: int = 3600,
                  crowded: int = 1_000_000) -> DataFrame:
    """``df`` with the ``column`` of the row before, in ``order``, among the rows of the same ``keys``; NULL for the first.

    ``order`` begins with a time.  A key with more than ``crowded`` rows is cut into
    segments of so many ``seconds``, each ordered on its own; the last row of every
    segment is carried over to the next, where it comes first.
    """
    keys, order = list(keys), list(order)
    hot = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > crowded).select(*keys, F.lit(True).alias("_hot"))
    rows = df.join(hot, keys, "left").withColumn("_segment", F.when(F.col("_hot"), _segment(order[0], seconds)))
    last = F.max(F.struct(*order, F.col(column).alias("_value"))).alias("_last")
    following = F.lead("_segment").over(Window.partitionBy(*keys).orderBy("_segment"))
    carried = (rows.where("_hot").groupBy(*keys, "_segment").agg(last).withColumn("_segment", following)
               .where("_segment is not null").select(*keys, "_segment", *[F.col(f"_last.{c}").alias(c) for c in order],
                                                     F.col("_last._value").alias("_value"), F.lit(True).alias("_carried")))
    rows = rows.drop("_hot").withColumn("_value", F.col(column)).unionByName(carried, allowMissingColumns=True)
    own = Window.partitionBy(*keys, "_segment").orderBy(*order)
    return (rows.withColumn(name, F.lag("_value").over(own)).where("_carried is null").drop("_segment", "_value", "_carried"))


def pair_up(left: DataFrame, right: DataFrame, on: str, crowded: int = 10_000) -> DataFrame:
    """Every pair of a row of ``left`` and one of ``right`` with the same ``on``, when single keys may have very many on both sides.

    A key with more than ``crowded`` rows on a side has that side cut into parts;
    each part meets each part of the other side in a group of its own.
    """
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(on).agg(F.ceil(F.count("*") / crowded).cast("int").alias(name))

    hot = parts(left, "_rows").join(parts(right, "_columns"), on).where("_rows > 1 or _columns > 1")

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col(own)).cast("int"), F.lit(0))
        every = F.explode(F.coalesce(F.sequence(F.lit(0), F.col(other) - 1), F.array(F.lit(0))))
        return (df.join(hot, on, "left").select(*df.columns, part.alias(f"{own}_part"), every.alias(f"{other}_part")))

    return (cut(left, "_rows", "_columns").join(cut(right, "_columns", "_rows"), [on, "_rows_part", "_columns_part"])
            .drop("_rows_part", "_columns_part"))
