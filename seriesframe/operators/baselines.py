"""What is usual for a series, and points or times at which it was left.

Medians, sums and their comparison are spread over hours or value ranges, so that a series
holding a third of all points doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small, materialize
from seriesframe.operators.points import HOUR_MS, is_finite

HOURS_PER_WEEK = 168
# Gains that agree in so many digits of the whole count as equal.
SHARE_DIGITS = 12


def exact_medians(values: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``keys`` and ``name``, the median of each group's ``value``; of an even number the mean of
    the middle two.

    A sketch first brackets the median between two values close to it.  All values below are
    only counted; just the few in between are sorted.
    """
    brackets = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx("value", [0.49, 0.51], 1000).alias("bracket"))
    near = (values.join(broadcast_if_small(materialize(brackets)), keys)
            .where(F.col("value") <= F.col("bracket")[1])
            .withColumn("value", F.when(F.col("value") >= F.col("bracket")[0], F.col("value"))))
    ranked = near.groupBy(*keys, "n", "value").agg(F.count("*").alias("times")).withColumn(
        "upto", F.sum("times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("value"))))

    def value_at(rank):
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    return ranked.groupBy(*keys).agg(
        ((value_at(F.floor((F.col("n") + 1) / 2)) + value_at(F.floor(F.col("n") / 2) + 1)) / 2).alias(name))


def seasonal_outliers(points: DataFrame, times_spread: float = 10) -> DataFrame:
    """Points far from what is usual for their series at that hour of the week: ``series, ts_ms,
    value, usual, spread``.

    ``usual`` is the median of the hour over all weeks, ``spread`` the median distance from it.
    Points further away than ``times_spread`` spreads are returned.  NaN and infinite values
    don't count.
    """
    slot = ["series", "slot"]
    points = materialize(points.where(is_finite()).withColumn(
        "slot", F.floor(F.col("ts_ms") / HOUR_MS) % HOURS_PER_WEEK))
    usual = materialize(exact_medians(points, slot, "usual"))
    points = points.join(broadcast_if_small(usual), slot)
    distance = F.abs(F.col("value") - F.col("usual"))
    spread = materialize(exact_medians(points.select(*slot, distance.alias("value")), slot, "spread"))
    return (points.join(broadcast_if_small(spread), slot).where(distance > times_spread * F.col("spread"))
            .select("series", "ts_ms", "value", "usual", "spread"))


def change_points(points: DataFrame) -> DataFrame:
    """When each series moved to another level: ``series, shift_ms, mean_before, mean_after, share``.

    Of all ways to cut a series in time, the one is taken that leaves the values closest to the
    means of their parts; of equals the earliest.  ``share`` is the part of the series' squared
    deviation that the cut explains.  NaN and infinite values don't count, points of one time
    stay together, and series with one time or one value have no row.

    Sums run within hours, and each hour starts from the sum of the hours before.
    """
    points = materialize(points.where(is_finite()))
    whole = points.groupBy("series").agg(
        F.avg("value").alias("mean"), F.count("*").alias("n"), F.var_pop("value").alias("variance"),
        (F.min("value") < F.max("value")).alias("varies")).where("varies and variance > 0")
    centred = (points.join(broadcast_if_small(materialize(whole.drop("varies"))), "series")
               .groupBy("series", "mean", "n", "variance", F.floor(F.col("ts_ms") / HOUR_MS).alias("hour"), "ts_ms")
               .agg(F.sum(F.col("value") - F.col("mean")).alias("sum"), F.count("*").alias("count")))
    centred = materialize(centred)
    by_hour = Window.partitionBy("series").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("series", "hour").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    hours = (centred.groupBy("series", "hour").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
             .select("series", "hour", F.sum("sum").over(by_hour).alias("sum_before"),
                     F.sum("count").over(by_hour).alias("count_before")))

    def upto(column: str):
        return F.coalesce(F.sum(column).over(in_hour), F.lit(0)), F.coalesce(f"{column}_before", F.lit(0))

    (sum_here, sum_before), (count_here, count_before) = upto("sum"), upto("count")
    cuts = (centred.withColumns({"sum_here": sum_here, "count_here": count_here}).join(hours, ["series", "hour"])
            .withColumns({"s": F.col("sum_here") + sum_before, "k": F.col("count_here") + count_before}).where("k > 0"))
    # The values are centred, so the later part's sum is the earlier one's with another sign.
    share = F.col("s") * F.col("s") / (F.col("k") * (F.col("n") - F.col("k"))) / F.col("variance")
    best = cuts.withColumn("share", share).groupBy("series").agg(F.max_by(
        F.struct("ts_ms", "mean", "n", "s", "k", "share"),
        F.struct(F.round("share", SHARE_DIGITS), -F.col("ts_ms"))).alias("cut")).select("series", "cut.*")
    return best.select("series", F.col("ts_ms").alias("shift_ms"), (F.col("mean") + F.col("s") / F.col("k")).alias("mean_before"),
                       (F.col("mean") - F.col("s") / (F.col("n") - F.col("k"))).alias("mean_after"), "share")
