"""Lining series up on equal timestamps, or on the latest value known.

Series carry no identity (a result can mix several series of one metric), so
``m`` left and ``n`` right points at one instant give ``m * n`` rows.  Collapsing
repeated times, as a pivot would, is wrong.  The join key is the exact millisecond;
Catalyst picks broadcast or sort-merge, and adaptive execution handles skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def join_series(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("v1", "v2"),
                on: str = "ts_ms") -> DataFrame:
    """Inner equi-join of two ``(ts_ms, value)`` series: ``ts_ms, <names[0]>, <names[1]>``."""
    a = left.select(on, F.col("value").alias(names[0]))
    b = right.select(on, F.col("value").alias(names[1]))
    return a.join(b, on, "inner")


def align_series(series: dict[str, DataFrame], on: str = "ts_ms") -> DataFrame:
    """Chain the inner join over several ``(ts_ms, value)`` series, left to right.

    ``series`` maps output column names to series; the result is ``ts_ms`` and one
    value column per series, one row per combination of equal-time points.
    """
    if len(series) < 2:
        raise ValueError("align_series needs at least two series")
    framed = [df.select(on, F.col("value").alias(name)) for name, df in series.items()]
    return reduce(lambda acc, nxt: acc.join(nxt, on, "inner"), framed)


def join_series_asof(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Each left point with the latest right point at or before its time:
    ``ts_ms, <names[0]>, right_ts_ms, <names[1]>``.

    Right NaN values don't count, and of several right points at one time the greatest does.
    Left points before the first right point are dropped; repeated ones each keep their row.

    Points are sorted within hours, so that one long series spreads over many tasks.  An hour
    also gets the last right point before it.  That takes one row per hour, of which unsigned
    32-bit times in seconds allow 1.2 million.
    """
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    known = (right.where(~F.isnan("value")).groupBy("ts_ms").agg(F.max("value").alias("value"))
             .select(hour.alias("hour"), "ts_ms", F.struct("ts_ms", "value").alias("known")))
    asked = left.select(hour.alias("hour"), "ts_ms", "value", F.lit(True).alias("asked"))
    hours = (asked.select("hour").distinct().unionByName(known.select("hour", "known"), allowMissingColumns=True)
             .groupBy("hour").agg(F.max("known").alias("known")))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", F.last("known", ignorenulls=True).over(before).alias("carried"))
    # At equal times the right point comes first.
    so_far = (Window.partitionBy("hour").orderBy("ts_ms", F.col("asked").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    paired = (asked.unionByName(known, allowMissingColumns=True)
              .withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("asked")
              .join(carried, "hour").withColumn("known", F.coalesce("known", "carried")).where("known is not null"))
    return paired.select("ts_ms", F.col("value").alias(names[0]), F.col("known.ts_ms").alias("right_ts_ms"),
                         F.col("known.value").alias(names[1]))


def correlate_series(points: DataFrame) -> DataFrame:
    """How strongly every two series move together: ``a, b, points, correlation``.

    ``points`` has ``series, ts_ms, value``.  Two series are paired on equal times, and each
    pair that shares one appears both ways round.  ``correlation`` is Pearson's coefficient,
    null when either side's paired values are all equal.  NaN and infinite values don't count.
    """
    finite = points.where(~F.isnan("value") & (F.abs("value") != float("inf")))
    a = finite.select("ts_ms", F.col("series").alias("a"), F.col("value").alias("va"))
    b = finite.select("ts_ms", F.col("series").alias("b"), F.col("value").alias("vb"))
    varies = (F.min("va") < F.max("va")) & (F.min("vb") < F.max("vb"))
    spread = F.stddev_pop("va") * F.stddev_pop("vb")
    once = a.join(b, "ts_ms").where("a < b").groupBy("a", "b").agg(
        F.count("*").alias("points"),
        F.when(varies, F.try_divide(F.covar_pop("va", "vb"), spread)).alias("correlation"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return once.select(both.alias("pair"), "points", "correlation").select("pair.*", "points", "correlation")
