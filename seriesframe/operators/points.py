"""Every point of an export with the series it belongs to, decoded in one pass.

Jobs that summarise whole series read their points from here.  A series is a metric with its
whole tag map, so stored keys that spell the same names are one series.  It is known by a
number; metric and tags are joined to the results, which are few, and not to the points.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small, materialize
from seriesframe.functions.keys import key_in_range, key_series, metric_key_range
from seriesframe.operators.compacted import with_joined_points
from seriesframe.operators.decode import series_keys, series_names, with_decoded
from seriesframe.sources.cells import live_cells
from seriesframe.sources.exports import data_versions

HOUR_MS = 3_600_000


@dataclass(frozen=True)
class SeriesPoints:
    """``points`` has ``series, ts_ms, value``; ``series`` has ``series, metric, tags``."""

    points: DataFrame
    series: DataFrame

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``metric, tags`` in the place of their ``series``."""
        named = rows.join(broadcast_if_small(self.series), "series")
        return named.select("metric", "tags", *(c for c in rows.columns if c != "series"))


def bucket_start(width_ms: int) -> Column:
    """Start of the time bucket that holds ``ts_ms``, counted from the epoch."""
    return F.col("ts_ms") - F.pmod("ts_ms", F.lit(width_ms))


def is_finite(value: str = "value") -> Column:
    return ~F.isnan(value) & (F.abs(value) != float("inf"))


def metric_rows(uids: DataFrame, metrics: Iterable[str]) -> Column:
    """True for row keys of the named metrics, as key ranges that reach the scan."""
    found = uids.where((F.col("kind") == "metrics") & F.col("name").isin(*metrics)).select("uid").distinct().collect()
    return reduce(lambda a, b: a | b, [key_in_range("row_key", *metric_key_range(bytes(r["uid"]))) for r in found],
                  F.lit(False))


def named_series(versions: DataFrame, uids: DataFrame) -> DataFrame:
    """``series, metric, tags, keys`` of every fully named series: its number and the stored
    keys that spell its names, usually one."""
    named = series_names(series_keys(versions), uids).withColumn("tags", F.array_sort(F.map_entries("tags")))
    return materialize(named.groupBy("metric", "tags").agg(F.collect_list("series_key").alias("keys"))
                       .select(F.monotonically_increasing_id().alias("series"), "metric",
                               F.map_from_entries("tags").alias("tags"), "keys"))


def with_series(rows: DataFrame, series: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the number of the series that their ``row_key`` belongs to."""
    numbers = series.select("series", F.explode("keys").alias("series_key"))
    return (rows.withColumn("series_key", key_series("row_key"))
            .join(broadcast_if_small(numbers), "series_key", how).drop("series_key"))


def series_points(data_cells: DataFrame, uids: DataFrame, metrics: Iterable[str] | None = None) -> SeriesPoints:
    """All live, named points of an export, or of some of its metrics.  Values are read by
    their flags; points in compacted cells count like those in cells of their own."""
    versions = data_versions(data_cells)
    if metrics is not None:
        versions = versions.where(metric_rows(uids, metrics))
    series = named_series(versions, uids)
    alone = F.when(F.col("ok"), F.array(F.struct("ts_ms", F.col("number").alias("value"))))
    cells = with_decoded(with_joined_points(live_cells(versions)), "flags")
    points = cells.select("row_key", F.explode(F.coalesce(alone, "points")).alias("p"))
    points = with_series(points, series).select("series", "p.ts_ms", "p.value")
    return SeriesPoints(points, series.drop("keys"))


def greatest_per_time(points: DataFrame) -> DataFrame:
    """One row per series and time, the greatest of their values."""
    return points.groupBy("series", "ts_ms").agg(F.max("value").alias("value"))


def with_previous(points: DataFrame) -> DataFrame:
    """Add ``before``, the ``ts_ms, value`` of the series' point before; null for its first.

    ``points`` has one row per series and time.  Points are sorted within hours, so a long
    series spreads over many tasks; the first one of an hour looks at the last one of the
    hours before, of which a series has one row each.
    """
    points = materialize(points.withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS)))
    point = F.struct("ts_ms", "value")
    by_hour = Window.partitionBy("series").orderBy("hour")
    carried = (points.groupBy("series", "hour").agg(F.max(point).alias("last"))
               .select("series", "hour", F.lag("last").over(by_hour).alias("carried")))
    within = Window.partitionBy("series", "hour").orderBy("ts_ms")
    return (points.withColumn("before", F.lag(point).over(within)).join(carried, ["series", "hour"])
            .withColumn("before", F.coalesce("before", "carried")).drop("hour", "carried"))
