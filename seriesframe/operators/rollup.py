"""Summaries of points: fixed time buckets, hours per series, and rates of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small
from seriesframe.functions.binary import float32_bytes
from seriesframe.functions.keys import MAX_UNSIGNED_32, key_in_range, key_series, metric_key_range, series_tag_pairs
from seriesframe.operators.decode import prepared_series_names, with_point
from seriesframe.operators.points import (
    HOUR_MS,
    SeriesPoints,
    bucket_start,
    greatest_per_time,
    is_finite,
    series_points,
    with_previous,
)
from seriesframe.sources.cells import live_cells
from seriesframe.sources.exports import data_versions


def downsample(points: DataFrame, width_ms: int) -> DataFrame:
    """``bucket_ms, points, min_value, max_value, mean_value`` per time bucket that holds a
    point.  NaN values don't count, so a bucket with nothing else has no row."""
    return (points.where(~F.isnan("value")).groupBy(bucket_start(width_ms).alias("bucket_ms"))
            .agg(F.count("*").alias("points"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value")))


def hourly_rollup(data_cells: DataFrame, uids: DataFrame) -> DataFrame:
    """``metric, tags, hour_ms, points, min_value, max_value, sum_value`` per series and UTC
    hour of the points' own times.  NaN values don't count."""
    stored = series_points(data_cells, uids)
    return stored.named(
        stored.points.where(~F.isnan("value")).groupBy("series", bucket_start(HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
             F.sum("value").alias("sum_value")))


def counter_rates(data_cells: DataFrame, uids: DataFrame, metrics) -> DataFrame:
    """``metric, tags, ts_ms, rate``: the increase per second since the point before.

    Of several points of a series at one time the greatest counts; NaN and infinite values
    don't.  A value below the one before means that the counter restarted: that point has
    no row and the next is measured from it.
    """
    stored = series_points(data_cells, uids, metrics)
    rising = with_previous(greatest_per_time(stored.points.where(is_finite()))).where("value >= before.value")
    seconds = (F.col("ts_ms") - F.col("before.ts_ms")) / 1000
    return stored.named(rising.select("series", "ts_ms", ((F.col("value") - F.col("before.value")) / seconds).alias("rate")))


MINUTE_MS = 60_000


def values_per_minute(points: DataFrame, longest_gap_ms: int = HOUR_MS) -> DataFrame:
    """``series, minute_ms, value``: each series at every whole minute for which it has a value.

    That is its point at exactly that time, or else the value on the straight line between its
    points before and after, if these are at most ``longest_gap_ms`` apart.  NaN and infinite
    values don't count, and of several points at one time only the greatest does.
    """
    points = with_previous(greatest_per_time(points.where(is_finite())))
    ts, before = F.col("ts_ms"), F.col("before.ts_ms")
    near = F.coalesce(ts - before <= longest_gap_ms, F.lit(False))
    first = F.when(near, F.floor(before / MINUTE_MS) + 1).otherwise(F.ceil(ts / MINUTE_MS)) * MINUTE_MS
    minutes = points.withColumn("first", first).where("first <= ts_ms").withColumn(
        "minute_ms", F.explode(F.sequence("first", "ts_ms", F.lit(MINUTE_MS).cast("long"))))
    share = (F.col("minute_ms") - before) / (ts - before)
    on_line = F.col("before.value") + (F.col("value") - F.col("before.value")) * share
    return minutes.select("series", "minute_ms", F.when(F.col("minute_ms") == ts, F.col("value")).otherwise(on_line).alias("value"))


def sums_per_minute(stored: SeriesPoints, tag: str) -> DataFrame:
    """``metric, <tag>, minute_ms, series, total``: how many series of a metric with one tag value
    have a value at a minute, and their sum.  Series without the tag are left out."""
    places = stored.series.select("series", "metric", F.col("tags")[tag].alias(tag)).where(F.col(tag).isNotNull())
    values = values_per_minute(stored.points.join(broadcast_if_small(places.select("series")), "series", "left_semi"))
    return (values.join(broadcast_if_small(places), "series").groupBy("metric", tag, "minute_ms")
            .agg(F.count("*").alias("series"), F.sum("value").alias("total")))


# Compression of the hourly summaries: quantiles are off by about 0.1 % of the ranks.
SUMMARY_SIZE = 4000


def quantile_summaries(points: DataFrame) -> DataFrame:
    """``series, hour_ms, points, summary`` per series and UTC hour: a sketch of the values that
    longer spans can merge.  NaN values don't count."""
    return (points.where(~F.isnan("value")).groupBy("series", bucket_start(HOUR_MS).alias("hour_ms"))
            .agg(F.count("*").alias("points"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("summary")))


def daily_quantiles(summaries: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of each UTC day from hourly ``summaries``: ``keys, day_ms, points`` and one
    column per quantile, each one of the day's values."""
    day = (F.col("hour_ms") - F.pmod("hour_ms", F.lit(24 * HOUR_MS))).alias("day_ms")
    merged = summaries.groupBy(*keys, day).agg(
        F.sum("points").alias("points"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    return merged.select(*keys, "day_ms", "points", *(
        F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in quantiles.items()))


def tag_cube(stored: SeriesPoints, tags: list[str], counted: str = "host") -> DataFrame:
    """Points and different ``counted`` values for every combination of ``tags``, subtotals
    included: the tags, ``<tag>_total`` for each, ``points`` and ``<counted>s``.

    A totalled tag is null with ``<tag>_total`` true; a series without the tag has null there
    too, but false.  Points are counted per series first, so the cube is built from few rows.
    """
    sizes = stored.named(stored.points.groupBy("series").agg(F.count("*").alias("n")))
    values = sizes.select(*(F.col("tags")[t].alias(t) for t in tags), F.col("tags")[counted].alias("_counted"), "n")
    return values.cube(*tags).agg(
        *((F.grouping(t) == 1).alias(f"{t}_total") for t in tags),
        F.sum("n").alias("points"), F.count_distinct("_counted").alias(f"{counted}s"))


# Qualifier of a point at the start of its hour that holds a 4-byte float.
FLOAT_AT_START = bytes.fromhex("000B")


def hourly_medians(data_cells: DataFrame, uids: DataFrame, metric_uid: bytes, median_uid: bytes) -> DataFrame:
    """The lower median of every series of a metric per UTC hour, as cells of another metric
    in the columns of the cell export.  NaN values don't count.

    Only fully named series take part.  Their tag pairs carry over to the new row keys, in
    ascending order.  A group is one hour of one series, so none grows with the export's age.
    """
    versions = data_versions(data_cells).where(key_in_range("row_key", *metric_key_range(metric_uid)))
    names, small = prepared_series_names(versions, uids)
    pairs = F.array_join(F.transform(F.array_sort(series_tag_pairs("series_key")), lambda p: F.hex(p)), "")
    tags = names.select("series_key", pairs.alias("pairs"))
    start = (bucket_start(HOUR_MS) / 1000).cast("long")
    medians = (with_point(live_cells(versions)).where(~F.isnan("value"))
               .select(key_series("row_key").alias("series_key"), start.alias("start"), "value")
               .join(F.broadcast(tags) if small else tags, "series_key").where(F.col("start") <= MAX_UNSIGNED_32)
               .groupBy("pairs", "start").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("median")))
    key = F.concat(F.lit(median_uid.hex()), F.lpad(F.hex("start"), 8, "0"), "pairs")
    return medians.select(F.unhex(key).alias("row_key"), F.lit("t").alias("family"),
                          F.lit(bytearray(FLOAT_AT_START)).alias("qualifier"), float32_bytes("median").alias("value"),
                          F.current_timestamp().alias("cell_ts"))
