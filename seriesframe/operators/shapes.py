"""Searching all series for stretches that move like a given one, whatever their scale."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.operators.points import HOUR_MS, greatest_per_time, is_finite

POINTS_PER_BLOCK = 100_000
# Distances that agree in so many digits count as equal.
DISTANCE_DIGITS = 9
# Points of a stretch that its lower bound sums up as one.
SEGMENT = 8
# Room for rounding when a bound is compared with a distance.
SLACK = 1e-6


def scaled(stretches: np.ndarray) -> np.ndarray:
    """Each row with mean 0 and standard deviation 1."""
    centred = stretches - stretches.mean(axis=1, keepdims=True)
    return centred / np.sqrt((centred * centred).mean(axis=1, keepdims=True))


def _outlines(value: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every scaled stretch of ``length`` values in short: the widths of its segments, the mean of
    each, and how far the values of each lie from that mean together."""
    n = len(value) - length + 1
    segments = [(at, min(SEGMENT, length - at)) for at in range(0, length, SEGMENT)]
    sums = {}
    for width in {width for _, width in segments}:
        windows = np.lib.stride_tricks.sliding_window_view(value, width)
        means = windows.mean(axis=1)
        sums[width] = means, ((windows - means[:, None]) ** 2).sum(axis=1)
    means, spread = (np.array([sums[width][part][at:at + n] for at, width in segments]) for part in (0, 1))
    widths = np.array([[width] for _, width in segments])
    means -= (widths * means).sum(axis=0) / length
    deviation = np.sqrt(((widths * means ** 2).sum(axis=0) + spread.sum(axis=0)) / length)
    return widths, means / deviation, np.sqrt(spread) / deviation


def lower_bounds(value: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """For every stretch of ``value`` as long as ``pattern``, a number that their distance after
    scaling is never below.

    The squared distance is that between the segments' means plus that within the segments, which
    is at least the squared difference of their spreads.  NaN where a stretch hardly varies.
    """
    with np.errstate(all="ignore"):
        widths, means, spread = _outlines(value, len(pattern))
        _, own_means, own_spread = _outlines(pattern, len(pattern))
        return np.sqrt((widths * (means - own_means) ** 2 + (spread - own_spread) ** 2).sum(axis=0))


def _nearest_in_blocks(pattern: np.ndarray):
    """For points sorted by block: the distance of each batch's nearest stretch per series.
    Stretches that reach into the next batch are measured there."""
    length = len(pattern)
    shape = scaled(pattern[None, :])[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("series", "block", "ts_ms", "value")]
            if tail is not None:
                columns = [np.concatenate(pair) for pair in zip(tail, columns)]
            tail = [c[max(0, len(c) - length + 1):] for c in columns]
            series, block, ts, value = columns
            n = len(ts) - length + 1
            if n <= 0:
                continue
            stretches = np.lib.stride_tricks.sliding_window_view(value, length)
            changes = np.concatenate([[0], np.cumsum(value[1:] != value[:-1])])
            first = np.flatnonzero((series[:n] == series[length - 1:]) & (block[:n] == block[length - 1:])
                                   & (changes[length - 1:] > changes[:n]))
            # The most promising stretch of each series sets the bar for its others.
            bound = np.nan_to_num(lower_bounds(value, pattern)[first], nan=0.0)
            _, begin, of = np.unique(series[first], return_index=True, return_inverse=True)
            promising = first[np.lexsort((bound, of))[begin]]
            bar = np.sqrt(((scaled(stretches[promising]) - shape) ** 2).sum(axis=1))
            first = first[~(bound > bar[of] + SLACK)]
            distance = np.sqrt(((scaled(stretches[first]) - shape) ** 2).sum(axis=1))
            order = np.lexsort((ts[first], distance.round(DISTANCE_DIGITS), series[first]))
            _, at = np.unique(series[first][order], return_index=True)
            best = order[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(series[first[best]]), pa.array(ts[first[best]]), pa.array(ts[first[best] + length - 1]),
                 pa.array(distance[best])], ["series", "start_ms", "end_ms", "distance"])

    return run


def similar_shapes(points: DataFrame, series: int, start_ms: int, length: int = 32, top: int = 20) -> DataFrame:
    """The ``top`` other series that at some time moved most like a stretch of ``series``:
    ``series, start_ms, end_ms, distance``, each with its nearest stretch, the earliest of equals.

    The pattern is the first ``length`` successive points of ``series`` from ``start_ms`` on.
    Stretches are scaled to mean 0 and standard deviation 1 and compared by Euclidean distance;
    constant ones are left out.  NaN and infinite values don't count, and of several points at
    one time only the greatest does.  Without a full, varying pattern there are no rows.

    Points are numbered along their series and dealt out in blocks that overlap by one stretch,
    so a series of any length is searched by many tasks.  Each stretch gets a cheap lower bound of
    its distance first, and is measured only if that doesn't rule it out.
    """
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    points = materialize(greatest_per_time(points.where(is_finite())).withColumn("hour", hour))
    found = points.where((F.col("series") == series) & (F.col("ts_ms") >= start_ms)).orderBy("ts_ms").limit(length)
    pattern = np.array([r.value for r in found.select("value").collect()])
    if len(pattern) < length or pattern.min() == pattern.max():
        return points.sparkSession.createDataFrame([], "series long, start_ms long, end_ms long, distance double")
    others = points.where(F.col("series") != series)
    starts = others.groupBy("series", "hour").agg(F.count("*").alias("n")).select(
        "series", "hour", (F.sum("n").over(Window.partitionBy("series").orderBy("hour")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy("series", "hour").orderBy("ts_ms")) - 1
    place = (others.withColumn("within", within).join(starts, ["series", "hour"])
             .withColumn("place", F.col("start") + F.col("within")))
    block = F.floor(F.col("place") / POINTS_PER_BLOCK)
    overlaps = (block > 0) & (F.col("place") % POINTS_PER_BLOCK < length - 1)
    blocks = (place.select("series", "ts_ms", "value", F.explode(F.when(
        overlaps, F.array(block, block - 1)).otherwise(F.array(block))).alias("block"))
        .repartition("series", "block").sortWithinPartitions("series", "block", "ts_ms"))
    nearest = blocks.mapInArrow(_nearest_in_blocks(pattern), "series long, start_ms long, end_ms long, distance double")
    best = F.min_by(F.struct("start_ms", "end_ms", "distance"),
                    F.struct(F.round("distance", DISTANCE_DIGITS), "start_ms"))
    return nearest.groupBy("series").agg(best.alias("s")).select("series", "s.*").orderBy("distance").limit(top)
