"""Row-key and point filters.

Cell filters test only the row key, which every version of a cell shares, so they
can be applied to raw versions before the live-cell aggregation and commute with
it.  Metric and base-time restrictions are written as binary key ranges, which the
Parquet reader receives as pushed filters; tag tests run right after, on the rows
the range has already cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.functions.keys import (
    base_ts_key_range,
    cell_ts_ms,
    has_all_pairs,
    has_any_pair,
    key_in_range,
    key_is_well_formed,
    key_tag_pairs,
    next_prefix,
)


def filter_metric(cells: DataFrame, metric_uid: bytes) -> DataFrame:
    """Every cell whose row key starts with ``metric_uid``, whatever its tags, time or shape.

    This is the tag wildcard.  UID ``FFFFFF`` has no upper key bound.
    """
    return cells.where(key_in_range("row_key", metric_uid, next_prefix(metric_uid)))


def filter_tags_all(cells: DataFrame, pairs: list[bytes]) -> DataFrame:
    """Cells whose well-formed row key holds every 6-byte ``pair`` on a pair boundary.

    Other tags are unconstrained and the pairs need not be adjacent.  An empty list
    keeps every cell.
    """
    if not pairs:
        return cells
    return cells.where(key_is_well_formed("row_key") & has_all_pairs(key_tag_pairs("row_key"), pairs))


def filter_tags_any(cells: DataFrame, pairs: list[bytes]) -> DataFrame:
    """Cells whose well-formed row key holds at least one of ``pairs`` on a pair boundary."""
    return cells.where(key_is_well_formed("row_key") & has_any_pair(key_tag_pairs("row_key"), pairs))


def filter_row_range(cells: DataFrame, metric_uid: bytes, start_ms: int | None = None,
                     end_ms: int | None = None) -> DataFrame:
    """Whole stored rows of ``metric_uid`` with ``start <= base time < end``, cells undecoded.

    Cell offsets are not looked at, so a late point in the last row stays.  Rows of
    bad clocks fall outside any real range.  Bounds are epoch milliseconds; either may
    be None (open).
    """
    start_s = None if start_ms is None else -(-start_ms // 1000)
    end_s = None if end_ms is None else -(-end_ms // 1000)
    low, high = base_ts_key_range(metric_uid, start_s, end_s)
    return cells.where(key_in_range("row_key", low, high) & key_is_well_formed("row_key"))


def filter_time_range(points: DataFrame, start_ms: int | None = None,
                      end_ms: int | None = None, column: str = "ts_ms") -> DataFrame:
    """Points with ``start <= ts < end`` on their own time; an open bound adds nothing."""
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (F.col(column) >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (F.col(column) < F.lit(end_ms))
    return points.where(cond)


def versions_in_time_range(versions: DataFrame, start_ms: int | None = None,
                           end_ms: int | None = None) -> DataFrame:
    """Cell versions whose point time (base time plus qualifier offset) lies in
    ``[start, end)``.  The time depends only on the cell, so this can run before the
    live-cell aggregation and then only matching versions are shuffled.  Versions
    whose qualifier has no time (malformed) are left out when a bound is given."""
    return filter_time_range(versions.withColumn("_ts", cell_ts_ms("row_key", "qualifier")),
                             start_ms, end_ms, column="_ts").drop("_ts")


def filter_points_any_tag(points: DataFrame, pairs) -> DataFrame:
    """Named points whose tags map at least one requested key to exactly its value.

    ``pairs`` are ``(tag key, tag value)`` names; a key may repeat.  Columns are unchanged,
    and a point that has several of the pairs is kept once.
    """
    found = F.lit(False)
    for k, v in pairs:
        found = found | F.coalesce(F.col("tags").getItem(k) == F.lit(v), F.lit(False))
    return points.where(found).select("metric", "tags", "ts_ms", "value")
