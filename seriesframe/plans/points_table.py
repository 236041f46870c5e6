"""Decoding whole exports into a named points table, with a quarantine.

``export_to_points`` makes one pass: live cells are computed with one hash
aggregation, decoded, named through a broadcast series-name table, and written
once as a single table with two parts::

    <out>/part=points/day=YYYY-MM-DD/...   metric, tags, ts_ms, value
    <out>/part=quarantine/...              row_key, qualifier, value (hex), reason

Before the write the rows are rebalanced on ``(part, day)``: one shuffle by day
whose oversized partitions adaptive execution splits (a hot series on one day
lands in several files) and whose small ones it merges, so each task writes one
or a few day folders and files come out near the advisory size, without the extra
pass over the input that range partitioning's sampling would cost.  Inside each
file rows are sorted by metric and time, so readers prune days by folder and
metrics by row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesframe.functions.timetext import utc_day
from seriesframe.operators.decode import (
    attach_names,
    decode_points,
    prepared_series_names,
    with_decoded,
)
from seriesframe.sources.cells import live_cells, row_export_versions
from seriesframe.sources.exports import data_versions
from seriesframe.sources.sinks import read_part, write_result

POINTS_PART = "points"
QUARANTINE_PART = "quarantine"

POINTS_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("day", T.DateType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Reasons a live cell is set aside.
MALFORMED = "malformed"
UNNAMED = "unnamed"


def classified_cells(data_cells: DataFrame, uids: DataFrame, typing: str = "length") -> DataFrame:
    """Every live cell of the export with its point or the reason it cannot be one.

    Columns: ``reason`` (null for a good point), ``metric, tags, ts_ms, value`` of
    good points, and ``row_key, qualifier, cell_value`` as hex.
    """
    versions = data_versions(data_cells)
    live = live_cells(versions)
    names, small = prepared_series_names(versions, uids)
    named = attach_names(with_decoded(live, typing), names, small, how="left")
    reason = F.when(~F.col("ok"), F.lit(MALFORMED)).when(F.col("metric").isNull(), F.lit(UNNAMED))
    return named.select(
        reason.alias("reason"),
        "metric", "tags",
        "ts_ms",
        F.col("number").alias("value"),
        F.hex("row_key").alias("row_key"),
        F.hex("qualifier").alias("qualifier"),
        F.hex("value").alias("cell_value"),
    )


def export_to_points(data_cells: DataFrame, uids: DataFrame, out_dir: str,
                     typing: str = "length") -> DataFrame:
    """Decode the whole export into ``part=points`` (by UTC day) and set
    undecodable and unnamed live cells aside in ``part=quarantine``, both in the new or empty
    folder ``out_dir``.

    Deleted cells appear nowhere; points from bad clocks keep their decoded times.
    Returns the points part read back: ``metric, tags, ts_ms, value``.
    """
    cells = classified_cells(data_cells, uids, typing)
    part = F.when(F.col("reason").isNull(), F.lit(POINTS_PART)).otherwise(F.lit(QUARANTINE_PART))
    out = (
        cells.withColumn("part", part)
        .withColumn("day", F.when(F.col("reason").isNull(), utc_day("ts_ms")))
        .withColumn("row_key", F.when(F.col("reason").isNotNull(), F.col("row_key")))
        .withColumn("qualifier", F.when(F.col("reason").isNotNull(), F.col("qualifier")))
        .withColumn("cell_value", F.when(F.col("reason").isNotNull(), F.col("cell_value")))
        .hint("rebalance", "part", "day")
        .sortWithinPartitions("part", "day", "metric", "ts_ms")
    )
    spark = data_cells.sparkSession
    write_result(out, out_dir, partition_by=["part", "day"])
    return read_points_table(spark, out_dir).select("metric", "tags", "ts_ms", "value")


def read_points_table(spark, out_dir: str) -> DataFrame:
    """The points part of an exported table, with its ``day`` partition column."""
    return read_part(spark, f"{out_dir}/part={POINTS_PART}", POINTS_SCHEMA)


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """The quarantined cells of an exported table."""
    return read_part(spark, f"{out_dir}/part={QUARANTINE_PART}", QUARANTINE_SCHEMA)


def decode_row_export(row_cells: DataFrame, uids: DataFrame, typing: str = "length") -> DataFrame:
    """Named points of the row-form export, decoded as the cell export is.

    Live cells follow the version and delete rules within the row export alone.
    """
    versions = row_export_versions(row_cells, distinct=False)
    return decode_points(live_cells(versions), uids, typing, key_source=versions)
