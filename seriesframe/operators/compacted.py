"""Points of compacted cells, each of which holds several points of one row.

The qualifier of such a cell joins the 2-byte qualifiers of its points.  Its value joins
their values in the same order, each as long as its qualifier's flags say, and ends with
one 00 byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.functions.keys import (
    key_base_ts,
    key_is_well_formed,
    qualifier_is_millis,
    second_offset_ms,
    type_flags,
)
from seriesframe.operators.decode import attach_names, flag_typed_value, prepared_series_names
from seriesframe.sources.cells import live_cells
from seriesframe.sources.exports import DATA_FAMILY, data_versions

HOUR_MS = 3_600_000


def with_joined_points(cells: DataFrame) -> DataFrame:
    """Add ``points``, an array of ``ts_ms, value``, to live ``cells``: the points of a compacted
    cell, null for every other cell.

    It is null too when the lengths don't add up exactly, the last byte isn't 00, or any of the
    values can't be read by its flags.
    """
    size = F.length("qualifier")
    joined = (key_is_well_formed("row_key") & (size >= 4) & (size % 2 == 0)
              & ~F.coalesce(qualifier_is_millis("qualifier"), F.lit(False)))
    parts = cells.withColumn("_q", F.when(joined, F.transform(
        F.sequence(F.lit(1), (size / 2).cast("int")), lambda i: F.col("qualifier").substr(2 * i - 1, F.lit(2)))))
    parts = parts.withColumn("_n", F.transform("_q", lambda q: (type_flags(q).bitwiseAND(7) + 1).cast("int")))
    # Where each value starts, and after the last one the place of the closing byte.
    starts = F.aggregate("_n", F.array(F.lit(1)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
    parts = parts.withColumn("_start", F.when(F.col("_n").isNotNull(), starts))
    end = F.element_at("_start", -1)
    whole = (F.length("value") == end) & (F.col("value").substr(end, F.lit(1)) == F.lit(bytes(1)))
    points = F.transform("_q", lambda q, i: F.struct(
        (key_base_ts("row_key") * 1000 + second_offset_ms(q)).alias("ts_ms"),
        flag_typed_value(q, F.col("value").substr(F.get("_start", i), F.get("_n", i))).alias("value")))
    parts = parts.withColumn("points", F.when(whole, points))
    readable = F.forall("points", lambda p: p["value"].isNotNull())
    return parts.withColumn("points", F.when(readable, F.col("points"))).drop("_q", "_n", "_start")


def compacted_points(cells: DataFrame) -> DataFrame:
    """``row_key, ts_ms, value`` of every point in the compacted ones of live ``cells``."""
    return (with_joined_points(cells.where(F.length("qualifier") >= 4))
            .select("row_key", F.explode("points").alias("p")).select("row_key", "p.ts_ms", "p.value"))


def decode_compacted_cells(data_cells: DataFrame, uids: DataFrame) -> DataFrame:
    """Named points ``metric, tags, ts_ms, value`` of the compacted cells of an export."""
    versions = data_versions(data_cells)
    joined = versions.where((F.length("qualifier") >= 4) & ~F.coalesce(qualifier_is_millis("qualifier"), F.lit(False)))
    names, small = prepared_series_names(joined, uids)
    return attach_names(compacted_points(live_cells(joined)), names, small).select("metric", "tags", "ts_ms", "value")


def compact_hours(data_cells: DataFrame) -> DataFrame:
    """Merge each row's single cells into one compacted cell, as changes ready to load: cells in
    the columns of the export, with a delete marker for every cell that was merged.

    Single cells have a 2-byte qualifier with an offset under an hour and a value that can be
    read by its flags.  Rows with fewer than two stay as they are, and so does every other cell.
    A compacted cell is as new as the newest cell in it; a marker hides nothing newer than the
    cell it is for.  A row holds one hour of one series, at most 57,600 such cells.
    """
    versions = data_versions(data_cells).where(
        key_is_well_formed("row_key") & (F.length("qualifier") == 2) & (second_offset_ms("qualifier") < HOUR_MS))
    single = live_cells(versions).where(flag_typed_value("qualifier", "value").isNotNull())
    merged = single.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "value", "cell_ts"))).alias("cells")).where(F.size("cells") > 1)

    def joined(field: str, end: str = ""):
        return F.unhex(F.concat(F.array_join(F.transform("cells", lambda c: F.hex(c[field])), ""), F.lit(end)))

    whole = F.struct(joined("qualifier").alias("qualifier"), joined("value", "00").alias("value"),
                     F.array_max("cells.cell_ts").alias("cell_ts"))
    markers = F.transform("cells", lambda c: F.struct(
        c["qualifier"].alias("qualifier"), F.lit(None).cast("binary").alias("value"), c["cell_ts"].alias("cell_ts")))
    return merged.select("row_key", F.explode(F.concat(F.array(whole), markers)).alias("c")).select(
        "row_key", F.lit(DATA_FAMILY).alias("family"), "c.qualifier", "c.value", "c.cell_ts")
