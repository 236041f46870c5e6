"""Cell versions, delete markers and the live value of every cell.

A cell is ``(row_key, qualifier)``; the export holds one row per cell version.  A
version with a null value is a delete marker: it hides every version of its cell
written at or before its own ``cell_ts``.  The live version is the newest remaining
put.  That is the same as taking the newest version overall, with a delete winning
a tie on ``cell_ts``, and keeping the cell only when that version is a put.  So one
``max`` over ``struct(cell_ts, source, is_delete, value)`` per cell decides
everything, in a single aggregation with a map-side partial step, and no per-cell
list is ever collected.

Two exports can feed the same pool (``merge_versions``): at an equal ``cell_ts`` the
source with the higher priority wins, which is how a later row export overrides a
cell export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small, materialize
from seriesframe.sources.exports import VERSION_COLUMNS, data_versions

# Source priorities when exports are merged: at equal cell_ts the higher one wins.
CELL_EXPORT_PRIORITY = 0
ROW_EXPORT_PRIORITY = 1


def live_cells(versions: DataFrame) -> DataFrame:
    """The live version of every cell: ``row_key, qualifier, value, cell_ts`` (binary).

    ``versions`` has the version columns and optionally a ``priority`` column.
    """
    if "priority" not in versions.columns:
        versions = versions.withColumn("priority", F.lit(CELL_EXPORT_PRIORITY))
    newest = F.max(F.struct(
        F.col("cell_ts"),
        F.col("priority"),
        F.col("value").isNull().alias("is_delete"),
        F.col("value"),
    )).alias("newest")
    return (
        versions.groupBy("row_key", "qualifier").agg(newest)
        .where(~F.col("newest.is_delete"))
        .select("row_key", "qualifier",
                F.col("newest.value").alias("value"),
                F.col("newest.cell_ts").alias("cell_ts"))
    )


def scan_cells(data_cells: DataFrame) -> DataFrame:
    """Live cells of the cell export (family ``t``), versions and deletes applied."""
    return live_cells(data_versions(data_cells))


def row_export_versions(row_cells: DataFrame, distinct: bool = True) -> DataFrame:
    """Every listed cell version of the row export, one row per list element.

    Records repeated under one row key are copies, so each element is identified by
    ``(row_key, position)`` and copies collapse in a distinct with a map-side step.
    A record with an empty list gives nothing; a null value stays null (a delete).
    ``distinct=False`` skips that shuffle for callers that only take maxima over the
    versions, which exact copies cannot change.
    """
    exploded = row_cells.select("row_key", F.posexplode("cells").alias("pos", "cell"))
    elements = exploded.select("row_key", "pos",
                               F.col("cell.qualifier").alias("qualifier"),
                               F.col("cell.value").alias("value"),
                               F.col("cell.cell_ts").alias("cell_ts"))
    if distinct:
        elements = elements.distinct()
    return elements.select(*VERSION_COLUMNS)


def explode_cells(row_cells: DataFrame) -> DataFrame:
    """The row export in the shape of the cell export, without its family column."""
    return row_export_versions(row_cells)


def merge_versions(data_cells: DataFrame, row_cells: DataFrame) -> DataFrame:
    """Both exports as one pool of versions, tagged with their source priority.

    Exact repeats across exports collapse in the live-cell aggregation (``max`` is
    idempotent), so no separate distinct pass is needed.  The row export's elements
    are taken without record de-duplication for the same reason.
    """
    cells = data_versions(data_cells).withColumn("priority", F.lit(CELL_EXPORT_PRIORITY))
    rows = (
        row_cells.select("row_key", F.explode("cells").alias("cell"))
        .select("row_key",
                F.col("cell.qualifier").alias("qualifier"),
                F.col("cell.value").alias("value"),
                F.col("cell.cell_ts").alias("cell_ts"))
        .withColumn("priority", F.lit(ROW_EXPORT_PRIORITY))
    )
    return cells.unionByName(rows)


def merge_exports(data_cells: DataFrame, row_cells: DataFrame) -> DataFrame:
    """One live-cell table from both exports: newest version wins, deletes apply across
    the pool, and at an equal ``cell_ts`` the row export's version wins.  A cell missing
    from one export keeps the other's versions."""
    return live_cells(merge_versions(data_cells, row_cells))


def diff_exports(data_cells: DataFrame, row_cells: DataFrame) -> DataFrame:
    """Cells on which the two exports disagree: ``row_key, qualifier, data_value, row_value``.

    Live cells are found in each export by itself.  A value is null where the cell isn't live.
    Only row keys that both exports hold are compared; the others are dropped before the cells
    are shuffled, once for both exports.
    """
    versions = data_versions(data_cells)
    shared = broadcast_if_small(materialize(
        versions.select("row_key").distinct().join(row_cells.select("row_key").distinct(), "row_key", "left_semi")))
    both = merge_versions(data_cells, row_cells).join(shared, "row_key", "left_semi")

    def live_value(priority: int):
        newest = F.max(F.when(F.col("priority") == priority, F.struct(
            "cell_ts", F.col("value").isNull().alias("is_delete"), "value")))
        return newest["value"]

    return (both.groupBy("row_key", "qualifier").agg(live_value(CELL_EXPORT_PRIORITY).alias("data_value"),
                                                     live_value(ROW_EXPORT_PRIORITY).alias("row_value"))
            .where(~F.col("data_value").eqNullSafe(F.col("row_value"))))


def cells_as_hex(cells: DataFrame) -> DataFrame:
    """Present cells with key, qualifier and value as upper-case hex text."""
    return cells.select(
        F.hex("row_key").alias("row_key"),
        F.hex("qualifier").alias("qualifier"),
        F.hex("value").alias("value"),
        "cell_ts",
    )
