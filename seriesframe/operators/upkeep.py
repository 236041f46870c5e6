"""Repairs of the store, given as changes that can be loaded: puts and delete markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.functions.keys import has_any_pair, key_is_well_formed, key_tag_pairs
from seriesframe.operators.decode import with_decoded
from seriesframe.sources.cells import live_cells
from seriesframe.sources.exports import data_versions

# Metric UID and base time, before the tag pairs of a row key.
PREFIX_BYTES = 7


def repeated_instants(data_cells: DataFrame) -> DataFrame:
    """Cells that state an instant of their row once more: ``row_key, qualifier, cell_ts,
    kept_qualifier``.

    Of the well-formed cells of one row with the same offset, in seconds or milliseconds, the
    newest stays, and of equally new ones that with the greatest qualifier.  ``cell_ts`` is that
    of the live version, so a delete marker there hides nothing newer.  An instant has no more
    cells than there are qualifiers for it, which are few.
    """
    points = with_decoded(live_cells(data_versions(data_cells)), "flags").where("ok")
    newest_first = F.sort_array(F.collect_list(F.struct("cell_ts", "qualifier")), asc=False)
    return (points.groupBy("row_key", "ts_ms").agg(newest_first.alias("cells")).where(F.size("cells") > 1)
            .select("row_key", F.col("cells")[0]["qualifier"].alias("kept_qualifier"),
                    F.explode(F.slice("cells", 2, F.size("cells"))).alias("c"))
            .select("row_key", "c.qualifier", "c.cell_ts", "kept_qualifier"))


def move_tag_pair(data_cells: DataFrame, old: bytes, new: bytes) -> DataFrame:
    """Move all live cells whose row key holds the 6-byte tag pair ``old`` to the key with ``new``
    in its place: ``row_key, qualifier, value, cell_ts``.

    Each moved cell gives a delete marker for its old place and a put for its new one, both with
    its own time.  The put is left out where the new place has a version at or after that time,
    be it a delete marker.
    """
    versions = data_versions(data_cells).where(key_is_well_formed("row_key"))
    pairs = F.transform(key_tag_pairs("row_key"), lambda p: F.hex(F.when(p == F.lit(old), F.lit(new)).otherwise(p)))
    target = F.unhex(F.concat(F.hex(F.substring("row_key", 1, PREFIX_BYTES)), F.array_join(pairs, "")))
    moved = live_cells(versions.where(has_any_pair(key_tag_pairs("row_key"), [old]))).withColumn("target", target)
    taken = (versions.where(has_any_pair(key_tag_pairs("row_key"), [new]))
             .groupBy(F.col("row_key").alias("target"), "qualifier").agg(F.max("cell_ts").alias("latest")))
    marker = F.struct("row_key", F.lit(None).cast("binary").alias("value"))
    put = F.struct(F.col("target").alias("row_key"), "value")
    newer = F.coalesce(F.col("latest") >= F.col("cell_ts"), F.lit(False))
    return (moved.join(taken, ["target", "qualifier"], "left")
            .select("qualifier", "cell_ts", F.explode(F.when(newer, F.array(marker)).otherwise(F.array(marker, put))).alias("c"))
            .select("c.row_key", "qualifier", "c.value", "cell_ts"))
