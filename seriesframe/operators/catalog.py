"""Catalog jobs: which series the export stores, and which UIDs cannot be named."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.functions.keys import key_is_well_formed, key_series, key_tag_pairs
from seriesframe.operators.decode import decode_row_keys, series_names
from seriesframe.sources.dictionary import named_uids


def series_catalog(cells: DataFrame, uids: DataFrame) -> DataFrame:
    """One row per stored series whose UIDs are all named: ``metric, tags, rows,
    first_base_ts, last_base_ts``.

    ``rows`` counts distinct row keys (stored hours); a row key counts even when all
    its cells are deleted or malformed, so ``cells`` is the raw export.  Counting and
    min/max aggregate map-side before the shuffle.
    """
    keys = decode_row_keys(cells).select(key_series("row_key").alias("series_key"), "base_ts")
    per_series = keys.groupBy("series_key").agg(
        F.count("*").alias("rows"),
        F.min("base_ts").alias("first_base_ts"),
        F.max("base_ts").alias("last_base_ts"),
    )
    names = series_names(per_series.select("series_key"), uids)
    return per_series.join(names, "series_key").select(
        "metric", "tags", "rows", "first_base_ts", "last_base_ts")


def series_gaps(cells: DataFrame, uids: DataFrame, row_span_s: int = 3600) -> DataFrame:
    """Stretches of missing hour rows inside each stored, fully named series.

    For consecutive stored rows of a series with base times ``a < b`` more than one
    row span apart, one row: ``metric, tags``, ``gap_start_ts = a + row_span_s``,
    ``gap_end_ts = b`` (exclusive, unsigned epoch seconds) and ``missing_rows``, the
    number of whole row spans between them.  A row key counts even when its cells
    are deleted or malformed, as in :func:`series_catalog`.

    The window runs over distinct row keys per series, so its partitions are bounded
    by a series' stored hours, not by its points.
    """
    keys = decode_row_keys(cells).select(key_series("row_key").alias("series_key"), "base_ts")
    by_time = Window.partitionBy("series_key").orderBy("base_ts")
    steps = keys.select("series_key", "base_ts",
                        F.lag("base_ts").over(by_time).alias("_prev"))
    gaps = (
        steps.where(F.col("base_ts") - F.col("_prev") > row_span_s)
        .select("series_key",
                (F.col("_prev") + row_span_s).alias("gap_start_ts"),
                F.col("base_ts").alias("gap_end_ts"),
                (F.floor((F.col("base_ts") - F.col("_prev")) / row_span_s) - 1).cast("long").alias("missing_rows"))
        .where(F.col("missing_rows") > 0)
    )
    names = series_names(gaps.select("series_key").distinct(), uids)
    return gaps.join(names, "series_key").select(
        "metric", "tags", "gap_start_ts", "gap_end_ts", "missing_rows")


def unnamed_uids(live: DataFrame, uids: DataFrame) -> DataFrame:
    """UIDs used by live cells that no single dictionary entry of their kind names.

    Each well-formed key uses a UID as ``metrics`` (its first 3 bytes), and as
    ``tagk`` and ``tagv`` (the halves of each pair).  ``cells`` counts the live cells
    whose key uses the UID in that role; cells are first counted per row key, so a hot
    row costs one partial aggregate, not one row per cell.  Output ``kind, uid BINARY, cells``.
    """
    per_key = (
        live.where(key_is_well_formed("row_key"))
        .groupBy("row_key").agg(F.count("*").alias("cells"))
    )
    pairs = key_tag_pairs("row_key")
    roles = F.array_distinct(F.concat(
        F.array(F.struct(F.lit("metrics").alias("kind"), F.col("row_key").substr(1, 3).alias("uid"))),
        F.transform(pairs, lambda p: F.struct(F.lit("tagk").alias("kind"), p.substr(1, 3).alias("uid"))),
        F.transform(pairs, lambda p: F.struct(F.lit("tagv").alias("kind"), p.substr(4, 3).alias("uid"))),
    ))
    used = (
        per_key.select(F.explode(roles).alias("role"), "cells")
        .select("role.kind", "role.uid", "cells")
        .groupBy("kind", "uid").agg(F.sum("cells").alias("cells"))
    )
    return used.join(named_uids(uids), ["kind", "uid"], "left_anti")
