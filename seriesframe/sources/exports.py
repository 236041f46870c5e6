"""Fixed schemas of the store's table exports, and readers that apply them.

An export can be any Spark-readable format; Parquet is the default.  Reading with
the fixed schema means no inference pass and a clear error on a wrong layout.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UID_CELLS_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DATA_CELLS_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("cell_ts", T.TimestampType()),
])

ROW_CELL_ELEMENT = T.StructType([
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("cell_ts", T.TimestampType()),
])

ROW_CELLS_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("cells", T.ArrayType(ROW_CELL_ELEMENT)),
])

SERIES_REQUESTS_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("tag_spec", T.StringType()),
    T.StructField("start_spec", T.StringType()),
    T.StructField("end_spec", T.StringType()),
])

TAG_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("tagk", T.StringType()),
    T.StructField("tagv", T.StringType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Rows of one file of a key-sorted copy, a few hundred MB.
ROWS_PER_FILE = 10_000_000

# Column family of data cells.
DATA_FAMILY = "t"

# Version columns every cell-level job works on: binary key, qualifier and value.
VERSION_COLUMNS = ["row_key", "qualifier", "value", "cell_ts"]


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)


def read_uid_cells(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, UID_CELLS_SCHEMA, fmt)


def read_data_cells(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, DATA_CELLS_SCHEMA, fmt)


def read_row_cells(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, ROW_CELLS_SCHEMA, fmt)


def read_series_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SERIES_REQUESTS_SCHEMA, fmt)


def read_tag_lookups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, TAG_LOOKUPS_SCHEMA, fmt)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, EVENTS_SCHEMA, fmt)


def data_versions(data_cells: DataFrame) -> DataFrame:
    """Cell versions of the data family: row_key, qualifier, value, cell_ts (binary).

    Stray cells of other families are ignored.  The family test is pushed to the scan.
    """
    return data_cells.where(F.col("family") == DATA_FAMILY).select(*VERSION_COLUMNS)


def key_sorted_export(data_cells: DataFrame, out_dir: str, partitions: int | None = None,
                      row_group_bytes: int | None = None) -> DataFrame:
    """Write the cell export again, range-partitioned and sorted by ``row_key``, into the
    new or empty folder ``out_dir``, and return it read back.

    Row keys start with the metric UID and then the base time, so in a key-sorted
    copy every metric and hour occupies a contiguous run of row groups, and the
    binary key ranges of series requests skip all other row groups at the Parquet
    footer.  Range partitioning samples the keys, so a hot series is split across
    files rather than landing in one task.  ``row_group_bytes`` sets the Parquet row
    group size (smaller groups prune more finely).
    """
    from seriesframe.sources.sinks import write_result

    n = partitions or max(1, math.ceil(data_cells.count() / ROWS_PER_FILE))
    laid_out = (data_cells.repartitionByRange(n, "row_key", "qualifier", "cell_ts")
                .sortWithinPartitions("row_key", "qualifier", "cell_ts"))
    options = {"parquet.block.size": str(row_group_bytes)} if row_group_bytes else {}
    return write_result(laid_out, out_dir, schema=DATA_CELLS_SCHEMA, options=options)
