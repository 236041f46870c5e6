"""Keeping decoded points current while cell versions arrive as a stream.

The live version of a cell is the newest of all its versions (see
:mod:`seriesframe.sources.cells`), and the newest of several newest versions is the
newest of all.  So each micro-batch is reduced to its newest version per cell, decoded,
and appended to a log, ``<sink>/log``; readers take the newest row per cell.
The stream itself keeps no state, however many cells the store holds.

Late versions are never dropped: a late older version loses against the newer row.  A
delete marker stays in the log as a row without a point, so that a version older than the
marker stays hidden when it arrives after it.  A batch replayed after a failure logs the
same rows again, which changes nothing.  The log never holds more rows than the source.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seriesframe.config import output_dir
from seriesframe.operators.decode import attach_names, prepared_series_names, with_decoded
from seriesframe.sources.exports import DATA_CELLS_SCHEMA, data_versions
from seriesframe.sources.sinks import read_part, source_version

# Version of the layout of logs and stream states; a new layout starts new stream folders instead
# of reading rows of another shape.
LOG_LAYOUT = 7

# Most rows that a task sorts to find the newest version of each cell, on average.
ROWS_PER_TASK = 1_000_000

# The newest version of a cell, and its point.  ``ts_ms`` is null where that version is a
# delete marker or gives no point.
LOG_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("version", T.StructType([
        T.StructField("cell_ts", T.TimestampType()),
        T.StructField("is_delete", T.BooleanType()),
        T.StructField("value", T.BinaryType()),
    ])),
    T.StructField("metric", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def read_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """The cell export as a stream, files taken in order.

    ``path`` is a folder that new export files land in, or a single file, which is
    then streamed as the only matching file of its folder.
    """
    reader = spark.readStream.format(fmt).schema(DATA_CELLS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.load(path)


def read_cell_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """The versions (family ``t``) of the cell export as a stream."""
    return data_versions(read_export_stream(spark, path, max_files_per_trigger, fmt))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def dealt_by_cell(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out so that those of a cell meet in one task, and that no task gets many more
    than ``ROWS_PER_TASK``.

    Aggregates over binary values sort their input.  Without this they would first sort whatever
    a task reads, which for well compressed files is many times their size, to save hardly a row:
    most cells have one version.
    """
    least = math.ceil(rows.count() / ROWS_PER_TASK)
    if least > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(least, "row_key", "qualifier")
    return rows.repartition("row_key", "qualifier")


def newest_points(versions: DataFrame, uids: DataFrame | None = None) -> DataFrame:
    """The newest of the given versions per cell and its point, in the columns of the log.

    With a dictionary, points are named, and those of series without full names left null.
    """
    newest = dealt_by_cell(versions).groupBy("row_key", "qualifier").agg(F.max(F.struct(
        "cell_ts", F.col("value").isNull().alias("is_delete"), "value")).alias("version"))
    cells = with_decoded(newest.withColumn("value", F.col("version.value")))
    has_point = F.col("ok")
    if uids is None:
        cells = cells.withColumns({"metric": F.lit(None).cast("string"),
                                   "tags": F.lit(None).cast("map<string,string>")})
    else:
        cells = attach_names(cells, *prepared_series_names(versions, uids), how="left")
        has_point = has_point & F.col("metric").isNotNull()
    return cells.select("row_key", "qualifier", "version", "metric", "tags",
                        F.when(has_point, F.col("ts_ms")).alias("ts_ms"),
                        F.when(has_point, F.col("number")).alias("value"))


def start_point_upserts(versions: DataFrame, sink_dir: str, checkpoint_dir: str, uids: DataFrame | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``versions`` into the log at ``sink_dir``.

    It processes everything present and stops, or runs on ``processing_time`` triggers
    until stopped.
    """
    def log(batch: DataFrame, batch_id: int) -> None:
        newest_points(batch, uids).write.mode("append").parquet(f"{sink_dir}/log")

    writer = versions.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(log)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def current_points(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The points the sink holds now, at most one per cell:
    ``row_key, qualifier, metric, tags, ts_ms, value``."""
    point = F.struct("metric", "tags", "ts_ms", "value")
    return (dealt_by_cell(read_part(spark, f"{sink_dir}/log", LOG_SCHEMA)).groupBy("row_key", "qualifier")
            .agg(F.max_by(point, "version").alias("point"))
            .select("row_key", "qualifier", "point.*").where("ts_ms is not null"))


def stream_dirs(spark: SparkSession, job: str, sources: list[str], request: object = None) -> tuple[str, str]:
    """Sink and checkpoint folders of a streaming job, under the shared work folder.

    They are keyed by the sources and the request, so neither two sources nor two requests share
    state.  A folder that new files land in keeps its key.  A single file that is replaced under
    its name is a new source, since a stream doesn't read a known name again.
    """
    places = [source_version(spark, s) for s in sources]
    digest = hashlib.sha1(f"{LOG_LAYOUT}:{places}:{request!r}".encode("utf-8")).hexdigest()[:12]
    base = output_dir(spark, f"{job}/{digest}")
    return f"{base}/sink", f"{base}/checkpoint"


def run_until_caught_up(versions: DataFrame, sink_dir: str, checkpoint_dir: str,
                        uids: DataFrame | None = None) -> DataFrame:
    """Process everything the source holds now, stop, and return the current points."""
    start_point_upserts(versions, sink_dir, checkpoint_dir, uids).awaitTermination()
    return current_points(versions.sparkSession, sink_dir)
