"""Delivering results as plain Parquet folders that any reader can read.

A result goes into a folder that is new or empty, and the library never deletes or replaces a
folder: each run of a ready-made job has a folder of its own (see
:func:`seriesframe.config.new_output_dir`).  Spark puts a ``_SUCCESS`` file into it once all of
the result is there, which tells a finished folder from one that a stopped run left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seriesframe.errors import FolderInUseError


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write into the folder has finished."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_result(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 schema: T.StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into the folder ``path`` and return it read back.

    A folder that holds anything is refused with :class:`FolderInUseError`.  ``schema`` fixes the
    read-back types (partition columns included) instead of inferring them from folder names.
    """
    spark = df.sparkSession
    fs, folder = _fs(spark, path)
    if fs.exists(folder) and len(fs.listStatus(folder)):
        raise FolderInUseError(path)
    writer = df.write.mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema if schema is not None else df.schema).parquet(path)


def read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One part of a result folder; an empty table when the result had no rows for it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def file_versions(spark: SparkSession, files: list[str]) -> list[str]:
    """Name, length and time of change of each file, sorted; ``files`` as ``inputFiles`` gives them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for file in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))  # names are URL-encoded
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return found


def source_version(spark: SparkSession, path: str) -> str:
    """``path`` in full, and if it is a single file also its length and time of change."""
    fs, hpath = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    place = str(status.getPath())
    return f"{place} {status.getLen()} {status.getModificationTime()}" if status.isFile() else place
