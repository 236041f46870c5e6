"""Session settings the library reads, and the size check behind every broadcast.

Settings (all optional, read from the Spark session):

``seriesframe.broadcast.maxRows``
    Largest row count of a derived side table (series names, request tables,
    dictionary slices) that is broadcast to every task.  Larger tables are joined
    with a shuffle instead, where adaptive execution splits skewed partitions.
    Default 200000.

``spark.checkpoint.dir``
    Shared folder for checkpoints and for the outputs of the ready-made jobs
    (under ``<dir>/seriesframe``).  It must be a folder every executor can reach.
    Only a local-mode session with no such setting gets a fresh private temporary
    folder.

``seriesframe.workDir``
    A shared folder to use instead of ``<spark.checkpoint.dir>/seriesframe`` for
    job outputs, written tables and stream state, for example one per
    environment.  Can be changed between jobs of one session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_KEY = "seriesframe.broadcast.maxRows"
WORK_DIR_KEY = "seriesframe.workDir"
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small, else leave it for a
    shuffle join.  The count is one bounded action on a derived side table."""
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    return F.broadcast(df) if has_at_most(df, limit) else df


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, written tables and stream state.

    ``seriesframe.workDir`` when set, else ``<spark.checkpoint.dir>/seriesframe``.  A
    local-mode session with neither gets a new temporary folder, which also becomes
    its checkpoint folder.  On a cluster one of the settings is required.
    """
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return f"{root.rstrip('/')}/seriesframe"
    current = sc.getCheckpointDir()
    if current:
        return f"{current.rstrip('/')}/seriesframe"
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesframe-"))
    return f"{sc.getCheckpointDir().rstrip('/')}/seriesframe"


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder of one named job output under the shared work folder."""
    return f"{work_root(spark)}/outputs/{name}"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a named job."""
    return f"{output_dir(spark, name)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the shared work folder and return it read back.

    Used for small derived tables that several branches of a plan read, so the work
    that built them runs once and every branch sees the same rows (row numbers
    included).  One write job; the lineage is cut at the written table, so a lost
    executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
