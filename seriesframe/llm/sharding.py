"""Balanced shards of whole groups: longest processing time first.

Groups that must stay together are sorted by size, largest first, and each goes to
the shard with the least load so far, found through a heap.

One task cannot walk through every group of a large corpus, so the walk has two
levels.  Groups are cut by size into at most ``MAX_CHUNKS`` ranges; each range is
streamed through a heap of its own into ``shards`` bins.  The bins, a few thousand at
most, then go through the same rule on the Spark driver.  Every range ends balanced to
within its smallest group, so the result is as even as one long walk.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from seriesframe.config import materialize
from seriesframe.llm.tables import free_name

MAX_CHUNKS = 1000
GROUPS_PER_CHUNK = 50_000
ROWS_PER_RUN = 20_000


def assign_longest_first(loads: list[int], shards: int) -> list[int]:
    """Shard of each load, the loads being given largest first."""
    heap = [(0, s) for s in range(shards)]
    out = []
    for load in loads:
        total, shard = heap[0]
        heapq.heapreplace(heap, (total + load, shard))
        out.append(shard)
    return out


def _bins_of_chunk(shards: int):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, s) for s in range(shards)]
        for batch in batches:
            bins = []
            for load in batch.column("load").to_pylist():
                total, b = heap[0]
                heapq.heapreplace(heap, (total + load, b))
                bins.append(b)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bins, pa.int32())], [*batch.schema.names, "bin"])

    return walk


def shard_groups(items: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with columns ``key`` (the group) and ``size`` (a positive long).

    Rows with equal keys get one shard, so a group of a third of all bytes makes its
    shard that large.  Null keys form one group.  An empty table gives an empty table.  A column
    named ``shard`` is replaced.
    """
    items = items.drop("shard")
    group = free_name(items, "group")
    groups = materialize(items.groupBy("key").agg(F.sum("size").alias("load")))
    n = groups.count()
    chunks = max(1, min(MAX_CHUNKS, math.ceil(n / GROUPS_PER_CHUNK)))
    ordered = (groups.repartitionByRange(chunks, F.desc("load"), F.col("key"))
               .sortWithinPartitions(F.desc("load"), F.col("key"))
               .withColumn("chunk", F.spark_partition_id()))
    binned = materialize(ordered.mapInArrow(
        _bins_of_chunk(shards), "key struct<a:bigint,b:bigint>, load bigint, chunk int, bin int"))
    loads = binned.groupBy("chunk", "bin").agg(F.sum("load").alias("load")).collect()
    loads.sort(key=lambda r: (-r.load, r.chunk, r.bin))
    placed = assign_longest_first([r.load for r in loads], shards)
    places = items.sparkSession.createDataFrame(
        [(r.chunk, r.bin, s) for r, s in zip(loads, placed)], "chunk int, bin int, shard int")
    where = binned.join(F.broadcast(places), ["chunk", "bin"]).select(F.col("key").alias(group), "shard")
    return items.join(where, F.col("key").eqNullSafe(F.col(group))).drop(group)


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """Add ``slot``: numbers without gaps from 0 within each ``shard``.

    A shard may hold billions of rows, so rows are numbered in hashed runs of about
    ``ROWS_PER_RUN`` and each run starts where the runs before it end.
    """
    rows = materialize(rows)
    runs = max(1, math.ceil(rows.count() / ROWS_PER_RUN))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(order), F.lit(runs)))
    starts = (rows.groupBy("shard", "run").count()
              .withColumn("start", F.sum("count").over(
                  Window.partitionBy("shard").orderBy("run")) - F.col("count"))
              .drop("count"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy(order)) - 1
    return (rows.withColumn("place", place).join(starts, ["shard", "run"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("run", "place", "start"))
