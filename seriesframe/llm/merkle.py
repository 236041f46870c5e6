"""A dataset manifest: one hash for all rows, and a proof for each row.

Rows are hashed into leaves.  The leaves of each source, in order, are the lowest level of a
tree in which every run of ``FAN_OUT`` nodes is hashed into the node above it; what remains is
the source's hash.  The hashes of all sources form a second such tree, whose top is the hash of
the dataset.  A row's proof is the hashes of its siblings on every level: with them anyone can
compute the dataset's hash again from that row alone.

Proofs are found by pointer jumping.  Every run of siblings first knows only the hashes beside
the node above it, and points to that node's run.  A self-join then appends what the run
pointed to knows and moves on to where that one points, so each round doubles the distance
covered and all runs reach the top in ``log2`` of the tree's height.  Siblings share the way
up, so it is kept once for ``FAN_OUT`` rows and never shuffled with the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small, materialize

FAN_OUT = 16
ROWS_PER_CHUNK = 500_000
# Ways up have a few kB each, so only few of them are broadcast.
MAX_BROADCAST_WAYS = 4_000
STEP = "array<struct<left:string,right:string>>"


def record_hash(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, as lower-case hex.  Each field counts as its length in UTF-8
    bytes, a colon and its value, a null one as ``-``, so no two different rows read alike."""
    def written(field):
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The dataset's hash as it follows from one leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_hash(proof: Column | str) -> Column:
    """SHA-256 of all sibling hashes of a proof, from the leaf's level to the top."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, numbers without gaps from 0 within each ``group`` by ``order``,
    nulls first.

    Rows are sorted in ranges, each numbered by itself from where the ranges before it end, so
    a group of any size spreads over many tasks.
    """
    rows = materialize(rows)
    chunks = max(1, math.ceil(rows.count() / ROWS_PER_CHUNK))
    ranged = materialize(rows.repartitionByRange(chunks, group, *order)
                         .withColumn("chunk", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("chunk")
    starts = (ranged.groupBy(group, "chunk").agg(F.count("*").alias("rows"))
              .select(F.col(group).alias("g"), F.col("chunk").alias("c"),
                      (F.sum("rows").over(before) - F.col("rows")).alias("start")))
    within = F.row_number().over(Window.partitionBy("chunk", group).orderBy(*order)) - 1
    return (ranged.withColumn("within", within)
            .join(broadcast_if_small(starts), (F.col("chunk") == F.col("c")) & F.col(group).eqNullSafe(F.col("g")))
            .withColumn("place", F.col("start") + F.col("within")).drop("chunk", "within", "g", "c", "start"))


def _beside(hashes: str, place: Column) -> Column:
    """One step of a proof: the hashes left and right of a place in a run, each joined."""
    at = place.cast("int")
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(hashes, at + 2, F.lit(FAN_OUT)), "").alias("right"))


def _runs(leaves: DataFrame) -> DataFrame:
    """``tree, level, run, hashes, node`` for every run of siblings: their hashes in order and
    the hash of the node above.  ``leaves`` has ``tree, place, hash``.  A tree with one leaf has
    no runs."""
    sizes = leaves.groupBy("tree").agg((F.max("place") + 1).alias("nodes"))
    height = sizes.agg(F.max("nodes").alias("n")).first().n or 0
    level, found = 0, None
    nodes = leaves.join(broadcast_if_small(sizes), "tree")
    while height > 1 or found is None:
        # Trees that are down to one node are finished.
        runs = materialize(
            nodes.where("nodes > 1").groupBy("tree", "nodes", F.floor(F.col("place") / FAN_OUT).alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("members"))
            .select("tree", F.lit(level).alias("level"), "run", F.col("members.hash").alias("hashes"),
                    F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"))
            .withColumn("node", F.sha2(F.array_join("hashes", ""), 256)))
        found = runs if found is None else found.unionByName(runs)
        nodes = runs.select("tree", "nodes", F.col("run").alias("place"), F.col("node").alias("hash"))
        height, level = math.ceil(height / FAN_OUT), level + 1
    return found


def _ways_up(runs: DataFrame) -> DataFrame:
    """``tree, run, hashes, way, top`` for each run of leaves: the steps from the node above it
    to the top of its tree, and the hash there."""
    above = runs.select("tree", (F.col("level") - 1).alias("level"), F.col("run").alias("above"),
                        F.col("hashes").alias("around"))
    step = F.when(F.col("around").isNotNull(), F.array(_beside("around", F.col("run") % FAN_OUT)))
    ways = materialize(
        runs.withColumn("above", F.floor(F.col("run") / FAN_OUT)).join(above, ["tree", "level", "above"], "left")
        .select("tree", "level", "run", "hashes", F.coalesce(step, F.array().cast(STEP)).alias("way"),
                F.when(F.col("around").isNotNull(), F.col("level") + 1).alias("next_level"),
                F.when(F.col("around").isNotNull(), F.col("above")).alias("next_run"),
                F.when(F.col("around").isNull(), F.col("node")).alias("top")))
    while not ways.where("next_run is not null").isEmpty():
        # What lies below the nearest run still pointed to is no longer needed as a target.
        lowest = ways.agg(F.min("next_level").alias("level")).first().level
        targets = broadcast_if_small(ways.where(F.col("level") >= lowest).select(
            "tree", F.col("level").alias("next_level"), F.col("run").alias("next_run"), F.col("way").alias("rest"),
            F.col("next_level").alias("later_level"), F.col("next_run").alias("later_run"),
            F.col("top").alias("later_top")), MAX_BROADCAST_WAYS)
        ways = materialize(
            ways.join(targets, ["tree", "next_level", "next_run"], "left")
            .select("tree", "level", "run", "hashes",
                    F.concat("way", F.coalesce("rest", F.array().cast(STEP))).alias("way"),
                    F.col("later_level").alias("next_level"), F.col("later_run").alias("next_run"),
                    F.coalesce("top", "later_top").alias("top")))
    return ways.where("level = 0").select("tree", "run", "hashes", "way", "top")


def _climbed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``top``, the hash of their tree, and ``proof``, their steps to it."""
    ways = _ways_up(_runs(leaves))
    joined = leaves.withColumn("run", F.floor(F.col("place") / FAN_OUT)).join(
        broadcast_if_small(ways, MAX_BROADCAST_WAYS), ["tree", "run"], "left")
    first = F.array(_beside("hashes", F.col("place") % FAN_OUT))
    return (joined.withColumn("proof", F.coalesce(F.concat(first, "way"), F.array().cast(STEP)))
            .withColumn("top", F.coalesce("top", "hash")).drop("run", "hashes", "way"))


def build_manifest(rows: DataFrame, source_col: str = "source", order_col: str = "doc_id",
                   leaf_col: str = "leaf") -> DataFrame:
    """``row, leaf, subroot, root, proof`` for every row: the hashes of its source and of the
    whole dataset, and the steps that lead there from the leaf.

    ``leaf_col`` holds each row's hash, as :func:`record_hash` gives it.  ``row`` is the whole
    given row as a struct, so columns of any name come through unchanged.  Leaves are ordered by
    ``order_col``, nulls first and equal ones by leaf; a null source is one of its own, before
    all others.  A row given twice has two leaves.  An empty table gives an empty table.
    """
    leaves = numbered(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
                                  F.col(source_col).alias("source"), F.col(order_col).alias("key"),
                                  F.col(leaf_col).alias("hash")), "source", ["key", "hash"])
    sources = materialize(numbered(
        leaves.select("source").distinct().withColumn("all", F.lit(0)), "all", ["source"]))
    trees = broadcast_if_small(sources.select(F.col("source").alias("s"), F.col("place").alias("tree")))
    leaves = materialize(leaves.join(trees, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source", "key"))
    climbed = _climbed(leaves)
    subroots = climbed.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                                 F.col("top").alias("hash"))
    upper = _climbed(materialize(subroots)).select(F.col("place").alias("tree"), F.col("top").alias("root"),
                                                   F.col("proof").alias("upper"))
    return climbed.join(broadcast_if_small(upper, MAX_BROADCAST_WAYS), "tree").select(
        "row", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"))
