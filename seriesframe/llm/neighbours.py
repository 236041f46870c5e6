"""Approximate nearest neighbours by cosine, with adaptive dimension scans.

Vectors are filed in lists around centres that are fitted on a bounded sample; every vector
is filed.  A query visits the lists of its nearest centres.  Within a list, vectors are
rotated at random and stored in column blocks.  After each block of columns the distance so
far, scaled up to all columns, is a tight estimate of the whole distance, since the rotation
spreads it evenly.  A hypothesis test drops candidates whose estimate says that they can't
be among the nearest; most go after the first columns.  The survivors are scored exactly on
their original components.

How many lists a query must visit depends on the vectors: few where they form clusters, most
where they don't.  It is measured on the sample, whose neighbours lie further apart than those
of the whole table.  The number of lists can grow with the square root of the table; fewer,
longer ones are taken where visiting many would cost more than it saves.

A list longer than ``ROWS_PER_PART`` is cut into parts, and so are the queries that visit it.
Each part of the queries meets each part of the list in a task of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from seriesframe.config import materialize

SAMPLE_ROWS = 20_000
#: Sampled vectors per list, enough to place its centre.
SAMPLED_PER_LIST = 8
#: Queries on which the number of lists to visit is measured, and the share of the true
#: neighbours that these lists must hold.
MEASURED_QUERIES = 500
WANTED_RECALL = 0.96
ROWS_PER_PART = 10_000
#: What it costs a query to visit a list, in vectors scanned.
VISIT_COST = 5_000
QUERIES_PER_PART = 5_000
COLUMN_BLOCK = 16
#: Standard errors by which an estimate must lie too far out.
CONFIDENCE = 2.1


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray

    def nearest_lists(self, unit: np.ndarray, probes: int) -> np.ndarray:
        """Lists of each unit vector, nearest centre first."""
        distance = (self.centres ** 2).sum(axis=1) - 2 * unit @ self.centres.T
        if probes == 1:
            return distance.argmin(axis=1)[:, None]
        return np.argsort(distance, axis=1, kind="stable")[:, :probes]


def fit_index(sample: np.ndarray, lists: int, seed: int = 7, rounds: int = 12) -> Index:
    """Centres by k-means on unit vectors, and a random rotation."""
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = np.linalg.qr(rng.standard_normal((unit.shape[1],) * 2))[0]
    distinct = np.unique(unit, axis=0)
    centres = distinct[rng.choice(len(distinct), min(lists, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = Index(rotation, centres).nearest_lists(unit, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        starts = np.searchsorted(nearest[order], np.arange(len(centres)))
        count = np.bincount(nearest, minlength=len(centres))
        full = np.flatnonzero(count)
        centres[full] = np.add.reduceat(unit[order], starts[full]) / count[full, None]
    return Index(rotation, centres)


def lists_to_visit(index: Index, sample: np.ndarray, k: int) -> int:
    """The fewest lists, nearest centre first, that hold ``WANTED_RECALL`` of the ``k`` nearest
    neighbours within the sample."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    asked = np.linspace(0, len(unit) - 1, min(len(unit), MEASURED_QUERIES)).astype(int)
    cosine = unit[asked] @ unit.T
    cosine[np.arange(len(asked)), asked] = -2
    near = np.argsort(-cosine, axis=1, kind="stable")[:, :min(k, len(unit) - 1)]
    place = np.argsort(index.nearest_lists(unit[asked], len(index.centres)), axis=1)  # of each list
    visits = np.sort(np.take_along_axis(place, index.nearest_lists(unit, 1)[:, 0][near], axis=1), axis=None)
    return int(visits[math.ceil(WANTED_RECALL * len(visits)) - 1]) + 1 if len(visits) else 1


def cheapest_index(sample: np.ndarray, total: int, k: int) -> tuple[Index, int]:
    """The index of ``total`` vectors whose queries cost least, and the lists they visit."""
    most = max(1, min(math.isqrt(total), len(sample) // SAMPLED_PER_LIST))
    choices = []
    for lists in sorted({max(1, most >> halvings) for halvings in (0, 2, 4, 20)}):
        index = fit_index(sample, lists)
        visits, rows = lists_to_visit(index, sample, k), total / lists
        choices.append((visits * (rows + VISIT_COST * math.ceil(rows / ROWS_PER_PART)), lists, index, visits))
    _, _, index, visits = min(choices, key=lambda c: c[:2])
    return index, visits


def adaptive_scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Rows of ``columns`` (blocks of rotated unit vectors) that may be among the ``k``
    nearest to the rotated ``query``."""
    dims, n = len(query), len(columns[0])
    if n <= 2 * k:
        return np.arange(n)
    # The rows nearest by the first block give a first bound on the k-th distance.
    width = columns[0].shape[1]
    partial = ((columns[0] - query[:width]) ** 2).sum(axis=1)
    first = np.argpartition(partial, 2 * k)[:2 * k]
    whole = partial[first].copy()
    at = width
    for block in columns[1:]:
        whole += ((block[first] - query[at:at + block.shape[1]]) ** 2).sum(axis=1)
        at += block.shape[1]
    bound = np.partition(whole, k - 1)[k - 1] + 1e-6
    rows, at = np.arange(n), width
    for block in [*columns[1:], None]:
        limit = bound * (at / dims) * (1 + CONFIDENCE / math.sqrt(at)) ** 2 if at < dims else bound
        near = partial <= limit
        rows, partial = rows[near], partial[near]
        if block is not None:
            partial = partial + ((block[rows] - query[at:at + block.shape[1]]) ** 2).sum(axis=1)
            at += block.shape[1]
    return rows


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each row, in double precision; equal rows score equal."""
    return (vectors * query).sum(axis=1) / (
        np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows by cosine, itself
    left out, nearest first and ties to the smaller id.

    Rows without an id, and vectors that are null, zero, or hold a null or non-finite
    component, take no part, nor do vectors of another length than most of the sample.
    A query with fewer than ``k`` other rows gets them all.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sample = usable.select("v", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], result)
    sizes = [len(r.v) for r in sample]
    dims = max(set(sizes), key=lambda n: (sizes.count(n), n))
    usable = usable.where(F.size("v") == dims)
    total = usable.count()
    sampled = np.array([r.v for r in sample if len(r.v) == dims])
    fitted, probes = cheapest_index(sampled, total, k)
    index = spark.sparkContext.broadcast(fitted)

    def filed(batches):
        for rows in batches:
            for start in range(0, len(rows), 2000):
                part = rows.iloc[start:start + 2000]
                v = np.stack(part["v"].to_numpy())
                unit = v / np.linalg.norm(v, axis=1, keepdims=True)
                home = index.value.nearest_lists(unit, 1)[:, 0]
                yield pd.DataFrame({"vec_id": part["vec_id"], "v": part["v"], "list": home, "as_query": False})
                asked = np.flatnonzero(part["is_query"].to_numpy())
                if len(asked):
                    visited = index.value.nearest_lists(unit[asked], probes)
                    again = part.iloc[np.repeat(asked, visited.shape[1])]
                    yield pd.DataFrame({"vec_id": again["vec_id"], "v": again["v"], "list": visited.ravel(),
                                        "as_query": True})

    rows = materialize(usable.mapInPandas(filed, "vec_id bigint, v array<double>, list int, as_query boolean"))
    cuts = F.broadcast(rows.groupBy("list").agg(  # one row per list
        F.ceil(F.count_if(~F.col("as_query")) / ROWS_PER_PART).cast("int").alias("parts"),
        F.ceil(F.count_if("as_query") / QUERIES_PER_PART).cast("int").alias("shifts")).where("parts > 0 and shifts > 0"))
    rows = rows.join(cuts, "list")

    def dealt(meets_all: Column, count: str) -> Column:
        """All parts for rows that must meet each of them, one by hash for the others."""
        own = F.array(F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int"))
        return F.explode(F.when(meets_all, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(own))

    placed = (rows.withColumn("part", dealt(F.col("as_query"), "parts"))
              .withColumn("shift", dealt(~F.col("as_query"), "shifts")).drop("parts", "shifts"))

    def scan(part: pd.DataFrame) -> pd.DataFrame:
        asked, stored = part[part["as_query"]], part[~part["as_query"]]
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        v, ids = np.stack(stored["v"].to_numpy()), stored["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        v, ids = v[order], ids[order]
        turned = (v / np.linalg.norm(v, axis=1, keepdims=True)) @ index.value.rotation
        columns = [np.ascontiguousarray(turned[:, c:c + COLUMN_BLOCK]) for c in range(0, dims, COLUMN_BLOCK)]
        out = []
        for query_id, q in zip(asked["vec_id"], asked["v"]):
            near = adaptive_scan(q / np.linalg.norm(q) @ index.value.rotation, columns, k + 1)
            near = near[ids[near] != query_id]
            scores = cosines(q, v[near])
            best = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out)

    found = placed.groupBy("list", "part", "shift").applyInPandas(scan, "query_id bigint, vec_id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
