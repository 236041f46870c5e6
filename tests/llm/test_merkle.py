"""Manifests against hashing the tree in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from seriesframe.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree over ``nodes`` and, for each, the hashes left and right on every level."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k in range(len(run)):
                for leaf in under[start + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            merged.append(sum(under[start:start + 16], []))
        nodes, under = above, merged
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """``source, leaf, subroot, root, proof`` of ``(source, key, leaf)`` rows."""
    ordered = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    parts = [(source, *climb([r[2] for r in members]), [r[2] for r in members])
             for source, members in ((s, list(m)) for s, m in groupby(ordered, key=lambda r: r[0]))]
    root, upper = climb([top for _, top, _, _ in parts]) if parts else (None, [])
    return [(source, leaf, top, root, tuple(proof + upper[k]))
            for k, (source, top, proofs, leaves) in enumerate(parts) for leaf, proof in zip(leaves, proofs)]


def spark_manifest(spark, rows):
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string")
    return merkle.build_manifest(table)


@pytest.mark.parametrize("rows_per_chunk", [7, 1000])
def test_manifest_matches_plain_python(spark, monkeypatch, rows_per_chunk):
    monkeypatch.setattr(merkle, "ROWS_PER_CHUNK", rows_per_chunk)
    sizes = {"hot": 700, None: 16, "": 17, "b": 1, "é": 33, "z": 2, **{f"s{i}": 1 + i % 3 for i in range(30)}}
    rows = [(s, i * 7 % n, sha(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += [("z", None, sha("x")), ("z", None, sha("x")), ("z", 1, sha("y"))]  # repeated and missing keys
    manifest = spark_manifest(spark, rows)
    got = sorted((str(r.row.source), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in manifest.collect())
    want = sorted((str(r[0]), *r[1:]) for r in plain_manifest(rows))
    assert got == want
    assert manifest.where(merkle.folded_root("leaf", "proof") != F.col("root")).isEmpty()
    digests = {(r.leaf, r.digest) for r in manifest.select("leaf", merkle.proof_hash("proof").alias("digest")).collect()}
    assert digests == {(leaf, sha("".join(a + b for a, b in proof))) for _, leaf, _, _, proof in want}


def test_small_and_empty_tables(spark):
    (one,) = spark_manifest(spark, [(None, None, "ab")]).collect()
    assert (one.leaf, one.subroot, one.root, one.proof) == ("ab", "ab", "ab", [])
    assert spark_manifest(spark, []).count() == 0


def test_record_hashes_tell_nulls_and_neighbours_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (1, None), (1, ""), (None, "-")], "a int, b string")
    got = [r.h for r in rows.select(merkle.record_hash("a", "b").alias("h")).collect()]
    assert got == [sha("1:12:é"), sha("1:1-"), sha("1:10:"), sha("-1:-")]


def test_extra_columns_come_through_unchanged(spark):
    rows = spark.createDataFrame([("s", 1, "aa", 5, "p"), ("s", 2, "bb", 6, "q")],
                                 "source string, doc_id long, leaf string, place int, root string")
    got = {tuple(r.row) for r in merkle.build_manifest(rows).collect()}
    assert got == {("s", 1, "aa", 5, "p"), ("s", 2, "bb", 6, "q")}
