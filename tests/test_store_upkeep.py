"""Comparing exports and merging cells, against plain Python over the raw versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_bag
from seriesframe import jobs
from seriesframe.operators import compacted, upkeep
from seriesframe.sources import cells


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def live_values(versions):
    """Live value of every cell, by row key and qualifier; rows without one have an empty entry."""
    newest, found = {}, defaultdict(dict)
    for key, qualifier, value, written in versions:
        found[bytes(key)]
        if qualifier is not None:
            cell = bytes(key), bytes(qualifier)
            version = (written, value is None, bytes(value or b""))
            newest[cell] = max(version, newest.get(cell, version))
    for (key, qualifier), (_, deleted, value) in newest.items():
        if not deleted:
            found[key][qualifier] = value
    return found


def test_differences_between_the_exports(spark, tables):
    data = live_values(tuple(r) for r in jobs.data_cells(spark, tables).where("family = 't'").select(
        "row_key", "qualifier", "value", "cell_ts").collect())
    rows = live_values(v for r in jobs.row_cells(spark, tables).collect()
                       for v in [(r.row_key, None, None, None), *((r.row_key, *c) for c in r.cells)])
    want = set()
    for key in data.keys() & rows.keys():
        for qualifier in data[key].keys() | rows[key].keys():
            pair = data[key].get(qualifier), rows[key].get(qualifier)
            if pair[0] != pair[1]:
                want.add((key.hex().upper(), qualifier.hex().upper(), *(v if v is None else v.hex().upper() for v in pair)))
    got = [tuple(r) for r in jobs.export_differences(spark, tables).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_an_export_agrees_with_itself(spark, tables):
    rows = jobs.row_cells(spark, tables)
    same = cells.explode_cells(rows).selectExpr("row_key", "'t' AS family", "qualifier", "value", "cell_ts")
    assert cells.diff_exports(same, rows).isEmpty()


def test_compacted_hours_hold_the_points_of_their_cells(spark, tables):
    data, names = jobs.data_cells(spark, tables), jobs.uids(spark, tables)
    before = spark_bag(jobs.flag_typed_points(spark, tables).union(jobs.compacted_points(spark, tables)))
    changes = compacted.compact_hours(data)
    merged = data.union(changes)
    # No cell is lost, doubled or left beside the one that replaces it.
    single = compacted.compact_hours(merged)
    assert single.isEmpty()
    stored = jobs.series_points(merged, names)
    assert spark_bag(stored.named(stored.points)) == before


def test_compacted_hours_join_bytes_in_order(spark, tables):
    rows = defaultdict(list)
    for key, found in live_values(tuple(r) for r in jobs.data_cells(spark, tables).where("family = 't'").select(
            "row_key", "qualifier", "value", "cell_ts").collect()).items():
        for qualifier, value in found.items():
            if len(key) >= 7 and (len(key) - 7) % 6 == 0 and len(qualifier) == 2:
                q = int.from_bytes(qualifier, "big")
                lengths = (4, 8) if q & 8 else (1, 2, 4, 8)
                if q >> 4 < 3600 and (q & 7) + 1 == len(value) and len(value) in lengths:
                    rows[key].append((qualifier, value))
    want = {(key.hex().upper(), b"".join(q for q, _ in sorted(found)).hex().upper(),
             b"".join(v for _, v in sorted(found)).hex().upper() + "00") for key, found in rows.items() if len(found) > 1}
    assert want and {tuple(r) for r in jobs.compacted_hours(spark, tables).collect()} == want


def loaded(data, changes):
    return data.union(changes.selectExpr("row_key", "'t' AS family", "qualifier", "value", "cell_ts"))


def versions_of(spark, tables):
    return [(bytes(r.row_key), bytes(r.qualifier), r.value if r.value is None else bytes(r.value), r.cell_ts)
            for r in jobs.data_cells(spark, tables).where("family = 't'").collect()]


def live_versions(versions):
    """``(key, qualifier): (written, value)`` of every live cell."""
    newest = {}
    for key, qualifier, value, written in versions:
        version = written, value is None, value or b""
        newest[key, qualifier] = max(version, newest.get((key, qualifier), version))
    return {cell: (written, value) for cell, (written, deleted, value) in newest.items() if not deleted}


def test_repeated_instants(spark, tables):
    instants = defaultdict(list)
    for (key, qualifier), (written, value) in live_versions(versions_of(spark, tables)).items():
        q = int.from_bytes(qualifier, "big")
        in_ms = len(qualifier) == 4 and q >> 28 == 15
        lengths = (4, 8) if q & 8 else (1, 2, 4, 8)
        if (len(key) >= 7 and (len(key) - 7) % 6 == 0 and (in_ms or len(qualifier) == 2)
                and (q & 7) + 1 == len(value) and len(value) in lengths):
            instants[key, (q >> 6) & 4194303 if in_ms else (q >> 4) * 1000].append((written, qualifier))
    want = set()
    for (key, _), found in instants.items():
        *others, (_, kept) = sorted(found)
        want |= {(key.hex().upper(), q.hex().upper(), written, kept.hex().upper()) for written, q in others}
    assert want and {tuple(r) for r in jobs.repeated_instants_cleared(spark, tables).collect()} == want
    data = jobs.data_cells(spark, tables)
    markers = upkeep.repeated_instants(data).withColumn("value", F.lit(None).cast("binary"))
    assert upkeep.repeated_instants(loaded(data, markers)).isEmpty()


def test_a_mistyped_tag_value_is_moved(spark, tables):
    known = {(r.kind, r.name): bytes(r.uid) for r in jobs.uids(spark, tables).collect()}
    old, new = (known["tagk", "env"] + known["tagv", v] for v in ("Prod", "prod"))
    versions = versions_of(spark, tables)
    latest = {}
    for key, qualifier, _, written in versions:
        latest[key, qualifier] = max(written, latest.get((key, qualifier), written))
    want = set()
    for (key, qualifier), (written, value) in live_versions(versions).items():
        pairs = [key[i:i + 6] for i in range(7, len(key), 6)]
        if len(key) >= 7 and (len(key) - 7) % 6 == 0 and old in pairs:
            target = key[:7] + b"".join(new if p == old else p for p in pairs)
            want.add((key.hex().upper(), qualifier.hex().upper(), None, written))
            if (target, qualifier) not in latest or latest[target, qualifier] < written:
                want.add((target.hex().upper(), qualifier.hex().upper(), value.hex().upper(), written))
    assert want and {tuple(r) for r in jobs.tag_value_merged(spark, tables).collect()} == want
    data = jobs.data_cells(spark, tables)
    assert upkeep.move_tag_pair(loaded(data, upkeep.move_tag_pair(data, old, new)), old, new).isEmpty()
