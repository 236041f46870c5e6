"""Compacted cells, time buckets, counters and one-way names on hand-made rows."""

from __future__ import annotations

import datetime as dt

from seriesframe import jobs
from seriesframe.operators import compacted, filters, rollup
from seriesframe.sources import exports

BASE = 1_772_319_600  # a whole hour
KEY = bytes.fromhex("000001") + BASE.to_bytes(4, "big") + bytes.fromhex("000001000002")
WRITTEN = dt.datetime(2026, 3, 1)
NAMES = [("metrics", "m", bytes.fromhex("000001")), ("tagk", "host", bytes.fromhex("000001")),
         ("tagv", "a", bytes.fromhex("000002"))]


def uids(spark):
    return spark.createDataFrame(NAMES, "kind string, name string, uid binary")


def cells(spark, rows):
    return spark.createDataFrame([(KEY, "t", q, v, WRITTEN) for q, v in rows],
                                 "row_key binary, family string, qualifier binary, value binary, cell_ts timestamp")


def test_compacted_cells_give_their_points_or_nothing(spark):
    two = bytes.fromhex("0010" "0021")  # second 1, one byte; second 2, two bytes
    rows = [(two, bytes.fromhex("05" "FFFE" "00")),
            (bytes.fromhex("00300040"), bytes.fromhex("010200FF")),  # lengths don't add up
            (bytes.fromhex("00500060"), bytes.fromhex("010201")),  # the last byte isn't 00
            (bytes.fromhex("00720080"), bytes.fromhex("0102030400")),  # no integer has three bytes
            (bytes.fromhex("F0000040"), b"\1"), (b"\0\x10", b"\1")]  # not compacted
    got = compacted.decode_compacted_cells(cells(spark, rows), uids(spark)).collect()
    assert sorted((r.metric, r.tags["host"], r.ts_ms, r.value) for r in got) == [
        ("m", "a", (BASE + 1) * 1000, 5.0), ("m", "a", (BASE + 2) * 1000, -2.0)]


def test_buckets_start_at_their_boundary_and_skip_nan(spark):
    points = spark.createDataFrame([(-1, 1.0), (0, 2.0), (9, 4.0), (10, float("nan"))], "ts_ms long, value double")
    got = sorted(tuple(r) for r in rollup.downsample(points, 10).collect())
    assert got == [(-10, 1, 1.0, 1.0, 1.0), (0, 2, 2.0, 4.0, 3.0)]


def test_rates_skip_a_restart(spark):
    rows = [(((s << 4)).to_bytes(2, "big"), bytes([v])) for s, v in ((1, 10), (3, 30), (4, 5), (6, 5), (7, 6))]
    got = rollup.counter_rates(cells(spark, rows), uids(spark), ["m"]).collect()
    assert sorted(((r.ts_ms // 1000) - BASE, r.rate) for r in got) == [(3, 10.0), (6, 0.0), (7, 1.0)]


def test_hours_count_compacted_points_too(spark):
    rows = [(b"\0\x10", b"\4"), (bytes.fromhex("00200030"), bytes.fromhex("060200"))]
    (got,) = rollup.hourly_rollup(cells(spark, rows), uids(spark)).collect()
    assert (got.hour_ms, got.points, got.min_value, got.max_value, got.sum_value) == (BASE * 1000, 3, 2.0, 6.0, 12.0)


def test_any_tag_keeps_a_point_once(spark):
    points = spark.createDataFrame([("m", {"dc": "x", "env": "y"}, 1, 1.0), ("m", {"env": "y"}, 2, 1.0),
                                    ("m", {"dc": "X"}, 3, 1.0), ("m", {}, 4, 1.0)],
                                   "metric string, tags map<string,string>, ts_ms long, value double")
    got = filters.filter_points_any_tag(points, [("dc", "x"), ("env", "y")])
    assert sorted(r.ts_ms for r in got.collect()) == [1, 2]


def test_series_with_the_same_names_are_one(spark, out_dir):
    """Made-up cells: the same two tags stored in both orders, and another metric."""
    tags = [bytes.fromhex("000001000002"), bytes.fromhex("000003000004")]
    keys = [bytes.fromhex(m) + BASE.to_bytes(4, "big") + b"".join(pairs)
            for m, pairs in (("000001", tags), ("000001", tags[::-1]), ("000005", tags))]
    rows = [(key, "t", bytes([0, 16 * (i + 1)]), bytes([i + k]), WRITTEN) for k, key in enumerate(keys) for i in range(3)]
    spark.createDataFrame(rows, exports.DATA_CELLS_SCHEMA).write.parquet(f"{out_dir}/data_cells.parquet")
    names = [("host", "tagk", 1), ("lb-edge-01", "tagv", 2), ("dc", "tagk", 3), ("x", "tagv", 4), ("m", "metrics", 1),
             ("n", "metrics", 5)]
    spark.createDataFrame([(n.encode(), "id", k.encode(), u.to_bytes(3, "big")) for n, k, u in names],
                          exports.UID_CELLS_SCHEMA).write.parquet(f"{out_dir}/uid_cells.parquet")
    pairs = jobs.edge_correlations(spark, out_dir).collect()
    assert sorted((r.metric_a, r.metric_b, r.points) for r in pairs) == [("m", "n", 6), ("n", "m", 6)]
    assert sorted((r.metric, r.points) for r in jobs.hourly_series(spark, out_dir).collect()) == [("m", 6), ("n", 3)]
