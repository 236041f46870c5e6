"""Events loaded into the store, against a plain-Python reading of the same tables."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pytest

from compare import spark_bag
from seriesframe import jobs
from seriesframe.errors import DictionaryFullError
from seriesframe.operators import loading
from seriesframe.sources import exports

EPOCH = dt.datetime(1970, 1, 1)


def cells_of(events, uid_rows):
    """``(new entries, cells)`` for events ``(ts, user_id, event_type, value)`` with naive UTC times."""
    known, held = {}, {kind: set() for kind in ("metrics", "tagk", "tagv")}
    for key, family, qualifier, value in uid_rows:
        kind = qualifier.decode()
        if kind in held:
            held[kind].add(value if family == "id" else key if family == "name" else b"")
            if family == "id" and len(value) == 3:
                known[kind, key] = value
    points = {}
    for ts, user, event, value in events:
        if None in (ts, user, event, value) or math.isnan(value):
            continue
        ms = (ts - EPOCH) // dt.timedelta(milliseconds=1)
        if 0 <= ms // 3_600_000 * 3600 < 2**32:
            place = f"events.{event}".encode(), str(user).encode(), ms
            points[place] = max(points.get(place, value), value, key=lambda v: (v, math.copysign(1, v)))
    new = {}
    for kind, names in (("metrics", {p[0] for p in points}), ("tagk", {b"user"} if points else set()),
                        ("tagv", {p[1] for p in points})):
        free = (u for u in (n.to_bytes(3, "big") for n in range(1, 2**24)) if u not in held[kind])
        new |= {(kind, name): next(free) for name in sorted(names) if (kind, name) not in known}
    uids = known | new
    return new, {
        (uids["metrics", metric] + (ms // 3_600_000 * 3600).to_bytes(4, "big") + uids["tagk", b"user"] + uids["tagv", user],
         (0xF000000F | ms % 3_600_000 << 6).to_bytes(4, "big"), struct.pack(">d", value))
        for (metric, user, ms), value in points.items()}


def as_bytes(rows):
    return [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_events_become_cells(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    events = exports.read_events(spark, jobs.table_path(tables, "events")).selectExpr(
        "CAST(ts AS TIMESTAMP_NTZ)", "user_id", "event_type", "value").collect()
    _, want = cells_of([tuple(r) for r in events], as_bytes(jobs.uid_cells(spark, tables).collect()))
    got = jobs.imported_events(spark, tables).collect()
    assert want and sorted(map(tuple, got)) == sorted(tuple(v.hex().upper() for v in cell) for cell in want)


def made_up_tables(spark, folder, events, uid_rows):
    spark.createDataFrame(uid_rows, exports.UID_CELLS_SCHEMA).write.parquet(f"{folder}/uid_cells.parquet")
    spark.createDataFrame([(n, ts and ts.replace(tzinfo=dt.timezone.utc), user, event, value, None)
                           for n, (ts, user, event, value) in enumerate(events)],
                          exports.EVENTS_SCHEMA).write.parquet(f"{folder}/events.parquet")


def test_new_names_fill_the_gaps_between_uids(spark, out_dir):
    # Made-up names and events.
    uid_rows = [(b"events.view", "id", b"metrics", b"\0\0\2"), (b"\0\0\1", "name", b"metrics", b"gone"),
                (b"7", "id", b"tagv", b"\0\0\3"), (b"8", "id", b"tagv", b"\0\1"), (b"\0\0\1", "other", b"tagv", b"x"),
                (b"\0", "id", b"tagk", b"\0\0\0\0\0\0\0\1")]
    start = dt.datetime(2024, 5, 1, 10, 59, 59, 999_999)
    events = [(start, 7, "view", 1.5), (start, 7, "view", -3.0), (start, 8, "Étude", -0.0), (start, 8, "Étude", -0.0),
              (start, 10, "", 0.0), (start, 10, "", -0.0), (start, -9, "click", math.inf), (start, 9, "click", -math.inf),
              (start, 9, "click", math.nan), (start, None, "click", 1.0), (start, 11, None, 1.0), (None, 12, "view", 1.0),
              (start, 13, "view", None), (dt.datetime(1969, 12, 31, 23), 14, "view", 1.0),
              (dt.datetime(2106, 2, 7, 6, 59), 15, "view", 1.0), (dt.datetime(2106, 2, 7, 7), 16, "view", 1.0),
              (EPOCH, 17, "view", 1.0)]
    made_up_tables(spark, out_dir, events, uid_rows)
    new, want = cells_of(events, uid_rows)
    stored = jobs.imported_events(spark, out_dir)
    assert sorted(map(tuple, stored.collect())) == sorted(tuple(v.hex().upper() for v in cell) for cell in want)
    folder = stored.inputFiles()[0].split("/data_cells/")[0]
    both = {(name, "id", kind.encode(), uid) for (kind, name), uid in new.items()}
    both |= {(uid, "name", kind, name) for name, _, kind, uid in both}
    assert set(as_bytes(spark.read.parquet(f"{folder}/uid_cells").collect())) == both
    assert new["tagv", b"-9"] == b"\0\0\1" and new["tagv", b"10"] == b"\0\0\2" and new["tagv", b"15"] == b"\0\0\4"
    assert {r.event_id for r in spark.read.parquet(f"{folder}/set_aside").collect()} == {8, 9, 10, 11, 12, 13, 15}
    assert spark_bag(jobs.imported_events(spark, out_dir)) == spark_bag(stored)


def test_loaded_events_can_be_queried(spark, small_dir):
    stored = jobs.imported_events(spark, small_dir)
    folder = stored.inputFiles()[0].split("/data_cells/")[0]
    names = jobs.uid_cells(spark, small_dir).union(spark.read.parquet(f"{folder}/uid_cells"))
    points = jobs.series_points(spark.read.parquet(f"{folder}/data_cells"), jobs.dictsrc.scan_uid_table(names))
    got = {(r.metric, r.tags["user"], r.ts_ms, r.value) for r in points.named(points.points).collect()}
    events = exports.read_events(spark, jobs.table_path(small_dir, "events"))
    want = {tuple(r) for r in events.selectExpr(
        "'events.' || event_type", "string(user_id)", "unix_millis(ts)", "value").collect()}
    assert got == want


def test_no_events_and_no_room(spark, out_dir, monkeypatch):
    made_up_tables(spark, out_dir, [(None, 1, "view", 1.0)], [(b"a", "id", b"tagv", b"\0\0\1")])
    assert jobs.imported_events(spark, out_dir).isEmpty()
    monkeypatch.setattr(loading, "MAX_UID", 2)
    names = spark.createDataFrame([("tagv", "b"), ("tagv", "c")], "kind string, name string")
    with pytest.raises(DictionaryFullError):
        loading.assign_uids(names, jobs.uid_cells(spark, out_dir))


def test_places_go_on_across_partitions(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 'tagk', 'tagv') AS kind", "id * 7 % 20011 AS number")
    placed = loading.numbered_by_kind(rows, "number").collect()
    for kind in ("tagk", "tagv"):
        mine = sorted((r.number, r.place) for r in placed if r.kind == kind)
        assert [place for _, place in mine] == list(range(1, len(mine) + 1))
