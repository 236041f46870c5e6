"""Live cells of random version sets against a brute-force reading of the rules."""

from __future__ import annotations

import datetime as dt
import random

from seriesframe.sources import cells, exports

T0 = dt.datetime(2026, 3, 1)
KEY = bytes.fromhex("00000169A3A100")


def random_versions(rng: random.Random, n_cells: int = 60):
    rows = []
    for c in range(n_cells):
        qualifier = c.to_bytes(2, "big")
        for _ in range(rng.randint(1, 6)):
            ts = T0 + dt.timedelta(seconds=rng.randint(0, 8))
            value = None if rng.random() < 0.3 else bytes([rng.randint(0, 3)] * rng.randint(0, 2))
            rows.append((KEY, qualifier, value, ts))
            if rng.random() < 0.2:
                rows.append((KEY, qualifier, value, ts))   # an exact repeat
    return rows


def brute_force(versions, priority_of=None):
    """Per cell: drop versions a delete at or after them hides, keep the newest put;
    with two sources, at one cell_ts the higher-priority source's versions replace
    the other's."""
    by_cell: dict = {}
    for key, q, value, ts, prio in versions:
        by_cell.setdefault((key, q), set()).add((ts, prio, value))
    live = {}
    for cell, vs in by_cell.items():
        top_prio = {}
        for ts, prio, _ in vs:
            top_prio[ts] = max(top_prio.get(ts, prio), prio)
        vs = {(ts, p, v) for ts, p, v in vs if p == top_prio[ts]}
        deletes = [ts for ts, _, v in vs if v is None]
        last_delete = max(deletes) if deletes else None
        puts = [(ts, v) for ts, _, v in vs if v is not None and (last_delete is None or ts > last_delete)]
        if puts:
            ts, v = max(puts)
            live[cell] = (v, ts)
    return live


def as_dict(df):
    return {(bytes(r["row_key"]), bytes(r["qualifier"])): (bytes(r["value"]), r["cell_ts"]) for r in df.collect()}


def test_single_export_matches_rules(spark):
    rng = random.Random(5)
    rows = random_versions(rng)
    df = spark.createDataFrame([(k, "t", q, v, ts) for k, q, v, ts in rows], exports.DATA_CELLS_SCHEMA)
    want = brute_force([(k, q, v, ts, 0) for k, q, v, ts in rows])
    assert as_dict(cells.scan_cells(df)) == want


def test_merged_exports_match_rules(spark):
    rng = random.Random(9)
    data_rows, row_rows = random_versions(rng), random_versions(rng)
    data = spark.createDataFrame([(k, "t", q, v, ts) for k, q, v, ts in data_rows], exports.DATA_CELLS_SCHEMA)
    records = {}
    for k, q, v, ts in row_rows:
        records.setdefault(k, []).append((q, v, ts))
    row_df = spark.createDataFrame(list(records.items()), exports.ROW_CELLS_SCHEMA)
    want = brute_force([(k, q, v, ts, 0) for k, q, v, ts in data_rows]
                       + [(k, q, v, ts, 1) for k, q, v, ts in row_rows])
    assert as_dict(cells.merge_exports(data, row_df)) == want
