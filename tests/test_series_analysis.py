"""Jobs over whole series against plain Python over the same points."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesframe import jobs
from seriesframe.operators import baselines, incidents, shapes

HOUR = 3_600_000


def series_of(row):
    return row.metric, tuple(sorted(row.tags.items()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def points(spark, tables):
    """``(time, value)`` of every series, in order of time."""
    found = defaultdict(list)
    for row in jobs.flag_typed_points(spark, tables).union(jobs.compacted_points(spark, tables)).collect():
        found[series_of(row)].append((row.ts_ms, row.value))
    return {s: sorted(p) for s, p in found.items()}


def greatest(rows):
    """One value per time, the greatest, NaN left out."""
    best = {}
    for ts, value in rows:
        if not math.isnan(value):
            best[ts] = max(value, best.get(ts, value))
    return sorted(best.items())


def finite(rows):
    return [(ts, value) for ts, value in rows if math.isfinite(value)]


def by_series(df):
    """Rows as ``(series, *other columns)``; each series and row once."""
    return sorted((series_of(r), *list(r)[2:]) for r in df.collect())


def test_silences_of_a_host(spark, tables, points):
    hosts = defaultdict(dict)
    for series, rows in points.items():
        host = dict(series[1]).get("host")
        if host is not None:
            hosts[host][series] = rows
    want = []
    for members in hosts.values():
        for series, rows in members.items():
            times = sorted({ts for ts, _ in rows})
            for start, end in zip(times, times[1:]):
                if end - start > HOUR // 2:
                    inside = [sum(start < ts < end for ts, _ in others) for others in members.values()]
                    want.append((series, start, end, sum(inside), sum(n > 0 for n in inside)))
    assert want and by_series(jobs.host_activity_in_outages(spark, tables)) == sorted(want)


def test_episodes_above_a_limit(spark, tables, points):
    want = []
    for series, rows in points.items():
        if series[0] in jobs.LOAD_METRICS:
            run = []
            for ts, value in [*greatest(rows), (None, 0)]:
                if value > 50:
                    run.append((ts, value))
                elif run:
                    want.append((series, run[0][0], run[-1][0], len(run), max(v for _, v in run)))
                    run = []
    assert want and by_series(jobs.overload_episodes(spark, tables)) == sorted(want)


def test_episodes_go_on_across_hours(spark):
    # A run over three hours, one within an hour, and one that a value at the limit ends.
    values = {10: 60, HOUR - 1: 70, HOUR + 5: 80, 2 * HOUR: 90, 2 * HOUR + 1: 50, 2 * HOUR + 2: 51,
              2 * HOUR + 3: 1, 2 * HOUR + 4: 99, 4 * HOUR: 52, 5 * HOUR: 3, 6 * HOUR: 77}
    table = spark.createDataFrame([(1, t, float(v)) for t, v in values.items()], "series long, ts_ms long, value double")
    got = sorted(tuple(r)[1:] for r in incidents.threshold_episodes(table, 50).collect())
    assert got == [(10, 2 * HOUR, 4, 90.0), (2 * HOUR + 2, 2 * HOUR + 2, 1, 51.0), (2 * HOUR + 4, 4 * HOUR, 2, 99.0),
                   (6 * HOUR, 6 * HOUR, 1, 77.0)]


def best_split(rows):
    times = sorted({ts for ts, _ in rows})
    values = [v for _, v in rows]

    def squares(part):
        mean = math.fsum(part) / len(part)
        return math.fsum((v - mean) ** 2 for v in part)

    if len(times) < 2 or min(values) == max(values):
        return None
    splits = []
    for start in times[1:]:
        left, right = [v for ts, v in rows if ts < start], [v for ts, v in rows if ts >= start]
        share = 1 - (squares(left) + squares(right)) / squares(values)
        splits.append((-round(share, 11), start, math.fsum(left) / len(left), math.fsum(right) / len(right), share))
    return min(splits)[1:]


def test_shifts_of_latency(spark, tables, points):
    want = {s: best_split(finite(rows)) for s, rows in points.items() if s[0] in jobs.LATENCIES and len(rows) < 1500}
    got = {s: cut for s, *cut in by_series(jobs.latency_shifts(spark, tables))}
    assert any(want.values())
    for series, split in want.items():
        if split is None:
            assert series not in got
        else:
            assert got[series][0] == split[0] and got[series][1:] == pytest.approx(split[1:])


def test_a_tie_is_cut_early_and_equal_times_stay_together(spark):
    rows = [(1, t, v) for t, v in ((1, 1.0), (2, 2.0), (3, 3.0))] + [(2, 5, 1.0), (2, 5, 9.0), (2, 2 * HOUR, 9.0)]
    rows += [(3, 1, 4.0), (3, 2, 4.0), (4, 7, 1.0), (4, 7, 2.0)]
    table = spark.createDataFrame(rows, "series long, ts_ms long, value double")
    got = {r.series: (r.shift_ms, r.mean_before, r.mean_after) for r in baselines.change_points(table).collect()}
    assert got == {1: (2, 1.0, 2.5), 2: (2 * HOUR, 5.0, 9.0)}


def test_outliers_of_the_hour_of_the_week(spark, tables, points):
    want = []
    for series, rows in points.items():
        if series[0] in jobs.LATENCIES:
            slots = defaultdict(list)
            for ts, value in finite(rows):
                slots[ts // HOUR % 168].append((ts, value))
            for members in slots.values():
                usual = statistics.median(v for _, v in members)
                spread = statistics.median(abs(v - usual) for _, v in members)
                want += [(series, ts, v, usual, spread) for ts, v in members if abs(v - usual) > 10 * spread]
    assert want and by_series(jobs.unusual_latencies(spark, tables)) == sorted(want)


def test_medians_of_large_groups_are_exact(spark):
    table = spark.range(200_001).select((F.col("id") % 2).alias("k"), (F.hash("id") % 5000 / 7).alias("value"))
    groups = table.toPandas().groupby("k")["value"].median()
    got = {r.k: r.m for r in baselines.exact_medians(table, ["k"], "m").collect()}
    assert got == {0: groups[0], 1: groups[1]}


def test_daily_quantiles(spark, tables, points):
    days = defaultdict(list)
    for series, rows in points.items():
        for ts, value in rows:
            if not math.isnan(value):
                days[series, ts - ts % (24 * HOUR)].append(value)
    got = {(series, day): rest for series, day, *rest in by_series(jobs.daily_series_quantiles(spark, tables))}
    assert got.keys() == days.keys()
    for key, (n, *found) in got.items():
        values = days[key]
        assert n == len(values) and found == sorted(found)
        for q, value in zip((0.5, 0.95, 0.99), found):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.005) * n
            assert sum(v <= value for v in values) >= (q - 0.005) * n


def test_cube_of_places(spark, tables, points):
    want = defaultdict(lambda: [0, set()])
    for (_, tags), rows in points.items():
        tags = dict(tags)
        for totals in np.ndindex(2, 2, 2):
            key = tuple(None if total else tags.get(t) for t, total in zip(("dc", "env", "svc"), totals))
            cell = want[key + tuple(map(bool, totals))]
            cell[0] += len(rows)
            cell[1] |= {tags["host"]} if "host" in tags else set()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.points_by_place(spark, tables).collect()}
    assert got == {key: (n, len(hosts)) for key, (n, hosts) in want.items()}


def test_loads_per_minute(spark, tables, points):
    want = defaultdict(list)
    for (metric, tags), rows in points.items():
        if metric in jobs.LOADS and "dc" in dict(tags):
            rows, values = greatest(finite(rows)), {}
            for (start, a), (end, b) in zip(rows, rows[1:]):
                if end - start <= HOUR:
                    values |= {m: a + (b - a) * (m - start) / (end - start) for m in range(-(-start // 60_000) * 60_000, end, 60_000)}
            values |= {ts: v for ts, v in rows if ts % 60_000 == 0}
            for minute, value in values.items():
                want[metric, dict(tags)["dc"], minute].append(value)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.load_per_minute(spark, tables).collect()}
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == (len(values), pytest.approx(math.fsum(values), abs=1e-9))


def nearest_stretch(rows, shape):
    best = None
    for i in range(len(rows) - 31):
        stretch = np.array([v for _, v in rows[i:i + 32]])
        if stretch.min() < stretch.max():
            distance = np.sqrt((((stretch - stretch.mean()) / stretch.std() - shape) ** 2).sum())
            if best is None or round(distance, 9) < round(best[2], 9):
                best = rows[i][0], rows[i + 31][0], distance
    return best


@pytest.mark.parametrize("points_per_block", [50, 100_000])
def test_series_that_move_alike(spark, tables, points, monkeypatch, points_per_block):
    monkeypatch.setattr(shapes, "POINTS_PER_BLOCK", points_per_block)
    edge = (jobs.LATENCY, tuple(sorted(jobs.SHAPE_TAGS.items())))
    usable = {s: greatest(finite(rows)) for s, rows in points.items()}
    pattern = np.array([v for ts, v in usable[edge] if ts >= 1_773_100_800_000][:32])
    shape = (pattern - pattern.mean()) / pattern.std()
    found = {s: nearest_stretch(rows, shape) for s, rows in usable.items() if s != edge}
    want = sorted((*stretch[::-1], s) for s, stretch in found.items() if stretch)[:20]
    got = sorted((r.distance, r.end_ms, r.start_ms, series_of(r)) for r in jobs.series_moving_alike(spark, tables).collect())
    assert want and [r[1:] for r in got] == [r[1:] for r in want]
    assert [r[0] for r in got] == pytest.approx([r[0] for r in want])


@pytest.mark.parametrize("length", [5, 13, 32])
def test_lower_bounds_rule_out_only_what_is_farther(length):
    rng = np.random.default_rng(length)
    walk = np.cumsum(rng.normal(size=5000)) + 1e6
    walk[1000:1100] = 7.0
    pattern = rng.normal(size=length)
    stretches = np.lib.stride_tricks.sliding_window_view(walk, length)
    varying = stretches.max(axis=1) > stretches.min(axis=1)
    distances = np.sqrt(((shapes.scaled(stretches[varying]) - shapes.scaled(pattern[None, :])) ** 2).sum(axis=1))
    bounds = shapes.lower_bounds(walk, pattern)[varying]
    assert (bounds <= distances + shapes.SLACK).all()
    if length > shapes.SEGMENT:
        assert (bounds > distances.min()).mean() > 0.5
