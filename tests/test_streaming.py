"""Streaming jobs stopped and restarted while export files keep arriving."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import difference, spark_bag
from seriesframe import jobs
from seriesframe.operators import align
from seriesframe.plans import series
from seriesframe.sources.exports import DATA_CELLS_SCHEMA
from seriesframe.streaming import alerts
from seriesframe.streaming import cells as streamcells
from seriesframe.streaming import series as streamseries


def split_export(spark, small_dir, folder, parts=3):
    """Copy the cell export into ``parts`` files in write-time order; returns their paths."""
    rows = jobs.data_cells(spark, small_dir)
    n = rows.count()
    order = Window.orderBy("cell_ts", "row_key", "qualifier")
    indexed = rows.withColumn("_i", F.row_number().over(order) - 1)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        staging = f"{folder}-staging/part{i}"
        indexed.where((indexed["_i"] >= lo) & (indexed["_i"] < hi)).drop("_i") \
            .coalesce(1).write.parquet(staging)
        paths.append(staging)
    return paths


def publish(staging: str, folder: str, i: int) -> None:
    os.makedirs(folder, exist_ok=True)
    (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.link(f"{staging}/{name}", f"{folder}/cells-{i:03d}.parquet")


def test_points_stream_survives_restarts(spark, small_dir, out_dir):
    folder = f"{out_dir}/incoming"
    staged = split_export(spark, small_dir, folder)
    sink, checkpoint = f"{out_dir}/sink", f"{out_dir}/checkpoint"
    uids = jobs.uids(spark, small_dir)
    for i, path in enumerate(staged):
        publish(path, folder, i)
        # Each pass is a fresh start of the query on the same checkpoint.
        got = streamseries.stream_decode_cells(
            streamcells.read_cell_stream(spark, folder, max_files_per_trigger=1), uids, sink, checkpoint)
    again = streamseries.stream_decode_cells(
        streamcells.read_cell_stream(spark, folder), uids, sink, checkpoint)
    want = spark_bag(jobs.named_points(spark, small_dir))
    assert not difference(spark_bag(got), want)
    assert not difference(spark_bag(again), want)


def test_alignment_stream_matches_batch(spark, small_dir, out_dir):
    folder = f"{out_dir}/incoming"
    staged = split_export(spark, small_dir, folder, parts=2)
    names = jobs.uids(spark, small_dir)
    reqs = {
        "v1": series.resolve_request(names, jobs.RATE, jobs.EDGE_TAGS),
        "v2": series.resolve_request(names, jobs.ERROR_RATIO, jobs.EDGE_TAGS, *jobs.ALIGN_WEEK),
        "v3": series.resolve_request(names, jobs.CONNECTIONS, jobs.EDGE_TAGS, *jobs.ALIGN_WEEK),
    }
    for i, path in enumerate(staged):
        publish(path, folder, i)
        got = streamseries.stream_align_series(streamcells.read_cell_stream(spark, folder), reqs,
                                               f"{out_dir}/sink", f"{out_dir}/checkpoint")
    cells = jobs.data_cells(spark, small_dir)
    want = align.align_series({k: series.query_resolved(cells, r) for k, r in reqs.items()})
    assert sum(spark_bag(want).values()) > 0
    assert not difference(spark_bag(got), spark_bag(want))


def test_late_version_stays_hidden_by_a_delete(spark, out_dir):
    """Versions of two cells in the order of their arrival; the last two arrive late."""
    key = bytes.fromhex("000001") + (3600).to_bytes(4, "big")
    arrivals = [(b"\0\x10", b"\5", 10), (b"\0\x20", b"\6", 30), (b"\0\x10", None, 20), (b"\0\x20", b"\7", 20),
                (b"\0\x10", b"\4", 15)]
    folder, sink = f"{out_dir}/incoming", f"{out_dir}/sink"
    for i, (qualifier, value, written) in enumerate(arrivals):
        row = (key, "t", qualifier, value, dt.datetime(2026, 3, 1, 0, 0, written))
        spark.createDataFrame([row], DATA_CELLS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        got = streamcells.run_until_caught_up(streamcells.read_cell_stream(spark, folder), sink, f"{out_dir}/checkpoint")
        if i == 1:
            assert sorted(r.value for r in got.collect()) == [5.0, 6.0]
    assert [(r.ts_ms, r.value) for r in got.collect()] == [(3602000, 6.0)]

    # A batch logged twice, as after a failure, changes nothing.
    logged = spark.read.schema(streamcells.LOG_SCHEMA).parquet(f"{sink}/log").collect()
    spark.createDataFrame(logged, streamcells.LOG_SCHEMA).write.mode("append").parquet(f"{sink}/log")
    assert [r.value for r in streamcells.current_points(spark, sink).collect()] == [6.0]


def test_versions_are_dealt_out_before_they_are_sorted(spark, small_dir, out_dir, monkeypatch, capsys):
    cells = jobs.data_cells(spark, small_dir)
    want = spark_bag(jobs.bare_points(spark, small_dir))
    for rows_per_task in (streamcells.ROWS_PER_TASK, 200):
        monkeypatch.setattr(streamcells, "ROWS_PER_TASK", rows_per_task)
        sink = f"{out_dir}/{rows_per_task}"
        logged = streamcells.newest_points(streamcells.data_versions(cells))
        logged.write.parquet(f"{sink}/log")
        points = streamcells.current_points(spark, sink)
        for result in (logged, points):
            result.explain()
            above, _, below = capsys.readouterr().out.rpartition("Exchange hashpartitioning")
            assert "SortAggregate" in above and "Sort" not in below
        assert not difference(spark_bag(points.select("ts_ms", "value")), want)


def alerts_of(reports, clock, silence=dt.timedelta(hours=1)):
    """Alerts that the ``(series, time)`` reports should have raised by the time ``clock``."""
    times = defaultdict(set)
    for series, at in reports:
        times[series].add(at)
    found = []
    for series, members in times.items():
        ordered = sorted(members)
        for at, following in zip(ordered, [*ordered[1:], None]):
            if (following or clock) - at > silence:
                found.append((series, "silent", at + silence))
                if following:
                    found.append((series, "back", following))
    return sorted(found)


def written_reports(spark, tables):
    """Every report of a fully named series, read from the row keys one by one."""
    names = defaultdict(set)
    for row in jobs.uids(spark, tables).collect():
        names[row.kind, bytes(row.uid)].add(row.name)
    named = {key: next(iter(found)) for key, found in names.items() if len(found) == 1}
    for row in jobs.data_cells(spark, tables).where("family = 't' and value is not null").collect():
        key = bytes(row.row_key)
        if len(key) >= 7 and (len(key) - 7) % 6 == 0:
            metric = named.get(("metrics", key[:3]))
            tags = [(named.get(("tagk", key[i:i + 3])), named.get(("tagv", key[i + 3:i + 6]))) for i in range(7, len(key), 6)]
            if metric is not None and all(None not in pair for pair in tags) and len(dict(tags)) == len(tags):
                yield (metric, tuple(sorted(tags))), row.cell_ts


def alert_rows(df):
    return sorted(((r.metric, tuple(sorted(r.tags.items()))), r.alert, r.alert_ts) for r in df.collect())


def test_silence_alerts_match_the_reports(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        clock = jobs.data_cells(spark, tables).agg(F.max("cell_ts")).first()[0]
        want = alerts_of(written_reports(spark, tables), clock)
        assert want and alert_rows(jobs.silence_alerts(spark, tables)) == want
        assert alert_rows(jobs.silence_alerts(spark, tables)) == want  # nothing new, nothing twice


def test_silence_alerts_come_while_a_series_is_silent(spark, small_dir, out_dir):
    folder = f"{out_dir}/incoming"
    staged = split_export(spark, small_dir, folder)
    reports = list(written_reports(spark, small_dir))
    for i, path in enumerate(staged):
        publish(path, folder, i)
        clock = spark.read.parquet(folder).agg(F.max("cell_ts")).first()[0]
        got = alerts.silent_series_alerts(streamcells.read_export_stream(spark, folder), jobs.uids(spark, small_dir),
                                          f"{out_dir}/sink", f"{out_dir}/checkpoint")
        assert alert_rows(got) == alerts_of([r for r in reports if r[1] <= clock], clock)


def test_streams_follow_files_replaced_under_their_name(spark, small_dir, odd_dir, out_dir):
    counts = []
    for source in (odd_dir, small_dir):
        for name in ("data_cells.parquet", "uid_cells.parquet"):
            shutil.copyfile(f"{source}/{name}", f"{out_dir}/{name}")
        streamed = spark_bag(jobs.streamed_points(spark, out_dir))
        assert not difference(streamed, spark_bag(jobs.named_points(spark, source)))
        counts.append(sum(streamed.values()))
    assert counts[0] != counts[1]


def test_alerts_call_python_for_buckets_of_series(spark, out_dir):
    """Many series that report once and, two hours later, all but every third again."""
    names, hour = [f"series-{i}" for i in range(3 * alerts.BUCKETS)], alerts.HOUR_MS
    for at, reporting in ((hour, names), (3 * hour, [n for i, n in enumerate(names) if i % 3])):
        rows = [(n, at, at, dt.datetime.fromtimestamp(at / 1000)) for n in reporting]
        spark.createDataFrame(rows, alerts.REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/reports")
        query = alerts.start_alerts(spark, f"{out_dir}/reports", f"{out_dir}/alerts", f"{out_dir}/checkpoint")
        query.awaitTermination()
        states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
        assert 0 < states <= alerts.BUCKETS + 1
    got = sorted(tuple(r) for r in spark.read.schema(alerts.ALERTS_SCHEMA).parquet(f"{out_dir}/alerts").collect())
    back = [(n, alerts.BACK, 3 * hour) for i, n in enumerate(names) if i % 3]
    assert got == sorted([(n, alerts.SILENT, 2 * hour) for n in names] + back)
