"""What the writing jobs leave behind: rejected requests, answers, quarantine."""

from __future__ import annotations

from compare import spark_bag
from seriesframe import jobs
from seriesframe.operators import decode
from seriesframe.plans import points_table
from seriesframe.sources import cells


def test_points_table_quarantines_exactly_the_undecodable_cells(spark, small_dir, out_dir):
    data, uids = jobs.data_cells(spark, small_dir), jobs.uids(spark, small_dir)
    points = points_table.export_to_points(data, uids, out_dir)
    quarantine = points_table.read_quarantine(spark, out_dir)
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {points_table.MALFORMED, points_table.UNNAMED}
    bad = spark_bag(cells.cells_as_hex(decode.malformed_cells(jobs.live(spark, small_dir)))
                    .select("row_key", "qualifier", "value"))
    held = spark_bag(quarantine.where(quarantine["reason"] == points_table.MALFORMED)
                     .select("row_key", "qualifier", "cell_value"))
    assert bad == held
    live_count = jobs.live(spark, small_dir).count()
    assert points.count() + quarantine.count() == live_count
    days = {r["day"] for r in points_table.read_points_table(spark, out_dir).select("day").distinct().collect()}
    assert len(days) > 20


def test_points_table_request_prunes_days_and_pushes_the_metric(spark, small_dir, out_dir):
    from seriesframe.plans import series

    points_table.export_to_points(jobs.data_cells(spark, small_dir), jobs.uids(spark, small_dir), out_dir)
    table = points_table.read_points_table(spark, out_dir)
    df = series.query_points(table, jobs.uids(spark, small_dir), "lb.req.latency_ms", {"host": "lb-edge-01"},
                             "2026-03-04T00:30:00", "2026-03-05T00:00:00")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    partition_filters = plan[plan.index("PartitionFilters: ["):].split("\n", 1)[0]
    pushed = plan[plan.index("PushedFilters: ["):].split("\n", 1)[0]
    assert "day" in partition_filters
    assert "EqualTo(metric,lb.req.latency_ms)" in pushed
    assert "GreaterThanOrEqual(ts_ms,1772584200000)" in pushed and "LessThan(ts_ms,1772668800000)" in pushed
    assert df.count() > 0


def test_series_gaps_on_hand_made_hours(spark):
    import datetime as dt
    import struct

    from seriesframe.operators import catalog

    # Made-up dictionary and keys: one series stored at hours 0, 1, 4 and at a 2038 clock.
    uids = spark.createDataFrame(
        [("metrics", "m", bytes.fromhex("000001")), ("tagk", "host", bytes.fromhex("000001")),
         ("tagv", "a", bytes.fromhex("000002"))], "kind string, name string, uid binary")
    base = 1772323200
    hours = [base, base + 3600, base + 4 * 3600, 2**31 + 3600 * 10]
    rows = [(bytes.fromhex("000001") + struct.pack(">I", h) + bytes.fromhex("000001000002"),
             bytes.fromhex("0000"), bytes.fromhex("01"), dt.datetime(2026, 3, 1)) for h in hours]
    versions = spark.createDataFrame(rows, "row_key binary, qualifier binary, value binary, cell_ts timestamp")
    got = sorted((r["gap_start_ts"], r["gap_end_ts"], r["missing_rows"], r["metric"], r["tags"]["host"])
                 for r in catalog.series_gaps(versions, uids).collect())
    far = 2**31 + 3600 * 10
    assert got == [(base + 2 * 3600, base + 4 * 3600, 2, "m", "a"),
                   (base + 5 * 3600, far, (far - base - 4 * 3600) // 3600 - 1, "m", "a")]


def test_alignment_multiplies_repeated_times(spark):
    from seriesframe.operators import align

    # Made-up series: two points at t=1 on the left, three on the right, one unmatched.
    left = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 5.0)], "ts_ms long, value double")
    right = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0), (3, 7.0)], "ts_ms long, value double")
    third = spark.createDataFrame([(1, 100.0), (1, 200.0)], "ts_ms long, value double")
    pairs = align.join_series(left, right)
    assert pairs.count() == 6 and {r["ts_ms"] for r in pairs.collect()} == {1}
    rows = align.align_series({"v1": left, "v2": right, "v3": third})
    assert rows.columns == ["ts_ms", "v1", "v2", "v3"] and rows.count() == 12
