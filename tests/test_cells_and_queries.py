"""Version rules, request parsing, error paths, query plans and result folders."""

from __future__ import annotations

import datetime as dt
import struct
import warnings

import pytest
from pyspark.sql import functions as F

from compare import duckdb_bag, duckdb_over, spark_bag
from seriesframe import jobs, jobs_sql
from seriesframe.errors import  InvalidTagError, UnknownMetricError
from seriesframe.plans import series
from seriesframe.sources import cells, exports

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def versions(spark, rows):
    """Cell versions ``(key hex, qualifier hex, value hex or None, write second)``."""
    return spark.createDataFrame(
        [(bytes.fromhex(k), "t", bytes.fromhex(q), None if v is None else bytes.fromhex(v), at(s))
         for k, q, v, s in rows], exports.DATA_CELLS_SCHEMA)


def live_map(df):
    return {(bytes(r["row_key"]).hex().upper(), bytes(r["qualifier"]).hex().upper()): bytes(r["value"]).hex().upper()
            for r in df.collect()}


def test_deletes_hide_older_and_equal_versions_but_not_newer(spark):
    key = "00000169A3A100"
    df = versions(spark, [
        (key, "0000", "01", 10), (key, "0000", "02", 20), (key, "0000", None, 20),   # delete ties its put
        (key, "0010", "01", 10), (key, "0010", None, 15), (key, "0010", "03", 30),   # put after delete
        (key, "0020", "05", 40), (key, "0020", "04", 35),                            # late older version
        (key, "0030", None, 5),                                                      # delete alone
        (key, "0040", "", 1), (key, "0040", "", 1),                                  # repeated empty value
    ])
    assert live_map(cells.scan_cells(df)) == {(key, "0010"): "03", (key, "0020"): "05", (key, "0040"): ""}


def test_row_export_wins_ties_and_never_removes_a_cell(spark):
    key = "00000169A3A100"
    data = versions(spark, [(key, "0000", "01", 10), (key, "0010", "02", 10)])
    rows = spark.createDataFrame([
        (bytes.fromhex(key), [(bytes.fromhex("0000"), bytes.fromhex("09"), at(10))]),
        (bytes.fromhex(key), [(bytes.fromhex("0000"), bytes.fromhex("09"), at(10))]),   # repeated record
        (bytes.fromhex("00000269A3A100"), []),
    ], exports.ROW_CELLS_SCHEMA)
    merged = live_map(cells.merge_exports(data, rows))
    assert merged == {(key, "0000"): "09", (key, "0010"): "02"}


def test_unknown_metric_fails_and_unknown_tags_widen_with_a_warning(spark, small_dir):
    cells_df, uids = jobs.data_cells(spark, small_dir), jobs.uids(spark, small_dir)
    with pytest.raises(UnknownMetricError):
        series.query_series(cells_df, uids, "SYS.CPU.USER")
    with pytest.warns(UserWarning, match="colour"):
        widened = series.query_series(cells_df, uids, "sys.cpu.user", {"colour": "blue"})
    whole = series.query_series(cells_df, uids, "sys.cpu.user", "*")
    assert sorted(widened.collect()) == sorted(whole.collect())
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert series.query_series(cells_df, uids, "sys.cpu.user", {"colour": "blue"},
                                   on_unknown_tag="empty").count() == 0


def test_series_query_plan_prunes_the_scan_and_stays_in_the_jvm(spark, small_dir):
    df = jobs.edge_latency(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = plan[plan.index("PushedFilters: ["):].split("\n", 1)[0]
    for expected in ("EqualTo(family,t)", "GreaterThanOrEqual(row_key,", "LessThan(row_key,"):
        assert expected in pushed
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.split("\n\n")[0].count("Exchange") == 1


def test_top_metric_uid_has_no_upper_key_bound(spark, data_root):
    # The metric with UID FFFFFF: its key range has no end.  Its cells start at sf0.1.
    tables = f"{data_root}/sf0.1"
    got = spark_bag(jobs.metric_cells(spark, tables, metric="zz.sentinel.last"))
    want = duckdb_bag(duckdb_over(tables), jobs_sql.metric_cells_sql("zz.sentinel.last"))
    assert sum(want.values()) > 0 and got == want


def test_pairs_need_not_be_adjacent_and_high_bytes_compare_unsigned(spark, data_root):
    tables = f"{data_root}/sf0.01"
    cells_df, uids = jobs.data_cells(spark, tables), jobs.uids(spark, tables)
    con = duckdb_over(tables)
    for metric, tags in [("lb.req.latency_ms", {"host": "lb-edge-01", "svc": "gateway"}),
                         ("lb.req.latency_ms", {"dc": "dc-a1"}),
                         ("sys.mem.used", {"dc": "dc-b2"}), ("sys.cpu.user", {"dc": "dc-a2"})]:
        got = spark_bag(series.query_series(cells_df, uids, metric, tags))
        want = duckdb_bag(con, jobs_sql.series_points_sql(metric, tags))
        assert sum(want.values()) > 0 and got == want, (metric, tags)


def test_unknown_tag_can_be_an_error(spark, small_dir):
    with pytest.raises(InvalidTagError):
        series.query_series(jobs.data_cells(spark, small_dir), jobs.uids(spark, small_dir),
                            "sys.cpu.user", {"colour": "blue"}, on_unknown_tag="error")


def test_key_sorted_copy_answers_requests_alike(spark, small_dir, out_dir):
    cells_df, uids = jobs.data_cells(spark, small_dir), jobs.uids(spark, small_dir)
    copy = exports.key_sorted_export(cells_df, out_dir, partitions=4, row_group_bytes=1 << 16)
    keys = [bytes(r["row_key"]) for r in copy.select("row_key").collect()]
    assert len(keys) == cells_df.count()
    args = ("lb.req.latency_ms", {"host": "lb-edge-01"}, "2026-03-04T00:30:00", "2026-03-05T00:00:00")
    assert spark_bag(series.query_series(copy, uids, *args)) == spark_bag(series.query_series(cells_df, uids, *args))
