"""Files that arrive between two calls of one session, request tables with many errors, and
result folders read by others."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from seriesframe import jobs
from seriesframe.errors import FolderInUseError
from seriesframe.sources import exports, sinks

WRITTEN = dt.datetime(2026, 3, 1)


def put(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def add_series(spark, tables, number, host):
    """Made-up export files: one more host, and one point of it."""
    uid = number.to_bytes(3, "big")
    names = [(b"m", b"metrics", bytes(2) + b"\x01"), (b"host", b"tagk", bytes(2) + b"\x01"),
             (host.encode(), b"tagv", uid)]
    put(spark, [(n, "id", k, u) for n, k, u in (names if number == 2 else names[2:])],
        exports.UID_CELLS_SCHEMA, f"{tables}/uid_cells.parquet")
    key = bytes.fromhex("000001" "69A38000" "000001") + uid
    put(spark, [(key, "t", b"\x00\x10", b"\x07", WRITTEN)], exports.DATA_CELLS_SCHEMA, f"{tables}/data_cells.parquet")


def test_points_table_follows_files_replaced_under_their_name(spark, out_dir):
    tables = f"{out_dir}/my tables"
    os.mkdir(tables)
    for number, host in ((2, "old"), (2, "new")):
        add_series(spark, f"{out_dir}/{host}", number, host)
        for name in ("data_cells.parquet", "uid_cells.parquet"):
            part, = glob.glob(f"{out_dir}/{host}/{name}/part-*")
            shutil.copyfile(part, f"{tables}/{name}")
        assert [r.tags for r in jobs.stored_points(spark, tables).collect()] == [{"host": host}]
    runs = sorted(os.listdir(jobs.output_dir(spark, "points_by_source")))
    jobs.stored_points(spark, tables)
    assert sorted(os.listdir(jobs.output_dir(spark, "points_by_source"))) == runs


def test_a_result_folder_is_plain_parquet_and_never_replaced(spark, out_dir):
    rows = spark.createDataFrame([(1, 1.0), (1, 1.0)], "ts_ms long, value double")
    returned = sinks.write_result(rows, out_dir)  # an empty folder
    plain = spark.read.parquet(out_dir)
    assert plain.columns == rows.columns and plain.count() == returned.count() == 2
    with pytest.raises(FolderInUseError):
        sinks.write_result(rows, out_dir)
    assert spark.read.parquet(out_dir).count() == 2


def test_a_stopped_export_is_not_read(spark, small_dir, out_dir):
    whole = jobs.stored_points(spark, small_dir).count()
    folder = jobs.output_dir(spark, "points_by_source")
    for table in glob.glob(f"{folder}/*/0/_SUCCESS"):
        os.rename(table, f"{table}-not")  # as if the write had been stopped before its end
    assert jobs.stored_points(spark, small_dir).count() == whole > 0
    assert glob.glob(f"{folder}/*/1/_SUCCESS")
