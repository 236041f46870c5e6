"""Byte-level decoding against hand-written cells and Python's ``struct``."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesframe.functions import binary, keys
from seriesframe.operators import decode
from seriesframe.functions.timetext import request_date_ms

CELL = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("cell_ts", T.TimestampType()),
])


def cells(spark, rows):
    return spark.createDataFrame([(bytes.fromhex(k), bytes.fromhex(q), None if v is None else bytes.fromhex(v), None)
                                  for k, q, v in rows], CELL)


def same_float(a, b):
    return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


def test_float32_matches_struct_on_random_and_special_patterns(spark):
    rng = random.Random(7)
    patterns = [0, 0x80000000, 1, 0x807FFFFF, 0x7F800000, 0xFF800000, 0x7FC00000, 0xFFFFFFFF,
                0x3F800000, 0x00800000, 0x7F7FFFFF] + [rng.getrandbits(32) for _ in range(2000)]
    df = spark.createDataFrame([(struct.pack(">I", p),) for p in patterns], "b binary")
    got = [r[0] for r in df.select(binary.float32_value("b")).collect()]
    for p, g in zip(patterns, got):
        assert same_float(g, struct.unpack(">f", struct.pack(">I", p))[0]), hex(p)


def test_float64_matches_struct(spark):
    rng = random.Random(11)
    patterns = [0, 1 << 63, 1, 0x7FF0000000000000, 0xFFF0000000000000, 0x7FF8000000000000,
                0x000FFFFFFFFFFFFF] + [rng.getrandbits(64) for _ in range(2000)]
    df = spark.createDataFrame([(struct.pack(">Q", p),) for p in patterns], "b binary")
    got = [r[0] for r in df.select(binary.float64_value("b")).collect()]
    for p, g in zip(patterns, got):
        assert same_float(g, struct.unpack(">d", struct.pack(">Q", p))[0]), hex(p)


def test_signed_integers_of_every_width(spark):
    rng = random.Random(3)
    samples = []
    for fmt in (">b", ">h", ">i", ">q"):
        bits = struct.calcsize(fmt) * 8
        for n in [-(2 ** (bits - 1)), -1, 0, 1, 2 ** (bits - 1) - 1] + [
                rng.randrange(-(2 ** (bits - 1)), 2 ** (bits - 1)) for _ in range(200)]:
            samples.append((struct.pack(fmt, n), n))
    df = spark.createDataFrame([(b,) for b, _ in samples], "b binary")
    got = [r[0] for r in df.select(binary.signed_int("b")).collect()]
    assert got == [n for _, n in samples]
    odd = spark.createDataFrame([(b"\x00\x01\x02",)], "b binary")
    assert odd.select(binary.signed_int("b")).first()[0] is None


def test_row_key_fields_and_unsigned_base_time(spark):
    df = cells(spark, [
        ("FFFFFF" + "FFFFFFFF" + "000001000002" + "800001FF0003", "0000", "01"),
        ("000001" + "69A3A100", "0000", "01"),          # no tag pairs
        ("000001" + "69A3A1", "0000", "01"),            # too short
        ("000001" + "69A3A100" + "0000010000", "0000", "01"),  # partial pair
    ])
    rows = decode.decode_row_keys(df).collect()
    assert len(rows) == 2
    by_key = {bytes(r["row_key"]).hex().upper(): r for r in rows}
    wide = by_key["FFFFFFFFFFFFFF000001000002800001FF0003"]
    assert wide["base_ts"] == 2**32 - 1
    assert [bytes(p).hex().upper() for p in wide["tag_pairs"]] == ["000001000002", "800001FF0003"]
    assert by_key["00000169A3A100"]["tag_pairs"] == []


def test_qualifier_offsets_and_flags(spark):
    df = cells(spark, [
        ("00000169A3A100", "FFF7", "01"),        # 4095 s, flags 7
        ("00000169A3A100", "0010", "01"),        # 1 s, flags 0
        ("00000169A3A100", "F001770B", "01"),    # 1500 ms, flags 11
        ("00000169A3A100", "FFFFFFC0", "01"),    # largest ms offset
        ("00000169A3A100", "00100020", "0101"),  # two joined second qualifiers
        ("00000169A3A100", "010203", "7B7D"),    # annotation
    ])
    sec = {bytes(r["qualifier"]).hex().upper(): (r["offset_ms"], r["flags"])
           for r in decode.decode_second_offsets(df).collect()}
    assert sec == {"FFF7": (4095000, 7), "0010": (1000, 0)}
    ms = {bytes(r["qualifier"]).hex().upper(): (r["offset_ms"], r["flags"])
          for r in decode.decode_milli_offsets(df).collect()}
    assert ms == {"F001770B": (1500, 11), "FFFFFFC0": (4194303, 0)}
    bad = {bytes(r["qualifier"]).hex().upper() for r in decode.malformed_cells(df).collect()}
    assert bad == {"00100020", "010203"}


def test_length_typing_reads_one_byte_unsigned_and_four_bytes_as_float(spark):
    df = cells(spark, [
        ("00000169A3A100", "0000", "FF"),
        ("00000169A3A100", "0010", "3FC00000"),
        ("00000169A3A100", "0020", "0000002A"),  # an integer cell, still read as a float
        ("00000169A3A100", "0030", "FED4"),
        ("00000169A3A100", "0040", ""),
    ])
    pts = sorted((r["ts_ms"], r["value"]) for r in decode.decode_series_values(df).collect())
    base = 0x69A3A100 * 1000
    assert pts == [(base, 255.0), (base + 1000, 1.5), (base + 2000, struct.unpack(">f", bytes.fromhex("0000002A"))[0])]
    assert decode.malformed_cells(df).count() == 2


def test_flag_typing_uses_flags_and_checks_lengths(spark):
    df = cells(spark, [
        ("00000169A3A100", "0000", "FF"),                # int, 1 byte: -1
        ("00000169A3A100", "0011", "FED4"),              # int, 2 bytes: -300
        ("00000169A3A100", "002B", "3FC00000"),          # float, 4 bytes
        ("00000169A3A100", "003F", "3FF8000000000000"),  # float, 8 bytes
        ("00000169A3A100", "0041", "01"),                # flags say 2 bytes, value has 1
        ("00000169A3A100", "0052", "010203"),            # 3-byte integer
    ])
    got = sorted(r[0] for r in df.where(decode.value_is_well_formed("flags"))
                 .select(decode.point_value("flags")).collect())
    assert got == [-300.0, -1.0, 1.5, 1.5]


def test_request_dates_are_strict_utc(spark):
    df = spark.createDataFrame([("0403202600:30",), ("3102202600:00",), ("0403202624:00",),
                                ("0403202600:30\n",), ("2026-03-04",), (" *",)], "s string")
    got = [r[0] for r in df.select(request_date_ms("s")).collect()]
    assert got == [1772584200000, None, None, None, None, None]


def test_key_ranges_cover_late_points_and_clamp():
    uid = bytes.fromhex("000001")
    low, high = keys.metric_key_range(uid, 1772584200000, 1772668800000)
    first = struct.unpack(">I", low[3:])[0]
    assert first * 1000 <= 1772584200000 - keys.MAX_OFFSET_MS
    assert high == uid + struct.pack(">I", 1772668800)
    assert keys.metric_key_range(bytes.fromhex("FFFFFF"))[1] is None
    assert keys.next_prefix(bytes.fromhex("00FFFF")) == bytes.fromhex("01")


def test_malformed_cells_can_be_an_error(spark):
    import pytest
    from seriesframe.errors import MalformedCellsError
    uids = spark.createDataFrame([], "kind string, name string, uid binary")
    df = cells(spark, [("00000169A3A100", "0000", "01"), ("00000169A3A100", "0010", "0101")])
    with pytest.raises(MalformedCellsError, match="00000169A3A100/0010"):
        decode.decode_points(df, uids, on_malformed="error")
    assert decode.decode_points(df, uids).count() == 0


def test_trim_strips_only_low_characters_at_the_ends(spark):
    # Made-up names with tabs, a no-break space and a next-line character.
    df = spark.createDataFrame([("\t host \n",), ("\u00a0host",), ("abc \u0085",), (None,)], "s string")
    got = [r[0] for r in df.select(binary.java_trim("s")).collect()]
    assert got == ["host", "\u00a0host", "abc \u0085", None]


def test_unnamed_and_doubly_named_uids_drop_points(spark):
    from seriesframe.operators import catalog

    # Made-up dictionary: metric 000002 has two names, tag value 000009 has none.
    uids = spark.createDataFrame(
        [("metrics", "m", bytes.fromhex("000001")), ("metrics", "x", bytes.fromhex("000002")),
         ("metrics", "y", bytes.fromhex("000002")), ("tagk", "host", bytes.fromhex("000001")),
         ("tagv", "a", bytes.fromhex("000002"))], "kind string, name string, uid binary")
    df = cells(spark, [
        ("000001" "69A3A100" "000001000002", "0000", "01"),   # fully named
        ("000001" "69A3A100" "000001000009", "0000", "02"),   # unnamed tag value
        ("000002" "69A3A100" "000001000002", "0000", "03"),   # metric with two names
    ])
    got = [(r["metric"], r["tags"], r["value"]) for r in decode.decode_points(df, uids).collect()]
    assert got == [("m", {"host": "a"}, 1.0)]
    unnamed = sorted((r["kind"], bytes(r["uid"]).hex().upper(), r["cells"])
                     for r in catalog.unnamed_uids(df, uids).collect())
    assert unnamed == [("metrics", "000002", 1), ("tagv", "000009", 1)]
