"""Row keys, qualifiers and cell times of the data table.

Layout of a stored row key (all numbers big-endian)::

    metric UID (3 bytes) | base time (4 bytes, unsigned epoch seconds) | tag pairs (6 bytes each)

A tag pair is the tag-key UID (3 bytes) followed by the tag-value UID (3 bytes).
A qualifier is either 2 bytes, ``offset seconds (12 bits) | flags (4 bits)``, or
4 bytes, ``nibble F | offset milliseconds (22 bits) | 2 zero bits | flags (4 bits)``.

The column expressions work on BINARY columns and stay in generated code.  The
plain-Python helpers at the bottom build literal byte strings for key ranges,
which Spark pushes down to the Parquet reader as binary comparisons.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesframe.functions.binary import col_of, unsigned_int

UID_BYTES = 3
BASE_TS_BYTES = 4
KEY_PREFIX_BYTES = UID_BYTES + BASE_TS_BYTES
PAIR_BYTES = 2 * UID_BYTES

# Largest offset a qualifier can encode: 4095 s in the 2-byte form, 4194303 ms in the
# 4-byte form.  A stored row therefore holds points up to this far past its base time.
MAX_OFFSET_MS = 4_194_303

MAX_UNSIGNED_32 = 2**32 - 1


# ---------------------------------------------------------------------------
# Row keys
# ---------------------------------------------------------------------------

def key_is_well_formed(row_key: Column | str = "row_key") -> Column:
    """True when the key has a metric UID, a base time and whole 6-byte tag pairs."""
    k = col_of(row_key)
    n = F.length(k)
    return (n >= KEY_PREFIX_BYTES) & (((n - KEY_PREFIX_BYTES) % PAIR_BYTES) == 0)


def key_metric_uid(row_key: Column | str = "row_key") -> Column:
    return col_of(row_key).substr(F.lit(1), F.lit(UID_BYTES))


def key_base_ts(row_key: Column | str = "row_key") -> Column:
    """Base time in unsigned epoch seconds, so keys dated 2038 or later stay positive."""
    return unsigned_int(col_of(row_key).substr(F.lit(UID_BYTES + 1), F.lit(BASE_TS_BYTES)))


def key_pair_count(row_key: Column | str = "row_key") -> Column:
    k = col_of(row_key)
    return F.floor((F.length(k) - KEY_PREFIX_BYTES) / PAIR_BYTES).cast("int")


def key_tag_pairs(row_key: Column | str = "row_key") -> Column:
    """Array of the key's 6-byte tag pairs, in key order; empty when there are none.

    ``sequence(0, -1)`` is ``[0, -1]`` rather than empty, hence the guard.
    """
    k = col_of(row_key)
    n = key_pair_count(k)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: k.substr(i * PAIR_BYTES + KEY_PREFIX_BYTES + 1, F.lit(PAIR_BYTES)),
        ),
    ).otherwise(F.array().cast("array<binary>"))


def key_series(row_key: Column | str = "row_key") -> Column:
    """The series part of a key: metric UID and tag pairs, without the base time."""
    k = col_of(row_key)
    return F.concat(
        k.substr(F.lit(1), F.lit(UID_BYTES)),
        k.substr(F.lit(KEY_PREFIX_BYTES + 1), F.length(k) - KEY_PREFIX_BYTES),
    )


def series_metric_uid(series_key: Column | str = "series_key") -> Column:
    return col_of(series_key).substr(F.lit(1), F.lit(UID_BYTES))


def series_tag_pairs(series_key: Column | str = "series_key") -> Column:
    """Tag pairs of a series key (a row key without its base time)."""
    s = col_of(series_key)
    n = F.floor((F.length(s) - UID_BYTES) / PAIR_BYTES).cast("int")
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: s.substr(i * PAIR_BYTES + UID_BYTES + 1, F.lit(PAIR_BYTES)),
        ),
    ).otherwise(F.array().cast("array<binary>"))


# ---------------------------------------------------------------------------
# Qualifiers and point times
# ---------------------------------------------------------------------------

def qualifier_is_seconds(qualifier: Column | str = "qualifier") -> Column:
    return F.length(col_of(qualifier)) == 2


def qualifier_is_millis(qualifier: Column | str = "qualifier") -> Column:
    """4-byte qualifier whose first hex digit is F."""
    q = col_of(qualifier)
    return (F.length(q) == 4) & (F.hex(q).startswith("F"))


def qualifier_is_well_formed(qualifier: Column | str = "qualifier") -> Column:
    return qualifier_is_seconds(qualifier) | qualifier_is_millis(qualifier)


def second_offset_ms(qualifier: Column | str = "qualifier") -> Column:
    """(q >> 4) * 1000 for a 2-byte qualifier, else null."""
    q = col_of(qualifier)
    return F.when(F.length(q) == 2, F.shiftright(unsigned_int(q), 4) * 1000)


def second_flags(qualifier: Column | str = "qualifier") -> Column:
    q = col_of(qualifier)
    return F.when(F.length(q) == 2, unsigned_int(q).bitwiseAND(15).cast("int"))


def milli_offset_ms(qualifier: Column | str = "qualifier") -> Column:
    """(q >> 6) & 4194303 for a 4-byte qualifier, else null."""
    q = col_of(qualifier)
    return F.when(F.length(q) == 4, F.shiftright(unsigned_int(q), 6).bitwiseAND(4194303))


def milli_flags(qualifier: Column | str = "qualifier") -> Column:
    q = col_of(qualifier)
    return F.when(F.length(q) == 4, unsigned_int(q).bitwiseAND(63).cast("int"))


def offset_ms(qualifier: Column | str = "qualifier") -> Column:
    """Offset of a well-formed qualifier in milliseconds; null for other shapes."""
    q = col_of(qualifier)
    return F.when(qualifier_is_seconds(q), second_offset_ms(q)).when(
        qualifier_is_millis(q), milli_offset_ms(q)
    )


def type_flags(qualifier: Column | str = "qualifier") -> Column:
    """The low 4 bits of a qualifier: bit 3 float, bits 0-2 value length minus one."""
    q = col_of(qualifier)
    return F.when(qualifier_is_well_formed(q), unsigned_int(q).bitwiseAND(15).cast("int"))


def cell_ts_ms(row_key: Column | str = "row_key", qualifier: Column | str = "qualifier") -> Column:
    """Point time: base time * 1000 plus the qualifier's offset."""
    return key_base_ts(row_key) * 1000 + offset_ms(qualifier)


def has_all_pairs(pairs: Column, wanted: list[bytes]) -> Column:
    """True when every wanted 6-byte pair is among ``pairs``; True for an empty list."""
    cond = F.lit(True)
    for p in wanted:
        cond = cond & F.array_contains(pairs, F.lit(bytearray(p)))
    return cond


def has_any_pair(pairs: Column, wanted: list[bytes]) -> Column:
    """True when at least one wanted pair is among ``pairs``; False for an empty list."""
    cond = F.lit(False)
    for p in wanted:
        cond = cond | F.array_contains(pairs, F.lit(bytearray(p)))
    return cond


# ---------------------------------------------------------------------------
# Literal key ranges
# ---------------------------------------------------------------------------

def next_prefix(prefix: bytes) -> bytes | None:
    """Smallest byte string greater than every string starting with ``prefix``; None if none."""
    b = bytearray(prefix)
    while b:
        if b[-1] < 0xFF:
            b[-1] += 1
            return bytes(b)
        b.pop()
    return None


def base_ts_bytes(seconds: int) -> bytes:
    return struct.pack(">I", seconds)


def metric_key_range(metric_uid: bytes, start_ms: int | None = None,
                     end_ms: int | None = None,
                     max_offset_ms: int = MAX_OFFSET_MS) -> tuple[bytes, bytes | None]:
    """Half-open row-key range ``[low, high)`` covering every stored row that can hold a
    point of ``metric_uid`` with ``start_ms <= ts < end_ms``.

    The low end is moved back by the largest encodable offset, so no point is lost
    whatever the row span; the exact test on point times is applied afterwards.
    ``high`` is None when there is no upper key bound (UID ``FFFFFF``, open end).
    """
    low = metric_uid
    if start_ms is not None:
        first = (start_ms - max_offset_ms) // 1000
        if first > MAX_UNSIGNED_32:
            return metric_uid, metric_uid
        if first > 0:
            low = metric_uid + base_ts_bytes(first)
    high = next_prefix(metric_uid)
    if end_ms is not None:
        # rows with base_ts * 1000 < end_ms, that is base_ts < ceil(end_ms / 1000)
        last_excl = -(-end_ms // 1000)
        if last_excl <= 0:
            return metric_uid, metric_uid
        if last_excl <= MAX_UNSIGNED_32:
            high = metric_uid + base_ts_bytes(last_excl)
    return low, high


def base_ts_key_range(metric_uid: bytes, start_s: int | None,
                      end_s: int | None) -> tuple[bytes, bytes | None]:
    """Row-key range for rows of ``metric_uid`` with ``start_s <= base_ts < end_s``."""
    low = metric_uid
    if start_s is not None and start_s > 0:
        if start_s > MAX_UNSIGNED_32:
            return metric_uid, metric_uid
        low = metric_uid + base_ts_bytes(start_s)
    high = next_prefix(metric_uid)
    if end_s is not None:
        if end_s <= 0:
            return metric_uid, metric_uid
        if end_s <= MAX_UNSIGNED_32:
            high = metric_uid + base_ts_bytes(end_s)
    return low, high


def key_in_range(row_key: Column | str, low: bytes, high: bytes | None) -> Column:
    """``low <= row_key < high`` as binary literals, which Parquet can push down."""
    k = col_of(row_key)
    cond = k >= F.lit(bytearray(low))
    if high is not None:
        cond = cond & (k < F.lit(bytearray(high)))
    return cond
