"""Decoding jobs: from live binary cells to points.

Everything is column arithmetic over whole tables (see ``seriesframe.functions``).
Shape checks that depend only on the cell's identity (row key, qualifier) can run
before the live-cell aggregation; checks on the value must run after it, because
the live version decides the value.

Names are attached per *series*, not per point: the distinct series keys (metric
UID plus tag pairs) are few next to the cells, so they are decoded once, joined
with the dictionary, kept in executor storage and counted.  When the count
is within the broadcast limit the cells are joined map-side with no shuffle, so a
series holding a third of all points costs nothing extra; beyond it the join
shuffles and adaptive execution splits the hot partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesframe.config import broadcast_row_limit, has_at_most, materialize
from seriesframe.errors import MalformedCellsError
from seriesframe.functions.binary import (
    col_of,
    float32_from_bits,
    float32_value,
    float64_from_bits,
    float64_value,
    raw_long,
    signed_from_bits,
    signed_int,
    unsigned_int,
)
from seriesframe.functions.keys import (
    cell_ts_ms,
    key_base_ts,
    key_is_well_formed,
    key_metric_uid,
    key_series,
    key_tag_pairs,
    milli_flags,
    milli_offset_ms,
    qualifier_is_millis,
    qualifier_is_seconds,
    qualifier_is_well_formed,
    second_flags,
    second_offset_ms,
    series_metric_uid,
    series_tag_pairs,
    type_flags,
)
from seriesframe.sources.dictionary import named_uids

TYPINGS = ("length", "flags")
# How many malformed cells a MalformedCellsError names.
SHOWN_MALFORMED = 20


# ---------------------------------------------------------------------------
# Row keys, offsets and raw values
# ---------------------------------------------------------------------------

def decode_row_keys(cells: DataFrame) -> DataFrame:
    """Every distinct well-formed row key split into ``metric_uid, base_ts, tag_pairs``.

    Keys shorter than 7 bytes or with a partial tag pair are left out.  ``base_ts`` is
    unsigned, so keys dated 2038 or later stay positive.  Keys repeat once per cell, so
    the distinct has a large map-side reduction before it shuffles.
    """
    keys = cells.select("row_key").distinct().where(key_is_well_formed("row_key"))
    return keys.select(
        "row_key",
        key_metric_uid("row_key").alias("metric_uid"),
        key_base_ts("row_key").alias("base_ts"),
        key_tag_pairs("row_key").alias("tag_pairs"),
    )


def decode_second_offsets(cells: DataFrame) -> DataFrame:
    """Cells with 2-byte qualifiers, with ``offset_ms = (q >> 4) * 1000`` and ``flags = q & 15``."""
    return cells.where(qualifier_is_seconds("qualifier")).select(
        "row_key", "qualifier",
        second_offset_ms("qualifier").alias("offset_ms"),
        second_flags("qualifier").alias("flags"),
    )


def decode_milli_offsets(cells: DataFrame) -> DataFrame:
    """Cells with 4-byte qualifiers starting with hex F, with the 22-bit millisecond
    offset ``(q >> 6) & 4194303`` and ``flags = q & 63``.  Other 4-byte qualifiers, such
    as two joined 2-byte qualifiers, are left out."""
    return cells.where(qualifier_is_millis("qualifier")).select(
        "row_key", "qualifier",
        milli_offset_ms("qualifier").alias("offset_ms"),
        milli_flags("qualifier").alias("flags"),
    )


def decode_int_values(cells: DataFrame) -> DataFrame:
    """Cells with 1-byte values, read as unsigned 0-255 (``FF`` is 255), as ``num DOUBLE``."""
    return cells.where(F.length("value") == 1).select(
        "row_key", "qualifier", unsigned_int("value").cast("double").alias("num"))


def decode_float_values(cells: DataFrame) -> DataFrame:
    """Cells with 4-byte values, read as big-endian single floats widened to double.
    Flags are not read, so a 4-byte integer is read as a float too."""
    return cells.where(F.length("value") == 4).select(
        "row_key", "qualifier", float32_value("value").alias("num"))


# ---------------------------------------------------------------------------
# Point values under the two typings
# ---------------------------------------------------------------------------

def length_typed_value(value: Column | str = "value") -> Column:
    """Value chosen by length: 1 byte unsigned integer, 4 bytes single float; else null."""
    v = col_of(value)
    n = F.length(v)
    return F.when(n == 1, unsigned_int(v).cast("double")).when(n == 4, float32_value(v))


def flag_typed_value(qualifier: Column | str = "qualifier", value: Column | str = "value") -> Column:
    """Value chosen by the qualifier's flags: bit 3 float, bits 0-2 length minus one.

    Floats are 4 or 8 bytes, integers signed 1, 2, 4 or 8 bytes; a length that
    disagrees with the flags, or any other shape, gives null.
    """
    v = col_of(value)
    f = type_flags(qualifier)
    n = F.length(v)
    consistent = (f.bitwiseAND(7) + 1) == n
    is_float = f.bitwiseAND(8) == 8
    return F.when(
        consistent,
        F.when(is_float & (n == 4), float32_value(v))
        .when(is_float & (n == 8), float64_value(v))
        .when(~is_float & n.isin(1, 2, 4, 8), signed_int(v).cast("double")),
    )


def value_is_well_formed(typing: str = "length") -> Column:
    if typing == "length":
        return F.length("value").isin(1, 4)
    if typing == "flags":
        return flag_typed_value("qualifier", "value").isNotNull()
    raise ValueError(f"typing must be one of {TYPINGS}, not {typing!r}")


def point_value(typing: str = "length") -> Column:
    if typing == "length":
        return length_typed_value("value")
    if typing == "flags":
        return flag_typed_value("qualifier", "value")
    raise ValueError(f"typing must be one of {TYPINGS}, not {typing!r}")


def identity_is_well_formed() -> Column:
    """The checks that depend only on the cell: key layout and qualifier shape."""
    return key_is_well_formed("row_key") & qualifier_is_well_formed("qualifier")


def cell_is_well_formed(typing: str = "length") -> Column:
    return F.coalesce(identity_is_well_formed() & value_is_well_formed(typing), F.lit(False))


def with_decoded(cells: DataFrame, typing: str = "length") -> DataFrame:
    """Live ``cells`` with ``ok``, whether they are well-formed, and the time and value of their
    point, ``ts_ms`` and ``number``; both are null where they aren't.

    Turning bytes into integers is the costly part, so it is done once per cell in a step of
    its own, and everything else is arithmetic on the result.
    """
    if typing not in TYPINGS:
        raise ValueError(f"typing must be one of {TYPINGS}, not {typing!r}")
    nq, n = F.length("qualifier"), F.length("value")
    q, bits = F.col("_q"), F.col("_bits")
    parts = cells.withColumns({
        "_q": F.when(nq.isin(2, 4), unsigned_int("qualifier")),
        "_bits": F.when(n.between(1, 8), raw_long("value"))})
    if typing == "length":
        readable = n.isin(1, 4)
        number = F.when(n == 1, bits.cast("double")).otherwise(float32_from_bits(bits))
    else:
        is_float = q.bitwiseAND(8) == 8
        readable = (q.bitwiseAND(7) + 1 == n) & F.when(is_float, n.isin(4, 8)).otherwise(n.isin(1, 2, 4, 8))
        number = (F.when(is_float & (n == 4), float32_from_bits(bits)).when(is_float, float64_from_bits(bits))
                  .otherwise(signed_from_bits(bits, n).cast("double")))
    in_seconds = nq == 2
    in_millis = (nq == 4) & (F.shiftright(q, 28) == 15)
    offset = F.when(in_seconds, F.shiftright(q, 4) * 1000).otherwise(F.shiftright(q, 6).bitwiseAND(4194303))
    ok = key_is_well_formed("row_key") & (in_seconds | in_millis) & readable
    parts = parts.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return parts.withColumns({
        "ts_ms": F.when(F.col("ok"), key_base_ts("row_key") * 1000 + offset),
        "number": F.when(F.col("ok"), number)}).drop("_q", "_bits")


def with_point(cells: DataFrame, typing: str = "length") -> DataFrame:
    """Well-formed cells with ``ts_ms`` and ``value`` added."""
    return with_decoded(cells, typing).where("ok").withColumn("value", F.col("number")).drop("ok", "number")


def decode_series_values(cells: DataFrame, typing: str = "length") -> DataFrame:
    """Bare ``ts_ms, value`` of every well-formed live cell, with no names looked up;
    different series sharing a time give separate rows."""
    return with_point(cells, typing).select("ts_ms", "value")


def malformed_cells(cells: DataFrame, typing: str = "length") -> DataFrame:
    """Live cells that cannot be decoded for their shape: a bad key layout, a qualifier
    that is neither 2 bytes nor 4 bytes starting with F (compacted and annotation
    cells), or a value of the wrong length (empty, 2 or 8 bytes under length typing)."""
    return cells.where(~cell_is_well_formed(typing))


# ---------------------------------------------------------------------------
# Names
# ---------------------------------------------------------------------------

def series_keys(cells: DataFrame) -> DataFrame:
    """Distinct series keys (row key without base time) of well-formed keys."""
    return (
        cells.select("row_key").where(key_is_well_formed("row_key"))
        .select(key_series("row_key").alias("series_key")).distinct()
    )


def series_names(keys: DataFrame, uids: DataFrame) -> DataFrame:
    """``series_key, metric, tags`` for each series whose every UID has exactly one name.

    ``keys`` has a ``series_key`` column.  A series with a UID that no entry of its
    kind holds, or that several do, is left out; so is one whose tag keys repeat, as
    it has no map form.

    Each key is split into its UID roles (the metric, then tag key and tag value of
    each pair) and joined once with the named dictionary on ``(kind, uid)``; the
    names are then gathered back per series, in pair order.
    """
    names = named_uids(uids).select("kind", "uid", F.col("name").alias("_name"))
    metric_role = F.struct(F.lit(-1).alias("pos"), F.lit("metrics").alias("kind"),
                           series_metric_uid("series_key").alias("uid"))
    pairs = series_tag_pairs("series_key")
    roles = keys.select("series_key", F.explode(F.concat(
        F.array(metric_role),
        F.transform(pairs, lambda p, i: F.struct(i.alias("pos"), F.lit("tagk").alias("kind"),
                                                 p.substr(1, 3).alias("uid"))),
        F.transform(pairs, lambda p, i: F.struct(i.alias("pos"), F.lit("tagv").alias("kind"),
                                                 p.substr(4, 3).alias("uid"))),
    )).alias("role")).select("series_key", "role.pos", "role.kind", "role.uid")
    named = roles.join(names, ["kind", "uid"], "left")

    def names_of(kind: str):
        return F.transform(
            F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("pos", "_name")))),
            lambda e: e["_name"])

    grouped = named.groupBy("series_key").agg(
        F.max(F.when(F.col("kind") == "metrics", F.col("_name"))).alias("metric"),
        F.count("*").alias("_roles"),
        F.count("_name").alias("_named"),
        names_of("tagk").alias("_keys"),
        names_of("tagv").alias("_values"),
    )
    return (
        grouped
        .where((F.col("_roles") == F.col("_named"))
               & (F.size("_keys") == F.size(F.array_distinct("_keys"))))
        .select("series_key", "metric", F.map_from_arrays("_keys", "_values").alias("tags"))
    )


def prepared_series_names(cells: DataFrame, uids: DataFrame) -> tuple[DataFrame, bool]:
    """Series names for the keys of ``cells``, and whether they are few enough to
    broadcast.  They are written to the shared folder once per call, so a later call
    in the same session sees files that arrived in between."""
    names = materialize(series_names(series_keys(cells), uids))
    small = has_at_most(names, broadcast_row_limit(cells.sparkSession))
    return names, small


def attach_names(points: DataFrame, names: DataFrame, small: bool, how: str = "inner") -> DataFrame:
    """Join points to their series names on the series key."""
    side = F.broadcast(names) if small else names
    return points.withColumn("series_key", key_series("row_key")).join(side, "series_key", how)


MALFORMED_POLICIES = ("drop", "error")


def decode_points(cells: DataFrame, uids: DataFrame, typing: str = "length",
                  key_source: DataFrame | None = None, on_malformed: str = "drop") -> DataFrame:
    """Named points ``metric, tags, ts_ms, value`` of every well-formed live cell whose
    UIDs each have exactly one name.  Points sharing a series and time all stay.

    ``key_source`` is the table whose row keys are scanned for series (default
    ``cells``); passing the raw export avoids computing live cells twice.
    Malformed cells are left out (see :func:`malformed_cells` to list them);
    ``on_malformed='error'`` raises :class:`MalformedCellsError` instead when there is
    any, at the cost of one extra pass.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    if on_malformed == "error":
        bad = malformed_cells(cells, typing)
        total = bad.count()
        if total:
            raise MalformedCellsError([(bytes(r["row_key"]).hex().upper(), bytes(r["qualifier"]).hex().upper())
                                       for r in bad.limit(SHOWN_MALFORMED).collect()], total)
    names, small = prepared_series_names(key_source if key_source is not None else cells, uids)
    return attach_names(with_point(cells, typing), names, small).select(
        "metric", "tags", "ts_ms", "value")
