"""The main request: points of one metric whose series carry given tags, in a time range.

One small, bounded dictionary read turns the metric and tag names into UIDs; those
become binary literals, so the data scan receives a row-key range as a pushed
Parquet filter and tests tags on the rows the range has cut.  Every test depends
only on a cell's identity (row key and qualifier), so all of them, the exact time
test included, run before the live-cell aggregation and only the matching versions
are shuffled.  The plan has that one shuffle and no Python.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesframe.errors import InvalidTagError, UnknownMetricError
from seriesframe.functions.keys import (
    cell_ts_ms,
    has_all_pairs,
    key_in_range,
    key_tag_pairs,
    metric_key_range,
)
from seriesframe.functions.timetext import OPEN_BOUND, to_epoch_ms, utc_day
from seriesframe.operators.decode import decode_series_values, identity_is_well_formed
from seriesframe.sources.cells import live_cells
from seriesframe.sources.dictionary import name_bytes
from seriesframe.sources.exports import data_versions

UNKNOWN_TAG_POLICIES = ("warn", "error", "empty")

# Characters stripped from both ends of tag keys and values: U+0000 to U+0020.
_TRIMMED = "".join(chr(i) for i in range(0x21))


def trim_name(text: str) -> str:
    """Strip characters at or below U+0020 from both ends, as tag names are compared."""
    return text.strip(_TRIMMED)


@dataclass(frozen=True)
class ResolvedRequest:
    """A series request with names replaced by UIDs."""

    metric: str
    metric_uid: bytes
    pairs: list[bytes] = field(default_factory=list)
    tags: dict[str, str] = field(default_factory=dict)
    dropped: dict[str, str] = field(default_factory=dict)
    start_ms: int | None = None
    end_ms: int | None = None
    empty: bool = False


def normalise_tags(tags) -> dict[str, str]:
    """Tags as a dict of trimmed names; ``None``, ``{}`` and ``'*'`` mean no tag filter.

    Later keys win when trimming makes two keys equal.
    """
    if tags is None or (isinstance(tags, str) and tags.strip() == OPEN_BOUND):
        return {}
    if isinstance(tags, str):
        raise InvalidTagError("tags must be a mapping of tag key to tag value, or '*'")
    out: dict[str, str] = {}
    for k, v in dict(tags).items():
        if k is None or v is None:
            raise InvalidTagError(f"tag key and value must not be null: {k!r}->{v!r}")
        out[trim_name(str(k))] = trim_name(str(v))
    return out


def resolve_request(uids: DataFrame, metric: str, tags=None, start=None, end=None,
                    on_unknown_tag: str = "warn") -> ResolvedRequest:
    """Look the metric and tag names up in one dictionary read of at most ``1 + 2 * len(tags)`` rows.

    An unknown metric raises :class:`UnknownMetricError`.  A tag whose key or value is
    unknown is dropped with a warning (``on_unknown_tag='warn'``), which widens the
    request; ``'error'`` raises instead and ``'empty'`` makes the result empty.
    """
    if on_unknown_tag not in UNKNOWN_TAG_POLICIES:
        raise ValueError(f"on_unknown_tag must be one of {UNKNOWN_TAG_POLICIES}")
    wanted = normalise_tags(tags)
    cond = (F.col("kind") == "metrics") & (F.col("name") == F.lit(metric))
    if wanted:
        cond = cond | ((F.col("kind") == "tagk") & F.col("name").isin(list(wanted)))
        cond = cond | ((F.col("kind") == "tagv") & F.col("name").isin(list(wanted.values())))
    if "name_key" in uids.columns:
        # The same names as stored bytes: this test reaches the dictionary scan.
        names = {metric, *wanted, *wanted.values()}
        cond = F.col("name_key").isin(*[name_bytes(n) for n in sorted(names)]) & cond
    found: dict[tuple[str, str], bytes] = {}
    for row in uids.where(cond).select("kind", "name", "uid").collect():
        found[(row["kind"], row["name"])] = bytes(row["uid"])
    if ("metrics", metric) not in found:
        raise UnknownMetricError(metric)
    pairs: list[bytes] = []
    kept: dict[str, str] = {}
    dropped: dict[str, str] = {}
    for k, v in wanted.items():
        ku, vu = found.get(("tagk", k)), found.get(("tagv", v))
        if ku is None or vu is None:
            dropped[k] = v
        else:
            pairs.append(ku + vu)
            kept[k] = v
    if dropped:
        if on_unknown_tag == "error":
            raise InvalidTagError(f"unknown tag pairs: {dropped!r}")
        if on_unknown_tag == "warn":
            for k, v in dropped.items():
                warnings.warn(f"dropping unknown tag pair {k!r}->{v!r}; the filter is widened",
                              stacklevel=3)
    return ResolvedRequest(
        metric=metric, metric_uid=found[("metrics", metric)], pairs=sorted(pairs),
        tags=kept, dropped=dropped, start_ms=to_epoch_ms(start), end_ms=to_epoch_ms(end),
        empty=bool(dropped) and on_unknown_tag == "empty",
    )


def resolve_pairs(uids: DataFrame, pairs, warn: bool = True) -> list[bytes]:
    """The 6-byte UID pairs of ``(tag key, tag value)`` names, in one dictionary read of
    at most ``2 * len(pairs)`` entries.  Names are trimmed; a pair whose key or value
    is unknown is dropped, with a warning when ``warn``.  Keys may repeat, as in a
    filter that accepts any of several values."""
    wanted = [(trim_name(str(k)), trim_name(str(v))) for k, v in pairs]
    if not wanted:
        return []
    names = sorted({n for pair in wanted for n in pair})
    cond = F.col("name_key").isin(*[name_bytes(n) for n in names]) if "name_key" in uids.columns else F.lit(True)
    cond = cond & (((F.col("kind") == "tagk") & F.col("name").isin([k for k, _ in wanted]))
                   | ((F.col("kind") == "tagv") & F.col("name").isin([v for _, v in wanted])))
    found = {(r["kind"], r["name"]): bytes(r["uid"])
             for r in uids.where(cond).select("kind", "name", "uid").collect()}
    out = []
    for k, v in wanted:
        ku, vu = found.get(("tagk", k)), found.get(("tagv", v))
        if ku is None or vu is None:
            if warn:
                warnings.warn(f"dropping unknown tag pair {k!r}->{v!r}", stacklevel=2)
            continue
        out.append(ku + vu)
    return sorted(set(out))


def request_filter(req: ResolvedRequest) -> Column:
    """True for cells that can answer ``req``: key range first (pushed to the scan), then
    well-formed identity, tags and the exact point-time range."""
    low, high = metric_key_range(req.metric_uid, req.start_ms, req.end_ms)
    cond = key_in_range("row_key", low, high) & identity_is_well_formed()
    if req.pairs:
        cond = cond & has_all_pairs(key_tag_pairs("row_key"), req.pairs)
    ts = cell_ts_ms("row_key", "qualifier")
    if req.start_ms is not None:
        cond = cond & (ts >= F.lit(req.start_ms))
    if req.end_ms is not None:
        cond = cond & (ts < F.lit(req.end_ms))
    if req.empty:
        cond = F.lit(False)
    return cond


def request_versions(versions: DataFrame, req: ResolvedRequest) -> DataFrame:
    """The versions of every cell that can answer ``req``."""
    return versions.where(request_filter(req))


def query_series(data_cells: DataFrame, uids: DataFrame, metric: str, tags=None,
                 start=None, end=None, on_unknown_tag: str = "warn",
                 typing: str = "length") -> DataFrame:
    """Points ``ts_ms, value`` of ``metric`` whose series carry every requested tag, with
    ``start <= ts_ms < end`` on the point's own time.

    ``data_cells`` is the raw cell export (family ``t`` is selected here); ``uids`` the
    dictionary of :func:`seriesframe.sources.dictionary.scan_uid_table`.  Bounds are
    epoch ms, datetimes (naive means UTC), ISO text, or None / ``'*'`` for open.
    Series identity is not returned: equal times from different series give
    separate rows.
    """
    req = resolve_request(uids, metric, tags, start, end, on_unknown_tag)
    return query_resolved(data_cells, req, typing)


def query_resolved(data_cells: DataFrame, req: ResolvedRequest, typing: str = "length") -> DataFrame:
    candidates = request_versions(data_versions(data_cells), req)
    return decode_series_values(live_cells(candidates), typing)


def query_points(points: DataFrame, uids: DataFrame, metric: str, tags=None, start=None,
                 end=None, on_unknown_tag: str = "warn") -> DataFrame:
    """The same request answered from a decoded points table (``metric, tags, ts_ms, value``,
    optionally partitioned by ``day``): metric equality, ``tags[k] == v`` for each known
    pair, the time range on ``ts_ms``, and day-partition pruning when the table has one."""
    req = resolve_request(uids, metric, tags, start, end, on_unknown_tag)
    cond = F.col("metric") == F.lit(metric)
    for k, v in req.tags.items():
        cond = cond & (F.col("tags").getItem(k) == F.lit(v))
    if req.start_ms is not None:
        cond = cond & (F.col("ts_ms") >= F.lit(req.start_ms))
    if req.end_ms is not None:
        cond = cond & (F.col("ts_ms") < F.lit(req.end_ms))
    if "day" in points.columns:
        if req.start_ms is not None:
            cond = cond & (F.col("day") >= utc_day(F.lit(req.start_ms)))
        if req.end_ms is not None:
            cond = cond & (F.col("day") <= utc_day(F.lit(req.end_ms - 1)))
    if req.empty:
        cond = F.lit(False)
    return points.where(cond).select("ts_ms", "value")
