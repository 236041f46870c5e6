"""Ready-made jobs over a folder of store exports.

Each job takes a Spark session and a folder holding the exports as Parquet
(``uid_cells``, ``data_cells``, ``row_cells``, ``series_requests``,
``tag_lookups``, each ``<name>.parquet``) and returns a DataFrame.  Jobs that
deliver output write it under the session's shared work folder
(``spark.checkpoint.dir``, see :mod:`seriesframe.config`) and return what they
wrote, read back.

Parameters default to an operations scenario over a load-balancer fleet: the
request latency of the edge host ``lb-edge-01``, its request rate, error ratio
and active connections.  Every parameter can be overridden by keyword.

Binary UIDs, keys, qualifiers and values are shown as upper-case hex text.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesframe.config import materialize, new_output_dir, output_dir
from seriesframe.functions.binary import hex_upper
from seriesframe.functions.keys import key_is_well_formed, qualifier_is_millis, qualifier_is_seconds
from seriesframe.functions.timetext import to_epoch_ms, utc_day
from seriesframe.operators import (
    align,
    baselines,
    catalog,
    compacted,
    decode,
    dictionary,
    filters,
    incidents,
    loading,
    rollup,
    shapes,
    upkeep,
)
from seriesframe.operators.points import named_series, series_points, with_series
from seriesframe.plans import points_table, requests, series
from seriesframe.sources import cells as cellsrc
from seriesframe.sources import dictionary as dictsrc
from seriesframe.sources import exports, sinks
from seriesframe.streaming import alerts
from seriesframe.streaming import cells as streamcells
from seriesframe.streaming import series as streamseries

# The edge host whose series the demonstration jobs follow.
EDGE_TAGS = {"host": "lb-edge-01"}
LATENCY = "lb.req.latency_ms"
RATE = "lb.req.rate"
ERROR_RATIO = "lb.req.error_ratio"
CONNECTIONS = "lb.conn.active"
WEB_LATENCY = "app.http.latency_ms"
WEB_LATENCY_MEDIAN = "app.http.latency_ms.p50"

# Counters that only grow until they restart.
BYTE_COUNTERS = ("net.if.bytes_in", "net.if.bytes_out", "sys.disk.read_bytes", "sys.disk.write_bytes")
# Shares in percent, and the limit above which they are an incident.
LOAD_METRICS = (ERROR_RATIO, "sys.cpu.user")
LOAD_LIMIT = 50
LATENCIES = (WEB_LATENCY, LATENCY)
LOADS = ("app.queue.depth", "db.conn.active", CONNECTIONS)
# A tag value that was mistyped for some time, and what it should have been.
MISTYPED_TAG, RIGHT_TAG = ("env", "Prod"), ("env", "prod")
# The series and the time whose stretch of latencies is searched for elsewhere.
SHAPE_TAGS = {"host": "lb-edge-01", "dc": "dc-a1", "env": "prod", "svc": "gateway"}
SHAPE_START = "2026-03-10T00:00:00"
# One data centre or one environment.
ANY_OF_TAGS = (("dc", "dc-b2"), ("env", "staging"))

# One day of latency points, starting half an hour into the day.
LATENCY_WINDOW = ("2026-03-04T00:30:00", "2026-03-05T00:00:00")
# The week the alignment bounds its second and third series to.
ALIGN_WEEK = ("2026-03-08T00:00:00", "2026-03-15T00:00:00")

SERIES_SCHEMA = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
DICTIONARY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("uid", T.StringType()),
])
CELLS_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("cell_ts", T.TimestampType()),
])


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def uid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_uid_cells(spark, table_path(tables_dir, "uid_cells"))


def data_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_data_cells(spark, table_path(tables_dir, "data_cells"))


def row_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_row_cells(spark, table_path(tables_dir, "row_cells"))


def series_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_series_requests(spark, table_path(tables_dir, "series_requests"))


def tag_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_tag_lookups(spark, table_path(tables_dir, "tag_lookups"))


def uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries ``kind, name, uid`` (binary UID)."""
    return dictsrc.scan_uid_table(uid_cells(spark, tables_dir))


def live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cells of the cell export (binary columns)."""
    return cellsrc.scan_cells(data_cells(spark, tables_dir))


def _hex_uid(df: DataFrame, *columns: str) -> DataFrame:
    for c in columns:
        df = df.withColumn(c, hex_upper(c))
    return df


def _hex_array(c: str):
    return F.transform(F.col(c), lambda x: F.hex(x))


def _live_where(spark: SparkSession, tables_dir: str, keep) -> DataFrame:
    """Live cells whose row key passes ``keep``; the key test runs on the raw versions,
    before the live-cell shuffle, since every version of a cell shares its key."""
    versions = exports.data_versions(data_cells(spark, tables_dir))
    return cellsrc.cells_as_hex(cellsrc.live_cells(keep(versions)))


# ---------------------------------------------------------------------------
# Scans, sources and sinks
# ---------------------------------------------------------------------------

def dictionary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary ``kind, name, uid`` written as a table and read back."""
    entries = _hex_uid(uids(spark, tables_dir).select(*dictsrc.ENTRY_COLUMNS), "uid")
    return sinks.write_result(entries, new_output_dir(spark, "dictionary"), schema=DICTIONARY_SCHEMA)


def live_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every stored cell, versions and deletes applied."""
    return cellsrc.cells_as_hex(live(spark, tables_dir))


def merged_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live-cell table from the cell export and the row export, written and read back."""
    merged = cellsrc.cells_as_hex(
        cellsrc.merge_exports(data_cells(spark, tables_dir), row_cells(spark, tables_dir)))
    return sinks.write_result(merged, new_output_dir(spark, "merged_cells"), schema=CELLS_SCHEMA)


def key_sorted_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell export rewritten sorted by row key, so that key-range requests on the
    copy skip every row group outside their metric and hours; read back."""
    copy = exports.key_sorted_export(data_cells(spark, tables_dir), new_output_dir(spark, "key_sorted_cells"))
    return copy.select(hex_upper("row_key").alias("row_key"), "family", hex_upper("qualifier").alias("qualifier"),
                       hex_upper("value").alias("value"), "cell_ts")


def latency_result(spark: SparkSession, tables_dir: str, metric: str = LATENCY,
                   tags: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """All latency points of the edge host, delivered as the result folder ``out_dir``, which
    must be new or empty, and read back."""
    points = series.query_series(data_cells(spark, tables_dir), uids(spark, tables_dir),
                                 metric, EDGE_TAGS if tags is None else tags)
    return sinks.write_result(points, out_dir or new_output_dir(spark, "latency_result"), schema=SERIES_SCHEMA)


# ---------------------------------------------------------------------------
# Dictionary lookups
# ---------------------------------------------------------------------------

def search_names(spark: SparkSession, tables_dir: str,
                 patterns: tuple[str, ...] = (r"app\.http\.latency_ms(\.p[0-9]+)?", "dc-a."),
                 kind: str | None = None) -> DataFrame:
    """Dictionary entries whose whole name matches one of the patterns."""
    found = dictionary.search_uid_names(uids(spark, tables_dir), list(patterns), kind)
    return _hex_uid(found.select(*dictsrc.ENTRY_COLUMNS), "uid")


def requested_metric_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct metric of the request table with its exact metric UID, or null."""
    resolved = dictionary.resolve_metric(uids(spark, tables_dir), series_requests(spark, tables_dir))
    return _hex_uid(resolved, "uid").select("metric", "uid")


def lookup_tag_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag lookup pair, trimmed, with its tag-key and tag-value UIDs."""
    resolved = dictionary.resolve_tag_uids(uids(spark, tables_dir), tag_lookups(spark, tables_dir))
    return _hex_uid(resolved, "tagk_uid", "tagv_uid").select(
        "lookup_id", "pos", "tagk", "tagv", "tagk_uid", "tagv_uid")


def known_lookup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lookup pairs whose key and value the dictionary knows; the rest are warned about."""
    kept = dictionary.drop_unknown_tags(uids(spark, tables_dir), tag_lookups(spark, tables_dir))
    return kept.select("lookup_id", "pos", "tagk", "tagv")


def lookup_tag_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, the sorted 6-byte pairs (as hex) a row key must contain."""
    encoded = dictionary.encode_tag_filter(uids(spark, tables_dir), tag_lookups(spark, tables_dir))
    return encoded.select("lookup_id", _hex_array("tag_pairs").alias("tag_pairs"))


def request_scan_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric UID, sorted tag pairs and bounds of every valid text request."""
    encoded = requests.encode_request_filters(series_requests(spark, tables_dir),
                                              uids(spark, tables_dir))
    return encoded.select(
        "query_id", hex_upper("metric_uid").alias("metric_uid"),
        _hex_array("tag_pairs").alias("tag_pairs"), "start_ms", "end_ms")


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------

def row_key_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct well-formed row key split into metric UID, base time and tag pairs."""
    keys = decode.decode_row_keys(exports.data_versions(data_cells(spark, tables_dir)))
    return keys.select(
        hex_upper("row_key").alias("row_key"), hex_upper("metric_uid").alias("metric_uid"),
        "base_ts", _hex_array("tag_pairs").alias("tag_pairs"))


def row_export_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row export as one row per listed cell version, deletes kept."""
    return cellsrc.cells_as_hex(cellsrc.explode_cells(row_cells(spark, tables_dir)))


def _hex_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("row_key", hex_upper("row_key")).withColumn("qualifier", hex_upper("qualifier"))


def _live_with_qualifier(spark: SparkSession, tables_dir: str, shape) -> DataFrame:
    """Live cells whose qualifier has ``shape``; the test depends only on the cell, so
    it runs on the raw versions and only those cells are shuffled."""
    versions = exports.data_versions(data_cells(spark, tables_dir))
    return cellsrc.live_cells(versions.where(shape("qualifier")))


def second_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset and flags of live cells with 2-byte qualifiers."""
    cells = _live_with_qualifier(spark, tables_dir, qualifier_is_seconds)
    return _hex_keys(decode.decode_second_offsets(cells))


def milli_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset and flags of live cells with millisecond qualifiers."""
    cells = _live_with_qualifier(spark, tables_dir, qualifier_is_millis)
    return _hex_keys(decode.decode_milli_offsets(cells))


def byte_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-byte live values read as unsigned integers."""
    return _hex_keys(decode.decode_int_values(live(spark, tables_dir)))


def float_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte live values read as single-precision floats."""
    return _hex_keys(decode.decode_float_values(live(spark, tables_dir)))


def _decodable_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of cells whose key and qualifier can be decoded; a cell failing that
    test never yields a point, so it is dropped before the live-cell shuffle."""
    return exports.data_versions(data_cells(spark, tables_dir)).where(decode.identity_is_well_formed())


def named_points(spark: SparkSession, tables_dir: str, typing: str = "length") -> DataFrame:
    """Every live, well-formed, fully named cell as ``metric, tags, ts_ms, value``."""
    versions = _decodable_versions(spark, tables_dir)
    return decode.decode_points(cellsrc.live_cells(versions), uids(spark, tables_dir),
                                typing, key_source=versions)


def flag_typed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named points with values read by their qualifier flags."""
    return named_points(spark, tables_dir, typing="flags")


def bare_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ts_ms, value`` of every live, well-formed cell, no names looked up."""
    return decode.decode_series_values(cellsrc.live_cells(_decodable_versions(spark, tables_dir)))


def undecodable_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cells that cannot be decoded for their shape."""
    return cellsrc.cells_as_hex(decode.malformed_cells(live(spark, tables_dir)))


def row_export_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named points of the row export, decoded as the cell export is."""
    return points_table.decode_row_export(row_cells(spark, tables_dir), uids(spark, tables_dir))


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------

def metric_cells(spark: SparkSession, tables_dir: str, metric: str = "sys.cpu.user") -> DataFrame:
    """Every live cell of one metric, whatever its tags, time or shape."""
    req = series.resolve_request(uids(spark, tables_dir), metric)
    return _live_where(spark, tables_dir, lambda v: filters.filter_metric(v, req.metric_uid))


def cells_with_all_tags(spark: SparkSession, tables_dir: str, metric: str = CONNECTIONS,
                        tags: dict | None = None) -> DataFrame:
    """Live cells of a metric whose series carry every requested tag pair."""
    tags = {"host": "lb-edge-01", "cpu": "1"} if tags is None else tags
    req = series.resolve_request(uids(spark, tables_dir), metric, tags)
    return _live_where(spark, tables_dir, lambda v: filters.filter_tags_all(
        filters.filter_metric(v, req.metric_uid), req.pairs))


def cells_with_any_tag(spark: SparkSession, tables_dir: str, metric: str = CONNECTIONS,
                       pairs: tuple[tuple[str, str], ...] = (("cpu", "1"), ("env", "staging"))) -> DataFrame:
    """Live cells of a metric whose series carry at least one of the tag pairs."""
    names = uids(spark, tables_dir)
    uid = series.resolve_request(names, metric).metric_uid
    wanted = series.resolve_pairs(names, pairs)
    return _live_where(spark, tables_dir, lambda v: filters.filter_tags_any(
        filters.filter_metric(v, uid), wanted))


def hour_rows_in_range(spark: SparkSession, tables_dir: str, metric: str = LATENCY,
                       start="2026-03-10T00:00:00", end="2026-03-11T00:00:00") -> DataFrame:
    """Live cells of whole stored hour rows of a metric whose base time is in ``[start, end)``."""
    req = series.resolve_request(uids(spark, tables_dir), metric)
    return _live_where(spark, tables_dir, lambda v: filters.filter_row_range(
        v, req.metric_uid, to_epoch_ms(start), to_epoch_ms(end)))


def points_in_range(spark: SparkSession, tables_dir: str, start="2026-03-10T00:30:00",
                    end="2026-03-10T06:00:00") -> DataFrame:
    """Named points, of any series, whose own time lies in ``[start, end)``.

    The time test runs on the raw versions, so only versions in the range reach the
    live-cell shuffle and the series-name join."""
    versions = filters.versions_in_time_range(
        exports.data_versions(data_cells(spark, tables_dir)), to_epoch_ms(start), to_epoch_ms(end))
    return decode.decode_points(cellsrc.live_cells(versions), uids(spark, tables_dir),
                                key_source=versions)


# ---------------------------------------------------------------------------
# Series queries and joins
# ---------------------------------------------------------------------------

def edge_latency(spark: SparkSession, tables_dir: str, metric: str = LATENCY,
                 tags: dict | None = None, start=LATENCY_WINDOW[0],
                 end=LATENCY_WINDOW[1]) -> DataFrame:
    """One day of the edge host's request latency as ``ts_ms, value``."""
    return series.query_series(data_cells(spark, tables_dir), uids(spark, tables_dir), metric,
                               EDGE_TAGS if tags is None else tags, start, end)


def request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the whole request table, or an error naming its invalid requests."""
    return requests.query_series_batch(series_requests(spark, tables_dir),
                                       data_cells(spark, tables_dir), uids(spark, tables_dir))


def rate_with_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rate and active connections of every series, paired on equal times."""
    cells, names = data_cells(spark, tables_dir), uids(spark, tables_dir)
    found = requests.answer_together(cells, {
        "v1": series.resolve_request(names, RATE), "v2": series.resolve_request(names, CONNECTIONS)})
    return align.join_series(found["v1"], found["v2"], ("v1", "v2"))


def edge_requests(names: DataFrame) -> dict[str, series.ResolvedRequest]:
    """The edge host's rate, and its error ratio and connections within one week."""
    return {
        "v1": series.resolve_request(names, RATE, EDGE_TAGS),
        "v2": series.resolve_request(names, ERROR_RATIO, EDGE_TAGS, *ALIGN_WEEK),
        "v3": series.resolve_request(names, CONNECTIONS, EDGE_TAGS, *ALIGN_WEEK),
    }


def edge_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate, error ratio and connections of the edge host lined up on equal times,
    the last two bounded to one week; written to a result folder and read back."""
    found = edge_requests(uids(spark, tables_dir))
    aligned = align.align_series(requests.answer_together(data_cells(spark, tables_dir), found))
    schema = T.StructType([T.StructField("ts_ms", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in ("v1", "v2", "v3")])
    return sinks.write_result(aligned, new_output_dir(spark, "edge_alignment"), schema=schema)


def latency_with_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latency point of the edge host with the connections open at that moment."""
    names = uids(spark, tables_dir)
    found = requests.answer_together(data_cells(spark, tables_dir), {
        "v1": series.resolve_request(names, LATENCY, EDGE_TAGS),
        "v2": series.resolve_request(names, CONNECTIONS, EDGE_TAGS | {"cpu": "0"})})
    return align.join_series_asof(found["v1"], found["v2"])


def edge_correlations(spark: SparkSession, tables_dir: str, tags: dict | None = None) -> DataFrame:
    """How strongly each two series of the edge host move together."""
    versions = _decodable_versions(spark, tables_dir)
    names = named_series(versions, uids(spark, tables_dir))
    for key, value in (EDGE_TAGS if tags is None else tags).items():
        names = names.where(F.col("tags").getItem(key) == value)
    # Versions of other hosts are dropped before the live-cell shuffle.
    wanted = with_series(versions, names, "left_semi")
    points = with_series(decode.with_point(cellsrc.live_cells(wanted), "flags"), names)
    found = align.correlate_series(points.select("series", "ts_ms", "value"))
    for side in ("a", "b"):
        found = found.join(names.select(F.col("series").alias(side), F.col("metric").alias(f"metric_{side}"),
                                        F.col("tags").alias(f"tags_{side}")), side)
    return found.select("metric_a", "tags_a", "metric_b", "tags_b", "points", "correlation")


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text request parsed and checked: metric, valid, tags and bounds."""
    return requests.validate_requests(series_requests(spark, tables_dir), uids(spark, tables_dir))


def answered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every valid request; invalid ones are written aside."""
    return requests.request_table_job(series_requests(spark, tables_dir),
                                      data_cells(spark, tables_dir), uids(spark, tables_dir),
                                      new_output_dir(spark, "request_answers"))


# ---------------------------------------------------------------------------
# Points table and catalog
# ---------------------------------------------------------------------------

def exported_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the whole export into the day-partitioned points table, quarantine aside."""
    return points_table.export_to_points(data_cells(spark, tables_dir), uids(spark, tables_dir),
                                         new_output_dir(spark, "points_table"))


def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points table of this source, exported only if these input files have none yet as
    they are now."""
    data, names = data_cells(spark, tables_dir), uid_cells(spark, tables_dir)
    files = "\n".join(sinks.file_versions(spark, [*data.inputFiles(), *names.inputFiles()]))
    source = output_dir(spark, f"points_by_source/{hashlib.sha1(files.encode()).hexdigest()[:16]}")
    # An export that was stopped half-way stays where it is, and the next folder is tried.
    folder = next(f for f in (f"{source}/{attempt}" for attempt in itertools.count())
                  if sinks.is_complete(spark, f) or not sinks.path_exists(spark, f))
    if not sinks.is_complete(spark, folder):
        points_table.export_to_points(data, uids(spark, tables_dir), folder)
    return points_table.read_points_table(spark, folder)


def series_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored, fully named series with its hour-row count and first and last hour."""
    versions = exports.data_versions(data_cells(spark, tables_dir))
    return catalog.series_catalog(versions, uids(spark, tables_dir))


def series_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing hour rows inside every stored, fully named series."""
    versions = exports.data_versions(data_cells(spark, tables_dir))
    return catalog.series_gaps(versions, uids(spark, tables_dir))


def edge_latency_from_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge latency request answered from the points table."""
    return series.query_points(stored_points(spark, tables_dir), uids(spark, tables_dir), LATENCY, EDGE_TAGS,
                               *LATENCY_WINDOW)


def points_with_any_tag(spark: SparkSession, tables_dir: str, pairs=ANY_OF_TAGS) -> DataFrame:
    """Everything the points table holds from one data centre or one environment."""
    return filters.filter_points_any_tag(stored_points(spark, tables_dir), pairs)


def latency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge host's request latency as count, minimum, maximum and mean per 5 minutes."""
    points = series.query_series(data_cells(spark, tables_dir), uids(spark, tables_dir), LATENCY, EDGE_TAGS)
    return rollup.downsample(points, 5 * 60 * 1000)


def compacted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named points of the cells that hold several points each."""
    return compacted.decode_compacted_cells(data_cells(spark, tables_dir), uids(spark, tables_dir))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, maximum and sum of every series and hour, written by UTC day."""
    rolled = rollup.hourly_rollup(data_cells(spark, tables_dir), uids(spark, tables_dir))
    by_day = rolled.withColumn("day", utc_day("hour_ms")).hint("rebalance", "day")
    return sinks.write_result(by_day, new_output_dir(spark, "hourly_series"), partition_by=["day"]).drop("day")


def stored_latency_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly median latency of every series of web requests, written as a cell export that
    can be loaded back under the median metric; read back."""
    names = uids(spark, tables_dir)
    cells = rollup.hourly_medians(data_cells(spark, tables_dir), names,
                                  series.resolve_request(names, WEB_LATENCY).metric_uid,
                                  series.resolve_request(names, WEB_LATENCY_MEDIAN).metric_uid)
    stored = sinks.write_result(cells, new_output_dir(spark, "latency_medians"), schema=exports.DATA_CELLS_SCHEMA)
    return cellsrc.cells_as_hex(stored).drop("cell_ts")


def traffic_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per second from the network and disk counters of every series."""
    return rollup.counter_rates(data_cells(spark, tables_dir), uids(spark, tables_dir), BYTE_COUNTERS)


def daily_series_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of every series and day, answered from hourly summaries
    that are written first and that longer spans can merge too."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir))
    hours = sinks.write_result(stored.named(rollup.quantile_summaries(stored.points)),
                               new_output_dir(spark, "quantile_summaries"))
    days = rollup.daily_quantiles(hours.withColumn("tags", F.array_sort(F.map_entries("tags"))), ["metric", "tags"],
                                  {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return days.withColumn("tags", F.map_from_entries("tags"))


def points_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and hosts for every combination of data centre, environment and service, with all
    subtotals."""
    cube = rollup.tag_cube(series_points(data_cells(spark, tables_dir), uids(spark, tables_dir)), ["dc", "env", "svc"])
    return cube.select("dc", "env", "svc", "dc_total", "env_total", "svc_total", "points", "hosts")


def load_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections and queues added up per data centre and minute, each series interpolated
    between its own points."""
    return rollup.sums_per_minute(series_points(data_cells(spark, tables_dir), uids(spark, tables_dir), LOADS), "dc")


# ---------------------------------------------------------------------------
# Incidents and baselines
# ---------------------------------------------------------------------------

def host_activity_in_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of a series over half an hour, with what its host's other series sent
    meanwhile: none means that the whole host was down."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir))
    hosts = stored.series.select("series", F.col("tags")["host"].alias("host"))
    return stored.named(incidents.activity_in_silences(stored.points, hosts))


def overload_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which an error ratio or a CPU load stayed above half."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir), LOAD_METRICS)
    return stored.named(incidents.threshold_episodes(stored.points, LOAD_LIMIT))


def latency_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the latency of each series moved to another level for good."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir), LATENCIES)
    return stored.named(baselines.change_points(stored.points))


def unusual_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latencies far from what is usual for their series at that hour of the week."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir), LATENCIES)
    return stored.named(baselines.seasonal_outliers(stored.points))


def series_moving_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 series that at some time moved most like a stretch of the edge host's latency."""
    stored = series_points(data_cells(spark, tables_dir), uids(spark, tables_dir))
    same_tags = F.size("tags") == len(SHAPE_TAGS)
    for key, value in SHAPE_TAGS.items():
        same_tags = same_tags & (F.col("tags")[key] == value)
    pattern = stored.series.where((F.col("metric") == LATENCY) & same_tags).first()
    return stored.named(shapes.similar_shapes(stored.points, pattern.series if pattern else -1, to_epoch_ms(SHAPE_START)))


# ---------------------------------------------------------------------------
# Upkeep of the store
# ---------------------------------------------------------------------------

def export_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells on which the cell export and the row export disagree."""
    found = cellsrc.diff_exports(data_cells(spark, tables_dir), row_cells(spark, tables_dir))
    return _hex_uid(found, *found.columns)


def compacted_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One compacted cell for each stored hour, written with delete markers for the cells it
    replaces as an export that can be loaded; the compacted cells are returned."""
    changes = sinks.write_result(compacted.compact_hours(data_cells(spark, tables_dir)),
                                 new_output_dir(spark, "compacted_hours"), schema=exports.DATA_CELLS_SCHEMA)
    return cellsrc.cells_as_hex(changes.where("value is not null")).drop("cell_ts")


def _written_changes(spark: SparkSession, changes: DataFrame, name: str) -> None:
    """Write puts and delete markers as an export that can be loaded."""
    sinks.write_result(changes.select("row_key", F.lit(exports.DATA_FAMILY).alias("family"), "qualifier", "value", "cell_ts"),
                       new_output_dir(spark, name))


def repeated_instants_cleared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that repeat an instant of their series, written as delete markers for them."""
    found = materialize(upkeep.repeated_instants(data_cells(spark, tables_dir)))
    _written_changes(spark, found.withColumn("value", F.lit(None).cast("binary")), "repeated_instants")
    return _hex_uid(found, "row_key", "qualifier", "kept_qualifier")


def tag_value_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything stored under a mistyped tag value moved to the right one, as written changes."""
    names = uids(spark, tables_dir)
    old, new = (series.resolve_pairs(names, [pair]) for pair in (MISTYPED_TAG, RIGHT_TAG))
    data = data_cells(spark, tables_dir)
    # A tag value without a UID has no cells, and nothing can move to one.
    changes = materialize(upkeep.move_tag_pair(data if old and new else data.limit(0), *(old or [b""]), *(new or [b""])))
    _written_changes(spark, changes, "merged_tag_values")
    return cellsrc.cells_as_hex(changes)


def imported_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``events`` table as cells of the store.

    One result folder holds three tables: ``set_aside`` with the events that can't be stored,
    ``uid_cells`` with the new names, and ``data_cells`` with the cells, which are returned.
    """
    events = exports.read_events(spark, table_path(tables_dir, "events"))
    dictionary_export = uid_cells(spark, tables_dir)
    folder = new_output_dir(spark, "imported_events")
    sinks.write_result(events.where(~loading.is_loadable()), f"{folder}/set_aside")
    events = events.where(loading.is_loadable())
    names = materialize(loading.event_names(events))
    new = materialize(loading.assign_uids(names, dictionary_export))
    sinks.write_result(loading.dictionary_cells(new), f"{folder}/uid_cells", schema=exports.UID_CELLS_SCHEMA)
    entries = materialize(loading.known_entries(names, dictionary_export).union(new.select(*dictsrc.ENTRY_COLUMNS)))
    cells = sinks.write_result(loading.event_cells(events, entries), f"{folder}/data_cells",
                               schema=exports.DATA_CELLS_SCHEMA)
    return cellsrc.cells_as_hex(cells).drop("cell_ts")


def dropped_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pairs of the request table that the dictionary doesn't know, each of which
    widens its request."""
    return requests.dropped_request_tags(series_requests(spark, tables_dir), uids(spark, tables_dir))


def one_way_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name mappings that the dictionary holds in one direction only."""
    return dictionary.one_way_mappings(uid_cells(spark, tables_dir))


def unnamed_uid_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UIDs live cells use that the dictionary cannot name, with how many cells use each."""
    versions = exports.data_versions(data_cells(spark, tables_dir))
    keyed = cellsrc.live_cells(versions.where(key_is_well_formed("row_key")))
    found = catalog.unnamed_uids(keyed, uids(spark, tables_dir))
    return _hex_uid(found, "uid").select("kind", "uid", "cells")


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------

def cell_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamcells.read_cell_stream(spark, table_path(tables_dir, "data_cells"))


def _stream_dirs(spark: SparkSession, tables_dir: str, job: str, request: object = None) -> tuple[str, str]:
    sources = [table_path(tables_dir, name) for name in ("data_cells", "uid_cells")]
    return streamcells.stream_dirs(spark, job, sources, request)


def silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert when a series stops reporting for more than an hour and one when it returns,
    from the cell stream, once caught up."""
    sink, checkpoint = _stream_dirs(spark, tables_dir, "silence_alerts")
    stream = streamcells.read_export_stream(spark, table_path(tables_dir, "data_cells"))
    return alerts.silent_series_alerts(stream, uids(spark, tables_dir), sink, checkpoint)


def streamed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points table kept current from the cell stream, once caught up."""
    sink, checkpoint = _stream_dirs(spark, tables_dir, "streamed_points")
    stream = cell_stream(spark, tables_dir).where(decode.identity_is_well_formed())
    return streamseries.stream_decode_cells(stream, uids(spark, tables_dir), sink, checkpoint)


def streamed_edge_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge latency request kept current from the cell stream, once caught up."""
    req = series.resolve_request(uids(spark, tables_dir), LATENCY, EDGE_TAGS, *LATENCY_WINDOW)
    sink, checkpoint = _stream_dirs(spark, tables_dir, "streamed_edge_latency", req)
    return streamseries.stream_series_query(cell_stream(spark, tables_dir), req, sink, checkpoint)


def streamed_edge_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge alignment kept current from the cell stream, once caught up."""
    reqs = edge_requests(uids(spark, tables_dir))
    sink, checkpoint = _stream_dirs(spark, tables_dir, "streamed_edge_alignment", reqs)
    return streamseries.stream_align_series(cell_stream(spark, tables_dir), reqs, sink, checkpoint)

