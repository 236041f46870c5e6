"""Every ready-made job against its independent SQL in DuckDB, on small and odd exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import difference, duckdb_bag, duckdb_over, spark_bag
from seriesframe import jobs
from seriesframe import jobs_sql as sql


def rounded_correlations(spark, tables_dir):
    return jobs.edge_correlations(spark, tables_dir).withColumn("correlation", F.round("correlation", 9))


CASES = [
    (jobs.dictionary_table, sql.DICTIONARY_TABLE_SQL),
    (jobs.live_cells, sql.LIVE_CELLS_SQL),
    (jobs.merged_cells, sql.MERGED_CELLS_SQL),
    (jobs.key_sorted_cells, sql.KEY_SORTED_CELLS_SQL),
    (jobs.latency_result, sql.LATENCY_RESULT_SQL),
    (jobs.search_names, sql.SEARCH_NAMES_SQL),
    (jobs.requested_metric_uids, sql.REQUESTED_METRIC_UIDS_SQL),
    (jobs.lookup_tag_uids, sql.LOOKUP_TAG_UIDS_SQL),
    (jobs.known_lookup_pairs, sql.KNOWN_LOOKUP_PAIRS_SQL),
    (jobs.lookup_tag_filters, sql.LOOKUP_TAG_FILTERS_SQL),
    (jobs.request_scan_filters, sql.REQUEST_SCAN_FILTERS_SQL),
    (jobs.row_key_fields, sql.ROW_KEY_FIELDS_SQL),
    (jobs.row_export_cells, sql.ROW_EXPORT_CELLS_SQL),
    (jobs.second_offsets, sql.SECOND_OFFSETS_SQL),
    (jobs.milli_offsets, sql.MILLI_OFFSETS_SQL),
    (jobs.byte_values, sql.BYTE_VALUES_SQL),
    (jobs.float_values, sql.FLOAT_VALUES_SQL),
    (jobs.named_points, sql.NAMED_POINTS_SQL),
    (jobs.flag_typed_points, sql.FLAG_TYPED_POINTS_SQL),
    (jobs.bare_points, sql.BARE_POINTS_SQL),
    (jobs.undecodable_cells, sql.UNDECODABLE_CELLS_SQL),
    (jobs.row_export_points, sql.ROW_EXPORT_POINTS_SQL),
    (jobs.metric_cells, sql.METRIC_CELLS_SQL),
    (jobs.cells_with_all_tags, sql.CELLS_WITH_ALL_TAGS_SQL),
    (jobs.cells_with_any_tag, sql.CELLS_WITH_ANY_TAG_SQL),
    (jobs.hour_rows_in_range, sql.HOUR_ROWS_IN_RANGE_SQL),
    (jobs.points_in_range, sql.POINTS_IN_RANGE_SQL),
    (jobs.edge_latency, sql.EDGE_LATENCY_SQL),
    (jobs.rate_with_connections, sql.RATE_WITH_CONNECTIONS_SQL),
    (jobs.edge_alignment, sql.EDGE_ALIGNMENT_SQL),
    (jobs.latency_with_connections, sql.LATENCY_WITH_CONNECTIONS_SQL),
    (rounded_correlations, sql.EDGE_CORRELATIONS_SQL),
    (jobs.stored_latency_medians, sql.STORED_LATENCY_MEDIANS_SQL),
    (jobs.checked_requests, sql.CHECKED_REQUESTS_SQL),
    (jobs.answered_requests, sql.ANSWERED_REQUESTS_SQL),
    (jobs.exported_points, sql.NAMED_POINTS_SQL),
    (jobs.series_list, sql.SERIES_LIST_SQL),
    (jobs.series_outages, sql.SERIES_OUTAGES_SQL),
    (jobs.edge_latency_from_points, sql.EDGE_LATENCY_SQL),
    (jobs.unnamed_uid_list, sql.UNNAMED_UID_LIST_SQL),
    (jobs.streamed_points, sql.NAMED_POINTS_SQL),
    (jobs.streamed_edge_latency, sql.EDGE_LATENCY_SQL),
    (jobs.streamed_edge_alignment, sql.EDGE_ALIGNMENT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, query):
    tables = request.getfixturevalue(which)
    got = spark_bag(job(spark, tables))
    want = duckdb_bag(duckdb_over(tables), query)
    assert sum(want.values()) > 0 or job is jobs.unnamed_uid_list
    assert not difference(got, want), difference(got, want)
