"""Streaming series jobs: a points table, one request, and the alignment of several.

Each job narrows the stream to the versions it can use and keeps their points current with
:mod:`seriesframe.streaming.cells`.  Once the whole source has been read, the answer equals
the batch job's, however often the stream stopped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from seriesframe.operators.align import align_series
from seriesframe.plans.series import ResolvedRequest, request_filter, request_versions
from seriesframe.streaming.cells import run_until_caught_up


def stream_decode_cells(versions: DataFrame, uids: DataFrame, sink_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Bring the sink up to date with the stream and return its points:
    ``metric, tags, ts_ms, value``, each live well-formed named cell at most once.

    Points are named by the dictionary as it is when their batch arrives."""
    return run_until_caught_up(versions, sink_dir, checkpoint_dir, uids).select("metric", "tags", "ts_ms", "value")


def stream_series_query(versions: DataFrame, req: ResolvedRequest, sink_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Keep one request's answer current from the stream; return its ``ts_ms, value``."""
    return run_until_caught_up(request_versions(versions, req), sink_dir, checkpoint_dir).select("ts_ms", "value")


def stream_align_series(versions: DataFrame, requests: dict[str, ResolvedRequest],
                        sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the points of several requests current, in one read of the stream, and line them
    up on equal timestamps: ``ts_ms`` and one value column per request, in the given order."""
    wanted = versions.where(reduce(or_, map(request_filter, requests.values())))
    points = run_until_caught_up(wanted, sink_dir, checkpoint_dir)
    return align_series({name: request_versions(points, r) for name, r in requests.items()})
