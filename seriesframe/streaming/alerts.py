"""Alerts for series that stop reporting, and for their return, while cells stream in.

Two streams follow each other.  The first names the series of each batch and notes the first
and last report of every series and hour, so that a busy series comes to a few rows.  The
second keeps the last report of every series.  Series are dealt into buckets, each with one state
and one timer, since calling Python for every single series takes far longer than its work.  The
timer runs in the time of the reports: it fires once any series has reported an hour after the
last report of one in the bucket, while that one is still silent.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesframe.operators.decode import attach_names, prepared_series_names
from seriesframe.sources.exports import data_versions
from seriesframe.sources.sinks import read_part

HOUR_MS = 3_600_000
REPORTS_SCHEMA = "series string, first_ms long, last_ms long, clock timestamp"
ALERTS_SCHEMA = "series string, alert string, alert_ms long"
SERIES_JSON = "struct<metric:string,tags:array<struct<key:string,value:string>>>"
SILENT, BACK = "silent", "back"

# Fixed, since a series must stay in its bucket as long as the stream goes on.
BUCKETS = 2048
# JSON: for each series its last report and whether it was found silent since.
BUCKET_STATE = "seen string"


def hourly_reports(cells: DataFrame, uids: DataFrame) -> DataFrame:
    """First and last report per series and hour, and one row with the latest time of all cells.

    ``series`` is the metric and sorted tags as JSON, null in the row of the latest time.  Two
    reports within an hour of the clock are never more than an hour apart.
    """
    written = F.unix_millis("cell_ts")
    reports = data_versions(cells).where("value is not null")
    names, small = prepared_series_names(reports, uids)
    series = F.to_json(F.struct("metric", F.array_sort(F.map_entries("tags")).alias("tags")))
    names = names.select("series_key", series.alias("series"))
    hours = (attach_names(reports, names, small).groupBy("series", F.floor(written / HOUR_MS))
             .agg(F.min(written).alias("first_ms"), F.max(written).alias("last_ms"), F.max("cell_ts").alias("clock")))
    clock = cells.agg(F.max("cell_ts").alias("clock")).where("clock is not null")
    return (hours.select("series", "first_ms", "last_ms", "clock")
            .unionByName(clock, allowMissingColumns=True))


def start_reports(cells: DataFrame, uids: DataFrame, folder: str, checkpoint_dir: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that notes the reports of each batch in ``folder``.  A batch replayed
    after a failure notes the same again, which raises no further alerts."""
    def note(batch: DataFrame, batch_id: int) -> None:
        hourly_reports(batch, uids).write.mode("append").parquet(folder)

    writer = cells.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(note)
    return writer.trigger(**_trigger(processing_time)).start()


def _trigger(processing_time: str | None) -> dict:
    return {"processingTime": processing_time} if processing_time else {"availableNow": True}


def _alerts_of_bucket(silence_ms: int):
    def run(key: tuple, hours: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerts: list[tuple] = []
        seen = json.loads(state.get[0]) if state.exists else {}
        if pd.notna(key[0]):
            rows = (h for part in hours for h in zip(part["series"], part["first_ms"], part["last_ms"]))
            for series, first, upto in sorted(rows):
                last, silent = seen.get(series, (None, False))
                if last is not None and (silent or first - last > silence_ms):
                    if upto <= last:
                        continue  # noted before
                    if not silent:
                        alerts.append((series, SILENT, last + silence_ms))
                    alerts.append((series, BACK, first))
                seen[series] = (int(upto if last is None else max(last, upto)), False)
            # A timer fires when the clock has passed it, and the clock runs 1 ms late.
            clock = state.getCurrentWatermarkMs()
            for series, (last, silent) in seen.items():
                if not silent and last + silence_ms - 1 <= clock:
                    alerts.append((series, SILENT, last + silence_ms))
                    seen[series] = (last, True)
            state.update((json.dumps(seen),))
            reporting = [last for last, silent in seen.values() if not silent]
            if reporting:
                state.setTimeoutTimestamp(min(reporting) + silence_ms - 1)
        yield pd.DataFrame(alerts, columns=["series", "alert", "alert_ms"])

    return run


def start_alerts(spark: SparkSession, reports_dir: str, sink_dir: str, checkpoint_dir: str,
                 silence_ms: int = HOUR_MS, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that turns noted reports into alerts in ``sink_dir``, each once.

    ``silence_ms`` is an hour at least.  Reports must arrive in the order of their times, from
    one batch to the next; within a batch their order is free.
    """
    if silence_ms < HOUR_MS:
        raise ValueError("reports are noted by the hour, so a silence can't be shorter")
    # Times equal to the latest one of the batch before still count, hence the millisecond.
    reports = spark.readStream.schema(REPORTS_SCHEMA).parquet(reports_dir).withWatermark("clock", "1 millisecond")
    bucket = F.when(F.col("series").isNotNull(), F.pmod(F.xxhash64("series"), F.lit(BUCKETS)))
    alerts = reports.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _alerts_of_bucket(silence_ms), ALERTS_SCHEMA, BUCKET_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return writer.trigger(**_trigger(processing_time)).start(sink_dir)


def silent_series_alerts(cells: DataFrame, uids: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring the alerts up to date with the stream of ``cells`` and return all of them:
    ``metric, tags, alert, alert_ts``.

    A report is the writing of a value to a fully named series, at its ``cell_ts``.  A series is
    ``silent`` an hour after a report that nothing followed, and ``back`` at the next one.
    """
    spark = cells.sparkSession
    reports_dir = f"{sink_dir}/reports"
    start_reports(cells, uids, reports_dir, f"{checkpoint_dir}/reports").awaitTermination()
    start_alerts(spark, reports_dir, f"{sink_dir}/alerts", f"{checkpoint_dir}/alerts").awaitTermination()
    series = F.from_json("series", SERIES_JSON)
    return read_part(spark, f"{sink_dir}/alerts", ALERTS_SCHEMA).select(
        series["metric"].alias("metric"), F.map_from_entries(series["tags"]).alias("tags"), "alert",
        F.timestamp_millis("alert_ms").alias("alert_ts"))
