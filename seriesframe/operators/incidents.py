"""Finding trouble in series: silences, what went on during them, and values above a limit.

Nothing here sorts a whole series in one task.  Points are reduced within time buckets first,
and only what touches a bucket's edge is compared with the next bucket of the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.operators.points import HOUR_MS, greatest_per_time

HALF_HOUR_MS = HOUR_MS // 2
# Later than any time that a row key and a qualifier can hold.
LATEST_MS = (1 << 32) * 1000 + (1 << 22)


def series_silences(points: DataFrame, silence_ms: int = HALF_HOUR_MS) -> DataFrame:
    """``series, gap_start_ms, gap_end_ms``: two successive times of a series that are more than
    ``silence_ms`` apart.

    Times within one bucket of that width are never so far apart, so the first and last time
    per bucket are enough.
    """
    ends = points.groupBy("series", F.floor(F.col("ts_ms") / silence_ms).alias("bucket")).agg(
        F.min("ts_ms").alias("gap_end_ms"), F.max("ts_ms").alias("last_ms"))
    by_time = Window.partitionBy("series").orderBy("bucket")
    return (ends.withColumn("gap_start_ms", F.lag("last_ms").over(by_time))
            .where(F.col("gap_end_ms") - F.col("gap_start_ms") > silence_ms)
            .select("series", "gap_start_ms", "gap_end_ms"))


def _points_inside(moments: DataFrame, gaps: DataFrame, silence_ms: int) -> DataFrame:
    """``gap, other_points``: how many points of ``moments`` (``host, ts_ms, n``) lie inside each
    gap, as the difference of two running counts."""
    ends = F.explode(F.array(F.struct(F.col("gap_start_ms").alias("ts_ms"), F.lit(-1).alias("sign")),
                             F.struct((F.col("gap_end_ms") - 1).alias("ts_ms"), F.lit(1).alias("sign"))))
    marks = gaps.select("host", "gap", ends.alias("end")).select("host", "end.*", "gap", F.lit(0).cast("long").alias("n"))
    both = (moments.unionByName(marks, allowMissingColumns=True)
            .withColumn("bucket", F.floor(F.col("ts_ms") / silence_ms)))
    by_bucket = Window.partitionBy("host").orderBy("bucket")
    before = both.groupBy("host", "bucket").agg(F.sum("n").alias("n")).select(
        "host", "bucket", (F.sum("n").over(by_bucket) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("host", "bucket").orderBy("ts_ms"))
    counted = both.withColumn("within", within).where("gap is not null").join(before, ["host", "bucket"])
    return counted.groupBy("gap").agg(F.sum(F.col("sign") * (F.col("before") + F.col("within"))).alias("other_points"))


def _series_silent_throughout(points: DataFrame, gaps: DataFrame, silence_ms: int) -> DataFrame:
    """``gap, silent``: how many series of the host have no point inside each gap.

    Such a series has a silence that covers the gap, be it before its first point or after its
    last.  Times are cut into a binary tree of spans.  A silence is stored under the few spans
    that make it up, whatever its length; a gap looks up the spans above its start, so it meets
    each silence at most once.
    """
    bits = (LATEST_MS // silence_ms).bit_length()
    lives = points.groupBy("host", "series").agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    never, ever = F.lit(-1).cast("long"), F.lit((silence_ms << bits) - 1).cast("long")
    edges = lives.select("host", F.explode(F.array(
        F.struct(never.alias("start"), F.col("first").alias("end")),
        F.struct(F.col("last").alias("start"), ever.alias("end")))).alias("s")).select("host", "s.*")
    silences = (gaps.select("host", F.col("gap_start_ms").alias("start"), F.col("gap_end_ms").alias("end"))
                .unionByName(edges).groupBy("host", "start", "end").agg(F.count("*").alias("n"))
                .withColumn("low", F.floor(F.col("start") / silence_ms) + 1)
                .withColumn("high", F.floor(F.col("end") / silence_ms) + 1))
    levels = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("level")
    # At each level, at most the first and the last span belong to no span of the next level.
    spans = (silences.select("*", levels)
             .withColumn("a", F.expr("shiftright(low + shiftleft(1L, level) - 1, level)"))
             .withColumn("b", F.expr("shiftright(high, level)")).where("a < b")
             .withColumn("span", F.explode(F.array_compact(F.array(
                 F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1)))))
             .select("host", "level", "span", "start", "end", "n"))
    asked = (gaps.select("host", "gap", "gap_start_ms", "gap_end_ms", levels)
             .withColumn("span", F.expr(f"shiftright(gap_start_ms div {silence_ms} + 1, level)")))
    covering = (F.col("start") <= F.col("gap_start_ms")) & (F.col("end") >= F.col("gap_end_ms"))
    return asked.join(spans, ["host", "level", "span"]).where(covering).groupBy("gap").agg(F.sum("n").alias("silent"))


def activity_in_silences(points: DataFrame, hosts: DataFrame, silence_ms: int = HALF_HOUR_MS) -> DataFrame:
    """What a host's other series sent while one of them was silent: ``series, gap_start_ms,
    gap_end_ms, other_points, other_series``.

    ``hosts`` has ``series, host``; series without a host are left out.  Points at either end of
    a silence don't count.  A silence during which the whole host was silent has zeros.
    """
    points = materialize(points.join(hosts.where("host is not null"), "series").groupBy("host", "series", "ts_ms")
                         .agg(F.count("*").alias("n")))
    gaps = materialize(series_silences(points, silence_ms).join(hosts, "series")
                       .withColumn("gap", F.monotonically_increasing_id()))
    moments = points.groupBy("host", "ts_ms").agg(F.sum("n").alias("n"))
    members = points.select("host", "series").distinct().groupBy("host").agg(F.count("*").alias("members"))
    return (gaps.join(_points_inside(moments, gaps, silence_ms), "gap")
            .join(_series_silent_throughout(points, gaps, silence_ms), "gap").join(members, "host")
            .select("series", "gap_start_ms", "gap_end_ms", "other_points",
                    (F.col("members") - F.col("silent")).alias("other_series")))


def threshold_episodes(points: DataFrame, limit: float) -> DataFrame:
    """Unbroken stretches of a series above ``limit``: ``series, start_ms, end_ms, points, peak``.

    NaN values don't count, and of several points at one time only the greatest does.  Time
    between two points doesn't end a stretch.

    Points are cut into runs within each hour.  Only an hour's first and last run can go on in
    another hour, so only those are lined up along the whole series.
    """
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    marked = (greatest_per_time(points.where(~F.isnan("value")))
              .select("series", hour.alias("hour"), "ts_ms", "value", (F.col("value") > limit).alias("above")))
    in_hour = Window.partitionBy("series", "hour").orderBy("ts_ms")
    changed = F.coalesce(F.col("above") != F.lag("above").over(in_hour), F.lit(True))
    runs = (marked.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_hour))
            .groupBy("series", "hour", "run").agg(
                F.first("above").alias("above"), F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
                F.count("*").alias("points"), F.max("value").alias("peak"))
            .withColumn("last_run", F.max("run").over(Window.partitionBy("series", "hour"))))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    runs = runs.withColumn("line", F.when(~at_edge, F.col("hour")))
    along = Window.partitionBy("series", "line").orderBy("start_ms")
    goes_on = F.lag("above").over(along) & (F.lag("hour").over(along) != F.col("hour"))
    episodes = (runs.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                .withColumn("episode", F.sum("begins").over(along)).where("above"))
    return episodes.groupBy("series", "line", "episode").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("points").alias("points"),
        F.max("peak").alias("peak")).drop("line", "episode")
