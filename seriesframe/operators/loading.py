"""Loading foreign data into the store: new names get UIDs, and events become cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesframe.config import broadcast_if_small, materialize
from seriesframe.errors import DictionaryFullError
from seriesframe.functions.binary import flip_negative, float64_bits
from seriesframe.functions.keys import MAX_UNSIGNED_32
from seriesframe.operators.points import HOUR_MS
from seriesframe.sources.dictionary import ENTRY_COLUMNS, KINDS, scan_uid_table
from seriesframe.sources.exports import DATA_FAMILY

EVENT_METRICS = "events."
USER_TAG = "user"
MAX_UID = 2**24 - 1
# Qualifier in milliseconds of an 8-byte float, at offset 0.
MILLIS_OF_DOUBLE = 0xF000000F
# Bits of a monotonically increasing id that count within its partition.
ROW_BITS = 33


def is_loadable() -> Column:
    """Whether an event has a type, a user, a time and a value, and an hour that a row key can hold."""
    hour = F.floor(F.unix_millis("ts") / HOUR_MS) * (HOUR_MS // 1000)
    return F.coalesce(F.col("event_type").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull()
                      & ~F.isnan("value") & hour.between(0, MAX_UNSIGNED_32), F.lit(False))


def event_names(events: DataFrame) -> DataFrame:
    """``kind, name`` of every metric, tag key and tag value that the events use."""
    named = [("metrics", F.concat(F.lit(EVENT_METRICS), "event_type")), ("tagk", F.lit(USER_TAG)),
             ("tagv", F.col("user_id").cast("string"))]
    names = F.array(*(F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in named))
    return events.select(F.explode(names).alias("n")).select("n.*").distinct()


def numbered_by_kind(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``place``, from 1 within each ``kind``, in ascending order of ``key``.

    Rows are sorted over range partitions.  A row's place is its distance from the first row of
    its kind in the partition, plus that kind's rows in earlier partitions, so no task holds a
    whole kind.
    """
    laid = materialize(rows.repartitionByRange("kind", key).sortWithinPartitions("kind", key)
                       .withColumn("row", F.monotonically_increasing_id())
                       .withColumn("part", F.shiftright("row", ROW_BITS)))
    earlier = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("kind", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    # One row per partition and kind.
    return (laid.join(F.broadcast(starts), ["kind", "part"])
            .select(*rows.columns, (F.col("row") - F.col("first") + F.col("before") + 1).alias("place")))


def assign_uids(names: DataFrame, uid_cells: DataFrame) -> DataFrame:
    """``kind, name, uid`` for those of ``names`` (``kind, name``, each once) that the dictionary lacks.

    In each kind, the names in ascending byte order take the smallest UIDs from 1 that no cell of
    either family holds, so the same inputs give the same UIDs.  Raises
    :class:`DictionaryFullError` when a kind has too few left.
    """
    spark = names.sparkSession
    new = numbered_by_kind(names.join(scan_uid_table(uid_cells), ["kind", "name"], "left_anti"), "name")
    uid = F.when(F.col("family") == "id", F.col("value")).when(F.col("family") == "name", F.col("row_key"))
    taken = materialize(
        uid_cells.select(F.col("qualifier").cast("string").alias("kind"), uid.alias("uid"))
        .where(F.col("kind").isin(*KINDS) & (F.length("uid") == 3))
        .select("kind", F.conv(F.hex("uid"), 16, 10).cast("long").alias("number")).where("number > 0").distinct())
    wanted, held = ({r["kind"]: r["count"] for r in df.groupBy("kind").count().collect()} for df in (new, taken))
    candidates = spark.createDataFrame([], taken.schema)
    for kind, count in wanted.items():
        last = count + held.get(kind, 0)  # of so many UIDs, at least ``count`` are free
        if last > MAX_UID:
            raise DictionaryFullError(kind, count, MAX_UID - held.get(kind, 0))
        candidates = candidates.union(spark.range(1, last + 1).select(F.lit(kind), "id"))
    free = numbered_by_kind(candidates.join(taken, ["kind", "number"], "left_anti"), "number")
    return new.join(free, ["kind", "place"]).select("kind", "name", F.unhex(F.lpad(F.hex("number"), 6, "0")).alias("uid"))


def dictionary_cells(entries: DataFrame) -> DataFrame:
    """``kind, name, uid`` entries as cells of the dictionary: each name to its UID, and back."""
    name = F.col("name").cast("binary")
    sides = F.array(F.struct(name.alias("row_key"), F.lit("id").alias("family"), F.col("uid").alias("value")),
                    F.struct(F.col("uid").alias("row_key"), F.lit("name").alias("family"), name.alias("value")))
    return (entries.select(F.col("kind").cast("binary").alias("qualifier"), F.explode(sides).alias("c"))
            .select("c.row_key", "c.family", "qualifier", "c.value"))


def event_cells(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Loadable events as cells in the columns of the cell export.

    ``entries`` (``kind, name, uid``) holds all of :func:`event_names`.  An event is a point of the
    metric of its type, with its user as the only tag.  Of several with one type, user and
    millisecond the greatest value stays.  A cell's write time is the point's own time, so loading
    the same events again changes nothing.
    """
    points = (events.select("event_type", "user_id", F.unix_millis("ts").alias("ts_ms"), float64_bits("value").alias("bits"))
              .groupBy("event_type", "user_id", "ts_ms").agg(flip_negative(F.max(flip_negative("bits"))).alias("bits")))
    tag_key = entries.where((F.col("kind") == "tagk") & (F.col("name") == USER_TAG)).first()

    def uids_of(kind: str, name: Column, column: str) -> DataFrame:
        return broadcast_if_small(entries.where(F.col("kind") == kind).select(name, F.col("uid").alias(column)))

    types = uids_of("metrics", F.expr(f"substring(name, {len(EVENT_METRICS) + 1})").alias("event_type"), "metric_uid")
    users = uids_of("tagv", F.col("name").cast("long").alias("user_id"), "user_uid")
    offset = F.pmod("ts_ms", F.lit(HOUR_MS))
    hour = ((F.col("ts_ms") - offset) / 1000).cast("long")
    key = F.concat("metric_uid", F.unhex(F.lpad(F.hex(hour), 8, "0")), F.lit(tag_key.uid if tag_key else b""), "user_uid")
    return points.join(types, "event_type").join(users, "user_id").select(
        key.alias("row_key"), F.lit(DATA_FAMILY).alias("family"),
        F.unhex(F.hex(F.shiftleft(offset, 6) + F.lit(MILLIS_OF_DOUBLE))).alias("qualifier"),
        F.unhex(F.lpad(F.hex("bits"), 16, "0")).alias("value"), F.timestamp_millis("ts_ms").alias("cell_ts"))


def known_entries(names: DataFrame, uid_cells: DataFrame) -> DataFrame:
    """``kind, name, uid`` for those of ``names`` that the dictionary holds."""
    return scan_uid_table(uid_cells).join(names, ["kind", "name"], "left_semi").select(*ENTRY_COLUMNS)
