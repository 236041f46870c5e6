"""The name dictionary: from the raw UID-table export to ``(kind, name, uid)`` entries.

The UID table stores each name twice: family ``id`` maps the name (row key) to its
3-byte UID per kind, and family ``name`` maps the UID back.  Only the forward cells
are read.  One name may be a metric, a tag key and a tag value at once, with
unrelated UIDs; each kind is its own namespace.  Names compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The three kinds of dictionary entries, as stored in the qualifier.
KINDS = ("metrics", "tagk", "tagv")
# Column family holding the name-to-UID cells.
ID_FAMILY = "id"


def scan_uid_table(uid_cells: DataFrame) -> DataFrame:
    """Dictionary entries ``kind STRING, name STRING, uid BINARY, name_key BINARY``,
    one per ``(kind, name)``.

    Keeps forward cells (family ``id``) of the three kinds whose value is exactly a
    3-byte UID; reverse cells, the counter row and damaged values are ignored.  Exact
    repeated cells count once.  ``name_key`` is the stored name bytes: a lookup that
    compares it with a binary literal reaches the export's scan as a pushed filter,
    which a test on the decoded text cannot.
    """
    kinds = [F.lit(bytearray(k.encode("ascii"))) for k in KINDS]
    return (
        uid_cells
        .where((F.col("family") == ID_FAMILY)
               & F.col("qualifier").isin(*kinds)
               & (F.length("value") == 3))
        .select(
            F.col("qualifier").cast("string").alias("kind"),
            F.col("row_key").cast("string").alias("name"),
            F.col("value").alias("uid"),
            F.col("row_key").alias("name_key"),
        )
        .distinct()
    )


def named_uids(uids: DataFrame) -> DataFrame:
    """``kind, uid, name`` for every UID that exactly one entry of its kind holds.

    A UID held by several names of one kind cannot be named, so it is left out here
    and points that use it are set aside.
    """
    return (
        uids.groupBy("kind", "uid")
        .agg(F.count("*").alias("holders"), F.min("name").alias("name"))
        .where(F.col("holders") == 1)
        .drop("holders")
    )


ENTRY_COLUMNS = ["kind", "name", "uid"]


def name_bytes(name: str) -> bytearray:
    return bytearray(name.encode("utf-8"))


def kind_entries(uids: DataFrame, kind: str) -> DataFrame:
    return uids.where(F.col("kind") == kind).select("name", "uid")
