"""Reading the corpus tables, and small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASCII_SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """128-bit key of a text as two longs, wide enough to treat equal keys as equal texts.
    A null text has the key of the empty text."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


def extended(schema: T.StructType, added: str) -> T.StructType:
    """``schema`` with the fields of ``added`` (``name type, ...``) after its own."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(added).fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def set_aside(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as its id, its text and ``others``, a struct of all columns but the text, so that
    no column can clash with those that operators add.  :func:`restored` undoes it."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    return docs.select(id_col, text_col, others.alias("others"))


def restored(rows: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The given columns of rows that went through :func:`set_aside`."""
    return rows.select(*(F.col(text_col) if c == text_col else F.col("others").getField(c).alias(c) for c in columns))
