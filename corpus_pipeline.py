"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last
return the columns of ``documents``, holding only what they keep.  ``run`` writes every
stage's result to the shared work folder before the next one reads it.

Documents may have any further columns.  They travel beside the text in one struct, so none
clashes with a column that an operator adds, and they come out as they went in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.llm import jobs, line_dedup, quality_rules, simhash
from seriesframe.llm.tables import read_table, restored, set_aside


def keep_clean_grades(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier expects to be clean."""
    return restored(jobs.classified(spark, set_aside(docs), tables_dir).where("kept"), docs.columns)


def keep_good_votes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the voting rules find good."""
    judged = quality_rules.judge_quality(materialize(quality_rules.add_measures(set_aside(docs))))
    return restored(judged.where("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that they share with later ones."""
    left = line_dedup.drop_shared_lines(set_aside(docs), line_dedup.shared_line_bitmaps(docs))
    return restored(left, docs.columns).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Ids may be missing or repeat, so rows are told apart by a number.  A document without an
    id is kept only if no other of its group has one.
    """
    numbered = materialize(set_aside(docs).withColumn("row_id", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    groups = simhash.near_duplicate_groups(numbered.select(place.alias("place"), "text"), "place")
    first = groups.where("place = component_id").select("place.row_id")
    return restored(numbered.join(first, "row_id", "left_semi"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_clean_grades),
    ("quality rules", keep_good_votes),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
