"""Ready-made corpus jobs over a folder of tables.

Each takes a Spark session and a folder with ``documents``, ``pages``, ``embeddings`` or
``labels`` as ``<name>.parquet`` and returns a DataFrame with one row per document, page,
piece or neighbour.  Texts are given as lengths and hashes where they would only repeat the
input; the operators themselves return the texts.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.llm import (html_text, line_dedup, neighbours, packing, piece_encoding, quality_classifier,
                             quality_rules, sharding, simhash, token_counts, url_rules)
from seriesframe.llm.tables import read_table, text_key

SHARDS = 8
END_OF_DOCUMENT = 1
CLEAN_GRADE = 2
TOKEN_LIMIT = 512

SITE_RULES = (
    url_rules.site_rule("org", "/", allow=True),
    url_rules.site_rule("example.org", "/es/", allow=False),
    url_rules.site_rule("example.org", "/en/1", allow=False),
    url_rules.site_rule("com", "/fr/", allow=True),
    url_rules.site_rule("com", "/de/", allow=False),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def graded_ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade``: 0 poor, 1 readable but toxic, 2 clean.  Unrated rows are left out."""
    grade = (F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN_GRADE))
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")


def classified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with expected grade and selection, by a model fitted on the rated documents."""
    ratings = graded_ratings(read_table(spark, tables_dir, "labels"))
    model = quality_classifier.train(docs, ratings, CLEAN_GRADE + 1)
    return quality_classifier.score(docs, model, CLEAN_GRADE)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of being clean, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return classified(spark, docs, tables_dir).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place there; equal texts share a shard, and the shards
    hold nearly equal numbers of bytes."""
    text = F.coalesce("text", F.lit(""))
    items = materialize(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), text_key(F.col("text")).alias("key")))
    placed = sharding.shard_groups(items, SHARDS).drop("key")
    return sharding.number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and hashes of every document, encoded into subword pieces and decoded."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded_col="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` packed into training sequences."""
    room = packing.Room()
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), room, END_OF_DOCUMENT)
    return packing.pack_pieces(pieces, room)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, and a hash of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_shared_lines(docs, line_dedup.shared_line_bitmaps(docs), counts=True)
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules, words that mark bad hosts, and patterns."""
    rules = [*SITE_RULES, *map(url_rules.word_rule, url_rules.BLOCKED_HOST_WORDS),
             *map(url_rules.pattern_rule, url_rules.BLOCKED_PATTERNS)]
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules, "page_id")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the voting quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(materialize(quality_rules.add_measures(docs).drop("text")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit of a short context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
