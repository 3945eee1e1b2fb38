"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (bpe, exact_dedup, filter_audit, html_text, jaccard_join, line_dedup, lm_scoring, packing,
                           passage_dedup, quality, sharding, url_filter)
from eventlens.session import new_run_dir, ship_package

SHARDS, SEQUENCE_BYTES = 24, 8192
INDEX_PARTS = 4
URL_ALLOW = ["org/", "com/fr/"]
URL_BLOCK = ["example.org/es/", "example.org/en/1", "com/de/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each set of equal texts stays; a new digest index takes the table in ``INDEX_PARTS`` parts."""
    docs = _table(spark, folder, "documents")
    found = exact_dedup.dedup_batch(docs, exact_dedup.fresh_index(spark), parts=INDEX_PARTS)
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of ``SEQUENCE_BYTES`` bytes."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack by UTF-8 bytes; equal texts form a duplicate cluster."""
    return packing.pack(docs, F.octet_length("text"), F.xxhash64("text"), SEQUENCE_BYTES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = _table(spark, folder, "documents")
    return jaccard_join.near_duplicates(docs, 3, Fraction(9, 10), 64, 14).select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules, or else by the character models."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_ALLOW, URL_BLOCK)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards along the curve; shard sizes differ by one row at most."""
    shards = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = _table(spark, folder, "documents")
    runs = line_dedup.LineRuns(spark, f"line_runs_{new_run_dir(spark, 'x').rpartition('-')[2]}")
    return line_dedup.drop_common_lines(docs, runs, 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality figures and verdict."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.judge_quality(docs.select("doc_id", "text"), labels).drop("text")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learnt from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return lm_scoring.score_texts(docs.withColumn("held_out", fold == 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.encode_texts(_table(spark, folder, "documents"), bpe.default_ranks_path())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, by source."""
    return filter_audit.audit_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one has."""
    return passage_dedup.drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
