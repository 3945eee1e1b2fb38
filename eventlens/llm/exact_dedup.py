"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per distinct text, merged against the index without
shuffling the index, and the texts that are new to it are appended.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import keep_rows, row_hash
from eventlens.storage import materialize


@F.arrow_udf(T.BinaryType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of a text in UTF-8 with A-Z lower-cased; null counts as empty."""
    return pa.array([hashlib.sha256((t or b"").lower()).digest() for t in text.cast(pa.binary()).to_pylist()],
                    pa.binary())


class DigestIndex:
    """A table ``(digest, keep_id, batch)`` with one row per text ever kept."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame, batch: str) -> None:
        """Add the rows of ``texts (digest, keep_id)`` whose digest the index lacks."""
        if self.spark.catalog.tableExists(self.table):
            texts = materialize(texts.join(self.read().hint("merge"), "digest", "left_anti"), "new-digests")
        # Rows of one bucket meet in one task however many tasks there are, so each bucket gets one file.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (texts.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, bucket)
         .write.mode("append").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def _newest_first(rows: DataFrame, parts: int) -> list[DataFrame]:
    """``rows`` cut into about equal ranges of doc_id, the highest first; rows without doc_id come last."""
    if parts == 1:
        return [rows]
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)])).first()[0] or []
    ranges, below = [], F.lit(True)
    for cut in sorted(set(cuts), reverse=True):
        ranges.append(rows.where(below & (F.col("doc_id") >= cut)))
        below = F.col("doc_id") < cut
    return [*ranges, rows.where(below | F.col("doc_id").isNull())]


def dedup_batch(docs: DataFrame, index: DigestIndex, batch: str | None = None, parts: int = 1) -> DataFrame:
    """Judge each row of ``docs (doc_id, text, ...)`` and add the new texts to the index.

    Returns one row per document: ``doc_id``, ``text_hash`` (see
    ``row_hash``), ``digest``, ``keep_id`` (the document that stays for this text),
    ``group_size`` (copies in this batch) and ``kept``. Of equal texts in a
    batch the largest doc_id stays; of rows that repeat a doc_id and its text,
    one; a text known from an earlier batch is not kept again. A null text
    equals an empty one, and a null doc_id stays only where its group has no other.

    A batch that failed can be run again under the same name ``batch`` with the
    same result, whether or not its texts had reached the index. A large batch of
    numbered documents can be added in ``parts``, ranges of doc_id from the highest
    down, each merged against what the index holds by then.
    """
    batch = batch or uuid.uuid4().hex
    rows = materialize(
        docs.select("doc_id", row_hash().alias("text_hash"), text_digest("text").alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()), "digests")
    for part in _newest_first(rows, parts):
        index.append_new(part.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), batch)
    texts = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    verdicts = materialize(texts.join(index.read(), "digest").select(
        "digest", "group_size", "keep_id", F.when(F.col("batch") == batch, F.col("last.row")).alias("keep_row")), "verdicts")
    return rows.join(verdicts, "digest").select(
        "doc_id", "text_hash", "digest", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"))


def fresh_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new table of the session's warehouse."""
    return DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay after ``dedup_batch``, with their own columns."""
    return keep_rows(docs, dedup_batch(docs, index))
