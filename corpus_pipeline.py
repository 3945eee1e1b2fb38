"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before kept. ``run`` writes every stage's result to shared storage and hands
what it reads back to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import exact_dedup, jaccard_join, quality
from eventlens.llm.queries import pack_documents
from eventlens.session import ship_package
from eventlens.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject; columns named like the rules' figures stay as they are."""
    ship_package(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    own = {name: f"__own_{name}" for name in docs.columns if name in quality.FIGURES}
    judged = quality.judge_quality(docs.withColumnsRenamed(own), labels).where(F.col("kept"))
    return judged.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    ship_package(spark)
    return exact_dedup.drop_copies(docs, exact_dedup.fresh_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    ship_package(spark)
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
