"""Message-queue topics as a source of behaviour records.

``read_topic`` subscribes to one topic and starts from the latest offset, so a
new job sees only messages produced after it starts; the message value is the
comma-separated behaviour line. ``parse_behavior_messages`` turns message rows
(``value`` as string or binary, plus ``offset``) into typed behaviour rows.
The Kafka connector must be on the classpath for ``read_topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.ingest import BEHAVIOR_FIELDS
from eventlens.sources.delimited import accepted, parse_delimited


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def parse_behavior_messages(messages: DataFrame) -> DataFrame:
    """Typed behaviour rows from messages; ``seq`` is the message offset."""
    lines = messages.select(F.col("offset").alias("seq"), F.col("value").cast("string").alias("line"))
    parsed = parse_delimited(lines, BEHAVIOR_FIELDS, keep=("seq",), time_field="epoch_s")
    return accepted(parsed, ["seq", *[f.name for f in BEHAVIOR_FIELDS], "ts"])
