"""Message-queue topics: keyless text messages.

Messages are rows ``topic, key, value`` with string key (null here) and value.
``write_topic`` writes them with Spark's Kafka sink; the Kafka connector must
be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    """One message per row: ``topic, key, value``."""
    k = F.lit(None).cast("string") if key is None else key.cast("string")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), value.cast("string").alias("value"))


def write_topic(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Send messages (batch) to the topics named in their ``topic`` column."""
    w = messages.select("topic", "key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def write_topic_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Send a stream of messages; the checkpoint makes restarts resume where they stopped."""
    return (messages.select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())
