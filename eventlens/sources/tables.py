"""Typed readers for the event-log tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder
(a single file or a folder of part files). Readers declare the schema instead
of inferring it, and callers select only the columns they need so the scan's
``ReadSchema`` stays narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the event-log tables, as Spark DDL.
SCHEMAS = {
    "user_behavior": "user_id bigint, item_id bigint, category_id bigint, behavior string, epoch_s bigint, seq bigint",
    "access_log": "seq bigint, line string",
    "marketing_events": "user_id bigint, behavior string, channel string, epoch_ms bigint, seq bigint",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "logins": "user_id bigint, ip string, event_type string, epoch_s bigint, seq bigint",
    "order_events": "order_id bigint, event_type string, tx_id string, epoch_s bigint, seq bigint",
    "receipts": "tx_id string, pay_channel string, epoch_s bigint",
    "sensor_readings": "id string, epoch_s bigint, level double, seq bigint",
    "sensor_feed": "id string, epoch_s bigint, level double, seq bigint",
    "text_lines": "seq bigint, line string",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one event-log table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source lists a folder or a glob; a plain path to one
    file is turned into a glob that matches exactly that file.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one event-log table; new files are picked up as they land."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(base_dir, name)))
