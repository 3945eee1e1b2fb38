"""Relational tables over JDBC: insert-only appends.

Each run inserts every row once (``mode("append")``); nothing is updated or
deleted, so running twice doubles the rows. Connection address, table, user
and password come from the caller. Spark writes one connection per partition
and batches inserts (``batchsize``); ``numPartitions`` caps the connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, batch_size: int = 10_000, max_connections: int | None = None) -> None:
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    if max_connections:
        props["numPartitions"] = str(max_connections)
    df.write.mode("append").jdbc(url, table, properties=props)


def read_rows(spark, url: str, table: str, user: str | None = None, password: str | None = None,
              driver: str | None = None) -> DataFrame:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return spark.read.jdbc(url, table, properties=props)
