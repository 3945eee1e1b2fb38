"""Key-value hashes: upserts of ``(hash, field, value)`` rows.

A later write to the same field replaces the earlier one, so the store's final
contents are the last write per ``(hash, field)``; :func:`final_contents`
computes exactly that from the rows, and rerunning leaves the same contents.
Writes go out per partition through a client made by the caller's factory
(for example a Redis client), in pipelined batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_rows(df: DataFrame, hash_name: str, field: Column, value: Column, order: Column) -> DataFrame:
    """Rows ``hash, field, value`` and ``_order``, by which the last write of a field wins."""
    return df.select(F.lit(hash_name).alias("hash"), field.cast("string").alias("field"),
                     value.cast("string").alias("value"), order.alias("_order"))


def final_contents(rows: DataFrame) -> DataFrame:
    """The store's contents after all writes: the last value per ``(hash, field)``."""
    return rows.groupBy("hash", "field").agg(F.max_by("value", "_order").alias("value"))


def upsert_hash(rows: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Write rows with ``HSET`` through clients made per partition.

    ``client_factory()`` must return an object with ``hset(name, key, value)``
    and, optionally, ``pipeline()`` returning one with ``execute()``.
    Rows are reduced to the last write per field first, so replays are safe.
    """
    data = final_contents(rows)

    def write_partition(it):
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for r in it:
            pipe.hset(r["hash"], r["field"], r["value"])
            pending += 1
            if pipe is not client and pending >= batch_size:
                pipe.execute()
                pending = 0
        if pipe is not client and pending:
            pipe.execute()

    data.foreachPartition(write_partition)
