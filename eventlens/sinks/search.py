"""Search indexes: documents with stable ids, sent in bulk.

Each document carries an id derived from its content's key, so a retried bulk
request overwrites the same documents instead of adding copies. Requests are
built per partition as newline-delimited ``index`` actions and handed to a
sender made by the caller's factory (for example one posting to ``/_bulk``).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents(df: DataFrame, index: str, doc_id: Column, source: Column) -> DataFrame:
    """Rows ``index, doc_id, source`` (source is a JSON object as text)."""
    return df.select(F.lit(index).alias("index"), doc_id.cast("string").alias("doc_id"),
                     source.alias("source"))


def indexed_contents(docs: DataFrame) -> DataFrame:
    """The index after indexing ``docs`` any number of times: one document per id."""
    return docs.groupBy("index", "doc_id").agg(F.max("source").alias("source"))


def bulk_body(rows) -> str:
    """Newline-delimited bulk request for an iterable of document rows."""
    out = []
    for r in rows:
        out.append(json.dumps({"index": {"_index": r["index"], "_id": r["doc_id"]}}, separators=(",", ":")))
        out.append(r["source"])
    return "\n".join(out) + "\n" if out else ""


def bulk_index(docs: DataFrame, sender_factory: Callable[[], Callable[[str], object]], batch_size: int = 1000) -> None:
    """Send documents in bulk requests of up to ``batch_size`` documents per partition."""

    def write_partition(it):
        send = sender_factory()
        batch = []
        for r in it:
            batch.append(r)
            if len(batch) >= batch_size:
                send(bulk_body(batch))
                batch = []
        if batch:
            send(bulk_body(batch))

    docs.foreachPartition(write_partition)
