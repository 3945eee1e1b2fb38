"""eventlens: event-log analytics on Apache Spark.

Every job is a function from DataFrames to a DataFrame, built from Spark's own
operators so Catalyst can prune columns, push filters into the Parquet scan and
plan partial aggregation. Streaming forms of the jobs live in
``eventlens.streaming``; sinks for message queues, relational tables, key-value
hashes and search indexes live in ``eventlens.sinks``.
"""

__version__ = "0.1.0"
