"""App-marketing jobs: events per channel and behaviour in sliding windows.

Rows are ``user_id, behavior, channel, epoch_ms, seq`` with millisecond event
times. Channels and behaviours are exact strings; the empty channel and the
null behaviour are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import millis_ts
from eventlens.operators.windows import sliding_aggregate, window_rows
from eventlens.sources.tables import read_table

MINUTE_MS = 60_000
SLIDE_MS = 5_000


def channel_stats(events: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Rows per channel, behaviour and sliding window."""
    counts = sliding_aggregate(events.select("channel", "behavior", "epoch_ms"), "epoch_ms",
                               size_ms, slide_ms, keys=["channel", "behavior"])
    return counts.select(millis_ts("window_start").alias("window_start"),
                         millis_ts(F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                         "channel", "behavior", "n")


def channel_window_rows(events: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """The events of each channel, behaviour and sliding window, ordered by time then arrival."""
    rows = window_rows(events.select("channel", "behavior", "user_id", "epoch_ms", "seq"),
                       "epoch_ms", size_ms, slide_ms)
    grouped = rows.groupBy("window_start", "channel", "behavior").agg(
        F.sort_array(F.collect_list(F.struct("epoch_ms", "seq", "user_id"))).alias("_rows"))
    events_col = F.transform("_rows", lambda r: F.struct(r["user_id"].alias("user_id"),
                                                         r["epoch_ms"].alias("epoch_ms"),
                                                         r["seq"].alias("seq")))
    return grouped.select(millis_ts("window_start").alias("window_start"),
                          millis_ts(F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "channel", "behavior", events_col.alias("events"))


def channel_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_stats(read_table(spark, base_dir, "marketing_events"))


def channel_window_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_window_rows(read_table(spark, base_dir, "marketing_events"))


# --- The same results in SQL (DuckDB) over a table named marketing_events --------------

CHANNEL_STATS_SQL = """
WITH w AS (SELECT channel, behavior,
                  unnest(generate_series(epoch_ms - epoch_ms % 5000 - 55000, epoch_ms - epoch_ms % 5000, 5000)) AS ws
           FROM marketing_events)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, channel, behavior, count(*) AS n
FROM w GROUP BY ws, channel, behavior
"""

CHANNEL_WINDOW_ROWS_SQL = """
WITH w AS (SELECT channel, behavior, user_id, epoch_ms, seq,
                  unnest(generate_series(epoch_ms - epoch_ms % 5000 - 55000, epoch_ms - epoch_ms % 5000, 5000)) AS ws
           FROM marketing_events)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, channel, behavior,
       list({'user_id': user_id, 'epoch_ms': epoch_ms, 'seq': seq} ORDER BY epoch_ms, seq) AS events
FROM w GROUP BY ws, channel, behavior
"""
