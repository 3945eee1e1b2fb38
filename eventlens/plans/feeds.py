"""One activity feed per user from several event logs mapped to a common shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import millis_ts, seconds_ts
from eventlens.sources.tables import read_table


def user_activity_feed(behavior: DataFrame, logins: DataFrame, clicks: DataFrame,
                       marketing: DataFrame) -> DataFrame:
    """``user_id, source, action, ts`` from all four logs, duplicates kept."""
    parts = [
        behavior.select("user_id", F.lit("behavior").alias("source"), F.col("behavior").alias("action"),
                        seconds_ts("epoch_s").alias("ts")),
        logins.select("user_id", F.lit("login").alias("source"), F.col("event_type").alias("action"),
                      seconds_ts("epoch_s").alias("ts")),
        clicks.select("user_id", F.lit("ad_click").alias("source"),
                      F.concat(F.lit("ad:"), F.col("ad_id").cast("string")).alias("action"),
                      seconds_ts("epoch_s").alias("ts")),
        marketing.select("user_id", F.lit("marketing").alias("source"), F.col("behavior").alias("action"),
                         millis_ts("epoch_ms").alias("ts")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_activity_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_activity_feed(read_table(spark, base_dir, "user_behavior"), read_table(spark, base_dir, "logins"),
                              read_table(spark, base_dir, "ad_clicks"), read_table(spark, base_dir, "marketing_events"))


USER_ACTIVITY_FEED_SQL = """
SELECT user_id, 'behavior' AS source, behavior AS action, epoch_ms(epoch_s * 1000) AS ts FROM user_behavior
UNION ALL SELECT user_id, 'login', event_type, epoch_ms(epoch_s * 1000) FROM logins
UNION ALL SELECT user_id, 'ad_click', 'ad:' || CAST(ad_id AS VARCHAR), epoch_ms(epoch_s * 1000) FROM ad_clicks
UNION ALL SELECT user_id, 'marketing', behavior, epoch_ms(epoch_ms) FROM marketing_events
"""
