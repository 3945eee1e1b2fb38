"""Login-security jobs: repeated and consecutive failures, guessing per address.

Rows are ``user_id, ip, event_type, epoch_s, seq``. A failure is a row whose
``event_type`` is exactly ``fail``. Each user's rows are examined in event-time
order ``(epoch_s, seq)``; the scans are split by hour so an attacked account
with a large share of the log does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, seconds_ts
from eventlens.operators.ordered import time_bucket, with_previous_row
from eventlens.sources.tables import read_table

SCAN_BUCKET_S = 3600
ORDER = ["epoch_s", "seq"]


def _is_fail(col: str = "event_type"):
    return F.col(col) == F.lit("fail")


def _pairs(p: DataFrame) -> DataFrame:
    return p.select("user_id",
                    seconds_ts(F.col("prev.epoch_s")).alias("first_ts"), F.col("prev.seq").alias("first_seq"),
                    seconds_ts("epoch_s").alias("second_ts"), F.col("seq").alias("second_seq"))


def login_fail_repeats(logins: DataFrame, max_gap_s: int = 2, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Each failure at most ``max_gap_s`` after the user's previous failure; successes are ignored."""
    fails = logins.where(_is_fail()).select("user_id", "epoch_s", "seq")
    p = with_previous_row(fails, ["user_id"], ORDER, [], time_bucket("epoch_s", bucket_s))
    hits = p.where(F.col("prev").isNotNull() & (F.col("epoch_s") - F.col("prev.epoch_s") <= F.lit(max_gap_s)))
    return _pairs(hits)


def login_fail_consecutive(logins: DataFrame, max_gap_s: int = 2, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Two adjacent rows of a user, both failures, less than ``max_gap_s`` apart.

    Any row between two failures, a success included, breaks the pair.
    """
    rows = logins.select("user_id", "event_type", "epoch_s", "seq")
    p = with_previous_row(rows, ["user_id"], ORDER, ["event_type"], time_bucket("epoch_s", bucket_s))
    hits = p.where(_is_fail() & F.col("prev").isNotNull()
                   & F.coalesce(F.col("prev.event_type") == F.lit("fail"), F.lit(False))
                   & (F.col("epoch_s") - F.col("prev.epoch_s") < F.lit(max_gap_s)))
    return _pairs(hits)


def login_failures_by_ip(logins: DataFrame, window_s: int = 600) -> DataFrame:
    """Failures and distinct targeted users per client address and ten-minute window."""
    fails = logins.where(_is_fail() & F.col("ip").isNotNull())
    agg = fails.groupBy(floor_to(F.col("epoch_s"), window_s).alias("ws"), "ip").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("users"))
    return agg.select(seconds_ts(F.col("ws") + F.lit(window_s)).alias("window_end"), "ip", "failures", "users")


def _job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "logins"))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` on the ``logins`` table under ``base_dir``."
    return run


login_fail_repeats_job = _job(login_fail_repeats)
login_fail_consecutive_job = _job(login_fail_consecutive)
login_failures_by_ip_job = _job(login_failures_by_ip)


# --- The same results in SQL (DuckDB) over a table named logins ------------------------

LOGIN_FAIL_REPEATS_SQL = """
WITH f AS (SELECT user_id, epoch_s, seq,
                  lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pe,
                  lag(seq) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS ps
           FROM logins WHERE event_type = 'fail')
SELECT user_id, epoch_ms(pe * 1000) AS first_ts, ps AS first_seq, epoch_ms(epoch_s * 1000) AS second_ts,
       seq AS second_seq
FROM f WHERE pe IS NOT NULL AND epoch_s - pe <= 2
"""

LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH f AS (SELECT user_id, event_type, epoch_s, seq,
                  lag(event_type) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pt,
                  lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pe,
                  lag(seq) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS ps
           FROM logins)
SELECT user_id, epoch_ms(pe * 1000) AS first_ts, ps AS first_seq, epoch_ms(epoch_s * 1000) AS second_ts,
       seq AS second_seq
FROM f WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe < 2
"""

LOGIN_FAILURES_BY_IP_SQL = """
SELECT epoch_ms((epoch_s - epoch_s % 600 + 600) * 1000) AS window_end, ip, count(*) AS failures,
       count(DISTINCT user_id) AS users
FROM logins WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY 1, 2
"""
