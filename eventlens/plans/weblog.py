"""Web-server log jobs: ingest raw lines and rank URLs per sliding window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, seconds_ts
from eventlens.operators.windows import sliding_segments, top_in_windows
from eventlens.sources.access_log import accepted_access_records, parse_access_log
from eventlens.sources.tables import read_table


def ingest_access_log(log: DataFrame) -> DataFrame:
    """Typed access records ``seq, ip, user, ts, method, url`` of the parseable lines."""
    return accepted_access_records(parse_access_log(log))


def hot_urls(log: DataFrame, size: int = 600, slide: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` URLs by line count per ten-minute window sliding by five seconds.

    URLs compare as exact strings, query string included; ties go to the URL
    that sorts first in binary order. Unparseable lines are skipped.
    """
    pane = math.gcd(size, slide)
    panes = ingest_access_log(log).groupBy("url", floor_to(F.unix_seconds("ts"), pane).alias("_pane")).agg(
        F.count(F.lit(1)).alias("n"))
    ranked = top_in_windows(sliding_segments(panes, ["url"], ["n"], size, slide, pane), "url", "n", size, slide, n)
    return ranked.select(seconds_ts(F.col("window_start") + F.lit(size)).alias("window_end"), "rank", "url", "n")


def ingest_access_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_access_log(read_table(spark, base_dir, "access_log"))


def hot_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_urls(read_table(spark, base_dir, "access_log"))


# --- The same results in SQL (DuckDB) over a table named access_log ---------------------

ACCESS_RECORDS_SQL = """
WITH f AS (SELECT seq, line, string_split(line, ' ') AS f FROM access_log),
t AS (SELECT seq, f[1] AS ip, f[2] AS "user", f[6] AS method, f[7] AS url,
        CASE WHEN len(f) < 7 THEN NULL
             WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
             WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(substr(f[4], 1, 6) || '20' || substr(f[4], 7), '%d/%m/%Y:%H:%M:%S')
        END AS ts
      FROM f)
SELECT seq, ip, "user", ts, method, url FROM t WHERE ts IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = ACCESS_RECORDS_SQL

HOT_URLS_SQL = f"""
WITH a AS ({ACCESS_RECORDS_SQL}),
p AS (SELECT url, CAST(epoch(ts) AS BIGINT) AS es FROM a),
w AS (SELECT url, unnest(generate_series(es - es % 5 - 595, es - es % 5, 5)) AS ws FROM p),
c AS (SELECT ws, url, count(*) AS n FROM w GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, url) AS rk FROM c)
SELECT epoch_ms((ws + 600) * 1000) AS window_end, CAST(rk AS INTEGER) AS rank, url, n FROM r WHERE rk <= 3
"""
