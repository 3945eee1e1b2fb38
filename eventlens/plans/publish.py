"""Publishing jobs: results shaped for a message topic, a relational table, a
key-value hash and a search index, with the writers that deliver them.

The ``*_job`` forms return the rows exactly as the target would hold them after
one run; the writers in :mod:`eventlens.sinks` deliver them when the caller
supplies a connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import double_text
from eventlens.plans.logins import login_fail_consecutive
from eventlens.plans.shop import hot_items, unique_visitors_bitmap
from eventlens.sinks import jdbc, keyvalue, search, topic
from eventlens.sources.tables import read_table

SENSOR_TOPIC = "sensor_lines"
VISITOR_HASH = "uv_count"
ALERT_INDEX = "login_alerts"


def sensor_messages(readings: DataFrame, topic_name: str = SENSOR_TOPIC) -> DataFrame:
    """One keyless message per reading: ``id,epoch_s,level`` (null level as empty)."""
    value = F.concat_ws(",", F.col("id"), F.col("epoch_s").cast("string"),
                        F.coalesce(double_text("level"), F.lit("")))
    return topic.as_messages(readings, value, topic_name)


def publish_sensor_lines(readings: DataFrame, bootstrap_servers: str, topic_name: str = SENSOR_TOPIC) -> None:
    topic.write_topic(sensor_messages(readings, topic_name), bootstrap_servers)


def append_rankings_jdbc(behavior: DataFrame, url: str, table: str, user: str | None = None,
                         password: str | None = None, driver: str | None = None) -> None:
    """Insert the hot-items rankings into a relational table (append only)."""
    jdbc.append_rows(hot_items(behavior), url, table, user, password, driver)


def visitor_count_rows(behavior: DataFrame, hash_name: str = VISITOR_HASH) -> DataFrame:
    """Hash rows of the hourly bitmap visitor counts: field = window end in epoch ms."""
    counts = unique_visitors_bitmap(behavior)
    return keyvalue.hash_rows(counts, hash_name, F.unix_millis("window_end"), F.col("n"),
                              order=F.col("window_end"))


def publish_visitor_counts(behavior: DataFrame, client_factory, hash_name: str = VISITOR_HASH) -> None:
    keyvalue.upsert_hash(visitor_count_rows(behavior, hash_name), client_factory)


def login_alert_documents(logins: DataFrame, index: str = ALERT_INDEX) -> DataFrame:
    """One document per consecutive-failure alert, id = the alert's second_seq."""
    alerts = login_fail_consecutive(logins)
    data = F.concat_ws(",", F.col("user_id").cast("string"), F.unix_seconds("first_ts").cast("string"),
                       F.unix_seconds("second_ts").cast("string"))
    return search.documents(alerts, index, F.col("second_seq"), F.to_json(F.struct(data.alias("data"))))


def index_login_alerts(logins: DataFrame, sender_factory, index: str = ALERT_INDEX) -> None:
    search.bulk_index(login_alert_documents(logins, index), sender_factory)


def publish_sensor_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages a run publishes to the ``sensor_lines`` topic."""
    return sensor_messages(read_table(spark, base_dir, "sensor_readings"))


def append_rankings_jdbc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows one run appends to the rankings table."""
    return hot_items(read_table(spark, base_dir, "user_behavior"))


def publish_visitor_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``uv_count`` hash's contents after a run."""
    return keyvalue.final_contents(visitor_count_rows(read_table(spark, base_dir, "user_behavior")))


def index_login_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``login_alerts`` index's documents after a run."""
    return search.indexed_contents(login_alert_documents(read_table(spark, base_dir, "logins")))


# --- The same results in SQL (DuckDB) ---------------------------------------------------

PUBLISH_SENSOR_LINES_SQL = """
SELECT 'sensor_lines' AS topic, CAST(NULL AS VARCHAR) AS key,
       id || ',' || CAST(epoch_s AS VARCHAR) || ',' || coalesce(CAST(level AS VARCHAR), '') AS value
FROM sensor_readings
"""

PUBLISH_VISITOR_COUNTS_SQL = """
SELECT 'uv_count' AS hash, CAST((epoch_s - epoch_s % 3600 + 3600) * 1000 AS VARCHAR) AS field,
       CAST(count(DISTINCT list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''),
            lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 25 + c) % 536870912, CAST(0 AS BIGINT))) AS VARCHAR) AS value
FROM user_behavior GROUP BY epoch_s - epoch_s % 3600
"""

INDEX_LOGIN_ALERTS_SQL = """
WITH f AS (SELECT user_id, event_type, epoch_s, seq,
                  lag(event_type) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pt,
                  lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pe
           FROM logins)
SELECT 'login_alerts' AS "index", CAST(seq AS VARCHAR) AS doc_id,
       '{"data":"' || CAST(user_id AS VARCHAR) || ',' || CAST(pe AS VARCHAR) || ',' || CAST(epoch_s AS VARCHAR) || '"}' AS source
FROM f WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe < 2
"""
