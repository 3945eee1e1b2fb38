"""Sensor-reading jobs: windows, running statistics, count windows, alerts, late data.

Rows are ``id, epoch_s, level, seq``. Sensor ids are strings and keep leading
zeros; ``seq`` is the arrival number. Per-sensor scans are split into buckets
(hours of event time, or ranges of arrival numbers) so a sensor that sends a
large share of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, seconds_ts
from eventlens.operators.lateness import TOO_LATE, classify_late_rows
from eventlens.operators.ordered import (seq_bucket, time_bucket, with_previous_row,
                                         with_previous_rows, with_running)
from eventlens.operators.windows import sliding_aggregate
from eventlens.sources.tables import read_table

SCAN_BUCKET_S = 3600
ARRIVAL_SPAN = 1 << 20
LOW_LEVEL, HIGH_LEVEL = 4.0, 8.0   # the normal band of readings


def sensor_threshold_events(readings: DataFrame, low: float = LOW_LEVEL, high: float = HIGH_LEVEL) -> DataFrame:
    """Readings strictly below ``low`` or strictly above ``high``; null levels are dropped."""
    return readings.where((F.col("level") < F.lit(low)) | (F.col("level") > F.lit(high))) \
        .select("id", "epoch_s", "level", "seq")


def sensor_sql_select(readings: DataFrame) -> DataFrame:
    """Select every row and column in SQL, through a view that only this statement sees."""
    return readings.sparkSession.sql("SELECT id, epoch_s, level, seq FROM {readings}", readings=readings)


def sensor_window_contents(readings: DataFrame, window_s: int = 5) -> DataFrame:
    """Per sensor and tumbling window: bounds, levels in (epoch_s, seq) order, count."""
    g = readings.groupBy("id", floor_to(F.col("epoch_s"), window_s).alias("ws")).agg(
        F.sort_array(F.collect_list(F.struct("epoch_s", "seq", "level"))).alias("_rows"))
    return g.select("id", seconds_ts("ws").alias("window_start"),
                    seconds_ts(F.col("ws") + F.lit(window_s)).alias("window_end"),
                    F.transform("_rows", lambda r: r["level"]).alias("levels"),
                    F.size("_rows").cast("bigint").alias("n"))


def sensor_tumbling_sum(readings: DataFrame, window_s: int = 3) -> DataFrame:
    """Per sensor and tumbling window: readings and the sum of non-null levels."""
    g = readings.groupBy("id", floor_to(F.col("epoch_s"), window_s).alias("ws")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("level").alias("sum_level"))
    return g.select("id", seconds_ts("ws").alias("window_start"),
                    seconds_ts(F.col("ws") + F.lit(window_s)).alias("window_end"), "n", "sum_level")


def sensor_sliding_sum(readings: DataFrame, size_s: int = 3, slide_s: int = 2) -> DataFrame:
    """Per sensor and sliding window: readings and the sum of non-null levels."""
    g = sliding_aggregate(readings.select("id", "epoch_s", "level"), "epoch_s", size_s, slide_s, keys=["id"],
                          measures=[("n", "count", None), ("sum_level", "sum", "level")])
    return g.select("id", seconds_ts("window_start").alias("window_start"),
                    seconds_ts(F.col("window_start") + F.lit(size_s)).alias("window_end"), "n", "sum_level")


def sensor_hourly_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and hour: readings, missing levels, min, max and mean level."""
    g = readings.groupBy("id", floor_to(F.col("epoch_s"), 3600).alias("hs")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("level").isNull(), 1)).alias("n_null"),
        F.min("level").alias("min_level"), F.max("level").alias("max_level"), F.avg("level").alias("avg_level"))
    return g.select("id", seconds_ts(F.col("hs") + F.lit(3600)).alias("window_end"),
                    "n", "n_null", "min_level", "max_level", "avg_level")


def keyed_running_stats(readings: DataFrame, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Per sensor in arrival order: running sum, min and max of the non-null levels."""
    r = with_running(readings.select("seq", "id", "level"), ["id"], ["seq"], seq_bucket("seq", arrival_span),
                     [("run_sum", "sum", "level"), ("run_min", "min", "level"), ("run_max", "max", "level")])
    return r.select("seq", "id", "level", "run_sum", "run_min", "run_max")


def numbered_readings(readings: DataFrame, size: int, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Add to each reading the up to ``size - 1`` before it (``_prevs``) and its number (``_r``), the sum of ``step``."""
    bucket = seq_bucket("seq", arrival_span)
    d = with_previous_rows(readings, ["id"], ["seq"], ["level"], bucket, k=size - 1, name="_prevs")
    return with_running(d, ["id"], ["seq"], bucket, [("_r", "sum", "step")])


def count_window_fold(readings: DataFrame, size: int = 3, slide: int = 2, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Per sensor, on every ``slide``-th reading, the sum over its last ``size`` readings.

    Readings are numbered in arrival order; null levels count as readings and
    are skipped by the sum, which is null when all levels are null.
    """
    rows = readings.select("id", "seq", "level", F.lit(1).cast("long").alias("step"))
    return fold_numbered(numbered_readings(rows, size, arrival_span), slide)


def fold_numbered(d: DataFrame, slide: int) -> DataFrame:
    """The sums of :func:`count_window_fold` from :func:`numbered_readings`."""
    levels = F.concat(F.transform("_prevs", lambda r: r["level"]), F.array(F.col("level")))
    present = F.filter(levels, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(None).cast("double"), lambda acc, x: F.coalesce(acc, F.lit(0.0)) + x)
    return d.where(F.col("_r") % F.lit(slide) == 0).select(
        "id", "seq", F.size(levels).cast("int").alias("n_rows"), total.alias("sum_level"))


def rising_runs(readings: DataFrame, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Runs of strictly rising levels: ``id`` with the ``start`` and ``last`` reading (``epoch_s, seq, level``).

    A run starts at a sensor's first reading and at every reading not strictly
    above the previous one. Null levels are skipped.
    """
    order = ["epoch_s", "seq"]
    bucket = time_bucket("epoch_s", bucket_s)
    r = readings.where(F.col("level").isNotNull()).select("id", "epoch_s", "seq", "level")
    p = with_previous_row(r, ["id"], order, ["level"], bucket)
    reading = F.struct("epoch_s", "seq", "level")
    starts = p.withColumn("_start", F.when(F.col("prev").isNull() | ~(F.col("level") > F.col("prev.level")), reading))
    runs = with_running(starts, ["id"], order, bucket, [("start", "max", "_start")])
    return runs.groupBy("id", "start").agg(F.max(reading).alias("last"))


def alerts_of_runs(runs: DataFrame, duration_s: int) -> DataFrame:
    """An alert for each run that holds a reading ``duration_s`` seconds after its start or later."""
    alert_s = F.col("start.epoch_s") + F.lit(duration_s)
    return runs.where(F.col("last.epoch_s") >= alert_s).select(
        "id", seconds_ts("start.epoch_s").alias("run_start"), seconds_ts(alert_s).alias("alert_ts"))


def sensor_rise_alerts(readings: DataFrame, duration_s: int = 5, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """One alert per run of strictly rising readings that lasts ``duration_s`` (see :func:`rising_runs`)."""
    return alerts_of_runs(rising_runs(readings, bucket_s), duration_s)


# Late-data parameters of the sensor jobs: 5 s windows, 3 s disorder, 2 s lateness.
LATE_WINDOW_S, LATE_DELAY_MS, LATE_LATENESS_MS = 5, 3000, 2000


def late_row_classes(readings: DataFrame, window_s: int = LATE_WINDOW_S, delay_ms: int = LATE_DELAY_MS,
                     lateness_ms: int = LATE_LATENESS_MS) -> DataFrame:
    """Every reading with its window end and class: on_time, late_allowed or too_late."""
    c = classify_late_rows(readings, "epoch_s", "seq", window_s, delay_ms, lateness_ms)
    return c.select("seq", "id", "epoch_s", seconds_ts(F.col("window_start") + F.lit(window_s)).alias("window_end"),
                    "class")


def late_rows_side_output(readings: DataFrame, window_s: int = LATE_WINDOW_S, delay_ms: int = LATE_DELAY_MS,
                          lateness_ms: int = LATE_LATENESS_MS) -> DataFrame:
    """The side output: readings too late for their window, unchanged."""
    c = classify_late_rows(readings, "epoch_s", "seq", window_s, delay_ms, lateness_ms)
    return c.where(F.col("class") == F.lit(TOO_LATE)).select("id", "epoch_s", "level", "seq")


def window_revisions(readings: DataFrame, window_s: int = LATE_WINDOW_S, delay_ms: int = LATE_DELAY_MS,
                     lateness_ms: int = LATE_LATENESS_MS) -> DataFrame:
    """Final per-sensor window results with the number of times each was emitted.

    A window is emitted once if it has an on-time reading and again for every
    reading within the allowed lateness; too-late readings are left out.
    """
    c = classify_late_rows(readings, "epoch_s", "seq", window_s, delay_ms, lateness_ms)
    kept = c.where(F.col("class") != F.lit(TOO_LATE))
    g = kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("level").alias("sum_level"),
        (F.max(F.when(F.col("class") == F.lit("on_time"), 1).otherwise(0))
         + F.count(F.when(F.col("class") == F.lit("late_allowed"), 1))).cast("bigint").alias("emissions"))
    return g.select("id", seconds_ts(F.col("window_start") + F.lit(window_s)).alias("window_end"),
                    "n", "sum_level", "emissions")


def split_late_rows(readings: DataFrame, window_s: int = LATE_WINDOW_S, delay_ms: int = LATE_DELAY_MS,
                    lateness_ms: int = LATE_LATENESS_MS) -> tuple[DataFrame, DataFrame]:
    """(window results, side output): the two outputs of the late-data job."""
    return (window_revisions(readings, window_s, delay_ms, lateness_ms),
            late_rows_side_output(readings, window_s, delay_ms, lateness_ms))


def write_late_outputs(readings: DataFrame, windows_path: str, side_path: str, **params) -> None:
    """Write the per-window results and the too-late readings to separate tables."""
    windows, side = split_late_rows(readings, **params)
    windows.write.mode("overwrite").parquet(windows_path)
    side.write.mode("overwrite").parquet(side_path)


def _job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "sensor_readings"))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` on the ``sensor_readings`` table under ``base_dir``."
    return run


sensor_threshold_events_job = _job(sensor_threshold_events)
sensor_sql_select_job = _job(sensor_sql_select)
sensor_window_contents_job = _job(sensor_window_contents)
sensor_tumbling_sum_job = _job(sensor_tumbling_sum)
sensor_sliding_sum_job = _job(sensor_sliding_sum)
sensor_hourly_stats_job = _job(sensor_hourly_stats)
keyed_running_stats_job = _job(keyed_running_stats)
count_window_fold_job = _job(count_window_fold)
sensor_rise_alerts_job = _job(sensor_rise_alerts)
late_row_classes_job = _job(late_row_classes)
late_rows_side_output_job = _job(late_rows_side_output)
window_revisions_job = _job(window_revisions)


# --- The same results in SQL (DuckDB) over a table named sensor_readings ---------------

SENSOR_THRESHOLD_EVENTS_SQL = "SELECT id, epoch_s, level, seq FROM sensor_readings WHERE level < 4 OR level > 8"

SENSOR_SQL_SELECT_SQL = "SELECT id, epoch_s, level, seq FROM sensor_readings"

SENSOR_WINDOW_CONTENTS_SQL = """
SELECT id, epoch_ms((epoch_s - epoch_s % 5) * 1000) AS window_start, epoch_ms((epoch_s - epoch_s % 5 + 5) * 1000) AS window_end,
       list(level ORDER BY epoch_s, seq) AS levels, count(*) AS n
FROM sensor_readings GROUP BY id, epoch_s - epoch_s % 5
"""

SENSOR_TUMBLING_SUM_SQL = """
SELECT id, epoch_ms((epoch_s - epoch_s % 3) * 1000) AS window_start, epoch_ms((epoch_s - epoch_s % 3 + 3) * 1000) AS window_end,
       count(*) AS n, sum(level) AS sum_level
FROM sensor_readings GROUP BY id, epoch_s - epoch_s % 3
"""

SENSOR_SLIDING_SUM_SQL = """
WITH w AS (SELECT id, level, unnest(generate_series(epoch_s - epoch_s % 2 - 2, epoch_s - epoch_s % 2, 2)) AS ws, epoch_s
           FROM sensor_readings)
SELECT id, epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 3) * 1000) AS window_end, count(*) AS n, sum(level) AS sum_level
FROM w WHERE epoch_s < ws + 3 GROUP BY id, ws
"""

SENSOR_HOURLY_STATS_SQL = """
SELECT id, epoch_ms((epoch_s - epoch_s % 3600 + 3600) * 1000) AS window_end, count(*) AS n,
       count(*) FILTER (WHERE level IS NULL) AS n_null, min(level) AS min_level, max(level) AS max_level,
       avg(level) AS avg_level
FROM sensor_readings GROUP BY 1, 2
"""

KEYED_RUNNING_STATS_SQL = """
SELECT seq, id, level,
       sum(level) OVER w AS run_sum, min(level) OVER w AS run_min, max(level) OVER w AS run_max
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_WINDOW_FOLD_SQL = """
WITH r AS (SELECT id, seq, level,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
                  count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k,
                  sum(level) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s
           FROM sensor_readings)
SELECT id, seq, CAST(k AS INTEGER) AS n_rows, s AS sum_level FROM r WHERE rn % 2 = 0
"""

SENSOR_RISE_ALERTS_SQL = """
WITH r AS (SELECT id, epoch_s, seq, level,
                  lag(level) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS pl,
                  row_number() OVER (PARTITION BY id ORDER BY epoch_s, seq) AS rn
           FROM sensor_readings WHERE level IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR NOT (level > pl) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM r),
g AS (SELECT id, run, min(epoch_s) AS st, max(epoch_s) AS la FROM s GROUP BY id, run)
SELECT id, epoch_ms(st * 1000) AS run_start, epoch_ms((st + 5) * 1000) AS alert_ts FROM g WHERE la >= st + 5
"""

LATE_CLASSES_SQL = """
WITH m AS (SELECT *, epoch_s - epoch_s % 5 AS ws,
                  max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 3000 AS wm
           FROM sensor_readings)
SELECT *, CASE WHEN wm IS NULL OR wm < (ws + 5) * 1000 - 1 THEN 'on_time'
               WHEN wm < (ws + 5) * 1000 - 1 + 2000 THEN 'late_allowed' ELSE 'too_late' END AS class
FROM m
"""

LATE_ROW_CLASSES_SQL = f"""
SELECT seq, id, epoch_s, epoch_ms((ws + 5) * 1000) AS window_end, class FROM ({LATE_CLASSES_SQL})
"""

LATE_ROWS_SIDE_OUTPUT_SQL = f"""
SELECT id, epoch_s, level, seq FROM ({LATE_CLASSES_SQL}) WHERE class = 'too_late'
"""

WINDOW_REVISIONS_SQL = f"""
SELECT id, epoch_ms((ws + 5) * 1000) AS window_end, count(*) AS n, sum(level) AS sum_level,
       max(CASE WHEN class = 'on_time' THEN 1 ELSE 0 END) + count(*) FILTER (WHERE class = 'late_allowed') AS emissions
FROM ({LATE_CLASSES_SQL}) WHERE class <> 'too_late' GROUP BY id, ws
"""
