"""Sensor streams that go on from what earlier micro-batches left.

Running statistics, windows of a number of readings and late data depend on the
order of arrival (``seq``), not on event time. Every micro-batch is scanned with
the batch operators, with the last values of :mod:`eventlens.streaming.carried`
in front of its rows. Results do not depend on how readings are split into
micro-batches, and a run that is resumed repeats and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts
from eventlens.operators.lateness import LATE_ALLOWED, ON_TIME, TOO_LATE, classify_late_rows
from eventlens.operators.ordered import seq_bucket, with_running
from eventlens.operators.ranking import top_n
from eventlens.plans.sensors import (ARRIVAL_SPAN, LATE_CLASSES_SQL, LATE_DELAY_MS, LATE_LATENESS_MS, LATE_WINDOW_S,
                                     fold_numbered, numbered_readings)
from eventlens.sources.tables import read_table_stream, schema_of
from eventlens.streaming.carried import BatchOutputs, CarriedTable
from eventlens.streaming.runner import END_OF_INPUT_EPOCH_S, StreamRun, close_input, read_output, with_control

#: The arrival number of what is carried over, before that of any reading.
CARRIED_SEQ = -(2 ** 62)


def _process(rows: DataFrame, run: StreamRun, step) -> None:
    """Hand all available readings to ``step`` and wait until they are done."""
    (rows.writeStream.foreachBatch(BatchOutputs(step)).option("checkpointLocation", run.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def stream_keyed_running_stats(spark: SparkSession, source_dir: str, run: StreamRun | None = None,
                               max_files: int | None = None, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Running sum, minimum and maximum of each sensor's levels, one row for each reading."""
    run = run or StreamRun.fresh(spark, "keyed_running_stats")
    values = CarriedTable(spark, run, "stats", "id string, run_sum double, run_min double, run_max double")

    def step(batch: DataFrame, batch_id: int):
        names = ("run_sum", "run_min", "run_max")
        earlier = values.before(batch_id).select("id", F.lit(CARRIED_SEQ).alias("seq"),
                                                 F.lit(None).cast("double").alias("level"), *names)
        rows = earlier.unionByName(batch.select("id", "seq", "level", *(F.col("level").alias(n) for n in names)))
        merged = with_running(rows, ["id"], ["seq"], seq_bucket("seq", arrival_span),
                              [(f"_{name}", name.removeprefix("run_"), name) for name in names])
        out = merged.where(F.col("seq") > CARRIED_SEQ).select("seq", "id", "level", *(F.col(f"_{n}").alias(n) for n in names))
        last = rows.groupBy("id").agg(F.sum("run_sum").alias("run_sum"), F.min("run_min").alias("run_min"),
                                      F.max("run_max").alias("run_max"))
        return [(run.output, out)], [(values, last)]

    _process(read_table_stream(spark, source_dir, "sensor_readings", max_files), run, step)
    return read_output(spark, run.output, "seq bigint, id string, level double, run_sum double, run_min double, run_max double")


def stream_count_window_fold(spark: SparkSession, source_dir: str, run: StreamRun | None = None, size: int = 3,
                             slide: int = 2, max_files: int | None = None, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` readings.

    A sensor's last readings are carried over; the first of them has its whole
    number as ``step``, so that numbering goes on.
    """
    run = run or StreamRun.fresh(spark, "count_window_fold")
    latest = CarriedTable(spark, run, "readings", "id string, seq bigint, level double, step bigint")
    held = max(1, size - 1)

    def step(batch: DataFrame, batch_id: int):
        rows = latest.before(batch_id).withColumn("_new", F.lit(False)).unionByName(
            batch.select("id", "seq", "level", F.lit(1).cast("long").alias("step"), F.lit(True).alias("_new")))
        numbered = numbered_readings(rows, size, arrival_span)
        last = top_n(numbered, ["id"], [F.col("seq").desc()], held).select(
            "id", "seq", "level", F.when(F.col("rank") == held, F.col("_r")).otherwise(1).alias("step"))
        return [(run.output, fold_numbered(numbered.where("_new"), slide))], [(latest, last)]

    _process(read_table_stream(spark, source_dir, "sensor_readings", max_files), run, step)
    return read_output(spark, run.output, "id string, seq bigint, n_rows int, sum_level double")


def split_late_readings(spark: SparkSession, source_dir: str, run: StreamRun, close: bool = True,
                        max_files: int | None = None, window_s: int = LATE_WINDOW_S, delay_ms: int = LATE_DELAY_MS,
                        lateness_ms: int = LATE_LATENESS_MS, arrival_span: int = ARRIVAL_SPAN) -> None:
    """Window results of ``sensor_feed`` in the run's output, readings too late for them in its output ``late``.

    A reading's watermark is the highest event time that arrived before it, less
    the delay, whatever micro-batch brought that. A window's first result is due
    when the watermark passes its end and covers the readings that were on time;
    each later one within the allowed lateness gives a corrected result, numbered
    on. Windows stay in the carried table until no reading can change them.
    """
    highest = CarriedTable(spark, run, "highest", "epoch_s bigint")
    windows = CarriedTable(spark, run, "windows", "id string, window_start bigint, n bigint, sum_level double, "
                                                  "on_time boolean, late bigint, told boolean")
    last_ms = (F.col("window_start") + window_s) * 1000 - 1
    by_window = Window.partitionBy("id", "window_start").orderBy("seq")

    def step(batch: DataFrame, batch_id: int):
        before = highest.before(batch_id)
        top = before.unionByName(batch.select("epoch_s")).agg(F.max("epoch_s").alias("epoch_s"))
        readings = batch.where(F.col("epoch_s") < END_OF_INPUT_EPOCH_S)
        earlier = before.select(F.lit(None).cast("string").alias("id"), "epoch_s", F.lit(None).cast("double").alias("level"),
                                F.lit(CARRIED_SEQ).alias("seq"))
        judged = classify_late_rows(readings.unionByName(earlier), "epoch_s", "seq", window_s, delay_ms, lateness_ms,
                                    arrival_span).where(F.col("seq") > CARRIED_SEQ)
        too_late = judged.where(F.col("class") == TOO_LATE).select("id", "epoch_s", "level", "seq")

        watermark = F.lit((top.first()[0] or CARRIED_SEQ // 1000) * 1000 - delay_ms)
        rows = windows.before(batch_id).withColumn("seq", F.lit(CARRIED_SEQ)).unionByName(
            judged.where(F.col("class") != TOO_LATE).select(
                "id", "window_start", "seq", F.lit(1).cast("long").alias("n"), F.col("level").alias("sum_level"),
                (F.col("class") == ON_TIME).alias("on_time"), (F.col("class") == LATE_ALLOWED).cast("long").alias("late"),
                F.lit(False).alias("told")))
        revised = rows.select(
            "id", "window_start", "seq", F.col("late").alias("_late"), F.sum("n").over(by_window).alias("n"),
            F.sum("sum_level").over(by_window).alias("sum_level"),
            (F.sum("late").over(by_window) + F.max("on_time").over(by_window).cast("long")).alias("emission")
        ).where((F.col("seq") > CARRIED_SEQ) & (F.col("_late") > 0))
        on_time = F.col("late") == 0
        state = rows.groupBy("id", "window_start").agg(
            F.sum("n").alias("n"), F.sum("sum_level").alias("sum_level"), F.max("on_time").alias("on_time"),
            F.sum("late").alias("late"), F.max("told").alias("told"), F.sum(F.when(on_time, F.col("n"))).alias("_n"),
            F.sum(F.when(on_time, F.col("sum_level"))).alias("_sum"))
        due = watermark >= last_ms
        first = state.where(F.col("on_time") & ~F.col("told") & due).select(
            "id", "window_start", F.lit(1).cast("long").alias("emission"), F.col("_n").alias("n"), F.col("_sum").alias("sum_level"))
        results = first.unionByName(revised.select(*first.columns)).select(
            "id", seconds_ts(F.col("window_start") + window_s).alias("window_end"), "emission", "n", "sum_level")
        still_open = state.where(watermark < last_ms + lateness_ms).withColumn("told", F.col("told") | due)
        return [(run.output, results), (run.output_for("late"), too_late)], [(windows, still_open), (highest, top)]

    def process() -> None:
        _process(with_control(spark, read_table_stream(spark, source_dir, "sensor_feed", max_files), run), run, step)

    process()
    if close:
        close_input(spark, run, schema_of("sensor_feed"), {"epoch_s": END_OF_INPUT_EPOCH_S})
        process()


def stream_window_revisions(spark: SparkSession, source_dir: str, run: StreamRun | None = None, **options) -> DataFrame:
    """Every result of :func:`split_late_readings`: ``id, window_end, emission, n, sum_level``."""
    run = run or StreamRun.fresh(spark, "window_revisions")
    split_late_readings(spark, source_dir, run, **options)
    return read_output(spark, run.output, "id string, window_end timestamp, emission bigint, n bigint, sum_level double")


def stream_late_rows_side_output(spark: SparkSession, source_dir: str, run: StreamRun | None = None, **options) -> DataFrame:
    """The readings that :func:`split_late_readings` sets aside, unchanged."""
    run = run or StreamRun.fresh(spark, "late_rows_side_output")
    split_late_readings(spark, source_dir, run, **options)
    return read_output(spark, run.output_for("late"), "id string, epoch_s bigint, level double, seq bigint")


# --- The same results in SQL (DuckDB) over a table named sensor_feed --------------------

_FEED_CLASSES_SQL = LATE_CLASSES_SQL.replace("sensor_readings", "sensor_feed")

LATE_FEED_ROWS_SQL = f"SELECT id, epoch_s, level, seq FROM ({_FEED_CLASSES_SQL}) WHERE class = 'too_late'"

FEED_REVISIONS_SQL = f"""
WITH c AS (SELECT *, CAST(class = 'on_time' AS BIGINT) AS on_time FROM ({_FEED_CLASSES_SQL}) WHERE class <> 'too_late'),
r AS (SELECT id, ws, class, max(on_time) OVER w + sum(1 - on_time) OVER w AS emission, count(*) OVER w AS n,
             sum(level) OVER w AS sum_level
      FROM c WINDOW w AS (PARTITION BY id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT id, epoch_ms((ws + 5) * 1000) AS window_end, CAST(emission AS BIGINT) AS emission, n, sum_level
FROM r WHERE class = 'late_allowed'
UNION ALL
SELECT id, epoch_ms((ws + 5) * 1000), 1, count(*), sum(level) FROM c WHERE class = 'on_time' GROUP BY id, ws
"""
