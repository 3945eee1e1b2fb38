"""Structured Streaming forms of the analytics jobs.

Each ``*_stream`` function maps a streaming DataFrame of input rows (with an
event-time column ``ts`` and a watermark) to a streaming result; each
``stream_*`` function runs one job end to end: it reads the input folder as a
file stream, checkpoints progress and state under the run folder, appends
results per micro-batch to the run's output folder, and, when asked, closes the
input so every open window and timer is finished. Re-running a ``stream_*``
function with the same :class:`StreamRun` resumes from its checkpoint.

Windowed counts use Spark's streaming aggregation in append mode: a window is
emitted once, after the watermark passes its end. Long sliding windows are
kept as pane counts only (five minutes for hot items, five seconds for URLs and
ad clicks); windows are built per micro-batch once the watermark closes them
(:mod:`eventlens.streaming.panes`), so state does not grow with the number of
windows per row. Rankings are taken per micro-batch from the windows closed in that
batch (a window's rows are always emitted together). Order-sensitive jobs run
their batch form over rows that are complete (:mod:`eventlens.streaming.settled`);
where each order, transaction or rise is decided once, the undecided rows wait
(:mod:`eventlens.streaming.decisions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.slots import visitor_slot
from eventlens.functions.text import split_words
from eventlens.functions.time import floor_to
from eventlens.operators.ranking import top_n
from eventlens.plans.logins import login_fail_consecutive, login_fail_repeats
from eventlens.plans.orders import order_pay_latency
from eventlens.plans.shop import SHOP_BEHAVIORS
from eventlens.plans.words import running_word_count
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.tables import read_table_stream, schema_of
from eventlens.streaming.carried import BatchOutputs, CarriedTable
from eventlens.streaming.decisions import order_status_writer, reconciliation_writer, rise_alert_writer
from eventlens.streaming.panes import PaneWindowWriter, pane_counts
from eventlens.streaming.sightings import FirstSightingWriter, delay_seconds
from eventlens.streaming.settled import Settled
from eventlens.streaming.runner import (DEFAULT_DELAY, END_OF_INPUT_EPOCH_S, FLUSH_EPOCH_S, StreamRun, close_input, drop_end,
                                        keep, read_output, run_available, start_appending,
                                        with_control)

# Access-log lines whose times are the end-of-input moment and the flush moment.
END_OF_INPUT_LOG_LINE = "- - - 31/12/9999:23:59:59 +0000 - -"
FLUSH_LOG_LINE = "- - - 01/12/9999:23:59:59 +0000 - -"


def event_rows(spark: SparkSession, data: DataFrame, run: StreamRun, ts, delay: str) -> DataFrame:
    """Input rows plus the run's control rows, with event time ``ts`` and a watermark."""
    return with_control(spark, data, run).withColumn("ts", ts).withWatermark("ts", delay)


def _close_and_finish(spark, run, schema, marker, starts, close: bool) -> None:
    run_available(starts)
    if close:
        close_input(spark, run, schema, marker)
        run_available(starts)


def _seconds(col="epoch_s"):
    return F.timestamp_seconds(col)


# --- windowed counts ----------------------------------------------------------

def page_views_stream(rows: DataFrame) -> DataFrame:
    views = drop_end(keep(rows, F.col("behavior") == F.lit("pv")))
    agg = views.groupBy(F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.end").alias("window_end"), "n")


def unique_visitors_stream(rows: DataFrame) -> DataFrame:
    """Distinct users per hour: (hour, user) groups first, then a count per hour."""
    users = drop_end(rows).groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_r"))
    agg = users.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("h.end").alias("window_end"), "n")


def top_items_per_behavior_stream(rows: DataFrame) -> DataFrame:
    """Rows per hour, behaviour type and item, once the hour has closed."""
    known = drop_end(keep(rows, F.col("behavior").isin(*SHOP_BEHAVIORS)))
    counts = known.groupBy(F.window("ts", "1 hour").alias("w"), "behavior", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.end").alias("window_end"), "behavior", "item_id", "n")


def rank_items_per_behavior(batch: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` items with most rows of each closed hour and behaviour type; ties go to the smaller id."""
    ranked = top_n(batch, ["window_end", "behavior"], [F.col("n").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "behavior", "rank", "item_id", "n")


def channel_stats_stream(rows: DataFrame) -> DataFrame:
    agg = drop_end(rows).groupBy(F.window("ts", "1 minute", "5 seconds").alias("w"), "channel", "behavior") \
        .agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "channel", "behavior", "n")


def new_visitor_rows(rows: DataFrame) -> DataFrame:
    """Hour, visitor slot, user, arrival number and event time of each input row."""
    return drop_end(rows).select(floor_to(F.col("epoch_s"), 3600).alias("hs"),
                                 visitor_slot("user_id").alias("slot"), "user_id", "seq", "epoch_s")


# --- runners ---------------------------------------------------------------------

def _windowed_run(spark, run, data_fn, table, ts, build, transform=None, delay=DEFAULT_DELAY,
                  close=True, marker=None, schema=None):
    schema = schema or schema_of(table)
    marker = marker or {"epoch_s": END_OF_INPUT_EPOCH_S}

    def starts():
        rows = event_rows(spark, data_fn(), run, ts, delay)
        return [start_appending(build(rows), run.output, run.checkpoint, transform)]

    _close_and_finish(spark, run, schema, marker, starts, close)


def stream_page_views(spark: SparkSession, source_dir: str, run: StreamRun | None = None,
                      delay: str = DEFAULT_DELAY, close: bool = True, max_files: int | None = None) -> DataFrame:
    run = run or StreamRun.fresh(spark, "page_views")
    _windowed_run(spark, run, lambda: read_table_stream(spark, source_dir, "user_behavior", max_files),
                  "user_behavior", _seconds(), page_views_stream, delay=delay, close=close)
    return read_output(spark, run.output, "window_end timestamp, n bigint")


def stream_unique_visitors(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    run = run or StreamRun.fresh(spark, "unique_visitors")
    _windowed_run(spark, run, lambda: read_table_stream(spark, source_dir, "user_behavior", max_files),
                  "user_behavior", _seconds(), unique_visitors_stream, delay=delay, close=close)
    return read_output(spark, run.output, "window_end timestamp, n bigint")


def stream_hot_items(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    """Top three items by page views per hour sliding by five minutes, from five-minute panes."""
    run = run or StreamRun.fresh(spark, "hot_items")

    def starts():
        rows = event_rows(spark, read_table_stream(spark, source_dir, "user_behavior", max_files), run, _seconds(),
                          delay)
        # Control rows (end marker and flush row) pass the page-view filter.
        views = rows.where(F.coalesce(F.col("behavior") == F.lit("pv"), F.lit(False))
                           | (F.col("ts") >= F.timestamp_seconds(F.lit(FLUSH_EPOCH_S))))
        return [_start_pane_windows(spark, run, views, ["item_id"], 3600, 300, 300, 3)]

    _close_and_finish(spark, run, schema_of("user_behavior"),
                      [{"epoch_s": END_OF_INPUT_EPOCH_S}, {"epoch_s": FLUSH_EPOCH_S}], starts, close)
    return read_output(spark, run.output, "window_end timestamp, rank int, item_id bigint, n bigint")


def stream_top_items_per_behavior(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    run = run or StreamRun.fresh(spark, "top_items_per_behavior")
    _windowed_run(spark, run, lambda: read_table_stream(spark, source_dir, "user_behavior", max_files),
                  "user_behavior", _seconds(), top_items_per_behavior_stream, rank_items_per_behavior, delay, close)
    return read_output(spark, run.output, "window_end timestamp, behavior string, rank int, item_id bigint, n bigint")


def stream_channel_stats(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    run = run or StreamRun.fresh(spark, "channel_stats")
    _windowed_run(spark, run, lambda: read_table_stream(spark, source_dir, "marketing_events", max_files),
                  "marketing_events", F.timestamp_millis("epoch_ms"), channel_stats_stream, delay=delay, close=close,
                  marker={"epoch_ms": END_OF_INPUT_EPOCH_S * 1000})
    return read_output(spark, run.output, "window_start timestamp, window_end timestamp, channel string, "
                                          "behavior string, n bigint")


def _start_pane_windows(spark, run, rows, keys, size, slide, pane, top=None):
    writer = PaneWindowWriter(spark, run, keys, size, slide, pane, top)
    return (pane_counts(rows, keys, pane).writeStream.foreachBatch(writer)
            .option("checkpointLocation", run.checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def _ad_clicks_run(spark, source_dir, run, keys, delay, close, max_files):
    def starts():
        rows = event_rows(spark, read_table_stream(spark, source_dir, "ad_clicks", max_files), run, _seconds(), delay)
        return [_start_pane_windows(spark, run, rows, keys, 3600, 5, 5)]

    _close_and_finish(spark, run, schema_of("ad_clicks"),
                      [{"epoch_s": END_OF_INPUT_EPOCH_S}, {"epoch_s": FLUSH_EPOCH_S}], starts, close)


def stream_ad_clicks_by_province(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    """Clicks per province in one-hour windows sliding by five seconds, from five-second panes."""
    run = run or StreamRun.fresh(spark, "ad_clicks_by_province")
    _ad_clicks_run(spark, source_dir, run, ["province"], delay, close, max_files)
    return read_output(spark, run.output, "window_end timestamp, province string, n bigint")


def stream_ad_clicks_by_province_ad(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    """Clicks per province and ad in one-hour windows sliding by five seconds, from five-second panes."""
    run = run or StreamRun.fresh(spark, "ad_clicks_by_province_ad")
    _ad_clicks_run(spark, source_dir, run, ["province", "ad_id"], delay, close, max_files)
    return read_output(spark, run.output, "window_end timestamp, province string, ad_id bigint, n bigint")


def stream_hot_urls(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None):
    """Hot URLs over raw log lines; unparseable lines go to the run's quarantine output."""
    run = run or StreamRun.fresh(spark, "hot_urls")
    schema = schema_of("access_log")

    def starts():
        parsed = parse_access_log(with_control(spark, read_table_stream(spark, source_dir, "access_log", max_files),
                                               run))
        good = parsed.where(F.col("reason").isNull()).withWatermark("ts", delay)
        main = _start_pane_windows(spark, run, good, ["url"], 600, 5, 5, 3)
        bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
        quarantine = start_appending(bad, run.output_for("quarantine"), run.checkpoint_for("quarantine"))
        return [main, quarantine]

    _close_and_finish(spark, run, schema, [{"line": END_OF_INPUT_LOG_LINE}, {"line": FLUSH_LOG_LINE}], starts, close)
    return read_output(spark, run.output, "window_end timestamp, rank int, url string, n bigint")


_ALERT_OUT = "user_id bigint, first_ts timestamp, first_seq bigint, second_ts timestamp, second_seq bigint"


def _foreach_run(spark, source_dir, table, writer, run, close, max_files):
    """Hand each micro-batch of a table to ``writer``, which keeps what it needs of it."""
    def process() -> None:
        rows = with_control(spark, read_table_stream(spark, source_dir, table, max_files), run)
        (rows.writeStream.foreachBatch(writer).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    process()
    if close:
        close_input(spark, run, schema_of(table), {"epoch_s": END_OF_INPUT_EPOCH_S})
        process()


def _settled_run(spark, source_dir, table, settled: Settled, run, delay, close, max_files):
    _foreach_run(spark, source_dir, table, settled.writer(spark, run, delay), run, close, max_files)


def stream_login_fail_repeats(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None, gap_s=2):
    """Failed logins at most ``gap_s`` seconds after the user's previous failure."""
    run = run or StreamRun.fresh(spark, "login_fail_repeats")
    settled = Settled(lambda rows: login_fail_repeats(rows, gap_s), "second_ts",
                      "user_id bigint, event_type string, epoch_s bigint, seq bigint", back_s=gap_s)
    _settled_run(spark, source_dir, "logins", settled, run, delay, close, max_files)
    return read_output(spark, run.output, _ALERT_OUT)


def stream_login_fail_consecutive(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None, gap_s=2):
    """Adjacent failed logins of a user less than ``gap_s`` seconds apart."""
    run = run or StreamRun.fresh(spark, "login_fail_consecutive")
    settled = Settled(lambda rows: login_fail_consecutive(rows, gap_s), "second_ts",
                      "user_id bigint, event_type string, epoch_s bigint, seq bigint", back_s=gap_s)
    _settled_run(spark, source_dir, "logins", settled, run, delay, close, max_files)
    return read_output(spark, run.output, _ALERT_OUT)


def stream_order_pay_latency(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None, within_s=900):
    """Orders whose first payment comes less than ``within_s`` seconds after their creation."""
    run = run or StreamRun.fresh(spark, "order_pay_latency")
    settled = Settled(lambda rows: order_pay_latency(rows, within_s), "created_ts",
                      "order_id bigint, event_type string, epoch_s bigint, seq bigint", ahead_s=within_s)
    _settled_run(spark, source_dir, "order_events", settled, run, delay, close, max_files)
    return read_output(spark, run.output, "order_id bigint, created_ts timestamp, paid_ts timestamp, seconds bigint")


def stream_order_timeouts(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None, within_s=900):
    """Each order's status, as soon as it is final: paid, timeout or pay_without_create."""
    run = run or StreamRun.fresh(spark, "order_timeouts")
    _foreach_run(spark, source_dir, "order_events", order_status_writer(spark, run, delay, within_s), run, close, max_files)
    return read_output(spark, run.output, "order_id bigint, status string")


def stream_sensor_rise_alerts(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None, duration_s=5):
    """An alert for each run of rising levels that lasts ``duration_s`` seconds."""
    run = run or StreamRun.fresh(spark, "sensor_rise_alerts")
    _foreach_run(spark, source_dir, "sensor_readings", rise_alert_writer(spark, run, delay, duration_s), run, close, max_files)
    return read_output(spark, run.output, "id string, run_start timestamp, alert_ts timestamp")


def stream_new_visitors(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None,
                        client_factory=None):
    """First sightings per hour and visitor slot, emitted in the micro-batch that brings them.

    With ``client_factory`` each hour's number of slots is upserted to a key-value store as it grows.
    """
    run = run or StreamRun.fresh(spark, "new_visitors")
    writer = FirstSightingWriter(spark, run, delay_seconds(spark, delay), client_factory)

    def starts():
        rows = with_control(spark, read_table_stream(spark, source_dir, "user_behavior", max_files), run) \
            .withColumn("ts", _seconds())
        return [new_visitor_rows(rows).writeStream.foreachBatch(writer)
                .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()]

    _close_and_finish(spark, run, schema_of("user_behavior"), {"epoch_s": END_OF_INPUT_EPOCH_S}, starts, close)
    return writer.sightings.read().drop("day")


def stream_reconcile_payments(spark, source_dir, run=None, delay=DEFAULT_DELAY, close=True, max_files=None,
                              tolerance_s: int = 300):
    """Payments (order_events) and receipts matched by tx_id within ``tolerance_s`` seconds."""
    run = run or StreamRun.fresh(spark, "reconcile_payments")
    writer = reconciliation_writer(spark, run, delay, tolerance_s)

    def starts():
        orders = with_control(spark, read_table_stream(spark, source_dir, "order_events", max_files), run)
        is_end = F.col("epoch_s") == F.lit(END_OF_INPUT_EPOCH_S)
        # The end of the input is the end of both sides.
        sides = F.when(is_end, F.array(F.lit("pay"), F.lit("receipt"))).otherwise(F.array(F.lit("pay")))
        pays = orders.where(is_end | ((F.col("event_type") == "pay") & (F.col("tx_id") != ""))).select(
            "tx_id", F.explode(sides).alias("side"), "epoch_s", "seq", "order_id",
            F.lit(None).cast("string").alias("pay_channel"))
        receipts = read_table_stream(spark, source_dir, "receipts", max_files).select(
            "tx_id", F.lit("receipt").alias("side"), "epoch_s", F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("bigint").alias("order_id"), "pay_channel")
        return [pays.unionByName(receipts).writeStream.foreachBatch(writer)
                .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()]

    _close_and_finish(spark, run, schema_of("order_events"), {"epoch_s": END_OF_INPUT_EPOCH_S}, starts, close)
    return read_output(spark, run.output, "tx_id string, status string, order_id bigint, pay_channel string")


def stream_running_word_count(spark, source_dir, run=None, max_files=None, **_):
    """For each word of each line, how often the word has come up so far."""
    run = run or StreamRun.fresh(spark, "running_word_count")
    totals = CarriedTable(spark, run, "totals", "word string, n bigint")

    def step(lines: DataFrame, batch_id: int):
        before = totals.before(batch_id)
        found = running_word_count(lines)
        counted = found.join(before.withColumnRenamed("n", "_before"), "word", "left").select(
            "seq", "pos", "word", (F.col("n") + F.coalesce("_before", F.lit(0))).alias("n"))
        words = found.groupBy("word").agg(F.max("n").alias("n")).unionByName(before)
        return [(run.output, counted)], [(totals, words.groupBy("word").agg(F.sum("n").alias("n")))]

    (read_table_stream(spark, source_dir, "text_lines", max_files).writeStream.foreachBatch(BatchOutputs(step))
     .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start().awaitTermination())
    return read_output(spark, run.output, "seq bigint, pos int, word string, n bigint")


def stream_word_count(spark, source_dir, run=None, max_files=None, **_):
    """Running totals per word, upserted per micro-batch; the result is the latest total per word."""
    run = run or StreamRun.fresh(spark, "word_count")

    def starts():
        lines = read_table_stream(spark, source_dir, "text_lines", max_files)
        counts = lines.select(F.explode(split_words("line")).alias("word")).groupBy("word") \
            .agg(F.count(F.lit(1)).alias("n"))
        return [start_appending(counts, run.output, run.checkpoint, output_mode="update")]

    run_available(starts)
    return latest_totals(read_output(spark, run.output, "word string, n bigint"), ["word"])


def latest_totals(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last (largest, as totals never fall) value per key of an update stream's output."""
    return updates.groupBy(*keys).agg(F.max("n").alias("n"))


def stream_processing_time_counts(spark, source_dir, run=None, window: str = "10 seconds", max_files=None, **_):
    """Rows per window of the machine clock at which they were processed."""
    run = run or StreamRun.fresh(spark, "processing_time_counts")

    def starts():
        rows = read_table_stream(spark, source_dir, "user_behavior", max_files)
        counts = rows.withColumn("arrival", F.current_timestamp()).groupBy(F.window("arrival", window).alias("w")) \
            .agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("window_start"),
                                                      F.col("w.end").alias("window_end"), "n")
        return [start_appending(counts, run.output, run.checkpoint, output_mode="update")]

    run_available(starts)
    out = read_output(spark, run.output, "window_start timestamp, window_end timestamp, n bigint")
    return out.groupBy("window_start", "window_end").agg(F.max("n").alias("n"))


# --- table-level entry points: the input folder is the base folder of the tables ---

def stream_hot_items_job(spark, base_dir):
    return stream_hot_items(spark, base_dir)


def stream_hot_urls_job(spark, base_dir):
    return stream_hot_urls(spark, base_dir)


def stream_page_views_job(spark, base_dir):
    return stream_page_views(spark, base_dir)


def stream_unique_visitors_job(spark, base_dir):
    return stream_unique_visitors(spark, base_dir)


def stream_new_visitors_job(spark, base_dir):
    return stream_new_visitors(spark, base_dir)


def stream_channel_stats_job(spark, base_dir):
    return stream_channel_stats(spark, base_dir)


def stream_ad_clicks_by_province_job(spark, base_dir):
    return stream_ad_clicks_by_province(spark, base_dir)


def stream_ad_clicks_by_province_ad_job(spark, base_dir):
    return stream_ad_clicks_by_province_ad(spark, base_dir)


def stream_word_count_job(spark, base_dir):
    return stream_word_count(spark, base_dir)


def stream_running_word_count_job(spark, base_dir):
    return stream_running_word_count(spark, base_dir)


def stream_login_fail_repeats_job(spark, base_dir):
    return stream_login_fail_repeats(spark, base_dir)


def stream_login_fail_consecutive_job(spark, base_dir):
    return stream_login_fail_consecutive(spark, base_dir)


def stream_order_pay_latency_job(spark, base_dir):
    return stream_order_pay_latency(spark, base_dir)


def stream_order_timeouts_job(spark, base_dir):
    return stream_order_timeouts(spark, base_dir)


def stream_sensor_rise_alerts_job(spark, base_dir):
    return stream_sensor_rise_alerts(spark, base_dir)


def stream_reconcile_payments_job(spark, base_dir):
    return stream_reconcile_payments(spark, base_dir)


def processing_time_window_count_job(spark, base_dir):
    return stream_processing_time_counts(spark, base_dir)
