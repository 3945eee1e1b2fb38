"""Shop click-stream analytics over the user-behaviour log.

Rows are ``user_id, item_id, category_id, behavior, epoch_s, seq``: one page
view (``pv``), add to cart (``cart``), favourite (``fav``) or purchase (``buy``)
per row. Behaviour values are compared exactly as recorded, so ``PV`` or a
padded ``pv `` is not a view. Times are epoch seconds in UTC.

Each job is a function of DataFrames; the ``*_job(spark, base_dir)`` variants
read the ``user_behavior`` table under ``base_dir``. The ``*_SQL`` constants
state the same results in plain SQL over a table named ``user_behavior`` and
serve as test oracles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.slots import visitor_slot
from eventlens.functions.time import floor_to, seconds_ts, utc_day
from eventlens.operators.ordered import seq_bucket, with_running
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import possible_leaders, sliding_aggregate
from eventlens.sources.tables import read_table

HOUR = 3600
SHOP_BEHAVIORS = ("pv", "cart", "fav", "buy")   # the four behaviour types of the shop log
# Arrival numbers per bucket for scans in arrival order (see operators.ordered).
ARRIVAL_SPAN = 1 << 20


def _views(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == F.lit("pv"))


def _hour_start(col: str = "epoch_s"):
    return floor_to(F.col(col), HOUR)


def hot_ranking(df: DataFrame, key: str, size: int = HOUR, slide: int = 300, n: int = 3) -> DataFrame:
    """Top ``n`` values of ``key`` by row count in every sliding window.

    Ties go to the smaller key. Returns ``window_end, rank, <key>, n``. Keys
    that cannot lead are left out before rows are written out by window.
    """
    pane = math.gcd(size, slide)
    panes = sliding_aggregate(df.select(key, "epoch_s"), "epoch_s", pane, pane, keys=[key])
    counts = sliding_aggregate(possible_leaders(panes, key, "n", "window_start", size, n), "window_start", size, slide,
                               keys=[key], measures=[("n", "sum", "n")])
    ranked = top_n(counts, ["window_start"], [F.col("n").desc(), F.col(key).asc()], n)
    return ranked.select(seconds_ts(F.col("window_start") + F.lit(size)).alias("window_end"),
                         F.col("rank"), F.col(key), F.col("n"))


def hot_items(behavior: DataFrame, size: int = HOUR, slide: int = 300, n: int = 3) -> DataFrame:
    """Top three most-viewed items per one-hour window sliding by five minutes."""
    return hot_ranking(_views(behavior), "item_id", size, slide, n)


def hot_categories(behavior: DataFrame, size: int = HOUR, slide: int = 300, n: int = 3) -> DataFrame:
    """Top three most-viewed categories per sliding window; views without a category are left out."""
    views = _views(behavior).where(F.col("category_id").isNotNull())
    return hot_ranking(views, "category_id", size, slide, n)


def top_items_per_behavior(behavior: DataFrame, n: int = 3) -> DataFrame:
    """Per hour and behaviour type, the ``n`` items with most rows (ties to the smaller id)."""
    rows = behavior.where(F.col("behavior").isin(*SHOP_BEHAVIORS))
    counts = rows.groupBy(_hour_start().alias("hs"), "behavior", "item_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n(counts, ["hs", "behavior"], [F.col("n").desc(), F.col("item_id").asc()], n)
    return ranked.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "behavior",
                         "rank", "item_id", "n")


def hourly_behavior_counts(behavior: DataFrame) -> DataFrame:
    """Rows and distinct users per hour and exact behaviour value (null is a group)."""
    agg = behavior.groupBy(_hour_start().alias("hs"), "behavior").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
    return agg.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "behavior", "n", "users")


def page_views(behavior: DataFrame) -> DataFrame:
    """Hourly count of page views; hours without views are absent."""
    agg = _views(behavior).groupBy(_hour_start().alias("hs")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "n")


def unique_visitors(behavior: DataFrame) -> DataFrame:
    """Exact distinct users per hour over all behaviours.

    Spark plans this as a partial aggregation on ``(hour, user)`` followed by a
    count per hour, so no task holds an hour's whole user set.
    """
    agg = behavior.groupBy(_hour_start().alias("hs")).agg(F.count_distinct("user_id").alias("n"))
    return agg.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "n")


def slot_bitmaps(behavior: DataFrame) -> DataFrame:
    """Per hour, the visitor bitmap as chunks: ``hs, chunk, bitmap``.

    Slot ``s`` sets bit ``s`` of a 2^29-bit bitmap. Spark's bitmap aggregates
    keep 32,768-bit chunks, each a fixed 4 KiB that merges map-side, so an
    hour's bitmap is spread over up to 16,384 rows instead of one 64 MiB value.
    """
    pos = visitor_slot("user_id") + F.lit(1)
    return (behavior.select(_hour_start().alias("hs"), pos.alias("pos"))
            .groupBy("hs", F.bitmap_bucket_number("pos").alias("chunk"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("pos")).alias("bitmap")))


def unique_visitors_bitmap(behavior: DataFrame) -> DataFrame:
    """Hourly visitor count as the number of occupied visitor slots.

    Never above the exact distinct count; equal to it when no two users of the
    hour share a slot.
    """
    counts = slot_bitmaps(behavior).groupBy("hs").agg(F.sum(F.bitmap_count("bitmap")).alias("n"))
    return counts.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "n")


def unique_visitors_approx(behavior: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per hour from a mergeable HyperLogLog sketch.

    The sketch has a fixed size (``2^lg_config_k`` registers, relative error
    about ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default) whatever the
    number of users, and partial sketches merge across tasks.
    """
    agg = behavior.groupBy(_hour_start().alias("hs")).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    return agg.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"),
                      F.hll_sketch_estimate("sketch").cast("double").alias("n"))


def new_visitors(behavior: DataFrame) -> DataFrame:
    """Per hour and occupied visitor slot, the first-arriving row (smallest seq)."""
    first = (behavior.select(_hour_start().alias("hs"), visitor_slot("user_id").alias("slot"), "seq", "user_id")
             .groupBy("hs", "slot").agg(F.min(F.struct("seq", "user_id")).alias("f")))
    return first.select(seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "slot",
                        F.col("f.user_id").alias("user_id"), F.col("f.seq").alias("seq"))


def category_daily_visitors(behavior: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC day and category, over all behaviours."""
    rows = behavior.where(F.col("category_id").isNotNull())
    return rows.groupBy(utc_day("epoch_s").alias("day"), "category_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))


def watermark_window_counts(behavior: DataFrame, delay_ms: int = 1, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Hourly page views under an ascending watermark, with the views it drops.

    A row's watermark is the highest event time among rows that arrived before
    it (any behaviour), minus ``delay_ms``. A view whose hour ended (end minus
    1 ms) at or before that watermark is dropped. The running maximum over
    arrival order is computed per range of arrival numbers plus a carry from
    the ranges before, so no task scans the whole log.
    """
    marked = with_running(behavior.select("seq", "epoch_s", "behavior"), [], ["seq"],
                          seq_bucket("seq", arrival_span), [("prev_max", "max", "epoch_s")], inclusive=False)
    views = _views(marked).withColumn("hs", _hour_start())
    wm_ms = F.col("prev_max") * F.lit(1000) - F.lit(delay_ms)
    last_ms = (F.col("hs") + F.lit(HOUR)) * F.lit(1000) - F.lit(1)
    dropped = F.coalesce(wm_ms >= last_ms, F.lit(False))
    agg = views.groupBy("hs").agg(F.count(F.when(~dropped, 1)).alias("n"),
                                  F.count(F.when(dropped, 1)).alias("dropped"))
    return agg.where(F.col("n") > 0).select(
        seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"), "n", "dropped")


def _job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "user_behavior"))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` on the ``user_behavior`` table under ``base_dir``."
    return run


hot_items_job = _job(hot_items)
hot_categories_job = _job(hot_categories)
top_items_per_behavior_job = _job(top_items_per_behavior)
hourly_behavior_counts_job = _job(hourly_behavior_counts)
page_views_job = _job(page_views)
unique_visitors_job = _job(unique_visitors)
unique_visitors_bitmap_job = _job(unique_visitors_bitmap)
unique_visitors_approx_job = _job(unique_visitors_approx)
new_visitors_job = _job(new_visitors)
category_daily_visitors_job = _job(category_daily_visitors)
watermark_window_counts_job = _job(watermark_window_counts)


# --- The same results in SQL (DuckDB dialect) over a table named user_behavior ---------

HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, epoch_s - epoch_s % 300 AS p FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, unnest(generate_series(p - 3300, p, 300)) AS ws FROM v),
c AS (SELECT ws, item_id, count(*) AS n FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, item_id) AS rk FROM c)
SELECT epoch_ms((ws + 3600) * 1000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, n
FROM r WHERE rk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH v AS (SELECT category_id, epoch_s - epoch_s % 300 AS p FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, unnest(generate_series(p - 3300, p, 300)) AS ws FROM v),
c AS (SELECT ws, category_id, count(*) AS n FROM w GROUP BY ws, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, category_id) AS rk FROM c)
SELECT epoch_ms((ws + 3600) * 1000) AS window_end, CAST(rk AS INTEGER) AS rank, category_id, n
FROM r WHERE rk <= 3
"""

TOP_ITEMS_PER_BEHAVIOR_SQL = """
WITH c AS (SELECT epoch_s - epoch_s % 3600 AS hs, behavior, item_id, count(*) AS n FROM user_behavior
           WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY hs, behavior ORDER BY n DESC, item_id) AS rk FROM c)
SELECT epoch_ms((hs + 3600) * 1000) AS window_end, behavior, CAST(rk AS INTEGER) AS rank, item_id, n
FROM r WHERE rk <= 3
"""

HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT epoch_ms((epoch_s - epoch_s % 3600 + 3600) * 1000) AS window_end, behavior,
       count(*) AS n, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1, 2
"""

PAGE_VIEWS_SQL = """
SELECT epoch_ms((epoch_s - epoch_s % 3600 + 3600) * 1000) AS window_end, count(*) AS n
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT epoch_ms((epoch_s - epoch_s % 3600 + 3600) * 1000) AS window_end, count(DISTINCT user_id) AS n
FROM user_behavior GROUP BY 1
"""

# The slot fold h = (h * 25 + code) mod 2^29 over the decimal text of user_id.
VISITOR_SLOT_SQL_EXPR = ("list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
                         "lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 25 + c) % 536870912, "
                         "CAST(0 AS BIGINT))")

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT epoch_ms((epoch_s - epoch_s % 3600 + 3600) * 1000) AS window_end,
       count(DISTINCT {VISITOR_SLOT_SQL_EXPR}) AS n
FROM user_behavior GROUP BY 1
"""

NEW_VISITORS_SQL = f"""
WITH s AS (SELECT epoch_s - epoch_s % 3600 AS hs, {VISITOR_SLOT_SQL_EXPR} AS slot, user_id, seq
           FROM user_behavior),
r AS (SELECT *, row_number() OVER (PARTITION BY hs, slot ORDER BY seq) AS rk FROM s)
SELECT epoch_ms((hs + 3600) * 1000) AS window_end, slot, user_id, seq FROM r WHERE rk = 1
"""

CATEGORY_DAILY_VISITORS_SQL = """
SELECT CAST(epoch_ms(epoch_s * 1000) AS DATE) AS day, category_id,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2
"""

WATERMARK_WINDOW_COUNTS_SQL = """
WITH m AS (SELECT behavior, epoch_s, epoch_s - epoch_s % 3600 AS hs,
                  max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM user_behavior),
v AS (SELECT hs, coalesce(pm * 1000 - 1 >= (hs + 3600) * 1000 - 1, false) AS dropped FROM m WHERE behavior = 'pv'),
a AS (SELECT hs, count(*) FILTER (WHERE NOT dropped) AS n, count(*) FILTER (WHERE dropped) AS dropped
      FROM v GROUP BY hs)
SELECT epoch_ms((hs + 3600) * 1000) AS window_end, n, dropped FROM a WHERE n > 0
"""
