"""Reports on what customers do over time: visits, the way to a purchase, ad credit, baskets.

Rows are those of ``user_behavior`` (``user_id, item_id, category_id, behavior,
epoch_s, seq``) and ``ad_clicks`` (``user_id, ad_id, province, city, epoch_s``).
Behaviour values are compared exactly as recorded.

A user may own a large share of all rows, so rows are first summed up per key and
stretch of time, which happens before any shuffle, and only the sums are ordered.
The ``*_SQL`` constants state the same results in SQL over tables of these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts, utc_day
from eventlens.operators.ordered import time_bucket, with_running
from eventlens.operators.ranking import top_n
from eventlens.sources.tables import read_table

DAY = 86400
#: Distinct items of one basket that a task pairs with all others of it.
BASKET_BLOCK = 1024


def user_sessions(behavior: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each user's visits: rows of which each follows the one before within ``gap_s`` seconds.

    Rows of one user in one stretch of ``gap_s`` seconds always belong together,
    so visits are chains of such stretches, and a user has no more of them to
    order than the log has time. Returns ``user_id, session_start, session_end,
    events, items`` (distinct ones) and ``buys``.
    """
    stretch = ["user_id", "_stretch"]
    per_item = (behavior.groupBy("user_id", time_bucket("epoch_s", gap_s).alias("_stretch"), "item_id")
                .agg(F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"), F.count("*").alias("events"),
                     F.count_if(F.col("behavior") == "buy").alias("buys")))
    by_user = Window.partitionBy("user_id").orderBy("_stretch")
    spans = per_item.groupBy(*stretch).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.col("first") - F.lag("last").over(by_user)
    starts = spans.withColumn("_opens", F.when(pause.isNull() | (pause > gap_s), F.col("first")))
    visits = starts.select(*stretch, F.max("_opens").over(by_user).alias("_start"))
    return (per_item.join(visits, stretch).groupBy("user_id", "_start", "item_id")
            .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("buys").alias("buys"))
            .groupBy("user_id", "_start")
            .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.count("*").alias("items"),
                 F.sum("buys").alias("buys"))
            .select("user_id", seconds_ts("_start").alias("session_start"), seconds_ts("last").alias("session_end"),
                    "events", "items", "buys"))


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Per viewed item, the users who viewed it, then put it in the cart, then bought it.

    Steps count in the order of ``(epoch_s, seq)``, with anything in between. A
    user got to the cart if their last ``cart`` follows their first ``pv``, and to
    the purchase if some ``cart`` lies between that ``pv`` and their last ``buy``.
    """
    pair, at = ["user_id", "item_id"], F.struct("epoch_s", "seq")
    steps = behavior.where(F.col("behavior").isin("pv", "cart", "buy")).select(*pair, "behavior", at.alias("at"))

    def when(step: str) -> Column:
        return F.when(F.col("behavior") == step, F.col("at"))

    paths = steps.groupBy(*pair).agg(F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("carted"),
                                     F.max(when("buy")).alias("bought")).where("viewed is not null")
    bought = (steps.where("behavior = 'cart'").join(paths.where("bought > viewed").select(*pair, "viewed", "bought"), pair)
              .where("at > viewed and at < bought").select(*pair).distinct())
    got_far = paths.select("item_id", F.lit(1).alias("v"), (F.col("carted") > F.col("viewed")).cast("int").alias("c"),
                           F.lit(0).alias("b"))
    return (got_far.unionByName(bought.select("item_id", *(F.lit(x).alias(c) for c, x in (("v", 0), ("c", 0), ("b", 1)))))
            .groupBy("item_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name)
                                      for c, name in (("v", "viewed"), ("c", "carted"), ("b", "bought")))))


def ad_purchases(clicks: DataFrame, behavior: DataFrame, look_back_s: int = DAY) -> DataFrame:
    """Per ad, its clicks and the purchases whose buyer clicked it last, at most ``look_back_s`` seconds before.

    Of several ads clicked in that second the smallest id gets the credit.
    Returns ``ad_id, clicks, clickers, purchases, buyers``; repeated rows count.
    """
    clicked = clicks.groupBy("user_id", "epoch_s", "ad_id").agg(F.count("*").alias("clicks"))
    moments = clicked.groupBy("user_id", "epoch_s").agg(F.min("ad_id").alias("ad_id")).select(
        "user_id", "epoch_s", F.lit(0).alias("kind"), F.struct("epoch_s", "ad_id").alias("click"), F.lit(0).alias("n"))
    bought = behavior.where(F.col("behavior") == "buy").groupBy("user_id", "epoch_s").agg(F.count("*").alias("n")).select(
        "user_id", "epoch_s", F.lit(1).alias("kind"), F.lit(None).cast("struct<epoch_s: bigint, ad_id: bigint>").alias("click"), "n")
    # A click in the second of the purchase comes before it.
    latest = with_running(moments.unionByName(bought), ["user_id"], ["epoch_s", "kind"], time_bucket("epoch_s", DAY),
                          [("last", "max", "click")])
    credited = latest.where((F.col("kind") == 1) & (F.col("last.epoch_s") >= F.col("epoch_s") - look_back_s))
    both = clicked.select("user_id", "ad_id", "clicks", F.lit(0).alias("purchases")).unionByName(
        credited.select("user_id", "last.ad_id", F.lit(0).alias("clicks"), F.col("n").alias("purchases")))
    per_user = both.groupBy("ad_id", "user_id").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"))
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("clickers"), F.sum("purchases").alias("purchases"),
        F.count_if(F.col("purchases") > 0).alias("buyers"))


def bought_together(behavior: DataFrame, n: int = 3) -> DataFrame:
    """Per item, the ``n`` others that most baskets hold with it; ties go to the smaller id.

    A basket is what one user bought on one UTC day. Two items share several
    baskets only if each is in several, so only such items are paired with each
    other. Pairs that share a single basket matter if the other item is among the
    smallest of it. Items of a large basket are paired in blocks by many tasks.
    Returns ``item_id, rank, other_item_id, n``.
    """
    basket = ["user_id", "day"]
    held = (behavior.where(F.col("behavior") == "buy").select("user_id", utc_day("epoch_s").alias("day"), "item_id")
            .distinct())
    known = held.groupBy("item_id").agg((F.count("*") > 1).alias("again"))
    items = held.join(known, "item_id")
    smallest = top_n(items, basket, [F.col("item_id")], n + 1, "_place").select(
        *basket, F.col("item_id").alias("other_item_id"), F.col("again").alias("other_again"))
    once = (items.join(smallest, basket).where((F.col("item_id") != F.col("other_item_id"))
                                               & ~(F.col("again") & F.col("other_again")))
            .select("item_id", "other_item_id", F.lit(1).cast("long").alias("n")).distinct())

    again = items.where("again").select(*basket, "item_id")
    blocks = again.groupBy(*basket).agg(F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("blocks"))
    sized = again.join(blocks, basket)
    left = sized.select(*basket, F.col("item_id").alias("a"), F.pmod(F.xxhash64("item_id"), F.col("blocks")).alias("block"))
    right = sized.select(*basket, F.col("item_id").alias("b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).alias("block"))
    pairs = (left.join(right, [*basket, "block"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("n")))
    sides = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                              F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"))))
    counts = pairs.select(sides.alias("_s"), "n").select("_s.*", "n").unionByName(once)
    return top_n(counts, ["item_id"], [F.col("n").desc(), F.col("other_item_id")], n).select(
        "item_id", "rank", "other_item_id", "n")


def user_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, base_dir, "user_behavior"))


def purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, base_dir, "user_behavior"))


def ad_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_purchases(read_table(spark, base_dir, "ad_clicks"), read_table(spark, base_dir, "user_behavior"))


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bought_together(read_table(spark, base_dir, "user_behavior"))


USER_SESSIONS_SQL = """
WITH o AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS before FROM user_behavior),
s AS (SELECT *, sum(CASE WHEN epoch_s - before <= 1800 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS visit FROM o)
SELECT user_id, epoch_ms(min(epoch_s) * 1000) AS session_start, epoch_ms(max(epoch_s) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, visit
"""

PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT user_id, item_id, behavior, row_number() OVER (ORDER BY epoch_s, seq) AS place FROM user_behavior),
v AS (SELECT user_id, item_id, min(place) AS place FROM r WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(r.place) AS place FROM v JOIN r USING (user_id, item_id)
      WHERE behavior = 'cart' AND r.place > v.place GROUP BY ALL),
b AS (SELECT DISTINCT c.user_id, c.item_id FROM c JOIN r USING (user_id, item_id) WHERE behavior = 'buy' AND r.place > c.place)
SELECT item_id, count(*) AS viewed, count(c.place) AS carted, count(b.item_id) AS bought
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""

AD_PURCHASES_SQL = """
WITH k AS (SELECT user_id, epoch_s, min(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL),
p AS (SELECT user_id, epoch_s FROM user_behavior WHERE behavior = 'buy'),
c AS (SELECT k.ad_id, p.user_id FROM p ASOF JOIN k ON p.user_id = k.user_id AND p.epoch_s >= k.epoch_s
      WHERE p.epoch_s - k.epoch_s <= 86400),
s AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM c GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers, coalesce(any_value(purchases), 0) AS purchases,
       coalesce(any_value(buyers), 0) AS buyers
FROM ad_clicks LEFT JOIN s USING (ad_id) GROUP BY ad_id
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT user_id, epoch_s // 86400 AS day, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, n
FROM p QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_item_id) <= 3
"""
