"""Order-payment jobs: payment latency, timeouts, reconciliation with receipts.

Order rows are ``order_id, event_type, tx_id, epoch_s, seq``; ``create`` rows
carry an empty ``tx_id`` and ``pay`` rows the payment's transaction id.
Receipts are ``tx_id, pay_channel, epoch_s`` from the payment provider. Each
order's rows are examined in ``(epoch_s, seq)`` order, split by hour so a busy
order id does not land in one task; per-transaction results use aggregates
that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, seconds_ts, utc_day
from eventlens.operators.ordered import time_bucket, with_next_match, with_running
from eventlens.sources.tables import read_table

PAY_WINDOW_S = 900          # a payment counts if it comes less than 15 minutes after creation
SCAN_BUCKET_S = 3600
ARRIVAL_SPAN = 1 << 20
ORDER = ["epoch_s", "seq"]


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def with_next_pay(orders: DataFrame, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Order rows with ``next_pay``: the order's first later ``pay`` row (``epoch_s, seq``)."""
    rows = orders.select("order_id", "event_type", "epoch_s", "seq")
    return with_next_match(rows, ["order_id"], ORDER, _is("event_type", "pay"), [],
                           time_bucket("epoch_s", bucket_s), name="next_pay")


def order_pay_latency(orders: DataFrame, within_s: int = PAY_WINDOW_S, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Each create followed by its first later pay less than ``within_s`` seconds after it."""
    n = with_next_pay(orders, bucket_s)
    hits = n.where((F.col("event_type") == "create") & F.col("next_pay").isNotNull()
                   & (F.col("next_pay.epoch_s") - F.col("epoch_s") < F.lit(within_s)))
    return hits.select("order_id", seconds_ts("epoch_s").alias("created_ts"),
                       seconds_ts("next_pay.epoch_s").alias("paid_ts"),
                       (F.col("next_pay.epoch_s") - F.col("epoch_s")).alias("seconds"))


def judge_orders(orders: DataFrame, within_s: int = PAY_WINDOW_S, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Per order: ``order_id, status, epoch_s``.

    ``paid`` if the first pay after the first create is under ``within_s``
    seconds later, ``timeout`` if the order has a create but no such pay,
    ``pay_without_create`` if it has pays only. ``epoch_s`` is the time of the
    first create, or of the first pay without one.
    """
    n = with_next_pay(orders, bucket_s)
    per_order = n.groupBy("order_id").agg(
        F.min(F.when(_is("event_type", "create"), F.struct("epoch_s", "seq", "next_pay"))).alias("fc"),
        F.min(F.when(_is("event_type", "pay"), F.struct("epoch_s", "seq"))).alias("fp"))
    paid = F.col("fc.next_pay").isNotNull() & (F.col("fc.next_pay.epoch_s") - F.col("fc.epoch_s") < F.lit(within_s))
    status = (F.when(F.col("fc").isNotNull(), F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")))
              .when(F.col("fp").isNotNull(), F.lit("pay_without_create")))
    return per_order.select("order_id", status.alias("status"), F.coalesce("fc.epoch_s", "fp.epoch_s").alias("epoch_s")
                            ).where(F.col("status").isNotNull())


def order_states(orders: DataFrame, within_s: int = PAY_WINDOW_S, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """The status of each order with the UTC ``day`` of its first create, or of its first pay without one."""
    return judge_orders(orders, within_s, bucket_s).select("order_id", "status", utc_day(F.col("epoch_s")).alias("day"))


def order_timeouts(orders: DataFrame, within_s: int = PAY_WINDOW_S, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Status of every order with a create or a pay: paid, timeout or pay_without_create."""
    return order_states(orders, within_s, bucket_s).select("order_id", "status")


def daily_order_status(orders: DataFrame, within_s: int = PAY_WINDOW_S) -> DataFrame:
    """Orders per UTC day and status."""
    return order_states(orders, within_s).groupBy("day", "status").agg(F.count(F.lit(1)).alias("orders"))


def payments_by_tx(orders: DataFrame) -> DataFrame:
    """One row per paid transaction id: ``tx_id, pay`` (earliest payment's epoch_s, seq, order_id)."""
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))
    return pays.groupBy("tx_id").agg(F.min(F.struct("epoch_s", "seq", "order_id")).alias("pay"))


def receipts_by_tx(receipts: DataFrame) -> DataFrame:
    """One row per receipted transaction id: ``tx_id, receipt`` (earliest epoch_s, then pay_channel)."""
    return receipts.groupBy("tx_id").agg(F.min(F.struct("epoch_s", "pay_channel")).alias("receipt"))


def reconcile_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match payments and receipts by transaction id: matched, pay_only or receipt_only.

    Both sides are first reduced to one row per transaction id (map-side), so
    the full outer join never sees repeated keys and is co-partitioned on it.
    """
    j = payments_by_tx(orders).join(receipts_by_tx(receipts), "tx_id", "full_outer")
    status = (F.when(F.col("pay").isNotNull() & F.col("receipt").isNotNull(), F.lit("matched"))
              .when(F.col("pay").isNotNull(), F.lit("pay_only")).otherwise(F.lit("receipt_only")))
    return j.select("tx_id", F.col("pay.order_id").alias("order_id"),
                    F.col("receipt.pay_channel").alias("pay_channel"), status.alias("status"))


def judge_transactions(reports: DataFrame, tolerance_s: int, bucket_s: int = SCAN_BUCKET_S) -> DataFrame:
    """Match payments and receipts of a transaction that are at most ``tolerance_s`` seconds apart.

    ``reports`` holds both as ``tx_id, side, epoch_s, seq, order_id, pay_channel``
    with side ``pay`` or ``receipt``. Returns ``tx_id, status, order_id,
    pay_channel, last_s``: one row if any two match, else one for each side there
    is. ``last_s`` is the time of the latest report behind the row. Each report is
    held against the latest of the other side before it, so no pairs are formed.
    """
    pay, receipt = _is("side", "pay"), _is("side", "receipt")
    scanned = with_running(reports, ["tx_id"], ["epoch_s"], time_bucket("epoch_s", bucket_s),
                           [("last_pay", "max", F.when(pay, F.col("epoch_s"))),
                            ("last_receipt", "max", F.when(receipt, F.col("epoch_s")))])
    apart = F.col("epoch_s") - F.when(pay, F.col("last_receipt")).otherwise(F.col("last_pay"))
    tx = scanned.groupBy("tx_id").agg(
        F.min(apart).alias("apart"),
        F.min(F.when(pay, F.struct("epoch_s", "seq", "order_id"))).alias("pay"),
        F.min(F.when(receipt, F.struct("epoch_s", "pay_channel"))).alias("receipt"),
        F.max(F.when(pay, F.col("epoch_s"))).alias("pay_s"), F.max(F.when(receipt, F.col("epoch_s"))).alias("receipt_s"))
    no_order, no_channel = F.lit(None).cast("bigint"), F.lit(None).cast("string")

    def row(status: str, order_id, pay_channel, last_s):
        return F.struct(F.lit(status).alias("status"), order_id.alias("order_id"), pay_channel.alias("pay_channel"),
                        last_s.alias("last_s"))

    matched = row("matched", F.col("pay.order_id"), F.col("receipt.pay_channel"), F.greatest("pay_s", "receipt_s"))
    single = F.array(F.when(F.col("pay").isNotNull(), row("pay_only", F.col("pay.order_id"), no_channel, F.col("pay_s"))),
                     F.when(F.col("receipt").isNotNull(),
                            row("receipt_only", no_order, F.col("receipt.pay_channel"), F.col("receipt_s"))))
    rows = F.when(F.col("apart") <= tolerance_s, F.array(matched)).otherwise(F.array_compact(single))
    return tx.select("tx_id", F.explode(rows).alias("row")).select("tx_id", "row.*")


def hourly_pay_channel_totals(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct receipts per hour and channel, and how many match a shop payment."""
    paid = payments_by_tx(orders).select("tx_id", F.lit(1).alias("_paid"))
    r = receipts_by_tx(receipts).join(paid, "tx_id", "left")
    agg = r.groupBy(floor_to(F.col("receipt.epoch_s"), 3600).alias("hs"),
                    F.col("receipt.pay_channel").alias("pay_channel")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count("_paid").alias("matched"))
    return agg.select(seconds_ts(F.col("hs") + F.lit(3600)).alias("window_end"), "pay_channel",
                      "receipts", "matched")


def order_event_paths(orders: DataFrame, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Per order in arrival order, the path of event types so far and its length.

    The path of an order's k-th row has k parts, so the output grows with the
    square of an order's row count whatever the plan; orders are short.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    step = F.coalesce(F.col("event_type"), F.lit("?"))
    return orders.select(
        "seq", "order_id",
        F.array_join(F.collect_list(step).over(w), ">").alias("path"),
        F.count(F.lit(1)).over(w).alias("n"))


def _orders_job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "order_events"))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` on the ``order_events`` table under ``base_dir``."
    return run


order_pay_latency_job = _orders_job(order_pay_latency)
order_timeouts_job = _orders_job(order_timeouts)
daily_order_status_job = _orders_job(daily_order_status)
order_event_paths_job = _orders_job(order_event_paths)


def reconcile_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_payments(read_table(spark, base_dir, "order_events"), read_table(spark, base_dir, "receipts"))


def hourly_pay_channel_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pay_channel_totals(read_table(spark, base_dir, "receipts"),
                                     read_table(spark, base_dir, "order_events"))


# --- The same results in SQL (DuckDB) over tables order_events and receipts ------------

_NEXT_PAY_SQL = """
SELECT order_id, event_type, epoch_s, seq,
       min(CASE WHEN event_type = 'pay' THEN {'e': epoch_s, 's': seq} END)
         OVER (PARTITION BY order_id ORDER BY epoch_s, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
FROM order_events
"""

ORDER_PAY_LATENCY_SQL = f"""
WITH n AS ({_NEXT_PAY_SQL})
SELECT order_id, epoch_ms(epoch_s * 1000) AS created_ts, epoch_ms(np.e * 1000) AS paid_ts, np.e - epoch_s AS seconds
FROM n WHERE event_type = 'create' AND np IS NOT NULL AND np.e - epoch_s < 900
"""

_ORDER_STATES_SQL = f"""
WITH n AS ({_NEXT_PAY_SQL}),
o AS (SELECT order_id,
             min(CASE WHEN event_type = 'create' THEN {{'e': epoch_s, 's': seq, 'np': np}} END) AS fc,
             min(CASE WHEN event_type = 'pay' THEN {{'e': epoch_s, 's': seq}} END) AS fp
      FROM n GROUP BY order_id)
SELECT order_id,
       CASE WHEN fc IS NOT NULL THEN
              CASE WHEN fc.np IS NOT NULL AND fc.np.e - fc.e < 900 THEN 'paid' ELSE 'timeout' END
            WHEN fp IS NOT NULL THEN 'pay_without_create' END AS status,
       CAST(epoch_ms(coalesce(fc.e, fp.e) * 1000) AS DATE) AS day
FROM o
"""

ORDER_TIMEOUTS_SQL = f"SELECT order_id, status FROM ({_ORDER_STATES_SQL}) WHERE status IS NOT NULL"

DAILY_ORDER_STATUS_SQL = f"""
SELECT day, status, count(*) AS orders FROM ({_ORDER_STATES_SQL}) WHERE status IS NOT NULL GROUP BY day, status
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT tx_id, min({'e': epoch_s, 's': seq, 'o': order_id}) AS pay FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min({'e': epoch_s, 'c': pay_channel}) AS rc FROM receipts GROUP BY tx_id)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.pay.o AS order_id, r.rc.c AS pay_channel,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
            WHEN p.tx_id IS NOT NULL THEN 'pay_only' ELSE 'receipt_only' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""

HOURLY_PAY_CHANNEL_TOTALS_SQL = """
WITH r AS (SELECT tx_id, min({'e': epoch_s, 'c': pay_channel}) AS rc FROM receipts GROUP BY tx_id),
p AS (SELECT DISTINCT tx_id FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')
SELECT epoch_ms((rc.e - rc.e % 3600 + 3600) * 1000) AS window_end, rc.c AS pay_channel, count(*) AS receipts,
       count(p.tx_id) AS matched
FROM r LEFT JOIN p ON r.tx_id = p.tx_id GROUP BY 1, 2
"""

ORDER_EVENT_PATHS_SQL = """
SELECT seq, order_id,
       string_agg(coalesce(event_type, '?'), '>') OVER (PARTITION BY order_id ORDER BY seq
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS path,
       count(*) OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM order_events
"""

# Reconciliation with a time tolerance, as the stream job computes it: a
# transaction is matched when some payment and receipt are at most 300 s apart;
# otherwise each side present gives its own row.
STREAM_RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT tx_id, epoch_s, seq, order_id FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, epoch_s, pay_channel FROM receipts),
m AS (SELECT DISTINCT p.tx_id FROM p JOIN r ON p.tx_id = r.tx_id AND abs(p.epoch_s - r.epoch_s) <= 300),
fp AS (SELECT tx_id, min({'e': epoch_s, 's': seq, 'o': order_id}).o AS order_id FROM p GROUP BY tx_id),
fr AS (SELECT tx_id, min({'e': epoch_s, 'c': pay_channel}).c AS pay_channel FROM r GROUP BY tx_id)
SELECT m.tx_id, 'matched' AS status, fp.order_id, fr.pay_channel
FROM m JOIN fp ON m.tx_id = fp.tx_id JOIN fr ON m.tx_id = fr.tx_id
UNION ALL
SELECT tx_id, 'pay_only', order_id, CAST(NULL AS VARCHAR) FROM fp WHERE tx_id NOT IN (SELECT tx_id FROM m)
UNION ALL
SELECT tx_id, 'receipt_only', CAST(NULL AS BIGINT), pay_channel FROM fr WHERE tx_id NOT IN (SELECT tx_id FROM m)
"""
