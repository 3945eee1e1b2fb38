"""Streams that decide each order, transaction or rise once, from rows the watermark has passed.

Undecided rows wait; the batch scans judge them again in each micro-batch, and what
is decided leaves the waiting rows. Its id is remembered until no row of it has come
for ``REMEMBER_S``, so that later rows of the same order do not decide it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.orders import judge_orders, judge_transactions
from eventlens.plans.sensors import alerts_of_runs, rising_runs
from eventlens.streaming.carried import BatchOutputs, CarriedTable
from eventlens.streaming.runner import StreamRun
from eventlens.streaming.settled import Backlog

#: Seconds for which a decided id is remembered after its last row: 30 days.
REMEMBER_S = 30 * 86_400


class Decided:
    """The ids that were decided, with the time of each one's last row."""

    def __init__(self, spark: SparkSession, run: StreamRun, ids: dict[str, str]):
        self.ids = list(ids)
        columns = ", ".join(f"{name} {kind}" for name, kind in ids.items())
        self.table = CarriedTable(spark, run, "decided", f"{columns}, epoch_s bigint")

    def without(self, rows: DataFrame, decided: DataFrame) -> DataFrame:
        """The rows whose id is not among ``decided``; null ids equal each other."""
        return rows.alias("r").join(decided.alias("d"), self._same("r", "d"), "left_anti")

    def remember(self, before: DataFrame, new: DataFrame, rows: DataFrame, since: int) -> DataFrame:
        """All decided ids that had a row at or after ``since``."""
        known = before.select(*self.ids, "epoch_s", F.lit(True).alias("known"))
        known = known.unionByName(new.select(*self.ids, F.lit(None).cast("bigint").alias("epoch_s"), F.lit(True).alias("known")))
        seen = known.unionByName(rows.select(*self.ids, "epoch_s", F.lit(False).alias("known")))
        last = seen.groupBy(*self.ids).agg(F.max("epoch_s").alias("epoch_s"), F.max("known").alias("known"))
        return last.where(F.col("known") & (F.col("epoch_s") >= since)).drop("known")

    def _same(self, left: str, right: str) -> Column:
        same = F.lit(True)
        for name in self.ids:
            same &= F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        return same


def _decide(backlog: Backlog, decided: Decided, run: StreamRun, judge: Callable[[DataFrame, int], DataFrame],
            columns: list[str], settles: Column, remember_s: int) -> BatchOutputs:
    """Write what ``judge(rows, watermark)`` finds final; each of its rows settles the ids in the array ``settles``."""

    def step(batch: DataFrame, batch_id: int):
        now, before = backlog.take(batch, batch_id), decided.table.before(batch_id)
        final = outputs.hold(judge(decided.without(now.complete, before), now.watermark))
        settled = final.select(F.explode(settles).alias("id")).select("id.*")
        memory = decided.remember(before, settled, now.rows, now.watermark - remember_s)
        open_rows = decided.without(now.rows, before.select(*decided.ids).unionByName(settled))
        return [(run.output, final.select(*columns))], [*backlog.leave(now, open_rows), (decided.table, memory)]

    outputs = BatchOutputs(step)
    return outputs


def order_status_writer(spark: SparkSession, run: StreamRun, delay: str, within_s: int,
                        remember_s: int = REMEMBER_S) -> BatchOutputs:
    """One status for each order.

    ``paid`` is final when the payment is complete, the others when the watermark
    is ``within_s`` past the first create, or past the first pay of an order without one.
    """
    backlog = Backlog(spark, run, "order_id bigint, event_type string, epoch_s bigint, seq bigint", delay)

    def judge(rows: DataFrame, watermark: int) -> DataFrame:
        return judge_orders(rows, within_s).where((F.col("status") == "paid") | (F.col("epoch_s") + within_s <= watermark))

    return _decide(backlog, Decided(spark, run, {"order_id": "bigint"}), run, judge, ["order_id", "status"],
                   F.array(F.struct("order_id")), remember_s)


def reconciliation_writer(spark: SparkSession, run: StreamRun, delay: str, tolerance_s: int,
                          remember_s: int = REMEMBER_S) -> BatchOutputs:
    """Matched transactions, and the payments and receipts that the watermark left without a match."""
    backlog = Backlog(spark, run, "tx_id string, side string, epoch_s bigint, seq bigint, order_id bigint, "
                                  "pay_channel string", delay, ["pay", "receipt"])

    def judge(rows: DataFrame, watermark: int) -> DataFrame:
        return judge_transactions(rows, tolerance_s).where(
            (F.col("status") == "matched") | (F.col("last_s") + tolerance_s < watermark))

    sides = [F.when(F.col("status").isin("matched", only), F.struct("tx_id", F.lit(side).alias("side")))
             for side, only in (("pay", "pay_only"), ("receipt", "receipt_only"))]
    return _decide(backlog, Decided(spark, run, {"tx_id": "string", "side": "string"}), run, judge,
                   ["tx_id", "status", "order_id", "pay_channel"], F.array_compact(F.array(*sides)), remember_s)


def rise_alert_writer(spark: SparkSession, run: StreamRun, delay: str, duration_s: int) -> BatchOutputs:
    """Alerts of rising runs. Of a sensor's current run, the first and the last reading stand for all."""
    backlog = Backlog(spark, run, "id string, epoch_s bigint, seq bigint, level double", delay)
    current = CarriedTable(spark, run, "runs", "id string, epoch_s bigint, seq bigint, level double")

    def step(batch: DataFrame, batch_id: int):
        now, before = backlog.take(batch, batch_id), current.before(batch_id)
        runs = outputs.hold(rising_runs(before.unionByName(now.complete)))
        # The carried readings of a sensor are the ends of one run, and tell whether it has had its alert.
        reading = F.struct("epoch_s", "seq", "level")
        earlier = before.groupBy("id").agg(F.min(reading).alias("start"), F.max(reading).alias("last"))
        found = alerts_of_runs(runs, duration_s).subtract(alerts_of_runs(earlier, duration_s))
        last = runs.groupBy("id").agg(F.max(F.struct("start", "last")).alias("run"))
        ends = last.select("id", F.explode(F.array_distinct(F.array("run.start", "run.last"))).alias("end"))
        waiting = now.rows.where(F.col("epoch_s") >= now.watermark)
        return [(run.output, found)], [*backlog.leave(now, waiting), (current, ends.select("id", "end.*"))]

    outputs = BatchOutputs(step)
    return outputs
