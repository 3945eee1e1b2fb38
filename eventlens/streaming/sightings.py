"""First sightings per hour and visitor slot as a stream, without per-key Python.

Each micro-batch, inside ``foreachBatch``:

1. drops rows whose hour closed before the batch: the watermark is the largest
   event time of the earlier batches minus the delay, as Spark computes it;
2. keeps each (hour, slot)'s first-arriving row of the batch (smallest
   ``seq``), a map-side combined aggregation;
3. removes the (hour, slot) pairs already emitted by earlier batches with an
   anti join against the emitted rows of the days that the batch touches. Days
   whose hours are all closed are never opened again;
4. writes the new sightings and hands on the largest event time;
5. publishes the counts of the hours that changed, if a store is given.

A replayed batch rewrites its own rows and looks only at earlier batches, so a
restart from the checkpoint never emits an (hour, slot) twice. Counts are
published as totals, so that a repeated write changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.plans.publish import VISITOR_HASH
from eventlens.sinks import keyvalue
from eventlens.streaming.carried import CarriedTable
from eventlens.streaming.dated import DatedTable
from eventlens.streaming.runner import StreamRun

HOUR = 3600


def delay_seconds(spark: SparkSession, delay: str) -> int:
    """Seconds in a watermark delay, in any form that Spark accepts; a month counts 31 days."""
    end = F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL '{delay}'")
    return spark.range(1).select(F.unix_seconds(end)).first()[0]


class FirstSightingWriter:
    """``foreachBatch`` function over rows ``hs, slot, user_id, seq, epoch_s``.

    Writes ``window_end, slot, user_id, seq`` for sightings new to the stream.
    With ``client_factory`` (see :func:`eventlens.sinks.keyvalue.upsert_hash`) the
    number of slots seen in each hour goes to a key-value hash.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, delay_s: int,
                 client_factory: Callable[[], object] | None = None, hash_name: str = VISITOR_HASH):
        self.delay_s, self.client_factory, self.hash_name = delay_s, client_factory, hash_name
        self.sightings = DatedTable(spark, run.output, "window_end timestamp, slot bigint, user_id bigint, seq bigint, "
                                                       "day date")
        self.highest = CarriedTable(spark, run, "highest", "epoch_s bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.highest.before(batch_id)
        top = before.first()
        rows = batch if top is None or top[0] is None else batch.where(F.col("hs") + HOUR > top[0] - self.delay_s)
        firsts = (rows.groupBy("hs", "slot")
                  .agg(F.min(F.struct("seq", "user_id")).alias("f"), F.max("epoch_s").alias("epoch_s"))
                  .select(F.timestamp_seconds(F.col("hs") + HOUR).alias("window_end"), "slot", "f.user_id", "f.seq",
                          utc_day(F.col("hs")).alias("day"), "epoch_s")
                  .persist())
        try:
            earlier = self.sightings.earlier(firsts, batch_id)
            self.sightings.append(firsts.join(earlier, ["window_end", "slot"], "left_anti"), batch_id)
            if self.client_factory:
                self._publish(firsts, batch_id)
            self.highest.replace(before.unionByName(firsts.select("epoch_s")).agg(F.max("epoch_s").alias("epoch_s")), batch_id)
        finally:
            firsts.unpersist()

    def _publish(self, firsts: DataFrame, batch_id: int) -> None:
        hours = firsts.select("window_end").distinct()
        counts = (self.sightings.earlier(firsts, batch_id + 1).join(hours, "window_end", "left_semi")
                  .groupBy("window_end").agg(F.count("*").alias("n")))
        keyvalue.upsert_hash(keyvalue.hash_rows(counts, self.hash_name, F.unix_millis("window_end"), F.col("n"),
                                                F.col("window_end")), self.client_factory)
