"""Order-sensitive jobs on a stream: rows wait until they are complete, then the batch job runs.

What a job finds at a moment often depends only on rows shortly before and after
it: a failed login on the two seconds before, a payment on the minutes after the
order. Each micro-batch puts its rows with those still waiting, runs the job over
all that the watermark has passed, and emits what it finds in the stretch of time
that is complete now and was not before. Rows that no later result can depend on
are dropped, so the state is bounded by the delay and these spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.carried import BatchOutputs, CarriedTable
from eventlens.streaming.runner import END_OF_INPUT_EPOCH_S, StreamRun
from eventlens.streaming.sightings import delay_seconds

#: The watermark before any row has come.
NOTHING_PASSED = -2**62


@dataclass(frozen=True)
class Stretch:
    """The rows at hand in a micro-batch. All before ``watermark`` are complete; before ``passed`` they were already."""

    rows: DataFrame
    passed: int
    watermark: int
    newest: DataFrame

    @property
    def complete(self) -> DataFrame:
        return self.rows.where(F.col("epoch_s") < self.watermark)


class Backlog:
    """Rows of a stream that wait for its watermark, which follows the newest ``epoch_s`` by ``delay``.

    Rows behind the watermark are late and dropped. Where ``sides`` names the
    values of a column ``side``, the side that is furthest behind sets the watermark.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, columns: str, delay: str, sides: Sequence[str] = ()):
        self.waiting = CarriedTable(spark, run, "waiting", columns)
        self.highest = CarriedTable(spark, run, "highest", "side string, epoch_s bigint")
        self.delay_s, self.sides = delay_seconds(spark, delay), sides

    def _watermark(self, newest: DataFrame) -> int:
        n, oldest = newest.agg(F.count("epoch_s"), F.min("epoch_s")).first()
        return oldest - self.delay_s if n and n >= len(self.sides) else NOTHING_PASSED

    def take(self, batch: DataFrame, batch_id: int) -> Stretch:
        """A micro-batch's rows together with those that wait."""
        before = self.highest.before(batch_id)
        side = F.col("side") if self.sides else F.lit("")
        newest = (before.unionByName(batch.select(side.alias("side"), "epoch_s"))
                  .groupBy("side").agg(F.max("epoch_s").alias("epoch_s")))
        passed = self._watermark(before)
        arrived = batch.where((F.col("epoch_s") >= passed) & (F.col("epoch_s") < END_OF_INPUT_EPOCH_S))
        rows = self.waiting.before(batch_id).unionByName(arrived.select(*self.waiting.schema.names))
        return Stretch(rows, passed, self._watermark(newest), newest)

    def leave(self, stretch: Stretch, rows: DataFrame) -> list[tuple[CarriedTable, DataFrame]]:
        """What to carry on so that ``rows`` wait for the next micro-batch."""
        return [(self.waiting, rows), (self.highest, stretch.newest)]


@dataclass(frozen=True)
class Settled:
    """``job`` maps rows with ``epoch_s`` to results, each found at the timestamp ``moment``.

    A result may depend on rows from ``back_s`` seconds before to ``ahead_s``
    seconds after its moment. ``columns`` is the schema of what the job reads.
    """

    job: Callable[[DataFrame], DataFrame]
    moment: str
    columns: str
    back_s: int = 0
    ahead_s: int = 0

    def writer(self, spark: SparkSession, run: StreamRun, delay: str) -> BatchOutputs:
        """A ``foreachBatch`` function over input rows; late rows, behind the watermark, are dropped."""
        backlog = Backlog(spark, run, self.columns, delay)

        def step(batch: DataFrame, batch_id: int):
            now = backlog.take(batch, batch_id)
            moment = F.unix_seconds(self.moment) + self.ahead_s
            found = self.job(now.complete).where((moment >= now.passed) & (moment < now.watermark))
            kept = now.rows.where(F.col("epoch_s") >= now.watermark - self.ahead_s - self.back_s)
            return [(run.output, found)], backlog.leave(now, kept)

        return BatchOutputs(step)
