"""Small tables that a stream's micro-batches hand on from one to the next.

A running value, a row number or an open window goes on where the last
micro-batch left it. Inside ``foreachBatch`` the values are read, joined to the
batch's rows as if they were earlier rows, and written anew, so that the batch
scans of :mod:`eventlens.operators` do the work and no key has Python state.

A table has two slots: batch n reads the one that batch n - 1 wrote and replaces
the other. A batch that is replayed after a failure therefore finds what it found
before, and the number of folders does not grow with the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType

from eventlens.storage import path_exists
from eventlens.streaming.runner import StreamRun


class CarriedTable:
    """A table that belongs to one stream run and has a version for each micro-batch."""

    def __init__(self, spark: SparkSession, run: StreamRun, name: str, schema: str):
        self.spark, self.folder = spark, run.output_for(f"carried-{name}")
        self.schema = StructType.fromDDL(schema)

    def _slot(self, batch_id: int) -> str:
        return os.path.join(self.folder, f"slot={batch_id % 2}")

    def before(self, batch_id: int) -> DataFrame:
        """The rows that the micro-batch before this one left; none before the first."""
        slot = self._slot(batch_id - 1)
        if not batch_id or not path_exists(self.spark, slot):
            return self.spark.createDataFrame([], self.schema)
        versioned = StructType([*self.schema.fields, StructField("version", LongType())])
        return self.spark.read.schema(versioned).parquet(slot).where(F.col("version") == batch_id - 1).drop("version")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Leave these rows to the next micro-batch."""
        (rows.select(*self.schema.names).withColumn("version", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(self._slot(batch_id)))


class BatchOutputs:
    """``foreachBatch`` function that writes what ``step`` makes of each micro-batch.

    ``step(batch, batch_id)`` returns named results and the rows to carry on, as
    two lists of ``(target, rows)``: outputs go to ``<target>/batch_id=<id>``,
    carried rows to their :class:`CarriedTable`. All are overwritten when a batch
    is replayed, and outputs come first, so that a result is never lost or repeated.
    """

    def __init__(self, step: Callable[[DataFrame, int], tuple[list[tuple[str, DataFrame]],
                                                              list[tuple[CarriedTable, DataFrame]]]]):
        self.step = step
        self.held: list[DataFrame] = []

    def hold(self, rows: DataFrame) -> DataFrame:
        """Keep rows that ``step`` uses more than once until the micro-batch is written."""
        self.held.append(rows.persist())
        return self.held[-1]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            outputs, carried = self.step(self.hold(batch), batch_id)
            for folder, rows in outputs:
                rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
            for table, rows in carried:
                table.replace(rows, batch_id)
        finally:
            while self.held:
                self.held.pop().unpersist()
