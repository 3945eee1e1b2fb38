"""Running stream jobs to completion with checkpoints and idempotent outputs.

A stream job reads its input with Spark's file stream source (new files are
picked up as they land) unioned with a *control* folder owned by the job.
Closing the input appends one end-of-input marker row to the control folder:
its event time is the last second of year 9999, so the watermark passes every
open window and timer and all remaining results are emitted. Job filters are
written with :func:`keep` so the marker is never filtered out before the
watermark sees it (Spark pushes filters that do not mention the event-time
column below the watermark), and :func:`drop_end` removes it right before the
stateful operator.

Outputs are written per micro-batch with ``foreachBatch`` into a folder named
after the batch id, replacing it if the batch is replayed after a failure, so
a restart from the checkpoint never duplicates rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.session import new_run_dir
from eventlens.storage import list_dirs, make_dirs

# Event time of the end-of-input marker: 9999-12-31 23:59:59 UTC.
END_OF_INPUT_EPOCH_S = 253402300799
# Event time of the flush row that pane-store jobs add to the end marker,
# 100 years earlier: the watermark the end marker sets passes it for any delay
# in use, so its pane is emitted and closes every window before it.
FLUSH_EPOCH_S = END_OF_INPUT_EPOCH_S - 36525 * 86400
DEFAULT_DELAY = "2 days"


def end_marker(ts: str = "ts") -> Column:
    return F.col(ts) >= F.timestamp_seconds(F.lit(END_OF_INPUT_EPOCH_S))


def keep(df: DataFrame, cond: Column, ts: str = "ts") -> DataFrame:
    """Filter rows by ``cond`` but let the end-of-input marker through."""
    return df.where(F.coalesce(cond, F.lit(False)) | F.coalesce(end_marker(ts), F.lit(False)))


def drop_end(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Remove the end-of-input marker (and rows without event time)."""
    return df.where(~end_marker(ts))


@dataclass
class StreamRun:
    """Folders of one stream job: checkpoint, outputs and the control input."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def checkpoint_for(self, name: str) -> str:
        return os.path.join(self.root, f"checkpoint-{name}")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")

    def output_for(self, name: str) -> str:
        return os.path.join(self.root, f"output-{name}")

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> StreamRun:
        run = cls(new_run_dir(spark, label))
        make_dirs(spark, run.control)
        return run


def with_control(spark: SparkSession, data: DataFrame, run: StreamRun) -> DataFrame:
    """The data stream unioned with the job's control stream (same schema)."""
    control = spark.readStream.schema(data.schema).parquet(run.control)
    return data.unionByName(control)


def close_input(spark: SparkSession, run: StreamRun, schema: StructType, marker: dict | list[dict]) -> None:
    """Append the end-of-input marker row (or rows) to the control folder."""
    markers = marker if isinstance(marker, list) else [marker]
    rows = [tuple(m.get(f.name) for f in schema.fields) for m in markers]
    spark.createDataFrame(rows, schema).write.mode("append").parquet(run.control)


def foreach_batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's result under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        result.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def start_appending(df: DataFrame, out_dir: str, checkpoint: str, transform=None,
                    output_mode: str = "append") -> StreamingQuery:
    """Start a query that processes all available input and stops."""
    return (df.writeStream.foreachBatch(foreach_batch_writer(out_dir, transform))
            .option("checkpointLocation", checkpoint).outputMode(output_mode)
            .trigger(availableNow=True).start())


def run_available(starts: Callable[[], list[StreamingQuery]]) -> None:
    """Start the queries, process everything available, and wait for them to stop."""
    for q in starts():
        q.awaitTermination()


def has_batches(spark: SparkSession, folder: str) -> bool:
    """Whether a batch has been written below this folder or URI."""
    return any(name.startswith("batch_id=") for name in list_dirs(spark, folder))


#: The columns of an output that stores runs of windows: first and last end, and the seconds from one to the next.
WINDOW_RUN = ("first_end_s", "last_end_s", "every_s")


def run_columns(first: Column, last: Column, every: int) -> list[Column]:
    """The columns ``WINDOW_RUN`` for consecutive windows that are alike but for their end."""
    return [c.cast("long").alias(name) for name, c in zip(WINDOW_RUN, (first, last, F.lit(every)))]


def read_output(spark: SparkSession, out_dir: str, schema: StructType | str | None = None) -> DataFrame:
    """Everything a job appended, without the batch id; runs of windows as one row for each ``window_end``."""
    if not has_batches(spark, out_dir):
        if schema is None:
            raise FileNotFoundError(out_dir)
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(out_dir).drop("batch_id")
    if not set(WINDOW_RUN) <= set(df.columns):
        return df
    others = [c for c in df.columns if c not in WINDOW_RUN]
    return df.select(F.explode(F.sequence(*WINDOW_RUN)).alias("end_s"), *others).select(
        F.timestamp_seconds("end_s").alias("window_end"), *others)
