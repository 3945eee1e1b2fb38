"""Log files, as they arrive, turned into a typed table split by day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.ingest import BEHAVIOR_FIELDS
from eventlens.sources.delimited import parse_delimited, rejected
from eventlens.streaming.dated import DatedTable
from eventlens.streaming.runner import StreamRun

RECORD = [f.name for f in BEHAVIOR_FIELDS]
#: Records that a task compares and sorts at once.
TASK_RECORDS = 500_000
ARCHIVE = "user_id bigint, item_id bigint, category_id bigint, behavior string, epoch_s bigint, day date"


def stream_behavior_archive(spark: SparkSession, lines_dir: str, run: StreamRun | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Archive the shop log's text files under ``lines_dir``; each distinct record is stored once.

    Lines are ``user_id,item_id,category_id,behavior,epoch_s``. Malformed ones go
    to the run's output ``rejected`` with a reason. A record that was delivered
    before, however long ago, is found on its day of the archive. The day is
    null where the time lies beyond Spark's calendar.
    """
    run = run or StreamRun.fresh(spark, "behavior_archive")
    archive = DatedTable(spark, run.output, ARCHIVE)

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_delimited(batch, BEHAVIOR_FIELDS).persist()
        try:
            seen = Observation()  # counts the lines while the rejected ones are written
            (rejected(parsed.select("line", "reason").observe(seen, F.count(F.lit(1)).alias("lines")))
             .write.mode("overwrite").parquet(os.path.join(run.output_for("rejected"), f"batch_id={batch_id}")))
            day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).try_cast("int")).alias("day")
            accepted = parsed.where("reason is null").select(*RECORD)
            # More records mean more tasks, not larger ones.
            tasks = max(spark.sparkContext.defaultParallelism, -(-seen.get["lines"] // TASK_RECORDS))
            records = accepted.repartition(tasks, *RECORD).distinct().select(*RECORD, day)
            # The days are known before the records are dealt out and compared.
            earlier = archive.earlier(accepted.select(day), batch_id)
            archive.append(records.join(earlier, RECORD, "left_anti"), batch_id)
        finally:
            parsed.unpersist()

    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    (reader.text(lines_dir).withColumnRenamed("value", "line").writeStream.foreachBatch(store)
     .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start().awaitTermination())
    return archive.read()
