"""A table split by day that a stream appends to and looks up again.

Rows lie in ``day=<date>/batch_id=<id>``. A micro-batch that is replayed replaces
what it wrote before, and a look-up opens the days in question only, however
long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.storage import list_dirs

#: What Spark names the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DatedTable:
    """``schema`` includes the column ``day date``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, StructType.fromDDL(schema)

    def _read(self, days: list[str]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("long"))
        return (self.spark.read.schema(StructType([*self.schema.fields, StructField("batch_id", LongType())]))
                .option("basePath", self.folder).parquet(*(f"{self.folder}/{day}" for day in days)))

    def _days(self) -> list[str]:
        return [name for name in list_dirs(self.spark, self.folder) if name.startswith("day=")]

    def read(self) -> DataFrame:
        """All rows."""
        return self._read(self._days()).select(*self.schema.names)

    def earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """What earlier micro-batches wrote on the days that ``rows (day, ...)`` touches."""
        days = {name.removeprefix("day=") for name in self._days()}
        day = F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)).alias("day")
        # No more rows than the table has days.
        touched = [r.day for r in rows.select(day).where(day.isin(*days)).distinct().collect()] if days else []
        return self._read([f"day={d}" for d in sorted(touched)]).where(F.col("batch_id") < batch_id).select(*self.schema.names)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's rows, instead of any that it wrote before."""
        (rows.select(*self.schema.names).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.partitionBy("day", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.folder))
