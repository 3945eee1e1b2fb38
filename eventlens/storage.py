"""Files and intermediate tables in the cluster's shared storage.

Every path goes through Hadoop's FileSystem, so ``file:``, ``hdfs:`` and object
store URIs work alike. Nothing here touches a machine-local folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import new_run_dir


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at this path or URI."""
    fs, hadoop_path = _resolve(spark, path)
    return bool(fs.exists(hadoop_path))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder with its parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a folder; none if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, replacing what was there."""
    fs, hadoop_path = _resolve(spark, path)
    out = fs.create(hadoop_path, True)
    try:
        out.write(data)
    finally:
        out.close()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run within as soon as it ends.

    Otherwise they stay until the JVM happens to collect the query's plan, so
    that the disk holds the shuffles of many finished steps.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the reading tasks only, and
    what follows sees one fixed set of rows however often it scans them. Its
    shuffle files are deleted. The
    files stay under ``spark.checkpoint.dir`` until that folder is cleaned.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with released_shuffles(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
