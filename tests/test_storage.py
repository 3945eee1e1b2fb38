"""Intermediate tables."""

from __future__ import annotations

import glob
import tempfile
import time

from pyspark.sql import functions as F

from eventlens.storage import materialize


def test_materialize_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        root = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*"))

    spark.range(10).repartition(3, "id").count()
    before = shuffle_files()
    assert before  # other queries keep theirs for a while
    stored = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "sums")
    end = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert sorted(r["count"] for r in stored.collect()) == [100] * 10
