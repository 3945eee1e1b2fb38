"""Cases where results could vanish or change without an error; all rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from eventlens.sinks import keyvalue
from eventlens.sources.access_log import accepted_access_records, parse_access_log, rejected_access_lines
from eventlens.streaming import jobs
from eventlens.plans import logins, shop


def test_access_log_accepts_and_rejects_every_line_once(spark, tmp_path):
    lines = ["192.0.2.1 - - 02/01/2024:10:05:03 +0000 GET /a 200 5", "192.0.2.1", "", "192.0.2.1 - - nonsense +0000 GET /a 200 5"]
    parsed = parse_access_log(spark.createDataFrame(list(enumerate(lines)), "seq long, line string"))
    for name, part in (("good", accepted_access_records(parsed)), ("bad", rejected_access_lines(parsed))):
        part.write.parquet(str(tmp_path / name))
    assert [r.url for r in spark.read.parquet(str(tmp_path / "good")).collect()] == ["/a"]
    bad = spark.read.parquet(str(tmp_path / "bad")).orderBy("seq").collect()
    assert [(r.seq, r.reason) for r in bad] == [(1, "too_few_fields"), (2, "too_few_fields"), (3, "bad_time")]


def test_last_write_wins_by_order_not_by_text(spark):
    rows = spark.createDataFrame([("f", 9, 1), ("f", 10, 2)], "field string, value int, at int")
    contents = keyvalue.final_contents(keyvalue.hash_rows(rows, "h", F.col("field"), F.col("value"), F.col("at")))
    assert [tuple(r) for r in contents.collect()] == [("h", "f", "10")]


def test_failed_logins_are_filtered_in_the_scan(spark, sf0001):
    plan = logins.login_fail_repeats_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,fail)" in plan


def test_stream_on_a_uri_equals_the_batch_job(spark, sf0001):
    from eventlens.session import checkpoint_root
    from eventlens.streaming.runner import StreamRun
    root = checkpoint_root(spark)
    uri = root if ":" in root else f"file:{os.path.abspath(root)}"
    run = StreamRun(f"{uri}/eventlens/uri-test-{os.getpid()}")
    from eventlens.storage import make_dirs
    make_dirs(spark, run.control)
    got = jobs.stream_page_views(spark, sf0001, run=run)
    expected = shop.page_views_job(spark, sf0001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) != []
