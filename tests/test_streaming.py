"""Stream jobs resumed from their checkpoints give the batch result.

Each test splits a small table into two files in arrival order, runs the
stream on the first without closing the input, adds the second, resumes the
same run and closes it, and compares with the batch job over both files.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from eventlens.plans import logins, shop
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from eventlens.streaming.runner import StreamRun
from tests.oracle import norm


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _split(src_dir: str, table: str, out_dir: str, order: str | None):
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order:
        data = data.sort_by(order)
    folder = os.path.join(out_dir, f"{table}.parquet")
    os.makedirs(folder)
    half = data.num_rows // 2
    first = os.path.join(folder, "part-0.parquet")
    pq.write_table(data.slice(0, half), first)
    return lambda: pq.write_table(data.slice(half), os.path.join(folder, "part-1.parquet"))


def _resume(spark, job, src, label, add_rest):
    run = StreamRun.fresh(spark, label)
    job(spark, src, run=run, close=False)
    add_rest()
    return job(spark, src, run=run, close=True)


def test_page_views_resume(spark, sf0001, tmp_path):
    src = str(tmp_path)
    add_rest = _split(sf0001, "user_behavior", src, "seq")
    got = _resume(spark, jobs.stream_page_views, src, "pv", add_rest)
    assert _rows(got) == _rows(shop.page_views(read_table(spark, src, "user_behavior")))


def test_login_fail_repeats_resume(spark, sf0001, tmp_path):
    src = str(tmp_path)
    add_rest = _split(sf0001, "logins", src, "seq")
    got = _resume(spark, jobs.stream_login_fail_repeats, src, "logins", add_rest)
    want = logins.login_fail_repeats(read_table(spark, src, "logins"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_new_visitors_resume_emits_each_slot_once(spark, sf0001, tmp_path):
    src = str(tmp_path)
    add_rest = _split(sf0001, "user_behavior", src, "seq")
    got = _resume(spark, jobs.stream_new_visitors, src, "nv", add_rest)
    assert got.groupBy("window_end", "slot").count().where("count > 1").count() == 0
    assert _rows(got) == _rows(shop.new_visitors(read_table(spark, src, "user_behavior")))
