"""Streams that look up what they wrote before, over several made-up files with restarts, and key-value and search writers."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from eventlens.plans import publish, shop
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming import archive, jobs
from eventlens.streaming.archive import stream_behavior_archive
from eventlens.streaming.runner import StreamRun
from eventlens.streaming.sightings import delay_seconds


class FileStore:
    """Stands in for a key-value or search client: every write is a line in a file of its process."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"writes-{os.getpid()}")

    def hset(self, name, key, value):
        with open(self.path, "a") as f:
            f.write(json.dumps([name, key, value]) + "\n")


def stored(folder) -> list[list]:
    return [json.loads(line) for path in glob.glob(f"{folder}/writes-*") for line in open(path)]


def test_archive_stores_each_record_once(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    files = ["1,2,3,pv,100\n1,2,3,pv,100\n1,2,3,PV,100\nbroken\n", "1,2,3,pv ,86400\n,2,3,pv,1\n1,2,3,,5\n",
             "1,2,3,pv,100\n9,2,3,buy,86399,extra\n", "1,2,3,,5\n1,2,3,pv,-1\n1,2,3,pv,9000000000000000000\n1,2,x,pv,1\n",
             "1,2,3,pv,9000000000000000000\n1,2,3,pv,-1\n"]
    run = StreamRun.fresh(spark, "archive")
    for i, text in enumerate(files):
        (folder / f"{i}.txt").write_text(text)
        if i != 3:  # the last two files arrive before one restart
            got = stream_behavior_archive(spark, str(folder), run=run, max_files=1)
    day = dt.date(1970, 1, 1)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, 2, 3, "pv", 100, day), (1, 2, 3, "PV", 100, day), (1, 2, 3, "pv ", 86400, dt.date(1970, 1, 2)),
         (1, 2, 3, "", 5, day), (9, 2, 3, "buy", 86399, day), (1, 2, 3, "pv", -1, dt.date(1969, 12, 31)),
         (1, 2, 3, "pv", 9000000000000000000, None)], key=repr)
    bad = spark.read.parquet(run.output_for("rejected")).select("line", "reason").collect()
    assert sorted(map(tuple, bad)) == [(",2,3,pv,1", "bad_user_id"), ("1,2,x,pv,1", "bad_category_id"), ("broken", "too_few_fields")]


def test_new_visitors_are_published_while_they_arrive(spark, tmp_path):
    source = str(tmp_path / "user_behavior.parquet")
    store = str(tmp_path)
    run = StreamRun.fresh(spark, "published")
    batches = [[(1, 10), (2, 20), (1, 30)], [(2, 40), (3, 50), (3, 4000)], [(1, 60), (4, 90_000)]]
    seq = 0
    for batch in batches:
        rows = [(user, 1, 1, "pv", at, seq + i) for i, (user, at) in enumerate(batch)]
        seq += len(rows)
        spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_new_visitors(spark, store, run=run, close=False, client_factory=lambda: FileStore(store))
    want = shop.new_visitors(read_table(spark, store, "user_behavior"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    writes = stored(store)
    assert {tuple(w) for w in writes if w[1] == "3600000"} == {("uv_count", "3600000", "2"), ("uv_count", "3600000", "3")}
    final = {(r.hash, r.field, r.value) for r in publish.keyvalue.final_contents(
        publish.visitor_count_rows(read_table(spark, store, "user_behavior"))).collect()}
    assert final <= {tuple(w) for w in writes}


def test_batch_visitor_counts_are_upserted(spark, tmp_path, sf0001):
    behavior, store = read_table(spark, sf0001, "user_behavior"), str(tmp_path)
    for _ in range(2):  # a second run leaves the same contents
        publish.publish_visitor_counts(behavior, lambda: FileStore(store))
    want = {(r.hash, r.field, r.value) for r in publish.publish_visitor_counts_job(spark, sf0001).collect()}
    assert {tuple(w) for w in stored(store)} == want != set()


@pytest.mark.parametrize("delay, seconds", [("2 days", 172_800), ("1 hour 30 minutes", 5400), ("1 month", 31 * 86_400)])
def test_delays_in_all_forms(spark, delay, seconds):
    assert delay_seconds(spark, delay) == seconds


def test_top_items_stream_resumes(spark, tmp_path, sf0001):
    rows = read_table(spark, sf0001, "user_behavior")
    half = rows.selectExpr("avg(seq)").first()[0]
    source, run = str(tmp_path / "user_behavior.parquet"), StreamRun.fresh(spark, "top_items")
    for part, close in ((f"seq < {half}", False), (f"seq >= {half}", True)):
        rows.where(part).coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_top_items_per_behavior(spark, str(tmp_path), run=run, close=close)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, shop.top_items_per_behavior(rows).collect())) != []


def test_archive_deals_out_records_once(spark, tmp_path, monkeypatch):
    looked_up = []

    def earlier(self, rows, batch_id, known=archive.DatedTable.earlier):
        looked_up.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return known(self, rows, batch_id)

    monkeypatch.setattr(archive.DatedTable, "earlier", earlier)
    run = StreamRun.fresh(spark, "archive-once")
    (tmp_path / "lines").mkdir()
    # Among the files are one without lines and one with rejected lines only.
    for i, text in enumerate(["1,2,3,pv,100\n", "", "broken\n", "1,2,3,pv,100\n1,2,3,pv,200\n"]):
        (tmp_path / "lines" / f"{i}.txt").write_text(text)
        got = stream_behavior_archive(spark, str(tmp_path / "lines"), run=run)
    assert sorted(r.epoch_s for r in got.collect()) == [100, 200]
    # Finding the days of a micro-batch takes no shuffle of its records.
    assert len(looked_up) > 2 and not any("Repartition" in plan or "Aggregate" in plan for plan in looked_up)


def test_archive_deals_many_records_over_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "TASK_RECORDS", 50)
    lines = spark.range(2000).selectExpr("concat(id % 1000, ',1,1,pv,100') as line")
    lines.coalesce(1).write.text(str(tmp_path / "lines"))
    run = StreamRun.fresh(spark, "archive-tasks")
    got = stream_behavior_archive(spark, str(tmp_path / "lines"), run=run)
    assert got.count() == got.distinct().count() == 1000
    # Every task writes a file of its own for the day.
    assert len(glob.glob(f"{run.output.removeprefix('file:')}/day=*/batch_id=*/*.parquet")) > 30
