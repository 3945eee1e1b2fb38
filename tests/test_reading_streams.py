"""Sensor streams over several files, with restarts, against the batch jobs and plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import logins, orders, sensors, words
from eventlens.sources.tables import read_table
from eventlens.storage import list_dirs
from eventlens.streaming import jobs, readings
from eventlens.streaming.carried import CarriedTable
from eventlens.streaming.runner import StreamRun
from tests.oracle import norm


def _rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _add_file(folder: str, table: str, number: int, rows) -> None:
    path = os.path.join(folder, f"{table}.parquet")
    os.makedirs(path, exist_ok=True)
    pq.write_table(rows, os.path.join(path, f"part-{number}.parquet"))


def _made_up_feed(n: int, seed: int) -> pa.Table:
    """Invented readings of a few sensors, mostly in order, some late and some very late, some without level."""
    rng, now, rows = random.Random(seed), 1000, []
    for seq in range(n):
        now += rng.choice([0, 0, 0, 1, 1, 2])
        at = now - rng.choice([0] * 12 + [1, 2, 3, 4, 5, 6, 7, 8, 9, 40])
        rows.append({"id": rng.choice(["s01", "s01", "s2", None]), "epoch_s": at, "seq": seq,
                     "level": rng.choice([None, 0.5, 1.25, 8.0])})
    return pa.Table.from_pylist(rows, pa.schema([("id", pa.string()), ("epoch_s", pa.int64()), ("level", pa.float64()),
                                                 ("seq", pa.int64())]))


def _run_in_parts(spark, stream, folder, table, rows, cuts, label, **close):
    """Process files one by one, each after a restart; the last two come together."""
    run = StreamRun.fresh(spark, label)
    bounds = [0, *cuts, rows.num_rows]
    for number, (a, b) in enumerate(zip(bounds, bounds[1:])):
        _add_file(folder, table, number, rows.slice(a, b - a))
        if number < len(bounds) - 3:
            stream(spark, folder, run=run, max_files=1, **({"close": False} if close else {}))
    return stream(spark, folder, run=run, max_files=1, **close), run


@pytest.mark.parametrize("stream, job", [
    (readings.stream_keyed_running_stats, sensors.keyed_running_stats),
    (readings.stream_count_window_fold, sensors.count_window_fold)])
def test_running_values_go_on_after_restarts(spark, tmp_path, stream, job):
    rows = _made_up_feed(300, 1)
    got, run = _run_in_parts(spark, stream, str(tmp_path), "sensor_readings", rows, [1, 40, 41, 200], "running")
    assert _rows(got) == _rows(job(read_table(spark, str(tmp_path), "sensor_readings")))
    (carried,) = (d for d in list_dirs(spark, run.root) if "carried" in d)
    assert len(list_dirs(spark, os.path.join(run.root, carried))) == 2  # however many micro-batches there are


def test_sum_of_the_last_three_on_every_second_reading(spark, tmp_path):
    rows = pa.table({"id": ["a"] * 7, "epoch_s": [0] * 7, "level": [float(i) for i in range(1, 8)], "seq": list(range(7))})
    got, _ = _run_in_parts(spark, readings.stream_count_window_fold, str(tmp_path), "sensor_readings", rows, [1, 2, 3, 5], "fold")
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(1, 2, 3.0), (3, 3, 9.0), (5, 3, 15.0)]


def plain_revisions(rows: list[dict]) -> tuple[Counter, Counter]:
    """All results of five-second windows with three seconds of disorder and two of lateness, and the rows set aside."""
    top, levels, on_time, told, out, late = None, defaultdict(list), defaultdict(int), Counter(), Counter(), Counter()

    def tell(key):
        told[key] += 1
        present = [x for x in levels[key] if x is not None]
        out[key[0], (key[1] + 5), told[key], len(levels[key]), sum(present) if present else None] += 1
    for r in rows:
        watermark = None if top is None else top * 1000 - 3000
        for key in [k for k in levels if on_time[k] and not told[k] and watermark is not None
                    and watermark >= (k[1] + 5) * 1000 - 1]:
            tell(key)
        key = r["id"], r["epoch_s"] // 5 * 5
        last = (key[1] + 5) * 1000 - 1
        if watermark is None or watermark < last:
            levels[key].append(r["level"])
            on_time[key] += 1
        elif watermark < last + 2000:
            levels[key].append(r["level"])
            tell(key)
        else:
            late[r["id"], r["epoch_s"], r["level"], r["seq"]] += 1
        top = r["epoch_s"] if top is None else max(top, r["epoch_s"])
    for key in [k for k in levels if not told[k]]:
        tell(key)
    return out, late


@pytest.mark.parametrize("cuts", [[1, 17, 18, 150], [100, 101, 102, 103, 160, 250]])
def test_late_readings_revise_windows_or_are_set_aside(spark, tmp_path, cuts):
    rows = _made_up_feed(260, len(cuts))
    got, run = _run_in_parts(spark, readings.stream_window_revisions, str(tmp_path), "sensor_feed", rows, cuts, "late",
                             close=True)
    want, late = plain_revisions(rows.to_pylist())
    assert sum(late.values()) > 3
    assert Counter((r.id, int(r.window_end.timestamp()), r.emission, r.n, r.sum_level) for r in got.collect()) == want
    aside = spark.read.parquet(run.output_for("late")).select("id", "epoch_s", "level", "seq")
    assert Counter(map(tuple, aside.collect())) == late
    final = sensors.window_revisions(read_table(spark, str(tmp_path), "sensor_feed"))
    assert {(r.id, r.window_end, r.emissions) for r in final.collect()} == {
        (r.id, r.window_end, r.n) for r in got.groupBy("id", "window_end").agg({"emission": "max"}).toDF("id", "window_end", "n").collect()}


@pytest.mark.parametrize("stream, job, table", [
    (jobs.stream_login_fail_repeats, logins.login_fail_repeats, "logins"),
    (jobs.stream_login_fail_consecutive, logins.login_fail_consecutive, "logins"),
    (jobs.stream_order_pay_latency, orders.order_pay_latency, "order_events"),
    (jobs.stream_running_word_count, words.running_word_count, "text_lines")])
def test_ordered_jobs_settle_batch_by_batch(spark, tmp_path, sf0001, stream, job, table):
    rows = pq.read_table(os.path.join(sf0001, f"{table}.parquet")).sort_by("seq")
    n, close = rows.num_rows, {"close": True} if table != "text_lines" else {}
    got, run = _run_in_parts(spark, stream, str(tmp_path), table, rows, [n // 5, n // 2, n // 2 + 1, n - 5], "settle", **close)
    want = _rows(job(read_table(spark, str(tmp_path), table)))
    assert _rows(got) == want and want
    if close:
        batches = {d for d in list_dirs(spark, run.output) if spark.read.parquet(f"{run.output}/{d}").count()}
        assert len(batches) > 1  # results do not wait for the end of the input
        last = max(int(d.removeprefix("batch_id=")) for d in list_dirs(spark, run.output))
        left = CarriedTable(spark, run, "waiting", "epoch_s bigint").before(last + 1)
        assert left.isEmpty()  # nothing waits after the end of the input
