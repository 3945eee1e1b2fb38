"""Operators against brute-force Python on small rows built here, with a hot key,
repeated times and nulls, and bucket sizes small enough to give many buckets."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.operators.lateness import classify_late_rows
from eventlens.operators.ordered import time_bucket, with_next_match, with_previous_rows, with_running
from eventlens.operators.routing import merge_labelled, select_tags, tag_by_rules


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 6)}"
        t = rnd.randint(0, 400)
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        out.append((key, t, seq, v))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, seq long, v long")


def _by_key(rows):
    per = defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    for k in per:
        per[k].sort(key=lambda r: (r[1], r[2]))
    return per


def test_with_previous_rows_across_buckets(spark):
    rows = _rows()
    got = with_previous_rows(_df(spark, rows), ["k"], ["t", "seq"], ["v"], time_bucket("t", 7), k=2)
    want = {}
    for k, rs in _by_key(rows).items():
        for i, r in enumerate(rs):
            want[r[2]] = [(p[1], p[2], p[3]) for p in rs[max(0, i - 2):i]]
    have = {r.seq: [(p.t, p.seq, p.v) for p in r.prev] for r in got.collect()}
    assert have == want


def test_with_next_match_across_buckets(spark):
    rows = _rows()
    got = with_next_match(_df(spark, rows), ["k"], ["t", "seq"], F.col("v") > F.lit(15), ["v"],
                          time_bucket("t", 11))
    want = {}
    for k, rs in _by_key(rows).items():
        for i, r in enumerate(rs):
            nxt = next(((p[1], p[2], p[3]) for p in rs[i + 1:] if p[3] is not None and p[3] > 15), None)
            want[r[2]] = nxt
    have = {r.seq: (None if r.next is None else (r.next.t, r.next.seq, r.next.v)) for r in got.collect()}
    assert have == want


def test_with_running_across_buckets(spark):
    rows = _rows()
    got = with_running(_df(spark, rows), ["k"], ["t", "seq"], time_bucket("t", 13),
                       [("s", "sum", "v"), ("lo", "min", "v"), ("c", "count", "v")])
    want = {}
    for k, rs in _by_key(rows).items():
        seen = []
        for r in rs:
            if r[3] is not None:
                seen.append(r[3])
            want[r[2]] = (sum(seen) if seen else None, min(seen) if seen else None, len(seen))
    have = {r.seq: (r.s, r.lo, r.c) for r in got.collect()}
    assert have == want


def test_classify_late_rows_replays_arrival_order(spark):
    # Arrival order is seq; the watermark is the largest earlier time minus 2 s.
    rows = [(0, 10), (1, 12), (2, 9), (3, 30), (4, 14), (5, 26), (6, 31)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = classify_late_rows(df, "t", "seq", window_s=5, delay_ms=2000, lateness_ms=3000, arrival_span=2)
    classes = {r.seq: r["class"] for r in got.collect()}
    hi, want = None, {}
    for seq, t in rows:
        wm = None if hi is None else hi * 1000 - 2000
        last = (t - t % 5 + 5) * 1000 - 1
        want[seq] = "on_time" if wm is None or wm < last else ("late_allowed" if wm < last + 3000 else "too_late")
        hi = t if hi is None else max(hi, t)
    assert classes == want
    assert set(classes.values()) == {"on_time", "late_allowed", "too_late"}


def test_routing_tags_and_labelled_merge(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, key string")
    tagged = tag_by_rules(df, [(F.col("key") == "a", ["x", "y"]), (F.col("key") == "b", ["y"])], ["other"])
    assert {r.id: r.tags for r in tagged.collect()} == {1: ["x", "y"], 2: ["y"], 3: ["other"]}
    assert sorted(r.id for r in select_tags(tagged, ["x", "other"]).collect()) == [1, 3]
    merged = merge_labelled([(df.where("id = 1"), 1, F.lit("left")), (df.where("id > 1"), 2, F.col("key"))],
                            ["id"])
    assert sorted((r.id, r.side, r.label) for r in merged.collect()) == [(1, 1, "left"), (2, 2, "b"), (3, 2, None)]


def test_an_ordered_scan_shuffles_its_rows_once(spark):
    """One exchange for the rows; three for the sums per bucket, which are few."""
    rows = spark.createDataFrame([("a", i, 1.0) for i in range(50)], "k string, t long, v double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = with_running(rows, ["k"], ["t"], time_bucket("t", 10), [("s", "sum", "v")])
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 4
