"""Streams that decide each order, payment or rise once, over several made-up files with a restart after each."""

from __future__ import annotations

import random

from eventlens.plans.orders import judge_transactions
from eventlens.plans.sensors import sensor_rise_alerts
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import jobs
from eventlens.streaming.carried import CarriedTable
from eventlens.streaming.runner import StreamRun

LARGE = 2**53 + 1


def resumed(spark, folder, job, files: list[dict[str, list[tuple]]], **options):
    """Run ``job`` anew after each lot of files; the input ends with the last one. Returns all it emitted, and its run."""
    run = StreamRun.fresh(spark, "decisions")
    for i, tables in enumerate(files):
        for table, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        got = job(spark, str(folder), run=run, close=i == len(files) - 1, **options)
    return sorted(map(tuple, got.collect()), key=repr), run


def waiting(spark, run, batch_id: int) -> int:
    return CarriedTable(spark, run, "waiting", "epoch_s bigint").before(batch_id).count()


def order(order_id, kind, at, seq, tx=""):
    return {"order_id": order_id, "event_type": kind, "tx_id": tx, "epoch_s": at, "seq": seq}


def test_each_order_gets_one_status(spark, tmp_path):
    lots = [
        [order(1, "create", 0, 0), order(2, "create", 0, 1), order(3, "pay", 5, 2), order(LARGE, "create", 10, 3),
         order(None, "create", 20, 4), order(1, "pay", 899, 5), order(6, "other", 900, 6)],
        [order(2, "pay", 900, 7), order(1, "pay", 2000, 8)],
        [order(1, "create", 5000, 9), order(3, "create", 5001, 10), order(5, "create", 5002, 11)],
        [order(None, "create", 5003, 12), order(5, "pay", 5010, 13), order(4, "create", 9000, 14)],
    ]
    got, run = resumed(spark, tmp_path, jobs.stream_order_timeouts, [{"order_events": rows} for rows in lots], delay="10 seconds")
    assert got == sorted([(1, "paid"), (2, "timeout"), (3, "pay_without_create"), (4, "timeout"), (5, "paid"),
                          (LARGE, "timeout"), (None, "timeout")], key=repr)


def test_payments_and_receipts_are_matched_within_the_tolerance(spark, tmp_path):
    def receipt(tx, at, channel="card"):
        return {"tx_id": tx, "pay_channel": channel, "epoch_s": at}

    lots = [
        {"order_events": [order(LARGE, "pay", 0, 0, "a"), order(2, "pay", 0, 1, "b"), order(3, "pay", 0, 2, "c"),
                          order(9, "pay", 1, 3, ""), order(9, "create", 1, 4, "z"), order(8, "pay", 5, 5, "a")]},
        {"receipts": [receipt("a", 300), receipt("b", 301), receipt("d", 10), receipt("a", 310, "bank")]},
        {"order_events": [order(7, "pay", 5000, 6, "e"), order(8, "pay", 5000, 7, "a")], "receipts": [receipt("e", 4900)]},
        {"order_events": [order(7, "pay", 9000, 8, "f")], "receipts": [receipt("a", 9000), receipt("f", 9000)]},
    ]
    got, run = resumed(spark, tmp_path, jobs.stream_reconcile_payments, lots, delay="10 seconds")
    want = [("a", "matched", LARGE, "card"), ("b", "pay_only", 2, None), ("b", "receipt_only", None, "card"),
            ("c", "pay_only", 3, None), ("d", "receipt_only", None, "card"), ("e", "matched", 7, "card"), ("f", "matched", 7, "card")]
    assert got == sorted(want, key=repr)
    assert waiting(spark, run, 5) == 0


def test_a_busy_transaction_is_judged_without_pairs(spark):
    rows = [("x", "pay", 10 * i, i, i, None) for i in range(2000)] + [("x", "receipt", 20_291 + i, None, None, "card") for i in range(2000)]
    reports = spark.createDataFrame(rows, "tx_id string, side string, epoch_s long, seq long, order_id long, pay_channel string")
    for tolerance, status in ((300, {"pay_only", "receipt_only"}), (301, {"matched"})):
        assert {r.status for r in judge_transactions(reports, tolerance).collect()} == status


def test_rises_go_on_across_files(spark, tmp_path):
    rng, rows, at = random.Random(4), [], 0
    for seq in range(600):
        at += rng.choice([0, 1, 1, 2])
        rows.append((rng.choice(["s1", "s1", "s2", None]), at, None if rng.random() < 0.05 else seq % 17 + rng.random(), seq))
    names = ["id", "epoch_s", "level", "seq"]
    lots = [{"sensor_readings": [dict(zip(names, r)) for r in rows[i:i + 120]]} for i in range(0, 600, 120)]
    got, _ = resumed(spark, tmp_path, jobs.stream_sensor_rise_alerts, lots, delay="3 seconds")
    want = sensor_rise_alerts(spark.createDataFrame([dict(zip(names, r)) for r in rows], SCHEMAS["sensor_readings"]))
    assert got == sorted(map(tuple, want.collect()), key=repr) != []
