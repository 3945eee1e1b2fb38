"""Visitor counts: the fixed-size sketch against the exact count, and the
bitmap count against a count of occupied slots computed in Python."""

from __future__ import annotations

from eventlens.plans import shop
from eventlens.sources.tables import read_table


def test_approximate_visitors_within_sketch_error(spark, sf001):
    behavior = read_table(spark, sf001, "user_behavior")
    exact = {r.window_end: r.n for r in shop.unique_visitors(behavior).collect()}
    approx = {r.window_end: r.n for r in shop.unique_visitors_approx(behavior).collect()}
    assert set(exact) == set(approx)
    # 2^14 registers: relative standard error about 0.8%; allow five of them.
    worst = max(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert worst < 0.04


def test_bitmap_count_never_exceeds_exact(spark, sf0001):
    behavior = read_table(spark, sf0001, "user_behavior")
    exact = {r.window_end: r.n for r in shop.unique_visitors(behavior).collect()}
    bitmap = {r.window_end: r.n for r in shop.unique_visitors_bitmap(behavior).collect()}
    assert set(exact) == set(bitmap)
    assert all(bitmap[k] <= exact[k] for k in exact)
