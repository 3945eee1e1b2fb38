"""Customer reports on made-up rows with a busy user, long visits and a very large basket."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from eventlens.plans import customers
from eventlens.sources.tables import SCHEMAS
from tests.oracle import assert_same

JOBS = {
    "user_sessions": (customers.user_sessions_job, customers.USER_SESSIONS_SQL),
    "purchase_funnel": (customers.purchase_funnel_job, customers.PURCHASE_FUNNEL_SQL),
    "ad_purchases": (customers.ad_purchases_job, customers.AD_PURCHASES_SQL),
    "bought_together": (customers.bought_together_job, customers.BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf0001, odd_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf0001), sf0001, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _behavior(spark, rows):
    """Rows given as (user, item, behavior, time); numbered in the order given."""
    return spark.createDataFrame([(u, i, 1, b, t, n) for n, (u, i, b, t) in enumerate(rows)],
                                 SCHEMAS["user_behavior"]).repartition(5)


def _ts(s):
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


def test_sessions_of_a_busy_user_and_at_the_gap(spark):
    busy = [(1, k % 7, "buy" if k % 10 == 0 else "pv", 86_000 + k) for k in range(5000)]  # one visit across midnight
    edge = [(2, 5, "pv", 0), (2, 5, "pv", 1800), (2, 6, " buy", 3601), (2, 6, "buy", 3601)]
    got = {tuple(r) for r in customers.user_sessions(_behavior(spark, busy + edge)).collect()}
    assert got == {(1, _ts(86_000), _ts(90_999), 5000, 7, 500), (2, _ts(0), _ts(1800), 2, 1, 0),
                   (2, _ts(3601), _ts(3601), 2, 1, 1)}


def test_funnel_needs_the_steps_in_order(spark):
    rows = [(1, 9, "cart", 1), (1, 9, "pv", 2), (1, 9, "buy", 3),              # viewed only
            (2, 9, "pv", 1), (2, 9, "cart", 1), (2, 9, "buy", 1),              # equal times: order of arrival
            (3, 9, "pv", 5), (3, 9, "buy", 6), (3, 9, "cart", 7),              # bought before the cart
            (4, 9, "pv", 1), (4, 9, "cart", 2), (4, 9, "pv", 3), (4, 9, "buy", 9), (4, 9, "cart", 11),
            (5, 8, "cart", 1), (5, 7, "pv", 1), (5, 7, "PV", 2)]
    got = {tuple(r) for r in customers.purchase_funnel(_behavior(spark, rows)).collect()}
    assert got == {(9, 4, 3, 2), (7, 1, 0, 0)}


def test_credit_goes_to_the_last_click_within_a_day(spark):
    clicks = spark.createDataFrame(
        [(1, 30, "p", None, 100), (1, 20, "p", None, 100), (1, 20, "p", None, 100), (1, 10, "p", None, 50),
         (2, 10, "p", None, 0), (3, 40, "q", "c", 500)], SCHEMAS["ad_clicks"])
    bought = _behavior(spark, [(1, 1, "buy", 100), (1, 1, "buy", 100 + 86_400), (1, 1, "buy", 101 + 86_400),
                               (1, 1, "buy", 60), (2, 1, "buy", 86_401), (3, 1, "buy", 499), (4, 1, "buy", 5),
                               (3, 1, "Buy", 501)])
    got = {tuple(r) for r in customers.ad_purchases(clicks, bought).collect()}
    assert got == {(10, 2, 2, 1, 1), (20, 2, 1, 2, 1), (30, 1, 1, 0, 0), (40, 1, 1, 0, 0)}


def test_pairs_of_a_large_basket(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_BLOCK", 16)
    rng = random.Random(1)
    rows = [(1, i, "buy", 10) for i in range(300)]  # one user buys almost everything
    rows += [(u, rng.randrange(400), "buy", rng.randrange(3 * 86_400)) for u in range(2, 80) for _ in range(6)]
    baskets, shared = defaultdict(set), defaultdict(Counter)
    for user, item, _, time in rows:
        baskets[user, time // 86_400].add(item)
    for items in baskets.values():
        for a in items:
            shared[a].update(items - {a})
    want = {(a, rank, b, n) for a, counts in shared.items()
            for rank, (b, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    assert {tuple(r) for r in customers.bought_together(_behavior(spark, rows + rows[:50])).collect()} == want
