"""Status changes per order from the change feed, worked by hand on a tiny shop."""

from __future__ import annotations

import datetime as dt
import random

from shoplake import schema as S
from shoplake.plans.analytics import status_transitions
from shoplake.sources.tables import Shop

import fixture_shop
from fixture_shop import ts

REC = ts("2020-06-01 00:00:00")

# Made-up change feed for the fixture orders.
UPDATES = [
    (1, 1, 1, None, ts("2020-01-01 10:00:00"), REC),
    (2, 1, 1, None, ts("2020-01-01 11:00:00"), REC),        # same status again: no change
    (3, 1, 2, None, ts("2020-01-02 10:00:00"), REC),
    (3, 1, 2, None, ts("2020-01-02 10:00:00"), REC),        # delivered twice
    (4, 1, 7, None, ts("2020-01-02 12:00:00"), REC),        # invalid status
    (5, 1, None, ts("2019-12-30 00:00:00"), ts("2020-01-03 00:00:00"), REC),  # date only
    (6, 1, 3, None, ts("2020-01-04 10:00:00"), REC),
    (7, 99, 2, None, ts("2020-01-05 00:00:00"), REC),       # unknown order
    (9, 2, 2, None, ts("2020-02-01 00:00:00"), REC),        # ties with 8, later by id
    (8, 2, 1, None, ts("2020-02-01 00:00:00"), REC),
    (10, 2, 3, None, ts("2020-01-15 00:00:00"), ts("2020-03-01 00:00:00")),  # arrived late
]


def test_status_transitions_by_hand(spark):
    base = fixture_shop.build(spark)
    shop = Shop(spark, shop_orders=base.shop_orders,
                order_updates=spark.createDataFrame(UPDATES, S.ORDER_UPDATES))
    got = sorted(tuple(r) for r in status_transitions(shop).collect())
    day = 86_400.0
    assert got == [
        (1, 1, 1, ts("2020-01-01 10:00:00"), ts("2020-01-02 10:00:00"), day),
        (1, 2, 2, ts("2020-01-02 10:00:00"), ts("2020-01-04 10:00:00"), 2 * day),
        (1, 3, 3, ts("2020-01-04 10:00:00"), None, None),
        (2, 1, 3, ts("2020-01-15 00:00:00"), ts("2020-02-01 00:00:00"), 17 * day),
        (2, 2, 1, ts("2020-02-01 00:00:00"), ts("2020-02-01 00:00:00"), 0.0),
        (2, 3, 2, ts("2020-02-01 00:00:00"), None, None),
    ]


def test_status_transitions_of_an_empty_feed(spark):
    base = fixture_shop.build(spark)
    shop = Shop(spark, shop_orders=base.shop_orders,
                order_updates=spark.createDataFrame([], S.ORDER_UPDATES))
    out = status_transitions(shop)
    assert out.columns == ["order_id", "step", "order_status", "entered_at", "left_at",
                           "seconds_in_status"]
    assert out.count() == 0


def _brute_force(updates, known):
    seen = {}
    for row in updates:
        seen[row] = None
    per_order = {}
    for update_id, order_id, status, _, changed_at, _ in seen:
        if order_id in known and status in (1, 2, 3):
            per_order.setdefault(order_id, []).append((changed_at, update_id, status))
    out = []
    for order_id, rows in per_order.items():
        rows.sort()
        changes = [r for i, r in enumerate(rows) if i == 0 or rows[i - 1][2] != r[2]]
        for step, (at, _, status) in enumerate(changes, start=1):
            left = changes[step][0] if step < len(changes) else None
            seconds = (left - at).total_seconds() if left is not None else None
            out.append((order_id, step, status, at, left, seconds))
    return sorted(out)


def test_an_order_with_most_of_the_feed(spark):
    rng = random.Random(7)
    start = ts("2020-01-01 00:00:00")
    # Made-up feed: order 1 holds most updates, with ties, repeats, copies and bad codes.
    updates = []
    for update_id in range(1, 3001):
        order_id = 1 if update_id % 10 else rng.choice([2, 3, 99])
        status = rng.choice([1, 2, 2, 3, 7, None])
        at = start + dt.timedelta(minutes=rng.randrange(0, 5000))
        updates.append((update_id, order_id, status, None, at, REC))
    updates += updates[:50]
    base = fixture_shop.build(spark)
    shop = Shop(spark, shop_orders=base.shop_orders,
                order_updates=spark.createDataFrame(updates, S.ORDER_UPDATES).repartition(8))
    got = sorted(tuple(r) for r in status_transitions(shop).collect())
    assert got == _brute_force(updates, {o[0] for o in fixture_shop.ORDERS})
    assert sum(1 for r in got if r[0] == 1) > 500
