"""Rules that depend on the order of changes, against models that go through made-up changes one by one:
status steps, addresses as of an order, sales around a price change."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from shopkeep.operators import changes
from shopkeep.plans import queries

START = dt.datetime(2024, 1, 1)
STATUSES = ["Received", "Unpaid", "Payment Approved", "Prepared to Ship", "Shipped"]


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def moved(spark):
    """Five orders, one of which has most of the changes; replays, unknown orders, wrong statuses, times
    that run backwards, and sequence numbers over several blocks."""
    draw = random.Random(3)
    orders = [(f"o{i}", i, at(i), ["Received", None, "odd"][i % 3]) for i in range(5)]
    feed = []
    for i in range(600):
        status = draw.choice([*STATUSES[1:], "unpaid  ", "SHIPPED", "Cancelled", None])
        feed.append((draw.choice(["o0"] * 8 + ["o1", "o2", "o3", "o9"]), i * 97, at(draw.randint(0, 900)), status))
    feed += draw.sample(feed, 50)
    draw.shuffle(feed)
    return (
        orders,
        sorted(set(feed), key=lambda c: c[1]),
        spark.createDataFrame(orders, "order_id string, customer_id long, order_date timestamp_ntz, order_status string"),
        spark.createDataFrame(feed, "order_id string, change_seq long, changed_at timestamp_ntz, order_status string"),
    )


def steps_one_by_one(orders, feed):
    known = {s.lower(): s for s in STATUSES}
    steps = {o: [(None, "Received", placed)] for o, _, placed, _ in orders}
    for order, seq, when, status in feed:
        status = known.get((status or "").rstrip(" ").lower())
        if order in steps and status and steps[order][-1][1] != status:
            steps[order].append((seq, status, when))
    return steps


def test_sales_around_price_changes_with_overlapping_windows(spark):
    draw = random.Random(5)
    products = spark.createDataFrame([(p, "x", 1, 10, 1) for p in (7, 8)], "product_id long, product_name string, s int, p int, category_id long")
    products = products.selectExpr("product_id", "product_name", "cast(s as decimal(10,2)) shipping_price", "cast(p as decimal(10,2)) selling_price", "category_id")
    feed = [(i, at(draw.randint(0, 3000)), draw.choice([7, 7, 7, 8]), draw.randint(5, 8)) for i in range(60)]
    updates = spark.createDataFrame(feed, "change_seq long, changed_at timestamp_ntz, product_id long, price int").selectExpr(
        "change_seq", "changed_at", "product_id", "cast(null as string) product_name", "cast(null as decimal(12,2)) shipping_price",
        "cast(price as decimal(12,2)) selling_price",
    )
    orders = [(f"o{i}", at(draw.randint(-800, 3800))) for i in range(300)] + [("edge", feed[0][1])]
    lines = [(draw.choice(orders)[0], draw.choice([7, 8, 9]), draw.randint(-1, 5)) for _ in range(900)] + [("edge", 7, 50), ("gone", 7, 9)]
    got = changes.price_change_impact(
        changes.product_change_images(products, updates),
        spark.createDataFrame(orders, "order_id string, order_date timestamp_ntz"),
        spark.createDataFrame(lines, "order_id string, product_id long, quantity int"),
    )
    placed, price, expected, month = dict(orders), defaultdict(lambda: 10), {}, dt.timedelta(days=30)
    for seq, when, product, new in feed:
        if price[product] != new:
            sold = [(placed[o], q) for o, p, q in lines if p == product and o in placed]
            expected[seq] = (
                sum(q for t, q in sold if when - month <= t < when),
                sum(q for t, q in sold if when <= t < when + month),
            )
        price[product] = new
    assert {r.change_seq: (r.units_before, r.units_after) for r in got.collect()} == expected
