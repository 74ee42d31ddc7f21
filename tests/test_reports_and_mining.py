"""Report semantics on hand-built rows, snapshots and defaults, and the mining reports checked
against exact or brute-force answers. All names and ids are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal as D

import pytest

from shopkeep.operators import mining, reports
from shopkeep.sources import snapshots
from shopkeep.sources.schema import SCHEMAS
from shopkeep.sources.tables import fill_defaults

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _catalog(spark):
    return frame(
        spark,
        "products",
        [
            (1, "Test Mug", D("1.00"), D("3.00"), 1),
            (2, "test mug ", D("1.00"), D("3.00"), 1),  # same name, other case and a trailing space
            (3, "Bowl", D("2.00"), D("5.00"), 2),
            (4, "Alpha", D("1.00"), D("2.00"), 2),
        ],
    )


def _lines(spark, rows):
    return frame(spark, "order_lines", rows)


def test_best_sellers_merge_names_and_break_ties_by_name(spark):
    lines = _lines(spark, [("o1", 1, 2), ("o2", 2, 3), ("o1", 3, 4), ("o3", 4, 5), ("o4", 9, 50)])
    got = [tuple(r) for r in reports.best_sellers(_catalog(spark), lines).collect()]
    assert got == [("Alpha", 5), ("Test Mug", 5), ("Bowl", 4)]


def test_self_pair_count_and_bought_together(spark):
    lines = _lines(spark, [("o1", 1, 1), ("o1", 1, 1), ("o1", 3, 1), ("o2", 1, 2), ("o2", 3, 1), ("o2", 4, 1), ("o3", 3, 9)])
    self_pair = [tuple(r) for r in reports.product_self_pair_count(_catalog(spark), lines, 1).collect()]
    assert self_pair == [("Test Mug", "Test Mug", 3)]
    together = [tuple(r) for r in reports.bought_together(_catalog(spark), lines, 1).collect()]
    assert together == [(1, "Test Mug", 3, "Bowl", 2), (1, "Test Mug", 4, "Alpha", 1)]


def test_period_profit_counts_approved_orders_inside_the_bounds(spark):
    orders = frame(
        spark,
        "shop_orders",
        [
            ("o1", 1, T0, "Payment Approved"),
            ("o2", 1, T0 + dt.timedelta(days=1, hours=5), "payment approved "),  # after a midnight end
            ("o3", 1, T0, "Shipped"),  # not approved
        ],
    )
    lines = _lines(spark, [("o1", 3, 2), ("o2", 3, 1), ("o3", 3, 7)])
    profit = reports.period_profit(orders, lines, _catalog(spark), "2024-03-01", "2024-03-02").first()[0]
    assert profit == D("6.00")


def test_active_customer_views(spark):
    customers = frame(
        spark,
        "customers",
        [
            (1, T0, "Ann", "Test", "ann@example.test", False),
            (2, T0, "Bob", "Test", "bob@example.test", True),
            (3, T0, "Cy", "Test", "cy@example.test", None),
            (4, T0, "Di", "Test", "di@example.test", False),
        ],
    )
    orders = frame(spark, "shop_orders", [("a", 1, T0, "Shipped"), ("b", 1, T0, "Shipped"), ("c", 2, T0, "Shipped"), ("d", 3, T0, "Shipped")])
    assert sorted(r.customer_id for r in reports.active_customer_orders(customers, orders).collect()) == [1, 1]
    assert [r.customer_id for r in reports.active_customers(customers, orders).collect()] == [1]
    assert [r.customer_id for r in reports.inactive_customers(customers, orders).collect()] == [4]


def test_snapshot_is_read_back_whole_and_refused_without_marker(spark, workdir):
    df = _catalog(spark)
    back = snapshots.write_snapshot(spark, df, f"{workdir}/catalog")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.schema == df.schema
    snapshots.publish(spark, f"{workdir}/catalog", {"data": df.limit(1)})
    assert snapshots.read_published(spark, f"{workdir}/catalog", "data").count() == 1  # the newest counts
    assert back.count() == 4  # earlier readers keep theirs
    with pytest.raises(snapshots.IncompleteSnapshot):
        snapshots.read_published(spark, f"{workdir}/never_written", "data")


def test_omitted_columns_take_declared_defaults(spark):
    now = dt.datetime(2025, 1, 1, 0, 0, 0)
    batch = spark.createDataFrame([(7, "Ann", None, "ann@example.test")], "source_id long, first_name string, last_name string, email string")
    row = fill_defaults(batch, "customers", now, carry=("source_id",)).first()
    assert row.asDict() == dict(source_id=7, created_at=now, first_name="Ann", last_name=None, email="ann@example.test", is_blocked=False)
    given = spark.createDataFrame([(None, True)], "created_at timestamp_ntz, is_blocked boolean")
    kept = fill_defaults(given, "customers", now).first()
    assert kept.created_at is None and kept.is_blocked is True


# ----------------------------------------------------------------------------- mining


def _skewed_lines(spark, n=20000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        product = 7 if rnd.random() < 0.3 else int(rnd.paretovariate(1.2)) % 500
        rows.append((f"o{i // 3}", product, rnd.choice([1, 1, 2, 5, 0, -1])))
    return rows, _lines(spark, rows)


def test_heavy_hitters_find_every_product_above_the_share(spark):
    rows, lines = _skewed_lines(spark)
    units = Counter()
    for _, product, quantity in rows:
        if quantity > 0:
            units[product] += quantity
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in mining.heavy_hitter_products(lines.repartition(6), 0.01, 0.001).collect()}
    for product, u in units.items():
        if u >= 0.01 * total:
            assert product in got
    for product, est in got.items():
        assert units[product] - 0.001 * total <= est <= units[product]
        assert units[product] >= (0.01 - 0.001) * total


def test_frequent_itemsets_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for order in range(300):
        for product in rnd.sample(range(12), rnd.randint(0, 5)):
            rows.append((f"o{order}", product, 1))
    rows += rows[:40]  # repeated lines count once per order
    baskets: dict[str, set] = {}
    for order, product, _ in rows:
        baskets.setdefault(order, set()).add(product)
    expected = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                expected[combo] += 1
    threshold = 8  # the relative threshold is a share of the orders that have lines
    want = {k: v for k, v in expected.items() if v >= threshold}
    relative = threshold / len(baskets)
    got = {tuple(r["items"]): r["order_count"] for r in mining.frequent_itemsets(_lines(spark, rows), relative=relative, floor=2).collect()}
    assert got == want


def test_quantiles_within_rank_error_and_sample_repeatable(spark):
    orders = frame(spark, "shop_orders", [(f"o{i}", 1, T0, "Shipped" if i % 3 else "unpaid ") for i in range(3000)])
    lines = _lines(spark, [(f"o{i}", 3, (i * 37) % 101) for i in range(3000)])
    products = _catalog(spark)
    q = {r.status: r for r in mining.order_value_quantiles(orders, lines, products).collect()}
    values = sorted(((i * 37) % 101) * 5 for i in range(3000) if i % 3)
    exact = values[int(0.9 * len(values)) - 1]
    assert abs(float(q["shipped"].p90) - exact) <= 5 * 2
    a = {r.order_id for r in mining.stratified_sample(orders, 0.05, seed=1).collect()}
    b = {r.order_id for r in mining.stratified_sample(orders.repartition(5), 0.05, seed=1).collect()}
    assert a == b and 50 < len(a) < 300


def test_distinct_buyers_per_product(spark):
    orders = frame(spark, "shop_orders", [(f"o{i}", i % 40, T0, "Shipped") for i in range(400)])
    lines = _lines(spark, [(f"o{i}", i % 3, 1) for i in range(400)] + [("o1", 0, 1)])
    got = {r.product_id: r.approx_buyers for r in mining.distinct_buyers_per_product(orders, lines).collect()}
    expected = {p: len({i % 40 for i in range(400) if i % 3 == p} | ({1} if p == 0 else set())) for p in range(3)}
    assert got == {p: float(v) for p, v in expected.items()}
