"""A small bicycle shop worked through by hand. Every name, price and id is made up for the test.

It has a customer without orders, a blocked one, a basket with an unknown product, two products of
the same name, a product below cost, a replayed edit and an edit that changes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopkeep.operators import changes, intake, reports, tree
from shopkeep.sources.schema import SCHEMAS

MORNING = dt.datetime(2023, 11, 20, 7, 45)
NOON, EVENING = MORNING.replace(hour=12), MORNING.replace(hour=19)


def line(product_id, quantity, characteristic_id):
    return dict(product_id=product_id, quantity=quantity, characteristic_id=characteristic_id)


TABLES = {
    "customers": [
        (11, MORNING, "Ida", "Quill", "ida@bikes.test", False), (12, None, "Omar", None, "omar@bikes.test", None),
        (13, NOON, "Wren", "Pike", "wren@bikes.test", False), (14, NOON, "Lux", "Moor", "lux@bikes.test", True),
    ],
    # Ida's second address takes over, is delivered twice, and her first one is edited later.
    "address_changes": [
        (70, MORNING, 101, 11, "Canal 8", None, "Delfport", "Arkland", "A1", True),
        (71, NOON, 102, 11, "Mill 3", "rear", "Delfport", "Arkland", "A2", True),
        (71, NOON, 102, 11, "Mill 3", "rear", "Delfport", "Arkland", "A2", True),
        (72, EVENING, 103, 13, "Quay 40", None, "Ostmouth", "Arkland", "B7", False),
    ],
    "categories": [(500, "Cycling", None), (510, "Parts", 500), (511, "Bells", 510), (512, "Brass bells", 511), (520, "Lights", 500)],
    "characteristics": [(31, "Finish", "Matt"), (32, "Finish", "Polished")],
    "products": [
        (72, "Bell", D("2.10"), D("4.99"), 512), (73, "Lamp", D("11.00"), D("10.50"), 520),
        (74, "Bell", D("2.60"), D("5.49"), 511), (75, "Pump", D("7.25"), D("12.40"), 510),
    ],
    "baskets": [
        (901, 11, NOON, [line(72, 3, 31), line(74, 1, 32), line(73, 2, 31)]),
        (902, 13, NOON, [line(74, 5, 32), line(72, 1, 31)]),
        (903, 14, NOON, [line(75, 1, 31)]),  # blocked customer
        (905, 11, EVENING, [line(75, 1, 31), line(99, 1, 31)]),  # unknown product
    ],
    "product_updates": [
        (5, MORNING, 73, None, None, D("13.00")), (5, MORNING, 73, None, None, D("13.00")), (6, NOON, 73, "Head lamp", None, None),
        (7, EVENING, 73, None, D("9.50"), D("13.00")), (8, EVENING, 72, None, None, D("4.99")),
    ],
}


@pytest.fixture(scope="module")
def shop(spark):
    shop = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()}
    outcomes = intake.request_outcomes(shop["baskets"], shop["customers"], shop["products"], shop["characteristics"])
    shop["outcomes"] = outcomes
    shop["orders"] = intake.place_orders(outcomes).select("order_id", "customer_id", "order_date", "order_status")
    shop["lines"] = intake.placed_order_lines(outcomes).select("order_id", "product_id", "quantity")
    return shop


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_baskets_are_taken_whole_or_not_at_all(spark, shop):
    assert rows(shop["outcomes"].filter("reason_code IS NULL").select("request_id")) == [(901,), (902,)]
    assert rows(shop["orders"].select("customer_id", "order_status")) == [(11, "Received"), (13, "Received")]
    assert rows(shop["lines"].select("product_id", "quantity")) == [(72, 1), (72, 3), (73, 2), (74, 1), (74, 5)]
    known = spark.createDataFrame([(74, 32)], SCHEMAS["product_characteristics"])
    assert rows(intake.register_characteristics(shop["outcomes"], known)) == [(72, 31), (73, 31)]


def test_only_changed_prices_enter_the_history(shop):
    lamp = changes.apply_product_updates(shop["products"], shop["product_updates"]).filter("product_id = 73").first()
    assert (lamp.product_name, lamp.shipping_price, lamp.selling_price) == ("Head lamp", D("9.50"), D("13.00"))
    images = changes.product_change_images(shop["products"], shop["product_updates"])
    history = changes.capture_price_history(images).select("product_id", "price_date", "shipping_price", "selling_price")
    assert rows(history) == [(73, MORNING, D("11.00"), D("10.50")), (73, EVENING, D("11.00"), D("13.00"))]


def test_reports(shop):
    products, lines = shop["products"], shop["lines"]
    assert [tuple(r) for r in reports.best_sellers(products, lines).collect()] == [("Bell", 10), ("Lamp", 2)]
    assert rows(reports.product_line_counts(lines)) == [(72, 2), (73, 1), (74, 2)]
    assert rows(reports.product_self_pair_count(products, lines, 72)) == [("Bell", "Bell", 2)]
    assert rows(reports.bought_together(products, lines, 72)) == [(72, "Bell", 73, "Lamp", 1), (72, "Bell", 74, "Bell", 2)]
    assert rows(reports.active_customers(shop["customers"], shop["orders"]).select("customer_id")) == [(11,), (13,)]


def test_category_closure(shop):
    depths = sorted(r.depth for r in tree.category_closure(shop["categories"]).collect())
    assert depths == [0] * 5 + [1] * 4 + [2] * 2 + [3]
