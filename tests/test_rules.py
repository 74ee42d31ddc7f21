"""Business rules on small hand-built tables: address book, product change feed, price history
and order intake. Every name, e-mail and id below is made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

from shopkeep.operators import changes, intake
from shopkeep.sources.schema import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


# ----------------------------------------------------------------------------- addresses


def _change(seq, address, customer, primary, city="Lakeside", minute=None):
    return (seq, at(seq if minute is None else minute), address, customer, "1 Test Road", None, city, "Nowhere", "0000", primary)


# ----------------------------------------------------------------------------- product changes


def _products(spark):
    return frame(
        spark,
        "products",
        [(1, "Test Mug", D("2.00"), D("5.00"), 1), (2, "Test Plate", D("3.00"), D("4.00"), 1)],
    )


def _update(seq, product, name=None, ship=None, sell=None):
    return (seq, at(seq), product, name, None if ship is None else D(ship), None if sell is None else D(sell))


def test_latest_setting_of_each_column_wins(spark):
    updates = frame(
        spark,
        "product_updates",
        [
            _update(3, 1, sell="7.00"),
            _update(1, 1, sell="6.00", ship="2.50"),  # arrives late, older
            _update(2, 1, name="Big Test Mug"),
            _update(4, 1),  # sets nothing
            _update(4, 1),  # replay
        ],
    )
    cat = {r.product_id: r for r in changes.apply_product_updates(_products(spark), updates).collect()}
    assert (cat[1].product_name, cat[1].shipping_price, cat[1].selling_price) == ("Big Test Mug", D("2.50"), D("7.00"))
    assert (cat[2].product_name, cat[2].selling_price) == ("Test Plate", D("4.00"))


def test_invalid_changes_are_skipped_whole(spark):
    updates = frame(
        spark,
        "product_updates",
        [
            _update(1, 1, name="x" * 51, sell="9.00"),  # name too long: the price is not applied either
            _update(2, 1, sell="123456789.00"),  # does not fit DECIMAL(10,2)
            _update(3, 99, sell="1.00"),  # unknown product
        ],
    )
    products = _products(spark)
    cat = {r.product_id: r for r in changes.apply_product_updates(products, updates).collect()}
    assert cat[1].selling_price == D("5.00") and cat[1].product_name == "Test Mug"
    reasons = {r.change_seq: r.reason for r in changes.skipped_changes(products, updates).collect()}
    assert set(reasons) == {1, 2, 3}
    assert "unknown product" in reasons[3]


def test_images_and_price_history(spark):
    updates = frame(
        spark,
        "product_updates",
        [
            _update(1, 1, sell="6.00"),
            _update(2, 1, name="Renamed Mug"),  # no price change: no history row
            _update(3, 1, sell="6.00"),  # same value again: no history row
            _update(4, 1, ship="2.20"),  # cost-only change logs the unchanged selling price
        ],
    )
    images = changes.product_change_images(_products(spark), updates)
    img = {r.change_seq: r for r in images.collect()}
    assert (img[1].old_selling_price, img[1].new_selling_price) == (D("5.00"), D("6.00"))
    assert (img[2].old_name, img[2].new_name, img[2].new_selling_price) == ("Test Mug", "Renamed Mug", D("6.00"))
    history = sorted(changes.capture_price_history(images).collect(), key=lambda r: r.change_seq)
    assert [(h.change_seq, h.shipping_price, h.selling_price) for h in history] == [
        (1, D("2.00"), D("5.00")),
        (4, D("2.00"), D("6.00")),
    ]


def test_catalog_as_of_uses_only_earlier_changes(spark):
    updates = frame(spark, "product_updates", [_update(1, 1, sell="6.00"), _update(10, 1, sell="8.00")])
    cat = changes.catalog_as_of(_products(spark), updates, at(5)).filter("product_id = 1").first()
    assert cat.selling_price == D("6.00")


# ----------------------------------------------------------------------------- order intake


def _intake_tables(spark):
    customers = frame(
        spark,
        "customers",
        [
            (1, T0, "Ann", "Test", "ann@example.test", False),
            (2, T0, "Bob", "Test", "bob@example.test", True),
            (3, T0, "Cy", "Test", "cy@example.test", None),  # NULL blocked flag is not blocked
        ],
    )
    products = frame(spark, "products", [(1, "Test Mug", D("2.00"), D("5.00"), 1)])
    characteristics = frame(spark, "characteristics", [(1, "Color", "Red"), (2, "Size", "L")])
    return customers, products, characteristics


def _basket(request, customer, *lines):
    return (request, customer, at(request), [dict(product_id=p, quantity=q, characteristic_id=c) for p, q, c in lines])


def test_reason_codes_lowest_applying_wins(spark):
    customers, products, characteristics = _intake_tables(spark)
    baskets = frame(
        spark,
        "baskets",
        [
            _basket(1, 1, (1, 2, 1)),  # accepted
            _basket(2, 2, (99, None, 7)),  # blocked beats every line problem
            _basket(3, None, (1, 1, 1)),  # NULL customer
            _basket(4, 42, (1, 1, 1)),  # unknown customer
            _basket(5, 1, (1, 1, 1), (1, None, 1)),  # one bad line rejects the basket
            _basket(6, 1, (99, 1, 1), (1, 1, 9)),  # unknown product beats unknown characteristic
            _basket(7, 1, (1, 1, 9)),
            _basket(8, 3),  # empty basket from a customer with a NULL flag
            _basket(9, 1, (1, 0, 1), (1, -1, 2)),  # zero and negative quantities pass
            _basket(9, 1, (1, 0, 1), (1, -1, 2)),  # replay
        ],
    )
    out = {r.request_id: r for r in intake.request_outcomes(baskets, customers, products, characteristics).collect()}
    assert {k: r.reason_code for k, r in out.items()} == {1: None, 2: 1, 3: 2, 4: 2, 5: 3, 6: 4, 7: 5, 8: None, 9: None}
    assert out[8].line_count == 0 and out[9].line_count == 2
    placed = {r.request_id: r for r in intake.place_orders(intake.request_outcomes(baskets, customers, products, characteristics)).collect()}
    assert set(placed) == {1, 8, 9}
    assert all(r.order_status == "Received" for r in placed.values())
    assert placed[9].order_date == at(9)


def test_order_ids_are_uuid_text_stable_and_distinct(spark):
    baskets = frame(spark, "baskets", [_basket(i, 1) for i in range(1, 200)] + [_basket(5, 1)])
    first = {r.request_id: r.order_id for r in intake.generate_order_ids(baskets).collect()}
    again = {r.request_id: r.order_id for r in intake.generate_order_ids(baskets.repartition(7)).collect()}
    assert first == again and len(first) == 199 and len(set(first.values())) == 199
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", v) for v in first.values())


def test_identity_numbers_follow_arrival_time(spark):
    rows = [(r, 1, at(100 - r), []) for r in range(1, 60)] + [(7, 1, at(93), [])]
    ids = {r.request_id: r.seq_no for r in intake.assign_identity(frame(spark, "baskets", rows)).collect()}
    assert sorted(ids.values()) == list(range(1, 60))
    assert ids[59] == 1 and ids[1] == 59


def test_new_variants_registered_once(spark):
    customers, products, characteristics = _intake_tables(spark)
    known = frame(spark, "product_characteristics", [(1, 1)])
    baskets = frame(spark, "baskets", [_basket(1, 1, (1, 1, 1), (1, 1, 2), (1, 3, 2)), _basket(2, 1, (1, 1, 2))])
    outcomes = intake.request_outcomes(baskets, customers, products, characteristics)
    pairs = [tuple(r) for r in intake.register_characteristics(outcomes, known).collect()]
    assert pairs == [(1, 2)]
