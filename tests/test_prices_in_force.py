"""Prices as of a moment."""

from __future__ import annotations

from plan_text import large_tables, plan_text

from shopkeep.operators import changes


def test_events_are_not_joined_with_the_catalogue_again(spark):
    products = spark.sql("SELECT 1L AS product_id, 2.00BD AS shipping_price, 3.00BD AS selling_price, 8L AS category_id")
    feed = spark.sql(
        "SELECT 1L AS product_id, 5L AS change_seq, timestamp_ntz'2021-01-01' AS changed_at, "
        "CAST(NULL AS DECIMAL(10,2)) AS shipping_price, CAST(4 AS DECIMAL(10,2)) AS selling_price"
    )
    events = spark.sql(
        "SELECT * FROM VALUES (1L, timestamp_ntz'2020-12-31'), (1L, timestamp_ntz'2024-01-01'), (9L, timestamp_ntz'2024-01-01') AS e(product_id, at)"
    )
    with large_tables(spark):
        priced = changes.prices_in_force(products, feed, events, "at", carry=["category_id"])
        assert plan_text(priced).count("SortMergeJoin") == 1
    got = sorted((r["at"].year, float(r["shipping_price_then"]), float(r["selling_price_then"]), r["category_id"]) for r in priced.collect())
    assert got == [(2020, 2.0, 3.0, 8), (2024, 2.0, 4.0, 8)]
