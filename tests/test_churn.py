"""The churn model on a period it has not seen, and on histories too short to learn from."""

from __future__ import annotations

import datetime as dt

from shopkeep.operators import churn
from shopkeep.plans import queries
from shopkeep.sources.tables import scan_table

ORDERS = "order_id string, customer_id long, order_date timestamp_ntz, order_status string"


def test_beats_the_days_since_the_last_order(spark, small):
    model, recency = churn.held_out_quality(scan_table(spark, small, "shop_orders"))
    assert model > recency > 0.5


def test_scores_every_customer_with_an_order(spark, tiny):
    got = queries.customer_churn_risk(spark, tiny).collect()
    orders = scan_table(spark, tiny, "shop_orders").filter("customer_id IS NOT NULL")
    assert sorted(r.customer_id for r in got) == sorted(r[0] for r in orders.select("customer_id").distinct().collect())
    assert all(0 <= r.churn_risk <= 1 for r in got)


def test_short_histories_give_no_score(spark):
    one = spark.createDataFrame([("o", 1, dt.datetime(2024, 1, 1), None), ("p", None, dt.datetime(2024, 1, 1), None)], ORDERS)
    assert [tuple(r) for r in churn.customer_churn_risk(one).collect()] == [(1, 1, 0.0, None)]
    assert churn.customer_churn_risk(one.limit(0)).count() == 0
