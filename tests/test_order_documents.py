"""Orders as nested documents."""

from __future__ import annotations

from plan_text import large_tables, plan_text

from shopkeep.operators import reports


def test_orders_find_their_customer_before_their_lines(spark):
    orders = spark.createDataFrame([("a", 1), ("b", 2)], "order_id string, customer_id long").selectExpr(
        "*", "timestamp_ntz'2024-01-01' AS order_date", "'Shipped' AS order_status"
    )
    lines = spark.createDataFrame([("a", 7, 2), ("a", 7, 1)], "order_id string, product_id long, quantity int")
    customers = spark.createDataFrame([(1, "one@example.com")], "customer_id long, email string")
    products = spark.createDataFrame([(7, "cup")], "product_id long, product_name string")
    with large_tables(spark):
        documents = reports.order_documents(orders, lines, customers, products)
        plan = plan_text(documents).splitlines()
    dealt_by_customer = [below for line, below in zip(plan, plan[1:]) if "hashpartitioning(customer_id" in line]
    assert dealt_by_customer and not any("lines#" in below for below in dealt_by_customer)
    found = {r.order_id: (r.email, [tuple(x) for x in r.lines], r.line_count) for r in documents.collect()}
    assert found == {"a": ("one@example.com", [(7, "cup", 1), (7, "cup", 2)], 2), "b": (None, [], 0)}
