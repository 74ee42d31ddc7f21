"""shopkeep: retail shop data jobs on Spark.

Loads and validates the shop's raw tables, applies its business rules to batches and streams of
changes (one primary address per customer, price history capture, all-or-nothing order intake)
and reports on customers, orders, products and prices. Every job is a DataFrame transformation;
`shopkeep.plans.queries` exposes one runnable job per report.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
