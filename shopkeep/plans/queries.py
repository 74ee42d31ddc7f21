"""Every shop job and report as a function of (spark, tables_dir).

`tables_dir` is the folder holding the raw shop tables as `<table>.parquet`. Jobs that write
put their snapshot in a new folder under the session's `spark.checkpoint.dir` (or under
`out_dir` when given) and return what they wrote, read back. Report parameters are the shop's
standard ones and are arguments with defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkeep.operators import accounts, changes, churn, intake, mining, reports, tree
from shopkeep.plans import jobs
from shopkeep.sources import snapshots
from shopkeep.sources.schema import TABLES
from shopkeep.sources.tables import ShopTables, scan_table as _scan, with_arrival
from shopkeep.streaming import jobs as streams


def _t(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or snapshots.new_run_dir(spark, job)


# --------------------------------------------------------------------------- jobs


def shop_bulk_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.bulk_load(spark, _t(spark, tables_dir).many(TABLES), _out(spark, "bulk_load", out_dir))


def load_without_orphans(
    spark: SparkSession, tables_dir: str, load_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """A bulk load whose rows a database with the shop's foreign keys accepts whole."""
    load_dir = _out(spark, "bulk_load", load_dir)
    shop_bulk_load(spark, tables_dir, load_dir)
    return jobs.remove_orphans(spark, load_dir, _out(spark, "load_without_orphans", out_dir))


def merge_customer_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.merge_accounts(spark, t.customers, t.shop_orders, t.address_changes, _out(spark, "merged_accounts", out_dir))


def erase_inactive_customers(
    spark: SparkSession, tables_dir: str, cutoff: str = "2022-01-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.erase_customers(
        spark, t.customers, t.address_changes, t.shop_orders, t.baskets, cutoff, _out(spark, "erased_customers", out_dir)
    )


def address_book_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.refresh_address_book(
        spark, _t(spark, tables_dir).address_changes, _out(spark, "address_book", out_dir)
    )


def catalog_price_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.refresh_catalog(spark, t.products, t.product_updates, _out(spark, "catalog", out_dir))


def catalog_refresh_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.refresh_catalog_by_month(spark, t.products, t.product_updates, _out(spark, "catalog_runs", out_dir))


def price_history_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """Prices at a past moment, from the catalogue and history that a refresh wrote."""
    folder = _out(spark, "catalog", out_dir)
    catalog = catalog_price_refresh(spark, tables_dir, folder)
    history = snapshots.read_published(spark, folder, "price_history", schema=jobs.PRICE_HISTORY)
    return changes.price_history_as_of(catalog, history, as_of)


def order_status_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.refresh_order_statuses(spark, t.shop_orders, t.order_status_changes, _out(spark, "orders", out_dir))


def sales_fact_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.load_sales_facts(
        spark,
        t.shop_orders,
        t.order_lines,
        t.products,
        t.product_updates,
        t.order_status_changes,
        t.address_changes,
        _out(spark, "sales_facts", out_dir),
    )


def order_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.take_orders(
        spark,
        t.baskets,
        t.customers,
        t.products,
        t.characteristics,
        t.product_characteristics,
        _out(spark, "order_intake", out_dir),
    )


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.nightly(spark, tables_dir, _out(spark, "nightly", out_dir))


def scan_table(spark: SparkSession, tables_dir: str, name: str = "shop_orders") -> DataFrame:
    return _scan(spark, tables_dir, name)


def write_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    products = _t(spark, tables_dir).products
    return snapshots.write_snapshot(spark, products, _out(spark, "products_snapshot", out_dir))


def assign_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.assign_identity(_t(spark, tables_dir).baskets)


def generate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.generate_order_ids(_t(spark, tables_dir).baskets)


# --------------------------------------------------------------------------- integrity


def category_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.category_cycles(_t(spark, tables_dir).categories)


# --------------------------------------------------------------------------- change feeds


def dedupe_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.dedupe_changes(_t(spark, tables_dir).product_updates)


def late_change_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    updates = with_arrival(_t(spark, tables_dir).product_updates)
    return jobs.divert_late_changes(spark, updates, _out(spark, "late_changes", out_dir))


def apply_product_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return changes.apply_product_updates(t.products, t.product_updates)


def product_change_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return changes.product_change_images(t.products, t.product_updates)


def capture_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return changes.capture_price_history(changes.product_change_images(t.products, t.product_updates))


def price_trend(
    spark: SparkSession, tables_dir: str, product_id: int = 7, as_of: str = "2024-12-31 00:00:00", days: int = 30
) -> DataFrame:
    t = _t(spark, tables_dir)
    product, updates = (df.filter(df.product_id == product_id) for df in (t.products, t.product_updates))
    history = changes.capture_price_history(changes.product_change_images(product, updates))
    return changes.price_trend(history, product_id, as_of, days)


def price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return changes.price_change_summary(changes.product_change_images(t.products, t.product_updates))


def product_price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return changes.product_price_intervals(t.products, changes.product_change_images(t.products, t.product_updates))


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    t = _t(spark, tables_dir)
    from pyspark.sql import functions as F

    return changes.catalog_as_of(t.products, t.product_updates, F.lit(as_of).cast("timestamp_ntz"))


def products_below_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.products_below_cost(changes.apply_product_updates(t.products, t.product_updates))


def period_profit_asof(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    from pyspark.sql import functions as F

    from shopkeep.functions.columns import in_years, is_approved, money_sum, month_start

    t = _t(spark, tables_dir)
    approved = t.shop_orders.filter(is_approved() & in_years("order_date", year)).select(
        "order_id", "order_date"
    )
    counted = (
        t.order_lines.join(approved, "order_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    priced = changes.prices_in_force(t.products, changes.valid_settings(t.product_updates), counted, "order_date")
    margin = F.col("selling_price_then") - F.col("shipping_price_then")
    return priced.groupBy(month_start("order_date").alias("month")).agg(
        money_sum(F.col("units") * margin).alias("profit")
    )


def price_change_impact(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    t = _t(spark, tables_dir)
    images = changes.product_change_images(t.products, t.product_updates)
    return changes.price_change_impact(images, t.shop_orders, t.order_lines, days)


# --------------------------------------------------------------------------- order statuses


# --------------------------------------------------------------------------- order intake


def _outcomes(spark: SparkSession, tables_dir: str, on_blocked: str = "reject") -> DataFrame:
    t = _t(spark, tables_dir)
    return intake.request_outcomes(t.baskets, t.customers, t.products, t.characteristics, on_blocked)


def flag_blocked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return intake.flag_blocked_requests(t.baskets, t.customers)


def reject_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.reject_orders(_outcomes(spark, tables_dir))


def place_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.place_orders(spark, _outcomes(spark, tables_dir), _out(spark, "placed_orders", out_dir))


def place_orders_with_warning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders of blocked customers are taken too, and marked."""
    outcomes = _outcomes(spark, tables_dir, on_blocked="warn")
    return jobs.place_orders(spark, outcomes, _out(spark, "placed_orders", out_dir), carry=["warned"]).drop("total_units")


def register_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return intake.register_characteristics(_outcomes(spark, tables_dir), t.product_characteristics)


def daily_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.daily_rejection_summary(_outcomes(spark, tables_dir))


def flatten_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.flatten_baskets(_t(spark, tables_dir).baskets)


# --------------------------------------------------------------------------- reports


def active_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.active_customer_orders(t.customers, t.shop_orders)


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.active_customers(t.customers, t.shop_orders)


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.inactive_customers(t.customers, t.shop_orders)


def blocked_customer_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.blocked_customer_order_audit(t.customers, t.shop_orders)


def product_orders_by_category(
    spark: SparkSession, tables_dir: str, category_id: int = 100, since: str = "2023-01-01 00:00:00"
) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_orders_by_category(t.products, t.order_lines, t.shop_orders, category_id, since)


def best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.best_sellers(t.products, t.order_lines)


def product_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_line_counts(_t(spark, tables_dir).order_lines)


def product_self_pair_count(spark: SparkSession, tables_dir: str, product_id: int = 7) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_self_pair_count(t.products, t.order_lines, product_id)


def bought_together(spark: SparkSession, tables_dir: str, product_id: int = 7) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.bought_together(t.products, t.order_lines, product_id)


def period_profit(
    spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00", end: str = "2024-06-30 00:00:00"
) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.period_profit(t.shop_orders, t.order_lines, t.products, start, end)


def category_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.category_closure(_t(spark, tables_dir).categories)


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.category_paths(_t(spark, tables_dir).categories)


def category_rollup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tree.category_rollup_sales(t.categories, t.products, t.order_lines)


def category_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tree.category_facets(t.categories, t.products, t.product_characteristics, t.characteristics)


def category_effective_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tree.category_effective_characteristics(t.categories, t.category_characteristics, t.characteristics)


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.customer_lifetime_summary(t.customers, t.shop_orders, t.order_lines, t.products)


def monthly_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.monthly_revenue_by_status(t.shop_orders, t.order_lines, t.products)


def profit_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.profit_by_category_month(t.shop_orders, t.order_lines, t.products)


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_rank_in_category(t.products, t.order_lines)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.top_products_per_category(t.products, t.order_lines)


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.products_never_sold(t.products, t.order_lines)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.basket_size_distribution(t.shop_orders, t.order_lines)


def characteristic_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.characteristic_demand(t.characteristics, t.product_characteristics, t.order_lines)


def repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.repeat_purchases(t.shop_orders, t.order_lines)


def first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_order_cohorts(_t(spark, tables_dir).shop_orders)


def _roots(t: ShopTables) -> DataFrame:
    return tree.category_paths(t.categories).select("category_id", "root_id")


def sales_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.sales_rollup_cube(t.shop_orders, t.order_lines, t.products, _roots(t))


def monthly_units_pivot(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.monthly_units_pivot(t.shop_orders, t.order_lines, t.products, _roots(t), year)


def order_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every order as a JSON-lines document and return the documents read back."""
    t = _t(spark, tables_dir)
    docs = reports.order_documents(t.shop_orders, t.order_lines, t.customers, t.products)
    folder = _out(spark, "order_documents", out_dir)
    fmt = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    snapshots.publish(spark, folder, {"documents": docs}, formats={"documents": "json"}, writer_options={"documents": fmt})
    return snapshots.read_published(spark, folder, "documents", schema=docs.schema, fmt="json", reader_options=fmt)


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.email_domain_counts(_t(spark, tables_dir).customers)


def customer_order_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_intervals(_t(spark, tables_dir).shop_orders)


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.cumulative_daily_revenue(t.shop_orders, t.order_lines, t.products, year)


def customer_spend_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.customer_spend_deciles(t.customers, t.shop_orders, t.order_lines, t.products)


def order_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_hour_heatmap(_t(spark, tables_dir).shop_orders)


def product_attribute_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_attribute_sheet(t.products, t.product_characteristics, t.characteristics)


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_identity_resolution(_t(spark, tables_dir).customers)


# --------------------------------------------------------------------------- mining & models


def approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mining.distinct_buyers_per_product(t.shop_orders, t.order_lines)


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.heavy_hitter_products(_t(spark, tables_dir).order_lines)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return mining.order_value_quantiles(t.shop_orders, t.order_lines, t.products)


def stratified_order_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return mining.stratified_sample(_t(spark, tables_dir).shop_orders, fraction, seed)


def basket_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.association_rules(_t(spark, tables_dir).order_lines)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.frequent_itemsets(_t(spark, tables_dir).order_lines)


def customer_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.customer_churn_risk(_t(spark, tables_dir).shop_orders)


# --------------------------------------------------------------------------- streams
# Each run streams the table files of `tables_dir` into a fresh state folder (or `state_dir`,
# to resume an earlier run) and returns the result after the arrived files are consumed.


def _state(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or snapshots.new_run_dir(spark, job)


def stream_primary_address(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_primary_address(spark, tables_dir, _state(spark, "stream_primary_address", state_dir))


def stream_price_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    products = _t(spark, tables_dir).products
    return streams.stream_price_history(spark, tables_dir, products, _state(spark, "stream_price_history", state_dir))


def stream_catalog_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    products = _t(spark, tables_dir).products
    return streams.stream_catalog_upsert(spark, tables_dir, products, _state(spark, "stream_catalog_upsert", state_dir))


def _streamed_intake(spark: SparkSession, tables_dir: str, job: str, state_dir: str | None) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return streams.stream_order_intake(
        spark, tables_dir, t.customers, t.products, t.characteristics, t.product_characteristics, _state(spark, job, state_dir)
    )


def stream_order_intake(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every request and what became of it."""
    return _streamed_intake(spark, tables_dir, "stream_order_intake", state_dir)["outcomes"]


def stream_order_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The lines of the orders taken."""
    return _streamed_intake(spark, tables_dir, "stream_order_lines", state_dir)["order_lines"]


def stream_status_board(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    orders = _t(spark, tables_dir).shop_orders
    return streams.stream_status_board(spark, tables_dir, orders, _state(spark, "stream_status_board", state_dir))


def stream_best_sellers(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    products = _t(spark, tables_dir).products
    return streams.stream_best_sellers(spark, tables_dir, products, _state(spark, "stream_best_sellers", state_dir))


def stream_hourly_requests(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_hourly_requests(spark, tables_dir, _state(spark, "stream_hourly_requests", state_dir))


def stream_blocked_request_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    customers = _t(spark, tables_dir).customers
    return streams.stream_blocked_request_alerts(
        spark, tables_dir, customers, _state(spark, "stream_blocked_request_alerts", state_dir)
    )


def stream_active_customers(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    customers = _t(spark, tables_dir).customers
    return streams.stream_active_customers(spark, tables_dir, customers, _state(spark, "stream_active_customers", state_dir))


def stream_dedupe_baskets(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_dedupe_baskets(spark, tables_dir, _state(spark, "stream_dedupe_baskets", state_dir))


def stream_request_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_request_sessions(spark, tables_dir, _state(spark, "stream_request_sessions", state_dir))


def stream_product_demand_windows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.stream_product_demand_windows(spark, tables_dir, _state(spark, "stream_product_demand_windows", state_dir))


def stream_order_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    customers = _t(spark, tables_dir).customers
    return streams.stream_order_ingest(spark, tables_dir, customers, _state(spark, "stream_order_ingest", state_dir))
