"""Batch jobs that write snapshots: bulk load, address book, status and catalogue refreshes, order
intake, sign-up imports, the sales fact table and the nightly chain. Each writes a new snapshot folder (see
`shopkeep.sources.snapshots`) and returns its main table read back from that folder."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.columns import money_sum, month_start
from shopkeep.operators import accounts, addresses, changes, integrity, intake, reports, sales, statuses, tree
from shopkeep.sources.schema import FOREIGN_KEYS, IDENTITY, REPLAY_KEYS, SCHEMAS, SET_TABLES, TABLES
from shopkeep.sources.snapshots import (
    committed_attempt,
    finished_runs,
    publish,
    read_all_runs,
    read_published,
    work_root,
)
from shopkeep.sources.tables import ShopTables, fill_defaults


def _drop_replays(name: str, df: DataFrame) -> DataFrame:
    if name in REPLAY_KEYS:
        return integrity.drop_replays(df, list(REPLAY_KEYS[name]))
    if name in SET_TABLES:
        return df.dropDuplicates()
    return df


def _loaded_schema(name: str) -> T.StructType:
    """Columns of a loaded table: its own, the rules that the row breaks, and the part it is in."""
    rules = T.StructField("rules", T.ArrayType(T.StringType()))
    return T.StructType([*SCHEMAS[name].fields, rules, T.StructField("outcome", T.StringType())])


def bulk_load(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate every raw table and publish, under `out_dir`, a folder per table with its clean rows
    (`outcome=clean`) and its quarantined rows with every rule they break (`outcome=quarantined`),
    and a summary (`summary`), which is counted from what was written. Replayed change and request
    deliveries and repeated bridge pairs are dropped before validation; order lines are a bag and
    keep every copy. Foreign keys are checked against the raw parent tables, without cascading
    quarantines."""
    outcome = F.when(F.size("rules") == 0, "clean").otherwise("quarantined")
    outputs = {}
    for name in TABLES:
        flagged = integrity.flag_rows(name, _drop_replays(name, raw[name]), raw)
        columns = [*SCHEMAS[name].fieldNames(), "rules"]
        outputs[name] = flagged.select(*columns, outcome.alias("outcome"))

    def summary(written: str) -> DataFrame:
        counts = []
        for name in TABLES:
            loaded = spark.read.schema(_loaded_schema(name)).parquet(f"{written}/{name}")
            read, bad = F.lit(raw[name].count()), F.count_if(F.col("outcome") == "quarantined")
            counts.append(
                loaded.agg(
                    F.lit(name).alias("table_name"),
                    read.cast("long").alias("rows_read"),
                    (read - F.count("*")).cast("long").alias("duplicates_dropped"),
                    bad.alias("rows_quarantined"),
                    (F.count("*") - bad).alias("rows_kept"),
                )
            )
        return reduce(DataFrame.unionByName, counts).coalesce(1)

    publish(spark, out_dir, outputs | {"summary": summary}, partition_by=dict.fromkeys(TABLES, ["outcome"]))
    return read_published(spark, out_dir, "summary")


def clean_tables(spark: SparkSession, load_dir: str) -> dict[str, DataFrame]:
    """The clean rows written by `bulk_load`."""
    return {
        name: read_published(spark, load_dir, name, schema=_loaded_schema(name))
        .filter(F.col("outcome") == "clean")
        .select(*SCHEMAS[name].fieldNames())
        for name in TABLES
    }


def quarantined_rows(spark: SparkSession, load_dir: str, name: str) -> DataFrame:
    """The rows of one table that `bulk_load` kept back, with the table's name and the rules they
    break."""
    loaded = read_published(spark, load_dir, name, schema=_loaded_schema(name))
    return loaded.filter(F.col("outcome") == "quarantined").select(F.lit(name).alias("table_name"), "*").drop("outcome")


def _parents_first() -> list[str]:
    """The loaded tables in an order that puts every table after those it refers to."""
    waiting, order = list(TABLES), []
    while waiting:
        ready = [t for t in waiting if not any(c == t != p and p in waiting for c, _, p, _ in FOREIGN_KEYS)]
        order += ready
        waiting = [t for t in waiting if t not in ready]
    return order


def remove_orphans(spark: SparkSession, load_dir: str, out_dir: str) -> DataFrame:
    """Reduce the clean rows of a bulk load to those whose references all hold, and publish them laid
    out like that load, so `clean_tables` and `quarantined_rows` read them. Returns the counts per table.

    Tables are written after those they refer to and are checked against what was kept there, so one
    pass removes whatever hangs on a removed row. Categories refer to each other: one goes when its
    chain of parents breaks off."""
    loaded = clean_tables(spark, load_dir)
    outcome = F.when(F.size("rules") == 0, "clean").otherwise("quarantined")

    def stored(written: str, name: str) -> DataFrame:
        return spark.read.schema(_loaded_schema(name)).parquet(f"{written}/{name}")

    def checked(name: str):
        def table(written: str) -> DataFrame:
            if name == "categories":
                cut_off = tree.category_walks(loaded[name]).filter(F.col("ending") == tree.MISSING)
                marked = loaded[name].join(cut_off.select("category_id", "ending"), "category_id", "left")
                broken = F.when(F.col("ending").isNotNull(), F.lit("foreign_key(parent_id)"))
                flagged = marked.withColumn("rules", F.array_compact(F.array(broken)))
            else:
                kept = {p: stored(written, p).filter("outcome = 'clean'") for c, _, p, _ in FOREIGN_KEYS if c == name}
                flagged = integrity.flag_references(name, loaded[name], kept)
            return flagged.select(*SCHEMAS[name].fieldNames(), "rules", outcome.alias("outcome"))

        return table

    def summary(written: str) -> DataFrame:
        removed = F.count_if(F.col("outcome") == "quarantined")
        counts = [
            stored(written, name).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_loaded"),
                removed.alias("rows_removed"),
                (F.count("*") - removed).alias("rows_kept"),
            )
            for name in TABLES
        ]
        return reduce(DataFrame.unionByName, counts).coalesce(1)

    tables = {name: checked(name) for name in _parents_first()}
    publish(spark, out_dir, tables | {"summary": summary}, partition_by=dict.fromkeys(TABLES, ["outcome"]))
    return read_published(spark, out_dir, "summary")


def merge_accounts(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, address_changes: DataFrame, out_dir: str
) -> DataFrame:
    """Merge accounts that share an e-mail into the one with the lowest id. Publishes the customers that
    are left, the orders and the address book under their ids, and where each retired account went.
    Returns a row per remaining customer with its accounts, orders and addresses counted."""
    work_root(spark)
    masters = accounts.account_masters(customers).checkpoint(eager=True)
    merged = accounts.merged_customers(customers, masters)
    tables = {
        "customers": merged.drop("account_count"),
        "orders": accounts.move_to_masters(orders, masters),
        "address_book": addresses.address_book(accounts.move_to_masters(address_changes, masters)),
        "retired_accounts": masters.filter("customer_id <> master_id"),
    }

    def summary(written: str) -> DataFrame:
        placed = spark.read.parquet(f"{written}/orders").groupBy("customer_id").agg(F.count("*").alias("order_count"))
        homes = spark.read.parquet(f"{written}/address_book").groupBy("customer_id").agg(
            F.count("*").alias("address_count"),
            F.max(F.when(F.col("is_primary"), F.col("address_id"))).alias("primary_address_id"),
        )
        counted = merged.join(placed, "customer_id", "left").join(homes, "customer_id", "left")
        return counted.fillna(0, ["order_count", "address_count"]).select(
            "customer_id", "email", "is_blocked", "account_count", "order_count", "address_count", "primary_address_id"
        )

    publish(spark, out_dir, tables | {"summary": summary})
    return read_published(spark, out_dir, "summary")


def erase_customers(
    spark: SparkSession,
    customers: DataFrame,
    address_changes: DataFrame,
    orders: DataFrame,
    baskets: DataFrame,
    cutoff: str,
    out_dir: str,
) -> DataFrame:
    """Publish the customers table without the names and e-mails of those inactive since `cutoff`, and the
    address changes without theirs. Returns the customers with `erased` and the number of address
    changes removed. Only ids of erased customers are stored beside the two tables."""
    work_root(spark)
    inactive = accounts.inactive_since(customers, orders, baskets, cutoff).checkpoint(eager=True)
    removed = address_changes.groupBy("customer_id").agg(F.count("*").alias("address_rows_removed"))
    tables = {
        "customers": accounts.erase_names(customers, inactive),
        "address_changes": address_changes.join(inactive, "customer_id", "left_anti").select(*address_changes.columns),
        "erasures": inactive.join(removed, "customer_id", "left").fillna(0),
    }
    publish(spark, out_dir, tables)
    erasures = read_published(spark, out_dir, "erasures").withColumn("erased", F.lit(True))
    left = read_published(spark, out_dir, "customers", schema=customers.schema).join(erasures, "customer_id", "left")
    return left.fillna({"erased": False, "address_rows_removed": 0}).select(*customers.columns, "erased", "address_rows_removed")


def divert_late_changes(spark: SparkSession, updates: DataFrame, out_dir: str) -> DataFrame:
    """Publish the change feed split into changes in order (`is_late=false`) and changes that arrived
    after a newer one of their product (`is_late=true`); returns the late ones."""
    flagged = changes.flag_late_changes(updates)
    publish(spark, out_dir, {"changes": flagged}, partition_by={"changes": ["is_late"]})
    return read_published(spark, out_dir, "changes", schema=flagged.schema).filter("is_late").drop("is_late")


def refresh_address_book(spark: SparkSession, address_changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply the whole change feed to an empty address book and publish it."""
    publish(spark, out_dir, {"address_book": addresses.address_book(address_changes)})
    return read_published(spark, out_dir, "address_book")


def refresh_catalog(spark: SparkSession, products: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Apply the product change feed: publish the new catalogue, the price history and the skipped
    changes with their reasons, together. The history keeps the rows of earlier refreshes into the
    same folder and adds those of changes it does not hold yet."""
    updates = _drop_replays("product_updates", updates)
    history = changes.capture_price_history(changes.product_change_images(products, updates, replayed=False))
    if committed_attempt(spark, out_dir) is not None:
        earlier = read_published(spark, out_dir, "price_history", schema=history.schema)
        history = earlier.unionByName(history.join(earlier.select("change_seq"), "change_seq", "left_anti"))
    publish(
        spark,
        out_dir,
        {
            "catalog": changes.apply_product_updates(products, updates),
            "price_history": history,
            "skipped_changes": changes.skipped_changes(products, updates, replayed=False),
        },
    )
    return read_published(spark, out_dir, "catalog")


def refresh_catalog_by_month(spark: SparkSession, products: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Refresh the catalogue month by month, a run per calendar month of changes.

    Each run starts from the catalogue that the run before it left, and adds the history rows that
    its own changes imply. A run commits its catalogue, those rows and its counts together under the
    month's name, so a repeated or resumed job skips what is finished. Returns the counts of all runs;
    `monthly_price_history` reads the one history."""
    months = updates.select(month_start("changed_at").alias("month")).distinct().orderBy("month").collect()
    done, catalog = finished_runs(spark, out_dir), products
    for (month,) in months:
        name = str(month)
        if name not in done:
            _catalog_run(spark, catalog, updates, month, out_dir)
            done = finished_runs(spark, out_dir)
        catalog = spark.read.schema(products.schema).parquet(f"{out_dir}/{done[name]}/catalog")
    runs = read_all_runs(spark, out_dir, "run", RUN_COUNTS)
    total = F.sum("history_rows_added").over(Window.orderBy("month"))  # a row per month
    return runs.withColumn("history_rows_total", total)


RUN_COUNTS = "month date, changes_read long, changes_skipped long, history_rows_added long"
PRICE_HISTORY = (
    "change_seq long, product_id long, price_date timestamp_ntz, shipping_price decimal(10,2), selling_price decimal(10,2)"
)


def _catalog_run(spark: SparkSession, catalog: DataFrame, updates: DataFrame, month: datetime.date, out_dir: str) -> None:
    start = F.lit(str(month)).cast("timestamp_ntz")
    end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    own = updates.filter((F.col("changed_at") >= start) & (F.col("changed_at") < end))

    def counts(written: str) -> DataFrame:
        def rows(name: str) -> int:
            return spark.read.parquet(f"{written}/{name}").count()

        read = own.select("change_seq").distinct().count()
        return spark.createDataFrame([(month, read, rows("skipped_changes"), rows("price_history"))], RUN_COUNTS)

    tables = {
        "catalog": changes.apply_product_updates(catalog, own),
        "price_history": changes.capture_price_history(changes.product_change_images(catalog, own)),
        "skipped_changes": changes.skipped_changes(catalog, own),
        "run": counts,
    }
    publish(spark, out_dir, tables, run=str(month))


def monthly_price_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The price history that all runs of `refresh_catalog_by_month` added to."""
    return read_all_runs(spark, out_dir, "price_history", PRICE_HISTORY)


def refresh_order_statuses(spark: SparkSession, orders: DataFrame, status_changes: DataFrame, out_dir: str) -> DataFrame:
    """Publish the stored orders with their current statuses, and the changes that did not apply with
    the reason; returns the orders."""
    refreshed = statuses.refresh_statuses(orders, status_changes)
    skipped = statuses.skipped_status_changes(orders, status_changes)
    publish(spark, out_dir, {"orders": refreshed, "skipped_changes": skipped})
    return read_published(spark, out_dir, "orders", schema=refreshed.schema)


SALES = (
    "order_id string, order_date timestamp_ntz, order_status string, customer_id long, ship_country string, product_id long, "
    "category_id long, quantity int, unit_cost decimal(10,2), unit_price decimal(10,2), order_month date"
)


def load_sales_facts(
    spark: SparkSession,
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    status_changes: DataFrame,
    address_changes: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Publish the sales fact table, and the lines whose order or product is unknown with the reason;
    returns the facts.

    The orders are written first, with their statuses and countries, since the facts read them twice.
    Facts lie in a folder per month of order, and in order of time within it, so reports read only the
    dates they ask for. Rows are dealt to tasks by range of time: a busy month has several writers."""
    checked = sales.flag_order_lines(orders, order_lines, products)
    sent = addresses.addresses_at_orders(orders, address_changes, carry=["order_status"]).withColumnRenamed("country", "ship_country")
    shipped = statuses.refresh_statuses(sent, status_changes, carry=["ship_country"]).drop("status_changed_at")

    def facts(written: str) -> DataFrame:
        headers = spark.read.schema(shipped.schema).parquet(f"{written}/orders")
        sold = sales.sales_facts(headers, checked.filter("reason IS NULL").drop("reason"), products, updates)
        dealt = sold.repartitionByRange("order_date", "order_id").sortWithinPartitions("order_date")
        return dealt.withColumn("order_month", month_start("order_date"))

    tables = {"orders": shipped, "lines_set_aside": checked.filter("reason IS NOT NULL"), "sales": facts}
    publish(spark, out_dir, tables, partition_by={"sales": ["order_month"]})
    return read_published(spark, out_dir, "sales", schema=SALES).drop("order_month")


def insert_rows(spark: SparkSession, name: str, rows: DataFrame, out_dir: str, run: str, now: datetime.datetime) -> DataFrame:
    """Append rows given by a partial column list to the stored table `name` under `out_dir`, omitted
    columns filled with their defaults. A `run` that is stored already adds nothing. Returns the whole
    table. Numbers for an identity column must come with the rows."""
    schema = SCHEMAS[name]
    if run not in finished_runs(spark, out_dir):
        identity = [c for c in [IDENTITY.get(name)] if c]
        filled = fill_defaults(rows, name, now, carry=identity).select(*schema.fieldNames())
        publish(spark, out_dir, {name: filled}, run=run)
    return read_all_runs(spark, out_dir, name, schema)


def import_signups(
    spark: SparkSession, customers: DataFrame, signups: DataFrame, out_dir: str, run: str, now: datetime.datetime
) -> DataFrame:
    """Add a batch of sign-ups to the customers table stored under `out_dir`; returns the whole table.

    `customers` is what the table holds before its first import. Sign-ups that break a rule, or whose
    e-mail is taken in the table or by a lower id of the batch, are stored aside with the reason. The
    accepted and the refused rows commit together, so a repeated run adds nothing."""
    schema = SCHEMAS["customers"]
    if not finished_runs(spark, out_dir):
        publish(spark, out_dir, {"customers": customers}, run="table before imports")
    if run not in finished_runs(spark, out_dir):
        stored = read_all_runs(spark, out_dir, "customers", schema)
        work_root(spark)
        checked = intake.check_signups(signups, stored).checkpoint(eager=True)
        accepted = checked.filter("reason IS NULL").drop("reason")
        filled = fill_defaults(accepted, "customers", now, carry=["customer_id"]).select(*schema.fieldNames())
        publish(spark, out_dir, {"customers": filled, "refused": checked.filter("reason IS NOT NULL")}, run=run)
    return read_all_runs(spark, out_dir, "customers", schema)


def place_orders(spark: SparkSession, outcomes: DataFrame, out_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Publish the order headers of accepted requests together with their lines (one per basket
    line); returns the headers, with the `carry` columns of their outcomes."""
    work_root(spark)
    outcomes = outcomes.checkpoint(eager=True)
    headers = intake.place_orders(outcomes, carry)
    publish(spark, out_dir, {"orders": headers, "order_lines": intake.placed_order_lines(outcomes)})
    return read_published(spark, out_dir, "orders", schema=headers.schema)


def take_orders(
    spark: SparkSession,
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    characteristics: DataFrame,
    product_characteristics: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Order intake: publish orders, order lines, newly registered variants, rejections and the
    per-request outcomes as one snapshot. A rerun into the same folder replaces what readers see, so
    no order is there twice."""
    work_root(spark)
    requests = _drop_replays("baskets", baskets)
    outcomes = intake.request_outcomes(requests, customers, products, characteristics, replayed=False).checkpoint(eager=True)
    publish(
        spark,
        out_dir,
        {
            "orders": intake.place_orders(outcomes).select("order_id", "customer_id", "order_date", "order_status"),
            "order_lines": intake.placed_order_lines(outcomes),
            "new_product_characteristics": intake.register_characteristics(outcomes, product_characteristics),
            "rejections": intake.reject_orders(outcomes),
            "outcomes": intake.intake_report(outcomes),
        },
    )
    return read_published(spark, out_dir, "outcomes")


def nightly(spark: SparkSession, tables_dir: str, out_dir: str, profit_start="2024-01-01", profit_end="2024-12-31") -> DataFrame:
    """Load and validate the raw tables, refresh the address book and the catalogue, take the
    incoming orders, then run the standard reports over the new snapshots. Returns one row per
    output with its folder and row count."""
    tables = ShopTables(spark, tables_dir)
    raw = tables.many(TABLES)
    load_dir = f"{out_dir}/load"
    bulk_load(spark, raw, load_dir)
    clean = clean_tables(spark, load_dir)
    book = refresh_address_book(spark, clean["address_changes"], f"{out_dir}/address_book")
    catalog = refresh_catalog(spark, clean["products"], clean["product_updates"], f"{out_dir}/catalog")
    outcomes = take_orders(
        spark,
        clean["baskets"],
        clean["customers"],
        catalog,
        clean["characteristics"],
        clean["product_characteristics"],
        f"{out_dir}/intake",
    )
    intake_dir = f"{out_dir}/intake"
    all_orders = clean["shop_orders"].unionByName(read_published(spark, intake_dir, "orders"))
    all_lines = clean["order_lines"].unionByName(read_published(spark, intake_dir, "order_lines"))
    primary = book.filter("is_primary").select("customer_id", "city", "country")
    earning = reports.earns_in_period(profit_start, profit_end)
    sales_by_month = reports.monthly_sales(all_orders, all_lines, catalog, earning).checkpoint(eager=True)
    report_dir = f"{out_dir}/reports"
    publish(
        spark,
        report_dir,
        {
            "best_sellers": reports.best_sellers(catalog, all_lines),
            "active_customers": reports.active_customers(clean["customers"], all_orders),
            "customers_by_country": reports.customers_by_country(clean["customers"], primary),
            "period_profit": sales_by_month.agg(money_sum(F.col("profit")).alias("profit")),
            "products_below_cost": reports.products_below_cost(catalog),
            "monthly_revenue_by_status": sales_by_month.drop("profit"),
        },
    )
    rows = [("load", "summary", load_dir, read_published(spark, load_dir, "summary").count())]
    rows.append(("address_book", "address_book", f"{out_dir}/address_book", book.count()))
    rows.append(("catalog", "catalog", f"{out_dir}/catalog", catalog.count()))
    rows.append(("intake", "outcomes", intake_dir, outcomes.count()))
    for name in (
        "best_sellers",
        "active_customers",
        "customers_by_country",
        "period_profit",
        "products_below_cost",
        "monthly_revenue_by_status",
    ):
        rows.append(("reports", name, report_dir, read_published(spark, report_dir, name).count()))
    return spark.createDataFrame(rows, "step string, output string, folder string, row_count long")
