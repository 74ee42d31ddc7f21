"""Sales and customer reports over the shop tables.

Conventions: an order line belongs to the stored order with exactly its order_id; money is
quantity x the catalogue's current selling price (and cost, for profit); statuses compare with
trailing spaces removed and case ignored. Lines are summed per product (or per order) before
they meet the catalogue, so a product on a large share of all lines costs one row per task in
the join rather than a skewed partition. Only `monthly_sales` takes single lines there: sums per product,
month and status would be about as many. Spark splits such a product's lines over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.columns import (
    in_years,
    is_approved,
    money_sum,
    month_start,
    packed_id,
    status_key,
    text_key,
    wall_micros,
)
from shopkeep.functions.scans import dense_index

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email")


# --------------------------------------------------------------------------- customers


def active_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The active-customers view as originally written: unblocked customers (a NULL flag is
    not unblocked) once per order they placed, orders of any status."""
    return (
        customers.filter(F.col("is_blocked") == F.lit(False))
        .join(orders.select("customer_id"), "customer_id", "inner")
        .select(*CUSTOMER_COLUMNS)
    )


def active_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Unblocked customers with at least one order, each once."""
    buyers = orders.select("customer_id").distinct()
    return (
        customers.filter(F.col("is_blocked") == F.lit(False))
        .join(buyers, "customer_id", "left_semi")
        .select(*CUSTOMER_COLUMNS)
    )


def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order at all, blocked or not."""
    buyers = orders.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select("customer_id", "email", "is_blocked")


def blocked_customer_order_audit(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored orders of customers flagged blocked (the order procedure can still save them)."""
    blocked = customers.filter(F.col("is_blocked") == F.lit(True)).select("customer_id")
    return orders.join(blocked, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_date", "order_status"
    )


def email_domain_counts(customers: DataFrame) -> DataFrame:
    """Customers and blocked customers per e-mail domain (text after the last '@', trimmed,
    lower case; NULL without an '@' or with nothing after it)."""
    raw = F.when(F.instr("email", "@") > 0, F.substring_index("email", "@", -1))
    dom = F.lower(F.trim(raw))
    domain = F.when(dom != F.lit(""), dom)
    return customers.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_blocked") == F.lit(True)).alias("blocked"),
    )


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Each customer's master account: the lowest id among customers whose e-mails match with
    case and trailing spaces ignored, and the size of that group."""
    keyed = customers.select("customer_id", text_key("email").alias("_email_key"))
    groups = (
        keyed.filter(F.col("_email_key").isNotNull())
        .groupBy("_email_key")
        .agg(F.min("customer_id").alias("master_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return keyed.join(groups, "_email_key", "left").select(
        "customer_id",
        F.coalesce("master_id", "customer_id").alias("master_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


# --------------------------------------------------------------------------- order values


def priced_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with `revenue` = quantity x current selling price (NULL for unknown
    products)."""
    prices = products.select("product_id", "selling_price")
    return order_lines.join(prices, "product_id", "left").withColumn(
        "revenue", F.col("quantity") * F.col("selling_price")
    )


def order_totals(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored order with line_count, units and revenue of its lines (0 when none);
    revenue covers lines of known products only."""
    per_order = (
        priced_lines(order_lines, products)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return orders.join(per_order, "order_id", "left").select(
        *orders.columns,
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def customer_order_stats(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer id with orders: order_count, first/last order time, units and spend."""
    return (
        order_totals(orders, order_lines, products)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("spend"),
        )
    )


def customer_lifetime_summary(
    customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    stats = customer_order_stats(orders, order_lines, products)
    return customers.select("customer_id").join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "first_order_at",
        "last_order_at",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )


def customer_profile(
    customers: DataFrame,
    primary: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """One row per customer: identity, city and country of the primary address (from
    `primary`: customer_id, city, country) and order history."""
    stats = customer_order_stats(orders, order_lines, products)
    return (
        customers.select("customer_id", "email", "is_blocked")
        .join(primary.select("customer_id", "city", "country"), "customer_id", "left")
        .join(stats, "customer_id", "left")
        .select(
            "customer_id",
            "email",
            "is_blocked",
            "city",
            "country",
            F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
            "last_order_at",
            F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        )
    )


def customers_by_country(customers: DataFrame, primary: DataFrame) -> DataFrame:
    """Customers per country of their primary address; those without one form the NULL row."""
    return (
        customers.select("customer_id")
        .join(primary.select("customer_id", "country"), "customer_id", "left")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def customer_spend_deciles(
    customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Ten equal bands by lifetime spend, top spenders in band 1 (ties by customer id)."""
    spend = customer_lifetime_summary(customers, orders, order_lines, products).select("customer_id", "spend")
    n = spend.count()
    ranked = dense_index(spend, [F.col("spend").desc(), F.col("customer_id").asc()], name="_rank")
    return ranked.select(
        "customer_id",
        "spend",
        (F.lit(1) + F.floor(F.lit(10) * (F.col("_rank") - 1) / F.lit(max(n, 1)))).cast("int").alias("decile"),
    )


DAY_US = 86_400_000_000.0


def _micros_between(start: str, end: str) -> Column:
    return wall_micros(end) - wall_micros(start)


def customer_order_intervals(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: the number of orders and the mean, shortest and
    longest time in days between consecutive orders.

    Gaps are found per (customer, day) and between consecutive order days, so no task holds
    all orders of a very active customer. The mean telescopes to (last - first) / (n - 1)."""
    o = orders.select("customer_id", "order_date", F.to_date("order_date").alias("_day"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_date")
    gaps_within = (
        o.withColumn("_prev", F.lag("order_date").over(in_day))
        .filter(F.col("_prev").isNotNull())
        .select("customer_id", _micros_between("_prev", "order_date").alias("_gap"))
    )
    days = o.groupBy("customer_id", "_day").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    across = Window.partitionBy("customer_id").orderBy("_day")
    gaps_across = (
        days.withColumn("_prev_last", F.lag("_last").over(across))
        .filter(F.col("_prev_last").isNotNull())
        .select("customer_id", _micros_between("_prev_last", "_first").alias("_gap"))
    )
    gaps = (
        gaps_within.unionByName(gaps_across)
        .groupBy("customer_id")
        .agg(F.min("_gap").alias("_min"), F.max("_gap").alias("_max"))
    )
    counts = (
        days.groupBy("customer_id")
        .agg(F.sum("_n").alias("order_count"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .filter(F.col("order_count") >= 2)
    )
    return counts.join(gaps, "customer_id").select(
        "customer_id",
        F.col("order_count").cast("long"),
        (_micros_between("_first", "_last") / (F.col("order_count") - 1) / DAY_US).alias("mean_gap_days"),
        (F.col("_min") / DAY_US).alias("min_gap_days"),
        (F.col("_max") / DAY_US).alias("max_gap_days"),
    )


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering n calendar months later."""
    months = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    return with_cohort.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def repeat_purchases(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """(customer, product) pairs found in two or more distinct orders of the customer."""
    per_order = (
        order_lines.groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(orders.select("order_id", "customer_id", "order_date"), "order_id")
    )
    return (
        per_order.groupBy("customer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("units").cast("long").alias("units"),
            F.min("order_date").alias("first_at"),
            F.max("order_date").alias("last_at"),
        )
        .filter(F.col("order_count") >= 2)
    )


# --------------------------------------------------------------------------- products


def units_per_product(order_lines: DataFrame) -> DataFrame:
    return order_lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("line_count")
    )


def best_sellers(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units sold per product name (case and trailing spaces ignored, so products sharing a name
    merge), best first, ties by name; unsold products are absent."""
    sold = units_per_product(order_lines).join(
        products.select("product_id", "product_name"), "product_id", "inner"
    )
    return (
        sold.groupBy(text_key("product_name").alias("_name_key"))
        .agg(F.min("product_name").alias("product_name"), F.sum("units").cast("long").alias("total_quantity"))
        .select("product_name", "total_quantity")
        .orderBy(F.col("total_quantity").desc(), F.col("product_name").asc())
    )


def product_line_counts(order_lines: DataFrame) -> DataFrame:
    """Order lines (not units) per product id."""
    return order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


def product_self_pair_count(products: DataFrame, order_lines: DataFrame, product_id: int) -> DataFrame:
    """The original 'bought together' query, which pairs the product with itself and counts its
    lines; no row when the product is unknown or unsold."""
    lines = (
        order_lines.filter(F.col("product_id") == F.lit(product_id))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return (
        products.filter(F.col("product_id") == F.lit(product_id))
        .join(lines, "product_id")
        .select("product_name", F.col("product_name").alias("other_product_name"), "line_count")
    )


def bought_together(products: DataFrame, order_lines: DataFrame, product_id: int) -> DataFrame:
    """Other catalogue products sharing orders with the given one, by distinct shared orders."""
    anchor_orders = (
        order_lines.filter(F.col("product_id") == F.lit(product_id))
        .select("order_id", F.col("product_id").alias("anchor_id"))
        .distinct()
    )
    partners = (
        order_lines.filter(F.col("product_id") != F.lit(product_id))
        .select("order_id", F.col("product_id").alias("other_product_id"))
        .distinct()
        .join(anchor_orders, "order_id")
        .groupBy("anchor_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    others = products.select(
        F.col("product_id").alias("other_product_id"), F.col("product_name").alias("other_product_name")
    )
    # the anchor is the catalogue row of one key: at most a row or two, so it is broadcast
    # rather than sending every partner row, all with the same key, to one task
    anchor = products.filter(F.col("product_id") == F.lit(product_id)).select(
        F.col("product_id").alias("anchor_id"), "product_name"
    )
    return (
        partners.join(others, "other_product_id", "inner")
        .join(F.broadcast(anchor), "anchor_id", "left")
        .select(
            F.col("anchor_id").alias("product_id"),
            "product_name",
            "other_product_id",
            "other_product_name",
            "order_count",
        )
        .orderBy(F.col("order_count").desc(), F.col("other_product_id").asc())
    )


def product_orders_by_category(
    products: DataFrame, order_lines: DataFrame, orders: DataFrame, category_id: int, since
) -> DataFrame:
    """Order lines of products in exactly `category_id` whose order is dated `since` or later."""
    in_category = products.filter(F.col("category_id") == F.lit(category_id)).select("product_id", "product_name")
    recent = orders.filter(F.col("order_date") >= F.lit(since).cast("timestamp_ntz")).select("order_id", "order_date")
    return (
        order_lines.join(in_category, "product_id")
        .join(recent, "order_id")
        .select("product_id", "product_name", "order_date", "order_id")
    )


def product_rank_in_category(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rank of every sold product within its category by units (ties share a rank)."""
    sold = units_per_product(order_lines).join(products.select("product_id", "category_id"), "product_id")
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc())
    return sold.select("category_id", "product_id", "units", F.rank().over(w).cast("int").alias("rank"))


def top_products_per_category(products: DataFrame, order_lines: DataFrame, top: int = 3) -> DataFrame:
    """The `top` best-selling products of each category by units, ties by product id. Spark
    keeps only the top rows of each category before the shuffle (window group limit)."""
    sold = units_per_product(order_lines).join(products.select("product_id", "category_id"), "product_id")
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        sold.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= top)
        .select("category_id", "position", "product_id", "units")
    )


def products_never_sold(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    sold = order_lines.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "product_name", "category_id")


def products_below_cost(catalog: DataFrame) -> DataFrame:
    """Products selling below cost in `catalog`, with the (negative) margin per unit."""
    return catalog.filter(F.col("selling_price") < F.col("shipping_price")).select(
        "product_id",
        "product_name",
        "shipping_price",
        "selling_price",
        (F.col("selling_price") - F.col("shipping_price")).cast("decimal(11,2)").alias("margin"),
    )


def characteristic_demand(
    characteristics: DataFrame, product_characteristics: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Units sold per characteristic through the variants registered for each product."""
    pairs = product_characteristics.select("product_id", "characteristic_id").distinct()
    per_char = (
        pairs.join(units_per_product(order_lines), "product_id")
        .groupBy("characteristic_id")
        .agg(F.count(F.lit(1)).alias("product_count"), F.sum("units").cast("long").alias("units"))
    )
    return characteristics.select("characteristic_id", "type", "name").join(per_char, "characteristic_id")


def product_attribute_sheet(
    products: DataFrame, product_characteristics: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Per product, its characteristic names grouped by type (type lower-cased, trailing spaces
    removed), types and names in ascending order; an empty array when it has none."""
    pairs = product_characteristics.select("product_id", "characteristic_id").distinct()
    named = pairs.join(characteristics.select("characteristic_id", "type", "name"), "characteristic_id")
    per_type = named.groupBy("product_id", text_key("type").alias("type")).agg(
        F.array_sort(F.collect_set("name")).alias("names")
    )
    per_product = per_type.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("type", "names"))).alias("attributes")
    )
    empty = F.array().cast(
        T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("names", T.ArrayType(T.StringType()))]))
    )
    return products.select("product_id", "product_name").join(per_product, "product_id", "left").select(
        "product_id", "product_name", F.coalesce("attributes", empty).alias("attributes")
    )


def basket_size_distribution(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Number of stored orders per line count, empty orders included."""
    counts = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        orders.select("order_id")
        .join(counts, "order_id", "left")
        .groupBy(F.coalesce("_n", F.lit(0)).cast("int").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def order_documents(
    orders: DataFrame, order_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Each stored order as one nested document: header, customer e-mail and its lines with
    product names, ordered by product id then quantity. Headers get their e-mail before they meet the
    lines, so no order moves with its lines to find its customer."""
    line_type = T.ArrayType(
        T.StructType(
            [
                T.StructField("product_id", T.LongType()),
                T.StructField("product_name", T.StringType()),
                T.StructField("quantity", T.IntegerType()),
            ]
        )
    )
    named = order_lines.join(products.select("product_id", "product_name"), "product_id", "left")
    docs = named.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "product_name", "quantity"))).alias("lines")
    )
    return (
        orders.join(customers.select("customer_id", "email"), "customer_id", "left")
        .join(docs, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "email",
            "order_date",
            "order_status",
            F.coalesce("lines", F.array().cast(line_type)).alias("lines"),
        )
        .withColumn("line_count", F.size("lines").cast("int"))
    )


# --------------------------------------------------------------------------- revenue & profit


def monthly_sales(orders: DataFrame, order_lines: DataFrame, products: DataFrame, earning: Column) -> DataFrame:
    """Per month and status: orders, lines, units, revenue, and the profit of the orders for which
    `earning` holds (NULL without any).

    Lines meet their orders first and leave the long order ids behind, so only a few numbers of each
    line move on to meet the prices."""
    dims = ["month", "status_key"]
    dated = orders.select(
        "order_id", month_start("order_date").alias("month"), status_key().alias("status_key"), earning.alias("_earning")
    )
    sold = (
        order_lines.select(packed_id("order_id").alias("_order"), "product_id", "quantity")
        .join(dated.select(packed_id("order_id").alias("_order"), *dims, "_earning"), "_order")
        .drop("_order")
        .join(products.select("product_id", "shipping_price", "selling_price"), "product_id", "left")
    )
    margin = F.col("selling_price") - F.col("shipping_price")
    of_lines = sold.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("selling_price")).alias("revenue"),
        F.sum(F.when(F.col("_earning"), F.col("quantity") * margin)).alias("profit"),
    )
    of_orders = dated.groupBy(*dims).agg(F.count(F.lit(1)).alias("order_count"))
    both = of_orders.unionByName(of_lines, allowMissingColumns=True).groupBy(*dims)
    return both.agg(
        F.sum("order_count").alias("order_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("line_count", "units")],
        F.coalesce(money_sum(F.col("revenue")), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
    )


def monthly_revenue_by_status(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return monthly_sales(orders, order_lines, products, F.lit(False)).drop("profit")


def earns_in_period(start, end) -> Column:
    """Whether an order is approved and dated between `start` and `end` inclusive."""
    dated = F.col("order_date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    return is_approved() & dated


def period_profit(orders: DataFrame, order_lines: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Profit of approved orders dated between `start` and `end` inclusive, at current prices
    and cost; one row, NULL when no line qualifies."""
    approved = orders.filter(earns_in_period(start, end)).select("order_id")
    units = order_lines.join(approved, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    margin = F.col("selling_price") - F.col("shipping_price")
    return units.join(products, "product_id").agg(money_sum(F.col("units") * margin).alias("profit"))


def profit_by_category_month(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    approved = orders.filter(is_approved()).select("order_id", month_start("order_date").alias("month"))
    per_product = (
        order_lines.join(approved, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
    )
    margin = F.col("selling_price") - F.col("shipping_price")
    return (
        per_product.join(products.select("product_id", "category_id", "shipping_price", "selling_price"), "product_id")
        .groupBy("category_id", "month")
        .agg(F.sum("units").cast("long").alias("units"), money_sum(F.col("units") * margin).alias("profit"))
    )


def cumulative_daily_revenue(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, year: int = 2024
) -> DataFrame:
    """Revenue per calendar day of `year` (every day, 0 when none) and its running total.

    The running total is a window over the year's days only (at most 366 rows)."""
    in_year = orders.filter(in_years("order_date", year)).select("order_id", F.to_date("order_date").alias("day"))
    daily = (
        priced_lines(order_lines, products)
        .join(in_year, "order_id")
        .groupBy("day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    spark = orders.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("day")
    )
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(38,2)"))


def order_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders per weekday (1 = Monday) and hour, all 168 cells present."""
    counts = orders.groupBy(
        (F.weekday("order_date") + 1).alias("weekday"), F.hour("order_date").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))
    grid = orders.sparkSession.range(168).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def sales_rollup_cube(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, category_roots: DataFrame
) -> DataFrame:
    """Units and revenue by root category, year and status with every subtotal (a cube);
    `level` marks rolled-up dimensions (root, year, status) with 1.

    Lines are summed per (product, year, status) before meeting the catalogue and the roots."""
    dims = orders.select("order_id", F.year("order_date").alias("year"), status_key().alias("status_key"))
    per_product = (
        order_lines.join(dims, "order_id")
        .groupBy("product_id", "year", "status_key")
        .agg(F.sum("quantity").alias("units"))
    )
    rows = (
        per_product.join(products.select("product_id", "category_id", "selling_price"), "product_id")
        .join(category_roots.select("category_id", "root_id"), "category_id", "left")
        .withColumn("revenue", F.col("units") * F.col("selling_price"))
    )
    return rows.cube("root_id", "year", "status_key").agg(
        F.lpad(F.bin(F.grouping_id()), 3, "0").alias("level"),
        F.sum("units").cast("long").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"),
    ).select("root_id", "year", "status_key", "level", "units", "revenue")


def monthly_units_pivot(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, category_roots: DataFrame, year: int = 2024
) -> DataFrame:
    """Units per root category, one column per month of `year` (m01 ... m12)."""
    dated = orders.filter(in_years("order_date", year)).select(
        "order_id", F.month("order_date").alias("m")
    )
    per_product = order_lines.join(dated, "order_id").groupBy("product_id", "m").agg(F.sum("quantity").alias("units"))
    rooted = per_product.join(products.select("product_id", "category_id"), "product_id").join(
        category_roots.select("category_id", "root_id"), "category_id", "left"
    )
    wide = rooted.groupBy("root_id").pivot("m", list(range(1, 13))).agg(F.sum("units"))
    return wide.select(
        "root_id",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}") for m in range(1, 13)],
    )
