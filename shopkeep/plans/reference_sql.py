"""Reference SQL for the reports, written independently of the Spark code for testing it.

Each constant is a complete query over the raw shop tables registered as views under their
own names (customers, shop_orders, order_lines, ...), in DuckDB's dialect. Tests run the Spark
job and the matching query on the same tables and compare the rows. Queries whose result is
open (generated ids, wording, estimates, samples, models) have no reference.
"""

from __future__ import annotations

# --------------------------------------------------------------------------- shared pieces

_APPLIED_CHANGES = """
ch AS (SELECT DISTINCT * FROM product_updates),
applied AS (
  SELECT ch.change_seq, ch.changed_at, ch.product_id, ch.product_name,
         CAST(ch.shipping_price AS DECIMAL(10,2)) AS shipping_price,
         CAST(ch.selling_price AS DECIMAL(10,2)) AS selling_price
  FROM ch JOIN products p ON p.product_id = ch.product_id
  WHERE (ch.product_name IS NULL OR length(ch.product_name) <= 50)
    AND (ch.shipping_price IS NULL OR abs(ch.shipping_price) < 100000000)
    AND (ch.selling_price IS NULL OR abs(ch.selling_price) < 100000000)
)"""

_IMAGES = (
    "WITH "
    + _APPLIED_CHANGES
    + """,
based AS (
  SELECT a.*, p.product_name AS base_name, p.shipping_price AS base_ship, p.selling_price AS base_sell
  FROM applied a JOIN products p ON p.product_id = a.product_id
),
images AS (
  SELECT change_seq, changed_at, product_id,
    coalesce(last_value(product_name IGNORE NULLS) OVER prev, base_name) AS old_name,
    coalesce(last_value(product_name IGNORE NULLS) OVER cur, base_name) AS new_name,
    CAST(coalesce(last_value(shipping_price IGNORE NULLS) OVER prev, base_ship) AS DECIMAL(10,2)) AS old_shipping_price,
    CAST(coalesce(last_value(shipping_price IGNORE NULLS) OVER cur, base_ship) AS DECIMAL(10,2)) AS new_shipping_price,
    CAST(coalesce(last_value(selling_price IGNORE NULLS) OVER prev, base_sell) AS DECIMAL(10,2)) AS old_selling_price,
    CAST(coalesce(last_value(selling_price IGNORE NULLS) OVER cur, base_sell) AS DECIMAL(10,2)) AS new_selling_price
  FROM based
  WINDOW prev AS (PARTITION BY product_id ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         cur AS (PARTITION BY product_id ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
history AS (
  SELECT change_seq, product_id, changed_at AS price_date,
         old_shipping_price AS shipping_price, old_selling_price AS selling_price
  FROM images
  WHERE old_shipping_price <> new_shipping_price OR old_selling_price <> new_selling_price
)"""
)

_CATALOG = (
    "WITH "
    + _APPLIED_CHANGES
    + """,
settings AS (
  SELECT product_id,
    arg_max(product_name, change_seq) FILTER (WHERE product_name IS NOT NULL) AS n,
    arg_max(shipping_price, change_seq) FILTER (WHERE shipping_price IS NOT NULL) AS sp,
    arg_max(selling_price, change_seq) FILTER (WHERE selling_price IS NOT NULL) AS sl
  FROM applied {where} GROUP BY product_id
),
catalog AS (
  SELECT p.product_id, coalesce(s.n, p.product_name) AS product_name,
    CAST(coalesce(s.sp, p.shipping_price) AS DECIMAL(10,2)) AS shipping_price,
    CAST(coalesce(s.sl, p.selling_price) AS DECIMAL(10,2)) AS selling_price, p.category_id
  FROM products p LEFT JOIN settings s ON s.product_id = p.product_id
)"""
)

_ADDRESS_BOOK = """
WITH ch AS (SELECT DISTINCT * FROM address_changes),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY change_seq DESC) AS rn FROM ch
  ) WHERE rn = 1
),
winners AS (SELECT customer_id, max(change_seq) AS winning_seq FROM ch WHERE is_primary GROUP BY customer_id),
book AS (
  SELECT l.address_id, l.customer_id, l.line1, l.line2, l.city, l.country, l.zipcode,
    coalesce(l.is_primary AND l.change_seq = w.winning_seq, false) AS is_primary,
    l.change_seq AS last_change_seq
  FROM latest l LEFT JOIN winners w ON w.customer_id = l.customer_id
)"""

_WALKS = """
WITH RECURSIVE walk(category_id, node, depth, path, ending, stop_id) AS (
  SELECT c.category_id, c.category_id, 0, [c.category_id],
    CASE WHEN c.parent_id IS NULL THEN 'root'
         WHEN c.parent_id = c.category_id THEN 'cycle'
         WHEN NOT EXISTS (SELECT 1 FROM categories x WHERE x.category_id = c.parent_id) THEN 'missing_parent'
         ELSE 'open' END,
    c.parent_id
  FROM categories c
  UNION ALL
  SELECT w.category_id, p.category_id, w.depth + 1, list_append(w.path, p.category_id),
    CASE WHEN p.parent_id IS NULL THEN 'root'
         WHEN list_contains(list_append(w.path, p.category_id), p.parent_id) THEN 'cycle'
         WHEN NOT EXISTS (SELECT 1 FROM categories x WHERE x.category_id = p.parent_id) THEN 'missing_parent'
         ELSE 'open' END,
    p.parent_id
  FROM walk w JOIN categories p ON p.category_id = w.stop_id
  WHERE w.ending = 'open'
),
walks AS (SELECT * FROM walk WHERE ending <> 'open'),
closure AS (SELECT node AS ancestor_id, category_id, depth FROM walk)"""

_ORDER_VALUES = """
line_values AS (
  SELECT l.order_id, count(*) AS line_count, sum(l.quantity) AS units,
         sum(l.quantity * p.selling_price) AS revenue
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
  GROUP BY l.order_id
),
order_values AS (
  SELECT o.*, coalesce(v.line_count, 0) AS line_count, coalesce(v.units, 0) AS units,
         coalesce(v.revenue, 0) AS revenue
  FROM shop_orders o LEFT JOIN line_values v ON v.order_id = o.order_id
),
customer_stats AS (
  SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_at,
         max(order_date) AS last_order_at, sum(units) AS units, sum(revenue) AS spend
  FROM order_values GROUP BY customer_id
)"""

_OUTCOMES = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM baskets ORDER BY request_id),
lines AS (SELECT r.request_id, u.l.product_id, u.l.quantity, u.l.characteristic_id
          FROM req r, unnest(r.lines) AS u(l)),
line_codes AS (
  SELECT request_id, min(least(
    CASE WHEN product_id IS NULL OR quantity IS NULL OR characteristic_id IS NULL THEN 3 END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 4 END,
    CASE WHEN characteristic_id IS NOT NULL AND characteristic_id NOT IN (SELECT characteristic_id FROM characteristics WHERE characteristic_id IS NOT NULL) THEN 5 END
  )) AS code
  FROM lines GROUP BY request_id
),
outcomes AS (
  SELECT r.request_id, r.customer_id, r.requested_at, r.lines, CAST(len(r.lines) AS INTEGER) AS line_count,
    CAST(least(
      CASE WHEN c.is_blocked = true THEN 1 END,
      CASE WHEN r.customer_id IS NULL OR c.customer_id IS NULL THEN 2 END,
      lc.code) AS INTEGER) AS reason_code
  FROM req r
  LEFT JOIN customers c ON c.customer_id = r.customer_id
  LEFT JOIN line_codes lc ON lc.request_id = r.request_id
)"""

_ROOTS = """
roots AS (SELECT category_id, list_last(path) AS root_id FROM walks)"""

# --------------------------------------------------------------------------- customers

ACTIVE_CUSTOMER_ORDERS = """
SELECT c.customer_id, c.first_name, c.last_name, c.email
FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE c.is_blocked = false"""

ACTIVE_CUSTOMERS = """
SELECT c.customer_id, c.first_name, c.last_name, c.email FROM customers c
WHERE c.is_blocked = false AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)"""

INACTIVE_CUSTOMERS = """
SELECT customer_id, email, is_blocked FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)"""

BLOCKED_CUSTOMER_ORDER_AUDIT = """
SELECT o.order_id, o.customer_id, o.order_date, o.order_status FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id AND c.is_blocked = true)"""

EMAIL_DOMAIN_COUNTS = """
WITH d AS (
  SELECT customer_id, is_blocked,
    CASE WHEN strpos(email, '@') > 0 THEN lower(trim(split_part(email, '@', -1))) END AS dom
  FROM customers
)
SELECT CASE WHEN dom <> '' THEN dom END AS domain, count(*) AS customers,
       count(*) FILTER (WHERE is_blocked = true) AS blocked
FROM d GROUP BY 1"""

CUSTOMER_IDENTITY_RESOLUTION = """
WITH g AS (
  SELECT lower(rtrim(email)) AS k, min(customer_id) AS master_id, count(*) AS group_size
  FROM customers WHERE email IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, coalesce(g.master_id, c.customer_id) AS master_id, coalesce(g.group_size, 1) AS group_size
FROM customers c LEFT JOIN g ON g.k = lower(rtrim(c.email))"""

CUSTOMER_LIFETIME_SUMMARY = (
    "WITH "
    + _ORDER_VALUES
    + """
SELECT c.customer_id, coalesce(s.order_count, 0) AS order_count, s.first_order_at, s.last_order_at,
  CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend
FROM customers c LEFT JOIN customer_stats s ON s.customer_id = c.customer_id"""
)

CUSTOMER_SPEND_DECILES = (
    "WITH "
    + _ORDER_VALUES
    + """,
spend AS (
  SELECT c.customer_id, CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend
  FROM customers c LEFT JOIN customer_stats s ON s.customer_id = c.customer_id
)
SELECT customer_id, spend,
  CAST(1 + floor(10 * (row_number() OVER (ORDER BY spend DESC, customer_id) - 1) / (SELECT count(*) FROM spend)) AS INTEGER) AS decile
FROM spend"""
)

CUSTOMERS_BY_COUNTRY = (
    _ADDRESS_BOOK
    + """
SELECT b.country, count(*) AS customer_count
FROM customers c LEFT JOIN book b ON b.customer_id = c.customer_id AND b.is_primary
GROUP BY b.country"""
)

CUSTOMER_PROFILE = (
    _ADDRESS_BOOK
    + ","
    + _ORDER_VALUES
    + """
SELECT c.customer_id, c.email, c.is_blocked, b.city, b.country,
  coalesce(s.order_count, 0) AS order_count, s.last_order_at,
  CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend
FROM customers c
LEFT JOIN book b ON b.customer_id = c.customer_id AND b.is_primary
LEFT JOIN customer_stats s ON s.customer_id = c.customer_id"""
)

CUSTOMER_ORDER_INTERVALS = """
WITH g AS (
  SELECT customer_id, order_date,
    epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) AS gap_us
  FROM shop_orders
)
SELECT customer_id, count(*) AS order_count,
  avg(gap_us) / 86400e6 AS mean_gap_days, min(gap_us) / 86400e6 AS min_gap_days, max(gap_us) / 86400e6 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

FIRST_ORDER_COHORTS = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS customers
FROM c GROUP BY 1, 2"""

REPEAT_PURCHASES = """
WITH per_order AS (
  SELECT o.customer_id, l.product_id, l.order_id, o.order_date, sum(l.quantity) AS units
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  GROUP BY 1, 2, 3, 4
)
SELECT customer_id, product_id, count(*) AS order_count, CAST(sum(units) AS BIGINT) AS units,
  min(order_date) AS first_at, max(order_date) AS last_at
FROM per_order GROUP BY 1, 2 HAVING count(*) >= 2"""

# --------------------------------------------------------------------------- products

BEST_SELLERS = """
SELECT min(p.product_name) AS product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY lower(rtrim(p.product_name))
ORDER BY total_quantity DESC, product_name"""

PRODUCT_LINE_COUNTS = """
SELECT product_id, count(*) AS line_count FROM order_lines GROUP BY product_id"""

PRODUCT_SELF_PAIR_COUNT = """
SELECT p.product_name, p.product_name AS other_product_name, c.line_count
FROM products p
JOIN (SELECT product_id, count(*) AS line_count FROM order_lines WHERE product_id = 7 GROUP BY product_id) c
  ON c.product_id = p.product_id"""

BOUGHT_TOGETHER = """
WITH anchor AS (SELECT DISTINCT order_id FROM order_lines WHERE product_id = 7),
pairs AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN anchor a ON a.order_id = l.order_id
  WHERE l.product_id <> 7
)
SELECT CAST(7 AS BIGINT) AS product_id, (SELECT product_name FROM products WHERE product_id = 7) AS product_name,
  p.product_id AS other_product_id, p.product_name AS other_product_name, count(*) AS order_count
FROM pairs JOIN products p ON p.product_id = pairs.product_id
GROUP BY p.product_id, p.product_name
ORDER BY order_count DESC, other_product_id"""

PRODUCT_ORDERS_BY_CATEGORY = """
SELECT p.product_id, p.product_name, o.order_date, o.order_id
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN shop_orders o ON o.order_id = l.order_id
WHERE p.category_id = 100 AND o.order_date >= TIMESTAMP '2023-01-01 00:00:00'"""

PRODUCT_RANK_IN_CATEGORY = """
WITH u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM order_lines GROUP BY product_id)
SELECT p.category_id, p.product_id, u.units,
  CAST(rank() OVER (PARTITION BY p.category_id ORDER BY u.units DESC) AS INTEGER) AS rank
FROM u JOIN products p ON p.product_id = u.product_id"""

TOP_PRODUCTS_PER_CATEGORY = """
WITH u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM order_lines GROUP BY product_id),
r AS (
  SELECT p.category_id, p.product_id, u.units,
    CAST(row_number() OVER (PARTITION BY p.category_id ORDER BY u.units DESC, p.product_id) AS INTEGER) AS position
  FROM u JOIN products p ON p.product_id = u.product_id
)
SELECT category_id, position, product_id, units FROM r WHERE position <= 3"""

PRODUCTS_NEVER_SOLD = """
SELECT product_id, product_name, category_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)"""

CHARACTERISTIC_DEMAND = """
WITH pc AS (SELECT DISTINCT product_id, characteristic_id FROM product_characteristics),
u AS (SELECT product_id, sum(quantity) AS units FROM order_lines GROUP BY product_id),
agg AS (
  SELECT pc.characteristic_id, count(*) AS product_count, CAST(sum(u.units) AS BIGINT) AS units
  FROM pc JOIN u ON u.product_id = pc.product_id GROUP BY pc.characteristic_id
)
SELECT c.characteristic_id, c.type, c.name, a.product_count, a.units
FROM characteristics c JOIN agg a ON a.characteristic_id = c.characteristic_id"""

PRODUCT_ATTRIBUTE_SHEET = """
WITH pc AS (SELECT DISTINCT product_id, characteristic_id FROM product_characteristics),
named AS (SELECT pc.product_id, lower(rtrim(c.type)) AS type, c.name FROM pc JOIN characteristics c USING (characteristic_id)),
per_type AS (SELECT product_id, type, list_sort(list(DISTINCT name)) AS names FROM named GROUP BY 1, 2),
per_product AS (
  SELECT product_id, list({'type': type, 'names': names} ORDER BY type) AS attributes FROM per_type GROUP BY 1
)
SELECT p.product_id, p.product_name, coalesce(a.attributes, []) AS attributes
FROM products p LEFT JOIN per_product a ON a.product_id = p.product_id"""

BASKET_SIZE_DISTRIBUTION = """
WITH n AS (SELECT order_id, count(*) AS c FROM order_lines GROUP BY order_id)
SELECT CAST(coalesce(n.c, 0) AS INTEGER) AS line_count, count(*) AS order_count
FROM shop_orders o LEFT JOIN n ON n.order_id = o.order_id GROUP BY 1"""

# --------------------------------------------------------------------------- revenue & profit

PERIOD_PROFIT = """
SELECT CAST(sum(l.quantity * (p.selling_price - p.shipping_price)) AS DECIMAL(38,2)) AS profit
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
WHERE lower(rtrim(o.order_status)) = 'payment approved'
  AND o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'"""

MONTHLY_REVENUE_BY_STATUS = (
    "WITH "
    + _ORDER_VALUES
    + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, lower(rtrim(order_status)) AS status_key,
  count(*) AS order_count, CAST(sum(line_count) AS BIGINT) AS line_count, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM order_values GROUP BY 1, 2"""
)

PROFIT_BY_CATEGORY_MONTH = """
SELECT p.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
  CAST(sum(l.quantity) AS BIGINT) AS units,
  CAST(sum(l.quantity * (p.selling_price - p.shipping_price)) AS DECIMAL(38,2)) AS profit
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
WHERE lower(rtrim(o.order_status)) = 'payment approved'
GROUP BY 1, 2"""

CUMULATIVE_DAILY_REVENUE = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
rev AS (
  SELECT CAST(o.order_date AS DATE) AS day, sum(l.quantity * p.selling_price) AS revenue
  FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id
  WHERE year(o.order_date) = 2024 GROUP BY 1
),
filled AS (SELECT d.day, CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue FROM days d LEFT JOIN rev r USING (day))
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS running_revenue FROM filled"""

ORDER_HOUR_HEATMAP = """
WITH grid AS (
  SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
  FROM range(1, 8) a(w), range(0, 24) b(h)
),
c AS (SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS n FROM shop_orders GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.n, 0) AS orders FROM grid g LEFT JOIN c USING (weekday, hour)"""

PERIOD_PROFIT_ASOF = (
    "WITH "
    + _APPLIED_CHANGES
    + """,
counted AS (
  SELECT l.product_id, o.order_date, sum(l.quantity) AS units
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE lower(rtrim(o.order_status)) = 'payment approved' AND year(o.order_date) = 2024
  GROUP BY 1, 2
),
priced AS (
  SELECT c.order_date, c.units,
    coalesce((SELECT arg_max(a.selling_price, a.change_seq) FROM applied a
              WHERE a.product_id = c.product_id AND a.changed_at <= c.order_date AND a.selling_price IS NOT NULL), p.selling_price) AS sell,
    coalesce((SELECT arg_max(a.shipping_price, a.change_seq) FROM applied a
              WHERE a.product_id = c.product_id AND a.changed_at <= c.order_date AND a.shipping_price IS NOT NULL), p.shipping_price) AS ship
  FROM counted c JOIN products p ON p.product_id = c.product_id
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(units * (sell - ship)) AS DECIMAL(38,2)) AS profit
FROM priced GROUP BY 1"""
)

# --------------------------------------------------------------------------- category tree

CATEGORY_CLOSURE = (
    _WALKS
    + """
SELECT ancestor_id, category_id, CAST(depth AS INTEGER) AS depth FROM closure"""
)

CATEGORY_PATHS = (
    _WALKS
    + """
SELECT category_id, list_last(path) AS root_id, CAST(depth AS INTEGER) AS depth, list_reverse(path) AS path_ids,
  ending <> 'root' AS broken
FROM walks"""
)

CATEGORY_CYCLES = (
    _WALKS
    + """
SELECT category_id, ending AS problem, stop_id, CAST(depth + 1 AS INTEGER) AS steps
FROM walks WHERE ending <> 'root'"""
)

CATEGORY_EFFECTIVE_CHARACTERISTICS = (
    _WALKS
    + """,
links AS (
  SELECT DISTINCT cc.category_id, cc.characteristic_id FROM category_characteristics cc
  WHERE EXISTS (SELECT 1 FROM characteristics c WHERE c.characteristic_id = cc.characteristic_id)
)
SELECT cl.category_id, l.characteristic_id, arg_min(cl.ancestor_id, cl.depth) AS inherited_from,
  CAST(min(cl.depth) AS INTEGER) AS depth
FROM closure cl JOIN links l ON l.category_id = cl.ancestor_id
GROUP BY 1, 2"""
)

CATEGORY_ROLLUP_SALES = (
    _WALKS
    + """,
lines AS (
  SELECT p.category_id, l.quantity, l.quantity * p.selling_price AS revenue
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
),
rolled AS (
  SELECT cl.ancestor_id AS category_id, count(*) AS line_count, sum(quantity) AS units, sum(revenue) AS revenue
  FROM closure cl JOIN lines ON lines.category_id = cl.category_id GROUP BY 1
)
SELECT c.category_id, coalesce(r.line_count, 0) AS line_count, CAST(coalesce(r.units, 0) AS BIGINT) AS units,
  CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM categories c LEFT JOIN rolled r ON r.category_id = c.category_id"""
)

SALES_ROLLUP_CUBE = (
    _WALKS
    + ","
    + _ROOTS
    + """,
rows AS (
  SELECT r.root_id, CAST(year(o.order_date) AS INTEGER) AS year, lower(rtrim(o.order_status)) AS status_key,
    l.quantity, l.quantity * p.selling_price AS revenue
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  LEFT JOIN roots r ON r.category_id = p.category_id
)
SELECT root_id, year, status_key,
  CAST(grouping(root_id) AS VARCHAR) || CAST(grouping(year) AS VARCHAR) || CAST(grouping(status_key) AS VARCHAR) AS level,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM rows GROUP BY CUBE (root_id, year, status_key)"""
)

MONTHLY_UNITS_PIVOT = (
    _WALKS
    + ","
    + _ROOTS
    + """,
rows AS (
  SELECT r.root_id, month(o.order_date) AS m, l.quantity
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  LEFT JOIN roots r ON r.category_id = p.category_id
  WHERE year(o.order_date) = 2024
)
SELECT root_id,
"""
    + ",\n".join(
        f"  CAST(coalesce(sum(quantity) FILTER (WHERE m = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
    )
    + """
FROM rows GROUP BY root_id"""
)

# --------------------------------------------------------------------------- integrity

_REQUIRED = {
    "customers": ("first_name", "last_name", "email"),
    "address_changes": ("address_id", "customer_id", "line1", "city", "country", "zipcode"),
    "categories": ("category_id", "name"),
    "characteristics": ("characteristic_id", "type", "name"),
    "category_characteristics": ("category_id", "characteristic_id"),
    "products": ("product_id", "product_name", "shipping_price", "selling_price", "category_id"),
    "product_characteristics": ("product_id", "characteristic_id"),
    "product_updates": ("change_seq", "changed_at", "product_id"),
    "shop_orders": ("order_id", "customer_id", "order_date", "order_status"),
    "order_lines": ("order_id", "product_id", "quantity"),
}

CHECK_NOT_NULL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
        for t, cols in _REQUIRED.items()
        for c in cols
    )
    + "\n) WHERE null_count > 0"
)

_KEYS = {
    "customers": ("customer_id",),
    "categories": ("category_id",),
    "characteristics": ("characteristic_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "category_characteristics": ("category_id", "characteristic_id"),
    "product_characteristics": ("product_id", "characteristic_id"),
}

CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    + " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    + f" AS key_value, count(*) AS row_count FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR "
    + " OR ".join(f"{c} IS NULL" for c in cols)
    for t, cols in _KEYS.items()
)

CHECK_UNIQUE_EMAIL = """
SELECT lower(rtrim(email)) AS email_key, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

_FKS = (
    ("address_changes", "customer_id", "customers", "customer_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("category_characteristics", "category_id", "categories", "category_id"),
    ("category_characteristics", "characteristic_id", "characteristics", "characteristic_id"),
    ("product_characteristics", "characteristic_id", "characteristics", "characteristic_id"),
    ("product_characteristics", "product_id", "products", "product_id"),
    ("product_updates", "product_id", "products", "product_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS child_table, '{c}' AS child_column, CAST(x.{c} AS VARCHAR) AS orphan_value, count(*) AS row_count "
    f"FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} y WHERE y.{pc} = x.{c}) GROUP BY x.{c}"
    for t, c, pt, pc in _FKS
)

CHECK_ORDER_STATUS = """
SELECT order_id, customer_id, order_status FROM shop_orders
WHERE order_status IS NULL
   OR lower(rtrim(order_status)) NOT IN ('shipped', 'unpaid', 'payment approved', 'prepared to ship', 'received')"""

_WIDTHS = {
    "customers": {"first_name": 55, "last_name": 55, "email": 255},
    "address_changes": {"line1": 255, "line2": 255, "city": 255, "country": 255, "zipcode": 255},
    "categories": {"name": 255},
    "characteristics": {"type": 255, "name": 255},
    "products": {"product_name": 50},
    "product_updates": {"product_name": 50},
    "shop_orders": {"order_status": 30},
}

CHECK_TYPE_BOUNDS = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS violation_count, "
            f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
            for t, cols in _WIDTHS.items()
            for c, n in cols.items()
        ]
        + [
            f"SELECT '{t}', '{c}', count(*) FILTER (WHERE abs({c}) >= 100000000), CAST(NULL AS INTEGER) FROM {t}"
            for t in ("products", "product_updates")
            for c in ("shipping_price", "selling_price")
        ]
    )
    + "\n) WHERE violation_count > 0"
)

# --------------------------------------------------------------------------- change feeds

DEDUPE_CHANGE_LOG = """SELECT DISTINCT * FROM product_updates"""

ADDRESS_BOOK = _ADDRESS_BOOK + "\nSELECT * FROM book"

RESOLVE_PRIMARY_ADDRESS = _ADDRESS_BOOK + "\nSELECT address_id, customer_id, is_primary FROM book"

ADDRESS_VERSIONS = """
WITH ch AS (SELECT DISTINCT * FROM address_changes)
SELECT address_id, CAST(row_number() OVER w AS INTEGER) AS version, change_seq, changed_at AS valid_from,
  lead(changed_at) OVER w AS valid_to, customer_id, line1, city, country, zipcode, is_primary
FROM ch WINDOW w AS (PARTITION BY address_id ORDER BY change_seq)"""

CATALOG_AFTER_CHANGES = _CATALOG.format(where="") + "\nSELECT * FROM catalog"

CATALOG_AS_OF = _CATALOG.format(where="WHERE changed_at <= TIMESTAMP '2024-07-01 00:00:00'") + "\nSELECT * FROM catalog"

PRODUCTS_BELOW_COST = (
    _CATALOG.format(where="")
    + """
SELECT product_id, product_name, shipping_price, selling_price,
  CAST(selling_price - shipping_price AS DECIMAL(11,2)) AS margin
FROM catalog WHERE selling_price < shipping_price"""
)

PRODUCT_CHANGE_IMAGES = _IMAGES + "\nSELECT * FROM images"

PRICE_HISTORY = _IMAGES + "\nSELECT * FROM history"

PRICE_TREND = (
    _IMAGES
    + """
SELECT product_id, change_seq, price_date, shipping_price, selling_price,
  lag(selling_price) OVER (ORDER BY price_date, change_seq) AS previous_selling_price
FROM history WHERE product_id = 7 AND price_date >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY"""
)

PRICE_CHANGE_SUMMARY = (
    _IMAGES
    + """
SELECT product_id, count(*) AS price_changes,
  count(*) FILTER (WHERE new_selling_price > old_selling_price) AS increases,
  count(*) FILTER (WHERE new_selling_price < old_selling_price) AS decreases,
  least(min(old_selling_price), min(new_selling_price)) AS min_selling_price,
  greatest(max(old_selling_price), max(new_selling_price)) AS max_selling_price,
  max(changed_at) AS last_change_at
FROM images WHERE old_shipping_price <> new_shipping_price OR old_selling_price <> new_selling_price
GROUP BY product_id"""
)

PRODUCT_PRICE_INTERVALS = (
    _IMAGES
    + """,
moves AS (
  SELECT product_id, change_seq, changed_at, new_shipping_price, new_selling_price
  FROM images WHERE old_shipping_price <> new_shipping_price OR old_selling_price <> new_selling_price
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS interval_no, change_seq, changed_at AS valid_from,
  lead(changed_at) OVER w AS valid_to, new_shipping_price AS shipping_price, new_selling_price AS selling_price
FROM moves WINDOW w AS (PARTITION BY product_id ORDER BY change_seq)
UNION ALL
SELECT p.product_id, 0, NULL, NULL,
  (SELECT arg_min(m.changed_at, m.change_seq) FROM moves m WHERE m.product_id = p.product_id),
  p.shipping_price, p.selling_price
FROM products p"""
)

# --------------------------------------------------------------------------- order intake

FLAG_BLOCKED_REQUESTS = """
WITH req AS (SELECT DISTINCT request_id, customer_id FROM baskets)
SELECT r.request_id, r.customer_id, coalesce(c.is_blocked, false) AS is_blocked
FROM req r LEFT JOIN customers c ON c.customer_id = r.customer_id"""

FLATTEN_BASKETS = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM baskets ORDER BY request_id)
SELECT request_id, customer_id, requested_at, CAST(i AS INTEGER) AS line_no,
  lines[i].product_id AS product_id, lines[i].quantity AS quantity, lines[i].characteristic_id AS characteristic_id
FROM req, range(1, len(lines) + 1) t(i)
UNION ALL
SELECT request_id, customer_id, requested_at, NULL, NULL, NULL, NULL FROM req WHERE len(lines) = 0"""

ASSIGN_IDENTITY = """
WITH req AS (SELECT DISTINCT request_id, requested_at FROM baskets)
SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS seq_no FROM req"""

REGISTER_CHARACTERISTICS = (
    _OUTCOMES
    + """
SELECT DISTINCT u.l.product_id AS product_id, u.l.characteristic_id AS characteristic_id
FROM outcomes o, unnest(o.lines) AS u(l)
WHERE o.reason_code IS NULL
  AND NOT EXISTS (SELECT 1 FROM product_characteristics pc
                  WHERE pc.product_id = u.l.product_id AND pc.characteristic_id = u.l.characteristic_id)"""
)

DAILY_REJECTION_SUMMARY = (
    _OUTCOMES
    + """
SELECT CAST(requested_at AS DATE) AS day, reason_code, count(*) AS requests, CAST(sum(line_count) AS BIGINT) AS lines
FROM outcomes GROUP BY 1, 2"""
)

INTAKE_CODES = (
    _OUTCOMES
    + """
SELECT request_id, customer_id, reason_code IS NULL AS accepted, reason_code, line_count FROM outcomes"""
)

REJECTED_REQUEST_CODES = (
    _OUTCOMES
    + """
SELECT request_id, customer_id, reason_code FROM outcomes WHERE reason_code IS NOT NULL"""
)

# --------------------------------------------------------------------------- streams

HOURLY_REQUESTS = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM baskets ORDER BY request_id)
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
  CAST(sum(len(lines)) AS BIGINT) AS lines,
  CAST(coalesce(sum(list_sum(list_transform(lines, lambda x: coalesce(x.quantity, 0)))), 0) AS BIGINT) AS units
FROM req GROUP BY 1"""

BLOCKED_REQUEST_ALERTS = """
WITH req AS (SELECT DISTINCT request_id, customer_id, requested_at FROM baskets)
SELECT r.request_id, r.customer_id, r.requested_at FROM req r
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id AND c.is_blocked = true)"""

ACTIVE_CUSTOMER_ORDER_COUNTS = """
SELECT c.customer_id, c.first_name, c.last_name, c.email, count(*) AS order_count
FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE c.is_blocked = false GROUP BY 1, 2, 3, 4"""

RUNNING_BEST_SELLERS = """
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM order_lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2"""

DISTINCT_REQUESTS = """SELECT DISTINCT ON (request_id) * FROM baskets ORDER BY request_id"""

REQUEST_SESSIONS = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM baskets WHERE customer_id IS NOT NULL ORDER BY request_id),
r AS (
  SELECT customer_id, requested_at,
    coalesce(list_sum(list_transform(lines, lambda x: coalesce(x.quantity, 0))), 0) AS units,
    CASE WHEN lag(requested_at) OVER (PARTITION BY customer_id ORDER BY requested_at) IS NULL
           OR requested_at - lag(requested_at) OVER (PARTITION BY customer_id ORDER BY requested_at) >= INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM req
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT customer_id, min(requested_at) AS session_start, max(requested_at) AS last_request_at,
  count(*) AS requests, CAST(sum(units) AS BIGINT) AS units
FROM s GROUP BY customer_id, session_no"""

PRODUCT_DEMAND_WINDOWS = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM baskets ORDER BY request_id),
lines AS (
  SELECT requested_at, u.l.product_id AS product_id, u.l.quantity AS quantity
  FROM req, unnest(req.lines) AS u(l)
  WHERE u.l.product_id IS NOT NULL AND u.l.quantity IS NOT NULL
),
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - k * INTERVAL 15 MINUTE AS window_start, product_id, quantity
  FROM lines, range(0, 4) t(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units
FROM w GROUP BY 1, 2, 3"""

CLEAN_ORDER_INGEST = """
SELECT DISTINCT o.order_id, o.customer_id, o.order_date,
  CASE lower(rtrim(o.order_status))
    WHEN 'received' THEN 'Received' WHEN 'unpaid' THEN 'Unpaid' WHEN 'payment approved' THEN 'Payment Approved'
    WHEN 'prepared to ship' THEN 'Prepared to Ship' WHEN 'shipped' THEN 'Shipped' END AS order_status
FROM shop_orders o
WHERE lower(rtrim(o.order_status)) IN ('received', 'unpaid', 'payment approved', 'prepared to ship', 'shipped')
  AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)"""

SCANNED_ORDERS = """SELECT order_id, customer_id, order_date, order_status FROM shop_orders"""

PRODUCTS_AS_STORED = """SELECT product_id, product_name, shipping_price, selling_price, category_id FROM products"""

DISTINCT_BUYERS_PER_PRODUCT = """
SELECT l.product_id, CAST(count(DISTINCT o.customer_id) AS DOUBLE) AS approx_buyers
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1"""

ASSOCIATION_RULES = """
WITH t AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM t),
single AS (SELECT product_id, count(*) AS c FROM t GROUP BY 1),
pair AS (
  SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS pair_orders
  FROM t a JOIN t b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.antecedent, p.consequent, p.pair_orders, p.pair_orders / n.n AS support,
  p.pair_orders / sa.c AS confidence, (p.pair_orders / sa.c) * n.n / sb.c AS lift
FROM pair p, n, single sa, single sb
WHERE sa.product_id = p.antecedent AND sb.product_id = p.consequent
  AND p.pair_orders >= greatest(2, 0.0001 * n.n) AND p.pair_orders / sa.c >= 0.05"""

# --------------------------------------------------------------------------- order statuses

_STATUSES = """
WITH allowed(name) AS (VALUES ('Received'), ('Unpaid'), ('Payment Approved'), ('Prepared to Ship'), ('Shipped')),
moves AS (
  SELECT DISTINCT c.order_id, c.change_seq, c.changed_at, c.order_status AS given, a.name AS status
  FROM order_status_changes c
  JOIN allowed a ON lower(rtrim(c.order_status, ' ')) = lower(a.name)
  JOIN shop_orders o ON o.order_id = c.order_id
),
current_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date,
    CASE WHEN m.order_id IS NULL THEN o.order_status ELSE m.given END AS order_status, m.changed_at AS status_changed_at
  FROM shop_orders o
  LEFT JOIN (SELECT * FROM moves QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1) m
    ON m.order_id = o.order_id
),
states AS (
  SELECT order_id, CAST(NULL AS BIGINT) AS change_seq, order_date AS entered_at, 'Received' AS order_status FROM shop_orders
  UNION ALL
  SELECT order_id, change_seq, changed_at, status FROM moves
),
history AS (
  SELECT order_id, CAST(row_number() OVER o AS INT) AS step, change_seq, order_status, entered_at,
    lead(entered_at) OVER o AS left_at, lead(order_status) OVER o AS next_status
  FROM (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY change_seq NULLS FIRST) AS before FROM states
  )
  WHERE before IS DISTINCT FROM order_status
  WINDOW o AS (PARTITION BY order_id ORDER BY change_seq NULLS FIRST)
)"""

ORDERS_WITH_CURRENT_STATUS = _STATUSES + "\nSELECT * FROM current_orders"

ORDER_STATUS_HISTORY = _STATUSES + "\nSELECT order_id, step, change_seq, order_status, entered_at, left_at FROM history"

ORDER_STATUS_TRANSITIONS = (
    _STATUSES
    + """
SELECT order_status AS from_status, next_status AS to_status, count(*) AS transition_count,
  avg(epoch(left_at) - epoch(entered_at)) / 3600 AS mean_hours
FROM history WHERE next_status IS NOT NULL GROUP BY ALL"""
)

SHIPPING_WAIT_BY_MONTH = (
    _STATUSES
    + """,
waits AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, (epoch_us(h.entered_at) - epoch_us(o.order_date)) / 86400e6 AS wait
  FROM history h JOIN shop_orders o ON o.order_id = h.order_id
  WHERE h.order_status = 'Shipped'
  QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY h.step) = 1
)
SELECT month, count(*) AS shipped_orders, avg(wait) AS mean_wait_days,
  quantile_disc(wait, 0.5) AS median_wait_days, quantile_disc(wait, 0.9) AS p90_wait_days, max(wait) AS max_wait_days
FROM waits GROUP BY month"""
)

UNITS_AWAITING_SHIPMENT = (
    _STATUSES
    + """
SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT o.order_id) AS order_count,
  min(o.order_date) AS oldest_order_at
FROM current_orders o JOIN order_lines l ON l.order_id = o.order_id
WHERE lower(rtrim(o.order_status, ' ')) IN ('payment approved', 'prepared to ship')
GROUP BY l.product_id"""
)

DAILY_SHIPPING_BACKLOG = (
    _STATUSES
    + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)),
held AS (
  SELECT d.day, h.order_id, arg_max(h.order_status, h.step) AS status
  FROM days d JOIN history h ON h.entered_at < d.day + INTERVAL 1 DAY
  WHERE h.order_id IN (SELECT order_id FROM moves)
  GROUP BY ALL
)
SELECT d.day, count(*) FILTER (WHERE status = 'Payment Approved') AS payment_approved,
  count(*) FILTER (WHERE status = 'Prepared to Ship') AS prepared_to_ship
FROM days d LEFT JOIN held h ON h.day = d.day GROUP BY d.day"""
)

SHIPPING_MANIFEST = (
    _STATUSES
    + _ADDRESS_BOOK.replace("WITH ", ",", 1)
    + """,
packed AS (
  SELECT order_id, list({'product_id': product_id, 'product_name': product_name, 'quantity': quantity} ORDER BY product_id) AS items
  FROM (
    SELECT l.order_id, l.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS quantity
    FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY ALL
  ) GROUP BY order_id
)
SELECT o.order_id, o.customer_id, c.first_name, c.last_name, b.line1, b.line2, b.city, b.zipcode, b.country,
  coalesce(p.items, []) AS items, c.customer_id IS NOT NULL AND b.address_id IS NOT NULL AND p.items IS NOT NULL AS shippable
FROM current_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN book b ON b.customer_id = o.customer_id AND b.is_primary
LEFT JOIN packed p ON p.order_id = o.order_id
WHERE lower(rtrim(o.order_status, ' ')) = 'prepared to ship'"""
)

STATUS_BOARD = (
    _STATUSES
    + "\nSELECT lower(rtrim(order_status, ' ')) AS status_key, count(*) AS order_count FROM current_orders GROUP BY 1"
)

# --------------------------------------------------------------------------- as of an order or a moment

_ADDRESS_AT_ORDER = """
address_log AS (SELECT DISTINCT * FROM address_changes),
winners AS (
  SELECT o.order_id, max(c.change_seq) AS change_seq
  FROM shop_orders o JOIN address_log c
    ON c.customer_id = o.customer_id AND c.is_primary AND c.changed_at <= o.order_date
  GROUP BY o.order_id
),
shipped_to AS (
  SELECT o.order_id, c.*
  FROM shop_orders o JOIN winners w ON w.order_id = o.order_id JOIN address_log c ON c.change_seq = w.change_seq
  WHERE NOT EXISTS (
    SELECT 1 FROM address_log n
    WHERE n.address_id = c.address_id AND n.change_seq > c.change_seq AND n.changed_at <= o.order_date
  )
)"""

CUSTOMER_ADDRESS_AT_ORDER = (
    "WITH "
    + _ADDRESS_AT_ORDER
    + """
SELECT o.order_id, o.customer_id, o.order_date, s.address_id, s.line1, s.line2, s.city, s.country, s.zipcode
FROM shop_orders o LEFT JOIN shipped_to s ON s.order_id = o.order_id"""
)

SALES_FACTS = (
    _STATUSES
    + ","
    + _APPLIED_CHANGES
    + ","
    + _ADDRESS_AT_ORDER
    + """,
dated AS (SELECT DISTINCT l.product_id, o.order_date FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id),
prices AS (
  SELECT d.product_id, d.order_date,
    arg_max(a.shipping_price, a.change_seq) FILTER (WHERE a.shipping_price IS NOT NULL) AS cost,
    arg_max(a.selling_price, a.change_seq) FILTER (WHERE a.selling_price IS NOT NULL) AS price
  FROM dated d JOIN applied a ON a.product_id = d.product_id AND a.changed_at <= d.order_date
  GROUP BY ALL
)
SELECT o.order_id, o.order_date, o.order_status, o.customer_id, s.country AS ship_country, l.product_id, p.category_id,
  l.quantity, coalesce(c.cost, p.shipping_price) AS unit_cost, coalesce(c.price, p.selling_price) AS unit_price
FROM order_lines l
JOIN current_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN prices c ON c.product_id = l.product_id AND c.order_date = o.order_date
LEFT JOIN shipped_to s ON s.order_id = o.order_id"""
)

PRICE_HISTORY_AS_OF = (
    _IMAGES
    + """,
settings AS (
  SELECT product_id,
    arg_max(shipping_price, change_seq) FILTER (WHERE shipping_price IS NOT NULL) AS cost,
    arg_max(selling_price, change_seq) FILTER (WHERE selling_price IS NOT NULL) AS price
  FROM applied GROUP BY product_id
),
ended AS (
  SELECT * FROM history WHERE price_date > TIMESTAMP '2024-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_date, change_seq) = 1
)
SELECT p.product_id, coalesce(e.shipping_price, s.cost, p.shipping_price) AS shipping_price,
  coalesce(e.selling_price, s.price, p.selling_price) AS selling_price
FROM products p LEFT JOIN settings s ON s.product_id = p.product_id LEFT JOIN ended e ON e.product_id = p.product_id"""
)

PRICE_CHANGE_IMPACT = (
    _IMAGES
    + """,
sales AS (SELECT l.product_id, l.quantity, o.order_date FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id)
SELECT i.change_seq, i.product_id, i.changed_at, i.old_selling_price, i.new_selling_price,
  CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date < i.changed_at), 0) AS BIGINT) AS units_before,
  CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date >= i.changed_at), 0) AS BIGINT) AS units_after
FROM images i LEFT JOIN sales s ON s.product_id = i.product_id
  AND s.order_date >= i.changed_at - INTERVAL 30 DAY AND s.order_date < i.changed_at + INTERVAL 30 DAY
WHERE i.old_selling_price <> i.new_selling_price
GROUP BY ALL"""
)

# Each month's changes apply after all of the month before, whatever their change_seq.
CATALOG_REFRESH_RUNS = (
    "WITH "
    + _APPLIED_CHANGES
    + """,
prices AS (
  SELECT a.change_seq, date_trunc('month', a.changed_at) AS month,
    coalesce(last_value(a.shipping_price IGNORE NULLS) OVER prev, p.shipping_price) AS old_cost,
    coalesce(last_value(a.shipping_price IGNORE NULLS) OVER cur, p.shipping_price) AS new_cost,
    coalesce(last_value(a.selling_price IGNORE NULLS) OVER prev, p.selling_price) AS old_price,
    coalesce(last_value(a.selling_price IGNORE NULLS) OVER cur, p.selling_price) AS new_price
  FROM applied a JOIN products p ON p.product_id = a.product_id
  WINDOW prev AS (PARTITION BY a.product_id ORDER BY date_trunc('month', a.changed_at), a.change_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         cur AS (PARTITION BY a.product_id ORDER BY date_trunc('month', a.changed_at), a.change_seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
runs AS (
  SELECT date_trunc('month', ch.changed_at) AS month, count(*) AS changes_read,
    count(*) FILTER (WHERE p.change_seq IS NULL) AS changes_skipped,
    count(*) FILTER (WHERE p.old_cost <> p.new_cost OR p.old_price <> p.new_price) AS history_rows_added
  FROM ch LEFT JOIN prices p ON p.change_seq = ch.change_seq
  GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, changes_read, changes_skipped, history_rows_added,
  CAST(sum(history_rows_added) OVER (ORDER BY month) AS BIGINT) AS history_rows_total
FROM runs"""
)

ORDERS_PLACED_WITH_WARNING = (
    _OUTCOMES
    + """
SELECT r.request_id, r.customer_id, r.requested_at AS order_date, 'Received' AS order_status,
  CAST(len(r.lines) AS INT) AS line_count, coalesce(c.is_blocked, false) AS warned
FROM req r JOIN customers c ON c.customer_id = r.customer_id LEFT JOIN line_codes lc ON lc.request_id = r.request_id
WHERE lc.code IS NULL"""
)

CATEGORY_FACETS = (
    _WALKS
    + """
SELECT cl.ancestor_id AS category_id, lower(rtrim(ch.type)) AS type, lower(rtrim(ch.name)) AS name,
  count(DISTINCT p.product_id) AS product_count
FROM closure cl
JOIN products p ON p.category_id = cl.category_id
JOIN product_characteristics pc ON pc.product_id = p.product_id
JOIN characteristics ch ON ch.characteristic_id = pc.characteristic_id
GROUP BY ALL"""
)

BLOCKED_CUSTOMER_ALIASES = (
    _ADDRESS_BOOK
    + """,
place AS (
  SELECT customer_id, lower(rtrim(line1)) AS a, lower(rtrim(line2)) AS b, lower(rtrim(city)) AS c,
    lower(rtrim(zipcode)) AS d, lower(rtrim(country)) AS e
  FROM book
),
hits AS (
  SELECT f.customer_id, x.customer_id AS blocked_customer_id, 1 AS mail, 0 AS home
  FROM customers f JOIN customers x ON lower(rtrim(f.email)) = lower(rtrim(x.email))
  UNION ALL
  SELECT f.customer_id, x.customer_id, 0, 1
  FROM place f JOIN place x ON f.a IS NOT DISTINCT FROM x.a AND f.b IS NOT DISTINCT FROM x.b
    AND f.c IS NOT DISTINCT FROM x.c AND f.d IS NOT DISTINCT FROM x.d AND f.e IS NOT DISTINCT FROM x.e
)
SELECT h.customer_id, h.blocked_customer_id, max(mail) = 1 AS same_email, max(home) = 1 AS same_address
FROM hits h
JOIN customers f ON f.customer_id = h.customer_id AND f.is_blocked IS DISTINCT FROM true
JOIN customers x ON x.customer_id = h.blocked_customer_id AND x.is_blocked
GROUP BY 1, 2"""
)

MERGED_CUSTOMERS = (
    """
WITH who AS (
  SELECT c.*, min(customer_id) OVER (PARTITION BY coalesce(lower(rtrim(email)), 'none ' || customer_id)) AS master_id FROM customers c
),
ch AS (
  SELECT DISTINCT a.* REPLACE (coalesce(w.master_id, a.customer_id) AS customer_id)
  FROM address_changes a LEFT JOIN who w ON w.customer_id = a.customer_id
),"""
    + _ADDRESS_BOOK.split("FROM address_changes),", 1)[1]
    + """,
placed AS (SELECT w.master_id, count(*) AS n FROM shop_orders o JOIN who w ON w.customer_id = o.customer_id GROUP BY 1),
homes AS (SELECT customer_id, count(*) AS n, max(address_id) FILTER (WHERE is_primary) AS first FROM book GROUP BY 1),
merged AS (SELECT master_id, count(*) AS n, bool_or(is_blocked) AS blocked FROM who GROUP BY 1)
SELECT m.customer_id, m.email, CASE WHEN g.blocked THEN true ELSE m.is_blocked END AS is_blocked, g.n AS account_count,
  coalesce(placed.n, 0) AS order_count, coalesce(homes.n, 0) AS address_count, homes.first AS primary_address_id
FROM merged g JOIN customers m ON m.customer_id = g.master_id
LEFT JOIN placed ON placed.master_id = g.master_id LEFT JOIN homes ON homes.customer_id = g.master_id"""
)

CUSTOMERS_AFTER_ERASURE = """
WITH seen AS (
  SELECT customer_id, created_at AS seen_at FROM customers
  UNION ALL SELECT customer_id, order_date FROM shop_orders
  UNION ALL SELECT customer_id, requested_at FROM baskets
),
latest AS (SELECT customer_id, coalesce(max(seen_at) < TIMESTAMP '2022-01-01 00:00:00', true) AS erased FROM seen GROUP BY 1)
SELECT c.customer_id, c.created_at,
  CASE WHEN erased THEN 'erased' ELSE first_name END AS first_name,
  CASE WHEN erased THEN 'erased' ELSE last_name END AS last_name,
  CASE WHEN erased THEN 'erased-' || c.customer_id ELSE email END AS email,
  c.is_blocked, erased,
  CASE WHEN erased THEN (SELECT count(*) FROM address_changes a WHERE a.customer_id = c.customer_id) ELSE 0 END AS address_rows_removed
FROM customers c JOIN latest l ON l.customer_id = c.customer_id"""
