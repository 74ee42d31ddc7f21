"""Declared schemas of the raw shop tables and the constraints the shop declares on them.

The constraint specs drive the integrity checks and the bulk load; keeping them here as data
means the checks, the load and the quarantine always agree on what a table promises.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
FEED_MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

BASKET_LINE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("characteristic_id", T.LongType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("created_at", TS),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("is_blocked", T.BooleanType()),
    ),
    "address_changes": _schema(
        ("change_seq", T.LongType()),
        ("changed_at", TS),
        ("address_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("line1", T.StringType()),
        ("line2", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("zipcode", T.StringType()),
        ("is_primary", T.BooleanType()),
    ),
    "categories": _schema(
        ("category_id", T.LongType()),
        ("name", T.StringType()),
        ("parent_id", T.LongType()),
    ),
    "characteristics": _schema(
        ("characteristic_id", T.LongType()),
        ("type", T.StringType()),
        ("name", T.StringType()),
    ),
    "category_characteristics": _schema(
        ("category_id", T.LongType()),
        ("characteristic_id", T.LongType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("shipping_price", MONEY),
        ("selling_price", MONEY),
        ("category_id", T.LongType()),
    ),
    "product_characteristics": _schema(
        ("product_id", T.LongType()),
        ("characteristic_id", T.LongType()),
    ),
    "product_updates": _schema(
        ("change_seq", T.LongType()),
        ("changed_at", TS),
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("shipping_price", FEED_MONEY),
        ("selling_price", FEED_MONEY),
    ),
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.LongType()),
        ("order_date", TS),
        ("order_status", T.StringType()),
    ),
    "order_lines": _schema(
        ("order_id", T.StringType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
    ),
    "baskets": _schema(
        ("request_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("requested_at", TS),
        ("lines", T.ArrayType(BASKET_LINE)),
    ),
    "order_status_changes": _schema(
        ("order_id", T.StringType()),
        ("change_seq", T.LongType()),
        ("changed_at", TS),
        ("order_status", T.StringType()),
    ),
}

# The tables that the bulk load validates and stores. Status changes are applied to stored orders.
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "order_status_changes")

# Identity columns: the store assigns them on insert, so appended rows never give them.
IDENTITY: dict[str, str] = {"customers": "customer_id", "products": "product_id"}

# Declared column defaults, used when an insert omits the column. NOW stands for the
# insert's timestamp, which the caller passes so that reruns agree.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"created_at": NOW, "is_blocked": False},
    "address_changes": {"is_primary": False},
    "shop_orders": {"order_date": NOW},
}

# Columns the shop declares NOT NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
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

# Primary keys; the two bridge tables have composite keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "categories": ("category_id",),
    "characteristics": ("characteristic_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "category_characteristics": ("category_id", "characteristic_id"),
    "product_characteristics": ("product_id", "characteristic_id"),
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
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

# Declared text widths in characters (VARCHAR(n) / NVARCHAR(n) columns).
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 55, "last_name": 55, "email": 255},
    "address_changes": {"line1": 255, "line2": 255, "city": 255, "country": 255, "zipcode": 255},
    "categories": {"name": 255},
    "characteristics": {"type": 255, "name": 255},
    "products": {"product_name": 50},
    "product_updates": {"product_name": 50},
    "shop_orders": {"order_status": 30},
}

# Money columns that must fit DECIMAL(10,2): absolute value below 10^8.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("shipping_price", "selling_price"),
    "product_updates": ("shipping_price", "selling_price"),
}
MONEY_LIMIT = 100_000_000

# The five order statuses the shop allows, in their canonical spelling.
ORDER_STATUSES: tuple[str, ...] = (
    "Received",
    "Unpaid",
    "Payment Approved",
    "Prepared to Ship",
    "Shipped",
)

# Replayed deliveries: rows repeating this column are copies of one change or request.
REPLAY_KEYS: dict[str, tuple[str, ...]] = {
    "address_changes": ("change_seq",),
    "product_updates": ("change_seq",),
    "baskets": ("request_id",),
    "order_status_changes": ("change_seq",),
}
# Bridge tables whose identical rows are dropped as repeats; every other table keeps copies.
SET_TABLES: tuple[str, ...] = ("category_characteristics", "product_characteristics")
