"""The product change feed: keyed partial updates to the catalogue and what they imply.

A change sets some of product_name, shipping_price and selling_price (NULL = not set). Changes
apply per product in change_seq order, never in arrival order; replayed deliveries share a
change_seq and count once. A change is skipped whole when its product is unknown, its name is
longer than 50 characters or a price it sets does not fit DECIMAL(10,2).

Everything order-dependent here is a running "latest setting by change_seq", computed with the
block scan of `shopkeep.functions.scans`, so a product receiving a large share of all changes
is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import fits_money
from shopkeep.functions.scans import long_block, running_latest, running_total, seq_block, sequence_positions
from shopkeep.sources.schema import MONEY

VALUE_COLUMNS = ("product_name", "shipping_price", "selling_price")
PRICE_COLUMNS = ("shipping_price", "selling_price")
NAME_WIDTH = 50
CATALOGUE_SEQ = -(2**63)  # sorts the catalogue's own values before every change
FIRST_DAY = -(2**31)  # the same among blocks of time


def dedupe_changes(updates: DataFrame, key: str = "change_seq") -> DataFrame:
    """One row per change: replayed deliveries are identical, so any copy will do."""
    return updates.dropDuplicates([key])


def flag_late_changes(updates: DataFrame, key: str = "product_id") -> DataFrame:
    """Every change once, as first delivered, with `newer_change_seq`: the highest change_seq of the
    same key that had arrived before it. A change is late (`is_late`) when that is above its own.

    `updates` has a column `arrival` (see `with_arrival`) that sorts as the rows arrived.
    """
    first = updates.groupBy("change_seq").agg(F.min_by(F.struct(*updates.columns), "arrival").alias("r"))
    file = [F.col("arrival.written_at"), F.col("arrival.file")]
    once = first.select("r.*").withColumn("_blk", F.struct(*file, F.shiftright("arrival.row", 20).alias("part")))
    scanned = running_latest(
        once.withColumn("_seen_seq", F.col("change_seq")),
        keys=[key],
        order=["arrival"],
        seq="_seen_seq",
        values=["_seen_seq"],
        block="_blk",
        through_prefix=None,
    )
    return (
        scanned.withColumnRenamed("before__seen_seq", "newer_change_seq")
        .withColumn("is_late", F.coalesce(F.col("newer_change_seq") > F.col("change_seq"), F.lit(False)))
        .drop("_blk", "_seen_seq")
    )


def _value_problems() -> list[Column]:
    return [
        F.when(F.length("product_name") > NAME_WIDTH, F.lit("product_name longer than 50")),
        F.when(~fits_money("shipping_price"), F.lit("shipping_price outside decimal(10,2)")),
        F.when(~fits_money("selling_price"), F.lit("selling_price outside decimal(10,2)")),
    ]


def skip_reason(known: Column) -> Column:
    """Why a change does not apply, empty when it does; `known` is NULL for unknown products."""
    reasons = F.array(F.when(known.isNull(), F.lit("unknown product")), *_value_problems())
    return F.array_join(F.filter(reasons, lambda r: r.isNotNull()), "; ")


def valid_settings(updates: DataFrame) -> DataFrame:
    """Changes whose values fit the catalogue, prices narrowed to DECIMAL(10,2). A plain filter:
    replays and unknown products are still in."""
    return (
        updates.filter(F.coalesce(*_value_problems()).isNull())
        .withColumn("shipping_price", F.col("shipping_price").cast(MONEY))
        .withColumn("selling_price", F.col("selling_price").cast(MONEY))
    )


def skipped_changes(products: DataFrame, updates: DataFrame, replayed: bool = True) -> DataFrame:
    """Changes that do not apply, as delivered (replays once), with the reason. `replayed` is false where
    replays are gone already."""
    known = products.select("product_id", F.lit(True).alias("_known"))
    return (
        (dedupe_changes(updates) if replayed else updates)
        .join(known, "product_id", "left")
        .withColumn("reason", skip_reason(F.col("_known")))
        .filter(F.col("reason") != "")
        .select(*updates.columns, "reason")
    )


def latest_settings(changes: DataFrame) -> DataFrame:
    """Per product, the value of each column set by its highest change_seq (NULL if never set)."""
    return changes.groupBy("product_id").agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct("change_seq", c))).getField(c).alias(f"set_{c}")
            for c in VALUE_COLUMNS
        ]
    )


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after applying already validated changes: the latest setting of each
    column wins, columns never set keep their value; one row per product in `products`."""
    settings = latest_settings(changes.select("product_id", "change_seq", *VALUE_COLUMNS))
    return products.join(settings, "product_id", "left").select(
        "product_id",
        F.coalesce("set_product_name", "product_name").alias("product_name"),
        F.coalesce("set_shipping_price", "shipping_price").cast(MONEY).alias("shipping_price"),
        F.coalesce("set_selling_price", "selling_price").cast(MONEY).alias("selling_price"),
        "category_id",
    )


def apply_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the catalogue (invalid changes skipped, replays once).

    The feed is cut down to one row per product before it meets the catalogue. Replays can't
    alter a latest setting, and settings of unknown products find no row to join."""
    return apply_changes(products, valid_settings(updates))


def catalog_as_of(products: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """The catalogue as it stood at `as_of`: only changes made at or before it apply."""
    return apply_product_updates(products, updates.filter(F.col("changed_at") <= F.lit(as_of)))


def product_change_images(products: DataFrame, updates: DataFrame, replayed: bool = True) -> DataFrame:
    """Before and after image of the product row for every applied change. `replayed` is false where
    replays are gone already.

    The catalogue's own rows enter the feed as the first setting of every column, so the running
    scan carries them along and no join gathers all changes of a product in one place."""
    start = products.select(
        "product_id", F.lit(CATALOGUE_SEQ).alias("change_seq"), *VALUE_COLUMNS, F.lit(True).alias("_known")
    )
    valid = valid_settings(updates)
    feed = (dedupe_changes(valid) if replayed else valid).unionByName(start, allowMissingColumns=True)
    scanned = running_latest(
        feed.withColumn("_blk", seq_block("change_seq")),
        keys=["product_id"],
        order=["change_seq"],
        seq="change_seq",
        values=[*VALUE_COLUMNS, "_known"],
        block="_blk",
        through_prefix=None,
    ).withColumns({f"through_{c}": F.coalesce(F.col(c), F.col(f"before_{c}")) for c in VALUE_COLUMNS})
    short = {"product_name": "name", "shipping_price": "shipping_price", "selling_price": "selling_price"}
    return scanned.filter("before__known").select(
        "change_seq",
        "changed_at",
        "product_id",
        *[F.col(f"{when}_{c}").alias(f"{age}_{short[c]}") for c in VALUE_COLUMNS for when, age in (("before", "old"), ("through", "new"))],
    )


def alters_price(images: DataFrame) -> Column:
    return (F.col("old_shipping_price") != F.col("new_shipping_price")) | (
        F.col("old_selling_price") != F.col("new_selling_price")
    )


def capture_price_history(images: DataFrame) -> DataFrame:
    """One history row per change that alters either price, holding both OLD prices, stamped
    with the change time (so price_date is when that price ended)."""
    return images.filter(alters_price(images)).select(
        "change_seq",
        "product_id",
        F.col("changed_at").alias("price_date"),
        F.col("old_shipping_price").alias("shipping_price"),
        F.col("old_selling_price").alias("selling_price"),
    )


def price_trend(history: DataFrame, product_id: int, as_of, days: int = 30) -> DataFrame:
    """A product's history rows from `days` before `as_of` on (no upper bound), each with the
    selling price of the preceding kept row. The filter runs before the look-back, so the first
    kept row has no predecessor even when older history exists."""
    from pyspark.sql import Window

    start = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(days=F.lit(days))
    kept = history.filter((F.col("product_id") == F.lit(product_id)) & (F.col("price_date") >= start))
    w = Window.partitionBy("product_id").orderBy("price_date", "change_seq")
    return kept.select(
        "product_id",
        "change_seq",
        "price_date",
        "shipping_price",
        "selling_price",
        F.lag("selling_price").over(w).alias("previous_selling_price"),
    )


def price_change_summary(images: DataFrame) -> DataFrame:
    """Per product with price-altering changes: how many, how many raised or lowered the selling
    price, the selling price range (original included) and the last such change."""
    moves = images.filter(alters_price(images))
    return moves.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_changes"),
        F.count_if(F.col("new_selling_price") > F.col("old_selling_price")).alias("increases"),
        F.count_if(F.col("new_selling_price") < F.col("old_selling_price")).alias("decreases"),
        F.min(F.least("old_selling_price", "new_selling_price")).alias("min_selling_price"),
        F.max(F.greatest("old_selling_price", "new_selling_price")).alias("max_selling_price"),
        F.max("changed_at").alias("last_change_at"),
    )


def product_price_intervals(products: DataFrame, images: DataFrame) -> DataFrame:
    """Intervals during which each product held one (cost, selling price) pair. Interval 0 holds
    the catalogue prices from an open start; each price-altering change opens the next one."""
    moves = images.filter(alters_price(images)).select(
        "product_id", "change_seq", "changed_at", "new_shipping_price", "new_selling_price"
    )
    numbered = sequence_positions(
        moves.withColumn("_blk", seq_block("change_seq")),
        keys=["product_id"],
        order=["change_seq"],
        block="_blk",
        next_cols=["changed_at"],
        index="interval_no",
    )
    later = numbered.select(
        "product_id",
        F.col("interval_no").cast("int"),
        "change_seq",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("new_shipping_price").alias("shipping_price"),
        F.col("new_selling_price").alias("selling_price"),
    )
    first_move = moves.groupBy("product_id").agg(F.min_by("changed_at", "change_seq").alias("valid_to"))
    initial = products.join(first_move, "product_id", "left").select(
        "product_id",
        F.lit(0).alias("interval_no"),
        F.lit(None).cast("long").alias("change_seq"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        "shipping_price",
        "selling_price",
    )
    return initial.unionByName(later)


def prices_in_force(
    products: DataFrame, changes: DataFrame, events: DataFrame, time_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """As-of lookup: for each row of `events` (product_id, `time_col`, ...), the shipping and
    selling price in force at that time: the catalogue price overridden by the setting of the
    highest change_seq among applied changes made at or before that time. Events of unknown products
    are left out; `carry` names further columns of the product to add.

    The catalogue's own rows come first of all, so no join has to move the events once more. Changes and events are merged and ordered by time per product (changes first on equal
    times); the running "latest by change_seq" is carried forward with the block scan, in
    long blocks of time, so a hot product is spread over them."""
    ev = events.withColumn("_kind", F.lit(1))
    ch = changes.select(
        "product_id",
        F.col("changed_at").alias(time_col),
        F.lit(0).alias("_kind"),
        F.col("change_seq").alias("_seq"),
        F.col("shipping_price").alias("_ship"),
        F.col("selling_price").alias("_sell"),
    )
    start = products.select(
        "product_id",
        F.lit(FIRST_DAY).alias("_blk"),
        F.lit(0).alias("_kind"),
        F.lit(CATALOGUE_SEQ).alias("_seq"),
        F.struct(*PRICE_COLUMNS, *carry).alias("_product"),
    )
    merged = ev.unionByName(ch, allowMissingColumns=True).withColumn("_blk", long_block(time_col))
    scanned = running_latest(
        merged.unionByName(start, allowMissingColumns=True),
        keys=["product_id"],
        order=[time_col, "_kind", "_seq"],
        seq="_seq",
        values=["_ship", "_sell", "_product"],
        block="_blk",
        before_prefix=None,
    )
    known = F.col("through__product")
    return scanned.filter((F.col("_kind") == 1) & known.isNotNull()).select(
        *events.columns,
        F.coalesce("through__ship", known["shipping_price"]).alias("shipping_price_then"),
        F.coalesce("through__sell", known["selling_price"]).alias("selling_price_then"),
        *[known[c].alias(c) for c in carry],
    )


def price_history_as_of(catalog: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Every product's prices at `as_of`, read from its history: the old prices that ended first after
    that moment, or the catalogue's where none ended since."""
    since = history.filter(F.col("price_date") > F.lit(as_of).cast("timestamp_ntz"))
    ended = since.groupBy("product_id").agg(
        F.min(F.struct("price_date", "change_seq", *PRICE_COLUMNS)).alias("_then")
    )
    return catalog.join(ended, "product_id", "left").select(
        "product_id",
        *[F.when(F.col("_then").isNull(), F.col(c)).otherwise(F.col(f"_then.{c}")).alias(c) for c in PRICE_COLUMNS],
    )


def price_change_impact(images: DataFrame, orders: DataFrame, order_lines: DataFrame, days: int = 30) -> DataFrame:
    """Units sold in the `days` before and after every change of a product's selling price.

    No sale is joined to a change. A change asks for the product's running total of units at three
    moments: the start, the middle and the end of its two windows. These probes are merged with the
    sales in order of time and the totals are carried over blocks of one day. The differences between
    them are the units of each window, however many windows overlap."""
    span = F.make_dt_interval(days=F.lit(days))
    moved = images.filter(F.col("old_selling_price") != F.col("new_selling_price")).select(
        "change_seq", "product_id", "changed_at", "old_selling_price", "new_selling_price"
    )
    moments = F.array(
        F.struct((F.col("changed_at") - span).alias("at"), F.lit(-1).alias("before"), F.lit(0).alias("after")),
        F.struct(F.col("changed_at").alias("at"), F.lit(1).alias("before"), F.lit(-1).alias("after")),
        F.struct((F.col("changed_at") + span).alias("at"), F.lit(0).alias("before"), F.lit(1).alias("after")),
    )
    probes = moved.select("*", F.explode(moments).alias("_m")).select(*moved.columns, "_m.*").withColumn("_kind", F.lit(0))
    sales = order_lines.join(orders.select("order_id", F.col("order_date").alias("at")), "order_id").select(
        "product_id", "at", F.col("quantity").cast("long").alias("units"), F.lit(1).alias("_kind")
    )
    totals = running_total(
        probes.unionByName(sales, allowMissingColumns=True).withColumn("_day", F.to_date("at")),
        keys=["product_id"],
        order=["at", "_kind"],
        value="units",
        block="_day",
        name="sold",
    ).filter("_kind = 0")
    return totals.groupBy(*moved.columns).agg(
        F.sum(F.col("before") * F.col("sold")).alias("units_before"), F.sum(F.col("after") * F.col("sold")).alias("units_after")
    ).select("change_seq", "product_id", "changed_at", "old_selling_price", "new_selling_price", "units_before", "units_after")
