"""Customer accounts: merging those of one person, finding blocked customers under other names, and
telling who has been inactive for so long that the shop must forget them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import text_key
from shopkeep.operators.reports import customer_identity_resolution

PLACE = ("line1", "line2", "city", "zipcode", "country")


def account_masters(customers: DataFrame) -> DataFrame:
    """The account that each customer's e-mail stands for from now on: customer_id, master_id."""
    return customer_identity_resolution(customers).select("customer_id", "master_id")


def move_to_masters(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """`rows` with every known customer_id replaced by its master's. Unknown ones stay."""
    return (
        rows.join(masters, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("master_id", "customer_id"))
        .select(*rows.columns)
    )


def merged_customers(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """The master accounts with `account_count`. One is blocked if any account merged into it was."""
    groups = (
        customers.join(masters, "customer_id")
        .groupBy("master_id")
        .agg(F.count(F.lit(1)).alias("account_count"), F.bool_or("is_blocked").alias("_blocked"))
        .withColumnRenamed("master_id", "customer_id")
    )
    blocked = F.when(F.col("_blocked"), True).otherwise(F.col("is_blocked"))
    return customers.join(groups, "customer_id").withColumn("is_blocked", blocked).select(*customers.columns, "account_count")


def blocked_customer_aliases(customers: DataFrame, address_book: DataFrame) -> DataFrame:
    """Pairs of a customer who may order and a blocked one with the same e-mail or a current address in
    common, case and trailing spaces ignored. Missing parts of an address equal each other only."""
    blocked = F.coalesce("is_blocked", F.lit(False))
    people = customers.select("customer_id", text_key("email").alias("email"), blocked.alias("blocked"))
    homes = (
        address_book.select("customer_id", *[text_key(c).alias(c) for c in PLACE])
        .distinct()
        .join(people.drop("email"), "customer_id")
    )

    def pairs(rows: DataFrame, keys: tuple[str, ...], email: bool) -> DataFrame:
        free, banned = rows.filter("NOT blocked").alias("free"), rows.filter("blocked").alias("banned")
        equal = reduce(lambda a, b: a & b, [F.col(f"free.{k}").eqNullSafe(F.col(f"banned.{k}")) for k in keys])
        return free.join(banned, equal).select(
            F.col("free.customer_id").alias("customer_id"),
            F.col("banned.customer_id").alias("blocked_customer_id"),
            F.lit(email).alias("same_email"),
            F.lit(not email).alias("same_address"),
        )

    found = pairs(people.filter("email IS NOT NULL"), ("email",), True).unionByName(pairs(homes, PLACE, False))
    return found.groupBy("customer_id", "blocked_customer_id").agg(
        F.bool_or("same_email").alias("same_email"), F.bool_or("same_address").alias("same_address")
    )


def inactive_since(customers: DataFrame, orders: DataFrame, baskets: DataFrame, cutoff: str) -> DataFrame:
    """Ids of the customers who neither signed up nor ordered nor sent a request at or after `cutoff`."""
    start = F.lit(cutoff).cast("timestamp_ntz")
    seen = [
        rows.filter(F.col(time) >= start).select("customer_id").distinct()
        for rows, time in ((orders, "order_date"), (baskets, "requested_at"))
    ]
    old = customers.filter(F.col("created_at").isNull() | (F.col("created_at") < start)).select("customer_id")
    return reduce(lambda left, active: left.join(active, "customer_id", "left_anti"), seen, old)


def erase_names(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """`customers` with the names and e-mails of the `erased` ids replaced. E-mails stay unique."""
    marked = customers.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    gone = {
        "first_name": F.lit("erased"),
        "last_name": F.lit("erased"),
        "email": F.concat(F.lit("erased-"), F.col("customer_id").cast("string")),
    }
    return marked.select(*[F.when(F.col("_erased"), gone[c]).otherwise(F.col(c)).alias(c) if c in gone else c for c in customers.columns])
