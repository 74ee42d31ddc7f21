"""Order intake: baskets become orders, order lines and product variants, all or nothing.

A basket is one order request with an array of lines (product, quantity, characteristic).
Replayed deliveries share a request_id and are one request. A request is refused whole with
the lowest applying reason code:

    1  the customer exists and is blocked
    2  the customer is NULL or unknown
    3  some line has a NULL product_id, quantity or characteristic_id
    4  some line names an unknown product
    5  some line names an unknown characteristic

Everything is validated first, so nothing is ever written and then undone. Order ids are
derived from the request id, so a rerun mints the same ids and never a second order. Empty
baskets are accepted; zero or negative quantities pass; repeated products stay separate lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import text_key, uuid_text
from shopkeep.functions.scans import dense_index, running_latest
from shopkeep.sources.schema import REQUIRED, TEXT_WIDTHS

REASONS = {
    1: "customer is blocked",
    2: "customer is missing or unknown",
    3: "a basket line has a NULL product, quantity or characteristic",
    4: "a basket line names an unknown product",
    5: "a basket line names an unknown characteristic",
}


def unique_requests(baskets: DataFrame) -> DataFrame:
    """One row per request_id (replays are identical copies)."""
    return baskets.dropDuplicates(["request_id"])


def order_id_for(request_id: str = "request_id"):
    return uuid_text(request_id, "order")


def generate_order_ids(baskets: DataFrame) -> DataFrame:
    """One stable order id per request, shared by all its lines and equal on every rerun."""
    return unique_requests(baskets).select("request_id", order_id_for().alias("order_id"))


def assign_identity(baskets: DataFrame) -> DataFrame:
    """Consecutive numbers 1, 2, ... over the distinct requests in arrival-time order
    (ties by request_id), as an identity column would assign them."""
    requests = unique_requests(baskets).select("request_id", "requested_at")
    return dense_index(requests, ["requested_at", "request_id"], name="seq_no").select(
        "request_id", "seq_no"
    )


def flatten_baskets(baskets: DataFrame) -> DataFrame:
    """One row per basket line with its 1-based position; an empty basket gives one row of
    NULL line fields."""
    exploded = unique_requests(baskets).select(
        "request_id", "customer_id", "requested_at", F.posexplode_outer("lines").alias("pos", "line")
    )
    return exploded.select(
        "request_id",
        "customer_id",
        "requested_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.characteristic_id").alias("characteristic_id"),
    )


def flag_blocked_requests(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """Each request with `is_blocked`: true only for a known customer flagged blocked."""
    flags = customers.select("customer_id", F.col("is_blocked").alias("_blocked"))
    return (
        unique_requests(baskets)
        .join(flags, "customer_id", "left")
        .select("request_id", "customer_id", F.coalesce(F.col("_blocked"), F.lit(False)).alias("is_blocked"))
    )


def _unknown_values(lines: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of `column` in `lines` absent from `parent` (usually few), so
    the lines are joined with a small set instead of with the whole parent table."""
    values = lines.select(column).filter(F.col(column).isNotNull()).distinct()
    known = parent.select(F.col(parent_column).alias(column))
    return values.join(known, column, "left_anti").withColumn(f"_unknown_{column}", F.lit(True))


def request_outcomes(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    characteristics: DataFrame,
    on_blocked: str = "reject",
    replayed: bool = True,
) -> DataFrame:
    """Per request: the request's columns, `line_count`, `reason_code` (NULL when accepted),
    `reason`, `accepted` and `warned`.

    With `on_blocked="warn"` a blocked customer is no reason to refuse: the order is taken, and
    `warned` tells that the customer may not order. Otherwise no request is warned. `replayed` is false
    where replays are gone already."""
    if on_blocked not in ("reject", "warn"):
        raise ValueError(f"on_blocked must be 'reject' or 'warn', not {on_blocked!r}")
    refused = F.lit(on_blocked == "reject")
    requests = unique_requests(baskets) if replayed else baskets
    cust = customers.select(
        "customer_id", F.col("is_blocked").alias("_blocked"), F.lit(True).alias("_known_customer")
    )
    with_customer = requests.join(cust, "customer_id", "left").withColumn(
        "_customer_code",
        F.when((F.col("_blocked") == F.lit(True)) & refused, F.lit(1)).when(
            F.col("customer_id").isNull() | F.col("_known_customer").isNull(), F.lit(2)
        ),
    )

    lines = requests.select("request_id", F.explode("lines").alias("line")).select(
        "request_id", "line.product_id", "line.quantity", "line.characteristic_id"
    )
    unknown_products = _unknown_values(lines, "product_id", products, "product_id")
    unknown_chars = _unknown_values(lines, "characteristic_id", characteristics, "characteristic_id")
    checked = (
        lines.join(unknown_products, "product_id", "left")
        .join(unknown_chars, "characteristic_id", "left")
        .withColumn(
            "_code",
            F.least(
                F.when(
                    F.col("product_id").isNull()
                    | F.col("quantity").isNull()
                    | F.col("characteristic_id").isNull(),
                    F.lit(3),
                ),
                F.when(F.col("_unknown_product_id"), F.lit(4)),
                F.when(F.col("_unknown_characteristic_id"), F.lit(5)),
            ),
        )
        .filter(F.col("_code").isNotNull())
    )
    worst = checked.groupBy("request_id").agg(
        F.min(F.struct("_code", "product_id", "characteristic_id")).alias("_line_problem")
    )
    outcome = with_customer.join(worst, "request_id", "left").withColumn(
        "reason_code", F.least("_customer_code", "_line_problem._code").cast("int")
    )
    detail = (
        F.when(
            F.col("reason_code") == 1, F.concat(F.lit("customer "), F.col("customer_id").cast("string"), F.lit(" is blocked"))
        )
        .when(F.col("reason_code") == 2, F.concat(F.lit("customer "), F.coalesce(F.col("customer_id").cast("string"), F.lit("NULL")), F.lit(" is missing or unknown")))
        .when(F.col("reason_code") == 3, F.lit(REASONS[3]))
        .when(F.col("reason_code") == 4, F.concat(F.lit("unknown product "), F.col("_line_problem.product_id").cast("string")))
        .when(F.col("reason_code") == 5, F.concat(F.lit("unknown characteristic "), F.col("_line_problem.characteristic_id").cast("string")))
    )
    return outcome.select(
        "request_id",
        "customer_id",
        "requested_at",
        "lines",
        F.size("lines").cast("int").alias("line_count"),
        "reason_code",
        detail.alias("reason"),
        F.col("reason_code").isNull().alias("accepted"),
        (F.col("reason_code").isNull() & F.coalesce("_blocked", F.lit(False))).alias("warned"),
    )


def intake_report(outcomes: DataFrame) -> DataFrame:
    """Per request: outcome, reason code, basket size and (when accepted) its order id."""
    return outcomes.select(
        "request_id",
        "customer_id",
        "accepted",
        "reason_code",
        "line_count",
        F.when(F.col("accepted"), order_id_for()).alias("order_id"),
    )


def reject_orders(outcomes: DataFrame) -> DataFrame:
    """Refused requests with their reason code and a readable message."""
    return outcomes.filter(~F.col("accepted")).select("request_id", "customer_id", "reason_code", "reason")


def place_orders(outcomes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One Received order header per accepted request, dated when it was requested, with the `carry`
    columns of its outcome."""
    return outcomes.filter("accepted").select(
        "request_id",
        order_id_for().alias("order_id"),
        "customer_id",
        F.col("requested_at").alias("order_date"),
        F.lit("Received").alias("order_status"),
        "line_count",
        F.aggregate("lines", F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"].cast("long")).alias(
            "total_units"
        ),
        *carry,
    )


def placed_order_lines(outcomes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One stored order line per basket line of an accepted request, repeats kept, with the `carry`
    columns of its outcome in front."""
    return (
        outcomes.filter("accepted")
        .select(*carry, order_id_for().alias("order_id"), F.explode("lines").alias("line"))
        .select(*carry, "order_id", "line.product_id", "line.quantity")
    )


def register_characteristics(outcomes: DataFrame, product_characteristics: DataFrame) -> DataFrame:
    """(product, characteristic) pairs bought in accepted baskets that the catalogue lacks,
    each once. Buying a variant again is not an error."""
    bought = (
        outcomes.filter("accepted")
        .select(F.explode("lines").alias("line"))
        .select("line.product_id", "line.characteristic_id")
        .distinct()
    )
    return bought.join(
        product_characteristics.select("product_id", "characteristic_id"),
        ["product_id", "characteristic_id"],
        "left_anti",
    )


def daily_rejection_summary(outcomes: DataFrame) -> DataFrame:
    """Requests and basket lines per request day and reason code (NULL = accepted)."""
    return outcomes.groupBy(F.to_date("requested_at").alias("day"), "reason_code").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("line_count").cast("long").alias("lines")
    )



def request_sessions(requests: DataFrame, gap_us: int) -> DataFrame:
    """Activity sessions per customer: requests (customer_id, request_id, t_us, units) less than
    `gap_us` microseconds after the customer's previous request continue its session.

    Two skew-safe running scans over day blocks (see `running_latest`): the previous request
    time decides where sessions start, and the latest start at or before each request names
    its session. A customer with a large share of all requests costs one day of its requests
    per task, not all of them."""
    day = F.floor(F.col("t_us") / F.lit(86_400_000_000)).cast("long")
    order = ["t_us", "request_id"]
    blocked = requests.withColumn("_day", day)
    with_prev = running_latest(
        blocked, ["customer_id"], order, "t_us", ["t_us"], "_day", before_prefix="prev_", through_prefix=None
    )
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_t_us").isNull() | (F.col("t_us") - F.col("prev_t_us") >= F.lit(gap_us)), F.col("t_us")
        ),
    )
    named = running_latest(
        starts, ["customer_id"], order, "t_us", ["_start"], "_day", before_prefix=None, through_prefix="session"
    )
    return named.groupBy("customer_id", F.col("session_start").alias("start_us")).agg(
        F.max("t_us").alias("last_us"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("units").cast("long").alias("units"),
    )


def check_signups(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Sign-ups with `reason`: why the customers table must refuse them, NULL when it need not.

    A required column may not be missing, no name or address exceed its width, and an e-mail belongs
    to one customer, whatever its case and trailing spaces. Of sign-ups that are fine but for a shared
    e-mail, the lowest customer id is taken. Both checks are aggregates per e-mail."""
    given = [c for c in REQUIRED["customers"] if c in signups.columns]
    problems = [F.when(F.col(c).isNull(), f"{c} missing") for c in given]
    problems += [F.when(F.length(c) > n, f"{c} longer than {n}") for c, n in TEXT_WIDTHS["customers"].items() if c in given]
    keyed = signups.withColumn("_email", text_key("email")).withColumn("_problem", F.coalesce(*problems))
    taken = customers.select(text_key("email").alias("_email")).filter("_email IS NOT NULL").distinct()
    fine = keyed.filter("_problem IS NULL").groupBy("_email").agg(F.min("customer_id").alias("_first"))
    reason = F.coalesce(
        "_problem",
        F.when(F.col("_taken"), "e-mail taken by a customer"),
        F.when(F.col("customer_id") != F.col("_first"), "e-mail taken by another sign-up"),
    )
    return (
        keyed.join(taken.withColumn("_taken", F.lit(True)), "_email", "left")
        .join(fine, "_email", "left")
        .select(*signups.columns, reason.alias("reason"))
    )
