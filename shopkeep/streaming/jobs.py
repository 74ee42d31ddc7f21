"""Streaming jobs: the shop's write-time rules and running reports as Structured Streaming
queries. Each takes the folder the table files arrive in (`source_dir`) and a folder of its
own (`state_dir`) for checkpoints and sinks, runs until the arrived files are consumed, and
returns the current result read from its sink. Calling it again with the same `state_dir`
resumes: rows already processed are neither lost nor counted twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.columns import canonical_status, status_key, wall_micros, wall_time
from shopkeep.operators import changes, intake, statuses
from shopkeep.sources.schema import MONEY, SCHEMAS
from shopkeep.sources.snapshots import finished_runs, read_all_runs, read_published, work_root
from shopkeep.sources.tables import read_stream
from shopkeep.streaming.common import (
    NO_TIMEOUT,
    add_up,
    latest,
    latest_settings,
    partial_latest,
    partial_latest_rows,
    partial_sums,
    read_sink,
    run_and_append,
    run_and_publish,
    run_to_end,
    sums_view,
)

SESSION_GAP_US = 30 * 60 * 1_000_000
HOUR_US = 3_600_000_000


def _paths(state_dir: str, name: str) -> tuple[str, str]:
    return f"{state_dir}/{name}", f"{state_dir}/_checkpoints/{name}"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# --------------------------------------------------------------------------- requests


def stream_dedupe_baskets(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Pass each order request on once: seen request ids live in the checkpointed state of a
    streaming de-duplication, so replays are dropped however far apart they arrive."""
    sink, ck = _paths(state_dir, "requests")
    run_to_end(read_stream(spark, source_dir, "baskets", max_files).dropDuplicates(["request_id"]), sink, ck)
    return read_sink(spark, sink, SCHEMAS["baskets"])


def stream_blocked_request_alerts(
    spark: SparkSession, source_dir: str, customers: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """One alert per request from a customer flagged blocked; replays raise no second alert."""
    blocked = customers.filter(F.col("is_blocked") == F.lit(True)).select("customer_id")
    alerts = (
        read_stream(spark, source_dir, "baskets", max_files)
        .dropDuplicates(["request_id"])
        .join(blocked, "customer_id", "left_semi")
        .select("request_id", "customer_id", "requested_at")
    )
    sink, ck = _paths(state_dir, "alerts")
    run_to_end(alerts, sink, ck)
    return read_sink(spark, sink, _schema("request_id bigint, customer_id bigint, requested_at timestamp_ntz"))


def _units_of_lines():
    return F.aggregate("lines", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["quantity"].cast("long"), F.lit(0).cast("long")))


def stream_hourly_requests(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Requests, basket lines and units per hour of request time. Late rows update hours
    already emitted: each change of an hour's totals is appended as a new version."""
    rows = (
        read_stream(spark, source_dir, "baskets", max_files)
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            wall_time(F.floor(wall_micros("requested_at") / HOUR_US) * HOUR_US).alias("hour_start"),
            F.lit(1).cast("long").alias("requests"),
            F.size("lines").cast("long").alias("lines"),
            _units_of_lines().alias("units"),
        )
    )
    cols = ["requests", "lines", "units"]
    totals = partial_sums(rows, ["hour_start"], cols)
    sink, ck = _paths(state_dir, "hourly")
    run_to_end(totals, sink, ck)
    return sums_view(spark, sink, totals.schema, ["hour_start"], cols)


SLOT_MINUTES = 15
WINDOW_SLOTS = 4  # one-hour windows sliding every 15 minutes span four slots


def stream_product_demand_windows(
    spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Lines and units per product in one-hour windows sliding every 15 minutes. The stream
    sums per 15-minute slot (every line lands in exactly one slot); a window is the sum of its
    four slots, formed when the result is read, so late rows update every window they touch."""
    lines = (
        read_stream(spark, source_dir, "baskets", max_files)
        .dropDuplicates(["request_id"])
        .select("requested_at", F.explode("lines").alias("line"))
        .filter(F.col("line.product_id").isNotNull() & F.col("line.quantity").isNotNull())
        .select(
            F.window("requested_at", f"{SLOT_MINUTES} minutes").getField("start").cast("timestamp_ntz").alias("slot_start"),
            F.col("line.product_id").alias("product_id"),
            F.lit(1).cast("long").alias("lines"),
            F.col("line.quantity").cast("long").alias("units"),
        )
    )
    keys, cols = ["slot_start", "product_id"], ["lines", "units"]
    totals = partial_sums(lines, keys, cols)
    sink, ck = _paths(state_dir, "slots")
    run_to_end(totals, sink, ck)
    slots = sums_view(spark, sink, totals.schema, keys, cols)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(SLOT_MINUTES))
    windows = slots.select(
        F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SLOTS - 1))).alias("back"), "slot_start", "product_id", *cols
    ).withColumn("window_start", F.col("slot_start") - step * F.col("back"))
    return windows.groupBy("window_start", "product_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in cols]
    ).select(
        "window_start",
        (F.col("window_start") + step * F.lit(WINDOW_SLOTS)).alias("window_end"),
        "product_id",
        *cols,
    )


SESSION_OUT = (
    "kind string, customer_id long, request_id long, start_us long, last_us long, requests long, "
    "units long, version long"
)
# Row kinds in the session sink:
#   request  a request as it arrived (start_us = its time), landed for recomputation
#   session  a new version of the session starting at start_us
#   late     the customer sent a request older than its open session


SESSION_GROUPS = 1024  # groups of customers that share a state; a checkpoint depends on their number
OPEN = ["customer_id", "start_us", "last_us", "requests", "units"]


def _sessions(key, batches, state):
    """State function per group of customers: the open session of each (start, last request, requests,
    units) and a version that counts the micro-batches. Requests at or after the open session's start
    extend it or start the next one; an older request marks the customer late, and the view
    recomputes that customer's sessions from its landed requests."""
    parts = [pdf for pdf in batches if not pdf.empty]
    if not parts:
        return
    new = pd.concat(parts, ignore_index=True).astype("int64").rename(columns={"t_us": "start_us"})
    new = new.assign(last_us=new["start_us"], requests=1)
    version, held = state.get if state.exists else (0, b"")
    before = pd.DataFrame(np.frombuffer(held, np.int64).reshape(-1, len(OPEN)), columns=OPEN)
    active = before["customer_id"].isin(new["customer_id"])
    begun = new["customer_id"].map(before.set_index("customer_id")["start_us"])
    late = begun.notna() & (new["start_us"] < begun.fillna(0).astype("int64"))

    rows = pd.concat([before[active], new.loc[~late, OPEN]], ignore_index=True)
    rows = rows.sort_values(["customer_id", "start_us"], kind="stable", ignore_index=True)
    reached = rows.groupby("customer_id")["last_us"].cummax()
    follows = rows["customer_id"].eq(rows["customer_id"].shift()) & (rows["start_us"] - reached.shift(fill_value=0) < SESSION_GAP_US)
    sessions = rows.groupby((~follows).cumsum()).agg(
        {"customer_id": "first", "start_us": "first", "last_us": "max", "requests": "sum", "units": "sum"}
    )
    still_open = pd.concat([before[~active], sessions.drop_duplicates("customer_id", keep="last")])
    state.update((version + 1, still_open[OPEN].to_numpy(np.int64).tobytes()))

    yield _session_rows("request", new)
    yield _session_rows("session", sessions.assign(version=version + 1))
    if late.any():
        yield _session_rows("late", new.loc[late, ["customer_id"]].drop_duplicates())


def _session_rows(kind: str, rows: pd.DataFrame) -> pd.DataFrame:
    columns = ["customer_id", "request_id", "start_us", "last_us", "requests", "units", "version"]
    out = rows.reindex(columns=columns).astype("Int64")
    out.insert(0, "kind", kind)
    return out


def stream_request_sessions(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Per customer, sessions of requests less than 30 minutes apart, kept current as baskets
    arrive; replays are dropped by a streaming de-duplication on request_id."""
    reqs = (
        read_stream(spark, source_dir, "baskets", max_files)
        .dropDuplicates(["request_id"])
        .filter(F.col("customer_id").isNotNull())
        .select(
            "customer_id",
            "request_id",
            wall_micros("requested_at").alias("t_us"),
            _units_of_lines().alias("units"),
        )
    )
    groups = reqs.withColumn("customers", F.pmod(F.hash("customer_id"), F.lit(SESSION_GROUPS))).groupBy("customers")
    sessions = groups.applyInPandasWithState(
        _sessions, SESSION_OUT, "version long, open binary", "append", NO_TIMEOUT
    )
    sink, ck = _paths(state_dir, "sessions")
    run_to_end(sessions, sink, ck)
    return sessions_view(spark, sink)


def sessions_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current sessions: the latest version of each streamed session of customers that never
    sent a late request, and for the others the batch sessionization of their landed requests."""
    rows = read_sink(spark, sink, _schema(SESSION_OUT))
    late = rows.filter(F.col("kind") == "late").select("customer_id").distinct()
    cols = ["customer_id", "start_us", "last_us", "requests", "units"]
    streamed = latest(
        rows.filter(F.col("kind") == "session").join(late, "customer_id", "left_anti"), ["customer_id", "start_us"]
    ).select(*cols)
    landed = rows.filter(F.col("kind") == "request").join(late, "customer_id", "left_semi").select(
        "customer_id", "request_id", F.col("start_us").alias("t_us"), "units"
    )
    current = streamed.unionByName(intake.request_sessions(landed, SESSION_GAP_US).select(*cols))
    return current.select(
        "customer_id",
        wall_time("start_us").alias("session_start"),
        wall_time("last_us").alias("last_request_at"),
        "requests",
        "units",
    )


# --------------------------------------------------------------------------- orders


def stream_best_sellers(
    spark: SparkSession, source_dir: str, products: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Running units and lines per catalogue product as order lines arrive (lines are a bag:
    identical lines all count), published after every micro-batch."""
    lines = (
        read_stream(spark, source_dir, "order_lines", max_files)
        .filter(F.col("product_id").isNotNull())
        .select(
            "order_id",
            "product_id",
            F.col("quantity").cast("long").alias("total_quantity"),
            F.lit(1).cast("long").alias("line_count"),
        )
    )
    cols = ["total_quantity", "line_count"]
    names = products.select("product_id", "product_name")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.join(names, "product_id").select("product_id", "product_name", "total_quantity", "line_count")

    folder = run_and_publish(
        partial_sums(lines, ["product_id"], cols),
        state_dir,
        "best_sellers",
        merge=lambda rows: add_up(rows, ["product_id"], cols),
        tables={"best_sellers": ranked},
    )
    return read_published(spark, folder, "best_sellers")


def stream_active_customers(
    spark: SparkSession, source_dir: str, customers: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Unblocked customers with at least one order and their running order count."""
    orders = (
        read_stream(spark, source_dir, "shop_orders", max_files)
        .filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", F.lit(1).cast("long").alias("order_count"))
    )
    counts = partial_sums(orders, ["customer_id"], ["order_count"])
    sink, ck = _paths(state_dir, "active_customers")
    run_to_end(counts, sink, ck)
    current = sums_view(spark, sink, counts.schema, ["customer_id"], ["order_count"])
    return customers.filter(F.col("is_blocked") == F.lit(False)).join(current, "customer_id").select(
        "customer_id", "first_name", "last_name", "email", "order_count"
    )


def stream_order_ingest(
    spark: SparkSession, source_dir: str, customers: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Land order headers with canonical statuses, each order id once, partitioned by month;
    rows with a missing or invalid status or an unknown customer go to a quarantine."""
    known = customers.select("customer_id", F.lit(True).alias("_known_customer"))
    orders = (
        read_stream(spark, source_dir, "shop_orders", max_files)
        .join(known, "customer_id", "left")
        .withColumn("_status", canonical_status("order_status"))
        .withColumn(
            "rule",
            F.when(F.col("order_status").isNull(), F.lit("status missing"))
            .when(F.col("_status").isNull(), F.lit("status not allowed"))
            .when(F.col("_known_customer").isNull(), F.lit("unknown customer")),
        )
    )
    good = (
        orders.filter(F.col("rule").isNull())
        .dropDuplicates(["order_id"])
        .select(
            "order_id",
            "customer_id",
            "order_date",
            F.col("_status").alias("order_status"),
            F.date_format("order_date", "yyyy-MM").alias("order_month"),
        )
    )
    bad = orders.filter(F.col("rule").isNotNull()).select("order_id", "customer_id", "order_date", "order_status", "rule")
    sink, ck = _paths(state_dir, "orders")
    qsink, qck = _paths(state_dir, "quarantine")
    run_to_end(good, sink, ck, partition_by=["order_month"])
    run_to_end(bad, qsink, qck)
    return read_sink(spark, sink, good.schema).select("order_id", "customer_id", "order_date", "order_status")


# --------------------------------------------------------------------------- addresses


def stream_primary_address(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the address book current: each micro-batch appends, per partition, each address's
    latest change and each customer's latest promotion (one query, so both commit together), and a
    whole book is published from the highest change_seq of each. So it holds at most one primary
    per customer after every micro-batch. Latest-by-seq merges in any order, so late and replayed
    changes need no state."""
    changes = read_stream(spark, source_dir, "address_changes", max_files)
    cols = ["change_seq", "customer_id", "line1", "line2", "city", "country", "zipcode", "is_primary"]
    by_address = changes.select(F.lit("a").alias("kind"), F.col("address_id").alias("key_id"), *cols)
    by_customer = changes.filter(F.col("is_primary")).select(F.lit("c").alias("kind"), F.col("customer_id").alias("key_id"), *cols)
    folder = run_and_publish(
        partial_latest_rows(by_address.unionByName(by_customer), ["kind", "key_id"], "change_seq"),
        state_dir,
        "address_book",
        merge=lambda rows: latest(rows, ["kind", "key_id"], version="change_seq"),
        tables={"address_book": _address_book},
    )
    return read_published(spark, folder, "address_book")


def _address_book(rows: DataFrame) -> DataFrame:
    book = rows.filter(F.col("kind") == "a")
    winners = rows.filter(F.col("kind") == "c").select(F.col("key_id").alias("customer_id"), F.col("change_seq").alias("winning_seq"))
    return book.join(winners, "customer_id", "left").select(
        F.col("key_id").alias("address_id"),
        "customer_id",
        "line1",
        "line2",
        "city",
        "country",
        "zipcode",
        F.coalesce(F.col("is_primary") & (F.col("change_seq") == F.col("winning_seq")), F.lit(False)).alias("is_primary"),
        F.col("change_seq").alias("last_change_seq"),
    )


# --------------------------------------------------------------------------- order statuses


def stream_status_board(
    spark: SparkSession, source_dir: str, orders: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Keep the number of orders in each status current as status changes arrive. Each micro-batch
    appends, per partition, the latest change of each order; a whole board is published from the
    highest change_seq of each order and the status it was stored with."""
    moves = statuses.allowed_changes(read_stream(spark, source_dir, "order_status_changes", max_files))

    def board(rows: DataFrame) -> DataFrame:
        moved = rows.select("order_id", F.col("order_status").alias("_status"), F.lit(True).alias("_moved"))
        status = F.when(F.col("_moved"), F.col("_status")).otherwise(F.col("order_status"))
        current = orders.select("order_id", "order_status").join(moved, "order_id", "left")
        return current.groupBy(status_key(status).alias("status_key")).agg(F.count("*").alias("order_count"))

    folder = run_and_publish(
        partial_latest_rows(moves.select("order_id", "change_seq", "order_status"), ["order_id"], "change_seq"),
        state_dir,
        "status_board",
        merge=lambda rows: latest(rows, ["order_id"], version="change_seq"),
        tables={"status_board": board},
    )
    return read_published(spark, folder, "status_board")


# --------------------------------------------------------------------------- catalogue


CATALOG_VALUES = ["product_name", "shipping_price", "selling_price"]


def stream_catalog_upsert(
    spark: SparkSession, source_dir: str, products: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Merge the product change feed into the catalogue as it arrives: each micro-batch
    appends, per partition, each product's highest-change_seq setting of every column, and a new
    catalogue is published from the highest of all, so a late change never overwrites a newer value
    and replays change nothing. Skipped changes (unknown product, over-long name, price outside
    decimal(10,2)) are written aside with the reason."""
    # settings of unknown products find no row in the catalogue, so only the skipped changes need a join
    valid = changes.valid_settings(read_stream(spark, source_dir, "product_updates", max_files)).filter(
        F.col("product_id").isNotNull()
    )
    known = products.select("product_id", F.lit(True).alias("_known"))
    feed = read_stream(spark, source_dir, "product_updates", max_files).join(known, "product_id", "left")
    reason = changes.skip_reason(F.col("_known")).alias("reason")
    skipped = feed.select("*", reason).filter(F.col("reason") != "").select(*SCHEMAS["product_updates"].fieldNames(), "reason")
    ssink, sck = _paths(state_dir, "skipped_changes")
    folder = run_and_publish(
        partial_latest(valid, "product_id", "change_seq", CATALOG_VALUES),
        state_dir,
        "catalog",
        merge=lambda rows: latest_settings(rows, "product_id", CATALOG_VALUES),
        tables={"catalog": lambda rows: _catalog(products, rows)},
    )
    run_to_end(skipped, ssink, sck)
    return read_published(spark, folder, "catalog", schema=products.schema)


def _catalog(products: DataFrame, settings: DataFrame) -> DataFrame:
    current = settings.select("product_id", *[F.col(v).alias(f"_{v}") for v in CATALOG_VALUES])
    return products.join(current, "product_id", "left").select(
        "product_id",
        F.coalesce("_product_name", "product_name").alias("product_name"),
        F.coalesce("_shipping_price", "shipping_price").cast(MONEY).alias("shipping_price"),
        F.coalesce("_selling_price", "selling_price").cast(MONEY).alias("selling_price"),
        "category_id",
    )


HISTORY_TABLES = {
    "changes": SCHEMAS["product_updates"],
    "images": "change_seq long, product_id long, price_date timestamp_ntz, shipping_price decimal(10,2), "
    "selling_price decimal(10,2), altered boolean, version int",
}


def stream_price_history(
    spark: SparkSession, source_dir: str, products: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Extend the price history (old cost and selling price, stamped with the change time) as product
    changes arrive; returns it. Also keeps the catalogue current, see `stream_catalog_upsert`.

    After each micro-batch the batch rules look at the products it names, with all changes of theirs that
    arrived before. What they say of the new changes, and of those that come after the first new one in
    sequence, is added as a new version, which replaces earlier ones. So a late change corrects what it
    alters, a replay changes nothing, and no state is kept per product."""

    def extend(new: DataFrame, folder: str) -> dict[str, DataFrame]:
        touched = new.groupBy("product_id").agg(F.min("change_seq").alias("first_seq"))
        earlier = read_all_runs(spark, folder, "changes", HISTORY_TABLES["changes"])
        known = earlier.join(touched, "product_id", "left_semi").unionByName(new)
        images = changes.product_change_images(products.join(touched, "product_id", "left_semi"), known)
        rows = images.join(touched, "product_id").filter("change_seq >= first_seq").select(
            "change_seq",
            "product_id",
            F.col("changed_at").alias("price_date"),
            F.col("old_shipping_price").alias("shipping_price"),
            F.col("old_selling_price").alias("selling_price"),
            changes.alters_price(images).alias("altered"),
            F.lit(len(finished_runs(spark, folder))).alias("version"),
        )
        return {"changes": new, "images": rows}

    folder = run_and_append(read_stream(spark, source_dir, "product_updates", max_files), state_dir, "price_changes", extend)
    stream_catalog_upsert(spark, source_dir, products, f"{state_dir}/catalog", max_files)
    current = latest(read_all_runs(spark, folder, "images", HISTORY_TABLES["images"]), ["change_seq"])
    return current.filter("altered").drop("altered", "version")


# --------------------------------------------------------------------------- order intake


INTAKE_TABLES = {
    "outcomes": "request_id long, customer_id long, accepted boolean, reason_code int, line_count int, order_id string",
    "orders": "order_id string, customer_id long, order_date timestamp_ntz, order_status string",
    "order_lines": "request_id long, order_id string, product_id long, quantity int",
    "rejections": "request_id long, customer_id long, reason_code int, reason string",
    "new_product_characteristics": "product_id long, characteristic_id long",
}


def stream_order_intake(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    products: DataFrame,
    characteristics: DataFrame,
    product_characteristics: DataFrame,
    state_dir: str,
    max_files: int | None = None,
) -> dict[str, DataFrame]:
    """Order intake as baskets arrive; returns the tables it keeps (see `INTAKE_TABLES`).

    The stream itself only drops replays, by the request ids in its state, and lands the requests. The
    rules of the batch intake then decide each micro-batch, and what it adds to all tables commits at
    once: a stop in between shows all of a micro-batch or nothing. A variant is new when neither the
    catalogue nor an earlier micro-batch has it."""

    def decide(requests: DataFrame, folder: str) -> dict[str, DataFrame]:
        work_root(spark)
        outcomes = intake.request_outcomes(requests, customers, products, characteristics).checkpoint(eager=True)
        name = "new_product_characteristics"
        registered = read_all_runs(spark, folder, name, INTAKE_TABLES[name])
        known = product_characteristics.select("product_id", "characteristic_id").unionByName(registered)
        return {
            "outcomes": intake.intake_report(outcomes),
            "orders": intake.place_orders(outcomes).select("order_id", "customer_id", "order_date", "order_status"),
            "order_lines": intake.placed_order_lines(outcomes, carry=["request_id"]),
            "rejections": intake.reject_orders(outcomes),
            name: intake.register_characteristics(outcomes, known),
        }

    requests = read_stream(spark, source_dir, "baskets", max_files).dropDuplicates(["request_id"])
    folder = run_and_append(requests, state_dir, "requests", decide)
    return {name: read_all_runs(spark, folder, name, schema) for name, schema in INTAKE_TABLES.items()}
