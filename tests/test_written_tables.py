"""Tables that jobs write, read back: headers with their lines, streamed intake after a restart, a
price history that grows; and reads that must fail or must not depend on the session."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopkeep.functions.columns import wall_micros, wall_time
from shopkeep.operators import changes
from shopkeep.plans import jobs, queries
from shopkeep.sources.schema import SCHEMAS, TABLES
from shopkeep.sources.snapshots import finished_runs, last_run, read_all_runs, read_published
from shopkeep.sources.tables import SchemaMismatch, scan_table
from shopkeep.streaming import jobs as streams
from shopkeep.streaming.common import BATCH, unfolded_rows


def test_every_file_of_a_table_must_have_the_declared_columns(spark, tiny, workdir):
    folder = f"{workdir}/shop_orders.parquet"
    orders = scan_table(spark, tiny, "shop_orders")
    orders.repartition(3).write.parquet(folder)
    assert scan_table(spark, workdir, "shop_orders").count() == orders.count()
    orders.drop("order_status").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="missing order_status"):
        scan_table(spark, workdir, "shop_orders")


def test_bulk_load_splits_every_table_into_clean_and_quarantined_rows(spark, tiny, workdir):
    summary = {r.table_name: r for r in queries.shop_bulk_load(spark, tiny, workdir).collect()}
    clean = jobs.clean_tables(spark, workdir)
    assert set(summary) == set(clean) == set(TABLES)
    for name, r in summary.items():
        raw = scan_table(spark, tiny, name)
        bad = jobs.quarantined_rows(spark, workdir, name)
        assert (clean[name].count(), bad.count()) == (r.rows_kept, r.rows_quarantined), name
        assert r.rows_read == raw.count() == r.rows_kept + r.rows_quarantined + r.duplicates_dropped, name
        assert bad.filter((F.size("rules") == 0) | (F.col("table_name") != name)).isEmpty(), name
        stored = clean[name].unionByName(bad.select(*raw.columns))
        assert stored.exceptAll(raw).isEmpty(), name
    assert summary["shop_orders"].rows_quarantined > 0


def test_late_changes_go_to_a_table_of_their_own(spark, tiny, workdir):
    """The newest changes arrive in the first file, so all older ones of the same products are late."""
    updates = pq.read_table(f"{tiny}/product_updates.parquet").sort_by("change_seq")
    half = updates.num_rows // 2
    os.makedirs(f"{workdir}/product_updates.parquet")
    for number, part in enumerate([updates.slice(half), updates.slice(0, half)]):
        path = f"{workdir}/product_updates.parquet/b{1 - number}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + number,) * 2)
    newest, late = {}, set()
    for part in (updates.slice(half), updates.slice(0, half)):
        for r in part.to_pylist():
            if newest.get(r["product_id"], 0) > r["change_seq"]:
                late.add(r["change_seq"])
            newest[r["product_id"]] = max(newest.get(r["product_id"], 0), r["change_seq"])
    replayed = {r["change_seq"] for r in updates.slice(half).to_pylist()}
    diverted = queries.late_change_detection(spark, workdir, f"{workdir}/out")
    assert {r.change_seq for r in diverted.collect()} == late - replayed != set()
    stored = read_published(spark, f"{workdir}/out", "changes")
    assert stored.count() == len(set(updates["change_seq"].to_pylist()))


def test_placed_orders_come_with_their_lines(spark, tiny, workdir):
    headers = queries.place_orders(spark, tiny, f"{workdir}/placed")
    lines = read_published(spark, f"{workdir}/placed", "order_lines")
    counted = {r.order_id: (r.n, r.units) for r in lines.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("quantity").alias("units")).collect()}
    for h in headers.collect():
        assert counted.pop(h.order_id, (0, 0)) == (h.line_count, h.total_units)
    assert not counted


def test_streamed_intake_tables_hold_everything_once_after_a_restart(spark, tiny, workdir):
    source, state = f"{workdir}/source", f"{workdir}/state"
    os.makedirs(source)
    baskets = pq.read_table(f"{tiny}/baskets.parquet")
    tables = [scan_table(spark, tiny, n) for n in ("customers", "products", "characteristics", "product_characteristics")]
    pq.write_table(baskets.slice(0, 100), f"{source}/baskets-1.parquet")
    early = streams.stream_order_intake(spark, source, *tables, state)["orders"]
    n_early = early.count()
    pq.write_table(baskets.slice(50), f"{source}/baskets-2.parquet")  # half of the first file again
    streamed = streams.stream_order_intake(spark, source, *tables, state)
    assert early.count() == n_early

    jobs.take_orders(spark, scan_table(spark, tiny, "baskets"), *tables, f"{workdir}/batch")
    for name, columns in {
        "orders": ["order_id", "customer_id", "order_date", "order_status"],
        "order_lines": ["order_id", "product_id", "quantity"],
        "rejections": ["request_id", "customer_id", "reason_code"],
        "new_product_characteristics": ["product_id", "characteristic_id"],
    }.items():
        found, batch = streamed[name].select(*columns), read_published(spark, f"{workdir}/batch", name).select(*columns)
        assert found.exceptAll(batch).isEmpty() and batch.exceptAll(found).isEmpty(), name


def test_price_history_grows_over_refreshes(spark, tiny, workdir):
    products, updates = scan_table(spark, tiny, "products"), scan_table(spark, tiny, "product_updates")
    middle = updates.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    folder = f"{workdir}/catalog"
    first = jobs.refresh_catalog(spark, products, updates.filter(F.col("change_seq") <= middle), folder)
    jobs.refresh_catalog(spark, first, updates.filter(F.col("change_seq") > middle), folder)
    history = read_published(spark, folder, "price_history")
    whole = changes.capture_price_history(changes.product_change_images(products, updates))
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, whole.collect()))


def test_monthly_refreshes_start_from_the_last_and_are_never_repeated(spark, tiny, workdir):
    products, updates = scan_table(spark, tiny, "products"), scan_table(spark, tiny, "product_updates")
    early = updates.filter(F.month("changed_at") <= 2)
    first = jobs.refresh_catalog_by_month(spark, products, early, workdir).orderBy("month").collect()
    assert [r.month.month for r in first] == [1, 2]
    finished = finished_runs(spark, workdir)
    later = jobs.refresh_catalog_by_month(spark, products, updates.filter(F.month("changed_at") <= 3), workdir).orderBy("month").collect()
    assert later[:2] == first and len(later) == 3
    assert list(finished_runs(spark, workdir).items())[:2] == list(finished.items())
    history = jobs.monthly_price_history(spark, workdir)
    assert history.count() == later[-1].history_rows_total == history.select("change_seq").distinct().count()


def test_signups_join_the_stored_table_once(spark, workdir):
    """Made-up customers: taken e-mails, missing and over-long names, and a batch sent twice."""
    now = dt.datetime(2025, 1, 1)
    customers = spark.createDataFrame(
        [(1, None, "A", "B", "a@x.example", None), (2, None, "A", "B", "A@X.example ", True)], SCHEMAS["customers"]
    )
    signups = spark.createDataFrame(
        [
            (10, "C", "D", "A@x.example"), (11, "C", None, "c@x.example"), (12, "C" * 56, "D", "c@x.example"),
            (14, "C", "D", "C@x.example"), (13, "C", "D", "c@x.example  "), (15, "E", "F", "e@x.example"),
        ],
        "customer_id long, first_name string, last_name string, email string",
    )
    for _ in range(2):
        table = jobs.import_signups(spark, customers, signups, workdir, "batch 1", now)
        assert {r.customer_id: (r.created_at, r.is_blocked) for r in table.collect()} == {
            1: (None, None), 2: (None, True), 13: (now, False), 15: (now, False)
        }
        assert table.count() == 4
    refused = read_published(spark, workdir, "refused")
    assert {r.customer_id: r.reason for r in refused.collect()} == {
        10: "e-mail taken by a customer", 11: "last_name missing", 12: "first_name longer than 55", 14: "e-mail taken by another sign-up"
    }
    second = jobs.import_signups(spark, customers, signups.filter("customer_id = 15"), workdir, "batch 2", now)
    assert second.count() == 4


def test_inserted_orders_and_addresses_get_their_defaults(spark, workdir):
    now = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([("o1", 1, "Received")], "order_id string, customer_id long, order_status string")
    for run in ("a", "a", "b"):
        stored = jobs.insert_rows(spark, "shop_orders", orders, f"{workdir}/orders", run, now)
    assert [tuple(r) for r in stored.collect()] == [("o1", 1, now, "Received")] * 2
    address = spark.createDataFrame([(5, 1, "x")], "address_id long, customer_id long, line1 string")
    row = jobs.insert_rows(spark, "address_changes", address, f"{workdir}/addresses", "a", now).first()
    assert (row.address_id, row.line1, row.is_primary, row.line2) == (5, "x", False, None)


def test_facts_and_lines_set_aside_are_the_stored_lines(spark, tiny, workdir):
    facts = queries.sales_fact_load(spark, tiny, workdir)
    aside = read_published(spark, workdir, "lines_set_aside")
    lines = scan_table(spark, tiny, "order_lines")
    both = facts.select(*lines.columns).unionByName(aside.select(*lines.columns))
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()
    assert {r.reason for r in aside.select("reason").distinct().collect()} == {"unknown order", "unknown product"}


def test_orders_of_blocked_customers_are_saved_with_a_warning(spark, tiny, workdir):
    placed = queries.place_orders_with_warning(spark, tiny, f"{workdir}/warned")
    accepted = queries.place_orders(spark, tiny, f"{workdir}/placed")
    ids = lambda df: sorted(r.request_id for r in df.select("request_id").collect())
    assert ids(placed.filter("NOT warned")) == ids(accepted) and placed.filter("warned").count() > 0
    lines = read_published(spark, f"{workdir}/warned", "order_lines")
    assert lines.count() == placed.agg(F.sum("line_count")).first()[0]


def test_a_stop_between_tables_shows_none_of_the_micro_batch(spark, tiny, workdir, monkeypatch):
    source, state = f"{workdir}/source", f"{workdir}/state"
    os.makedirs(source)
    baskets = pq.read_table(f"{tiny}/baskets.parquet")
    tables = [scan_table(spark, tiny, n) for n in ("customers", "products", "characteristics", "product_characteristics")]
    pq.write_table(baskets.slice(0, 60), f"{source}/baskets-1.parquet")
    before = {n: t.count() for n, t in streams.stream_order_intake(spark, source, *tables, state).items()}
    pq.write_table(baskets.slice(60), f"{source}/baskets-2.parquet")

    def stop(*_):
        raise RuntimeError("stopped between tables")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(streams.intake, "reject_orders", lambda outcomes: outcomes.select(F.raise_error(F.lit("stopped"))))
        patched.setattr(streams.intake, "register_characteristics", stop)
        streams.stream_order_intake(spark, source, *tables, state)
    folder = f"{state}/requests_tables"
    assert {n: read_all_runs(spark, folder, n, s).count() for n, s in streams.INTAKE_TABLES.items()} == before
    after = streams.stream_order_intake(spark, source, *tables, state)
    assert after["outcomes"].count() == len(set(baskets["request_id"].to_pylist()))
    pairs = after["new_product_characteristics"]
    assert pairs.count() == pairs.distinct().count() > before["new_product_characteristics"]


def test_published_snapshots_spare_readers_the_older_micro_batches(spark, tiny, workdir):
    """After each run one snapshot holds all micro-batches; the next reads none of their files."""
    source, state = f"{workdir}/source", f"{workdir}/state"
    os.makedirs(source)
    feed = pq.read_table(f"{tiny}/order_status_changes.parquet")
    orders = scan_table(spark, tiny, "shop_orders")
    for part in range(3):
        pq.write_table(feed.slice(part * 200, 250), f"{source}/order_status_changes-{part}.parquet")
        board = streams.stream_status_board(spark, source, orders, state)
        assert board.agg(F.sum("order_count")).first()[0] == orders.count()
        assert last_run(spark, f"{state}/status_board_tables") == str(part)
    schema = spark.read.parquet(f"{state}/status_board").schema
    rows = unfolded_rows(spark, f"{state}/status_board", schema, f"{state}/status_board_tables")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert any("PartitionFilters" in line and f"({BATCH}#" in line and "> 2)" in line for line in plan.splitlines()), plan


def test_no_join_gathers_the_changes_of_a_product(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = queries.product_change_images(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_blk" in line for line in joins), plan


def test_clock_times_do_not_depend_on_the_session_zone(spark):
    # 02:30 on this day does not exist in New York
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 5), dt.datetime(2024, 7, 1)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select("t", wall_micros("t").alias("us"), wall_time(wall_micros("t")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        assert r.back == r.t and r.us == (r.t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_merging_merged_accounts_again_joins_none(spark, small, workdir):
    first = queries.merge_customer_accounts(spark, small, f"{workdir}/once")
    assert first.agg(F.sum("account_count")).first()[0] == scan_table(spark, small, "customers").count() > first.count()
    left, orders = (read_published(spark, f"{workdir}/once", name) for name in ("customers", "orders"))
    again = jobs.merge_accounts(spark, left, orders, scan_table(spark, small, "address_changes"), f"{workdir}/twice")
    assert again.filter("account_count > 1").isEmpty()
    assert read_published(spark, f"{workdir}/twice", "retired_accounts").isEmpty()
    assert orders.join(read_published(spark, f"{workdir}/once", "retired_accounts"), "customer_id").isEmpty()


def test_erasing_again_changes_nothing(spark, tiny, workdir):
    orders, baskets = scan_table(spark, tiny, "shop_orders"), scan_table(spark, tiny, "baskets")
    queries.erase_inactive_customers(spark, tiny, out_dir=f"{workdir}/once")
    once = [read_published(spark, f"{workdir}/once", name) for name in ("customers", "address_changes")]
    jobs.erase_customers(spark, *once, orders, baskets, "2022-01-01 00:00:00", f"{workdir}/twice")
    for before, name in zip(once, ("customers", "address_changes")):
        after = read_published(spark, f"{workdir}/twice", name)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
