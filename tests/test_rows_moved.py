"""What jobs move between machines to compare and join rows, and that the results stay exact."""

from __future__ import annotations

import re

from plan_text import large_tables, plan_text
from pyspark.sql import functions as F

from shopkeep.functions.columns import packed_id, unpacked_id
from shopkeep.operators import reports
from shopkeep.plans import jobs, queries
from shopkeep.sources.snapshots import read_published

UUID = "57c4c900-ddeb-4188-8a2f-e74b53f61758"


def test_packed_ids_stay_different_and_come_back(spark):
    ids = [UUID, UUID.upper(), UUID + "\n", UUID.replace("-", ""), "sixteen letters!", "é", "", None]
    packed = packed_id("id")
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed.alias("p"), unpacked_id(packed).alias("back"))
    found = rows.collect()
    assert [r.back for r in found] == ids
    assert len({r.p and bytes(r.p) for r in found}) == len(ids)
    assert len(found[0].p) == 16


def test_lines_leave_their_order_ids_behind_before_they_meet_prices(spark, tiny):
    with large_tables(spark):
        plan = plan_text(queries.monthly_revenue_by_status(spark, tiny)).splitlines()
    moved = [plan[i + 1] for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(product_id", line)]
    assert moved and not any("order_id" in line or "_order" in line for line in moved), moved


def test_nightly_reports_agree_with_the_single_reports(spark, tiny, workdir):
    steps = {r.output: r for r in queries.nightly_refresh(spark, tiny, workdir).collect()}
    clean = jobs.clean_tables(spark, f"{workdir}/load")
    catalog = read_published(spark, f"{workdir}/catalog", "catalog")
    orders = clean["shop_orders"].unionByName(read_published(spark, f"{workdir}/intake", "orders"))
    lines = clean["order_lines"].unionByName(read_published(spark, f"{workdir}/intake", "order_lines"))

    profit = read_published(spark, f"{workdir}/reports", "period_profit").collect()
    assert profit == reports.period_profit(orders, lines, catalog, "2024-01-01", "2024-12-31").collect()
    assert profit[0].profit is not None

    month, status = F.trunc("order_date", "month").alias("month"), F.lower(F.rtrim("order_status")).alias("status_key")
    totals = reports.order_totals(orders, lines, catalog).groupBy(month, status).agg(
        F.count("*").alias("order_count"), *[F.sum(c).alias(c) for c in ("line_count", "units", "revenue")]
    )
    monthly = read_published(spark, f"{workdir}/reports", "monthly_revenue_by_status")
    assert sorted(map(tuple, monthly.collect()), key=str) == sorted(map(tuple, totals.collect()), key=str)
    assert steps["monthly_revenue_by_status"].row_count == monthly.count()
