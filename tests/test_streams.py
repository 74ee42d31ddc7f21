"""Streaming jobs under hostile arrival: the table arrives as several files in reverse order of
its key (every later file holds older rows) with replayed copies, consumed one file per
micro-batch, with a stop and restart before the last file. The final result must equal the
batch answer over the whole table, and a rerun with nothing new must change nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import duck_rows, same_rows, spark_rows
from conftest import duck_over
from shopkeep.plans import reference_sql
from shopkeep.sources.tables import scan_table
from shopkeep.streaming import jobs as streams


def _split(folder: str, table: str, order_key: str, target: str, parts: int = 3) -> list[tuple[str, pa.Table]]:
    """Cut `table` into `parts` chunks, newest rows first, with replays of some first-chunk rows
    added to the last; returns (file path, chunk) pairs in arrival order, none written yet."""
    data = pq.read_table(f"{folder}/{table}.parquet").sort_by([(order_key, "descending")])
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    replays = chunks[0].slice(0, max(1, chunks[0].num_rows // 10))
    chunks[-1] = pa.concat_tables([chunks[-1], replays])
    return [(os.path.join(target, f"{table}-{i + 1}.parquet"), chunk) for i, chunk in enumerate(chunks)]


CASES = {
    "primary_address": ("address_changes", "change_seq", reference_sql.ADDRESS_BOOK,
                        lambda spark, src, tiny, st, mf: streams.stream_primary_address(spark, src, st, mf)),
    "catalog_upsert": ("product_updates", "change_seq", reference_sql.CATALOG_AFTER_CHANGES,
                       lambda spark, src, tiny, st, mf: streams.stream_catalog_upsert(spark, src, scan_table(spark, tiny, "products"), st, mf)),
    "price_history": ("product_updates", "change_seq", reference_sql.PRICE_HISTORY,
                      lambda spark, src, tiny, st, mf: streams.stream_price_history(spark, src, scan_table(spark, tiny, "products"), st, mf)),
    "request_sessions": ("baskets", "requested_at", reference_sql.REQUEST_SESSIONS,
                         lambda spark, src, tiny, st, mf: streams.stream_request_sessions(spark, src, st, mf)),
    "dedupe_baskets": ("baskets", "requested_at", reference_sql.DISTINCT_REQUESTS,
                       lambda spark, src, tiny, st, mf: streams.stream_dedupe_baskets(spark, src, st, mf)),
    "hourly_requests": ("baskets", "requested_at", reference_sql.HOURLY_REQUESTS,
                        lambda spark, src, tiny, st, mf: streams.stream_hourly_requests(spark, src, st, mf)),
    "best_sellers": ("order_lines", "order_id", reference_sql.RUNNING_BEST_SELLERS,
                     lambda spark, src, tiny, st, mf: streams.stream_best_sellers(spark, src, scan_table(spark, tiny, "products"), st, mf)),
    "order_intake": ("baskets", "requested_at", reference_sql.INTAKE_CODES,
                     lambda spark, src, tiny, st, mf: streams.stream_order_intake(
                         spark, src, scan_table(spark, tiny, "customers"), scan_table(spark, tiny, "products"),
                         scan_table(spark, tiny, "characteristics"), scan_table(spark, tiny, "product_characteristics"), st, mf)["outcomes"]),
    "status_board": ("order_status_changes", "change_seq", reference_sql.STATUS_BOARD,
                     lambda spark, src, tiny, st, mf: streams.stream_status_board(spark, src, scan_table(spark, tiny, "shop_orders"), st, mf)),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_split_and_restart_give_the_batch_result(spark, tiny, workdir, case):
    table, order_key, sql, run = CASES[case]
    source, state = os.path.join(workdir, "source"), os.path.join(workdir, "state")
    os.makedirs(source)
    files = _split(tiny, table, order_key, source)
    for path, chunk in files[:-1]:
        pq.write_table(chunk, path)
    run(spark, source, tiny, state, 1)  # first files, one micro-batch each, then stop
    path, chunk = files[-1]
    pq.write_table(chunk, path)
    result = run(spark, source, tiny, state, 1)  # restart: only the new file is read

    con = duck_over(tiny)
    con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}-*.parquet')")
    columns, expected = duck_rows(con, sql)
    assert same_rows(spark_rows(result, columns), expected)

    again = run(spark, source, tiny, state, 1)  # nothing new: nothing changes
    assert same_rows(spark_rows(again, columns), expected)
