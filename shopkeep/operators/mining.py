"""Approximate and mining reports: heavy hitters, quantiles, distinct buyers, sampling and
frequent product sets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import status_key, uniform
from shopkeep.functions.shipping import ship_package
from shopkeep.operators.reports import order_totals
from shopkeep.sources.snapshots import work_root


def distinct_buyers_per_product(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct customers per product over stored orders (lines matched by exact order id).

    The count is exact: (product, customer) pairs are de-duplicated on both sides of one
    shuffle keyed by the pair, so a hot product spreads over all tasks, then counted per
    product with map-side partial counts. A per-product sketch would have to ship one register
    array per product per task, which at 16k registers outweighs the pairs themselves unless
    a product has tens of thousands of buyers per task."""
    pairs = (
        order_lines.select("order_id", "product_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .select("product_id", "customer_id")
        .distinct()
    )
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_buyers"))


def _misra_gries(k: int):
    """Per-partition weighted Misra-Gries summary with at most k counters.

    Each counter under-estimates its product's units by at most (partition units)/(k+1), so
    summing the summaries of all partitions under-estimates by at most U/(k+1) overall."""

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            pdf = pdf[pdf["quantity"] > 0]
            if pdf.empty:
                continue
            total += int(pdf["quantity"].sum())
            counters = counters.add(pdf.groupby("product_id")["quantity"].sum().astype("int64"), fill_value=0)
            if len(counters) > k:
                cut = np.partition(counters.to_numpy(), len(counters) - (k + 1))[len(counters) - (k + 1)]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame(
            {
                "product_id": counters.index.astype("int64"),
                "units": counters.to_numpy().astype("int64"),
                "is_total": False,
            }
        )
        yield pd.concat(
            [out, pd.DataFrame({"product_id": [-1], "units": [total], "is_total": [True]})],
            ignore_index=True,
        ).astype({"product_id": "int64", "units": "int64", "is_total": "bool"})

    return summarise


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products holding at least `share` of all units sold (lines with quantity > 0), with
    estimated units that are at most `error` x U too low, using k counters per task.

    Every product at or above the share is returned; returned products hold at least
    (share - error) of the units."""
    spark = order_lines.sparkSession
    work_root(spark)
    ship_package(spark)
    k = int(math.ceil(2.0 / error))
    summaries = (
        order_lines.filter(F.col("quantity") > 0)
        .select("product_id", "quantity")
        .mapInPandas(_misra_gries(k), "product_id long, units long, is_total boolean")
        .checkpoint(eager=True)
    )
    total = summaries.filter("is_total").agg(F.sum("units")).first()[0] or 0
    if total == 0:
        return summaries.filter(F.lit(False)).select(
            "product_id", F.lit(0.0).alias("est_units"), F.lit(0.0).alias("share")
        )
    threshold = (share - error / 2.0) * total
    est = summaries.filter(~F.col("is_total")).groupBy("product_id").agg(F.sum("units").cast("double").alias("est_units"))
    return est.filter(F.col("est_units") >= F.lit(threshold)).select(
        "product_id", "est_units", (F.col("est_units") / F.lit(float(total))).alias("share")
    )


def order_value_quantiles(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile order value per normalised status, rank error at most
    1/accuracy (Greenwald-Khanna sketches merged across tasks)."""
    totals = order_totals(orders, order_lines, products)
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy(status_key().alias("status"))
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
        .select(
            "status",
            "order_count",
            *[F.col("_q")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
    )


def stratified_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order kept with probability `fraction`, decided by a seeded hash of its id (so the
    same seed and input give the same rows however the data is split); a status group where no
    order was kept keeps its order with the smallest hash."""
    u = uniform(seed, "order_id")
    keyed = orders.withColumn("_u", u)
    kept = keyed.filter(F.col("_u") < F.lit(fraction))
    fallback = (
        keyed.groupBy(status_key().alias("_g"))
        .agg(F.count_if(F.col("_u") < F.lit(fraction)).alias("_k"), F.min_by("order_id", "_u").alias("order_id"))
        .filter(F.col("_k") == 0)
        .select("order_id")
    )
    rescued = keyed.join(fallback, "order_id", "left_semi")
    return kept.unionByName(rescued).select(*orders.columns)


def transactions(order_lines: DataFrame) -> DataFrame:
    """One row per order id in the lines with its distinct product ids."""
    return (
        order_lines.select("order_id", "product_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.collect_list("product_id").alias("items"))
    )


def min_order_count(n: int, relative: float = 0.0001, floor: int = 2) -> int:
    return max(floor, int(math.ceil(relative * n - 1e-9)))


def _fp_growth(order_lines: DataFrame, relative: float, floor: int, min_confidence: float = 0.05):
    from pyspark.ml.fpm import FPGrowth

    tx = transactions(order_lines)
    n = tx.count()
    threshold = min_order_count(n, relative, floor)
    support = (threshold - 0.5) / max(n, 1)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(tx)
    return model, n, threshold


def frequent_itemsets(order_lines: DataFrame, relative: float = 0.0001, floor: int = 2) -> DataFrame:
    """Every product set held together by at least max(floor, relative x N) orders (N = orders
    with lines), found with Spark's parallel FP-growth (no pair enumeration)."""
    model, _, threshold = _fp_growth(order_lines, relative, floor)
    return model.freqItemsets.filter(F.col("freq") >= threshold).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("order_count"),
    )


def association_rules(
    order_lines: DataFrame, relative: float = 0.0001, floor: int = 2, min_confidence: float = 0.05
) -> DataFrame:
    """Rules 'orders holding A also hold B' for single products A != B with at least
    max(floor, relative x N) shared orders and confidence n_ab / n_a >= min_confidence."""
    model, n, threshold = _fp_growth(order_lines, relative, floor, min_confidence)
    work_root(order_lines.sparkSession)
    found = model.freqItemsets.filter(F.size("items") <= 2).checkpoint()  # mined once, read three times
    singles = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("product_id"), F.col("freq").alias("n"))
    both = F.array(F.struct(F.col("items")[0].alias("a"), F.col("items")[1].alias("b")), F.struct(F.col("items")[1].alias("a"), F.col("items")[0].alias("b")))
    pairs = found.filter(F.size("items") == 2).select(F.explode(both).alias("p"), F.col("freq").alias("pair_orders"))
    joined = (
        pairs.select(F.col("p.a").alias("antecedent"), F.col("p.b").alias("consequent"), "pair_orders")
        .join(singles.withColumnRenamed("product_id", "antecedent").withColumnRenamed("n", "n_a"), "antecedent")
        .join(singles.withColumnRenamed("product_id", "consequent").withColumnRenamed("n", "n_b"), "consequent")
        .filter(F.col("pair_orders") >= threshold)
    )
    conf = F.col("pair_orders") / F.col("n_a")
    return joined.filter(conf >= F.lit(min_confidence)).select(
        "antecedent",
        "consequent",
        F.col("pair_orders").cast("long"),
        (F.col("pair_orders") / F.lit(float(n))).alias("support"),
        conf.alias("confidence"),
        (conf * F.lit(float(n)) / F.col("n_b")).alias("lift"),
    )
