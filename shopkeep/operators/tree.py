"""The category tree: walks from each category up through parent_id.

A walk stops at a NULL parent (a root), at a parent id that is not a category (missing parent)
or just before re-entering a category it already visited (a cycle). The foreign key allows
cycles, self-parents and dangling parents, and there is no depth limit.

All walks are computed together by pointer doubling: every category holds the first 2^k steps
of its walk, and one join with the walks of the categories those steps lead to doubles them, so
depth D needs about log2(D) joins instead of D. Each round is checkpointed, which keeps the plan
from growing with the number of rounds. Closure, paths, cycle reports and roll-ups all derive
from the same walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import text_key
from shopkeep.sources.snapshots import work_root

OPEN, ROOT, MISSING, CYCLE = "open", "root", "missing_parent", "cycle"


def category_walks(categories: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per category: `walk` (array of category ids from the category upward, itself first),
    `ending` (root, missing_parent or cycle) and `stop_id` (the missing or repeated id)."""
    spark = categories.sparkSession
    work_root(spark)
    nodes = categories.select("category_id", "parent_id")
    exists = categories.select(F.col("category_id").alias("parent_id"), F.lit(True).alias("_parent_exists"))
    state = nodes.join(exists, "parent_id", "left").select(
        "category_id",
        F.array("category_id").alias("walk"),
        F.when(F.col("parent_id").isNull(), F.lit(ROOT))
        .when(F.col("parent_id") == F.col("category_id"), F.lit(CYCLE))
        .when(F.col("_parent_exists").isNull(), F.lit(MISSING))
        .otherwise(F.lit(OPEN))
        .alias("ending"),
        F.col("parent_id").alias("stop_id"),
    )
    state = state.checkpoint(eager=True)
    for _ in range(max_rounds):
        if state.filter(F.col("ending") == OPEN).isEmpty():
            return state
        state = _double(state).checkpoint(eager=True)
    raise RuntimeError("category walks did not finish; the tree is deeper than 2^64")


def _double(state: DataFrame) -> DataFrame:
    done = state.filter(F.col("ending") != OPEN)
    a = state.filter(F.col("ending") == OPEN).alias("a")
    b = state.alias("b")
    joined = a.join(b, F.col("a.stop_id") == F.col("b.category_id"), "inner")
    mine, theirs = F.col("a.walk"), F.col("b.walk")
    # 0-based index of the first element of the continuation already on this walk, or NULL.
    first_repeat = F.array_min(
        F.filter(
            F.transform(theirs, lambda x, i: F.when(F.array_contains(mine, x), i).otherwise(F.lit(-1))),
            lambda i: i >= 0,
        )
    )
    continued = joined.select(
        F.col("a.category_id").alias("category_id"),
        F.when(first_repeat.isNotNull(), F.concat(mine, F.slice(theirs, 1, first_repeat)))
        .otherwise(F.concat(mine, theirs))
        .alias("walk"),
        F.when(first_repeat.isNotNull(), F.lit(CYCLE))
        .when((F.col("b.ending") == OPEN) & F.array_contains(mine, F.col("b.stop_id")), F.lit(CYCLE))
        .otherwise(F.col("b.ending"))
        .alias("ending"),
        F.when(first_repeat.isNotNull(), F.element_at(theirs, first_repeat + 1))
        .otherwise(F.col("b.stop_id"))
        .alias("stop_id"),
    )
    return done.unionByName(continued)


def closure_from_walks(walks: DataFrame) -> DataFrame:
    """Every (ancestor, category) pair met on a walk with the number of links between them."""
    return walks.select("category_id", F.posexplode("walk").alias("depth", "ancestor_id")).select(
        "ancestor_id", "category_id", F.col("depth").cast("int")
    )


def category_closure(categories: DataFrame) -> DataFrame:
    return closure_from_walks(category_walks(categories))


def paths_from_walks(walks: DataFrame) -> DataFrame:
    """Per category: the last category reached (root_id), the links to it, the path of ids from
    root_id down to the category, and whether the walk ended at a missing parent or a repeat."""
    return walks.select(
        "category_id",
        F.element_at("walk", -1).alias("root_id"),
        (F.size("walk") - 1).cast("int").alias("depth"),
        F.reverse("walk").alias("path_ids"),
        (F.col("ending") != ROOT).alias("broken"),
    )


def category_paths(categories: DataFrame) -> DataFrame:
    return paths_from_walks(category_walks(categories))


def category_cycles(categories: DataFrame) -> DataFrame:
    """Categories whose walk never reaches a root, with the problem, the missing or repeated id
    and the number of links followed including the last one."""
    walks = category_walks(categories)
    return walks.filter(F.col("ending") != ROOT).select(
        "category_id",
        F.col("ending").alias("problem"),
        "stop_id",
        F.size("walk").cast("int").alias("steps"),
    )


def category_effective_characteristics(
    categories: DataFrame, category_characteristics: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Characteristics applying to each category directly or through an ancestor, with the
    nearest linked ancestor and its distance."""
    closure = category_closure(categories)
    links = (
        category_characteristics.select(F.col("category_id").alias("ancestor_id"), "characteristic_id")
        .distinct()
        .join(characteristics.select("characteristic_id"), "characteristic_id", "left_semi")
    )
    return (
        closure.join(links, "ancestor_id")
        .groupBy("category_id", "characteristic_id")
        .agg(F.min(F.struct("depth", "ancestor_id")).alias("m"))
        .select(
            "category_id",
            "characteristic_id",
            F.col("m.ancestor_id").alias("inherited_from"),
            F.col("m.depth").alias("depth"),
        )
    )


def category_rollup_sales(
    categories: DataFrame, products: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Lines, units and revenue per category including every descendant category.

    Lines are first summed per product (one row per product however hot it is), then per
    category, and only then spread over ancestors through the closure."""
    per_product = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    per_category = (
        per_product.join(products.select("product_id", "category_id", "selling_price"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("selling_price")).alias("revenue"),
        )
    )
    rolled = (
        category_closure(categories)
        .join(per_category, "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"))
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    return categories.select("category_id").join(rolled, "category_id", "left").select(
        "category_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def category_facets(
    categories: DataFrame, products: DataFrame, product_characteristics: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Number of products with each characteristic in every category, subcategories included.

    Characteristics that differ only in case or trailing spaces are one. A product is in one category,
    so products are counted there first and only the counts are added up along the tree."""
    named = characteristics.select("characteristic_id", text_key("type").alias("type"), text_key("name").alias("name"))
    per_category = (
        product_characteristics.join(named, "characteristic_id")
        .select("product_id", "type", "name")
        .distinct()
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "type", "name")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    return (
        category_closure(categories)
        .join(per_category, "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"), "type", "name")
        .agg(F.sum("products").alias("product_count"))
    )
