"""What every order of a set of filters removes, and which filters do the same work.

A document is known by the set of filters that it fails, its mask. Whatever the order, the filter that
removes it is the first of those: its removal step is the least position among them. For all masks and
orders at once that is a min-plus product. A row of the mask matrix holds 0 for a failed filter and
infinity for a passed one, and a row of the position matrix, an order's inverse permutation, holds each
filter's step:

    step[mask, order] = min over filters (masks[mask, filter] + positions[order, filter])

So the corpus is read once, to count the documents of each mask. The steps then say where each count
goes, in every order.

Missing texts count as empty. A missing part is the empty one. Repeated rows are copies of the first.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.columns import words
from shopkeep.sources.snapshots import new_run_dir

MOST_FILTERS = 6  # every order of them is reported: 720 for six
TEXT_FILTERS = {  # letter: when a text fails
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_signs",
}
COPIES = "E"  # fails when the text equals that of a smaller id


def text_measures(text: Column) -> dict[str, Column]:
    """What the filters look at, from the whole text."""
    return {
        "n_chars": F.char_length(text),
        "n_capitals": F.char_length(F.regexp_replace(text, "[^A-Z]+", "")),
        "has_signs": text.rlike("[#$%&*|]"),
        "words_": words(text),
    }


def removal_effects(spark: SparkSession, filters: str) -> DataFrame:
    """For every mask, order and step: whether a document of that mask is kept after the step, removed
    by it, or fails its filter having gone before (`redundant`); whether it fails that filter alone; and
    in how many orders that filter removes it (`share`). Its size depends on the number of filters
    only."""
    n = len(filters)
    if n > MOST_FILTERS:
        raise ValueError(f"{n} filters have too many orders to report")
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1) + 1
    fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    masks = np.where(fails == 1, 0, np.inf)
    removed_at = (masks[:, None, :] + positions[None, :, :]).min(axis=2)  # masks x orders
    removes = removed_at[:, :, None] == positions[None, :, :]
    share = removes.sum(axis=1)  # masks x filters
    rows = []
    for o, order in enumerate(orders):
        name = "".join(filters[f] for f in order)
        for step, f in enumerate(order.tolist(), 1):
            for mask, at in enumerate(removed_at[:, o].tolist()):
                failed = bool(fails[mask, f])
                rows.append((mask, name, step, at > step, at == step, failed and at < step, mask == 1 << f, int(share[mask, f])))
    columns = "mask int, filter_order string, step int, kept_ boolean, removed_ boolean, redundant_ boolean, only_ boolean, share long"
    return spark.createDataFrame(rows, columns)


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part (source) and mask.

    All documents are counted as copies first. Then the first of each text, found by one aggregate over
    text hashes, is moved to the mask without the copy filter. So no group of equal texts, however large,
    is gathered or joined to its rows."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[value.alias(name) for name, value in text_measures(text).items()],
    ).withColumns({"n_words": F.size("words_"), "n_distinct": F.size(F.array_distinct("words_"))})
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(TEXT_FILTERS.values())]
    flagged = measured.select("doc_id", "part", "digest", sum(bits, F.lit(0)).cast("int").alias("mask"))
    known = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    rows = flagged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    path = new_run_dir(spark, "filter_audit")
    rows.write.parquet(path)  # a few bytes a document, read twice
    rows = spark.read.schema(rows.schema).parquet(path)

    copy = 1 << len(TEXT_FILTERS)
    what = ["part", "mask", "good", "toxic"]
    every = rows.groupBy(*what).agg(F.count("*").alias("docs")).withColumn("mask", F.col("mask") + copy)
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *what)).alias("first")).select("first.*")
    firsts = first.groupBy(*what).agg(F.count("*").alias("docs"))
    moved = firsts.withColumns({"docs": -F.col("docs"), "mask": F.col("mask") + copy})
    return every.unionByName(moved).unionByName(firsts).groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents: `kept` after the step,
    `removed` by it, `redundant` (fail its filter, but went before), `unique_fails` (fail its filter
    alone), `good_lost` and `toxic_lost` (labelled so and removed by it), and `shapley`, its filter's
    removals summed over all orders."""
    effects = removal_effects(docs.sparkSession, "".join(TEXT_FILTERS) + COPIES)

    def total(count: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(count)).otherwise(0))

    return mask_counts(docs, labels).join(effects, "mask").groupBy("part", "filter_order", "step").agg(
        total("docs", "kept_").alias("kept"),
        total("docs", "removed_").alias("removed"),
        total("docs", "redundant_").alias("redundant"),
        total("docs", "only_").alias("unique_fails"),
        total("good", "removed_").alias("good_lost"),
        total("toxic", "removed_").alias("toxic_lost"),
        F.sum(F.col("docs") * F.col("share")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    read = spark.read.parquet
    return audit_filters(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
