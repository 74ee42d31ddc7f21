"""Mixing document sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus by its weight, at most a few times its own size. A source
with a share of 2.3 times its size is taken twice whole, and documents worth 0.3 times its size a
third time. These are the first ones by an exponential key, -ln(u) / quality (Efraimidis and
Spirakis), so better documents are likelier to be among them.

The running sum that finds the cut is not taken over whole sources: keys fall into slots, slot
totals are summed first, and rows are sorted only within a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.llm.columns import WORD
from shopkeep.sources.snapshots import work_root

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SLOTS = 2048  # per factor e of the draws, so some 90,000 a source at most


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters and white space in a text, a plain measure of clean prose; 0 for none."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """`sizes` (source, source_size; a row per source) with each source's `target` added.

    Weights go round by code point order of the names, NULL last. Targets share the total size by
    weight. What a source can't take, being at `max_epochs` times its size, the others share by
    weight: all of those get the same amount per unit of weight, the largest that any cut of the
    sources by size for their weight allows."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
        .withColumn("per_unit", F.max(F.col("left") / F.sum("weight").over(later)).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("per_unit") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def slot_of(draw: Column) -> Column:
    """Slot of an exponential draw, in the order of the draws. Quality only shifts the logarithm of a
    draw, whose density is 1/e at most. So no slot gets more than about 0.02% of a source's
    documents, whatever the scale of their qualities."""
    return F.floor(F.log(F.greatest(draw, F.lit(1e-18))) * SLOTS).cast("int")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: Column | None = None,
    draw_by: Column | None = None,
) -> DataFrame:
    """(id_col, source, size, source_size, target, copies, taken) for every row: words in the text,
    in its source, and wanted of its source; how often the mix takes the document; words taken.

    `quality` is any positive weight, by default the share of letters. Draws depend only on `draw_by`,
    by default the id, so reruns agree. The document at the cut is taken if that brings the source closer to its
    target. NULL sources form one source; texts that are NULL or without words add no words."""
    work_root(docs.sparkSession)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col) if draw_by is None else draw_by, F.lit("mix")), 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        (-F.log(uniform) / F.greatest(quality if quality is not None else letter_share(F.col(text_col)), F.lit(0.01))).alias("draw"),
    )
    sized = sized.withColumn("slot", slot_of(F.col("draw"))).checkpoint()
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")).checkpoint()
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        slots.withColumn("slots_before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "of")
        .withColumnRenamed("slot", "at")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .drop("source", "slot_size")
    )
    in_slot = Window.partitionBy("source", "slot").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("slots_before") + F.coalesce(F.sum("size").over(in_slot), F.lit(0)) + F.col("size") / 2
    return (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
        .withColumn("copies", F.col("epochs") + (middle < F.col("rest")).cast("long"))
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
