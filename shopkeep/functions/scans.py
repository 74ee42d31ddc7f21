"""Distributed order-dependent building blocks that stay safe under skewed keys.

A window partitioned by a key puts every row of that key into one task. When one product or
customer holds a large share of all rows, that task becomes the whole job. The helpers here
split each key's rows into ordered blocks, summarise every block in parallel, carry the block
summaries forward over the (much smaller) block sequence, and finish inside each block. The
result equals the plain window's, with no task holding more than one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def _tagged(value: str, seq: str) -> Column:
    """(seq, value) when value is set, else NULL, so max() finds the latest setting."""
    return F.when(
        F.col(value).isNotNull(), F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))
    )


def running_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    seq: str,
    values: Sequence[str],
    block: str,
    before_prefix: str | None = "before_",
    through_prefix: str | None = "through_",
) -> DataFrame:
    """For every row, the latest (highest `seq`) non-NULL setting of each value column among
    the rows of the same key that come earlier in `order` (`before_<v>`) or earlier or at the
    row itself (`through_<v>`).

    `order` must be a total order within a key and `block` a column of `df` that never
    decreases along it (for example a day or a `seq` range). Rows with a NULL result have no
    earlier setting. Two shuffles of the input, no skew: the per-key window runs over block
    summaries only.
    """
    keys = list(keys)
    summary = df.groupBy(*keys, block).agg(
        *[F.max(_tagged(v, seq)).alias(f"_blk_{v}") for v in values]
    )
    over_blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(UNBOUNDED, -1)
    carry = summary.select(
        *keys, block, *[F.max(f"_blk_{v}").over(over_blocks).alias(f"_carry_{v}") for v in values]
    )
    joined = df.join(carry, on=[*keys, block], how="inner")
    in_block = Window.partitionBy(*keys, block).orderBy(*order)
    out = joined
    for v in values:
        tagged = _tagged(v, seq)
        if before_prefix is not None:
            prior = F.max(tagged).over(in_block.rowsBetween(UNBOUNDED, -1))
            out = out.withColumn(
                f"{before_prefix}{v}", F.greatest(prior, F.col(f"_carry_{v}")).getField("v")
            )
        if through_prefix is not None:
            upto = F.max(tagged).over(in_block.rowsBetween(UNBOUNDED, 0))
            out = out.withColumn(
                f"{through_prefix}{v}", F.greatest(upto, F.col(f"_carry_{v}")).getField("v")
            )
    return out.drop(*[f"_carry_{v}" for v in values])


def earliest_later(df: DataFrame, keys: Sequence[str], seq: str, time: str, name: str) -> DataFrame:
    """`df` with the earliest `time` among the rows of the same key that come after in `seq`, NULL on the
    last one. Later rows may carry earlier times. Rows without a key or `seq` are left out.

    For keys with few rows each, such as the changes of one order: they meet in one task, which costs one
    shuffle, or none where `df` is dealt by `keys` already."""
    later = Window.partitionBy(*keys).orderBy(F.desc(seq)).rowsBetween(UNBOUNDED, -1)
    return df.dropna(subset=[*keys, seq]).withColumn(name, F.min(time).over(later))


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, block: str, name: str
) -> DataFrame:
    """For every row, the sum of `value` over the earlier rows of the same key in `order` (0 without
    any), as column `name`. Same block scheme as `running_latest`."""
    keys = list(keys)
    over_blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(UNBOUNDED, -1)
    carry = df.groupBy(*keys, block).agg(F.sum(value).alias("_sum")).select(
        *keys, block, F.coalesce(F.sum("_sum").over(over_blocks), F.lit(0)).alias("_carry")
    )
    in_block = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(UNBOUNDED, -1)
    within = F.coalesce(F.sum(value).over(in_block), F.lit(0))
    return df.join(carry, [*keys, block]).withColumn(name, F.col("_carry") + within).drop("_carry")


def exact_quantiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per group and percentage p, the smallest value that at least p percent of the group's values
    don't exceed, as columns `group` and `p<percentage>`.

    All values are numbered in order of group and value, spread over tasks by range. A group then
    is a run of numbers, so the row wanted is known from the group's first number and its size."""
    numbered = dense_index(df.select(group, value), [group, value], name="_no")
    runs = numbered.groupBy(group).agg(F.min("_no").alias("_first"), F.count("*").alias("_n"))
    wanted = runs.select(
        group,
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("p"), (F.col("_first") - 1 + F.ceil(F.col("_n") * p / 100)).alias("_no"))
            for p in percents
        ])).alias("w"),
    ).select(group, "w.p", "w._no")
    picked = numbered.select("_no", value).join(wanted, "_no")
    return picked.groupBy(group).agg(*[F.max(F.when(F.col("p") == p, F.col(value))).alias(f"p{p}") for p in percents])


def seq_block(seq: str, bits: int = 12) -> Column:
    """Block number for `running_latest` over a sequence column: runs of 2^bits values."""
    return F.shiftright(F.col(seq), bits)


def long_block(time: str) -> Column:
    """Block number for `running_latest` over a time column: runs of 512 days. Most keys have a few rows
    a year, so shorter blocks would be about as many as the rows."""
    return F.shiftright(F.unix_date(F.to_date(time)), 9)


def dense_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "seq_no", partitions: int | None = None
) -> DataFrame:
    """Number the rows 1, 2, 3, ... without gaps in `order` (which must be a total order).

    A global row_number() sends every row to one task. Here the rows are range-partitioned and
    sorted, each row gets its position inside its partition, and a table of per-partition counts
    (one row per partition, so its size is bounded by the partition count) supplies the offsets.
    The positioned rows are checkpointed so that counting and numbering see the same split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid")
    )
    from shopkeep.sources.snapshots import work_root

    work_root(spark)
    positioned = positioned.checkpoint(eager=True)
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(UNBOUNDED, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def sequence_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    next_cols: Sequence[str] = (),
    index: str = "position",
) -> DataFrame:
    """Number each key's rows 1, 2, ... in `order` and attach `next_<c>`: the value of `c` on the
    following row of the same key (NULL on the last one).

    Same block scheme as `running_latest`: per-block counts and first rows are carried over the
    block sequence, then numbering and look-ahead finish inside each block. `order` must be a
    total order within a key and `block` must never decrease along it."""
    keys, order, next_cols = list(keys), list(order), list(next_cols)
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_f_{c}") for c in next_cols]))
    summary = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    over_blocks = Window.partitionBy(*keys).orderBy(block)
    carry = summary.select(
        *keys,
        block,
        F.coalesce(
            F.sum("_n").over(over_blocks.rowsBetween(UNBOUNDED, -1)), F.lit(0)
        ).alias("_offset"),
        *[F.lead(F.col("_first").getField(f"_f_{c}")).over(over_blocks).alias(f"_nb_{c}") for c in next_cols],
    )
    in_block = Window.partitionBy(*keys, block).orderBy(*order)
    out = df.join(carry, on=[*keys, block], how="inner").withColumn(
        index, F.col("_offset") + F.row_number().over(in_block)
    )
    for c in next_cols:
        out = out.withColumn(f"next_{c}", F.coalesce(F.lead(c).over(in_block), F.col(f"_nb_{c}")))
    return out.drop("_offset", *[f"_nb_{c}" for c in next_cols])
