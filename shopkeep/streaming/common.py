"""Shared pieces of the streaming jobs.

Every stream reads a shop table folder with the file source, processes what is there with an
`availableNow` trigger (in as many micro-batches as `max_files` asks for) and appends to a
Parquet file sink. The sink's commit log makes each micro-batch's files visible all at once and
exactly once, and the checkpoint holds source offsets and operator state, so a stopped job
resumes where it left off and a replayed micro-batch never writes twice.

Running results (totals that change as rows arrive) are appended as partial rows, which combine in
any order: sums, or latest settings by change sequence. Every partial row carries the number of its
micro-batch. `run_and_publish` folds them into snapshots that remember the last micro-batch they hold,
so whoever reads adds only the rows of newer ones, and a restart counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shopkeep.functions.shipping import ship_package
from shopkeep.sources.snapshots import last_run, publish, read_published

NO_TIMEOUT = GroupStateTimeout.NoTimeout
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, on the executors' disks, so it may outgrow
    their memory. A state store that the session chose itself stays."""
    chosen = spark.conf.get(STATE_STORE)
    if chosen.endswith("HDFSBackedStateStoreProvider"):  # Spark's default, which is in memory
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, chosen)


BATCH = "batch"  # column of partial rows: the micro-batch that wrote them
BATCH_PROPERTY = "streaming.sql.batchId"  # where Spark tells tasks which micro-batch they belong to


def start_stream(df: DataFrame, sink_dir: str, checkpoint_dir: str, partition_by: Sequence[str] = ()):
    """Start appending a streaming DataFrame to a Parquet sink until the source is drained."""
    ship_package(df.sparkSession)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", sink_dir)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_on_disk(df.sparkSession):
        return writer.start()


def run_to_end(df: DataFrame, sink_dir: str, checkpoint_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Append a streaming DataFrame to a Parquet sink and wait until the source is drained."""
    start_stream(df, sink_dir, checkpoint_dir, partition_by).awaitTermination()


def run_and_publish(
    partial: DataFrame,
    state_dir: str,
    name: str,
    merge: Callable[[DataFrame], DataFrame],
    tables: dict[str, Callable[[DataFrame], DataFrame]],
) -> str:
    """Run a stream of partial rows to its end, and publish tables made from them after its micro-batches.

    `merge` combines partial rows into fewer of the same columns; each of `tables` makes a finished table
    from merged ones. While the stream runs, every new micro-batch is folded into the last snapshot and
    the tables are published with it; should several end meanwhile, they are folded together. Returns
    the snapshot folder."""

    def publish_batches(spark: SparkSession, sink: str, folder: str, upto: int) -> None:
        rows = merge(unfolded_rows(spark, sink, schema, folder).filter(F.col(BATCH) <= upto)).withColumn(BATCH, F.lit(upto))

        def finished(make):
            return lambda written: make(spark.read.schema(schema).parquet(f"{written}/rows"))

        made = {table: finished(make) for table, make in tables.items()}
        publish(spark, folder, {"rows": rows.select(*schema.fieldNames())} | made, run=str(upto))

    schema = partial.schema
    return _follow(partial, state_dir, name, publish_batches)


def run_and_append(
    rows: DataFrame, state_dir: str, name: str, make: Callable[[DataFrame, str], dict[str, DataFrame]]
) -> str:
    """Run a stream to its end, and publish the tables that `make(new rows, folder)` gives after its
    micro-batches. What a micro-batch adds to all tables commits together, and what earlier ones added
    stays as it is: `read_all_runs` reads such a table. Returns the folder."""
    landed = rows.mapInArrow(_add_batch, _with_batch(rows.schema))

    def publish_batches(spark: SparkSession, sink: str, folder: str, upto: int) -> None:
        held = last_run(spark, folder)
        newer = read_sink(spark, sink, landed.schema).filter((F.col(BATCH) > int(held or -1)) & (F.col(BATCH) <= upto))
        publish(spark, folder, make(newer.drop(BATCH), folder), run=str(upto))

    return _follow(landed, state_dir, name, publish_batches)


def _follow(df: DataFrame, state_dir: str, name: str, publish_batches: Callable[[SparkSession, str, str, int], None]) -> str:
    """Run a stream to its end and call `publish_batches` whenever its sink holds micro-batches that the
    snapshot folder doesn't. The number of the newest is the name of the run that publishes it, so it
    commits with the tables."""
    spark, sink, folder = df.sparkSession, f"{state_dir}/{name}", f"{state_dir}/{name}_tables"
    query = start_stream(df, sink, f"{state_dir}/_checkpoints/{name}", [BATCH])
    seen, running = None, True
    while running:
        running = not query.awaitTermination(1)
        progress = query.lastProgress
        batch = progress["batchId"] if progress else None
        if running and batch == seen:
            continue
        seen, held = batch, last_run(spark, folder)
        newest = read_sink(spark, sink, df.schema).agg(F.max(BATCH)).first()[0]
        if held is None or (newest is not None and newest > int(held)):
            publish_batches(spark, sink, folder, -1 if newest is None else newest)
    return folder


def unfolded_rows(spark: SparkSession, sink: str, schema: T.StructType, folder: str) -> DataFrame:
    """Partial rows that together hold every committed micro-batch once: the merged rows of the last
    snapshot, and those of newer micro-batches. Files of older ones are not read."""
    held = last_run(spark, folder)
    rows = read_sink(spark, sink, schema)
    if held is None:
        return rows
    return read_published(spark, folder, "rows", schema=schema).unionByName(rows.filter(F.col(BATCH) > int(held)))


def read_sink(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file sink (only files listed in its commit log)."""
    return spark.read.schema(schema).parquet(sink_dir)


def latest(df: DataFrame, keys: Sequence[str], version: str = "version") -> DataFrame:
    """Per key, the row with the highest version (an aggregate, not a window: no key's rows
    need to sit in one task)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("_r")).select(*keys, "_r.*")


# Running totals as partial sums: every micro-batch partition sums its rows per key
# (vectorized, map-side) and appends one row per key to the sink; the view adds the partial
# rows up. Sums combine in any order, so no per-key state is needed, a hot key costs a few rows
# per partition and batch, and the file sink's commit log keeps each batch's rows exactly once.


PORTION = 50_000  # combined rows that a task keeps, at most, while it reads on


def _in_portions(batches, combine, merge):
    """Combine each batch of a partition, and merge the results as they gather. Once they stay many, they
    are passed on, so a task needs little memory however many keys its partition has."""
    held = []
    for pdf in batches:
        if len(pdf):
            held.append(combine(pdf))
        if len(held) >= 16:
            held = [merge(held)]
            if len(held[0]) > PORTION:
                yield held.pop()
    if held:
        yield merge(held)


def _stamped(combine):
    """`combine` with the number of the micro-batch added to its rows."""

    def run(batches):
        batch = int(TaskContext.get().getLocalProperty(BATCH_PROPERTY))
        for pdf in combine(batches):
            yield pdf.assign(**{BATCH: batch})

    return run


def _add_batch(batches):
    number = int(TaskContext.get().getLocalProperty(BATCH_PROPERTY))
    for rows in batches:
        yield rows.append_column(BATCH, pa.repeat(pa.scalar(number, pa.int64()), rows.num_rows))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def _combine_sums(keys: Sequence[str], columns: Sequence[str]):
    keys, columns = list(keys), list(columns)

    def regroup(frames):
        return pd.concat(frames, ignore_index=True).groupby(keys, dropna=False, sort=False, as_index=False)[columns].sum()

    return lambda batches: _in_portions(batches, lambda pdf: regroup([pdf]), regroup)


def partial_sums(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows of a stream summed per key within each partition of each micro-batch."""
    picked = rows.select(*keys, *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in columns])
    return picked.mapInPandas(_stamped(_combine_sums(keys, columns)), _with_batch(picked.schema))


def add_up(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Totals per key: all partial rows added up."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def sums_view(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current totals per key, over all rows of a sink."""
    return add_up(read_sink(spark, sink_dir, schema), keys, columns)


def _combine_latest(key: str, seq: str, values: Sequence[str]):
    """Per key and value column, the setting with the highest seq among rows that set it."""
    values = list(values)

    def tidy(out: pd.DataFrame) -> pd.DataFrame:
        # missing settings must reach Arrow as None (not NaN); sequence numbers stay exact
        for v in values:
            out[v] = out[v].astype(object).where(out[v].notna(), None)
            out[f"{v}_seq"] = out[f"{v}_seq"].astype("Int64")
        return out

    def latest_settings(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(**{seq: pdf[seq].astype("Int64")})
        out = pd.DataFrame({key: pd.unique(pdf[key])})
        for v in values:
            given = pdf[pdf[v].notna()]
            top = given.loc[given.groupby(key, sort=False)[seq].idxmax(), [key, seq, v]] if len(given) else given[[key, seq, v]]
            out = out.merge(top.rename(columns={seq: f"{v}_seq"}), on=key, how="left")
        return tidy(out)

    def merge(frames):
        both = pd.concat(frames, ignore_index=True)
        out = pd.DataFrame({key: pd.unique(both[key])})
        for v in values:
            given = both[both[f"{v}_seq"].notna()]
            top = given.loc[given.groupby(key, sort=False)[f"{v}_seq"].idxmax(), [key, f"{v}_seq", v]] if len(given) else given[[key, f"{v}_seq", v]]
            out = out.merge(top, on=key, how="left")
        return tidy(out)

    return lambda batches: _in_portions(batches, latest_settings, merge)


def partial_latest(rows: DataFrame, key: str, seq: str, values: Sequence[str]) -> DataFrame:
    """Per key and value column, the highest-seq setting within each partition of each
    micro-batch (columns `<v>_seq` and `<v>`)."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    fields = [T.StructField(key, types[key])]
    for v in values:
        fields += [T.StructField(v, types[v]), T.StructField(f"{v}_seq", T.LongType())]
    picked = rows.select(key, seq, *values)
    return picked.mapInPandas(_stamped(_combine_latest(key, seq, values)), _with_batch(T.StructType(fields)))


def latest_settings(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per key and value column, the highest-seq setting over all partial rows (NULL with
    NULL `<v>_seq` when no row set it)."""
    picks = [
        F.max(F.when(F.col(f"{v}_seq").isNotNull(), F.struct(F.col(f"{v}_seq").alias("s"), F.col(v).alias("v")))).alias(v)
        for v in values
    ]
    merged = rows.groupBy(key).agg(*picks)
    return merged.select(
        key, *[c for v in values for c in (F.col(v).getField("v").alias(v), F.col(v).getField("s").alias(f"{v}_seq"))]
    )


def _combine_latest_rows(keys: Sequence[str], seq: str):
    keys = list(keys)

    def top(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.loc[frame.groupby(keys, sort=False, dropna=False)[seq].idxmax()]

    return lambda batches: _in_portions(batches, top, lambda frames: top(pd.concat(frames, ignore_index=True)))


def partial_latest_rows(rows: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Per key, the row with the highest seq within each partition of each micro-batch; the
    view keeps the highest over all of them (`latest(..., version=seq)`)."""
    return rows.mapInPandas(_stamped(_combine_latest_rows(keys, seq)), _with_batch(rows.schema))
