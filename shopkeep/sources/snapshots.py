"""Snapshot folders: outputs that readers see whole or not at all.

Parquet has no multi-file or multi-table commit, so every output goes to an attempt folder that did
not exist before, and a small marker written after all data files exist declares it complete.
Readers take the attempt that was committed last and refuse a folder without a marker. Nothing is
ever overwritten or deleted, so whoever still reads an earlier attempt is not disturbed.

A commit may name the run that made it. The markers of a folder then are a ledger of finished runs:
a job looks there before it repeats one, and a table that grows from run to run is the union of what
each run added to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMMITTED"
_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("run", T.StringType()),
    ]
)


class IncompleteSnapshot(RuntimeError):
    """A snapshot folder has no commit marker: it is missing or still being written."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs: the cluster's `spark.checkpoint.dir`.

    Only a local-mode session without that setting gets a fresh temporary folder (as tests do);
    a cluster session without it is an error, since a machine-local folder would lose data
    when an executor is lost."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        import tempfile

        root = tempfile.mkdtemp(prefix="shopkeep-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/shopkeep/{job}-{uuid.uuid4().hex[:12]}"


def _marker_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{MARKER}"


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MARKER_SCHEMA).json(_marker_path(folder))
    except AnalysisException:
        return None


def _last_commit(spark: SparkSession, folder: str) -> T.Row | None:
    commits = _commits(spark, folder)
    rows = commits.orderBy(F.desc("version"), F.desc("attempt")).take(1) if commits is not None else []
    return rows[0] if rows else None


def last_run(spark: SparkSession, folder: str) -> str | None:
    """The name of the run that was committed last, or None when there is none."""
    last = _last_commit(spark, folder)
    return last["run"] if last else None


def finished_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """The named runs committed under `folder`, oldest first, each with its attempt. Should a run have
    been committed twice, its first commit counts, so what it added is never read twice."""
    commits = _commits(spark, folder)
    rows = commits.filter("run IS NOT NULL").orderBy("version", "attempt").collect() if commits is not None else []
    runs: dict[str, str] = {}
    for row in rows:
        runs.setdefault(row["run"], row["attempt"])
    return runs


def read_all_runs(spark: SparkSession, folder: str, name: str, schema: T.StructType | str) -> DataFrame:
    """A table that grows from run to run: the rows that each finished run added to it."""
    paths = [f"{folder}/{attempt}/{name}" for attempt in finished_runs(spark, folder).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder that was committed last, or None when there is none."""
    last = _last_commit(spark, folder)
    return last["attempt"] if last else None


def publish(
    spark: SparkSession,
    folder: str,
    tables: dict[str, DataFrame | Callable[[str], DataFrame]],
    run: str | None = None,
    **options,
) -> str:
    """Write several DataFrames as one all-or-nothing snapshot under `folder`.

    Each table goes to `folder/<attempt>/<name>` and the marker is written last, so a stop part-way
    leaves an attempt no reader will ever look at. Tables are written side by side; one that is made
    from others may be a function of the attempt's folder and is written after them. Publishing again to the same
    folder commits a new attempt from the tables given now, which readers see from then on. `run` names
    the run in the folder's ledger."""
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    partition_by = options.get("partition_by", {})

    def write(name: str, df: DataFrame) -> None:
        writer = df.write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        fmt = options.get("formats", {}).get(name, "parquet")
        for key, value in options.get("writer_options", {}).get(name, {}).items():
            writer = writer.option(key, value)
        writer.format(fmt).save(f"{folder}/{attempt}/{name}")

    with ThreadPoolExecutor(4) as pool:
        given = [(name, table) for name, table in tables.items() if not callable(table)]
        list(pool.map(lambda item: write(*item), given))
    for name, table in tables.items():
        if callable(table):
            write(name, table(f"{folder}/{attempt}"))
    last = _last_commit(spark, folder)
    version = last["version"] + 1 if last else 1
    marker = spark.createDataFrame([(version, attempt, sorted(tables), run)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(_marker_path(folder))
    return folder


def read_published(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    reader_options: dict | None = None,
) -> DataFrame:
    """Read one table of a committed snapshot; refuse an uncommitted folder."""
    attempt = committed_attempt(spark, folder)
    if attempt is None:
        raise IncompleteSnapshot(f"{folder} has no commit marker")
    reader = spark.read.format(fmt).options(**(reader_options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{folder}/{attempt}/{name}")


def write_snapshot(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Persist one table as a new snapshot folder and return the rows read back from it."""
    publish(spark, folder, {"data": df})
    return read_published(spark, folder, "data", schema=df.schema)
