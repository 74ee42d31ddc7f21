"""Reading the raw shop tables under their declared schemas."""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.sources.schema import DEFAULTS, IDENTITY, NOW, SCHEMAS


_PART_FILE = re.compile(r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$")


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless `found` has exactly the declared columns and types
    (nullability aside, since Parquet readers report every column nullable)."""
    got = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    want = {f.name: _strip_nullability(f.dataType) for f in declared.fields}
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    wrong = [
        f"{c}: {got[c].simpleString()} instead of {want[c].simpleString()}"
        for c in want
        if c in got and got[c] != want[c]
    ]
    if missing or extra or wrong:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if extra:
            parts.append("unexpected " + ", ".join(extra))
        if wrong:
            parts.append("wrong type " + "; ".join(wrong))
        raise SchemaMismatch(f"table {name}: " + " | ".join(parts))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _one_file_per_write(files: Iterable[str]) -> list[str]:
    """One file of every Spark write (its part files share a write id in their names and one
    schema), and every file that something else wrote."""
    kept = {}
    for path in files:
        part = _PART_FILE.search(path)
        kept.setdefault((path[: part.start()], part.group(1)) if part else path, path)
    return list(kept.values())


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw shop table with its declared column names, types and order.

    The stored schemas are compared with the declaration first (footer reads, no data scan), for a
    folder those of every write that added files to it. So a missing column or a column of another
    type fails the read instead of yielding NULLs or silently widened values. Rows come back
    unchanged: no filtering, trimming or dedupe.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(name, df.schema, declared)
    files = _one_file_per_write(df.inputFiles())
    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            for schema in pool.map(lambda path: spark.read.parquet(unquote(path)).schema, files):
                check_schema(name, schema, declared)
    return df.select(*[f.name for f in declared.fields])


def with_arrival(table: DataFrame) -> DataFrame:
    """A scanned table with `arrival` added, which sorts as its rows arrived: when their file was
    written, the file, and the row's place in it."""
    return table.select(
        "*",
        F.struct(
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("arrival"),
    )


def fill_defaults(
    rows: DataFrame, name: str, now: datetime.datetime, carry: Iterable[str] = ()
) -> DataFrame:
    """Rows to append to table `name`, given by a partial column list, completed the way an
    INSERT naming only some columns is: every omitted column takes its declared default (the
    insert time `now` for time defaults) or NULL when it has none. A column that is given keeps
    its value, NULL included, cast to the declared type. The identity column is left out, since
    the store assigns it; `carry` columns (e.g. a source key) pass through in front.

    A single projection: it runs inside the scan's stage and costs nothing beyond the read.
    """
    declared = SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    given = set(rows.columns)
    out = [F.col(c) for c in carry]
    for field in declared.fields:
        if field.name == IDENTITY.get(name):
            continue
        if field.name in given:
            value = F.col(field.name)
        elif field.name in defaults:
            default = defaults[field.name]
            # times go in as text so no session or machine time zone shifts them
            value = F.lit(now.isoformat(sep=" ") if default is NOW else default)
        else:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*out)


class ShopTables:
    """Lazy access to the raw shop tables of one folder: `tables.customers` and so on.

    Each attribute is a fresh scan under the declared schema; Catalyst prunes columns and
    pushes filters into each scan separately."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self.get(n) for n in names}


MAX_FILES = 1000  # of a micro-batch, so that a backlog is worked off in steps


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None):
    """A streaming read of one shop table under the declared schema: everything in `source_dir`
    named `<name>.parquet` or `<name>-*.parquet`, be it a file or a folder of part files."""
    from shopkeep.functions.shipping import ship_package

    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files or MAX_FILES))
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")
