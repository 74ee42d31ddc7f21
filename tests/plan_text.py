"""Plans as text, to see what a query moves between machines."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def large_tables(spark: SparkSession):
    """Joins inside are planned as if no table was small enough to be sent to every machine."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    chosen = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, chosen)
