"""How likely each customer is to stop ordering, learned from the order history.

The model looks at customers as they stood some time ago, and at whether they ordered in the period after
that. Labels always come from a later period than what they are learned from. A customer counts as lost
when no order follows within the period.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.columns import wall_micros
from shopkeep.sources.snapshots import work_root

PERIOD_DAYS = 180
DAY_US = 86_400_000_000
HABITS = ("recency", "orders", "recent_orders", "last_year_orders", "tenure", "gaps_missed", "order_rate")


def customer_habits(orders: DataFrame, as_of: datetime.datetime, days: int = PERIOD_DAYS) -> DataFrame:
    """Per customer who had ordered by `as_of`: how they ordered until then, and whether no order followed
    within `days` (`lost`). One aggregate over the orders, combined before the shuffle."""
    moment = wall_micros(F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    age = (moment - wall_micros("order_date")) / DAY_US  # negative for later orders
    past = age >= 0
    counted = orders.filter(F.col("customer_id").isNotNull() & (age > -days)).groupBy("customer_id").agg(
        F.min(F.when(past, age)).alias("days_since_last_order"),
        F.max(F.when(past, age)).alias("days_since_first_order"),
        F.count_if(past).alias("order_count"),
        F.count_if(past & (age < days)).alias("recent"),
        F.count_if(past & (age < 365)).alias("last_year"),
        (F.count_if(~past) == 0).cast("double").alias("lost"),
    )
    since, first, n = F.col("days_since_last_order"), F.col("days_since_first_order"), F.col("order_count")
    usual_gap = (first - since + days) / n  # with a period more, so that one order has a gap too
    return counted.filter("order_count > 0").withColumns(
        {
            "recency": F.log1p(since),
            "orders": F.log1p(n),
            "recent_orders": F.log1p("recent"),
            "last_year_orders": F.log1p("last_year"),
            "tenure": F.log1p(first),
            "gaps_missed": F.log1p(since / usual_gap),
            "order_rate": F.log1p(365 * n / (first + days)),
        }
    )


def last_order_at(orders: DataFrame) -> datetime.datetime | None:
    text = orders.agg(F.max("order_date").cast("string")).first()[0]  # text, so no time zone shifts it
    return datetime.datetime.fromisoformat(text) if text else None


def train_churn_model(orders: DataFrame, until: datetime.datetime, days: int = PERIOD_DAYS) -> PipelineModel | None:
    """A model of who is lost within `days`, from customers as they stood that long before `until`, and as
    they stood twice that long before. None when the history can't tell: nobody was lost, or everybody."""
    spans = [datetime.timedelta(days=days * k) for k in (1, 2)]
    earlier, later = (customer_habits(orders, until - span, days) for span in spans)
    work_root(orders.sparkSession)
    known = earlier.unionByName(later).select("lost", *HABITS).checkpoint(eager=True)
    if known.select("lost").distinct().count() < 2:
        return None
    model = LogisticRegression(labelCol="lost", featuresCol="habits", regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=list(HABITS), outputCol="habits"), model]).fit(known)


def customer_churn_risk(orders: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Every customer with an order, with `churn_risk` (0 to 1): how likely no order follows within `days`
    of the last one stored. NULL when the history is too short to learn from."""
    now = last_order_at(orders)
    columns = ["customer_id", "order_count", "days_since_last_order"]
    habits = customer_habits(orders, now or datetime.datetime.min, days)
    model = train_churn_model(orders, now, days) if now else None
    if model is None:
        return habits.select(*columns, F.lit(None).cast("double").alias("churn_risk"))
    return model.transform(habits).select(*columns, vector_to_array("probability")[1].alias("churn_risk"))


def held_out_quality(orders: DataFrame, days: int = PERIOD_DAYS) -> tuple[float, float]:
    """Area under the ROC curve over the last `days`, which the model has not seen: that of the model, and
    that of ranking customers by the days since their last order."""
    cut = last_order_at(orders) - datetime.timedelta(days=days)
    model = train_churn_model(orders, cut, days)
    scored = model.transform(customer_habits(orders, cut, days)).select("lost", "rawPrediction", "recency")
    area = BinaryClassificationEvaluator(labelCol="lost", rawPredictionCol="rawPrediction")
    return area.evaluate(scored), area.setRawPredictionCol("recency").evaluate(scored)
