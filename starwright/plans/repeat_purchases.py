"""The chance that a customer buys again within half a year, learned from the half year before.

A model is trained on what customers had bought half a year before the cutoff and whether they bought since. It then
scores what they have bought until the cutoff. No line ordered from the cutoff on has any influence on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.silver import sales_from_bronze
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse, new_version, warehouse_for

CUTOFF = _dt.date(2024, 7, 1)
MONTHS = 6

FEATURES = ["days", "days_in_year", "days_in_half_year", "recency", "age", "rate"]


def purchase_days(silver_sales: DataFrame) -> DataFrame:
    """Each customer's days with an order, once."""
    dated = silver_sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    return dated.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")).distinct()


def customers_at(days: DataFrame, cutoff: Column) -> DataFrame:
    """What is known before ``cutoff`` of each customer who has bought by then, and ``bought_again``: whether an order
    follows within :data:`MONTHS` months."""
    known = F.col("day") < cutoff

    def days_since(months: int) -> Column:
        return F.count_if(known & (F.col("day") >= F.add_months(cutoff, -months)))

    age = F.datediff(cutoff, F.min(F.when(known, F.col("day"))))
    found = days.where(F.col("day") < F.add_months(cutoff, MONTHS)).groupBy("customer_id").agg(
        F.log1p(F.count_if(known)).alias("days"),
        F.log1p(days_since(12)).alias("days_in_year"),
        F.log1p(days_since(6)).alias("days_in_half_year"),
        F.log1p(F.datediff(cutoff, F.max(F.when(known, F.col("day"))))).alias("recency"),
        F.log1p(age).alias("age"),
        (30 * F.count_if(known) / (age + 30)).alias("rate"),
        F.coalesce(F.bool_or(~known), F.lit(False)).alias("bought_again"),
    )
    return found.where("days > 0")


def train(days: DataFrame, cutoff: _dt.date) -> PipelineModel | None:
    """A model of who bought in the months before ``cutoff``; None if nobody had bought before those."""
    before = F.add_months(F.lit(cutoff), -MONTHS)
    known = customers_at(days.where(F.col("day") < F.lit(cutoff)), before)
    known = known.withColumn("label", F.col("bought_again").cast("double")).checkpoint()
    if known.isEmpty():
        return None
    learner = LogisticRegression(regParam=0.001, maxIter=100, tol=1e-9)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(known)


def score(customers: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``customers`` with their ``probability``; without a model everyone's is one half."""
    if model is None:
        return customers.withColumn("probability", F.lit(0.5))
    chance = vector_to_array(F.col("probability"))[1]
    return model.transform(customers).withColumn("probability", F.round(chance, 6))


def repeat_purchases(silver_sales: DataFrame, warehouse: Warehouse, cutoff: _dt.date = CUTOFF) -> tuple[DataFrame, str | None]:
    """Every customer with an order before ``cutoff``, with the learned ``probability`` of another one within half a year
    and whether there was one. Also returns the folder in which the model is stored for later use."""
    days = purchase_days(silver_sales)
    model, path = train(days, cutoff), None
    if model is not None:
        path = f"{warehouse.root}/models/repeat_purchases/{new_version()}"
        model.save(path)
        # Read back, it has no summary of its training, which refers to the session and so can't always go to tasks.
        model = PipelineModel.load(path)
    scored = score(customers_at(days, F.lit(cutoff)), model)
    return scored.select("customer_id", "bought_again", "probability"), path


def run_repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    silver_sales = sales_from_bronze(Bronze(spark, source_dir).sales)
    return repeat_purchases(silver_sales, warehouse_for(spark, source_dir))[0]
