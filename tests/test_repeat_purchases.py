"""The repeat purchase model: its error, what it may know, and its stored form."""

import datetime as dt

from comparison import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starwright.plans.repeat_purchases import CUTOFF, customers_at, purchase_days, repeat_purchases, score
from starwright.plans.silver import sales_from_bronze
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse


def test_the_model_beats_the_overall_share_and_knows_nothing_of_later_lines(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    silver = sales_from_bronze(Bronze(spark, data_dir("sf0.01")).sales)
    found, path = repeat_purchases(silver, warehouse)
    rows = {r.customer_id: (r.bought_again, r.probability) for r in found.collect()}
    again = sum(b for b, _ in rows.values())
    share = again / len(rows)
    error = sum((p - b) ** 2 for b, p in rows.values()) / len(rows)
    assert min(again, len(rows) - again) >= 50 and error <= 0.85 * share * (1 - share)
    bought = silver.where("sls_cust_id IS NOT NULL AND sls_order_dt < '2024-07-01'").select("sls_cust_id").distinct()
    assert {r.sls_cust_id for r in bought.collect()} == rows.keys()

    cut = repeat_purchases(silver.where(F.col("sls_order_dt") < F.lit(CUTOFF)), warehouse)[0].collect()
    assert {r.customer_id: r.probability for r in cut} == {c: p for c, (_, p) in rows.items()}
    assert not any(r.bought_again for r in cut)

    stored = score(customers_at(purchase_days(silver), F.lit(CUTOFF)), PipelineModel.load(path))
    assert {r.customer_id: r.probability for r in stored.collect()} == {c: p for c, (_, p) in rows.items()}


def test_the_half_year_ends_the_day_before_the_same_day(spark, tmp_path):
    # Orders made up for the test: customer, order date.
    orders = [(1, dt.date(2024, 6, 30)), (1, dt.date(2024, 12, 31)), (2, dt.date(2024, 6, 30)), (2, dt.date(2025, 1, 1)),
              (-1, dt.date(2024, 1, 5)), (-1, dt.date(2024, 7, 1)), (3, dt.date(2024, 7, 1)), (None, dt.date(2024, 1, 1)), (4, None)]
    silver = spark.createDataFrame(orders, "sls_cust_id long, sls_order_dt date")
    found, path = repeat_purchases(silver, Warehouse(spark, str(tmp_path)))
    assert sorted(map(tuple, found.collect())) == [(-1, True, 0.5), (1, True, 0.5), (2, False, 0.5)]
    assert path is None


def test_customers_are_scored_in_a_session_that_has_observed_a_table(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Orders made up for the test: everyone buys on the first of January, those with an even number in each half year too.
    orders = [(c, dt.date(2023, 1, 1)) for c in range(20)]
    orders += [(c, dt.date(y, m, 5)) for c in range(0, 20, 2) for y, m in ((2023, 9), (2024, 3), (2024, 9))]
    silver = spark.createDataFrame(orders, "sls_cust_id long, sls_order_dt date")
    found = {r.customer_id: r for r in repeat_purchases(silver, Warehouse(spark, str(tmp_path)))[0].collect()}
    assert len(found) == 20 and all(r.bought_again == (c % 2 == 0) == (r.probability > 0.5) for c, r in found.items())
