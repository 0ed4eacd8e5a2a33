"""Restated months over several deliveries. All sales here are made up for the test."""

import datetime as dt
from pathlib import Path

from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starwright.plans.restatement import restate_sales
from starwright.schemas import BRONZE
from starwright.sources.warehouse import Warehouse

SALES = BRONZE["crm_sales_details"]
ARRIVED = StructType([*SALES.fields, StructField("received_at", TimestampNTZType())])


def line(customer, date, amount):
    return "SO1", "P", customer, date, date, date, amount, 1, amount


def test_only_touched_months_are_restated_and_written(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    base = [line(1, 20240105, 10), line(1, 20240106, 5), line(None, 20240107, 1), line(2, 20240203, 7), line(2, 0, 9)]
    early, late = dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 9, 8)
    runs = [
        ([], []),
        ([(*line(3, 20240120, 20), early), (*line(3, 0, 1), late)], [(dt.date(2024, 1, 1), 3, 4, 16, 36, 1, 2, early)]),
        ([(*line(2, 20240301, 4), late)], [(dt.date(2024, 1, 1), 3, 4, 16, 36, 1, 2, early), (dt.date(2024, 3, 1), 0, 1, 0, 4, 0, 1, late)]),
    ]
    folder, arrived, months = tmp_path / "gold/monthly_sales/_appended", [], []
    for new, want in runs:
        arrived += new
        for _ in range(2):
            appended = spark.createDataFrame(arrived, ARRIVED)
            found = restate_sales(spark.createDataFrame(base, SALES), appended, warehouse)
            assert sorted(map(tuple, found.collect())) == want
            months.append({p.name[12:19]: len(list(p.glob("*.parquet"))) for p in Path(folder).glob("order_month=*")})
    assert months == [{"2024-01": 1, "2024-02": 1}] * 2 + [{"2024-01": 2, "2024-02": 1}] * 2 + [{"2024-01": 2, "2024-02": 1, "2024-03": 1}] * 2
