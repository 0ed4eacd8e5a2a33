"""The customer history over several deliveries. All customers here are made up for the test."""

import datetime as dt
import os

from starwright.plans.customer_history import HISTORY, update_customer_history
from starwright.schemas import BRONZE, EXTRACT_LINES
from starwright.sources.warehouse import Warehouse


class Sources:
    """Bronze customers and delivered lines held in memory."""

    def __init__(self, spark, customers, lines):
        self.spark = spark
        self.customers = spark.createDataFrame(customers, BRONZE["crm_cust_info"])
        rows = [(f, "crm_cust_info", n, line, dt.datetime(2025, 1, 5)) for f, new in lines.items() for n, line in enumerate(["h", *new], 1)]
        self.extract_lines = spark.createDataFrame(rows, EXTRACT_LINES)


def day(n):
    return dt.date(2025, 1, n)


BASE = [
    (1, "CR1", " Ann", "Lee", "S", "F", day(1)), (1, "CR1", "Ann", "Lee ", "s", "F", day(3)), (1, "CR1", "Ann", "Lee", "M", "F", day(10)),
    (2, "CR2", None, "Ek", None, "M", None), (2, "CR2", None, "Ek", "D", "M", day(2)), (2, "CR2", "Bo", "Ek", "M", "M", day(2)),
    (None, "CR3", "No", "Id", "M", "M", day(2)),
]
FIRST = [
    (1, "Ann", "Lee", "Single", "Female", day(1), day(9)), (1, "Ann", "Lee", "Married", "Female", day(10), None),
    (2, None, "Ek", "n/a", "Male", None, None),
]


def history(spark, warehouse, lines):
    found = update_customer_history(Sources(spark, BASE, lines), warehouse).collect()
    return sorted(map(tuple, found), key=lambda r: (r[0], r[5] or dt.date.min))


def test_late_records_split_versions_and_order_does_not_matter(spark, tmp_path):
    late = {"a.csv": ["1,CR1,Ann,Low,S,F,2025-01-05"], "b.csv": ["2,CR2,Bo,Ek,M,M,2025-01-20", "4,CR4,Cy,Ng,,,"]}
    want = [
        (1, "Ann", "Lee", "Single", "Female", day(1), day(4)), (1, "Ann", "Low", "Single", "Female", day(5), day(9)),
        (1, "Ann", "Lee", "Married", "Female", day(10), None), (2, None, "Ek", "n/a", "Male", None, day(19)),
        (2, "Bo", "Ek", "Married", "Male", day(20), None), (4, "Cy", "Ng", "n/a", "n/a", None, None),
    ]
    for order in (["a.csv", "b.csv"], ["b.csv", "a.csv"]):
        warehouse, arrived = Warehouse(spark, f"{tmp_path}/{order[0]}", view_prefix="history_"), {}
        assert history(spark, warehouse, arrived) == FIRST
        for name in order:
            arrived[name] = late[name]
            found = history(spark, warehouse, arrived)
        assert found == want
        stored = warehouse.current_path(*HISTORY)
        arrived["again.csv"] = late["a.csv"]
        assert history(spark, warehouse, arrived) == want
        assert warehouse.current_path(*HISTORY) == stored and os.path.isdir(stored)
