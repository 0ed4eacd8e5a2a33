"""Every version of a customer's names, marital status and gender, with the dates on which it was valid.

The silver customer table keeps the newest record alone. Here all records count, whenever they arrive: one that is
delivered late can split an older version, and one that repeats the values before it prolongs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import history
from starwright.plans.merges import CUSTOMER_COLUMNS, delivered_records
from starwright.plans.silver import CUSTOMER_TIE_BREAKERS, clean_customers
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse, warehouse_for

RECORDS = ("silver", "customer_records_by_date")
HISTORY = ("silver", "customer_history")

#: Silver columns whose values make a version, and their names in the history.
TRACKED = {"cst_firstname": "first_name", "cst_lastname": "last_name", "cst_marital_status": "marital_status", "cst_gndr": "gender"}


def one_per_date(records: DataFrame) -> DataFrame:
    """Of each customer's records of one date (NULL is a date too), the one that the silver table would prefer.

    An aggregation, so that each task keeps one candidate per customer and date before the shuffle.
    """
    best = F.min(F.struct(*CUSTOMER_TIE_BREAKERS)).alias("best")
    known = records.where(F.col("cst_id").isNotNull()).groupBy("cst_id", "cst_create_date").agg(best)
    return known.select("cst_id", "cst_create_date", "best.*").select(*CUSTOMER_COLUMNS)


def versions(records: DataFrame) -> DataFrame:
    """The history that follows from one record per customer and date."""
    values = F.struct(*TRACKED)
    cleaned = clean_customers(records)
    following = history.with_neighbour(cleaned, F.col("cst_id"), ["cst_create_date"], values, "before", step=-1)
    starts = following.where(~F.col("before").eqNullSafe(values)).select(
        F.col("cst_id").alias("customer_id"),
        *[F.col(old).alias(new) for old, new in TRACKED.items()],
        F.col("cst_create_date").alias("valid_from"),
    )
    return history.validity_intervals(starts, F.col("customer_id"), "valid_from", "valid_from", "valid_to")


def update_customer_history(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Bring the stored history up to date with the bronze table and all deliveries; returns it.

    Only customers with records not seen before are worked on; the others' rows are carried over. Without new records
    nothing is written, so the order of files and repeated deliveries don't matter.
    """
    delivered = delivered_records(bronze.extract_lines, "crm_cust_info").select(*CUSTOMER_COLUMNS)
    incoming = one_per_date(bronze.customers.select(*CUSTOMER_COLUMNS).unionByName(delivered))
    kept = None
    if warehouse.exists(*HISTORY):
        earlier, current = warehouse.read(*RECORDS), warehouse.read(*HISTORY)
        new = incoming.subtract(earlier).checkpoint()
        if new.isEmpty():
            return current
        touched = new.select("cst_id").distinct()
        incoming = one_per_date(earlier.join(touched, "cst_id", "left_semi").unionByName(new))
        kept = current.join(touched, current["customer_id"] == touched["cst_id"], "left_anti")
        untouched = earlier.join(touched, "cst_id", "left_anti")
    changed = incoming.checkpoint()
    records, rows = changed, versions(changed)
    if kept is not None:
        records, rows = untouched.unionByName(changed), kept.unionByName(rows)
    staged = [(*table, *warehouse.stage(df, *table)) for table, df in ((RECORDS, records), (HISTORY, rows))]
    warehouse.publish(staged)
    return warehouse.read(*HISTORY)


def run_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return update_customer_history(Bronze(spark, source_dir), warehouse_for(spark, source_dir))
