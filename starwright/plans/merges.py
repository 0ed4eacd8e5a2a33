"""Merging delivered records into silver, and surrogate keys that survive reloads.

Without a transactional table format, a merge is copy-on-write: the merged table is written as a new
version and published, so readers never see a half-applied merge. Only the keys a delivery touches are
recomputed; the rows of every other key are carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import text
from starwright.operators import history, keys
from starwright.plans.silver import (
    CUSTOMER_TIE_BREAKERS,
    AsOf,
    customers_from_bronze,
    products_with_raw_key,
)
from starwright.schemas import BRONZE
from starwright.session import DEFAULT_AS_OF
from starwright.sources import delivery
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse, warehouse_for

CUSTOMER_COLUMNS = BRONZE["crm_cust_info"].fieldNames()
PRODUCT_COLUMNS = BRONZE["crm_prd_info"].fieldNames()


def delivered_records(lines: DataFrame, source: str) -> DataFrame:
    """Accepted delivered records of one source, typed as its bronze table, with file and line lineage."""
    parsed = delivery.parse_lines(lines, source)
    return delivery.accepted_rows(parsed).select("file_name", "line_no", *BRONZE[source].fieldNames())


# -- customers ----------------------------------------------------------------------------------------------
def newest_records(records: DataFrame) -> DataFrame:
    """The winning raw record per customer id (newest date, NULLs last; ties by the raw columns)."""
    return history.latest_per_key(
        history.drop_null_keys(records.select(*CUSTOMER_COLUMNS), ["cst_id"]),
        keys=["cst_id"], newest="cst_create_date", tie_breakers=CUSTOMER_TIE_BREAKERS,
    )


def merge_customer_records(current_winners: DataFrame, delivered: DataFrame) -> DataFrame:
    """New winning raw record per id: ids the delivery does not mention keep their record; for the others
    the delivered records compete with the current winner under the same ranking. Applying the same
    delivery again changes nothing, and the order of deliveries does not matter."""
    incoming = delivered.select(*CUSTOMER_COLUMNS).where(F.col("cst_id").isNotNull())
    touched = incoming.select("cst_id").distinct()
    untouched = current_winners.join(touched, "cst_id", "left_anti")
    contenders = current_winners.join(touched, "cst_id", "left_semi").unionByName(incoming)
    return untouched.unionByName(newest_records(contenders))


def upsert_customers(
    bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the bronze table's and the delivered customer records into the silver customer table; returns it.

    The raw winning record of every id is kept beside silver (``silver.crm_cust_info_records``), because
    ties are broken on raw values that cleaning changes. Both tables are published together.
    """
    spark = bronze.spark
    delivered = delivered_records(bronze.extract_lines, "crm_cust_info").select(*CUSTOMER_COLUMNS)
    incoming = bronze.customers.select(*CUSTOMER_COLUMNS).unionByName(delivered)
    if warehouse.exists("silver", "crm_cust_info_records"):
        merged = merge_customer_records(warehouse.read("silver", "crm_cust_info_records"), incoming)
    else:
        merged = newest_records(incoming)
    rpath, rversion, rrows = warehouse.stage(merged, "silver", "crm_cust_info_records")
    stored = spark.read.parquet(rpath)
    silver = customers_from_bronze(stored, as_of)
    spath, sversion, srows = warehouse.stage(silver, "silver", "crm_cust_info")
    warehouse.publish([
        ("silver", "crm_cust_info_records", rpath, rversion, rrows),
        ("silver", "crm_cust_info", spath, sversion, srows),
    ])
    return warehouse.read("silver", "crm_cust_info")


# -- products -----------------------------------------------------------------------------------------------
def merge_product_versions(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """All raw product versions with lineage: the current ones plus delivered lines not merged before
    (identified by file and line number), so a rerun adds nothing."""
    fresh = delivered.join(
        current.where(F.col("file_name").isNotNull()).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    )
    return current.unionByName(fresh.select("file_name", "line_no", *PRODUCT_COLUMNS))


def changed_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """``prd_key`` (normalised) of products whose bag of raw versions differs between two tables."""
    row = F.xxhash64(*PRODUCT_COLUMNS).cast("decimal(20,0)")

    def per_key(versions: DataFrame, sign: int) -> DataFrame:
        return versions.select(text.text_key("prd_key").alias("prd_key"), F.lit(sign).alias("n"), (row * sign).alias("h"))

    both = per_key(before, -1).unionByName(per_key(after, 1))
    sums = both.groupBy("prd_key").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return sums.where("n != 0 or h != 0").select("prd_key")


def rebuild_touched_history(
    previous_silver: DataFrame | None, versions: DataFrame, touched_keys: DataFrame, as_of: AsOf
) -> DataFrame:
    """Silver product history after a merge: histories of the touched raw keys are rebuilt from all their
    versions; every other key keeps its previous silver rows."""
    touched = touched_keys.select(text.text_key("prd_key").alias("_tk")).distinct()
    if previous_silver is None:
        return products_with_raw_key(versions.select(*PRODUCT_COLUMNS), as_of)
    keep = previous_silver.join(touched, text.text_key("_raw_key").eqNullSafe(F.col("_tk")), "left_anti")
    rebuilt_source = versions.join(touched, text.text_key("prd_key").eqNullSafe(F.col("_tk")), "left_semi")
    rebuilt = products_with_raw_key(rebuilt_source.select(*PRODUCT_COLUMNS), as_of)
    return keep.unionByName(rebuilt)


def merge_products(bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Merge delivered product versions into the silver product history; returns the merged history.

    A delivered version closes the previous open version of its raw key on the day before it starts.
    Raw versions (with delivery lineage) are kept in ``silver.crm_prd_info_versions`` so reruns are
    idempotent.
    """
    spark = bronze.spark
    delivered = delivered_records(bronze.extract_lines, "crm_prd_info")
    current = bronze.products.select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), *PRODUCT_COLUMNS
    )
    earlier = previous = None
    if warehouse.exists("silver", "crm_prd_info_versions"):
        earlier = warehouse.read("silver", "crm_prd_info_versions")
        previous = warehouse.read("silver", "crm_prd_info_history")
        current = current.unionByName(earlier.where(F.col("file_name").isNotNull()))
    versions = merge_product_versions(current, delivered)
    vpath, vversion, vrows = warehouse.stage(versions, "silver", "crm_prd_info_versions")
    stored_versions = spark.read.parquet(vpath)
    changed = stored_versions if earlier is None else changed_products(earlier, stored_versions)
    history_rows = rebuild_touched_history(previous, stored_versions, changed.select("prd_key"), as_of)
    hpath, hversion, hrows = warehouse.stage(history_rows, "silver", "crm_prd_info_history")
    stored_history = spark.read.parquet(hpath)
    silver = stored_history.drop("_raw_key")
    spath, sversion, srows = warehouse.stage(silver, "silver", "crm_prd_info")
    warehouse.publish([
        ("silver", "crm_prd_info_versions", vpath, vversion, vrows),
        ("silver", "crm_prd_info_history", hpath, hversion, hrows),
        ("silver", "crm_prd_info", spath, sversion, srows),
    ])
    return warehouse.read("silver", "crm_prd_info")


# -- stable surrogate keys ----------------------------------------------------------------------------------
def update_customer_key_map(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Append keys for customer ids not yet mapped (the next numbers, ascending by id); existing pairs are
    never changed. Returns the whole map."""
    existing = warehouse.read_appended("gold", "customer_key_map", None)
    if existing is None:
        first = keys.dense_keys(customers.select(F.col("cst_id").alias("customer_id")).distinct(), ["customer_id"], "customer_key")
        warehouse.append(first.select("customer_id", "customer_key"), "gold", "customer_key_map")
    else:
        new_pairs = keys.extend_key_map(existing, customers.select(F.col("cst_id").alias("customer_id")), "customer_id", "customer_key")
        warehouse.append(new_pairs, "gold", "customer_key_map")
    return warehouse.read_appended("gold", "customer_key_map", None)


def stable_customer_keys(bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Number the silver customers of the bronze table first, then merge the deliveries and give new
    customers the next numbers; known customers keep their key."""
    update_customer_key_map(warehouse, customers_from_bronze(bronze.customers, as_of))
    merged = upsert_customers(bronze, warehouse, as_of)
    return update_customer_key_map(warehouse, merged).select("customer_id", "customer_key")


# -- entry points taking (spark, source folder) -------------------------------------------------------------
def run_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = upsert_customers(Bronze(spark, source_dir), warehouse_for(spark, source_dir))
    return merged.select(*CUSTOMER_COLUMNS)


def run_product_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = merge_products(Bronze(spark, source_dir), warehouse_for(spark, source_dir))
    return merged.drop("dwh_create_date")


def run_stable_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return stable_customer_keys(Bronze(spark, source_dir), warehouse_for(spark, source_dir))
