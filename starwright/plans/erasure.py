"""Erases customers who ask for it from every stored table that describes them, while sales totals stay as they are.

A person is known by customer ids in the CRM and by customer numbers, which the ERP extracts write in their own ways.
CRM and ERP rows of a requested customer go; sales lines stay, without the customer's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import text
from starwright.plans.gold import dim_customers
from starwright.plans.silver import BUILDERS, TABLE_ATTRS, AsOf, Silver
from starwright.schemas import GOLD, SILVER
from starwright.session import DEFAULT_AS_OF
from starwright.sources.bronze import Bronze, StoredBronze
from starwright.sources.warehouse import Warehouse

#: How each table names a customer: the column with the id, and the customer number made of its own column.
CUSTOMER_ID = {"crm_cust_info": "cst_id", "crm_sales_details": "sls_cust_id"}
CUSTOMER_NUMBER = {
    "crm_cust_info": lambda: plain_number("cst_key"),
    "erp_cust_az12": lambda: F.regexp_replace(plain_number("cid"), "^NAS", ""),
    "erp_loc_a101": lambda: F.replace(plain_number("cid"), F.lit("-")),
}
#: Tables whose rows stay, without the id.
ANONYMISED = ("crm_sales_details",)
PERSONAL = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details")


def plain_number(column: str) -> Column:
    """A customer number without surrounding spaces, in capitals."""
    return F.upper(text.trim_spaces(column))


def with_request(rows: DataFrame, table: str, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` with ``_requested``: whether the row's id or number is a requested customer's."""
    found, hits = rows, F.lit(False)
    for key, requested in ((CUSTOMER_ID.get(table), ids), (CUSTOMER_NUMBER.get(table), numbers)):
        if key is not None:
            value = F.col(key) if isinstance(key, str) else key()
            name = requested.columns[0]
            found = found.join(requested.withColumn(f"{name}_found", F.lit(True)), value == F.col(name), "left").drop(name)
            hits = hits | F.coalesce(f"{name}_found", F.lit(False))
    return found.select(*rows.columns, hits.alias("_requested"))


def store_personal_tables(bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF) -> None:
    """Store the tables that describe customers, and the silver tables and customer dimension built from them."""
    publish_with_followers({name: bronze[name] for name in PERSONAL}, warehouse, as_of)


def publish_with_followers(changed: dict[str, DataFrame], warehouse: Warehouse, as_of: AsOf) -> None:
    """Store new contents of bronze tables, rebuild what follows from them, and publish everything together."""
    staged, silver = [], {}

    def stage(df: DataFrame, layer: str, name: str) -> DataFrame:
        path, version, rows = warehouse.stage(df, layer, name)
        staged.append((layer, name, path, version, rows))
        return warehouse.spark.read.parquet(path)

    for name in PERSONAL:
        if name in changed:
            rows = stage(changed[name], "bronze", name)
            silver[name] = stage(BUILDERS[name](rows, as_of).select(*SILVER[name].fieldNames()), "silver", name)
        else:
            silver[name] = warehouse.read("silver", name)
    if set(changed) - set(ANONYMISED):
        tables = Silver(**{attribute: silver.get(name) for name, attribute in TABLE_ATTRS.items()})
        stage(dim_customers(tables).select(*GOLD["dim_customers"].fieldNames()), "gold", "dim_customers")
    warehouse.publish(staged)


def erase_customers(warehouse: Warehouse, requests: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Erase the customers whose ids are in ``requests`` (column ``cst_id``) from a warehouse.

    Their customer numbers are those of their CRM rows, and also lead to ERP rows and to CRM rows with another id or
    none. NULL and empty numbers match nothing. Tables with such rows are written anew together with all that is built
    from them; afterwards the versions replaced are removed, if this ``warehouse`` object has written them. Running
    again with the same requests finds nothing more and writes nothing.

    Returns one row for each bronze table: rows before, deleted and anonymised rows, and rows after.
    """
    bronze = StoredBronze(warehouse)
    ids = requests.select(F.col("cst_id").alias("_id")).where("_id IS NOT NULL").distinct().checkpoint()
    theirs = bronze.customers.join(ids, F.col("cst_id") == F.col("_id"), "left_semi")
    numbers = theirs.select(plain_number("cst_key").alias("_number")).where("_number != ''").distinct().checkpoint()
    counts, changed = [], {}
    for name in PERSONAL:
        rows = with_request(bronze[name], name, ids, numbers)
        before, hits = rows.agg(F.count(F.lit(1)), F.count_if("_requested")).first()
        if name in ANONYMISED:
            column = CUSTOMER_ID[name]
            kept = rows.withColumn(column, F.when(~F.col("_requested"), F.col(column)))
            counts.append((name, before, 0, hits, before))
        else:
            kept = rows.where(~F.col("_requested"))
            counts.append((name, before, hits, 0, before - hits))
        if hits:
            changed[name] = kept.drop("_requested")
    if changed:
        publish_with_followers(changed, warehouse, as_of)
        warehouse.remove_replaced()
    return warehouse.spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_deleted bigint, rows_anonymised bigint, rows_after bigint"
    )
