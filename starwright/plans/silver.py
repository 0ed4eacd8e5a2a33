"""Silver layer: one cleaning job per bronze table.

Each ``*_from_bronze`` function is a lazy DataFrame transform. Customers need one shuffle (the newest record
per id), products one (the version window per product key); sales, demographics, locations and categories
are pure projections with no shuffle, so they stream straight from the bronze scan into the write.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import text
from starwright.operators import cleanse, history
from starwright.schemas import BRONZE, SILVER
from starwright.session import DEFAULT_AS_OF
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse, warehouse_for

AsOf = _dt.datetime | _dt.date | str

#: Raw columns that break ties between customer records created on the same day, compared in this order.
CUSTOMER_TIE_BREAKERS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customers_from_bronze(crm_cust_info: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One newest record per non-NULL ``cst_id``, names trimmed, marital status and gender decoded."""
    newest = history.latest_per_key(
        cleanse.drop_null_keys(crm_cust_info, ["cst_id"]),
        keys=["cst_id"],
        newest="cst_create_date",
        tie_breakers=CUSTOMER_TIE_BREAKERS,
    )
    return cleanse.audit_stamp(clean_customers(newest), as_of)


def clean_customers(records: DataFrame) -> DataFrame:
    """Customer records with names trimmed, marital status and gender decoded."""
    cleaned = cleanse.trim_columns(records, ["cst_firstname", "cst_lastname"])
    cleaned = cleanse.decode_codes(cleaned, "cst_marital_status", text.MARITAL_STATUS_CODES)
    return cleanse.decode_codes(cleaned, "cst_gndr", text.GENDER_CODES)


def products_from_bronze(crm_prd_info: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every product version kept; key split into category id and product number, cost defaulted to 0,
    line decoded, and validity rebuilt: a version ends the day before the next version of the same raw key
    starts. The window runs over the full raw key before it is split."""
    return products_with_raw_key(crm_prd_info, as_of).drop("_raw_key")


#: Product key layout: characters 1-5 are the category id (with '-' for '_'), 7 onward the product number.
PRODUCT_KEY_PARTS = {"cat_id": (1, 5, ("-", "_")), "prd_key": (7, None, None)}


def products_with_raw_key(crm_prd_info: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """:func:`products_from_bronze` plus the full raw product key as ``_raw_key``, which groups versions."""
    with_end = history.validity_intervals(
        crm_prd_info, text.text_key("prd_key"), start="prd_start_dt", order_tie="prd_id", end_name="prd_end_dt_new"
    ).withColumn("_raw_key", F.col("prd_key"))
    cleaned = cleanse.split_composite_key(with_end, "prd_key", PRODUCT_KEY_PARTS)
    cleaned = cleanse.fill_defaults(cleaned, {"prd_cost": 0})
    cleaned = cleanse.decode_codes(cleaned, "prd_line", text.PRODUCT_LINE_CODES)
    cleaned = cleanse.truncate_to_date(cleaned, ["prd_start_dt"])
    cleaned = cleaned.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
        F.col("prd_end_dt_new").alias("prd_end_dt"), "_raw_key",
    )
    return cleanse.audit_stamp(cleaned, as_of)


def sales_from_bronze(
    crm_sales_details: DataFrame, as_of: AsOf = DEFAULT_AS_OF, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every sales line kept; integer dates converted, amount and price repaired from the raw values in one
    projection (so the two repairs never see each other's output). ``carry`` columns pass through at the end."""
    lines = crm_sales_details.select(*BRONZE["crm_sales_details"].fieldNames(), *carry)
    cleaned = cleanse.convert_int_dates(lines, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    cleaned = cleanse.repair_measures(cleaned, "sls_sales", "sls_quantity", "sls_price")
    stamped = cleanse.audit_stamp(cleaned, as_of)
    return stamped.select(*[c for c in stamped.columns if c not in carry], *carry)


def demographics_from_bronze(erp_cust_az12: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every row kept: NAS prefix removed, future birthdates nulled, gender standardised."""
    cleaned = cleanse.strip_key_prefix(erp_cust_az12.select("cid", "bdate", "gen"), "cid", "NAS")
    cleaned = cleanse.null_future_dates(cleaned, "bdate", as_of)
    cleaned = cleanse.decode_synonyms(cleaned, "gen", text.GENDER_SYNONYMS)
    return cleanse.audit_stamp(cleaned, as_of)


def locations_from_bronze(erp_loc_a101: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every row kept: dashes removed from customer numbers, country names normalised."""
    cleaned = cleanse.strip_key_separators(erp_loc_a101.select("cid", "cntry"), "cid", "-")
    cleaned = cleanse.normalize_values(cleaned, "cntry", text.COUNTRY_ALIASES)
    return cleanse.audit_stamp(cleaned, as_of)


def categories_from_bronze(erp_px_cat_g1v2: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The category lookup copied unchanged."""
    return cleanse.audit_stamp(erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance"), as_of)


#: Silver builders by source table name, in load order.
BUILDERS = {
    "crm_cust_info": customers_from_bronze,
    "crm_prd_info": products_from_bronze,
    "crm_sales_details": sales_from_bronze,
    "erp_cust_az12": demographics_from_bronze,
    "erp_loc_a101": locations_from_bronze,
    "erp_px_cat_g1v2": categories_from_bronze,
}


@dataclass
class Silver:
    """The six silver tables of one run, lazily computed from bronze (or read from the warehouse)."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    @classmethod
    def from_bronze(cls, bronze: Bronze, as_of: AsOf = DEFAULT_AS_OF) -> "Silver":
        return cls(
            customers=customers_from_bronze(bronze.customers, as_of),
            products=products_from_bronze(bronze.products, as_of),
            sales=sales_from_bronze(bronze.sales, as_of),
            demographics=demographics_from_bronze(bronze.demographics, as_of),
            locations=locations_from_bronze(bronze.locations, as_of),
            categories=categories_from_bronze(bronze.categories, as_of),
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Silver":
        return cls(**{attr: warehouse.read("silver", name) for name, attr in TABLE_ATTRS.items()})

    def table(self, name: str) -> DataFrame:
        return getattr(self, TABLE_ATTRS[name])


TABLE_ATTRS = {
    "crm_cust_info": "customers",
    "crm_prd_info": "products",
    "crm_sales_details": "sales",
    "erp_cust_az12": "demographics",
    "erp_loc_a101": "locations",
    "erp_px_cat_g1v2": "categories",
}


def silver_sources(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> Silver:
    return Silver.from_bronze(Bronze(spark, source_dir), as_of)


def refresh_silver_table(
    spark: SparkSession, source_dir: str, name: str, as_of: AsOf = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Full refresh of one silver table from ``<source_dir>/<name>.parquet``; returns the stored table."""
    warehouse = warehouse_for(spark, source_dir, root)
    df = BUILDERS[name](Bronze(spark, source_dir)[name], as_of)
    warehouse.full_refresh(df.select(*SILVER[name].fieldNames()), "silver", name)
    return warehouse.read("silver", name)


def refresh_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_cust_info")


def refresh_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_prd_info")


def refresh_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "crm_sales_details")


def refresh_silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_cust_az12")


def refresh_silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_loc_a101")


def refresh_silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_silver_table(spark, source_dir, "erp_px_cat_g1v2")
