"""Declared schemas of the warehouse layers. Schemas are fixed, never inferred; every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}


def schema_of(*fields: tuple[str, str]) -> StructType:
    """A schema of nullable columns from (name, SQL type name) pairs; needs no running Spark session."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


#: Widest text value a warehouse column may hold, in characters (Unicode code points).
TEXT_WIDTH = 50

# Bronze tables, in the column order of their CSV extracts.
BRONZE = {
    "crm_cust_info": schema_of(("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"), ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date")),
    "crm_prd_info": schema_of(("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"), ("prd_line", "string"), ("prd_start_dt", "timestamp_ntz"), ("prd_end_dt", "timestamp_ntz")),
    "crm_sales_details": schema_of(("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"), ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"), ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int")),
    "erp_cust_az12": schema_of(("cid", "string"), ("bdate", "date"), ("gen", "string")),
    "erp_loc_a101": schema_of(("cid", "string"), ("cntry", "string")),
    "erp_px_cat_g1v2": schema_of(("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")),
}

#: Raw CSV deliveries, one row per line of a delivered file.
EXTRACT_LINES = schema_of(("file_name", "string"), ("source", "string"), ("line_no", "bigint"), ("line", "string"), ("received_at", "timestamp_ntz"))

# Silver tables: each ends with the load timestamp dwh_create_date.
SILVER = {
    "crm_cust_info": schema_of(("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"), ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date"), ("dwh_create_date", "timestamp_ntz")),
    "crm_prd_info": schema_of(("prd_id", "bigint"), ("cat_id", "string"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"), ("prd_line", "string"), ("prd_start_dt", "date"), ("prd_end_dt", "date"), ("dwh_create_date", "timestamp_ntz")),
    "crm_sales_details": schema_of(("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"), ("sls_order_dt", "date"), ("sls_ship_dt", "date"), ("sls_due_dt", "date"), ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"), ("dwh_create_date", "timestamp_ntz")),
    "erp_cust_az12": schema_of(("cid", "string"), ("bdate", "date"), ("gen", "string"), ("dwh_create_date", "timestamp_ntz")),
    "erp_loc_a101": schema_of(("cid", "string"), ("cntry", "string"), ("dwh_create_date", "timestamp_ntz")),
    "erp_px_cat_g1v2": schema_of(("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"), ("dwh_create_date", "timestamp_ntz")),
}

# Gold star schema.
GOLD = {
    "dim_customers": schema_of(("customer_key", "bigint"), ("customer_id", "bigint"), ("customer_number", "string"), ("first_name", "string"), ("last_name", "string"), ("country", "string"), ("marital_status", "string"), ("gender", "string"), ("birthdate", "date"), ("create_date", "date")),
    "dim_products": schema_of(("product_key", "bigint"), ("product_id", "bigint"), ("product_number", "string"), ("product_name", "string"), ("category_id", "string"), ("category", "string"), ("subcategory", "string"), ("maintenance", "string"), ("cost", "int"), ("product_line", "string"), ("start_date", "date")),
    "fact_sales": schema_of(("order_number", "string"), ("product_key", "bigint"), ("customer_key", "bigint"), ("order_date", "date"), ("shipping_date", "date"), ("due_date", "date"), ("sales_amount", "int"), ("quantity", "int"), ("price", "int")),
}

#: The six source tables in load order.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

#: Sources that arrive as CSV deliveries in ``extract_lines``.
DELIVERED_SOURCES = ("crm_cust_info", "crm_prd_info", "crm_sales_details")
