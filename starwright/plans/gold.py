"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with dense surrogate keys (range-partitioned numbering, never a single-partition
window). The fact looks its keys up with left joins that keep every sales line. Reports that only need
dimension attributes use :func:`sales_with_attributes`, which joins the same dimension rows without
numbering them, and can pre-aggregate the sales lines before the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import text
from starwright.operators import history, joins, keys
from starwright.plans.silver import AsOf, Silver, silver_sources
from starwright.session import DEFAULT_AS_OF

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)
FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def resolved_gender(crm: Column, erp: Column, missing: str = text.NOT_AVAILABLE) -> Column:
    """CRM gender wins unless it is n/a or NULL; then the ERP gender; then n/a."""
    return F.coalesce(F.when(crm != missing, crm), erp, F.lit(missing))


def customer_rows(silver: Silver) -> DataFrame:
    """Dimension customer rows before numbering: silver customers with every matching demographics and
    location row (cid equal to cst_key ignoring case and trailing spaces)."""
    demo = silver.demographics.select(F.col("cid").alias("_d_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = silver.locations.select(F.col("cid").alias("_l_cid"), "cntry")
    enriched = joins.enrich(silver.customers, [(demo, "cst_key", "_d_cid"), (loc, "cst_key", "_l_cid")])
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolved_gender(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(silver: Silver) -> DataFrame:
    """Dimension product rows before numbering: current versions with every matching category row."""
    current = history.current_versions(silver.products, "prd_end_dt")
    cats = silver.categories.select(
        F.col("id").alias("_c_id"), F.col("cat").alias("_cat"), F.col("subcat").alias("_subcat"),
        F.col("maintenance").alias("_maint"),
    )
    enriched = joins.enrich(current, [(cats, "cat_id", "_c_id")])
    return enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_customers(silver: Silver) -> DataFrame:
    """Customer dimension numbered by customer_id, then every other column (a total order)."""
    rows = customer_rows(silver)
    return keys.surrogate_keys(rows, list(CUSTOMER_COLUMNS), "customer_key").select("customer_key", *CUSTOMER_COLUMNS)


def dim_products(silver: Silver) -> DataFrame:
    """Product dimension numbered by start date, product number, then every other column."""
    rows = product_rows(silver)
    order = ["start_date", "product_number"] + [c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number")]
    return keys.surrogate_keys(rows, order, "product_key").select("product_key", *PRODUCT_COLUMNS)


def fact_sales(silver: Silver, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with product and customer surrogate keys; unmatched lines keep a NULL key, several
    matches multiply the line. Products link to their current version whatever the order date."""
    lines = joins.lookup_surrogate_keys(silver.sales, [
        (products, "sls_prd_key", "product_number", "product_key", True),
        (customers, "sls_cust_id", "customer_id", "customer_key", False),
    ])
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass
class Gold:
    """The star schema of one silver snapshot."""

    silver: Silver
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    @classmethod
    def from_silver(cls, silver: Silver) -> "Gold":
        customers = dim_customers(silver)
        products = dim_products(silver)
        return cls(silver, customers, products, fact_sales(silver, products, customers))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def gold_sources(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> Gold:
    return Gold.from_silver(silver_sources(spark, source_dir, as_of))


def sales_with_attributes(
    silver: Silver,
    group_by: Sequence[str | Column] = (),
    product_attrs: Sequence[str] = (),
    customer_attrs: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Sales at the fact's grain with dimension attributes, without numbering the dimensions.

    Each sales line meets every current product row of its product number and every dimension row of its
    customer, exactly as the fact does (a product number under two categories, or a customer with two
    location rows, multiplies the line) - so the result equals the fact joined back to its dimensions.

    With ``measures`` (partial aggregates over silver sales columns such as ``F.sum("sls_sales")``), lines meet
    their products first and are then aggregated per (customer id, product attributes, ``group_by``). Products are
    few, so sales are shuffled once, for that aggregation, and the customer join sees one row per combination;
    callers combine the partial measures after the join.
    """
    prod = product_rows(silver).select(text.text_key("product_number").alias("_pk"), *product_attrs)
    sales = silver.sales.join(prod, text.text_key("sls_prd_key") == F.col("_pk"), "left").drop("_pk")
    customer = F.col("sls_cust_id").alias("_cust")
    sales = sales.groupBy(customer, *product_attrs, *group_by).agg(*measures) if measures else sales.select("*", customer)
    cust = customer_rows(silver).select(F.col("customer_id").alias("_ck"), *customer_attrs)
    return sales.join(cust, F.col("_cust") == F.col("_ck"), "left").drop("_ck")


def sales_by_country_category(silver: Silver) -> DataFrame:
    """Total sales amount and fact rows per (customer country, product category); NULL is its own group.

    Sales are summed per (customer, category) before meeting the customers, so that join and the final shuffle
    carry one row per combination rather than one per line.
    """
    partial = sales_with_attributes(
        silver,
        product_attrs=["category"],
        customer_attrs=["country"],
        measures=[F.sum("sls_sales").alias("_amount"), F.count(F.lit(1)).alias("_lines")],
    )
    return partial.groupBy("country", "category").agg(
        F.sum("_amount").cast("bigint").alias("sales_amount"), F.sum("_lines").cast("bigint").alias("order_lines")
    )


def run_sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_country_category(silver_sources(spark, source_dir))


def run_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customers(silver_sources(spark, source_dir))


def run_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_products(silver_sources(spark, source_dir))


def run_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_sources(spark, source_dir).fact_sales


def run_preview_fact_sales(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` rows of the sales fact, for a quick look (a row cap is the point of this report)."""
    return gold_sources(spark, source_dir).fact_sales.limit(n)
