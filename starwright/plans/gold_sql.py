"""Reference SQL (DuckDB dialect) for the gold star schema and the flagship report, built on the silver
statements of :mod:`starwright.plans.silver_sql`."""

from starwright.plans.silver_sql import SILVER_CTES

_CUSTOMER_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender",
        "birthdate", "create_date",
    )
)
_PRODUCT_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "start_date", "product_number", "product_id", "product_name", "category_id", "category", "subcategory",
        "maintenance", "cost", "product_line",
    )
)

#: Common table expressions for silver plus dim_customers, dim_products and fact_sales.
GOLD_CTES = f"""
{SILVER_CTES},
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr END, d.gen, 'n/a') AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
  LEFT JOIN silver_locations l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY {_CUSTOMER_ORDER}) AS BIGINT) AS customer_key, * FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories g ON upper(rtrim(g.id)) = upper(rtrim(p.cat_id))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS BIGINT) AS product_key, * FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
)
"""

DIM_CUSTOMERS_SQL = f"""
WITH {GOLD_CTES}
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender,
       birthdate, create_date
FROM dim_customers
"""

DIM_PRODUCTS_SQL = f"""
WITH {GOLD_CTES}
SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance,
       cost, product_line, start_date
FROM dim_products
"""

FACT_SALES_SQL = f"""
WITH {GOLD_CTES}
SELECT * FROM fact_sales
"""

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
WITH {GOLD_CTES}
SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       CAST(count(*) AS BIGINT) AS order_lines
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY c.country, p.category
"""
