"""Reference SQL (DuckDB dialect) for merging deliveries into silver and for stable customer keys, over the
tables registered as views under their own names; run date 2025-04-01."""

from starwright.plans.loads_sql import parsed_lines_sql
from starwright.plans.silver_sql import silver_customers_sql, silver_products_sql

_CUSTOMER_COLUMNS = "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"
_PRODUCT_COLUMNS = "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt"

_MERGED_CUSTOMERS = f"""
merged_customers AS (
  SELECT {_CUSTOMER_COLUMNS} FROM crm_cust_info
  UNION ALL
  SELECT {_CUSTOMER_COLUMNS} FROM ({parsed_lines_sql("crm_cust_info")}) p WHERE is_data AND reason IS NULL
)
"""

CUSTOMER_UPSERT_SQL = f"""
WITH {_MERGED_CUSTOMERS}
SELECT {_CUSTOMER_COLUMNS} FROM ({silver_customers_sql("merged_customers")}) s
"""

PRODUCT_HISTORY_MERGE_SQL = f"""
WITH merged_products AS (
  SELECT {_PRODUCT_COLUMNS} FROM crm_prd_info
  UNION ALL
  SELECT {_PRODUCT_COLUMNS} FROM ({parsed_lines_sql("crm_prd_info")}) p WHERE is_data AND reason IS NULL
)
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM ({silver_products_sql("merged_products")}) s
"""

STABLE_SURROGATE_KEYS_SQL = f"""
WITH {_MERGED_CUSTOMERS},
first_map AS (
  SELECT cst_id AS customer_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key
  FROM (SELECT DISTINCT cst_id FROM ({silver_customers_sql("crm_cust_info")}) s) d
),
new_ids AS (
  SELECT DISTINCT cst_id FROM ({silver_customers_sql("merged_customers")}) s
  WHERE cst_id NOT IN (SELECT customer_id FROM first_map)
)
SELECT customer_id, customer_key FROM first_map
UNION ALL
SELECT cst_id, CAST((SELECT coalesce(max(customer_key), 0) FROM first_map) + row_number() OVER (ORDER BY cst_id) AS BIGINT)
FROM new_ids
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_MERGED_CUSTOMERS},
records AS ({silver_customers_sql("merged_customers", "cst_id, cst_create_date")}),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR (cst_firstname, cst_lastname, cst_marital_status, cst_gndr) IS DISTINCT FROM
       lag((cst_firstname, cst_lastname, cst_marital_status, cst_gndr)) OVER w AS is_new
  FROM records WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST)
)
SELECT cst_id AS customer_id, cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status,
       cst_gndr AS gender, cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST) - 1 AS valid_to
FROM marked WHERE is_new
"""
