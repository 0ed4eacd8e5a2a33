"""Reference SQL (DuckDB dialect) for the bridge from raw to reported sales."""

from starwright.plans.gold_sql import GOLD_CTES
from starwright.plans.silver_sql import SILVER_SALES_SQL

_ORDER_DATE = "try_strptime(CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(sls_order_dt AS VARCHAR) END, '%Y%m%d')"

SALES_BRIDGE_SQL = f"""
WITH {GOLD_CTES},
distinct_lines AS (SELECT DISTINCT * FROM crm_sales_details),
silver_once AS ({SILVER_SALES_SQL.replace("FROM crm_sales_details", "FROM distinct_lines")}),
parts AS (
  SELECT year({_ORDER_DATE}) AS order_year, sls_sales AS raw, 0 AS silver, 0 AS once, 0 AS fact, 0 AS open FROM crm_sales_details
  UNION ALL SELECT year(sls_order_dt), 0, sls_sales, 0, 0, 0 FROM silver_sales
  UNION ALL SELECT year(sls_order_dt), 0, 0, sls_sales, 0, 0 FROM silver_once
  UNION ALL SELECT year(order_date), 0, 0, 0, sales_amount,
                   CASE WHEN product_key IS NULL OR customer_key IS NULL THEN sales_amount ELSE 0 END FROM fact_sales
),
sums AS (
  SELECT order_year, coalesce(sum(raw), 0) AS raw, coalesce(sum(silver), 0) AS silver, coalesce(sum(once), 0) AS once,
         coalesce(sum(fact), 0) AS fact, coalesce(sum(open), 0) AS open
  FROM parts GROUP BY order_year
)
SELECT CAST(order_year AS INTEGER) AS order_year, CAST(raw AS BIGINT) AS raw_sales, CAST(silver - raw AS BIGINT) AS repair_effect,
       CAST(fact - silver AS BIGINT) AS match_effect, CAST(fact AS BIGINT) AS reported_sales,
       CAST(silver - once AS BIGINT) AS repeated_sales, CAST(open AS BIGINT) AS unassigned_sales
FROM sums
"""
