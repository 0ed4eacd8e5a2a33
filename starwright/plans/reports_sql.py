"""Reference SQL (DuckDB dialect) for the business reports, over the bronze tables registered as views under
their own names; run date 2025-04-01. Approximate reports have no statement here: their result is a
bounded estimate, checked against exact counts by the tests instead."""

from starwright.plans.gold_sql import GOLD_CTES
from starwright.plans.loads_sql import parsed_lines_sql
from starwright.plans.silver_sql import AS_OF_SQL, SILVER_CTES

_AS_OF_DATE = f"CAST({AS_OF_SQL} AS DATE)"

SALES_BY_PERIOD_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(month(sls_order_dt) AS INTEGER) AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY ROLLUP (year(sls_order_dt), month(sls_order_dt))
"""

RUNNING_SALES_TOTALS_SQL = f"""
WITH {SILVER_CTES},
monthly AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monthly_sales
  FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
)
SELECT order_month, monthly_sales,
       CAST(sum(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_sales,
       CAST(avg(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS moving_avg_3
FROM monthly
"""

SALES_GROWTH_YOY_SQL = f"""
WITH {GOLD_CTES},
yearly AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales_amount
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT y.category, y.order_year, y.sales_amount, p.sales_amount AS previous_sales,
       CASE WHEN p.sales_amount IS NULL OR p.sales_amount = 0 THEN NULL
            ELSE 100.0 * (y.sales_amount - p.sales_amount) / p.sales_amount END AS growth_pct
FROM yearly y
LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category AND p.order_year = y.order_year - 1
"""

SALES_CUBE_SQL = f"""
WITH {GOLD_CTES},
lines AS (
  SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
  FROM fact_sales f
  LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  LEFT JOIN dim_products p ON p.product_key = f.product_key
)
SELECT CAST(GROUPING(country, category, order_year) AS INTEGER) AS grouping_level, country, category, order_year,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(count(*) AS BIGINT) AS lines
FROM lines GROUP BY CUBE (country, category, order_year)
"""

_SALES_BY_COUNTRY_CATEGORY = """
SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY c.country, p.category
"""

CATEGORY_MIX_BY_COUNTRY_SQL = f"""
WITH {GOLD_CTES},
base AS (SELECT country, category, CAST(coalesce(sales_amount, 0) AS BIGINT) AS sales_amount
         FROM ({_SALES_BY_COUNTRY_CATEGORY}) t)
SELECT country, category, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE sales_amount / sum(sales_amount) OVER (PARTITION BY country) END AS share
FROM base
"""

_PRODUCT_PERFORMANCE = """
per AS (
  SELECT product_key, sum(sales_amount) AS rev, sum(quantity) AS units, count(DISTINCT trim(order_number)) AS orders
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1
),
pp AS (
  SELECT p.product_key, p.product_number, p.category, CAST(coalesce(rev, 0) AS BIGINT) AS revenue,
         CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(orders, 0) AS BIGINT) AS orders
  FROM dim_products p LEFT JOIN per ON per.product_key = p.product_key
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank,
         CASE WHEN sum(revenue) OVER (PARTITION BY category) = 0 THEN NULL
              ELSE revenue / sum(revenue) OVER (PARTITION BY category) END AS category_share
  FROM pp
)
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {GOLD_CTES}, {_PRODUCT_PERFORMANCE}
SELECT product_key, product_number, category, revenue, units, orders, category_rank, category_share FROM ranked
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {GOLD_CTES}, {_PRODUCT_PERFORMANCE}
SELECT category, category_rank, product_key, product_number, revenue FROM ranked WHERE category_rank <= 5
"""

HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {SILVER_CTES},
counts AS (SELECT upper(trim(sls_prd_key)) AS product, count(*) AS lines FROM silver_sales GROUP BY 1)
SELECT product, CAST(lines AS BIGINT) AS lines_estimate FROM counts
WHERE product IS NOT NULL AND lines >= 0.01 * (SELECT count(*) FROM silver_sales)
"""

PRICE_CHANGE_HISTORY_SQL = """
WITH versions AS (
  SELECT substr(prd_key, 7) AS prd_key, prd_id, CAST(prd_start_dt AS DATE) AS prd_start_dt,
         coalesce(prd_cost, 0) AS prd_cost, upper(rtrim(prd_key)) AS raw_key
  FROM crm_prd_info WHERE prd_key IS NOT NULL
),
ordered AS (
  SELECT *, lag(prd_cost) OVER w AS previous_cost, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY raw_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
)
SELECT prd_key, prd_id, prd_start_dt, previous_cost, prd_cost, CAST(prd_cost - previous_cost AS INTEGER) AS cost_change
FROM ordered WHERE n > 1
"""

_VERSION_AT_ORDER = """
at_order AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt AS order_date, s.sls_sales, s.sls_quantity,
         p.prd_id, p.cat_id, p.prd_cost, p.matched
  FROM silver_sales s
  LEFT JOIN (SELECT *, true AS matched FROM silver_products) p
    ON upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))
   AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
)
"""

PRODUCT_VERSION_AT_ORDER_SQL = f"""
WITH {SILVER_CTES}, {_VERSION_AT_ORDER}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date, sls_sales, prd_id, cat_id, prd_cost FROM at_order
"""

HISTORICAL_MARGIN_SQL = f"""
WITH {SILVER_CTES}, {_VERSION_AT_ORDER},
cats AS (SELECT upper(rtrim(id)) AS cid, min(cat) AS category FROM silver_categories GROUP BY 1)
SELECT c.category, CAST(year(a.order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(a.sls_sales) AS BIGINT) AS revenue,
       CAST(sum(CAST(a.sls_quantity AS BIGINT) * a.prd_cost) AS BIGINT) AS cost,
       CAST(sum(a.sls_sales) - sum(CAST(a.sls_quantity AS BIGINT) * a.prd_cost) AS BIGINT) AS margin
FROM at_order a LEFT JOIN cats c ON c.cid = upper(rtrim(a.cat_id))
WHERE a.order_date IS NOT NULL AND a.matched
GROUP BY 1, 2
"""

BASKET_PAIRS_SQL = f"""
WITH {SILVER_CTES},
items AS (
  SELECT DISTINCT trim(sls_ord_num) AS o, upper(trim(sls_prd_key)) AS p
  FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT a.p AS product_a, b.p AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ORDER_SUMMARY_SQL = f"""
WITH {SILVER_CTES}
SELECT trim(sls_ord_num) AS order_number, CAST(count(*) AS BIGINT) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units,
       CAST(sum(sls_sales) AS BIGINT) AS order_total, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
       CAST(max(sls_ship_dt) - min(sls_order_dt) AS INTEGER) AS ship_days
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1
"""

SHIPPING_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines,
       CAST(avg(sls_ship_dt - sls_order_dt) AS DOUBLE) AS avg_ship_days
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

_RFM = f"""
rfm AS (
  SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
         CAST({_AS_OF_DATE} - max(sls_order_dt) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT trim(sls_ord_num)) AS BIGINT) AS frequency,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
  FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1
)
"""

CUSTOMER_RFM_SQL = f"""
WITH {SILVER_CTES}, {_RFM}
SELECT customer_id, first_order, last_order, recency_days, frequency, monetary FROM rfm
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {SILVER_CTES}, {_RFM},
spans AS (
  SELECT customer_id, monetary,
         CAST((year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order)
              - CASE WHEN day(last_order) < day(first_order)
                      AND NOT (last_order = last_day(last_order) AND first_order = last_day(first_order))
                     THEN 1 ELSE 0 END AS INTEGER) AS lifespan_months
  FROM rfm
)
SELECT customer_id, lifespan_months, monetary,
       CASE WHEN lifespan_months >= 12 AND monetary > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 THEN 'Regular' ELSE 'New' END AS segment
FROM spans
"""

_CUSTOMER_MONTHS = """
active AS (
  SELECT DISTINCT sls_cust_id AS c, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
  FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
firsts AS (SELECT c, min(m) AS cohort FROM active GROUP BY c),
cm AS (SELECT a.c, a.m, f.cohort FROM active a JOIN firsts f USING (c))
"""

COHORT_RETENTION_SQL = f"""
WITH {SILVER_CTES}, {_CUSTOMER_MONTHS},
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cm.cohort AS cohort_month,
       CAST((year(m) - year(cm.cohort)) * 12 + month(m) - month(cm.cohort) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS customers, CAST(max(s.cohort_size) AS BIGINT) AS cohort_size
FROM cm JOIN sizes s ON s.cohort = cm.cohort
GROUP BY 1, 2
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH {SILVER_CTES}, {_CUSTOMER_MONTHS}
SELECT m AS order_month, CAST(count(*) FILTER (WHERE m = cohort) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m > cohort) AS BIGINT) AS returning_customers
FROM cm GROUP BY 1
"""

_AGE = (
    f"(year({_AS_OF_DATE}) - year(birthdate) - CASE WHEN month({_AS_OF_DATE}) < month(birthdate) OR "
    f"(month({_AS_OF_DATE}) = month(birthdate) AND day({_AS_OF_DATE}) < day(birthdate)) THEN 1 ELSE 0 END)"
)

CUSTOMER_AGE_BANDS_SQL = f"""
WITH {GOLD_CTES},
banded AS (
  SELECT customer_key,
         CASE WHEN birthdate IS NULL THEN 'unknown' WHEN {_AGE} < 20 THEN 'under 20' WHEN {_AGE} < 30 THEN '20-29'
              WHEN {_AGE} < 40 THEN '30-39' WHEN {_AGE} < 50 THEN '40-49' WHEN {_AGE} < 60 THEN '50-59'
              WHEN {_AGE} < 70 THEN '60-69' ELSE '70 and over' END AS age_band
  FROM dim_customers
),
spend AS (SELECT b.age_band, sum(f.sales_amount) AS amount FROM fact_sales f JOIN banded b USING (customer_key) GROUP BY 1),
people AS (SELECT age_band, count(*) AS customers FROM banded GROUP BY 1)
SELECT p.age_band, CAST(p.customers AS BIGINT) AS customers, CAST(coalesce(s.amount, 0) AS BIGINT) AS sales_amount
FROM people p LEFT JOIN spend s USING (age_band)
"""

CUSTOMER_SALES_PROFILE_SQL = f"""
WITH {GOLD_CTES},
per AS (
  SELECT customer_key, count(DISTINCT trim(order_number)) AS orders, sum(sales_amount) AS amount,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1
)
SELECT c.customer_key, c.customer_id, c.country, c.gender, CAST(coalesce(per.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(per.amount, 0) AS BIGINT) AS sales_amount, per.first_order, per.last_order
FROM dim_customers c LEFT JOIN per ON per.customer_key = c.customer_key
"""

_LAGS = {
    "crm_cust_info": "cst_create_date",
    "crm_prd_info": "CAST(prd_start_dt AS DATE)",
    "crm_sales_details": (
        "CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 "
        "THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END"
    ),
}

DELIVERY_FRESHNESS_SQL = "SELECT source, CAST(count(*) AS BIGINT) AS lines, CAST(count(lag) AS BIGINT) AS dated_lines, " \
    "CAST(avg(lag) AS DOUBLE) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days, " \
    "CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_lines FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{src}' AS source, CAST(received_at AS DATE) - ({expr}) AS lag "
        f"FROM ({parsed_lines_sql(src)}) p WHERE is_data AND reason IS NULL"
        for src, expr in _LAGS.items()
    ) + ") t GROUP BY source"
