"""Reference SQL (DuckDB dialect) for the quality checks and profiles, over the bronze tables registered as
views under their own names; run date 2025-04-01."""

from starwright.plans.gold_sql import GOLD_CTES
from starwright.plans.silver_sql import AS_OF_SQL, SILVER_CTES

_UNTRIMMED = [
    ("crm_cust_info", "cst_key"), ("crm_cust_info", "cst_firstname"), ("crm_cust_info", "cst_lastname"),
    ("crm_prd_info", "prd_nm"),
    ("erp_px_cat_g1v2", "cat"), ("erp_px_cat_g1v2", "subcat"), ("erp_px_cat_g1v2", "maintenance"),
]

UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t} WHERE {c} != trim({c}) GROUP BY {c}"
    for t, c in _UNTRIMMED
)

SALES_DATE_VIOLATIONS_SQL = f"""
WITH {SILVER_CTES}
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL) AS missing_date,
       coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false) AS bad_order
FROM silver_sales
WHERE sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL
   OR sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

MALFORMED_INT_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM crm_sales_details "
    f"WHERE {c} <= 0 OR length(CAST({c} AS VARCHAR)) != 8 GROUP BY {c}"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)

MEASURE_VIOLATIONS_SQL = f"""
WITH {SILVER_CTES}
SELECT sls_sales, sls_quantity, sls_price, CAST(count(*) AS BIGINT) AS rows
FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
GROUP BY 1, 2, 3
"""

BIRTHDATE_RANGE_VIOLATIONS_SQL = f"""
WITH {SILVER_CTES}
SELECT bdate, CAST(count(*) AS BIGINT) AS rows FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > CAST({AS_OF_SQL} AS DATE)
GROUP BY 1
"""

PRODUCT_COST_VIOLATIONS_SQL = """
SELECT prd_id, prd_key, prd_cost, coalesce(prd_cost, 0) AS clean_cost FROM crm_prd_info
WHERE prd_cost IS NULL OR prd_cost < 0
"""

_DOMAINS = [
    ("crm_cust_info", "silver_customers", "cst_marital_status", "('Single', 'Married', 'n/a')"),
    ("crm_cust_info", "silver_customers", "cst_gndr", "('Female', 'Male', 'n/a')"),
    ("crm_prd_info", "silver_products", "prd_line", "('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a')"),
    ("erp_cust_az12", "silver_demographics", "gen", "('Female', 'Male', 'n/a')"),
    ("erp_px_cat_g1v2", "silver_categories", "maintenance", "('Yes', 'No')"),
    ("erp_loc_a101", "silver_locations", "cntry", None),
]

VALUE_DOMAIN_SQL = f"WITH {SILVER_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows, "
    + (f"coalesce({c} IN {allowed}, false)" if allowed else "CAST(NULL AS BOOLEAN)")
    + f" AS allowed FROM {v} GROUP BY {c}"
    for t, v, c, allowed in _DOMAINS
)

VALUE_COMBINATIONS_SQL = f"""
WITH {GOLD_CTES}
SELECT DISTINCT category, subcategory FROM product_rows
ORDER BY category ASC NULLS FIRST, subcategory ASC NULLS FIRST
"""

COUNTRY_LISTING_SQL = f"""
WITH {SILVER_CTES}
SELECT cntry AS country, CAST(count(*) AS BIGINT) AS rows FROM silver_locations GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
"""

SOURCE_CONFLICTS_SQL = f"""
WITH {SILVER_CTES}
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr END, d.gen, 'n/a') AS resolved,
       CAST(count(*) AS BIGINT) AS rows
FROM silver_customers c LEFT JOIN silver_demographics d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
GROUP BY 1, 2
"""

REPAIR_SUMMARY_SQL = f"""
WITH {SILVER_CTES},
pairs AS (
  SELECT b.sls_sales AS old_sales, b.sls_quantity AS quantity, b.sls_price AS old_price,
         CAST(CASE WHEN b.sls_sales IS NULL OR b.sls_sales <= 0
                     OR (b.sls_quantity * abs(b.sls_price) IS NOT NULL AND b.sls_sales != b.sls_quantity * abs(b.sls_price))
                   THEN b.sls_quantity * abs(b.sls_price) ELSE b.sls_sales END AS INTEGER) AS new_sales,
         CAST(CASE WHEN b.sls_price > 0 THEN b.sls_price ELSE b.sls_sales // nullif(b.sls_quantity, 0) END AS INTEGER)
           AS new_price
  FROM crm_sales_details b
)
SELECT old_sales, quantity, old_price, new_sales, new_price, CAST(count(*) AS BIGINT) AS rows
FROM pairs
WHERE old_sales IS DISTINCT FROM new_sales OR old_price IS DISTINCT FROM new_price
GROUP BY 1, 2, 3, 4, 5
"""

_INT_DATE = (
    "CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

BEFORE_AFTER_SQL = f"""
SELECT sls_ord_num,
       sls_order_dt AS old_sls_order_dt, {_INT_DATE.format(c="sls_order_dt")} AS sls_order_dt,
       sls_ship_dt AS old_sls_ship_dt, {_INT_DATE.format(c="sls_ship_dt")} AS sls_ship_dt,
       sls_due_dt AS old_sls_due_dt, {_INT_DATE.format(c="sls_due_dt")} AS sls_due_dt,
       sls_sales AS old_sls_sales,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       sls_price AS old_sls_price,
       CAST(CASE WHEN sls_price > 0 THEN sls_price ELSE sls_sales // nullif(sls_quantity, 0) END AS INTEGER) AS sls_price
FROM crm_sales_details
"""

NEXT_VERSION_START_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
         AS next_start,
       prd_end_dt < prd_start_dt AS end_before_start
FROM crm_prd_info
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, CAST(count(*) AS BIGINT) AS total_records
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, CAST(count(*) AS BIGINT) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

DUPLICATE_KEYS_SQL = f"""
WITH {GOLD_CTES}
SELECT 'dim_customers' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS duplicate_count FROM dim_customers GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', 'customer_number', upper(rtrim(customer_number)), CAST(count(*) AS BIGINT)
FROM dim_customers GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR), CAST(count(*) AS BIGINT)
FROM dim_products GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_number', upper(rtrim(product_number)), CAST(count(*) AS BIGINT)
FROM dim_products GROUP BY 3 HAVING count(*) > 1
"""

JOIN_FANOUT_SQL = f"""
WITH {SILVER_CTES},
d AS (SELECT upper(rtrim(cid)) AS k, count(*) AS n FROM silver_demographics GROUP BY 1),
l AS (SELECT upper(rtrim(cid)) AS k, count(*) AS n FROM silver_locations GROUP BY 1),
x AS (
  SELECT c.cst_id AS customer_id, coalesce(d.n, 0) AS dn, coalesce(l.n, 0) AS ln
  FROM silver_customers c
  LEFT JOIN d ON d.k = upper(rtrim(c.cst_key))
  LEFT JOIN l ON l.k = upper(rtrim(c.cst_key))
)
SELECT customer_id, CAST(greatest(dn, 1) * greatest(ln, 1) AS BIGINT) AS rows, CAST(dn AS BIGINT) AS demographics_rows,
       CAST(ln AS BIGINT) AS location_rows
FROM x WHERE greatest(dn, 1) * greatest(ln, 1) > 1
"""


def _not_in(name: str, child: str, child_key: str, parent: str, parent_key: str, text_key: bool = True) -> str:
    ck = f"upper(rtrim({child_key}))" if text_key else child_key
    pk = f"upper(rtrim({parent_key}))" if text_key else parent_key
    return (
        f"SELECT '{name}' AS relationship, CAST({child_key} AS VARCHAR) AS child_key FROM {child} "
        f"WHERE (SELECT count(*) FROM {parent}) = 0 OR "
        f"((SELECT count(*) FROM {parent} WHERE {parent_key} IS NULL) = 0 AND {child_key} IS NOT NULL "
        f"AND {ck} NOT IN (SELECT {pk} FROM {parent}))"
    )


ORPHAN_KEYS_SQL = f"WITH {SILVER_CTES}\n" + "\nUNION ALL\n".join([
    _not_in("sales_product", "silver_sales", "sls_prd_key", "silver_products", "prd_key"),
    _not_in("sales_customer", "silver_sales", "sls_cust_id", "silver_customers", "cst_id", text_key=False),
    _not_in("product_category", "silver_products", "cat_id", "silver_categories", "id"),
    _not_in("demographics_customer", "silver_demographics", "cid", "silver_customers", "cst_key"),
    _not_in("location_customer", "silver_locations", "cid", "silver_customers", "cst_key"),
])


def _unmatched(name: str, child: str, raw: str, cleaned: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{name}' AS source_table, {raw} AS raw_key, {cleaned} AS cleaned_key FROM {child} "
        f"WHERE (SELECT count(*) FROM {parent}) = 0 OR "
        f"((SELECT count(*) FROM {parent} WHERE {parent_key} IS NULL) = 0 AND {cleaned} IS NOT NULL "
        f"AND upper(rtrim({cleaned})) NOT IN (SELECT upper(rtrim({parent_key})) FROM {parent}))"
    )


UNMATCHED_AFTER_CLEANING_SQL = "\nUNION ALL\n".join([
    _unmatched("erp_cust_az12", "erp_cust_az12", "cid",
               "(CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END)", "crm_cust_info", "cst_key"),
    _unmatched("erp_loc_a101", "erp_loc_a101", "cid", "replace(cid, '-', '')", "crm_cust_info", "cst_key"),
    _unmatched("crm_prd_info", "crm_prd_info", "prd_key", "replace(substr(prd_key, 1, 5), '-', '_')",
               "erp_px_cat_g1v2", "id"),
])

UNREFERENCED_PRODUCTS_SQL = f"""
WITH {SILVER_CTES}
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products p
WHERE prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_prd_key IS NOT NULL
                  AND upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.prd_key)))
"""

STAR_CONNECTIVITY_SQL = f"""
WITH {GOLD_CTES}
SELECT order_number, product_key, customer_key, order_date, product_key IS NULL AS missing_product,
       customer_key IS NULL AS missing_customer
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
"""

GOLD_QUALITY_REPORT_SQL = f"""
WITH {GOLD_CTES},
counts AS (
  SELECT 'dim_customers' AS table_name, '1.1' AS check_id, 'customer_key_unique' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_customers', '1.2', 'customer_number_unique', 'error',
         (SELECT count(*) FROM (SELECT upper(rtrim(customer_number)) FROM dim_customers GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', '1.3', 'gender_domain', 'error',
         (SELECT count(*) FROM dim_customers WHERE NOT coalesce(gender IN ('Female', 'Male', 'n/a'), false))
  UNION ALL SELECT 'dim_products', '2.1', 'product_key_unique', 'error',
         (SELECT count(*) FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', '2.2', 'product_number_unique', 'error',
         (SELECT count(*) FROM (SELECT upper(rtrim(product_number)) FROM dim_products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', '2.3', 'category_pairs', 'info', 0
  UNION ALL SELECT 'fact_sales', '3.1', 'connectivity', 'error',
         (SELECT count(*) FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL)
  UNION ALL SELECT 'fact_sales', '3.2', 'customer_match', 'error', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
  UNION ALL SELECT 'fact_sales', '3.3', 'product_match', 'error', (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)
  UNION ALL SELECT 'fact_sales', '3.4', 'measures', 'error',
         (SELECT count(*) FROM fact_sales WHERE sales_amount IS NULL OR quantity IS NULL OR price IS NULL
            OR sales_amount <= 0 OR quantity <= 0 OR price <= 0
            OR CAST(sales_amount AS BIGINT) != CAST(quantity AS BIGINT) * price)
  UNION ALL SELECT 'fact_sales', '3.5', 'preview', 'info', 0
)
SELECT table_name, check_id, check_name, severity, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM counts
"""

RECONCILE_LAYERS_SQL = """
SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(DISTINCT cst_id) AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(cst_id) - count(DISTINCT cst_id) AS BIGINT) AS superseded_rows
FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*), count(*), 0, 0 FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*), count(*), 0, 0 FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*), count(*), 0, 0 FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*), count(*), 0, 0 FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*), count(*), 0, 0 FROM erp_px_cat_g1v2
"""
