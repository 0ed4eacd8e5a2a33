"""Reference SQL (DuckDB dialect) for the silver tables, over the bronze tables registered as views under their
own names. Tests compare the Spark jobs with these statements; the run date is pinned to 2025-04-01."""

AS_OF_SQL = "TIMESTAMP '2025-04-01 00:00:00'"

def silver_customers_sql(source: str = "crm_cust_info", per: str = "cst_id") -> str:
    """Silver customers over any relation with the raw customer columns: the preferred record for each ``per``."""
    return f"""
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, {AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {per}
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM {source} WHERE cst_id IS NOT NULL
) ranked
WHERE rn = 1
"""


SILVER_CUSTOMERS_SQL = silver_customers_sql()

def silver_products_sql(source: str = "crm_prd_info") -> str:
    """Silver products over any relation with the raw product columns."""
    return f"""
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
         WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
                                     ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1
         AS prd_end_dt,
       {AS_OF_SQL} AS dwh_create_date
FROM {source}
"""


SILVER_PRODUCTS_SQL = silver_products_sql()

_INT_DATE = (
    "CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE.format(c="sls_order_dt")} AS sls_order_dt,
       {_INT_DATE.format(c="sls_ship_dt")} AS sls_ship_dt,
       {_INT_DATE.format(c="sls_due_dt")} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price ELSE sls_sales // nullif(sls_quantity, 0) END AS INTEGER)
         AS sls_price,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > CAST({AS_OF_SQL} AS DATE) THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            ELSE trim(cntry) END AS cntry,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

#: Common table expressions naming the six silver tables, for statements built on silver.
SILVER_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
