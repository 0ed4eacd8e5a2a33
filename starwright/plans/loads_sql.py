"""Reference SQL (DuckDB dialect) for parsing delivered CSV lines and conforming the customer extract, over
the tables registered as views under their own names."""

from starwright.schemas import DELIVERED_SOURCES

#: Target columns and types of each source, in CSV field order.
_SOURCES = {
    "crm_cust_info": [
        ("cst_id", "BIGINT"), ("cst_key", "VARCHAR"), ("cst_firstname", "VARCHAR"), ("cst_lastname", "VARCHAR"),
        ("cst_marital_status", "VARCHAR"), ("cst_gndr", "VARCHAR"), ("cst_create_date", "DATE"),
    ],
    "crm_prd_info": [
        ("prd_id", "BIGINT"), ("prd_key", "VARCHAR"), ("prd_nm", "VARCHAR"), ("prd_cost", "INTEGER"),
        ("prd_line", "VARCHAR"), ("prd_start_dt", "TIMESTAMP"), ("prd_end_dt", "TIMESTAMP"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "VARCHAR"), ("sls_prd_key", "VARCHAR"), ("sls_cust_id", "BIGINT"), ("sls_order_dt", "INTEGER"),
        ("sls_ship_dt", "INTEGER"), ("sls_due_dt", "INTEGER"), ("sls_sales", "INTEGER"), ("sls_quantity", "INTEGER"),
        ("sls_price", "INTEGER"),
    ],
    "erp_cust_az12": [("cid", "VARCHAR"), ("bdate", "DATE"), ("gen", "VARCHAR")],
    "erp_loc_a101": [("cid", "VARCHAR"), ("cntry", "VARCHAR")],
    "erp_px_cat_g1v2": [("id", "VARCHAR"), ("cat", "VARCHAR"), ("subcat", "VARCHAR"), ("maintenance", "VARCHAR")],
}


def _field(i: int) -> str:
    return f"nullif(f[{i}], '')"


def _value_and_check(i: int, kind: str) -> tuple[str, str]:
    x = _field(i)
    if kind in ("BIGINT", "INTEGER"):
        return f"try_cast({x} AS {kind})", f"({x} IS NULL OR (regexp_full_match({x}, '-?[0-9]+') AND try_cast({x} AS {kind}) IS NOT NULL))"
    if kind == "DATE":
        v = f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"
        return v, f"({x} IS NULL OR (regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {v} IS NOT NULL))"
    if kind == "TIMESTAMP":
        v = (
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
        )
        return v, f"({x} IS NULL OR {v} IS NOT NULL)"
    return x, "true"


def parsed_lines_sql(source: str) -> str:
    """Every line of ``source``'s files classified, with the file rule applied and typed target columns."""
    cols = _SOURCES[source]
    typed, checks, longs = [], [], []
    for i, (name, kind) in enumerate(cols, start=1):
        value, ok = _value_and_check(i, kind)
        typed.append(f"{value} AS {name}")
        checks.append(ok)
        if kind == "VARCHAR":
            longs.append(f"coalesce(length({_field(i)}) > 50, false)")
    return f"""
WITH src AS (SELECT *, string_split(line, ',') AS f FROM extract_lines WHERE source = '{source}'),
cls AS (
  SELECT file_name, source, line_no, line, received_at, (line_no != 1 AND line != '') AS is_data,
         CASE WHEN NOT (line_no != 1 AND line != '') THEN NULL
              WHEN len(f) != {len(cols)} THEN 'field_count'
              WHEN NOT ({' AND '.join(checks)}) THEN 'bad_value'
              WHEN {' OR '.join(longs)} THEN 'too_long' END AS line_reason,
         {', '.join(typed)}
  FROM src
),
files AS (SELECT file_name AS fn, count(*) FILTER (WHERE line_reason IS NOT NULL) AS rejected FROM cls GROUP BY 1)
SELECT cls.*, CASE WHEN line_reason IS NOT NULL THEN line_reason WHEN is_data AND rejected > 10 THEN 'file_failed' END
         AS reason, rejected <= 10 AS file_loads
FROM cls JOIN files ON files.fn = cls.file_name
"""


CSV_INGEST_SQL = f"""
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price
FROM ({parsed_lines_sql("crm_sales_details")}) p
WHERE is_data AND reason IS NULL
"""

QUARANTINE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, source, line, reason FROM ({parsed_lines_sql(s)}) p WHERE reason IS NOT NULL"
    for s in DELIVERED_SOURCES
)

DELIVERY_FILE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT file_name, min(source) AS source, min(received_at) AS received_at,
       CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
       CAST(CASE WHEN count(*) FILTER (WHERE line_reason IS NOT NULL) <= 10
                 THEN count(*) FILTER (WHERE is_data) - count(*) FILTER (WHERE line_reason IS NOT NULL) ELSE 0 END AS BIGINT)
         AS accepted,
       CAST(count(*) FILTER (WHERE line_reason IS NOT NULL) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE line_reason IS NOT NULL) <= 10 AS loaded
FROM ({parsed_lines_sql(s)}) p GROUP BY file_name"""
    for s in DELIVERED_SOURCES
)

CONFORM_SCHEMA_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM crm_cust_info
WHERE coalesce(length(cst_key) <= 50, true) AND coalesce(length(cst_firstname) <= 50, true)
  AND coalesce(length(cst_lastname) <= 50, true) AND coalesce(length(cst_marital_status) <= 50, true)
  AND coalesce(length(cst_gndr) <= 50, true)
"""

LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS table_name, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT CASE WHEN NOT file_loads THEN file_name END) AS BIGINT) AS files_failed,
       CAST(count(*) FILTER (WHERE is_data AND reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM ({parsed_lines_sql(s)}) p"""
    for s in DELIVERED_SOURCES
)


def _silver_counts_sql() -> str:
    from starwright.plans.silver_sql import SILVER_CTES

    pairs = [
        ("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
        ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
        ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories"),
    ]
    body = "\nUNION ALL\n".join(
        f"SELECT '{b}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {b}) AS rows_read, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM {s}) AS rows_written, 'success' AS status"
        for b, s in pairs
    )
    return f"WITH {SILVER_CTES}\n{body}"


def _gold_counts_sql() -> str:
    from starwright.plans.gold_sql import GOLD_CTES

    body = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS row_count"
        for t in ("dim_customers", "dim_products", "fact_sales")
    )
    return f"WITH {GOLD_CTES}\n{body}"


LOAD_SILVER_SQL = _silver_counts_sql()

PUBLISH_GOLD_SQL = _gold_counts_sql()

WAREHOUSE_REFRESH_SQL = f"""
SELECT 'silver' AS step, table_name, rows_written, status FROM ({LOAD_SILVER_SQL}) s
UNION ALL
SELECT 'gold', table_name, row_count, 'success' FROM ({PUBLISH_GOLD_SQL}) g
"""
