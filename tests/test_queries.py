"""Every query with reference SQL returns the same rows as DuckDB, on the smallest tables and on the odd
copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, data_dir, duck
from starwright.plans import (
    checks,
    checks_sql,
    customer_history,
    gold,
    gold_sql,
    loads,
    loads_sql,
    merges,
    merges_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
)

CASES = {
    "silver_customers": (silver.refresh_silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.refresh_silver_products, silver_sql.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.refresh_silver_sales, silver_sql.SILVER_SALES_SQL),
    "silver_demographics": (silver.refresh_silver_demographics, silver_sql.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.refresh_silver_locations, silver_sql.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.refresh_silver_categories, silver_sql.SILVER_CATEGORIES_SQL),
    "dim_customers": (gold.run_dim_customers, gold_sql.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.run_dim_products, gold_sql.DIM_PRODUCTS_SQL),
    "fact_sales": (gold.run_fact_sales, gold_sql.FACT_SALES_SQL),
    "sales_by_country_category": (gold.run_sales_by_country_category, gold_sql.SALES_BY_COUNTRY_CATEGORY_SQL),
}
for _name in [
    "sales_by_period", "running_sales_totals", "sales_growth_yoy", "sales_cube", "category_mix_by_country",
    "product_performance", "top_products_per_category", "heavy_hitter_products", "price_change_history",
    "product_version_at_order", "historical_margin", "basket_pairs", "order_summary", "shipping_performance",
    "customer_rfm", "customer_segments", "cohort_retention", "new_vs_returning_customers", "customer_age_bands",
    "customer_sales_profile", "delivery_freshness",
]:
    CASES[_name] = (getattr(reports, f"run_{_name}"), getattr(reports_sql, f"{_name.upper()}_SQL"))
for _name in [
    "untrimmed_values", "sales_date_violations", "malformed_int_dates", "measure_violations",
    "birthdate_range_violations", "product_cost_violations", "value_domain", "value_combinations",
    "country_listing", "source_conflicts", "repair_summary", "before_after", "next_version_start",
    "duplicate_sales_lines", "primary_key_violations", "duplicate_keys", "join_fanout", "orphan_keys",
    "unmatched_after_cleaning", "unreferenced_products", "star_connectivity", "gold_quality_report",
    "reconcile_layers",
]:
    CASES[_name] = (getattr(checks, f"run_{_name}"), getattr(checks_sql, f"{_name.upper()}_SQL"))
for _name in [
    "csv_ingest", "quarantine_rejects", "delivery_file_report", "conform_schema", "load_bronze", "load_silver",
    "publish_gold", "warehouse_refresh",
]:
    CASES[_name] = (getattr(loads, f"run_{_name}"), getattr(loads_sql, f"{_name.upper()}_SQL"))
for _name in ["customer_upsert", "product_history_merge", "stable_surrogate_keys"]:
    CASES[_name] = (getattr(merges, f"run_{_name}"), getattr(merges_sql, f"{_name.upper()}_SQL"))
CASES["customer_history"] = (customer_history.run_customer_history, merges_sql.CUSTOMER_HISTORY_SQL)

ORDERED = {"value_combinations", "country_listing"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    source = data_dir(scale)
    run, sql = CASES[name]
    assert_same_rows(run(spark, source), duck(source), sql, ordered=name in ORDERED)
