"""Quality checks and profiles of the bronze, silver and gold tables, and the fused quality reports.

Every check is a lazy DataFrame of offending rows or of distinct values with counts. The reports combine
them into one row per check; row-level predicates of a table are counted in a single aggregation pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import dates, measures, text
from starwright.operators import joins, quality
from starwright.plans import gold as gold_plan
from starwright.plans.gold import Gold, gold_sources
from starwright.plans.silver import AsOf, Silver, silver_sources
from starwright.session import DEFAULT_AS_OF
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import warehouse_for

#: Earliest plausible birthdate.
OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)

#: Allowed values of the coded silver columns, by table and column; None marks an open list.
SILVER_DOMAINS = {
    "crm_cust_info": {"cst_marital_status": ["Single", "Married", "n/a"], "cst_gndr": ["Female", "Male", "n/a"]},
    "crm_prd_info": {"prd_line": ["Mountain", "Road", "Other Sales", "Touring", "n/a"]},
    "erp_cust_az12": {"gen": ["Female", "Male", "n/a"]},
    "erp_px_cat_g1v2": {"maintenance": ["Yes", "No"]},
    "erp_loc_a101": {"cntry": None},
}

#: Raw text columns checked for leading or trailing spaces, by table.
UNTRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _with_table(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), *df.columns)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- row and value checks -----------------------------------------------------------------------------------
def untrimmed_values(bronze: Bronze) -> DataFrame:
    """Raw name and category values with leading or trailing spaces (tabs alone do not count)."""
    return _union([
        _with_table(quality.untrimmed_values(bronze[t], cols), t) for t, cols in UNTRIMMED_COLUMNS.items()
    ])


def date_flags(df: DataFrame) -> tuple[Column, Column]:
    """(missing_date, bad_order) for cleaned sales lines; a comparison with a NULL side is no violation."""
    missing = quality.any_true([F.col(c).isNull() for c in SALES_DATES])
    bad_order = quality.any_true(
        [F.col("sls_order_dt") > F.col("sls_ship_dt"), F.col("sls_order_dt") > F.col("sls_due_dt")]
    )
    return missing, bad_order


def sales_date_violations(silver: Silver) -> DataFrame:
    missing, bad_order = date_flags(silver.sales)
    return silver.sales.select(
        "sls_ord_num", "sls_prd_key", *SALES_DATES, missing.alias("missing_date"), bad_order.alias("bad_order")
    ).where(F.col("missing_date") | F.col("bad_order"))


def malformed_int_dates(bronze: Bronze) -> DataFrame:
    """Raw integer dates that are <= 0 or not 8 characters long, per column and value."""
    return quality.malformed_int_dates(bronze.sales, SALES_DATES)


def measure_violations(silver: Silver) -> DataFrame:
    """Distinct (amount, quantity, price) triples still breaking the amount rule after cleaning."""
    return quality.measure_violations(silver.sales, "sls_sales", "sls_quantity", "sls_price")


def birthdate_range_violations(silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return quality.date_range_violations(silver.demographics, "bdate", OLDEST_BIRTHDATE, as_of)


def cost_missing_or_negative(c: Column) -> Column:
    return c.isNull() | (c < 0)


def product_cost_violations(bronze: Bronze) -> DataFrame:
    """Raw product versions with a missing or negative cost, beside the cleaned cost."""
    return quality.negative_or_missing(bronze.products, "prd_cost").select(
        "prd_id", "prd_key", "prd_cost", F.coalesce(F.col("prd_cost"), F.lit(0)).alias("clean_cost")
    )


def value_domain(silver: Silver) -> DataFrame:
    """Distinct values of every coded silver column with counts and whether each is allowed."""
    return _union([
        _with_table(quality.value_domain(silver.table(t), allowed), t) for t, allowed in SILVER_DOMAINS.items()
    ])


def value_combinations(silver: Silver) -> DataFrame:
    """Distinct (category, subcategory) pairs of current products, sorted."""
    return quality.value_combinations(gold_plan.product_rows(silver), ["category", "subcategory"])


def country_listing(silver: Silver) -> DataFrame:
    counts = quality.value_counts(silver.locations.select(F.col("cntry").alias("country")), ["country"])
    return counts.orderBy(F.col("country").asc_nulls_first())


def source_conflicts(silver: Silver) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs over the customer-demographics join, with the kept value."""
    demo = silver.demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = joins.left_join_on_text_key(silver.customers, "cst_key", demo, "_cid", "demo")
    pairs = joined.select(F.col("cst_gndr").alias("crm_gender"), "erp_gender")
    return quality.value_counts(pairs, ["crm_gender", "erp_gender"]).select(
        "crm_gender", "erp_gender",
        gold_plan.resolved_gender(F.col("crm_gender"), F.col("erp_gender")).alias("resolved"), "rows",
    )


def repair_summary(bronze: Bronze) -> DataFrame:
    """Distinct combinations of raw and repaired amount and price, for rows the repairs change."""
    rules = {
        "sls_sales": measures.repaired_amount("sls_sales", "sls_quantity", "sls_price"),
        "sls_price": measures.derived_price("sls_sales", "sls_quantity", "sls_price"),
    }
    summary = quality.repair_summary(bronze.sales, rules, context=["sls_quantity"])
    return summary.select(
        F.col("old_sls_sales").alias("old_sales"), F.col("sls_quantity").alias("quantity"),
        F.col("old_sls_price").alias("old_price"), F.col("new_sls_sales").alias("new_sales"),
        F.col("new_sls_price").alias("new_price"), "rows",
    )


def before_after(bronze: Bronze) -> DataFrame:
    """Every raw sales line's dates and measures beside their cleaned values."""
    rules = {c: dates.int_to_date(c) for c in SALES_DATES}
    rules["sls_sales"] = measures.repaired_amount("sls_sales", "sls_quantity", "sls_price")
    rules["sls_price"] = measures.derived_price("sls_sales", "sls_quantity", "sls_price")
    reviewed = quality.before_after(bronze.sales, ["sls_ord_num", "sls_quantity"], rules)
    return reviewed.select(
        "sls_ord_num", "old_sls_order_dt", "sls_order_dt", "old_sls_ship_dt", "sls_ship_dt", "old_sls_due_dt",
        "sls_due_dt", "old_sls_sales", "sls_sales", "sls_quantity", "old_sls_price", "sls_price",
    )


def next_version_start(bronze: Bronze) -> DataFrame:
    """Each raw product version's stored end date beside the next version's start."""
    from starwright.operators import history

    with_next = history.next_version_start(bronze.products, text.text_key("prd_key"), "prd_start_dt", "prd_id")
    return with_next.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "next_start",
        (F.col("prd_end_dt") < F.col("prd_start_dt")).alias("end_before_start"),
    )


def duplicate_sales_lines(bronze: Bronze) -> DataFrame:
    return quality.repeated_rows(bronze.sales, "copies")


def primary_key_violations(bronze: Bronze) -> DataFrame:
    return _union([
        _with_table(quality.primary_key_violations(bronze.customers, "cst_id"), "crm_cust_info"),
        _with_table(quality.primary_key_violations(bronze.products, "prd_id"), "crm_prd_info"),
    ])


def duplicate_keys(gold: Gold) -> DataFrame:
    """Surrogate and business keys repeating in the dimensions."""
    checks = [
        ("dim_customers", gold.dim_customers, "customer_key"),
        ("dim_customers", gold.dim_customers, "customer_number"),
        ("dim_products", gold.dim_products, "product_key"),
        ("dim_products", gold.dim_products, "product_number"),
    ]
    return _union([
        quality.duplicate_values(df, c).select(F.lit(t).alias("table_name"), F.lit(c).alias("key_column"), "key_value", "duplicate_count")
        for t, df, c in checks
    ])


def join_fanout(silver: Silver) -> DataFrame:
    """Customers the ERP enrichment multiplies, with the matching demographics and location row counts.

    Match counts are aggregated per key before meeting the customers, so no multiplied rows are built.
    """
    fanout = quality.join_fanout(
        silver.customers, "cst_id", [(silver.demographics, "cst_key", "cid"), (silver.locations, "cst_key", "cid")]
    )
    return fanout.select(
        F.col("cst_id").alias("customer_id"), "rows",
        F.coalesce(F.col("_n0"), F.lit(0)).cast("bigint").alias("demographics_rows"),
        F.coalesce(F.col("_n1"), F.lit(0)).cast("bigint").alias("location_rows"),
    )


def _relationships(silver: Silver) -> list[tuple[str, DataFrame, Column, DataFrame, Column]]:
    return [
        ("sales_product", silver.sales, F.col("sls_prd_key"), silver.products, text.text_key("prd_key")),
        ("sales_customer", silver.sales, F.col("sls_cust_id"), silver.customers, F.col("cst_id")),
        ("product_category", silver.products, F.col("cat_id"), silver.categories, text.text_key("id")),
        ("demographics_customer", silver.demographics, F.col("cid"), silver.customers, text.text_key("cst_key")),
        ("location_customer", silver.locations, F.col("cid"), silver.customers, text.text_key("cst_key")),
    ]


def orphan_keys(silver: Silver) -> DataFrame:
    """Child rows of the five silver relationships whose key has no parent, with NOT IN semantics.
    Text keys compare ignoring case and trailing spaces; the child key is reported as it is stored."""
    frames = []
    for name, child, child_key, parent, parent_key in _relationships(silver):
        keyed = child.select(child_key.alias("_ck"))
        match = F.col("_ck") if name == "sales_customer" else text.text_key("_ck")
        orphans = joins.orphan_rows(keyed, match, parent, parent_key)
        frames.append(orphans.select(F.lit(name).alias("relationship"), F.col("_ck").cast("string").alias("child_key")))
    return _union(frames)


def unmatched_after_cleaning(bronze: Bronze) -> DataFrame:
    """Raw ERP ids and category prefixes that still fail to match after the key-cleaning rules."""
    cust_keys = bronze.customers
    tests = [
        ("erp_cust_az12", bronze.demographics, "cid", text.strip_key_prefix("cid", "NAS"), cust_keys, F.col("cst_key")),
        ("erp_loc_a101", bronze.locations, "cid", text.strip_key_separators("cid", "-"), cust_keys, F.col("cst_key")),
        ("crm_prd_info", bronze.products, "prd_key", text.category_id_of("prd_key"), bronze.categories, F.col("id")),
    ]
    frames = []
    for name, child, raw, cleaned, parent, parent_key in tests:
        orphans = joins.unmatched_after_cleaning(child, cleaned, parent, parent_key)
        frames.append(orphans.select(F.lit(name).alias("source_table"), F.col(raw).alias("raw_key"), "cleaned_key"))
    return _union(frames)


def unreferenced_products(silver: Silver) -> DataFrame:
    """Silver product versions whose product number was never sold."""
    rows = joins.unreferenced_rows(
        silver.products, text.text_key("prd_key"), silver.sales, text.text_key("sls_prd_key")
    )
    return rows.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def star_connectivity(gold: Gold) -> DataFrame:
    """Fact rows missing the product or the customer dimension (a row missing both appears once)."""
    broken = joins.star_connectivity(gold.fact_sales, ["product_key", "customer_key"])
    return broken.select("order_number", "product_key", "customer_key", "order_date", "missing_product", "missing_customer")


# -- reports ------------------------------------------------------------------------------------------------
def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _report(
    spark: SparkSession,
    checks: list[tuple[str, str, str, str]],
    row_checks: Sequence[DataFrame],
    counts: dict[str, DataFrame],
) -> DataFrame:
    """One row per check (table, id, name, severity) with its violations; a listing without a count has none.

    ``row_checks`` hold ``check`` (an id) and ``violations``, for all row-level checks of a table in one pass;
    ``counts`` has a one-row frame with column ``n`` for every other check.
    """
    listed = spark.createDataFrame(checks, "table_name string, check_id string, check_name string, severity string")
    others = [df.select(F.lit(check).alias("check"), F.col("n").alias("violations")) for check, df in counts.items()]
    found = listed.join(_union([*row_checks, *others]), F.col("check_id") == F.col("check"), "left")
    violations = F.coalesce("violations", F.lit(0)).cast("bigint")
    return found.select(*listed.columns, violations.alias("violations"), (violations == 0).alias("passed"))


def _not_allowed(df: DataFrame, table: str, column: str) -> DataFrame:
    """Number of distinct values (NULL included) outside the column's allowed list."""
    values = df.select(F.col(column).alias("v")).distinct()
    return _count(values.where(~F.coalesce(F.col("v").isin(SILVER_DOMAINS[table][column]), F.lit(False))))


def silver_quality_report(silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The 27 silver checks as one row each: violations counted, severity (warn for the missing category
    and old birthdate checks, info for listings and previews, error otherwise) and pass flag."""
    c, p, s, d, g = silver.customers, silver.products, silver.sales, silver.demographics, silver.categories
    row_checks = [
        quality.count_violations(c, {
            "1.2": text.untrimmed("cst_key"), "1.3": text.untrimmed("cst_firstname"), "1.4": text.untrimmed("cst_lastname"),
        }),
        quality.count_violations(p, {
            "2.2": text.untrimmed("prd_nm"), "2.3": cost_missing_or_negative(F.col("prd_cost")),
            "2.5": F.col("prd_end_dt") < F.col("prd_start_dt"),
        }),
        quality.count_violations(s, {
            "3.1": F.col("sls_order_dt").isNull(), "3.2": F.col("sls_ship_dt").isNull(),
            "3.3": F.col("sls_due_dt").isNull(), "3.4": date_flags(s)[1],
        }),
        quality.count_violations(g, {"6.1": quality.any_true([text.untrimmed(x) for x in ("cat", "subcat", "maintenance")])}),
    ]
    orphans = {name: _count(joins.orphan_rows(child, text.text_key(ck) if name != "sales_customer" else ck, parent, pk))
               for name, child, ck, parent, pk in _relationships(silver)}
    counts = {
        "1.1": _count(quality.primary_key_violations(c, "cst_id")),
        "1.5": _not_allowed(c, "crm_cust_info", "cst_marital_status"),
        "1.6": _not_allowed(c, "crm_cust_info", "cst_gndr"),
        "2.1": _count(quality.primary_key_violations(p, "prd_id")),
        "2.4": _not_allowed(p, "crm_prd_info", "prd_line"),
        "2.6": orphans["product_category"],
        "3.5": _count(measure_violations(silver)),
        "3.6": orphans["sales_product"],
        "3.7": orphans["sales_customer"],
        "4.1": _count(birthdate_range_violations(silver, as_of)),
        "4.2": _not_allowed(d, "erp_cust_az12", "gen"),
        "4.3": orphans["demographics_customer"],
        "5.2": orphans["location_customer"],
        "6.2": _not_allowed(g, "erp_px_cat_g1v2", "maintenance"),
    }
    checks = [
        ("crm_cust_info", "1.1", "cst_id_primary_key", "error"),
        ("crm_cust_info", "1.2", "cst_key_untrimmed", "error"),
        ("crm_cust_info", "1.3", "cst_firstname_untrimmed", "error"),
        ("crm_cust_info", "1.4", "cst_lastname_untrimmed", "error"),
        ("crm_cust_info", "1.5", "marital_status_domain", "error"),
        ("crm_cust_info", "1.6", "gender_domain", "error"),
        ("crm_prd_info", "2.1", "prd_id_primary_key", "error"),
        ("crm_prd_info", "2.2", "prd_nm_untrimmed", "error"),
        ("crm_prd_info", "2.3", "cost_missing_or_negative", "error"),
        ("crm_prd_info", "2.4", "product_line_domain", "error"),
        ("crm_prd_info", "2.5", "end_before_start", "error"),
        ("crm_prd_info", "2.6", "category_exists", "warn"),
        ("crm_sales_details", "3.1", "order_date_missing", "error"),
        ("crm_sales_details", "3.2", "ship_date_missing", "error"),
        ("crm_sales_details", "3.3", "due_date_missing", "error"),
        ("crm_sales_details", "3.4", "date_order", "error"),
        ("crm_sales_details", "3.5", "measures", "error"),
        ("crm_sales_details", "3.6", "product_exists", "error"),
        ("crm_sales_details", "3.7", "customer_exists", "error"),
        ("erp_cust_az12", "4.1", "birthdate_range", "warn"),
        ("erp_cust_az12", "4.2", "gender_domain", "error"),
        ("erp_cust_az12", "4.3", "customer_exists", "error"),
        ("erp_loc_a101", "5.1", "country_listing", "info"),
        ("erp_loc_a101", "5.2", "customer_exists", "error"),
        ("erp_px_cat_g1v2", "6.1", "untrimmed_text", "error"),
        ("erp_px_cat_g1v2", "6.2", "maintenance_domain", "error"),
        ("erp_px_cat_g1v2", "6.3", "preview", "info"),
    ]
    return _report(s.sparkSession, checks, row_checks, counts)


def gold_quality_report(gold: Gold) -> DataFrame:
    """The eleven gold checks as one row each, with violations, severity and pass flag. The fact is read once."""
    cust, prod, fact = gold.dim_customers, gold.dim_products, gold.fact_sales
    no_product, no_customer = F.col("product_key").isNull(), F.col("customer_key").isNull()
    row_checks = [
        quality.count_violations(cust, {"1.3": ~F.coalesce(F.col("gender").isin("Female", "Male", "n/a"), F.lit(False))}),
        quality.count_violations(fact, {
            "3.1": no_product | no_customer, "3.2": no_customer, "3.3": no_product,
            "3.4": measures.measure_violation("sales_amount", "quantity", "price"),
        }),
    ]
    counts = {
        "1.1": _count(quality.duplicate_values(cust, "customer_key")),
        "1.2": _count(quality.duplicate_values(cust, "customer_number")),
        "2.1": _count(quality.duplicate_values(prod, "product_key")),
        "2.2": _count(quality.duplicate_values(prod, "product_number")),
    }
    checks = [
        ("dim_customers", "1.1", "customer_key_unique", "error"),
        ("dim_customers", "1.2", "customer_number_unique", "error"),
        ("dim_customers", "1.3", "gender_domain", "error"),
        ("dim_products", "2.1", "product_key_unique", "error"),
        ("dim_products", "2.2", "product_number_unique", "error"),
        ("dim_products", "2.3", "category_pairs", "info"),
        ("fact_sales", "3.1", "connectivity", "error"),
        ("fact_sales", "3.2", "customer_match", "error"),
        ("fact_sales", "3.3", "product_match", "error"),
        ("fact_sales", "3.4", "measures", "error"),
        ("fact_sales", "3.5", "preview", "info"),
    ]
    return _report(fact.sparkSession, checks, row_checks, counts)


def profile_bronze(bronze: Bronze, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Size every data problem of the raw tables before cleaning: one row per (table, check) with a count.

    Row-level predicates of each table are counted in one pass; key, listing and join checks add their own
    aggregations.
    """
    spark = bronze.spark
    c, p, s, d, l, g = bronze.customers, bronze.products, bronze.sales, bronze.demographics, bronze.locations, bronze.categories
    marital = F.upper(text.trim_spaces("cst_marital_status"))
    gender = F.upper(text.trim_spaces("cst_gndr"))
    line = F.upper(text.trim_spaces("prd_line"))
    checks: dict[str, dict[str, Column]] = {
        "crm_cust_info": {
            "null_id": F.col("cst_id").isNull(),
            "untrimmed_key": text.untrimmed("cst_key"),
            "untrimmed_firstname": text.untrimmed("cst_firstname"),
            "untrimmed_lastname": text.untrimmed("cst_lastname"),
            "uncoded_marital_status": ~F.coalesce(marital.isin(list(text.MARITAL_STATUS_CODES)), F.lit(False)),
            "uncoded_gender": ~F.coalesce(gender.isin(list(text.GENDER_CODES)), F.lit(False)),
            "text_over_50": quality.any_true([text.over_width(x, 50) for x in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]),
            "null_create_date": F.col("cst_create_date").isNull(),
        },
        "crm_prd_info": {
            "null_key": F.col("prd_key").isNull(),
            "untrimmed_name": text.untrimmed("prd_nm"),
            "cost_missing_or_negative": cost_missing_or_negative(F.col("prd_cost")),
            "end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
            "null_start": F.col("prd_start_dt").isNull(),
            "uncoded_line": ~F.coalesce(line.isin(list(text.PRODUCT_LINE_CODES)), F.lit(False)),
            "name_over_50": text.over_width("prd_nm", 50),
        },
        "crm_sales_details": {
            **{f"malformed_{x}": dates.malformed_int_date(x) for x in SALES_DATES},
            **{f"impossible_{x}": F.col(x).between(10_000_000, 99_999_999) & dates.int_to_date(x).isNull() for x in SALES_DATES},
            "ship_before_order": dates.int_to_date("sls_ship_dt") < dates.int_to_date("sls_order_dt"),
            "due_before_order": dates.int_to_date("sls_due_dt") < dates.int_to_date("sls_order_dt"),
            "measures": measures.measure_violation("sls_sales", "sls_quantity", "sls_price"),
            "null_customer": F.col("sls_cust_id").isNull(),
            "untrimmed_order_number": text.untrimmed("sls_ord_num"),
            "untrimmed_product_key": text.untrimmed("sls_prd_key"),
        },
        "erp_cust_az12": {
            "future_birthdate": F.col("bdate") > dates.as_of_date(as_of),
            "birthdate_before_1924": F.col("bdate") < F.lit(OLDEST_BIRTHDATE),
            "uncoded_gender": ~F.coalesce(F.upper(text.trim_spaces("gen")).isin(["F", "M", "FEMALE", "MALE"]), F.lit(False)),
            "null_cid": F.col("cid").isNull(),
        },
        "erp_loc_a101": {
            "blank_or_null_country": F.col("cntry").isNull() | (text.trim_spaces("cntry") == ""),
            "country_code": F.upper(text.trim_spaces("cntry")).isin(["DE", "US", "USA"]),
            "untrimmed_country": text.untrimmed("cntry"),
        },
        "erp_px_cat_g1v2": {
            "untrimmed_text": quality.any_true([text.untrimmed(x) for x in ("cat", "subcat", "maintenance")]),
            "maintenance_domain": ~F.coalesce(F.col("maintenance").isin("Yes", "No"), F.lit(False)),
        },
    }
    frames = []
    for table, preds in checks.items():
        frames.append(quality.count_violations(bronze[table], preds).select(F.lit(table).alias("table_name"), "check", "violations"))
    unmatched = unmatched_after_cleaning(bronze).groupBy("source_table").agg(F.count(F.lit(1)).alias("violations"))
    extra = [
        _count(quality.primary_key_violations(c, "cst_id")).select(F.lit("crm_cust_info").alias("table_name"), F.lit("id_repeated_or_null").alias("check"), F.col("n").alias("violations")),
        _count(quality.primary_key_violations(p, "prd_id")).select(F.lit("crm_prd_info").alias("table_name"), F.lit("id_repeated_or_null").alias("check"), F.col("n").alias("violations")),
        _count(quality.repeated_rows(s)).select(F.lit("crm_sales_details").alias("table_name"), F.lit("repeated_lines").alias("check"), F.col("n").alias("violations")),
        _count(joins.unreferenced_rows(p, text.text_key(text.product_number_of("prd_key")), s, text.text_key("sls_prd_key"))).select(
            F.lit("crm_prd_info").alias("table_name"), F.lit("never_sold").alias("check"), F.col("n").alias("violations")),
        _count(joins.orphan_rows(s, text.text_key("sls_prd_key"), p, text.text_key(text.product_number_of("prd_key")), joins.REPORT_NULLS)).select(
            F.lit("crm_sales_details").alias("table_name"), F.lit("unknown_product").alias("check"), F.col("n").alias("violations")),
        _count(joins.orphan_rows(s.where(F.col("sls_cust_id").isNotNull()), F.col("sls_cust_id"), c, F.col("cst_id"), joins.REPORT_NULLS)).select(
            F.lit("crm_sales_details").alias("table_name"), F.lit("unknown_customer").alias("check"), F.col("n").alias("violations")),
        unmatched.select(F.col("source_table").alias("table_name"), F.lit("unmatched_after_cleaning").alias("check"), "violations"),
    ]
    out = _union(frames + extra)
    return out.select("table_name", F.col("check").alias("check_name"), F.col("violations").cast("bigint").alias("violations"))


def reconcile_layers(bronze: Bronze, silver: Silver) -> DataFrame:
    """Bronze against silver row counts per table, with the rows dropped for NULL keys or as older records.

    Both layers' rows are counted, each from its own table.
    """
    counts = ("bronze_rows", "silver_rows", "null_key_rows", "superseded_rows")
    frames = []
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        found = {"bronze_rows": F.count(F.lit(1))}
        if name == "crm_cust_info":
            found["null_key_rows"] = F.count_if(F.col("cst_id").isNull())
            found["superseded_rows"] = F.count("cst_id") - F.countDistinct("cst_id")
        for table, own in ((bronze[name], found), (silver.table(name), {"silver_rows": F.count(F.lit(1))})):
            row = table.agg(*(own.get(c, F.max(F.lit(0))).cast("bigint").alias(c) for c in counts))
            frames.append(row.select(F.lit(name).alias("table_name"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts)))
    return _union(frames).groupBy("table_name").agg(*(F.sum(c).alias(c) for c in counts))


# -- entry points taking (spark, source folder) -------------------------------------------------------------
def run_untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return untrimmed_values(Bronze(spark, source_dir))


def run_sales_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_violations(silver_sources(spark, source_dir))


def run_malformed_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return malformed_int_dates(Bronze(spark, source_dir))


def run_measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return measure_violations(silver_sources(spark, source_dir))


def run_birthdate_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return birthdate_range_violations(silver_sources(spark, source_dir))


def run_product_cost_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_violations(Bronze(spark, source_dir))


def run_value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_domain(silver_sources(spark, source_dir))


def run_value_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_combinations(silver_sources(spark, source_dir))


def run_country_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_listing(silver_sources(spark, source_dir))


def run_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_conflicts(silver_sources(spark, source_dir))


def run_repair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_summary(Bronze(spark, source_dir))


def run_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    return before_after(Bronze(spark, source_dir))


def run_next_version_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_version_start(Bronze(spark, source_dir))


def run_duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_sales_lines(Bronze(spark, source_dir))


def run_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(Bronze(spark, source_dir))


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(gold_sources(spark, source_dir))


def run_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_fanout(silver_sources(spark, source_dir))


def run_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_keys(silver_sources(spark, source_dir))


def run_unmatched_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_after_cleaning(Bronze(spark, source_dir))


def run_unreferenced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return unreferenced_products(silver_sources(spark, source_dir))


def run_star_connectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_connectivity(gold_sources(spark, source_dir))


def run_profile_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_bronze(Bronze(spark, source_dir))


def run_reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_layers(Bronze(spark, source_dir), silver_sources(spark, source_dir))


def store_report(spark: SparkSession, source_dir: str, report: DataFrame, name: str) -> DataFrame:
    """Store a quality report as a table of the ``quality`` layer and return the stored rows."""
    warehouse = warehouse_for(spark, source_dir)
    warehouse.full_refresh(report, "quality", name)
    return warehouse.read("quality", name)


def run_silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_report(spark, source_dir, silver_quality_report(silver_sources(spark, source_dir)), "silver_quality_report")


def run_gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_report(spark, source_dir, gold_quality_report(gold_sources(spark, source_dir)), "gold_quality_report")
