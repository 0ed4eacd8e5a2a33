"""Business reports over the silver tables and the star schema.

Period and customer reports aggregate silver sales directly (partial aggregation before every shuffle).
Reports by dimension attribute pre-aggregate sales per (product, customer, group) and join the dimension
rows afterwards (:func:`starwright.plans.gold.sales_with_attributes`); reports that return surrogate keys
read the fact. Windows only ever run over already aggregated, small tables (months, categories, products).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions import dates, text
from starwright.operators import history, joins
from starwright.plans import gold as gold_plan
from starwright.plans.gold import Gold, gold_sources, sales_with_attributes
from starwright.plans.silver import AsOf, Silver, products_with_raw_key, silver_sources
from starwright.session import DEFAULT_AS_OF


def _dated(silver: Silver) -> DataFrame:
    return silver.sales.where(F.col("sls_order_dt").isNotNull())


def _bought(silver: Silver) -> DataFrame:
    return silver.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())


def _order_number() -> Column:
    return text.trim_spaces("sls_ord_num")


# -- sales over time ----------------------------------------------------------------------------------------
def sales_by_period(silver: Silver) -> DataFrame:
    """Sales per (year, month) with yearly subtotals (month NULL) and a grand total (both NULL)."""
    lines = _dated(silver).select(
        F.year("sls_order_dt").alias("order_year"),
        F.month("sls_order_dt").alias("order_month"),
        "sls_sales",
        "sls_quantity",
        "sls_cust_id",
    )
    return lines.rollup("order_year", "order_month").agg(
        F.sum("sls_sales").cast("bigint").alias("sales_amount"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.countDistinct("sls_cust_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def monthly_sales(silver: Silver) -> DataFrame:
    return (
        _dated(silver)
        .groupBy(dates.month_start("sls_order_dt").alias("order_month"))
        .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monthly_sales"))
    )


def running_sales_totals(silver: Silver) -> DataFrame:
    """Monthly sales with the running total and a three-month moving average (over listed months).

    The window runs over the monthly table - one row per month - not over sales lines.
    """
    by_month = Window.orderBy("order_month")
    return monthly_sales(silver).select(
        "order_month",
        "monthly_sales",
        F.sum("monthly_sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_sales"),
        F.avg("monthly_sales").over(by_month.rowsBetween(-2, 0)).cast("double").alias("moving_avg_3"),
    )


def sales_growth_yoy(silver: Silver) -> DataFrame:
    """Yearly sales per product category and the change from the category's previous calendar year."""
    partial = sales_with_attributes(
        silver,
        group_by=[F.year("sls_order_dt").alias("order_year")],
        product_attrs=["category"],
        measures=[F.sum("sls_sales").alias("_amount")],
    ).where(F.col("order_year").isNotNull())
    yearly = partial.groupBy("category", "order_year").agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("bigint").alias("sales_amount")
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("sales_amount").over(w))
    out = yearly.select("category", "order_year", "sales_amount", prev_sales.cast("bigint").alias("previous_sales"))
    growth = F.when(
        F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0),
        F.lit(100.0) * (F.col("sales_amount") - F.col("previous_sales")) / F.col("previous_sales"),
    )
    return out.withColumn("growth_pct", growth.cast("double"))


def sales_cube(silver: Silver) -> DataFrame:
    """Sales for every grouping of (country, category, order year) with a grouping bit mask
    (4 country rolled up, 2 category, 1 year). Lines are pre-aggregated per (product, customer, year)."""
    partial = sales_with_attributes(
        silver,
        group_by=[F.year("sls_order_dt").alias("order_year")],
        product_attrs=["category"],
        customer_attrs=["country"],
        measures=[F.sum("sls_sales").alias("_amount"), F.count(F.lit(1)).alias("_lines")],
    )
    return partial.cube("country", "category", "order_year").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_amount").cast("bigint").alias("sales_amount"),
        F.sum("_lines").cast("bigint").alias("lines"),
    ).select("grouping_level", "country", "category", "order_year", "sales_amount", "lines")


def category_mix_by_country(silver: Silver) -> DataFrame:
    """Each category's share of sales within its customer country (NULL country a group)."""
    base = gold_plan.sales_by_country_category(silver).select(
        "country", "category", F.coalesce(F.col("sales_amount"), F.lit(0)).cast("bigint").alias("sales_amount")
    )
    total = F.sum("sales_amount").over(Window.partitionBy("country"))
    return base.withColumn(
        "share", F.when(total != 0, F.col("sales_amount") / total).cast("double")
    )


# -- products -----------------------------------------------------------------------------------------------
def product_performance(gold: Gold) -> DataFrame:
    """Revenue, units and orders per current product, with rank and share within its category."""
    per_product = gold.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_rev"),
        F.sum("quantity").alias("_units"),
        F.countDistinct(text.trim_spaces("order_number")).alias("_orders"),
    )
    rows = gold.dim_products.select("product_key", "product_number", "category").join(
        per_product, "product_key", "left"
    )
    rows = rows.select(
        "product_key",
        "product_number",
        "category",
        F.coalesce("_rev", F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    in_category = Window.partitionBy("category")
    total = F.sum("revenue").over(in_category)
    return rows.select(
        "*",
        F.rank().over(in_category.orderBy(F.col("revenue").desc())).cast("int").alias("category_rank"),
        F.when(total != 0, F.col("revenue") / total).cast("double").alias("category_share"),
    ).select("product_key", "product_number", "category", "revenue", "units", "orders", "category_rank", "category_share")


def top_products_per_category(gold: Gold, top: int = 5) -> DataFrame:
    """The ``top`` best-selling current products of each category, ties at the cut included."""
    return product_performance(gold).where(F.col("category_rank") <= top).select(
        "category", "category_rank", "product_key", "product_number", "revenue"
    )


def heavy_hitter_products(silver: Silver, share: float = 0.01) -> DataFrame:
    """Products (trimmed, upper-cased key) on at least ``share`` of all sales lines.

    Line counts per product are exact (a partial aggregation, so a hot product is counted map-side); the
    total line count N includes lines with a NULL key, which are never listed.
    """
    product = F.upper(text.trim_spaces("sls_prd_key"))
    total = silver.sales.count()
    counts = silver.sales.groupBy(product.alias("product")).agg(F.count(F.lit(1)).cast("bigint").alias("lines_estimate"))
    return counts.where(F.col("product").isNotNull() & (F.col("lines_estimate") >= F.lit(share * total)))


def price_change_history(silver_products_with_raw_key: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of each product (grouped by the full raw key)."""
    versions = silver_products_with_raw_key.where(F.col("prd_key").isNotNull())
    with_prev = history.with_neighbour(
        versions, text.text_key("_raw_key"), ["prd_start_dt", "prd_id"], F.struct("prd_cost"), "_previous", step=-1
    )
    return with_prev.where(F.col("_previous").isNotNull()).select(
        "prd_key", "prd_id", "prd_start_dt", F.col("_previous.prd_cost").alias("previous_cost"), "prd_cost",
        (F.col("prd_cost") - F.col("_previous.prd_cost")).cast("int").alias("cost_change"),
    )


def product_version_at_order(silver: Silver) -> DataFrame:
    """Each sales line with the product version in force on its order date (closed interval, NULL end open)."""
    versions = silver.products.select(
        F.col("prd_key").alias("_v_key"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt",
        F.lit(True).alias("version_matched"),
    )
    lines = silver.sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", F.col("sls_order_dt").alias("order_date"), "sls_sales",
        "sls_quantity",
    )
    joined = joins.versions_in_force(lines, "sls_prd_key", "order_date", versions, "_v_key", "prd_start_dt", "prd_end_dt")
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "order_date", "sls_sales", "prd_id", "cat_id", "prd_cost",
        "sls_quantity", "version_matched",
    )


def historical_margin(silver: Silver) -> DataFrame:
    """Gross margin per category and year, costing each line at the version in force on its order date."""
    lines = product_version_at_order(silver).where(F.col("order_date").isNotNull() & F.col("version_matched"))
    categories = silver.categories.groupBy(text.text_key("id").alias("_cid")).agg(F.min("cat").alias("category"))
    with_cat = lines.join(categories, text.text_key("cat_id") == F.col("_cid"), "left")
    line_cost = F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")
    out = with_cat.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("sls_sales").cast("bigint").alias("revenue"),
        F.sum(line_cost).cast("bigint").alias("cost"),
    )
    return out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("bigint"))


#: Distinct products of one order paired within one task; larger orders are salted over several tasks.
PAIR_ITEMS_PER_TASK = 2_000
#: Upper bound on the salts of one order.
MAX_PAIR_SALTS = 256


def basket_pairs(silver: Silver, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    Baskets are distinct (order, product) pairs. A pair can only reach ``min_orders`` if both products
    do, so products in fewer orders are pruned before pairing (exact pruning). Pairs come from a self-join
    on the order number. An order with many products is salted: its left rows are spread over ``s`` salts
    by product hash and its right rows copied to every salt, so its pairs are produced by ``s`` tasks, each
    pair exactly once. Pair counts are partially aggregated before the final shuffle.
    """
    items = (
        silver.sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(_order_number().alias("order_number"), F.upper(text.trim_spaces("sls_prd_key")).alias("product"))
        .distinct()
    )
    frequent = items.groupBy("product").agg(F.count(F.lit(1)).alias("_orders")).where(
        F.col("_orders") >= min_orders
    )
    items = items.join(frequent.select("product"), "product", "left_semi")
    big = (
        items.groupBy("order_number").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > PAIR_ITEMS_PER_TASK)
        .select("order_number", F.least(F.ceil(F.col("_n") / PAIR_ITEMS_PER_TASK), F.lit(MAX_PAIR_SALTS)).cast("int").alias("_salts"))
    )
    salted = items.join(big, "order_number", "left").withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))
    a = salted.select(
        "order_number", F.col("product").alias("product_a"), F.pmod(F.hash("product"), F.col("_salts")).alias("_salt")
    )
    b = salted.select(
        F.col("order_number").alias("_o"), F.col("product").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_s"),
    )
    pairs = a.join(
        b,
        (F.col("order_number") == F.col("_o")) & (F.col("_salt") == F.col("_s")) & (F.col("product_a") < F.col("product_b")),
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


# -- orders and shipping ------------------------------------------------------------------------------------
def order_summary(silver: Silver) -> DataFrame:
    """One row per order (space-trimmed number): lines, units, total, customer, order date, days to ship."""
    lines = silver.sales.where(F.col("sls_ord_num").isNotNull())
    out = lines.groupBy(_order_number().alias("order_number")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.sum("sls_sales").cast("bigint").alias("order_total"),
        F.min("sls_cust_id").cast("bigint").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("_last_ship"),
    )
    return out.select(
        "order_number", "lines", "units", "order_total", "customer_id", "order_date",
        F.datediff("_last_ship", "order_date").cast("int").alias("ship_days"),
    )


def shipping_performance(silver: Silver) -> DataFrame:
    """Per order month: lines, lines shipped after their due date, mean days from order to ship."""
    return _dated(silver).groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).cast("bigint").alias("late_lines"),
        F.avg(F.datediff("sls_ship_dt", "sls_order_dt")).cast("double").alias("avg_ship_days"),
    )


# -- customers ----------------------------------------------------------------------------------------------
def customer_rfm(silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of each customer id that bought (dated lines)."""
    per = _bought(silver).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
        F.countDistinct(_order_number()).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monetary"),
    )
    return per.select(
        "customer_id", "first_order", "last_order",
        F.datediff(dates.as_of_date(as_of), F.col("last_order")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


#: Spend above which a long-standing customer is a VIP, and the history span (months) that makes one regular.
VIP_SPEND = 5000
LOYAL_MONTHS = 12


def customer_segments(silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """VIP (12+ months of history and spend over 5000), Regular (12+ months), else New."""
    rfm = customer_rfm(silver, as_of)
    lifespan = dates.completed_months("last_order", "first_order")
    out = rfm.select("customer_id", lifespan.alias("lifespan_months"), "monetary")
    segment = (
        F.when((F.col("lifespan_months") >= LOYAL_MONTHS) & (F.col("monetary") > VIP_SPEND), "VIP")
        .when(F.col("lifespan_months") >= LOYAL_MONTHS, "Regular")
        .otherwise("New")
    )
    return out.withColumn("segment", segment)


def _customer_months(silver: Silver) -> DataFrame:
    """Distinct (customer, order month) pairs with the customer's first order month."""
    active = _bought(silver).select(
        F.col("sls_cust_id").alias("customer_id"), dates.month_start("sls_order_dt").alias("order_month")
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return active.join(first, "customer_id")


def cohort_retention(silver: Silver) -> DataFrame:
    """Customers of each first-purchase cohort active in each later month (offset in calendar months)."""
    cm = _customer_months(silver)
    sizes = cm.groupBy("cohort_month").agg(F.countDistinct("customer_id").cast("bigint").alias("cohort_size"))
    active = cm.groupBy(
        "cohort_month", dates.whole_months("order_month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    return active.join(sizes, "cohort_month").select("cohort_month", "month_offset", "customers", "cohort_size")


def new_vs_returning_customers(silver: Silver) -> DataFrame:
    """Per month: distinct buying customers whose first order month it is, and those who bought before."""
    cm = _customer_months(silver)
    return cm.groupBy("order_month").agg(
        F.count_if(F.col("order_month") == F.col("cohort_month")).cast("bigint").alias("new_customers"),
        F.count_if(F.col("order_month") > F.col("cohort_month")).cast("bigint").alias("returning_customers"),
    )


#: Age bands as (label, lowest age included, highest age included); NULL birthdates are "unknown".
AGE_BANDS = [
    ("under 20", None, 19),
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
    ("70 and over", 70, None),
]


def age_band(birthdate: Column, as_of: AsOf) -> Column:
    age = dates.completed_years(dates.as_of_date(as_of), birthdate)
    out = F.when(birthdate.isNull(), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        out = out.when(cond, F.lit(label))
    return out


def customer_age_bands(silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Dimension customers and their fact sales per age band at the run date."""
    people = gold_plan.customer_rows(silver).groupBy(age_band(F.col("birthdate"), as_of).alias("age_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    partial = sales_with_attributes(
        silver, customer_attrs=["birthdate", "customer_id"], measures=[F.sum("sls_sales").alias("_amount")]
    )
    # Fact rows without a matching customer belong to no band.
    matched = partial.where(F.col("customer_id").isNotNull())
    spend = matched.groupBy(age_band(F.col("birthdate"), as_of).alias("age_band")).agg(
        F.sum("_amount").alias("_amount")
    )
    return people.join(spend, "age_band", "left").select(
        "age_band", "customers", F.coalesce("_amount", F.lit(0)).cast("bigint").alias("sales_amount")
    )


def customer_sales_profile(gold: Gold) -> DataFrame:
    """Per dimension customer: country, gender, orders, total sales, first and last order dates."""
    per = gold.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.countDistinct(text.trim_spaces("order_number")).alias("_orders"),
        F.sum("sales_amount").alias("_amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return gold.dim_customers.select("customer_key", "customer_id", "country", "gender").join(
        per, "customer_key", "left"
    ).select(
        "customer_key", "customer_id", "country", "gender",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_amount", F.lit(0)).cast("bigint").alias("sales_amount"),
        "first_order", "last_order",
    )


# -- approximate reports for dashboards at scale ------------------------------------------------------------
def approx_distinct_customers(silver: Silver, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order month (about 1% standard error)."""
    return _bought(silver).groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd=relative_sd).cast("double").alias("customers_estimate")
    )


def approx_sales_quantiles(silver: Silver, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales amount per category (rank error at most
    1/accuracy of the lines), with the exact line count."""
    lines = sales_with_attributes(silver, product_attrs=["category"]).where(F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q"))
    return out.select(
        "category", "lines",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# -- deliveries ---------------------------------------------------------------------------------------------
def delivery_business_dates() -> dict[str, Column]:
    """The business date of each delivered source, compared with the delivery's arrival."""
    return {
        "crm_cust_info": F.col("cst_create_date"),
        "crm_prd_info": F.col("prd_start_dt").cast("date"),
        "crm_sales_details": dates.int_to_date("sls_order_dt"),
    }


def delivery_freshness(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivered source: accepted lines, lines with a business date, mean and largest lag in days
    from business date to arrival, and lines arriving more than ``late_after_days`` days after it."""
    from starwright.sources import delivery

    frames = []
    for source, business_date in delivery_business_dates().items():
        accepted = delivery.accepted_rows(delivery.parse_lines(lines, source))
        lag = F.datediff(F.col("received_at").cast("date"), business_date)
        frames.append(accepted.select(F.lit(source).alias("source"), lag.alias("lag")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count("lag").cast("bigint").alias("dated_lines"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_after_days).cast("bigint").alias("late_lines"),
    )


def run_delivery_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    from starwright.sources.bronze import Bronze

    return delivery_freshness(Bronze(spark, source_dir).extract_lines)


# -- entry points taking (spark, source folder) -------------------------------------------------------------
def run_sales_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_period(silver_sources(spark, source_dir))


def run_running_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_sales_totals(silver_sources(spark, source_dir))


def run_sales_growth_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_growth_yoy(silver_sources(spark, source_dir))


def run_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_cube(silver_sources(spark, source_dir))


def run_category_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_mix_by_country(silver_sources(spark, source_dir))


def run_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_performance(gold_sources(spark, source_dir))


def run_top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category(gold_sources(spark, source_dir))


def run_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(silver_sources(spark, source_dir))


def run_price_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from starwright.sources.bronze import Bronze

    return price_change_history(products_with_raw_key(Bronze(spark, source_dir).products))


def run_product_version_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_version_at_order(silver_sources(spark, source_dir)).drop("sls_quantity", "version_matched")


def run_historical_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return historical_margin(silver_sources(spark, source_dir))


def run_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(silver_sources(spark, source_dir))


def run_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(silver_sources(spark, source_dir))


def run_shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_performance(silver_sources(spark, source_dir))


def run_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(silver_sources(spark, source_dir))


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(silver_sources(spark, source_dir))


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(silver_sources(spark, source_dir))


def run_new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_customers(silver_sources(spark, source_dir))


def run_customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_age_bands(silver_sources(spark, source_dir))


def run_customer_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_sales_profile(gold_sources(spark, source_dir))


def run_approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers(silver_sources(spark, source_dir))


def run_approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_sales_quantiles(silver_sources(spark, source_dir))
