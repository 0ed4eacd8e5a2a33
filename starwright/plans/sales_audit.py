"""Reports that explain the sales totals: from raw extract to published figure, and weeks out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions import text
from starwright.plans.gold import customer_rows, product_rows, sales_with_attributes
from starwright.plans.silver import AsOf, Silver, sales_from_bronze, silver_sources
from starwright.schemas import BRONZE
from starwright.session import DEFAULT_AS_OF
from starwright.sources.bronze import Bronze

#: Weeks that a category's expected sales are averaged over, weeks before any are expected, and the share of earlier
#: weeks that stayed within the bounds.
LEVEL_WEEKS = 8
FIRST_WEEKS = 52
USUAL_SHARE = 0.95


def sales_bridge(raw_sales: DataFrame, silver: Silver, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per order year, how the raw sales total becomes the reported one, and the doubtful parts of it.

    ``raw_sales + repair_effect + match_effect = reported_sales``. Equal raw lines are counted first, then summed per
    year, product and customer, so the dimensions meet these sums instead of lines. A dimension adds to the total
    only by its number of rows for a key.
    """
    lines = raw_sales.groupBy(*BRONZE["crm_sales_details"].fieldNames()).agg(F.count("*").alias("_copies"))
    lines = sales_from_bronze(lines.withColumn("_raw", F.col("sls_sales")), as_of, carry=("_copies", "_raw"))
    amount, raw = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("sls_sales", "_raw"))
    sums = lines.groupBy(
        F.year("sls_order_dt").alias("order_year"), text.text_key("sls_prd_key").alias("_product"), F.col("sls_cust_id").alias("_customer")
    ).agg(
        F.sum(raw * F.col("_copies")).alias("_raw"),
        F.sum(amount * F.col("_copies")).alias("_repaired"),
        F.sum(amount * (F.col("_copies") - 1)).alias("_repeated"),
    )
    products = product_rows(silver).groupBy(text.text_key("product_number").alias("_product")).agg(F.count("*").alias("_products"))
    customers = customer_rows(silver).groupBy(F.col("customer_id").alias("_customer")).agg(F.count("*").alias("_customers"))
    matched = sums.join(products, "_product", "left").join(customers, "_customer", "left")
    reported = F.col("_repaired") * F.coalesce("_products", F.lit(1)) * F.coalesce("_customers", F.lit(1))
    unassigned = F.when(F.col("_products").isNull() | F.col("_customers").isNull(), reported).otherwise(0)
    totals = {
        "raw_sales": F.col("_raw"),
        "repair_effect": F.col("_repaired") - F.col("_raw"),
        "match_effect": reported - F.col("_repaired"),
        "reported_sales": reported,
        "repeated_sales": F.col("_repeated"),
        "unassigned_sales": unassigned,
    }
    return matched.groupBy("order_year").agg(*[F.sum(c).cast("bigint").alias(name) for name, c in totals.items()])


def unusual_sales_weeks(silver: Silver) -> DataFrame:
    """Weekly sales per product category with the bounds that earlier weeks suggest, and whether they are broken.

    A week is expected to sell what the eight weeks before it sold on average. The bounds are as wide as the misses of
    95% of all earlier weeks, in units of the square root of the expected sales, since larger sales vary more. No
    bound depends on its own week or on later ones. Every category has a row for every week in which anything was
    sold; the first 52 weeks have no bounds. Windows run over one row per category and week.
    """
    week = F.date_trunc("week", "sls_order_dt").cast("date").alias("week_start")
    sold = sales_with_attributes(silver, [week], ["category"], measures=[F.sum("sls_sales").alias("_amount")])
    sold = sold.where("week_start is not null").groupBy("category", "week_start").agg(F.sum("_amount").alias("_amount"))
    # One row per category and week: a few dozen categories, and some fifty weeks for each year of sales.
    grid = sold.select("category").distinct().crossJoin(sold.select("week_start").distinct())
    same = F.col("s.category").eqNullSafe(F.col("g.category")) & (F.col("s.week_start") == F.col("g.week_start"))
    weeks = grid.alias("g").join(sold.alias("s"), same, "left").select(
        "g.category", "g.week_start", F.coalesce("s._amount", F.lit(0)).cast("bigint").alias("sales_amount")
    )
    in_order = Window.partitionBy("category").orderBy("week_start")
    weeks = weeks.withColumn("_level", F.avg("sales_amount").over(in_order.rowsBetween(-LEVEL_WEEKS, -1)))
    # Returns can make a level negative; the unit is never below one.
    weeks = weeks.withColumn("_unit", F.sqrt(F.greatest(F.abs("_level"), F.lit(1.0))))
    weeks = weeks.withColumn("_miss", F.abs(F.col("sales_amount") - F.col("_level")) / F.col("_unit"))
    usual = F.percentile("_miss", F.lit(USUAL_SHARE)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    weeks = weeks.withColumn("_width", F.when(F.row_number().over(in_order) > FIRST_WEEKS, usual * F.col("_unit")))
    low, high = F.col("_level") - F.col("_width"), F.col("_level") + F.col("_width")
    unusual = F.coalesce((F.col("sales_amount") < low) | (F.col("sales_amount") > high), F.lit(False))
    return weeks.select(
        "category", "week_start", "sales_amount", low.alias("expected_low"), high.alias("expected_high"), unusual.alias("unusual")
    )


def run_sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_bridge(Bronze(spark, source_dir).sales, silver_sources(spark, source_dir))


def run_unusual_sales_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_sales_weeks(silver_sources(spark, source_dir))
