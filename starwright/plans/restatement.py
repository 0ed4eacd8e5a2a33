"""Which months' reported sales change through deliveries, and by how much.

Monthly figures are stored. A run sums up every month cheaply, compares that with what is stored, and works out and
writes new figures only for months that differ; the files of other months stay as they are. Nothing is overwritten:
the newest figures of a month count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.plans.silver import sales_from_bronze
from starwright.schemas import schema_of
from starwright.sources.warehouse import Warehouse

MONTHLY = ("gold", "monthly_sales")

SUMS = ("reported_lines", "restated_lines", "reported_sales", "restated_sales", "checksum")
RESTATEMENT = schema_of(
    ("order_month", "date"), ("reported_lines", "bigint"), ("restated_lines", "bigint"), ("reported_sales", "bigint"),
    ("restated_sales", "bigint"), ("reported_customers", "bigint"), ("restated_customers", "bigint"),
    ("last_arrival", "timestamp_ntz"),
)
STORED = schema_of(
    *((f.name, f.dataType.simpleString()) for f in RESTATEMENT.fields if f.name != "order_month"),
    ("checksum", "bigint"), ("recorded_at", "timestamp_ntz"), ("order_month", "date"),
)


def dated_lines(crm_sales_details: DataFrame, appended: DataFrame) -> DataFrame:
    """Cleaned lines with an order date: month, customer and amount, with the arrival time of delivered ones."""
    raw = crm_sales_details.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    raw = raw.unionByName(appended.select(*raw.columns))
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    cleaned = sales_from_bronze(raw, carry=("received_at",)).where(F.col("sls_order_dt").isNotNull())
    return cleaned.select(month, F.col("sls_cust_id").alias("customer"), F.col("sls_sales").cast("long").alias("sales"), "received_at")


def month_sums(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines and amounts before and after the deliveries, the latest arrival, and a checksum that any change of a line's
    customer or amount alters."""
    reported = F.col("received_at").isNull()
    amount = F.coalesce("sales", F.lit(0))
    return lines.groupBy(*keys).agg(
        F.count_if(reported).alias("reported_lines"),
        F.count(F.lit(1)).alias("restated_lines"),
        F.sum(F.when(reported, amount).otherwise(0)).alias("reported_sales"),
        F.sum(amount).alias("restated_sales"),
        F.sum(F.crc32(F.concat_ws(",", "customer", F.lit("|"), "sales", reported.cast("string")).cast("binary"))).alias("checksum"),
        F.max("received_at").alias("last_arrival"),
    )


def month_figures(lines: DataFrame) -> DataFrame:
    """:func:`month_sums` by month, with the customers who bought. Lines are first summed by customer, which each task
    does for its own lines before the shuffle."""
    by_customer = month_sums(lines, "order_month", "customer")
    known = F.col("customer").isNotNull()
    return by_customer.groupBy("order_month").agg(
        *[F.sum(c).alias(c) for c in SUMS],
        F.count_if(known & (F.col("reported_lines") > 0)).alias("reported_customers"),
        F.count_if(known).alias("restated_customers"),
        F.max("last_arrival").alias("last_arrival"),
    )


def stored_figures(warehouse: Warehouse) -> DataFrame | None:
    """The newest stored figures of every month."""
    rows = warehouse.read_appended(*MONTHLY, schema=STORED)
    if rows is None:
        return None
    values = F.struct(*[c for c in rows.columns if c != "order_month"])
    return rows.groupBy("order_month").agg(F.max_by(values, "recorded_at").alias("newest")).select("order_month", "newest.*")


def restate_sales(crm_sales_details: DataFrame, appended: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring the stored monthly figures up to date; returns the months that deliveries have changed.

    ``appended`` has the delivered sales lines, each once, with their ``received_at``.
    """
    lines = dated_lines(crm_sales_details, appended)
    now = month_sums(lines, "order_month").checkpoint()
    known = stored_figures(warehouse)
    if known is not None:
        same = known.select("order_month", *SUMS, "last_arrival").intersect(now.select("order_month", *SUMS, "last_arrival"))
        changed = now.join(same, "order_month", "left_anti").select("order_month").checkpoint()
        lines = None if changed.isEmpty() else lines.join(changed, "order_month", "left_semi")
    if lines is not None:
        new = month_figures(lines).withColumn("recorded_at", F.current_timestamp().cast("timestamp_ntz"))
        warehouse.append(new.select(*STORED.fieldNames()), *MONTHLY, partition_by=["order_month"])
    current = stored_figures(warehouse)
    if current is None:
        return warehouse.spark.createDataFrame([], RESTATEMENT)
    present = current.join(now.select("order_month"), "order_month", "left_semi")
    return present.where(F.col("last_arrival").isNotNull()).select(*RESTATEMENT.fieldNames())
