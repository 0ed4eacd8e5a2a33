"""Incremental sales deliveries with Structured Streaming.

Delivered files land in a folder, one file per delivery. A file stream picks them up in arrival order and a
``foreachBatch`` sink processes each micro-batch:

1. parse the sales lines (whole files arrive in one batch, so the file-level reject rule applies);
2. drop resends - a line whose text was accepted from an earlier file - keeping every copy inside the first
   file that carried it;
3. append the new lines to the bronze sales stream table, rejects to a quarantine table;
4. clean them as silver does and append them to the incremental silver sales table;
5. add the batch's daily totals to a per-batch partial table and set aside lines over a week late.

Every output of batch ``n`` is written into a new attempt folder, and the batch becomes visible when one
record per output table is appended to the stream's batch log (one append, so a batch's outputs appear
together). Readers take the latest committed attempt of each batch. A batch replayed after a crash (Spark
replays the last uncommitted batch with the same files) therefore supersedes its earlier attempt instead
of adding to it, and nothing is ever deleted: together with the stream checkpoint this gives exactly-once
results. The final totals are aggregated over the per-batch partials, so they do not depend on how the
stream was split into batches.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.silver import AsOf, sales_from_bronze
from starwright.schemas import BRONZE, EXTRACT_LINES, schema_of
from starwright.session import DEFAULT_AS_OF
from starwright.sources import delivery
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse

#: Lines whose order date is more than this many days before their file's arrival are late.
LATE_AFTER_DAYS = 7

SALES_COLUMNS = BRONZE["crm_sales_details"].fieldNames()

APPENDED = ("bronze", "crm_sales_details_stream")
QUARANTINE = ("bronze", "crm_sales_details_stream_rejects")
SILVER_STREAM = ("silver", "crm_sales_details_incremental")
DAILY_PARTIALS = ("gold", "daily_sales_partials")
LATE_LINES = ("gold", "late_sales_lines")

#: Raw lines of the bronze table that the incremental silver table holds.
TAKEN = ("bronze", "crm_sales_details_taken")
#: First batch of rows from the bronze table itself; later ones count down, deliveries count up from 0.
BRONZE_BATCH = -1


BATCH_LOG = ("bronze", "sales_delivery_batches")
LOG_SCHEMA = schema_of(
    ("layer", "string"), ("table_name", "string"), ("batch_id", "bigint"), ("path", "string"),
    ("committed_at", "timestamp_ntz"),
)


def stage_batch_output(warehouse: Warehouse, table: tuple[str, str], batch_id: int, df: DataFrame) -> str:
    """Write one batch's rows of an incremental table into a new attempt folder (not yet visible)."""
    path = f"{warehouse.root}/{table[0]}/{table[1]}/_batches/b{batch_id + 1:09d}-{uuid.uuid4().hex[:12]}"
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    return path


def commit_batch(warehouse: Warehouse, batch_id: int, staged: dict[tuple[str, str], str]) -> None:
    """Make a batch's staged outputs visible together: one append to the batch log."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(layer, name, int(batch_id), path, now) for (layer, name), path in staged.items()]
    warehouse.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        warehouse.appended_path(*BATCH_LOG)
    )


def committed_paths(warehouse: Warehouse, table: tuple[str, str], before: int | None = None) -> list[str]:
    """Folder of the latest committed attempt of every batch of ``table`` (optionally before a batch)."""
    log = warehouse.read_appended(*BATCH_LOG, schema=LOG_SCHEMA)
    if log is None:
        return []
    mine = log.where((F.col("layer") == table[0]) & (F.col("table_name") == table[1]))
    if before is not None:
        mine = mine.where(F.col("batch_id") < before)
    latest = mine.groupBy("batch_id").agg(F.max(F.struct("committed_at", "path")).alias("_last"))
    return [r["path"] for r in latest.select("_last.path").collect()]


def read_batches(warehouse: Warehouse, table: tuple[str, str], before: int | None = None) -> DataFrame | None:
    """All committed batches of an incremental table (optionally only those before ``before``), or None."""
    paths = committed_paths(warehouse, table, before)
    return warehouse.spark.read.parquet(*paths) if paths else None


def is_late(order_date: Column, received_at: Column) -> Column:
    """Order date more than a week before the arrival date of the line's file."""
    return F.datediff(received_at.cast("date"), order_date) > LATE_AFTER_DAYS


def new_sales_lines(batch: DataFrame, earlier_hashes: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(lines to append, rejected lines) of one batch of delivered lines.

    A line resent from an earlier file is dropped: within the batch the first file carrying a text (by
    arrival time, then file name) keeps all its copies; texts accepted in earlier batches are dropped.
    """
    parsed = delivery.parse_lines(batch, "crm_sales_details")
    accepted = delivery.accepted_rows(parsed).withColumn("line_hash", F.sha2(F.col("line"), 256))
    first = accepted.groupBy("line_hash").agg(F.min(F.struct("received_at", "file_name")).alias("_first"))
    firsts = accepted.join(first, "line_hash").where(
        (F.col("_first.received_at") == F.col("received_at")) & (F.col("_first.file_name") == F.col("file_name"))
    )
    if earlier_hashes is not None:
        firsts = firsts.join(earlier_hashes, "line_hash", "left_anti")
    lines = firsts.select("file_name", "line_no", "received_at", "line_hash", *SALES_COLUMNS)
    return lines, delivery.rejected_rows(parsed)


def process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int, as_of: AsOf = DEFAULT_AS_OF) -> None:
    """Apply one micro-batch of delivered lines to every incremental table; replaying a batch supersedes
    its earlier attempt."""
    spark = warehouse.spark
    earlier = read_batches(warehouse, APPENDED, before=batch_id)
    hashes = None if earlier is None else earlier.select("line_hash").distinct()
    delivered = batch.where(F.col("source") == "crm_sales_details")
    # Kept while the batch is split up: Spark then parses the lines once, not for every use in `new_sales_lines`.
    parsed = delivery.parse_lines(delivered, "crm_sales_details").persist(StorageLevel.MEMORY_AND_DISK)
    lines, rejects = new_sales_lines(delivered, hashes)
    staged = {
        APPENDED: stage_batch_output(warehouse, APPENDED, batch_id, lines),
        QUARANTINE: stage_batch_output(warehouse, QUARANTINE, batch_id, rejects),
    }
    parsed.unpersist()
    appended = spark.read.parquet(staged[APPENDED])
    cleaned = sales_from_bronze(appended.drop("batch_id"), as_of, carry=("received_at",))
    staged[SILVER_STREAM] = stage_batch_output(
        warehouse, SILVER_STREAM, batch_id, cleaned.drop("received_at").withColumn("origin", F.lit("delivery"))
    )
    late = F.coalesce(is_late(F.col("sls_order_dt"), F.col("received_at")), F.lit(False))
    staged[LATE_LINES] = stage_batch_output(warehouse, LATE_LINES, batch_id, cleaned.where(late))
    partials = cleaned.where(F.col("sls_order_dt").isNotNull() & ~late).groupBy(
        F.col("sls_order_dt").alias("order_date")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales_amount"),
    )
    staged[DAILY_PARTIALS] = stage_batch_output(warehouse, DAILY_PARTIALS, batch_id, partials)
    commit_batch(warehouse, batch_id, staged)


def append_bronze_sales(warehouse: Warehouse, crm_sales_details: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> None:
    """Clean the bronze sales lines not taken by an earlier run and append them to the incremental silver table.

    The raw lines taken are kept beside it; the difference counts repeated lines. Both appear together.
    """
    raw = crm_sales_details.select(*SALES_COLUMNS)
    taken = committed_paths(warehouse, TAKEN, before=0)
    if taken:
        raw = raw.exceptAll(warehouse.spark.read.parquet(*taken).select(*SALES_COLUMNS))
    batch = BRONZE_BATCH - len(taken)
    kept = stage_batch_output(warehouse, TAKEN, batch, raw)
    new = warehouse.spark.read.parquet(kept).select(*SALES_COLUMNS)
    if taken and new.isEmpty():
        return
    cleaned = sales_from_bronze(new, as_of).withColumn("origin", F.lit("bronze"))
    commit_batch(warehouse, batch, {TAKEN: kept, SILVER_STREAM: stage_batch_output(warehouse, SILVER_STREAM, batch, cleaned)})


def ingest_sales_deliveries(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    as_of: AsOf = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> None:
    """Process every delivered file in ``landing_dir`` not processed before, then stop (``availableNow``).

    Progress lives in the stream checkpoint on shared storage, so a stopped or crashed run resumes exactly
    where it stopped when started again.
    """
    reader = spark.readStream.schema(EXTRACT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(warehouse, df, batch_id, as_of))
        .option("checkpointLocation", checkpoint or f"{warehouse.root}/_streams/sales_deliveries")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- results ------------------------------------------------------------------------------------------------
def appended_sales(warehouse: Warehouse) -> DataFrame:
    """Every delivered sales line appended once: lineage, arrival time and the typed raw columns."""
    df = read_batches(warehouse, APPENDED)
    if df is None:
        return warehouse.spark.createDataFrame([], "file_name string, line_no bigint, received_at timestamp_ntz, "
                                               + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_sales_details"].fields))
    return df.select("file_name", "line_no", "received_at", *SALES_COLUMNS)


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Daily cleaned sales totals over all processed deliveries, late lines left out."""
    partials = read_batches(warehouse, DAILY_PARTIALS)
    if partials is None:
        return warehouse.spark.createDataFrame([], "order_date date, lines bigint, quantity bigint, sales_amount bigint")
    return partials.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").cast("bigint").alias("sales_amount"),
    )


def incremental_silver_sales(warehouse: Warehouse) -> DataFrame:
    """Silver sales of the bronze table plus every delivered line, each cleaned once, with its origin."""
    df = read_batches(warehouse, SILVER_STREAM)
    return df.drop("batch_id")


def late_arrivals(warehouse: Warehouse) -> DataFrame:
    """Per delivered sales file with appended lines: lines, late lines, lines without an order date, and
    the largest arrival lag in days among late lines."""
    lines = appended_sales(warehouse)
    cleaned = sales_from_bronze(lines, carry=("file_name", "received_at"))
    lag = F.datediff(F.col("received_at").cast("date"), F.col("sls_order_dt"))
    late = F.coalesce(lag > LATE_AFTER_DAYS, F.lit(False))
    return cleaned.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.count_if(F.col("sls_order_dt").isNull()).cast("bigint").alias("null_order_date"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def run_on_landing(spark: SparkSession, source_dir: str, landing_dir: str, warehouse: Warehouse) -> None:
    """Append new bronze sales of ``source_dir`` to the incremental silver table and process the landed files."""
    append_bronze_sales(warehouse, Bronze(spark, source_dir).sales)
    ingest_sales_deliveries(spark, landing_dir, warehouse)
