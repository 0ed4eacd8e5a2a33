"""Load jobs: CSV deliveries into bronze, bronze into silver, silver into gold, with an audit trail.

Every table is written as a new version first and published afterwards (see
:mod:`starwright.sources.warehouse`), so a failed or interrupted run leaves the previously published tables
readable and a rerun with the same inputs and run date ends with the same tables.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.schemas import schema_of

from starwright.functions.text import over_width
from starwright.plans import checks
from starwright.plans.gold import Gold
from starwright.plans.silver import BUILDERS, AsOf, Silver
from starwright.schemas import BRONZE, DELIVERED_SOURCES, GOLD, SILVER, SOURCE_TABLES, TEXT_WIDTH
from starwright.session import DEFAULT_AS_OF
from starwright.sources import csv_files, delivery
from starwright.sources.bronze import Bronze, StoredBronze
from starwright.sources.warehouse import Warehouse, new_run_id, warehouse_for

AUDIT_SCHEMA = schema_of(("run_id", "string"), ("layer", "string"), ("table_name", "string"), ("rows_read", "bigint"), ("rows_written", "bigint"), ("status", "string"), ("error_message", "string"), ("started_at", "timestamp_ntz"), ("seconds", "bigint"))

SUCCESS, FAILED, SKIPPED = "success", "failed", "skipped"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def append_audit(warehouse: Warehouse, rows: list[tuple]) -> None:
    """Append audit rows (never truncated)."""
    if rows:
        warehouse.append(warehouse.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), "audit", "load_audit")


def read_audit(warehouse: Warehouse) -> DataFrame:
    audit = warehouse.read_appended("audit", "load_audit", AUDIT_SCHEMA)
    if audit is None:
        return warehouse.spark.createDataFrame([], AUDIT_SCHEMA)
    return audit


@contextmanager
def bronze_audit(warehouse: Warehouse, run_id: str, name: str, audit: list[tuple]) -> Iterator[dict[str, int]]:
    """Time the load of one bronze table. The block fills in ``read`` and ``written``, which go to ``audit``; an error
    is recorded in the audit table at once and raised."""
    started, clock, rows = _now(), time.monotonic(), {}
    try:
        yield rows
    except Exception as exc:
        seconds = int(time.monotonic() - clock)
        append_audit(warehouse, [(run_id, "bronze", name, None, None, FAILED, str(exc), started, seconds)])
        raise
    seconds = int(time.monotonic() - clock)
    audit.append((run_id, "bronze", name, rows["read"], rows["written"], SUCCESS, None, started, seconds))


# -- CSV deliveries -----------------------------------------------------------------------------------------
def conform_schema(df: DataFrame, schema: StructType, width: int = TEXT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Split rows into (conforming, rejected): a row conforms when every text column is NULL or at most
    ``width`` code points long. Nothing is trimmed, cut or cast."""
    text_cols = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    bad = F.lit(False)
    for c in text_cols:
        bad = bad | over_width(c, width)
    ordered = df.select(*schema.fieldNames())
    return ordered.where(~bad), ordered.where(bad)


FILE_AUDIT_SCHEMA = schema_of(("run_id", "string"), ("table_name", "string"), ("file_name", "string"), ("status", "string"), ("rows_loaded", "bigint"), ("rows_rejected", "bigint"), ("error_message", "string"))


def load_bronze(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Full reload of the delivered CRM bronze tables from their CSV lines.

    Returns one row per source: files, files_failed, rows_loaded, rows_rejected. See :func:`load_source_files`.
    """
    return by_table(load_source_files(dict.fromkeys(DELIVERED_SOURCES, lines), warehouse, "delivery_rejects"), DELIVERED_SOURCES)


def load_bronze_files(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, tables: tuple[str, ...] = SOURCE_TABLES
) -> DataFrame:
    """Full reload of bronze tables from CSV extracts in ``<source_dir>/<table>/`` (one or more files each).

    Like :func:`load_bronze`, but from files on storage and for all six sources.
    """
    lines = {t: csv_files.read_delivery_files(spark, f"{source_dir.rstrip('/')}/{t}", t) for t in tables}
    return by_table(load_source_files(lines, warehouse), tables)


def by_table(files: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The results of :func:`load_source_files` summed up by table; a table without files has a row of zeros."""
    names = files.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    counts = {
        "files": F.count("file_name"),
        "files_failed": F.count_if(F.col("status") == FAILED),
        "rows_loaded": F.coalesce(F.sum("rows_loaded"), F.lit(0)),
        "rows_rejected": F.coalesce(F.sum("rows_rejected"), F.lit(0)),
    }
    return names.join(files, "table_name", "left").groupBy("table_name").agg(*[c.cast("bigint").alias(n) for n, c in counts.items()])


def file_results(parsed: DataFrame, table: str) -> DataFrame:
    """One row per file of a table: whether it loads, its loaded and rejected lines, and why it failed.

    The lines of a failed file all count as rejected; headers and empty lines never count.
    """
    files = parsed.groupBy("file_name").agg(
        F.bool_and("file_loads").alias("loads"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
        F.count_if(F.col("line_reason").isNotNull()).alias("faulty"),
    )
    error = F.format_string(f"%d of %d lines are faulty, more than the {delivery.MAX_ERRORS} allowed", "faulty", "rows_rejected")
    return files.select(
        F.lit(table).alias("table_name"),
        "file_name",
        F.when(F.col("loads"), SUCCESS).otherwise(FAILED).alias("status"),
        "rows_loaded",
        "rows_rejected",
        F.when(~F.col("loads"), error).alias("error_message"),
    )


def load_source_files(lines: dict[str, DataFrame], warehouse: Warehouse, reject_table: str = "extract_rejects") -> DataFrame:
    """Full reload of bronze tables from the lines of their CSV files, given by table.

    A file with too many faulty lines loads nothing, and the other files load all the same. Each table and the table of
    rejected lines are staged first and published together, so the old tables stay readable until the whole load has
    succeeded; a rerun gives the same tables, never doubled rows. The audit has a row with the duration for each table.

    Returns one row per file, which is also kept in the audit table ``file_loads`` under the run's id.
    """
    run_id = new_run_id()
    staged, audit, parsed_tables = [], [], []
    for name, own_lines in lines.items():
        with bronze_audit(warehouse, run_id, name, audit) as rows:
            # Parsed once and kept (memory, spilling to disk) for the write, the files' results and the rejects;
            # a lost block is recomputed from the lines.
            parsed = delivery.parse_lines(own_lines, name).persist(StorageLevel.MEMORY_AND_DISK)
            parsed_tables.append((name, parsed))
            accepted = delivery.accepted_rows(parsed).select(*BRONZE[name].fieldNames())
            path, version, written = warehouse.stage(accepted, "bronze", name)
            rows |= {"read": parsed.where("is_data").count(), "written": written}
        staged.append(("bronze", name, path, version, written))
    with bronze_audit(warehouse, run_id, reject_table, audit) as rows:
        rejects = reduce(DataFrame.unionByName, (delivery.rejected_rows(parsed) for _, parsed in parsed_tables))
        path, version, written = warehouse.stage(rejects, "bronze", reject_table)
        rows |= {"read": written, "written": written}
    staged.append(("bronze", reject_table, path, version, written))
    results = reduce(DataFrame.unionByName, (file_results(parsed, name) for name, parsed in parsed_tables))
    results = results.withColumn("run_id", F.lit(run_id)).select(*FILE_AUDIT_SCHEMA.fieldNames())
    # One file for a small table; coalesce(1) would also have one task do all the counting before.
    warehouse.append(results.repartition(1), "audit", "file_loads")
    for _, parsed in parsed_tables:
        parsed.unpersist()
    warehouse.publish(staged, run_id)
    append_audit(warehouse, audit)
    return warehouse.read_appended("audit", "file_loads", FILE_AUDIT_SCHEMA).where(F.col("run_id") == run_id).drop("run_id")


# -- silver -------------------------------------------------------------------------------------------------
def load_silver(
    bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF, run_id: str | None = None
) -> tuple[str, DataFrame]:
    """Refresh the six silver tables in order from one run date.

    Each table is written completely, then published; the first error stops the run: that table and the
    later ones keep their previous contents and are audited as failed and skipped, and the error is raised.
    Returns (run id, one row per table with rows_read, rows_written and status).
    """
    spark = bronze.spark
    run_id = run_id or new_run_id()
    results, audit, failure = [], [], None
    for name in SOURCE_TABLES:
        started = _now()
        if failure is not None:
            results.append((name, None, None, SKIPPED))
            audit.append((run_id, "silver", name, None, None, SKIPPED, None, started, 0))
            continue
        clock = time.monotonic()
        read = Observation(f"read_{name}_{uuid.uuid4().hex}")
        try:
            source = bronze[name].observe(read, F.count(F.lit(1)).alias("rows"))
            df = BUILDERS[name](source, as_of).select(*SILVER[name].fieldNames())
            path, version, written = warehouse.stage(df, "silver", name)
            rows_read = int(read.get["rows"])
            warehouse.publish([("silver", name, path, version, written)], run_id)
            results.append((name, rows_read, written, SUCCESS))
            audit.append((run_id, "silver", name, rows_read, written, SUCCESS, None, started,
                          int(time.monotonic() - clock)))
        except Exception as exc:  # recorded in the audit, then raised below
            failure = exc
            results.append((name, None, None, FAILED))
            audit.append((run_id, "silver", name, None, None, FAILED, str(exc), started,
                          int(time.monotonic() - clock)))
    append_audit(warehouse, audit)
    if failure is not None:
        raise failure
    out = spark.createDataFrame(results, "table_name string, rows_read bigint, rows_written bigint, status string")
    return run_id, out


# -- gold ---------------------------------------------------------------------------------------------------
def publish_gold(silver: Silver, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Store dim_customers, dim_products and fact_sales from one silver snapshot and publish them together.

    The dimensions are written first and the fact is built from the stored dimension rows, so every fact
    key refers to a stored row. The three tables become visible in one catalog append.
    """
    spark = silver.sales.sparkSession
    run_id = run_id or new_run_id()
    staged = []
    gold = Gold.from_silver(silver)
    dims = {}
    for name in ("dim_customers", "dim_products"):
        path, version, rows = warehouse.stage(gold.table(name).select(*GOLD[name].fieldNames()), "gold", name)
        staged.append(("gold", name, path, version, rows))
        dims[name] = spark.read.parquet(path)
    from starwright.plans.gold import fact_sales

    # Sorted by order date inside each file (a local sort, no shuffle): Parquet row-group statistics then
    # let date filters of period reports skip most of the fact.
    fact = fact_sales(silver, dims["dim_products"], dims["dim_customers"]).sortWithinPartitions("order_date")
    path, version, rows = warehouse.stage(fact.select(*GOLD["fact_sales"].fieldNames()), "gold", "fact_sales")
    staged.append(("gold", "fact_sales", path, version, rows))
    warehouse.publish(staged, run_id)
    return spark.createDataFrame([(n, r) for _, n, _, _, r in staged], "table_name string, row_count bigint")


def stored_gold(warehouse: Warehouse, silver: Silver) -> Gold:
    return Gold(
        silver,
        warehouse.read("gold", "dim_customers"),
        warehouse.read("gold", "dim_products"),
        warehouse.read("gold", "fact_sales"),
    )


def refresh_warehouse(bronze: Bronze, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Silver load, gold build and both quality reports in order, under one run date.

    Every step publishes only complete tables, so a stop at any point leaves each published table with its
    previous or its new contents, and a rerun completes the same warehouse. A failing step is recorded in
    the audit and its error raised.
    """
    run_id = new_run_id()
    _, silver_result = load_silver(bronze, warehouse, as_of, run_id)
    silver = Silver.from_warehouse(warehouse)
    started, clock = _now(), time.monotonic()
    try:
        gold_result = publish_gold(silver, warehouse, run_id)
        gold = stored_gold(warehouse, silver)
        reports = []
        for name, report in (
            ("silver_quality_report", checks.silver_quality_report(silver, as_of)),
            ("gold_quality_report", checks.gold_quality_report(gold)),
        ):
            path, version, rows = warehouse.stage(report, "quality", name)
            reports.append(("quality", name, path, version, rows))
        warehouse.publish(reports, run_id)
    except Exception as exc:  # recorded in the audit, then raised
        append_audit(warehouse, [(run_id, "gold", None, None, None, FAILED, str(exc), started,
                                  int(time.monotonic() - clock))])
        raise
    seconds = int(time.monotonic() - clock)
    gold_rows = gold_result.collect()
    append_audit(warehouse, [(run_id, "gold", n, None, r, SUCCESS, None, started, seconds) for n, r in gold_rows]
                 + [(run_id, "quality", n, None, r, SUCCESS, None, started, seconds) for _, n, _, _, r in reports])
    silver_rows = silver_result.select(F.lit("silver").alias("step"), "table_name", "rows_written", "status")
    gold_out = gold_result.select(
        F.lit("gold").alias("step"), "table_name", F.col("row_count").alias("rows_written"), F.lit(SUCCESS).alias("status")
    )
    return silver_rows.unionByName(gold_out)


def load_extracts_and_deliveries(bronze: Bronze, delivered_sales: DataFrame, warehouse: Warehouse) -> None:
    """Full reload of the six bronze tables: the extracts and every row delivered since.

    Customer and product lines are parsed here; ``delivered_sales`` holds the sales lines that the delivery stream
    has appended. Rejected lines are kept with their reason. All tables are published together. An error is
    recorded with the table it struck and raised; the published tables then stay as they were.
    """
    run_id, staged, audit = new_run_id(), [], []
    lines = bronze.extract_lines
    for name in (*SOURCE_TABLES, "delivery_rejects"):
        with bronze_audit(warehouse, run_id, name, audit) as counts:
            rows = delivery.quarantine(lines) if name == "delivery_rejects" else bronze[name]
            if name in DELIVERED_SOURCES:
                added = delivered_sales
                if name != "crm_sales_details":
                    added = delivery.accepted_rows(delivery.parse_lines(lines, name))
                rows = rows.unionByName(added.select(*BRONZE[name].fieldNames()))
            path, version, written = warehouse.stage(rows, "bronze", name)
            counts |= {"read": written, "written": written}
        staged.append(("bronze", name, path, version, written))
    warehouse.publish(staged, run_id)
    append_audit(warehouse, audit)


def deliveries_to_gold(
    bronze: Bronze, delivered_sales: DataFrame, warehouse: Warehouse, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """The sales fact after all deliveries: bronze is reloaded with them, and silver and gold are built from the
    stored bronze tables. Running again with the same sources changes nothing."""
    load_extracts_and_deliveries(bronze, delivered_sales, warehouse)
    refresh_warehouse(StoredBronze(warehouse), warehouse, as_of)
    return warehouse.read("gold", "fact_sales")


# -- entry points taking (spark, source folder) -------------------------------------------------------------
def run_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows of the deliveries; the rejected lines are stored in a reject table."""
    bronze = Bronze(spark, source_dir)
    warehouse = warehouse_for(spark, source_dir)
    parsed = delivery.parse_lines(bronze.extract_lines, "crm_sales_details")
    warehouse.full_refresh(delivery.rejected_rows(parsed), "bronze", "crm_sales_details_rejects")
    return delivery.accepted_rows(parsed).select("file_name", "line_no", *BRONZE["crm_sales_details"].fieldNames())


def run_quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.quarantine(Bronze(spark, source_dir).extract_lines)


def run_delivery_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.file_report(Bronze(spark, source_dir).extract_lines)


def run_conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conforming raw customer rows; the rejected ones are stored in a reject table."""
    good, bad = conform_schema(Bronze(spark, source_dir).customers, BRONZE["crm_cust_info"])
    warehouse_for(spark, source_dir).full_refresh(bad, "bronze", "crm_cust_info_rejects")
    return good


def run_load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_bronze(spark, Bronze(spark, source_dir).extract_lines, warehouse_for(spark, source_dir))


def run_load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_silver(Bronze(spark, source_dir), warehouse_for(spark, source_dir))[1]


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a silver load and return its audit rows (earlier runs stay in the audit table)."""
    warehouse = warehouse_for(spark, source_dir)
    run_id, _ = load_silver(Bronze(spark, source_dir), warehouse)
    return read_audit(warehouse).where((F.col("run_id") == run_id) & (F.col("layer") == "silver"))


def run_publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    from starwright.plans.silver import silver_sources

    return publish_gold(silver_sources(spark, source_dir), warehouse_for(spark, source_dir))


def run_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_warehouse(Bronze(spark, source_dir), warehouse_for(spark, source_dir))
