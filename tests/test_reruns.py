"""Jobs run again after their source tables have grown, and answers fixed by hand for rows with NULLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.plans import checks, loads, merges
from starwright.plans.silver import Silver
from starwright.sources import delivery
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse
from starwright.streaming import sales

TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines")


@pytest.fixture
def source(spark, small_dir, tmp_path):
    """A copy of the small tables to which a test can add rows."""
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/data/{name}.parquet")
    return f"{tmp_path}/data"


def add(spark, source, name, **values):
    """Appends a copy of one row of a table with some values changed (made up for the test)."""
    path = f"{source}/{name}.parquet"
    frame = spark.read.parquet(path)
    row = frame.limit(1).withColumns({c: F.lit(v).cast(frame.schema[c].dataType) for c, v in values.items()})
    spark.createDataFrame(row.collect(), frame.schema).write.mode("append").parquet(path)


def test_a_customer_added_between_runs_is_merged(spark, source, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    before = {r.cst_id for r in merges.upsert_customers(Bronze(spark, source), warehouse).collect()}
    add(spark, source, "crm_cust_info", cst_id=987654321, cst_create_date=dt.date(2025, 1, 1))
    after = {r.cst_id for r in merges.upsert_customers(Bronze(spark, source), warehouse).collect()}
    assert after - before == {987654321} and before <= after


def test_a_product_version_added_between_runs_closes_the_earlier_one(spark, source, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    before = merges.merge_products(Bronze(spark, source), warehouse).count()
    for start in ("2024-01-01 00:00:00", "2024-03-01 00:00:00"):
        add(spark, source, "crm_prd_info", prd_id=987654, prd_key="BI-XX-NEW-1", prd_start_dt=start)
        merged = merges.merge_products(Bronze(spark, source), warehouse)
    rows = sorted((r.prd_start_dt, r.prd_end_dt) for r in merged.where("prd_id = 987654").collect())
    assert rows == [(dt.date(2024, 1, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), None)]
    assert merged.count() == before + 2


def test_a_sales_line_added_between_runs_is_appended_once(spark, source, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for added in range(3):
        for _ in range(2):
            sales.append_bronze_sales(warehouse, Bronze(spark, source).sales)
            found = sales.incremental_silver_sales(warehouse)
            assert found.where("sls_ord_num = 'SO-new'").count() == added
            assert found.count() == Bronze(spark, source).sales.count()
        add(spark, source, "crm_sales_details", sls_ord_num="SO-new")


def test_a_delivered_sale_reaches_the_fact_with_its_delivered_customer(spark, source, tmp_path):
    # Two files made up for the test: a new customer and a sale to that customer.
    arrived = dt.datetime(2025, 3, 31, 12)
    files = {"crm_cust_info": "987654321,CR9876543210,Ada,New,S,F,2025-03-30", "crm_sales_details": "SO-new,P,987654321,20250330,20250331,20250331,10,1,10"}
    rows = [(f"{t}.csv", t, n, line, arrived) for t, new in files.items() for n, line in ((1, "header"), (2, new))]
    lines = spark.read.parquet(f"{source}/extract_lines.parquet")
    spark.createDataFrame(rows, lines.schema).write.mode("append").parquet(f"{source}/extract_lines.parquet")
    bronze, warehouse = Bronze(spark, source), Warehouse(spark, f"{tmp_path}/warehouse", view_prefix="test_")
    delivered, _ = sales.new_sales_lines(bronze.extract_lines.where("source = 'crm_sales_details'"), None)
    counts = set()
    for _ in range(2):
        fact = loads.deliveries_to_gold(bronze, delivered, warehouse)
        sold = fact.where("order_number = 'SO-new'").join(warehouse.read("gold", "dim_customers"), "customer_key")
        assert [r.customer_id for r in sold.collect()] == [987654321]
        counts.add(fact.count())
    assert len(counts) == 1


def test_a_failed_bronze_load_is_recorded(spark, source, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", view_prefix="test_")
    bronze = Bronze(spark, source)
    with pytest.raises(Exception):
        loads.load_extracts_and_deliveries(bronze, spark.range(1), warehouse)
    assert [(r.table_name, r.status) for r in loads.read_audit(warehouse).collect()] == [("crm_sales_details", "failed")]
    assert not warehouse.exists("bronze", "crm_cust_info")


def silver(spark, sold, versions, categories):
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int"
    product = "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
    frames = dict.fromkeys(("customers", "demographics", "locations"))
    return Silver(
        sales=spark.createDataFrame(sold, columns),
        products=spark.createDataFrame(versions, product),
        categories=spark.createDataFrame(categories, "id string, cat string, subcat string, maintenance string"),
        **frames,
    )


def test_reconciliation_counts_the_silver_tables(spark, small_dir):
    bronze = Bronze(spark, small_dir)
    data = Silver.from_bronze(bronze)
    data.locations = data.locations.limit(3)
    found = {r.table_name: r for r in checks.reconcile_layers(bronze, data).collect()}
    assert found["erp_loc_a101"].silver_rows == 3 < found["erp_loc_a101"].bronze_rows
    customers = found["crm_cust_info"]
    assert customers.bronze_rows == customers.silver_rows + customers.null_key_rows + customers.superseded_rows


def test_a_carriage_return_is_no_part_of_a_number_or_date(spark):
    # Lines made up for the test; the last field of each ends in a carriage return.
    header = ("f.csv", "crm_sales_details", 1, "header", None)
    lines = [header, ("f.csv", "crm_sales_details", 2, "SO1,P,1,20200101,20200102,20200103,10,1,10\r", None)]
    df = spark.createDataFrame(lines, "file_name string, source string, line_no long, line string, received_at timestamp_ntz")
    found = delivery.parse_lines(df, "crm_sales_details").where("line_no = 2").first()
    assert found.reason == "bad_value"
