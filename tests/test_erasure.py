"""Erasing customers from a small warehouse. All customers here are made up for the test."""

import datetime as dt
from pathlib import Path

from starwright.plans.erasure import erase_customers, store_personal_tables
from starwright.schemas import BRONZE
from starwright.sources.warehouse import Warehouse

DAY = dt.date(2024, 5, 1)
ROWS = {
    "crm_cust_info": [
        (100, "CR0001", "Zelda", "Gone", "S", "F", DAY), (100, "CR0009", "Zelda", "Old", "S", "F", None),
        (7, " cr0001", "Zelda", "Twin", "S", "F", DAY), (None, "CR0009 ", "Zelda", "Noid", "S", "F", DAY),
        (8, "CR0008", "Stays", "Here", "M", "M", DAY), (9, None, "Stays", "Too", "M", "M", DAY), (200, None, "Zelda", "Nokey", "M", "F", DAY),
        (200, " ", "Zelda", "Blank", "M", "F", DAY),
    ],
    "erp_cust_az12": [("NASCR0001", DAY, "F"), ("nascr0009 ", DAY, "F"), ("CR0008", DAY, "M"), (None, DAY, "F"), ("NAS", DAY, "F")],
    "erp_loc_a101": [("CR-0001", "DE"), ("C-R-0-009", "US"), ("CR-0008", "DE"), ("-", "DE"), ("CR-0001", "FR")],
    "crm_sales_details": [("SO1", "P", c, 20240105, 20240106, 20240107, 10, 1, 10) for c in (100, 100, 7, 8, None, 200)],
}


def test_no_file_describes_an_erased_customer(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/copy", view_prefix="erasure_")
    store_personal_tables({name: spark.createDataFrame(rows, BRONZE[name]) for name, rows in ROWS.items()}, warehouse)
    total = warehouse.read("silver", "crm_sales_details").selectExpr("sum(sls_sales)").first()
    requests = spark.createDataFrame([(100,), (200,), (None,)], "cst_id long")
    found = {r.table_name: tuple(r)[1:] for r in erase_customers(warehouse, requests).collect()}
    assert found == {
        "crm_cust_info": (8, 6, 0, 2), "erp_cust_az12": (5, 2, 0, 3), "erp_loc_a101": (5, 3, 0, 2), "crm_sales_details": (6, 0, 3, 6),
    }
    assert warehouse.read("silver", "crm_sales_details").selectExpr("sum(sls_sales)").first() == total
    files = {p: p.stat().st_mtime_ns for p in Path(f"{tmp_path}/copy").rglob("*.parquet") if p.is_file()}
    for path in files:
        if "_catalog" not in path.parts:
            left = str(spark.read.parquet(str(path)).collect()).upper()
            assert not any(x in left for x in ("ZELDA", "CR0001", "CR0009", "CR-0001", "=100,", "=200,")), path
    assert [r.first_name for r in warehouse.read("gold", "dim_customers").collect()] == ["Stays", "Stays"]
    again = erase_customers(warehouse, requests).collect()
    assert all(r.rows_deleted == r.rows_anonymised == 0 and r.rows_after == found[r.table_name][3] for r in again)
    assert files == {p: p.stat().st_mtime_ns for p in Path(f"{tmp_path}/copy").rglob("*.parquet") if p.is_file()}
