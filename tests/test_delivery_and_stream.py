"""Delivered-CSV parsing rules, and the delivery stream's exactly-once behaviour across batch splits and
restarts. All delivered lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starwright.schemas import EXTRACT_LINES
from starwright.sources import delivery
from starwright.sources.warehouse import Warehouse
from starwright.streaming import sales

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
T1 = dt.datetime(2025, 2, 1, 2, 0, 0)
T2 = dt.datetime(2025, 2, 2, 2, 0, 0)


def _lines(file_name, received_at, texts, source="crm_sales_details"):
    return [(file_name, source, i + 1, t, received_at) for i, t in enumerate(texts)]


def test_line_rules(spark):
    # Made-up delivery lines covering each reject reason.
    rows = _lines("sales_a.csv", T1, [
        HEADER,
        "SO1,AA-1,10,20250130,20250201,20250205,20,2,10",      # fine
        "SO2,AA-1,10,20250130,20250201,20250205,20,2",          # field_count (8 fields)
        "SO3,AA-1, 10,20250130,20250201,20250205,20,2,10",      # bad_value: padded number
        "SO4,AA-1,+10,20250130,20250201,20250205,20,2,10",      # bad_value: plus sign
        "SO5,AA-1,10,99999999999,20250201,20250205,20,2,10",    # bad_value: out of int range
        "SO6," + "x" * 51 + ",10,20250130,20250201,20250205,20,2,10",  # too_long
        "SO7,,,,,,,,",                                          # fine: all NULL but the number
        HEADER,                                                 # repeated header: bad_value
        "",                                                     # blank last line: ignored
    ])
    parsed = delivery.parse_lines(spark.createDataFrame(rows, EXTRACT_LINES), "crm_sales_details")
    got = {r.line_no: r.reason for r in parsed.collect()}
    assert got == {1: None, 2: None, 3: "field_count", 4: "bad_value", 5: "bad_value", 6: "bad_value",
                   7: "too_long", 8: None, 9: "bad_value", 10: None}
    accepted = {r.line_no: (r.sls_ord_num, r.sls_cust_id) for r in delivery.accepted_rows(parsed).collect()}
    assert accepted == {2: ("SO1", 10), 8: ("SO7", None)}


def test_width_counts_code_points(spark):
    # A decomposed accent is two code points: 49 letters plus e and a combining accent make 51.
    name = "a" * 49 + "é"
    rows = _lines("cust_a.csv", T1, ["h", f"1,CR1,{name},X,S,F,2025-01-01", "2,CR2,Ann,Lee,S,F,2025-02-30",
                                     "3,CR3,Bo,Ek,M,M,2025-01-01"], source="crm_cust_info")
    parsed = delivery.parse_lines(spark.createDataFrame(rows, EXTRACT_LINES), "crm_cust_info")
    got = {r.line_no: r.reason for r in parsed.collect()}
    assert got == {1: None, 2: "too_long", 3: "bad_value", 4: None}


def test_file_with_too_many_rejects_loads_nothing(spark):
    texts = [HEADER] + ["bad"] * 11 + ["SO1,AA-1,10,20250130,20250201,20250205,20,2,10"]
    rows = _lines("sales_b.csv", T1, texts)
    parsed = delivery.parse_lines(spark.createDataFrame(rows, EXTRACT_LINES), "crm_sales_details")
    reasons = [r.reason for r in parsed.orderBy("line_no").collect()]
    assert reasons == [None] + ["field_count"] * 11 + ["file_failed"]
    report = delivery.file_report(spark.createDataFrame(rows, EXTRACT_LINES)).collect()
    assert [(r.data_lines, r.accepted, r.rejected, r.loaded) for r in report] == [(12, 0, 11, False)]


def _land(folder, seq, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EXTRACT_LINES.fieldNames(), r)) for r in rows],
        schema=pa.schema([("file_name", pa.string()), ("source", pa.string()), ("line_no", pa.int64()),
                          ("line", pa.string()), ("received_at", pa.timestamp("us"))]),
    )
    path = os.path.join(folder, f"{seq:04d}.parquet")
    pq.write_table(table, path + ".tmp")
    os.utime(path + ".tmp", (1_600_000_000 + seq, 1_600_000_000 + seq))
    os.replace(path + ".tmp", path)


# Made-up deliveries: the second file resends one line of the first, and repeats a line inside itself.
FILE_1 = _lines("sales_1.csv", T1, [HEADER, "SO1,AA-1,10,20250130,20250201,20250205,20,2,10",
                                    "SO2,AA-1,11,20240101,20240102,20240105,5,1,5"])
FILE_2 = _lines("sales_2.csv", T2, [HEADER, "SO1,AA-1,10,20250130,20250201,20250205,20,2,10",
                                    "SO3,BB-2,12,20250201,20250203,20250209,7,1,7",
                                    "SO3,BB-2,12,20250201,20250203,20250209,7,1,7"])


def _results(spark, warehouse):
    appended = sorted((r.file_name, r.line_no) for r in sales.appended_sales(warehouse).collect())
    daily = sorted(tuple(r) for r in sales.daily_sales(warehouse).collect())
    return appended, daily


def test_stream_is_exactly_once_however_split_or_restarted(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outcomes = []
    for mode in ("together", "one_by_one", "restarted"):
        landing = os.path.join(base, mode, "landing")
        os.makedirs(landing)
        warehouse = Warehouse(spark, os.path.join(base, mode, "wh"))
        _land(landing, 0, FILE_1)
        if mode == "together":
            _land(landing, 1, FILE_2)
            sales.ingest_sales_deliveries(spark, landing, warehouse)
        elif mode == "one_by_one":
            _land(landing, 1, FILE_2)
            sales.ingest_sales_deliveries(spark, landing, warehouse, max_files_per_trigger=1)
        else:
            sales.ingest_sales_deliveries(spark, landing, warehouse)
            _land(landing, 1, FILE_2)
            sales.ingest_sales_deliveries(spark, landing, warehouse)
            sales.ingest_sales_deliveries(spark, landing, warehouse)
        outcomes.append(_results(spark, warehouse))
    appended, daily = outcomes[0]
    assert outcomes[1] == outcomes[0] and outcomes[2] == outcomes[0]
    # the resent SO1 line is appended once; both copies of SO3 inside one file are kept
    assert appended == [("sales_1.csv", 2), ("sales_1.csv", 3), ("sales_2.csv", 3), ("sales_2.csv", 4)]
    # SO2 was ordered more than a week before its file arrived: set aside, not counted
    assert daily == [(dt.date(2025, 1, 30), 1, 2, 20), (dt.date(2025, 2, 1), 2, 2, 14)]


def test_replayed_batch_replaces_its_own_output(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = Warehouse(spark, os.path.join(base, "wh"))
    batch = spark.createDataFrame(FILE_1 + FILE_2, EXTRACT_LINES)
    sales.process_batch(warehouse, batch, 0)
    sales.process_batch(warehouse, batch, 0)  # the same batch again, as after a crash before its commit
    assert sales.appended_sales(warehouse).count() == 4
    late = sales.read_batches(warehouse, sales.LATE_LINES)
    assert [r.sls_ord_num for r in late.collect()] == ["SO2"]
    assert sales.daily_sales(warehouse).agg(F.sum("lines")).first()[0] == 3


def test_csv_files_read_like_delivered_lines(spark):
    from starwright.sources import csv_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up product extract with Windows line ends, a quoted comma and a missing cost.
    with open(os.path.join(folder, "prd_info.csv"), "w", newline="") as f:
        f.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n")
        f.write("210,CO-RF-FR-R92B-58,HL Road Frame - Black- 58,,R ,2003-07-01,\r\n")
        f.write('211,CO-RF-FR-R92R-58,"HL Road Frame, Red",1431,R ,2003-07-01 00:00:00,\r\n')
    accepted, rejected = csv_files.csv_ingest(spark, folder, "crm_prd_info")
    rows = accepted.collect()
    assert [(r.prd_id, r.prd_cost, r.prd_line, r.prd_start_dt) for r in rows] == [
        (210, None, "R ", dt.datetime(2003, 7, 1))
    ]
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(3, "field_count")]
    lines = csv_files.read_delivery_files(spark, folder, "crm_prd_info").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3] and lines[0].file_name == "prd_info.csv"


def test_bronze_load_from_csv_folders(spark):
    from starwright.plans import loads

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up extracts for two tables; the location file has one line with a field too many.
    os.makedirs(os.path.join(root, "erp_loc_a101"))
    os.makedirs(os.path.join(root, "erp_cust_az12"))
    with open(os.path.join(root, "erp_loc_a101", "LOC_A101.csv"), "w") as f:
        f.write("CID,CNTRY\nAW-00011000,Australia\nAW-00011001,US\nAW-00011002,Germany,x\n")
    with open(os.path.join(root, "erp_cust_az12", "CUST_AZ12.csv"), "w") as f:
        f.write("CID,BDATE,GEN\nNASAW00011000,1971-10-06,Male\nAW00011001,2099-01-01, F\n")
    warehouse = Warehouse(spark, os.path.join(root, "wh"))
    report = loads.load_bronze_files(spark, root, warehouse, tables=("erp_loc_a101", "erp_cust_az12"))
    got = {r.table_name: (r.files, r.files_failed, r.rows_loaded, r.rows_rejected) for r in report.collect()}
    assert got == {"erp_loc_a101": (1, 0, 2, 1), "erp_cust_az12": (1, 0, 2, 0)}
    assert sorted(r.gen for r in warehouse.read("bronze", "erp_cust_az12").collect()) == [" F", "Male"]


def test_one_csv_file_read_by_several_tasks_keeps_its_line_numbers(spark, tmp_path):
    from starwright.sources import csv_files

    written = [f"line {i} " + "x" * (i % 40) for i in range(1, 2001)]
    (tmp_path / "large.csv").write_text("\r\n".join(written) + "\r\n", newline="")
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        lines = csv_files.read_delivery_files(spark, str(tmp_path), "crm_prd_info").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [x.line for x in sorted(lines, key=lambda x: x.line_no)] == written
    assert sorted(x.line_no for x in lines) == list(range(1, 2001))
