"""Warehouse publication safety, load failure handling, plan shapes, and the analytical models."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import data_dir
from starwright.plans import checks, gold, loads, merges, reports, silver
from starwright.sources.bronze import Bronze
from starwright.sources.warehouse import Warehouse


def _rows(df):
    """Rows as sortable tuples (NULLs before values)."""
    return sorted((tuple((v is not None, v) for v in r) for r in df.collect()))


def _warehouse(spark):
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))


def test_failed_write_keeps_published_version(spark):
    wh = _warehouse(spark)
    wh.full_refresh(spark.range(3), "silver", "t")
    failing = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    with pytest.raises(Exception):
        wh.full_refresh(failing, "silver", "t")  # division by zero under ANSI mode, mid-write
    assert sorted(r.id for r in wh.read("silver", "t").collect()) == [0, 1, 2]


def test_publish_switches_tables_together(spark):
    wh = _warehouse(spark)
    staged = [("gold", n, *wh.stage(spark.range(i + 1), "gold", n)[:2], i + 1) for i, n in enumerate(["a", "b"])]
    assert not wh.exists("gold", "a") and not wh.exists("gold", "b")
    wh.publish(staged)
    assert wh.read("gold", "a").count() == 1 and wh.read("gold", "b").count() == 2


def test_load_silver_stops_at_first_error_and_audits(spark):
    source = data_dir("sf0.001")
    wh = _warehouse(spark)
    loads.load_silver(Bronze(spark, source), wh)
    before = wh.read("silver", "crm_sales_details").count()

    class Broken(Bronze):
        def __getitem__(self, name):
            if name == "crm_sales_details":
                raise RuntimeError("sales extract unreadable")
            return super().__getitem__(name)

    with pytest.raises(RuntimeError):
        loads.load_silver(Broken(spark, source), wh)
    audit = loads.read_audit(wh)
    last_run = audit.orderBy(F.col("started_at").desc()).first().run_id
    statuses = {r.table_name: r.status for r in audit.where(F.col("run_id") == last_run).collect()}
    assert statuses == {
        "crm_cust_info": "success", "crm_prd_info": "success", "crm_sales_details": "failed",
        "erp_cust_az12": "skipped", "erp_loc_a101": "skipped", "erp_px_cat_g1v2": "skipped",
    }
    assert wh.read("silver", "crm_sales_details").count() == before


def test_warehouse_refresh_twice_gives_same_tables(spark):
    source = data_dir("sf0.001")
    wh = _warehouse(spark)
    first = _rows(loads.refresh_warehouse(Bronze(spark, source), wh))
    fact1 = _rows(wh.read("gold", "fact_sales"))
    second = _rows(loads.refresh_warehouse(Bronze(spark, source), wh))
    assert first == second
    assert fact1 == _rows(wh.read("gold", "fact_sales"))
    report = wh.read("quality", "silver_quality_report")
    assert report.count() == 27
    # each check must be seen to fire on the dirty data: most report violations
    assert report.where(F.col("violations") > 0).count() >= 10


def test_merges_are_idempotent(spark):
    source = data_dir("sf0.001")
    wh = _warehouse(spark)
    bronze = Bronze(spark, source)
    once = _rows(merges.upsert_customers(bronze, wh))
    twice = _rows(merges.upsert_customers(bronze, wh))
    assert once == twice
    p1 = _rows(merges.merge_products(bronze, wh))
    p2 = _rows(merges.merge_products(bronze, wh))
    assert p1 == p2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_needless_shuffles(spark):
    s = silver.silver_sources(spark, data_dir("sf0.001"))
    for df in (s.sales, s.demographics, s.locations, s.categories):
        plan = _plan(df)
        assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    flagship = _plan(gold.sales_by_country_category(s))
    assert "PythonUDF" not in flagship and "BatchEvalPython" not in flagship
    # no window over all rows in one partition: keys come from a range sort plus per-partition offsets;
    # the only single-partition step is the window over the per-partition row counts
    dim = _plan(gold.dim_customers(s))
    assert "row_number()" not in dim
    single = [line for line in dim.splitlines() if "SinglePartition" in line]
    assert all("_part" in line or "Exchange SinglePartition" in line for line in single)


def test_sales_scan_prunes_columns(spark):
    s = silver.silver_sources(spark, data_dir("sf0.001"))
    plan = _plan(reports.shipping_performance(s))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "sls_prd_key" not in scan and "sls_ord_num" not in scan


def test_approximate_reports_within_bounds(spark):
    s = silver.silver_sources(spark, data_dir("sf0.01"))
    exact = {r.m: r.n for r in s.sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
             .groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(F.countDistinct("sls_cust_id").alias("n")).collect()}
    approx = {r.order_month: r.customers_estimate for r in reports.approx_distinct_customers(s).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    lines = gold.sales_with_attributes(s, product_attrs=["category"]).where(F.col("sls_sales").isNotNull())
    values = {}
    for r in lines.select("category", "sls_sales").collect():
        values.setdefault(r.category, []).append(r.sls_sales)
    for r in reports.approx_sales_quantiles(s).collect():
        vs = values[r.category]
        assert r.lines == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * len(vs)


def test_heavy_hitters_exact_counts(spark):
    s = silver.silver_sources(spark, data_dir("sf0.01"))
    total = s.sales.count()
    counts = {r.p: r.n for r in s.sales.groupBy(F.upper(F.trim("sls_prd_key")).alias("p")).agg(F.count("*").alias("n")).collect()}
    got = {r.product: r.lines_estimate for r in reports.heavy_hitter_products(s).collect()}
    assert got == {p: n for p, n in counts.items() if p is not None and n >= 0.01 * total}


def test_quality_reports_fire(spark):
    s = silver.silver_sources(spark, data_dir("sf0.01"))
    g = gold.Gold.from_silver(s)
    report = {r.check_id: r for r in checks.gold_quality_report(g).collect()}
    assert len(report) == 11
    assert report["3.2"].violations > 0 and report["3.4"].violations > 0
    assert report["1.1"].violations == 0 and report["2.1"].violations == 0


def test_salted_basket_pairs_equal_plain_pairs(spark, monkeypatch):
    s = silver.silver_sources(spark, data_dir("sf0.001"))
    plain = sorted(tuple(r) for r in reports.basket_pairs(s).collect())
    # force every order with more than one product through the salted path
    monkeypatch.setattr(reports, "PAIR_ITEMS_PER_TASK", 1)
    monkeypatch.setattr(reports, "MAX_PAIR_SALTS", 3)
    salted = sorted(tuple(r) for r in reports.basket_pairs(s).collect())
    assert salted == plain and plain


def test_published_tables_are_views_by_layer(spark):
    wh = _warehouse(spark)
    wh.full_refresh(spark.range(4), "gold", "numbers_view_test")
    assert spark.table("gold.numbers_view_test").count() == 4
    wh.full_refresh(spark.range(2), "gold", "numbers_view_test")
    assert spark.table("gold.numbers_view_test").count() == 2


BOTH = "SELECT a.run AS a, b.run AS b FROM gold.first_of_two a CROSS JOIN gold.second_of_two b"


def _stage_run(spark, wh, run):
    staged = []
    for name in ("first_of_two", "second_of_two"):
        path, version, rows = wh.stage(spark.createDataFrame([(run,)], "run int"), "gold", name)
        staged.append(("gold", name, path, version, rows))
    return staged


def test_a_publication_stopped_between_two_views_shows_one_consistent_set(spark, monkeypatch):
    wh = _warehouse(spark)
    wh.publish(_stage_run(spark, wh, 1))
    staged, steps = _stage_run(spark, wh, 2), []

    def create_view(layer, name, path):
        steps.append(name)
        if len(steps) == 2:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_create_view", create_view)
        with pytest.raises(InterruptedError):
            wh.publish(staged)
    assert [tuple(r) for r in spark.sql(BOTH).collect()] == [(1, 1)]
    reader = spark.sql(BOTH)
    wh.publish(staged)
    assert [tuple(r) for r in reader.collect()] == [(1, 1)]
    assert [tuple(r) for r in spark.sql(BOTH).collect()] == [(2, 2)]


def test_a_query_over_two_views_looks_up_the_versions_once_and_reads_only_those(spark):
    wh = _warehouse(spark)
    for run in (1, 2, 3):
        wh.publish(_stage_run(spark, wh, run))
    query = spark.sql(BOTH)
    assert query.collect() == [(3, 3)]
    plan = query._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("PartitionFilters: [isnotnull(v") == 2 and "ReusedSubquery" in plan
    read = spark.sql("SELECT DISTINCT input_file_name() AS file FROM gold.first_of_two").collect()
    assert len(read) == 1


def test_a_table_with_new_columns_gets_a_new_view(spark):
    wh = _warehouse(spark)
    wh.full_refresh(spark.range(4), "gold", "changed_columns")
    wh.full_refresh(spark.range(2).withColumn("more", F.lit("x")), "gold", "changed_columns")
    assert spark.table("gold.changed_columns").columns == ["id", "more"]
    assert spark.table("gold.changed_columns").count() == 2


def test_customer_merge_ignores_delivery_order(spark):
    # Made-up customer records: two deliveries touching the same ids, with a same-day tie.
    cols = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, " \
           "cst_marital_status string, cst_gndr string, cst_create_date date"
    base = spark.createDataFrame([(1, "CR1", "Ann", "Lee", "S", "F", dt.date(2024, 1, 1)),
                                  (2, "CR2", "Bo", "Ek", "M", "M", dt.date(2024, 1, 1))], cols)
    d1 = spark.createDataFrame([(1, "CR1", "Anna", "Lee", "M", "F", dt.date(2025, 1, 5)),
                                (3, "CR3", "Cy", "Ng", None, None, None)], cols)
    d2 = spark.createDataFrame([(1, "CR1", "Ann-Marie", "Lee", "M", "F", dt.date(2025, 1, 5)),
                                (2, "CR2", "Bo", "Ek", "M", "M", dt.date(2023, 6, 1))], cols)
    winners = merges.newest_records(base)
    one_way = merges.merge_customer_records(merges.merge_customer_records(winners, d1), d2)
    other_way = merges.merge_customer_records(merges.merge_customer_records(winners, d2), d1)
    again = merges.merge_customer_records(one_way, d1)
    assert _rows(one_way) == _rows(other_way) == _rows(again)
    got = {r.cst_id: r.cst_firstname for r in one_way.collect()}
    # id 1: same date, the smaller first name wins the tie; id 2 keeps its newer record
    assert got == {1: "Ann-Marie", 2: "Bo", 3: "Cy"}


def test_lazy_gold_views(spark):
    from starwright.sources.warehouse import publish_view

    s = silver.silver_sources(spark, data_dir("sf0.001"))
    view = publish_view(spark, "gold", "dim_products_lazy", gold.dim_products(s))
    assert spark.table(view).count() == gold.dim_products(s).count() > 0
