"""Loading files of which one is broken. All lines here are made up for the test."""

from pyspark.sql import functions as F

from starwright.plans.loads import load_source_files, read_audit
from starwright.schemas import EXTRACT_LINES
from starwright.session import READ_BYTES
from starwright.sources.bronze import Bronze
from starwright.sources.csv_files import read_delivery_files
from starwright.sources.delivery import accepted_rows, parse_lines
from starwright.sources.warehouse import Warehouse


def lines_of(spark, table, files):
    rows = [(name, table, n, line, None) for name, lines in files.items() for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, EXTRACT_LINES)


def test_a_failed_file_does_not_stop_the_others(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), view_prefix="files_")
    places = {"good.csv": ["CR1,DE", "CR2,", "", "CR3,DE,extra"], "bad.csv": ["CR9,US", *["no comma"] * 11], "empty.csv": []}
    people = {"people.csv": ["CR1,1980-02-30,F", "CR2,1980-02-29,M"]}
    lines = {"erp_loc_a101": lines_of(spark, "erp_loc_a101", places), "erp_cust_az12": lines_of(spark, "erp_cust_az12", people)}
    for run in (1, 2):
        found = {tuple(r)[:5]: r.error_message for r in load_source_files(lines, warehouse).collect()}
        assert set(found) == {
            ("erp_loc_a101", "good.csv", "success", 2, 1), ("erp_loc_a101", "bad.csv", "failed", 0, 12),
            ("erp_loc_a101", "empty.csv", "success", 0, 0), ("erp_cust_az12", "people.csv", "success", 1, 1),
        }
        assert [m for m in found.values() if m] == ["11 of 12 lines are faulty, more than the 10 allowed"]
        assert sorted(map(tuple, warehouse.read("bronze", "erp_loc_a101").collect())) == [("CR1", "DE"), ("CR2", None)]
        assert warehouse.read("bronze", "extract_rejects").count() == 14
        audited = [r.table_name for r in read_audit(warehouse).where("seconds IS NOT NULL").collect()]
        assert sorted(audited) == sorted(["erp_cust_az12", "erp_loc_a101", "extract_rejects"] * run)


def test_the_lines_of_a_file_stay_in_many_tasks(spark, tmp_path):
    plans = {}

    class Watched(Warehouse):
        def append(self, df, layer, name, partition_by=()):
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
            super().append(df, layer, name, partition_by)

    lines = lines_of(spark, "erp_loc_a101", {"one.csv": ["CR1,DE"] * 20})
    plans["parsed"] = parse_lines(lines, "erp_loc_a101")._jdf.queryExecution().executedPlan().toString()
    load_source_files({"erp_loc_a101": lines}, Watched(spark, str(tmp_path), view_prefix="watched_"))
    assert "BroadcastHashJoin" in plans["parsed"] and "SortMergeJoin" not in plans["parsed"]
    assert "Coalesce" not in plans["file_loads"]


def test_a_line_is_split_once(spark):
    parsed = parse_lines(lines_of(spark, "erp_cust_az12", {"one.csv": ["CR1,1980-02-29,F"]}), "erp_cust_az12")
    plan = accepted_rows(parsed)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the rows, once for the count of faulty lines.
    assert plan.count("split(") == 2


def test_lines_of_files_on_storage_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "one.csv").write_text("header\nCR1,DE\nCR2,US\n")
    lines = read_delivery_files(spark, str(tmp_path), "erp_loc_a101")
    assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "header"), (2, "CR1,DE"), (3, "CR2,US")]


def test_a_task_reads_a_bounded_part_of_a_table(spark, tmp_path):
    spark.range(3_000_000).select(F.xxhash64("id").alias("value")).coalesce(1).write.parquet(f"{tmp_path}/numbers.parquet")
    assert Bronze(spark, str(tmp_path))["numbers"].rdd.getNumPartitions() >= 2
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == READ_BYTES


def test_small_shuffled_partitions_are_merged_up_to_a_bound(spark, tmp_path):
    Bronze(spark, str(tmp_path))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    try:
        # About 60 MB, which would make four tasks, one for each core.
        values = spark.range(6_000_000).select(F.xxhash64("id").alias("value")).repartition("value")
        assert values.rdd.getNumPartitions() >= 7
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
