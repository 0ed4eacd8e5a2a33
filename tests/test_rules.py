"""Unit tests of the cleansing rules, history, keys and NOT IN semantics on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.functions import dates, measures, text
from starwright.operators import history, joins, keys
from starwright.plans import gold, silver
from starwright.schemas import BRONZE

D = dt.date


def test_amount_and_price_repairs_read_raw_values(spark):
    # (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((50, 2, -10), (20, 25)), ((7, 2, None), (7, 3)),
        ((20, 2, 0), (0, 10)), ((None, 2, None), (None, None)), ((-7, 2, None), (None, -3)),
        ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)), ((20, None, 10), (20, 10)), ((None, 2, -10), (20, None)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "s int, q int, p int")
    out = df.select(
        measures.repaired_amount("s", "q", "p").alias("s2"), measures.derived_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in out] == [e for _, e in cases]


def test_code_lists(spark):
    df = spark.createDataFrame([(" s",), ("M ",), ("Single",), (None,)], "c string")
    got = [r[0] for r in df.select(text.decode_codes("c", text.MARITAL_STATUS_CODES)).collect()]
    assert got == ["Single", "Married", "n/a", "n/a"]
    df = spark.createDataFrame([(" male",), ("F",), ("X",), (None,)], "c string")
    got = [r[0] for r in df.select(text.decode_synonyms("c", text.GENDER_SYNONYMS)).collect()]
    assert got == ["Male", "Female", "n/a", "n/a"]
    df = spark.createDataFrame([("de",), ("USA ",), (" ",), (None,), (" France",), ("united states",)], "c string")
    got = [r[0] for r in df.select(text.normalize_values("c", text.COUNTRY_ALIASES)).collect()]
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "united states"]


def test_key_rules(spark):
    df = spark.createDataFrame([("AB-CD-PN-1",), ("AB-CD",), (None,)], "k string")
    got = [(r[0], r[1]) for r in df.select(text.category_id_of("k"), text.product_number_of("k")).collect()]
    assert got == [("AB_CD", "PN-1"), ("AB_CD", ""), (None, None)]
    df = spark.createDataFrame([("NASAW1",), ("NASNAS1",), ("AWNAS1",), ("nasAW2",)], "k string")
    assert [r[0] for r in df.select(text.strip_key_prefix("k", "NAS")).collect()] == ["AW1", "NAS1", "AWNAS1", "AW2"]
    df = spark.createDataFrame([("AW-00-1",)], "k string")
    assert df.select(text.strip_key_separators("k", "-")).first()[0] == "AW001"


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([("  a\t ",), ("\tb",)], "c string")
    assert [r[0] for r in df.select(text.trim_spaces("c")).collect()] == ["a\t", "\tb"]
    assert [r[0] for r in df.select(text.untrimmed("c")).collect()] == [True, False]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240105,), (0,), (2024011,), (None,), (20230229,), (-2024010,)], "d int")
    got = [r[0] for r in df.select(dates.int_to_date("d")).collect()]
    assert got == [D(2024, 1, 5), None, None, None, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(20230229,)], "d int").select(dates.int_to_date("d", strict=True)).collect()


def test_int_dates_are_reckoned_without_parsing_text(spark):
    days = [10000101, 19000229, 20000229, 20240229, 20240230, 20240431, 20241231, 20241301, 20240001, 20240100, 20240199, 99991231, 99999999]
    def real(n):
        try:
            return D(n // 10000, n // 100 % 100, n % 100)
        except ValueError:
            return None
    found = spark.createDataFrame([(n,) for n in days], "d int").select("d", dates.int_to_date("d").alias("day"))
    assert {r.d: r.day for r in found.collect()} == {n: real(n) for n in days}
    assert "yyyyMMdd" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_future_birthdates_nulled(spark):
    df = spark.createDataFrame([(D(2025, 4, 1),), (D(2025, 4, 2),), (D(1916, 2, 10),)], "b date")
    got = [r[0] for r in df.select(dates.null_after("b", dt.datetime(2025, 4, 1))).collect()]
    assert got == [D(2025, 4, 1), None, D(1916, 2, 10)]


def test_latest_per_key_with_ties(spark):
    rows = [
        (1, "K1", "A", D(2020, 1, 1)), (1, "K1", "B", D(2020, 2, 1)), (1, "K1", "C", None), (None, "K9", "Z", D(2021, 1, 1)),
        (2, "K2", "b", D(2020, 1, 1)), (2, "K2", "a", D(2020, 1, 1)), (2, None, "z", D(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, k string, n string, d date")
    out = history.latest_per_key(history.drop_null_keys(df, ["id"]), ["id"], "d", ["k", "n"])
    got = sorted(tuple(r) for r in out.collect())
    # id 2: equal dates, the NULL key sorts first
    assert got == [(1, "K1", "B", D(2020, 2, 1)), (2, None, "z", D(2020, 1, 1))]


def test_a_dominant_item_is_shared_by_several_tasks(spark):
    # Half of all versions belong to one item and a quarter to none; some starts are missing or repeated.
    rows = [("A" if n % 2 else None if n % 4 else f"P{n % 40}", None if n % 50 == 7 else dt.date(2020, 1, 1) + dt.timedelta(n * 7 % 90), n)
            for n in range(1200)]
    df = spark.createDataFrame(rows, "item string, start date, id int")
    for step in (1, -1):
        found = [
            history.with_neighbour(df, F.col("item"), ["start", "id"], F.struct("id", "start"), "beside", step, group_rows=limit)
            for limit in (10_000, 100)
        ]
        plain, split = [sorted(map(repr, f.collect())) for f in found]
        assert plain == split and len(plain) == 1200
    ranges = history.split_by_order(df, "item", ["start", "id"], 12)
    parts = {r.item: r.parts for r in ranges.groupBy("item").agg(F.countDistinct("_part").alias("parts")).collect()}
    assert parts["A"] >= 5 and parts[None] >= 2


def test_validity_intervals(spark):
    rows = [(1, "AA-01-PN-1", dt.datetime(2023, 1, 1)), (2, "aa-01-pn-1 ", dt.datetime(2024, 3, 1)),
            (3, "BB-01-PN-2", dt.datetime(2024, 3, 1)), (4, "BB-01-PN-2", dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_start_dt timestamp_ntz")
    out = history.validity_intervals(df, text.text_key("prd_key"), "prd_start_dt", "prd_id", "end")
    got = {r.prd_id: r.end for r in out.collect()}
    # keys equal ignoring case and trailing spaces share one history; same start: the lower id ends the day before
    assert got == {1: D(2024, 2, 29), 2: None, 3: D(2024, 2, 29), 4: None}


def test_resolved_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    got = [r[0] for r in df.select(gold.resolved_gender(F.col("a"), F.col("b"))).collect()]
    assert got == ["Male", "Female", "n/a", "Male"]


def _nulls_last(v):
    return (v is None, v or 0)


@pytest.mark.parametrize(
    "parent, expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_semantics(spark, parent, expected):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    par = spark.createDataFrame([(p,) for p in parent], "k int")
    out = joins.orphan_rows(child, F.col("k"), par, F.col("k"))
    got = [r.k for r in out.collect()]
    assert sorted(got, key=_nulls_last) == sorted(expected, key=_nulls_last)


def test_missing_dimension_reports_null_keys(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    out = joins.orphan_rows(fact, F.col("k"), dim, F.col("k"), joins.REPORT_NULLS)
    assert sorted([r.k for r in out.collect()], key=lambda v: (v is None, v)) == [2, None]


@pytest.mark.parametrize("buckets", [1, 3, 8, 13])
def test_dense_keys_equal_row_number(spark, buckets):
    rows = [(i % 17, f"n{(i * 7) % 5}", None if i % 4 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    out = keys.dense_keys(df, ["a", "b", "c"], "key", buckets=buckets)
    got = sorted((r.key, r.a, r.b, r.c) for r in out.collect())
    expected = sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or 0)))
    assert [g[0] for g in got] == list(range(1, 301))
    # keys follow the global order; rows tying on every column are interchangeable
    assert [g[1:] for g in got] == [tuple(e) for e in expected]


def test_extend_key_map_appends_next_numbers(spark):
    existing = spark.createDataFrame([(10, 1), (30, 2)], "customer_id bigint, customer_key bigint")
    candidates = spark.createDataFrame([(30,), (5,), (40,), (None,), (5,)], "customer_id bigint")
    new = keys.extend_key_map(existing, candidates, "customer_id", "customer_key")
    assert sorted(tuple(r) for r in new.collect()) == [(5, 3), (40, 4)]


def test_silver_products_window_before_split(spark):
    # Two raw keys differ in category but share the product number: each keeps its own open version.
    rows = [(1, "AA-01-PN-1", "x", 5, "m", dt.datetime(2023, 1, 1), None),
            (2, "BB-01-PN-1", "y", None, None, dt.datetime(2023, 6, 1), dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    out = silver.products_from_bronze(df).orderBy("prd_id").collect()
    assert [(r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for r in out] == [
        ("AA_01", "PN-1", 5, "Mountain", None), ("BB_01", "PN-1", 0, "n/a", None)
    ]


def test_null_keys_are_spread_over_partitions(spark):
    master = spark.createDataFrame([(None, i) for i in range(2000)] + [(1, -1)], "k int, v int")
    lookup = spark.createDataFrame([(1, "one")], "k2 int, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.left_join_on_key(master, F.col("k"), lookup, F.col("k2"), "t")
        parts = joined.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        rows = joined.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts > 1
    assert len(rows) == 2001 and sum(r.name == "one" for r in rows) == 1 and all(r.name is None for r in rows if r.k is None)


def _sortable(row):
    return tuple((v is not None, v) for v in row)


def test_hot_key_salting_keeps_results(spark):
    master = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 0), (None, 1), (3, 2)], "k int, v int")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k2 int, name string")
    (hot, other), rows = joins.hot_keys(master, [F.col("k"), F.col("v")], share=0.25)
    assert joins.hot_keys(master.limit(0), [F.col("k")], share=0.5) == ([[]], 0)
    assert joins.salts_for(10) == 32 and joins.salts_for(10**9) == 500
    assert 1 in hot and len(hot) <= 4 and len(other) <= 4 and rows == 503
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = sorted(_sortable(r) for r in joins.left_join_on_key(master, F.col("k"), lookup, F.col("k2"), "h", hot, 4).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = sorted(_sortable(r) for r in master.join(lookup, master.k == lookup.k2, "left").collect())
    assert salted == plain and len(salted) == 1003


def test_one_pass_over_the_fact_finds_the_hot_keys_of_both_dimensions(spark):
    # A third of all lines has one product, another third one customer; each line is counted when it is read.
    lines = [("P1" if n % 3 else f"Q{n}", 7 if n % 3 == 1 else n, n) for n in range(3000)]
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize(lines, 4).map(lambda r: (read.add(1), r)[1])
    fact = spark.createDataFrame(rows, "p string, c int, line int")
    (products, customers), total = joins.hot_keys(fact, [text.text_key("p"), F.col("c")])
    assert "P1" in products and 7 in customers and total == 3000 == read.value
    dims = [
        (spark.createDataFrame([("p1 ", 10), ("Q0", 11)], "number string, product_key int"), "p", "number", "product_key", True),
        (spark.createDataFrame([(7, 20), (3, 21)], "id int, customer_key int"), "c", "id", "customer_key", False),
    ]
    found = joins.lookup_surrogate_keys(fact, dims).collect()
    want = {n: (10 if p == "P1" else 11 if p == "Q0" else None, {7: 20, 3: 21}.get(c)) for p, c, n in lines}
    assert {r.line: (r.product_key, r.customer_key) for r in found} == want and len(found) == 3000
