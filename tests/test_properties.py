"""Property tests: operators against brute-force Python versions on random rows (ties, NULLs, repeats)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starwright.functions import measures
from starwright.operators import history, keys

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_text = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B", "é"]))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 1, 5)))
customer_rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=4), small_text, small_text, dates), min_size=1, max_size=25
)


def _nulls_first(v):
    return (v is not None, v if v is not None else "")


def _brute_newest(rows):
    best = {}
    for r in rows:
        rank = (r[3] is None, -(r[3].toordinal()) if r[3] else 0, _nulls_first(r[1]), _nulls_first(r[2]))
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    return sorted((v[1] for v in best.values()), key=lambda r: r[0])


@SETTINGS
@given(rows=customer_rows)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id int, k string, n string, d date").repartition(3)
    got = sorted((tuple(r) for r in history.latest_per_key(df, ["id"], "d", ["k", "n"]).collect()), key=lambda r: r[0])
    assert got == _brute_newest(rows)


ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


def _repair(s, q, p):
    e = None if q is None or p is None else q * abs(p)
    sales = e if (s is None or s <= 0 or (e is not None and e != s)) else s
    if p is not None and p > 0:
        price = p
    elif s is None or q is None or q == 0:
        price = None
    else:
        price = int(s / q)  # truncation toward zero
    return sales, price


@SETTINGS
@given(rows=st.lists(st.tuples(ints, ints, ints), min_size=1, max_size=40))
def test_repairs_match_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = [(r[0], r[1]) for r in df.select(
        measures.repaired_amount("s", "q", "p"), measures.derived_price("s", "q", "p")
    ).collect()]
    assert got == [_repair(*r) for r in rows]


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7), buckets=st.integers(min_value=1, max_value=9))
def test_dense_keys_are_one_to_n_under_any_partitioning(spark, values, parts, buckets):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    out = keys.dense_keys(df, ["v", "i"], "key", buckets=buckets).collect()
    ordered = sorted(out, key=lambda r: r.key)
    assert [r.key for r in ordered] == list(range(1, len(values) + 1))
    assert [(r.v, r.i) for r in ordered] == sorted((v, i) for i, v in enumerate(values))
