"""The bridge between sales totals against SQL, and the bounds of weekly sales against a plain computation."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from comparison import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from starwright.plans.sales_audit import run_sales_bridge, unusual_sales_weeks
from starwright.plans.sales_audit_sql import SALES_BRIDGE_SQL
from starwright.plans.silver import silver_sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_bridge_equals_its_sql_and_adds_up(spark, folder):
    found = run_sales_bridge(spark, data_dir(folder))
    assert found.where("raw_sales + repair_effect + match_effect != reported_sales").count() == 0
    assert_same_rows(found, duck(data_dir(folder)), SALES_BRIDGE_SQL)


def test_bounds_come_from_earlier_weeks_only(spark):
    silver = silver_sources(spark, data_dir("sf0.01"))
    rows = unusual_sales_weeks(silver).collect()
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.week_start):
        series[r.category].append(r)
    weeks = {tuple(r.week_start for r in s) for s in series.values()}
    assert len(weeks) == 1 and all(d.weekday() == 0 for d in next(iter(weeks)))
    for found in series.values():
        sold = np.array([float(r.sales_amount) for r in found])
        level = np.array([sold[max(0, i - 8) : i].mean() if i else np.nan for i in range(len(sold))])
        unit = np.sqrt(np.maximum(abs(level), 1))
        miss = abs(sold - level) / unit
        assert all(r.expected_low is None and r.expected_high is None and not r.unusual for r in found[:52])
        for i in range(52, len(sold)):
            width = np.quantile(miss[1:i], 0.95) * unit[i]
            assert np.allclose([found[i].expected_low, found[i].expected_high], [level[i] - width, level[i] + width])
            assert found[i].unusual == (not found[i].expected_low <= sold[i] <= found[i].expected_high)
    bounded = [r.unusual for r in rows if r.expected_low is not None]
    assert len(bounded) >= 500 and 0.01 <= np.mean(bounded) <= 0.1
    total = silver.sales.where("sls_order_dt is not null").agg(F.sum("sls_sales")).first()[0]
    assert sum(r.sales_amount for r in rows) >= total
