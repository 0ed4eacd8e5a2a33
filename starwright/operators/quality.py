"""Data-quality and profiling operators.

A check returns its offending rows (empty means pass) or a profile of distinct values with counts. Checks
over many columns unpivot them so one scan answers all, and the fused reports count every row-level
predicate of a table in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates, measures
from starwright.functions.text import text_key, untrimmed


def _melt(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` (cast to string) into (column_name, value) rows."""
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), "column_name", "value")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in more than one row, plus NULL whenever any row has a NULL key.
    Columns: key_value, total_records."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).cast("bigint").alias("total_records"))
    return counts.where((F.col("total_records") > 1) | F.col("key_value").isNull())


def duplicate_values(df: DataFrame, column: str, normalize_text: bool = True) -> DataFrame:
    """Values occurring in more than one row (NULL counts as one value). Text is compared ignoring case and
    trailing spaces and reported in that normal form; other types as decimal text.
    Columns: key_value, duplicate_count."""
    is_text = df.schema[column].dataType.typeName() == "string"
    value = text_key(column) if (is_text and normalize_text) else F.col(column).cast("string")
    return (
        df.groupBy(value.alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def untrimmed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values with a leading or trailing space, per column, with row counts.
    Columns: column_name, value, rows."""
    melted = _melt(df, columns).where(untrimmed("value"))
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def value_domain(df: DataFrame, allowed: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Distinct values (NULL included) of each column with row counts and whether each is allowed
    (NULL ``allowed`` for an open list). Columns: column_name, value, rows, allowed."""
    counts = _melt(df, list(allowed)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    flag = None
    for name, values in allowed.items():
        verdict = F.lit(None).cast("boolean") if values is None else F.coalesce(F.col("value").isin(list(values)), F.lit(False))
        flag = F.when(F.col("column_name") == name, verdict) if flag is None else flag.when(F.col("column_name") == name, verdict)
    return counts.withColumn("allowed", flag)


def value_counts(df: DataFrame, columns: Sequence[str], name: str = "rows") -> DataFrame:
    """Distinct combinations of ``columns`` (NULLs equal) with their row counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def sorted_listing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations ordered ascending, NULLs first, binary string order."""
    return df.select(*columns).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring more than once with every column equal (NULL equal to NULL), with their count."""
    return value_counts(df, df.columns, name).where(F.col(name) > 1)


def changed(old: Column, new: Column) -> Column:
    """True when a cleaned value differs from the raw one, NULL versus non-NULL included."""
    return ~old.eqNullSafe(new)


def any_true(predicates: Sequence[Column]) -> Column:
    out = F.lit(False)
    for p in predicates:
        out = out | F.coalesce(p, F.lit(False))
    return out


def count_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the rows failing each predicate in one aggregation pass; one (check, violations) row each."""
    if not checks:
        return df.sparkSession.createDataFrame([], "check string, violations bigint")
    counted = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("bigint").alias(f"c{i}") for i, p in enumerate(checks.values())])
    stacked = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    return counted.selectExpr(f"stack({len(checks)}, {stacked}) as (check, violations)")


def negative_or_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below zero (zero passes)."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def date_range_violations(df: DataFrame, col: str, low, as_of) -> DataFrame:
    """Distinct dates before ``low`` or after the run date, with row counts."""
    c = F.col(col)
    return value_counts(df.where((c < F.lit(low)) | (c > dates.as_of_date(as_of))), [col])


def malformed_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Raw integer dates <= 0 or not 8 characters long, per column and value, with row counts."""
    melted = df.select(*cols).unpivot([], list(cols), "column_name", "raw_value")
    return value_counts(melted.where(dates.malformed_int_date("raw_value")), ["column_name", "raw_value"])


def measure_violations(df: DataFrame, amount: str, qty: str, price: str, distinct: bool = True) -> DataFrame:
    """Rows breaking the amount rule (a value NULL or <= 0, or amount != quantity * price); with
    ``distinct`` the distinct triples with row counts."""
    rows = df.where(measures.measure_violation(amount, qty, price))
    return value_counts(rows, [amount, qty, price]) if distinct else rows


def before_after(df: DataFrame, keep: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """Each row's raw value (``old_<col>``) beside its cleaned value, for every ruled column."""
    cols = [F.col(c) for c in keep]
    for name, rule in rules.items():
        cols += [F.col(name).alias(f"old_{name}"), rule.alias(name)]
    return df.select(*cols)


def repair_summary(df: DataFrame, rules: Mapping[str, Column], context: Sequence[str] = ()) -> DataFrame:
    """Distinct combinations of old and new values (plus ``context`` columns) over rows where any rule
    changes its column, with row counts."""
    pairs = df.select(*context, *[F.col(c).alias(f"old_{c}") for c in rules], *[r.alias(f"new_{c}") for c, r in rules.items()])
    changed_any = any_true([changed(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in rules])
    return value_counts(pairs.where(changed_any), pairs.columns)


def value_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``, sorted ascending with NULLs first."""
    return sorted_listing(df, cols)


def join_fanout(master: DataFrame, key: str, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Master keys that enrichment multiplies: per master key, matching row counts of each lookup
    (``(lookup, master text key column, lookup text key column)``) and the product ``rows`` > 1. Counts
    are aggregated per key first, so no multiplied rows are built."""
    out = master.select(key, *{m for _, m, _ in lookups})
    factors = []
    for i, (lookup, master_key, lookup_key) in enumerate(lookups):
        counts = lookup.groupBy(text_key(lookup_key).alias(f"_k{i}")).agg(F.count(F.lit(1)).alias(f"_n{i}"))
        out = out.join(counts, text_key(master_key) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        factors.append(F.greatest(F.coalesce(F.col(f"_n{i}"), F.lit(0)), F.lit(1)))
    rows = factors[0]
    for f in factors[1:]:
        rows = rows * f
    return out.withColumn("rows", rows.cast("bigint")).where(F.col("rows") > 1)
