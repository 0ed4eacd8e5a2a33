"""Deduplication and version-history operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.text import col


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any business key column."""
    return df.dropna(subset=list(keys))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key: the latest ``newest`` value (NULLs last), ties going to the row smallest in
    ``tie_breakers`` (ascending, NULLs first, binary string order), then in the remaining columns.

    Planned as an aggregation of ``min(struct(...))`` rather than a ranking window, so each map task keeps
    only its best candidate per key before the shuffle (partial aggregation). A key holding a large share
    of all rows therefore never reaches one task whole. The struct orders by two derived fields (missing
    date, negated date) and then carries every other column once, tie-breakers first.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != newest and c not in tie_breakers]
    age = -F.unix_date(col(newest)) if _is_date(df, newest) else -col(newest)
    rank = F.struct(
        col(newest).isNull().alias("_missing"),
        age.alias("_age"),
        *[col(c).alias(c) for c in tie_breakers],
        *[col(c).alias(c) for c in rest],
        col(newest).alias(newest),
    )
    best = df.groupBy(*keys).agg(F.min(rank).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def _is_date(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "date"


#: Rows of one group that a single task sorts.
GROUP_ROWS = 2_000_000


def split_by_order(df: DataFrame, group: str, order_by: Sequence[str], parts: int) -> DataFrame:
    """``df`` sorted by group and order (NULLs first) into ``parts`` ranges, with ``_part``, a row's range, and ``_at``,
    which grows with its place. A large group lies in several ranges, one after the other.

    The ranges are checkpointed, as a second run of the partitioner could draw other borders.
    """
    order = [F.col(c).asc_nulls_first() for c in (group, *order_by)]
    frozen = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    return frozen.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})


def with_neighbour(
    df: DataFrame, group: Column, order_by: Sequence[str], values: Column, name: str, step: int = 1, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Add ``values`` (a struct) of the next row of the same group (``step`` 1) or the one before (-1) as ``name``, NULL
    where there is none. Rows with a NULL group form a group.

    If a group has more than ``group_rows`` rows, the table is split by group and order instead of by group alone, so that
    several tasks share the group. Neighbours across a border come from one row for each range.
    """
    shift, outermost = (F.lead, F.min_by) if step > 0 else (F.lag, F.max_by)
    keyed = df.withColumns({"_group": group, "_values": values})
    sizes = keyed.groupBy("_group").agg(F.count(F.lit(1)).alias("rows")).agg(F.max("rows").alias("largest"), F.sum("rows").alias("all"))
    largest, rows = sizes.first()
    if (largest or 0) <= group_rows:
        order = Window.partitionBy("_group").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        return keyed.withColumn(name, shift("_values").over(order)).drop("_group", "_values")
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // group_rows)
    ranges = split_by_order(keyed, "_group", order_by, parts)
    borders = ranges.groupBy("_part").agg(outermost(F.struct("_group", "_values"), "_at").alias("_border"))
    borders = borders.select("_part", shift("_border").over(Window.orderBy("_part")).alias("_beyond"))
    inside = shift("_values").over(Window.partitionBy("_part", "_group").orderBy("_at"))
    beyond = F.when(F.col("_beyond._group").eqNullSafe(F.col("_group")), F.col("_beyond._values"))
    both = ranges.withColumn("_inside", inside).join(F.broadcast(borders), "_part")
    return both.select(*df.columns, F.coalesce("_inside", beyond).alias(name))


def next_version_start(
    df: DataFrame, partition_key: Column, start: str, order_tie: str, name: str = "next_start", group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Add the next version's start beside each version, to compare with its stored end date. An item's versions
    (``partition_key``) are ordered by start (NULL first), then ``order_tie``."""
    found = with_neighbour(df, partition_key, [start, order_tie], F.struct(F.col(start).alias("start")), name, 1, group_rows)
    return found.withColumn(name, F.col(name)["start"])


def validity_intervals(
    df: DataFrame, partition_key: Column, start: str, order_tie: str, end_name: str = "valid_to", group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Rebuild a type-2 history: each version ends the day before the next version's start; the last
    version (or one followed by a NULL start) stays open with a NULL end. Stored end dates are ignored."""
    found = next_version_start(df, partition_key, start, order_tie, end_name, group_rows)
    return found.withColumn(end_name, F.date_sub(F.col(end_name).cast("date"), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep the versions that are still open (NULL end date)."""
    return df.where(F.col(end).isNull())
