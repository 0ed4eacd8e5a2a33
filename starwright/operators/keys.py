"""Surrogate key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _ordering(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the global order ``order_by`` (strings: ascending, NULLs first).

    Equal to ``row_number() over (order by ...)`` but without moving every row into one partition:

    1. range-partition on the sort key and sort inside each partition;
    2. checkpoint, so that every later read sees the same partitions in the same order (a range
       partitioner samples, and two branches of one plan could otherwise disagree);
    3. count rows per partition - a table with one row per partition - and turn the counts into offsets;
    4. broadcast the offsets (bounded by the partition count) and add each row's position in its partition.

    The order should be total; rows that tie on every sort column receive their numbers in arbitrary order.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = _ordering(order_by)
    frozen = df.repartitionByRange(max(n, 1), *ordering).sortWithinPartitions(*ordering).checkpoint(eager=True)
    positioned = frozen.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_BITS)
    )
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(prior), F.lit(0)).alias("_offset"))
    )
    base = start if isinstance(start, Column) else F.lit(start)
    keyed = positioned.join(F.broadcast(offsets), "_part").withColumn(
        name, (base.cast("bigint") + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return keyed.select(name, *df.columns)


def extend_key_map(
    key_map: DataFrame, candidates: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Keep every existing (business key, surrogate key) pair and number the business keys of
    ``candidates`` that are not yet mapped ``N+1, N+2, ...`` in ascending order, N the largest key so far.

    Returns only the new pairs, so that the map can be appended to and never rewritten.
    """
    new_keys = (
        candidates.select(business_key)
        .where(F.col(business_key).isNotNull())
        .distinct()
        .join(key_map.select(business_key), business_key, "left_anti")
    )
    top = key_map.agg(F.coalesce(F.max(surrogate_key), F.lit(0)).alias("_top")).first()["_top"]
    return dense_keys(new_keys, [business_key], surrogate_key, start=int(top) + 1).select(business_key, surrogate_key)


def surrogate_keys(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Dense keys 1..N in a total global order (see :func:`dense_keys`)."""
    return dense_keys(df, order_by, name)
