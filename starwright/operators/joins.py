"""Join operators: enrichment, surrogate key lookup, NOT IN anti-joins and version-in-force joins.

Joins never carry an algorithm hint for tables that grow with the data: Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (also re-checked at run time by adaptive
execution), sort-merges otherwise, and splits skewed partitions of the streamed side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starwright.functions.text import col, text_key

NOT_IN = "not_in"
REPORT_NULLS = "report"


#: Buckets over which rows with a NULL join key are spread (they match nothing, so any bucket will do).
NULL_KEY_BUCKETS = 64


#: Share of a table's rows from which a join key counts as hot (at most 1 / share keys can qualify).
HOT_KEY_SHARE = 0.01
#: Least number of parts a hot key's rows are spread over.
HOT_KEY_SALTS = 32
#: Rows that one part may hold if a single key has all rows.
ROWS_PER_SALT = 2_000_000


def salts_for(total: int) -> int:
    """Parts for the hot keys of a table, growing with its rows so that a part's size is bounded."""
    return max(HOT_KEY_SALTS, -(-total // ROWS_PER_SALT))


def hot_keys(df: DataFrame, keys: Sequence[Column], share: float = HOT_KEY_SHARE) -> tuple[list[list], int]:
    """For each key its non-NULL values that may be held by ``share`` of the rows or more, and the number of rows.

    One pass over the table summarises all keys together, with at most ``1 / share`` counters each. No value over the
    share is missing; a few rarer ones may be among them, which costs a join some copied lookup rows but no result.
    """
    names = [f"_hot{i}" for i in range(len(keys))]
    counted = Observation()
    seen = df.observe(counted, F.count(F.lit(1)).alias("rows")).select(*[k.alias(n) for k, n in zip(keys, names)])
    frequent = seen.stat.freqItems(names, share).first()
    return [[v for v in found or [] if v is not None] for found in frequent], int(counted.get["rows"])


def left_join_on_key(
    master: DataFrame,
    master_key: Column,
    lookup: DataFrame,
    lookup_key: Column,
    tag: str,
    hot: list | None = None,
    salts: int = HOT_KEY_SALTS,
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup`` to ``master`` on ``master_key == lookup_key`` (and ``condition``, if given);
    every master row is kept and a master row matching several lookup rows is multiplied.

    The join also matches on a spread column, so no key sends all its rows to one task: rows with a NULL
    key (which match nothing) are hashed over many buckets, and rows of the ``hot`` keys over ``salts``
    buckets, with the lookup rows of those keys copied once per bucket. The result is unchanged.
    """
    k, sm, sl = f"_k_{tag}", f"_sm_{tag}", f"_sl_{tag}"
    hot = list(hot or [])
    row_hash = F.xxhash64(*[F.col(c) for c in master.columns])
    master_spread = F.when(master_key.isNull(), F.pmod(row_hash, F.lit(max(NULL_KEY_BUCKETS, salts))) + 1)
    if hot:
        master_spread = master_spread.when(master_key.isin(hot), F.pmod(row_hash, F.lit(salts)))
    spread = master.withColumn(sm, master_spread.otherwise(F.lit(0)).cast("bigint"))
    # The lookup side's spread depends on its key (-1 for a NULL key, every salt for a hot key, else 0),
    # so the optimizer cannot fold it into a constant and drop it from the join keys.
    lookup_spread = F.when(lookup_key.isNull(), F.array(F.lit(-1)))
    if hot:
        lookup_spread = lookup_spread.when(lookup_key.isin(hot), F.sequence(F.lit(0), F.lit(salts - 1)))
    keyed = lookup.select(
        *lookup.columns, lookup_key.alias(k),
        F.explode(lookup_spread.otherwise(F.array(F.lit(0))).cast("array<bigint>")).alias(sl),
    )
    on = (master_key == F.col(k)) & (F.col(sm) == F.col(sl))
    joined = spread.join(keyed, on if condition is None else on & condition, "left")
    return joined.drop(k, sm, sl)


def left_join_on_text_key(
    master: DataFrame,
    master_key: str | Column,
    lookup: DataFrame,
    lookup_key: str | Column,
    tag: str,
    hot: list | None = None,
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """Left-join ``lookup`` to ``master`` where the keys are equal ignoring case and trailing spaces.

    Every master row is kept; a master row matching several lookup rows is multiplied. NULL keys never
    match; NULL and ``hot`` keys (in normalised form) are spread over partitions, see :func:`left_join_on_key`.
    """
    return left_join_on_key(master, text_key(master_key), lookup, text_key(lookup_key), tag, hot, salts)


def parent_key_stats(parent: DataFrame, parent_key: Column) -> tuple[int, int]:
    """Row count and NULL-key count of a parent table: one aggregate row, read back as two numbers."""
    row = parent.agg(F.count(F.lit(1)).alias("n"), F.count_if(parent_key.isNull()).alias("nulls")).first()
    return int(row["n"]), int(row["nulls"])


def orphan_rows(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    nulls: str = NOT_IN,
) -> DataFrame:
    """Child rows whose key has no parent, one row per child row.

    ``nulls="not_in"`` follows SQL ``NOT IN``: every child row when the parent is empty, none when the parent
    holds a NULL key, else the child rows with a non-NULL key equal to no parent key.
    ``nulls="report"`` is a plain anti-join in which NULL child keys are reported as unmatched.

    The membership test is a ``left_anti`` join on the distinct parent keys (sort-merge or broadcast as
    sizes dictate) instead of a ``NOT IN`` subquery, which Spark would always broadcast.
    """
    keys = parent.select(parent_key.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    if nulls == REPORT_NULLS:
        return child.join(keys, child_key == F.col("_pk"), "left_anti")
    rows, null_keys = parent_key_stats(parent, parent_key)
    if rows == 0:
        return child
    if null_keys > 0:
        return child.where(F.lit(False))
    return child.where(child_key.isNotNull()).join(keys, child_key == F.col("_pk"), "left_anti")


def unreferenced_rows(parent: DataFrame, parent_key: Column, child: DataFrame, child_key: Column) -> DataFrame:
    """Parent rows with a non-NULL key that no non-NULL child key equals."""
    used = child.select(child_key.alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    return parent.where(parent_key.isNotNull()).join(used, parent_key == F.col("_ck"), "left_anti")


def versions_in_force(
    facts: DataFrame,
    fact_key: str | Column,
    at: str | Column,
    versions: DataFrame,
    version_key: str | Column,
    start: str,
    end: str,
    salt_hot_keys: bool = True,
) -> DataFrame:
    """Left-join each fact to every version of its item whose closed ``[start, end]`` contains ``at``
    (a NULL end is open). Facts with a NULL ``at`` or no such version keep one row with NULL version columns.

    An equi-join on the item key with the range as a join condition, so it partitions on the key instead
    of comparing all pairs; NULL and hot item keys are spread over many tasks (see :func:`left_join_on_key`).
    """
    key = text_key(fact_key)
    (hot,), total = hot_keys(facts, [key]) if salt_hot_keys else ([None], 0)
    in_force = (F.col(start) <= col(at)) & (F.col(end).isNull() | (col(at) <= F.col(end)))
    return left_join_on_key(facts, key, versions, text_key(version_key), "v", hot, salts_for(total), in_force)


def any_missing(columns: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def enrich(master: DataFrame, lookups: Sequence[tuple[DataFrame, str | Column, str | Column]]) -> DataFrame:
    """Left-join each ``(lookup, master key, lookup key)`` in turn on text keys (case and trailing spaces
    ignored). Every master row is kept; duplicate lookup keys multiply rows."""
    out = master
    for i, (lookup, master_key, lookup_key) in enumerate(lookups):
        out = left_join_on_text_key(out, master_key, lookup, lookup_key, f"l{i}")
    return out


def lookup_surrogate_keys(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str, str, bool]], salt_hot_keys: bool = True
) -> DataFrame:
    """Replace business keys by dimension keys: for each ``(dimension, fact column, dimension business key,
    dimension surrogate key, text)`` left-join and add the surrogate key; unmatched facts keep a NULL key.

    With ``salt_hot_keys`` the frequent values of all fact keys are found first, in one pass, and salted in the join,
    so a product or customer with a large share of all lines is joined by many tasks.
    """
    keys = [text_key(fact_col) if is_text else F.col(fact_col) for _, fact_col, _, _, is_text in dims]
    hot, total = hot_keys(fact, keys) if salt_hot_keys else ([None] * len(dims), 0)
    out = fact
    for i, (dim, _, business_key, surrogate_key, is_text) in enumerate(dims):
        k = f"_bk{i}"
        side = dim.select(F.col(business_key).alias(k), surrogate_key)
        lookup_key = text_key(k) if is_text else F.col(k)
        out = left_join_on_key(out, keys[i], side, lookup_key, f"sk{i}", hot[i], salts_for(total)).drop(k)
    return out


def unmatched_after_cleaning(child: DataFrame, key_expr: Column, parent: DataFrame, pk: Column) -> DataFrame:
    """Try a key-cleaning rule on raw data: child rows whose cleaned key (text, case and trailing spaces
    ignored) still matches no parent key, with NOT IN semantics. Adds the cleaned key as ``cleaned_key``."""
    keyed = child.withColumn("cleaned_key", key_expr)
    return orphan_rows(keyed, text_key("cleaned_key"), parent, text_key(pk))


def star_connectivity(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows missing any dimension (a NULL surrogate key), each once, with a flag per key."""
    return fact.where(any_missing(keys)).withColumns({f"missing_{k.removesuffix('_key')}": F.col(k).isNull() for k in keys})
