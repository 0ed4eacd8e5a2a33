"""DataFrame-level cleansing operators: each takes a table and the columns to treat, and returns the table
with those columns cleaned in place (column order kept). They are thin, named compositions of the Column
builders in :mod:`starwright.functions`, so one rule has one definition whether it runs in a silver job, a
profile or a before/after review."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates, measures, text
from starwright.operators.history import drop_null_keys

__all__ = [
    "audit_stamp",
    "convert_int_dates",
    "decode_codes",
    "decode_synonyms",
    "drop_null_keys",
    "fill_defaults",
    "normalize_values",
    "null_future_dates",
    "repair_measures",
    "split_composite_key",
    "strip_key_prefix",
    "strip_key_separators",
    "trim_columns",
    "truncate_to_date",
]

AsOf = _dt.datetime | _dt.date | str


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces (not tabs) from text columns."""
    return df.withColumns({c: text.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = text.NOT_AVAILABLE) -> DataFrame:
    """Closed code list, matched after trimming and upper-casing; anything else, NULL too, is ``default``."""
    return df.withColumn(col, text.decode_codes(col, mapping, default))


def decode_synonyms(
    df: DataFrame, col: str, groups: Mapping[str, Sequence[str]], default: str = text.NOT_AVAILABLE
) -> DataFrame:
    """Several spellings per label, matched after trimming and upper-casing."""
    return df.withColumn(col, text.decode_synonyms(col, groups, default))


def normalize_values(
    df: DataFrame, col: str, aliases: Mapping[str, Sequence[str]], blank: str = text.NOT_AVAILABLE
) -> DataFrame:
    """Open value list: aliases to labels, blank or NULL to ``blank``, other values trimmed."""
    return df.withColumn(col, text.normalize_values(col, aliases, blank))


def split_composite_key(
    df: DataFrame, col: str, parts: Mapping[str, tuple[int, int | None, tuple[str, str] | None]]
) -> DataFrame:
    """Derive columns from 1-based character ranges of a key: ``{name: (start, length or None for the
    rest, optional (find, replace))}``. Derived columns are computed from the original key, so ``col``
    itself may be one of them."""
    derived = {}
    for name, (start, length, swap) in parts.items():
        part = text.key_part(col, start, length)
        if swap is not None:
            part = F.replace(part, F.lit(swap[0]), F.lit(swap[1]))
        derived[name] = part
    return df.withColumns(derived)


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any letter case."""
    return df.withColumn(col, text.strip_key_prefix(col, prefix))


def strip_key_separators(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    """Remove every occurrence of the separator characters."""
    return df.withColumn(col, text.strip_key_separators(col, chars))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults (other values, negatives included, are kept)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def convert_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Turn ``yyyyMMdd`` integer columns into dates (NULL for 0, wrong length or impossible days)."""
    return df.withColumns({c: dates.int_to_date(c, strict) for c in cols})


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: AsOf) -> DataFrame:
    """Dates after the run date become NULL; old dates are kept."""
    return df.withColumn(col, dates.null_after(col, as_of))


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Both repairs in one projection, each reading the raw values; chaining :func:`repair_amount` into
    :func:`derive_unit_price` would let the price see the repaired amount and give other answers."""
    return df.withColumns({
        amount: measures.repaired_amount(amount, qty, price),
        price: measures.derived_price(amount, qty, price),
    })


def audit_stamp(df: DataFrame, loaded_at: AsOf, name: str = "dwh_create_date") -> DataFrame:
    """Add the load time to every row."""
    return df.withColumn(name, dates.as_of_literal(loaded_at))
