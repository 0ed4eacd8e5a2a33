"""Parse delivered CSV lines (one row per line of a file) into typed bronze rows, with rejects and reasons.

Rules: line 1 of each file is its header and empty lines are ignored; every other line is a data line.
Fields split at each comma (quotes are ordinary characters) and bind by position to the target table's
columns; an empty field is NULL, other text is kept exactly. A data line is rejected, first reason that
applies, for ``field_count`` (wrong number of fields), ``bad_value`` (a number that is not an optional minus
and digits within range, an impossible date or timestamp) or ``too_long`` (text over 50 characters). A file
with more than ``max_errors`` rejected lines loads nothing; its other data lines are rejected as
``file_failed``.

Parsing is a projection over the lines (no shuffle); the file-level rule is one aggregation per file
joined back, so a very large file is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampNTZType

from starwright.schemas import BRONZE, DELIVERED_SOURCES, TEXT_WIDTH

#: A file with more rejected lines than this loads nothing.
MAX_ERRORS = 10

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
FILE_FAILED = "file_failed"

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _typed(raw: Column, data_type) -> tuple[Column, Column]:
    """(typed value, parses) for one non-empty raw field."""
    if isinstance(data_type, (IntegerType, LongType)):
        value = raw.try_cast(data_type)
        return value, raw.rlike(_INTEGER) & value.isNotNull()
    if isinstance(data_type, DateType):
        value = F.try_to_date(raw, "yyyy-MM-dd")
        return value, raw.rlike(_DATE) & value.isNotNull()
    if isinstance(data_type, TimestampNTZType):
        as_day = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd"))
        as_second = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss"))
        value = F.when(raw.rlike(_DATE), as_day).when(raw.rlike(_DATETIME), as_second).cast("timestamp_ntz")
        return value, value.isNotNull()
    if isinstance(data_type, StringType):
        return raw, F.lit(True)
    raise TypeError(f"no CSV rule for {data_type}")


def parse_lines(lines: DataFrame, source: str, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Classify every line of ``source``'s files and type the data lines.

    Columns: file_name, source, line_no, line, received_at, is_data, line_reason (the line's own reason),
    reason (after the file rule; NULL for accepted lines), file_loads, then the target's typed columns.
    """
    schema = BRONZE[source]
    # Taken out of an array, the fields are a column of their own; else Spark would split the line for every use of one.
    fields = F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("_fields")
    own = lines.where(F.col("source") == source).select("*", fields)
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    fields = F.col("_fields")
    n = len(schema.fields)
    typed, parses, too_long = [], [], []
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        raw = F.when(raw != "", raw)
        value, ok = _typed(raw, field.dataType)
        typed.append(value.alias(field.name))
        parses.append(raw.isNull() | ok)
        if isinstance(field.dataType, StringType):
            too_long.append(raw.isNotNull() & (F.length(raw) > TEXT_WIDTH))
    all_parse = F.lit(True)
    for p in parses:
        all_parse = all_parse & p
    any_long = F.lit(False)
    for t in too_long:
        any_long = any_long | t
    reason = (
        F.when(~is_data, F.lit(None).cast("string"))
        .when(F.size(fields) != n, F.lit(FIELD_COUNT))
        .when(~all_parse, F.lit(BAD_VALUE))
        .when(any_long, F.lit(TOO_LONG))
    )
    parsed = own.select(
        "file_name", "source", "line_no", "line", "received_at", is_data.alias("is_data"),
        reason.alias("line_reason"), *typed,
    )
    per_file = parsed.groupBy(F.col("file_name").alias("_file")).agg(
        F.count_if(F.col("line_reason").isNotNull()).alias("_rejected")
    )
    # One small row for each file goes to the lines; a shuffle by file would put all lines of a file in one task.
    joined = parsed.join(F.broadcast(per_file), F.col("file_name") == F.col("_file"))
    loads = F.col("_rejected") <= max_errors
    final_reason = F.when(F.col("line_reason").isNotNull(), F.col("line_reason")).when(
        F.col("is_data") & ~loads, F.lit(FILE_FAILED)
    )
    return joined.select(
        "file_name", "source", "line_no", "line", "received_at", "is_data", "line_reason",
        final_reason.alias("reason"), loads.alias("file_loads"), *schema.fieldNames(),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Data lines that load: typed target columns with lineage (file_name, line_no, received_at)."""
    return parsed.where(F.col("is_data") & F.col("reason").isNull())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with the reason: file_name, line_no, source, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "source", "line", "reason")


def parse_all(lines: DataFrame, max_errors: int = MAX_ERRORS) -> dict[str, DataFrame]:
    return {s: parse_lines(lines, s, max_errors) for s in DELIVERED_SOURCES}


def quarantine(lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Every delivered line of any source that cannot be loaded, with its reason."""
    out = None
    for parsed in parse_all(lines, max_errors).values():
        rej = rejected_rows(parsed)
        out = rej if out is None else out.unionByName(rej)
    return out


def file_report(lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """One row per delivered file: data lines, accepted and rejected lines, and whether it loads."""
    out = None
    for parsed in parse_all(lines, max_errors).values():
        per = parsed.groupBy("file_name").agg(
            F.first("source").alias("source"),
            F.min("received_at").alias("received_at"),
            F.count_if("is_data").cast("bigint").alias("data_lines"),
            F.count_if(F.col("line_reason").isNotNull()).cast("bigint").alias("rejected"),
        )
        out = per if out is None else out.unionByName(per)
    loaded = F.col("rejected") <= max_errors
    return out.select(
        "file_name", "source", "received_at", "data_lines",
        F.when(loaded, F.col("data_lines") - F.col("rejected")).otherwise(F.lit(0)).cast("bigint").alias("accepted"),
        "rejected", loaded.alias("loaded"),
    )
