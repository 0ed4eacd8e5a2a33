"""Read delivered CSV files as lines (file, line number, text, arrival time), the shape the delivery parser
and the bronze load take, so files on storage and lines already in a table go through the same rules.

A large file is read in parts by several tasks, with exact line numbers. The file's arrival time is its
modification time unless given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.schemas import BRONZE, EXTRACT_LINES
from starwright.sources import delivery


def read_delivery_files(
    spark: SparkSession, path: str, source: str, received_at: _dt.datetime | None = None
) -> DataFrame:
    """Lines of every file under ``path`` as rows of the delivered-lines schema, tagged with ``source``.

    A final line break does not start an extra line; a trailing ``\\r`` (Windows line ends) is removed. Lines
    are numbered within the part of the file they were read from; the line counts of the parts before it, one row
    for each part, give their number in the file.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    parts = read.groupBy("_path", "_part").agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    starts = parts.select("_path", "_part", (F.col("_first") - before).alias("_start"))
    lines = read.join(F.broadcast(starts), ["_path", "_part"])
    arrival = F.lit(received_at).cast("timestamp_ntz") if received_at else F.col("_mtime").cast("timestamp_ntz")
    return lines.select(
        "file_name",
        F.lit(source).alias("source"),
        (F.col("_order") - F.col("_start") + 1).alias("line_no"),
        "line",
        arrival.alias("received_at"),
    ).select(*EXTRACT_LINES.fieldNames())


def csv_ingest(
    spark: SparkSession, path: str, source: str, max_errors: int = delivery.MAX_ERRORS
) -> tuple[DataFrame, DataFrame]:
    """Bulk-load CSV files of one source: (typed rows of the files that load, rejected lines with reasons).

    Line 1 of each file is its header; fields bind by position to the source table's declared columns;
    quotes are ordinary characters and values are kept untouched. A file with more than ``max_errors``
    rejected lines loads nothing.
    """
    parsed = delivery.parse_lines(read_delivery_files(spark, path, source), source, max_errors)
    accepted = delivery.accepted_rows(parsed).select(*BRONZE[source].fieldNames())
    return accepted, delivery.rejected_rows(parsed)
