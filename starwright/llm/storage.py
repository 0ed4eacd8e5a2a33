"""Intermediate tables and archives in the shared folder that the session names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps read the files, which outlive lost executors, and the planner knows
    the table's real size.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Make the session hand rows to Python workers in batches of about 8 MB.

    Each batch is held by the executor and the worker, before and after the work, and thousands of long texts
    make a large one.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(setting, str(BATCH_BYTES))


def texts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (NULL read as empty) of a table, whatever its other columns are called."""
    small_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


#: Rows of a table that every executor may hold.
SMALL_ROWS = 1_000_000


def joinable(table: DataFrame, rows: Column | None = None) -> DataFrame:
    """A stored table as the right side of a join with texts.

    If it has at most a million rows (or ``rows``, an aggregate, says so) it goes to every executor, so that no
    text moves. A larger one is joined by a shuffle.
    """
    found = table.agg(F.count("*") if rows is None else F.coalesce(rows, F.lit(0))).first()[0]
    return F.broadcast(table) if found <= SMALL_ROWS else table
