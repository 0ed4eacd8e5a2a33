"""From raw documents to packed training sequences, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.chunk_dedup import remove_repeats
from starwright.llm.decontamination import drop_contaminated
from starwright.llm.packing import pack_documents, packing_report
from starwright.llm.quality import drop_poor
from starwright.llm.simhash import drop_near_duplicates
from starwright.llm.storage import stored
from starwright.llm.tokens import read_definition


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document holds."""
    cut = remove_repeats(docs)
    length = F.when(F.col("removed_spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
    return cut.withColumn("n_chars", length.cast("long")).drop("removed_spans")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing_report(pack_documents(docs, read_definition("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the documents in ``sf_dir``; each stage's result is a table in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
