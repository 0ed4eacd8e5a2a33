"""Removal of passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where chunks end, so chunks depend on their own text only: an
insertion shifts the text after it without changing its chunks. Chunks with equal digests are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import joinable, stored, texts

#: A random 32-bit number for every byte value, the same in every run.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, np.uint32)
WINDOW = 16
#: Of the places where a chunk may end, one in this many ends one.
ENDS_ONE_IN = 3
SHORTEST = 24


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end, in bytes.

    A chunk may end after ASCII white space or after a character of three or more bytes, so that words and
    characters stay whole; it has at least 24 bytes, unless the text ends.
    """
    raw = np.frombuffer(data, np.uint8)
    value, width = GEAR[raw], 1
    while width < WINDOW:
        value[width:] = value[width:] + (value[:-width] << np.uint32(width))
        width *= 2
    after = np.append(raw[1:], 0)
    wide = (raw >= 0x80) & (after & 0xC0 != 0x80)
    if wide.any():
        lead = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, np.arange(len(raw)), 0))
        wide &= raw[lead] >= 0xE0
    allowed = (raw == 32) | (raw >= 9) & (raw <= 13) | wide
    ends, last = [], 0
    for end in (np.flatnonzero(allowed & ((value >> np.uint32(16)) % ENDS_ONE_IN == 0)) + 1).tolist():
        if end - last >= SHORTEST:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``end`` (bytes in UTF-8) and 64-bit ``digest`` of every chunk of every whole text.

    White space around a chunk doesn't count for its digest. An empty or NULL text has no chunk.
    """
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, starts, ends, digests = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    data = text.as_buffer().to_pybytes()
                    found = chunk_ends(data)
                    begun = [0, *found[:-1]] if found else []
                    rows += [row] * len(found)
                    starts += begun
                    ends += found
                    digests += [xxhash.xxh3_64_intdigest(data[a:b].strip()) for a, b in zip(begun, found)]
                columns = [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "digest"])

    return source.mapInArrow(run, f"doc_id {id_type}, start int, end int, digest long")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 100
) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end`` in UTF-8 bytes, in order) of passages that an earlier place holds.

    Of equal chunks, the one in the smallest document id, then place, is the original. A passage is a run of
    copied chunks without gaps of at least ``shortest`` bytes. Rows with a NULL id are never changed and never
    originals; rows with equal ids count as one text each and share their spans only if these are equal.
    """
    found = chunks(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    repeated = found.groupBy("digest").agg(F.count("*").alias("places")).where("places > 1")
    # Stored tables on both sides of a join let Spark split a digest that very many documents share.
    copies = stored(found.join(stored(repeated.select("digest"), "repeated-digests"), "digest"), "repeated-chunks")
    originals = stored(copies.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("original")), "originals")
    place = F.struct("doc_id", "start")
    copies = copies.join(originals, "digest").where(place != F.col("original")).select("doc_id", "start", "end")
    per_doc = copies.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    joined = F.aggregate(
        "runs",
        empty,
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] == x["start"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.get(done, F.size(done) - 1)["start"].alias("start"), x["end"].alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    spans = F.filter(joined, lambda x: x["end"] - x["start"] >= shortest)
    return per_doc.select("doc_id", spans.alias("spans")).where(F.size("spans") > 0)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, and the cut ``removed_spans`` (NULL if none)."""
    spans = stored(repeated_passages(docs, id_col, text_col, shortest), "repeated-passages")
    spans = joinable(spans, F.sum(F.size("spans")))
    spans = spans.select(F.col("doc_id").alias("_cut_id"), F.col("spans").alias("removed_spans"))
    data = F.col(text_col).cast("binary")
    bounds = F.concat(F.array(F.lit(0)), F.col("removed_spans.end"))
    until = F.concat(F.col("removed_spans.start"), F.array(F.octet_length(text_col)))
    left = F.zip_with(bounds, until, lambda a, b: F.substring(data, a + 1, b - a).cast("string"))
    cut = F.when(F.col("removed_spans").isNull(), F.col(text_col)).otherwise(F.array_join(left, ""))
    return docs.join(spans, docs[id_col] == spans._cut_id, "left").drop("_cut_id").withColumn(text_col, cut)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or place holds, and what was cut."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "text", "removed_spans")
