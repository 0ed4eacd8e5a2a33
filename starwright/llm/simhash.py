"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is a point whose coordinates are the numbers of one bits in 32 segments of two bits. Changing one
bit moves one coordinate by one, so the Manhattan distance between two points never exceeds the number of
differing bits. Points within distance two share a grid cell at distance one or less from both, so a join on
those cells finds every pair; the exact bit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.components import connected_components
from starwright.llm.storage import joinable, stored, texts

SEGMENTS = 32
#: Words whose hashes are held at a time while a text's fingerprint is counted.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int, seed: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words than a shingle has one
    shingle, all its words. A bit is 1 if more than half of the shingles' XXH64 hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; NULL counts as empty."""
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells at distance one or less from each fingerprint's point: fingerprint indexes and cell numbers."""
    segments = (prints.view(np.uint64)[:, None] >> np.arange(0, 64, 2, dtype=np.uint64)) & np.uint64(3)
    counts = np.bitwise_count(segments).astype(np.int64)
    places = 3 ** np.arange(SEGMENTS, dtype=np.int64)
    own = counts @ places
    up, down = np.nonzero(counts < 2), np.nonzero(counts > 0)
    rows = np.concatenate([np.arange(len(prints)), up[0], down[0]])
    return rows, np.concatenate([own, own[up[0]] + places[up[1]], own[down[0]] - places[down[1]]])


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in ``fingerprint`` that differ in at most ``max_bits`` bits.

    ``max_bits`` may be 0, 1 or 2. A fingerprint has at most 2,080 others within two bits, so the pairs grow
    with the number of distinct fingerprints, never with the square of a group of copies.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(values), 4096):
                part = values[start : start + 4096]
                rows, cell = cells(part)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(part[rows])], ["cell", "fingerprint"])

    near = prints.select("fingerprint").mapInArrow(run, "cell long, fingerprint long")
    a = near.select("cell", F.col("fingerprint").alias("a"))
    b = near.select("cell", F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same_cell = a.cell == b.cell
    # The cells are some 50 times the fingerprints, which Spark can't know; it would send them whole to every executor.
    return a.join(b.hint("merge"), same_cell & (F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    seed: int = 42,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    id reachable over such links, the document's own included. Copies share a fingerprint and are compared once.
    Repeated rows keep their number; a row with a NULL id joins its group without naming it.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(close_fingerprints(distinct, max_bits))
    linked = distinct.join(linked, distinct.fingerprint == linked.node)
    group = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(group, "component").select("fingerprint", "smallest")
    named = distinct.join(linked, "fingerprint", "left")
    named = stored(named.select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id")), "groups")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near-duplicates; rows with a NULL id stay."""
    found = near_duplicates(docs, id_col, text_col, **options)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("_extra_id"))
    extra = joinable(stored(extra, "extra-copies"))
    return docs.join(extra, docs[id_col] == extra._extra_id, "left_anti")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
