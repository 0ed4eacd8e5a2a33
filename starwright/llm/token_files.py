"""Token ids in compact binary files: canonical Huffman codes from the corpus's own id counts.

A token file folder holds three Parquet tables. ``codes`` has each id's code length, from which the canonical
codes follow. ``documents`` has the documents in ascending order of id, each with its bits and the bit offset of
every 1,024th token, so that any block can be decoded by itself. ``parts`` has the number of tokens before each
part of ``documents``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.arrow import binaries, joined
from starwright.llm.storage import new_folder, stored
from starwright.llm.tokens import read_definition, token_ids

BLOCK = 1024
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each id's code, at most ``longest`` and of the least total length (package-merge); 0 if unused.

    With more than ``2 ** longest`` used ids the limit rises to what they need.
    """
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    lengths = np.zeros(len(counts), np.int64)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    leaves = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(max(longest, int(len(order) - 1).bit_length())):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(leaves))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes numbered in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[i]:
            code <<= int(lengths[i]) - last
            last = int(lengths[i])
            codes[i] = code
            code += 1
    return codes


def numbers(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for each group of the given sizes."""
    return np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes).repeat(sizes)


def encode(tokens: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
    """Bits of consecutive documents of the given sizes, each from a new byte on.

    Returns the bytes, each document's end in them, and each token's bit offset within its document.
    """
    bits = lengths[tokens]
    ends = np.cumsum(bits)
    last = np.concatenate([[0], ends])[np.cumsum(sizes)]
    used = np.diff(last, prepend=0)
    byte_ends = np.cumsum((used + 7) // 8)
    within = ends - bits - np.repeat(last - used, sizes)
    at = within + np.repeat(8 * (byte_ends - (used + 7) // 8), sizes)
    wide = codes[tokens] << (64 - (at & 31) - bits).astype(np.uint64)
    n = int(byte_ends[-1]) // 4 + 3 if len(sizes) else 1
    words = np.bincount(at >> 5, (wide >> np.uint64(32)).astype(np.float64), n)
    words += np.bincount((at >> 5) + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return words.astype(np.uint64).astype(">u4").tobytes(), byte_ends, within


def decode(data: bytes, starts: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The tokens of blocks that begin at the given bits; all blocks advance together, one table look-up a token."""
    width = int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    used = used[np.argsort(codes[used] << (width - lengths[used]).astype(np.uint64), kind="stable")]
    symbols = np.repeat(used, 1 << (width - lengths[used]))
    symbols = np.append(symbols, np.zeros((1 << width) - len(symbols), symbols.dtype))
    steps = lengths[symbols]
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    peek = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out = np.zeros(int(sizes.sum()), np.uint32)
    order = np.argsort(-sizes, kind="stable")
    at, to = starts[order], (np.cumsum(sizes) - sizes)[order]
    live = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    for step, n in enumerate(live):
        now = at[:n]
        code = peek[now >> 3] >> (32 - width - (now & 7)).astype(np.uint32) & np.uint32((1 << width) - 1)
        out[to[:n] + step] = symbols[code]
        now += steps[code]
    return out


def write_token_files(ids: DataFrame, path: str) -> None:
    """Write numeric ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) as a token file folder.

    NULL ids come first; rows with equal ids are ordered by content.
    """
    spark = ids.sparkSession
    id_type = ids.schema["doc_id"].dataType.simpleString()
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = stored(ids.select("doc_id", "ids"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(joined(batch.column(0))[0], "<u4"))
            if len(found) > len(total):
                total.resize(len(found), refcheck=False)
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()  # a row for each id of the vocabulary
    counts = np.bincount(rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    table = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, bits int")
    table.coalesce(1).write.parquet(f"{path}/codes")

    bounds = ids.agg(F.percentile_approx("doc_id", [i / n_parts for i in range(1, n_parts)] or [0.5], 10 * n_parts))
    bounds = np.array(bounds.first()[0] or [])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                data, sizes = joined(part.column(1))
                tokens, sizes = np.frombuffer(data, "<u4"), sizes // 4
                coded, ends, within = encode(tokens, sizes, lengths, codes)
                blocks = -(-sizes // BLOCK)
                marks = within[(np.cumsum(sizes) - sizes).repeat(blocks) + BLOCK * numbers(blocks)]
                parts = np.searchsorted(bounds, part.column(0).fill_null(0).to_numpy()) * part.column(0).is_valid().to_numpy(False)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes),
                        binaries(coded, ends),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(blocks)), pa.int32()), pa.array(marks)),
                        pa.array(parts, pa.int32()),
                    ],
                    ["doc_id", "n_tokens", "bits", "checkpoints", "part"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            places = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "start"])

    shape = f"doc_id {id_type}, n_tokens long, bits binary, checkpoints array<long>, part int"
    coded = ids.mapInArrow(write, shape).repartitionById(n_parts, "part")
    coded = coded.sortWithinPartitions("doc_id", "n_tokens", "bits")
    coded.mapInArrow(place, f"{shape}, start long").write.parquet(f"{path}/documents")
    parts = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("before")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from a token file folder."""
    rows = spark.read.parquet(f"{path}/codes").toPandas()  # a row for each id of the vocabulary
    lengths = np.bincount(rows["id"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64)).astype(np.int64)
    codes = canonical_codes(lengths)
    docs = spark.read.parquet(f"{path}/documents")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 8000):
                part = batch.slice(start, 8000)
                data, lengths_in_bytes = joined(part.column(3))
                sizes = part.column(2).to_numpy()
                blocks = -(-sizes // BLOCK)
                left = sizes.repeat(blocks) - BLOCK * numbers(blocks)
                first = 8 * (np.cumsum(lengths_in_bytes) - lengths_in_bytes)
                offsets = part.column(4).flatten().to_numpy() + first.repeat(blocks)
                tokens = decode(data.to_pybytes(), offsets, np.minimum(left, BLOCK), lengths, codes)
                ids = binaries(tokens, 4 * np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], ids], ["doc_id", "start", "n_tokens", "ids"])

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # a row for each task that wrote documents
    placed = docs.join(parts, "part").withColumn("start", F.col("start") + F.col("before"))
    placed = placed.select("doc_id", "start", "n_tokens", "bits", "checkpoints")
    return placed.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from the whole corpus."""
    path = new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_files(token_ids(docs, read_definition("byte_bpe_50k.json"), end_id=2), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
