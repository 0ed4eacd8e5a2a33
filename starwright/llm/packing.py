"""Packing tokenized documents into sequences of fixed capacity by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import small_batches
from starwright.llm.tokens import read_definition, token_ids

#: Documents packed together. Each group leaves about one sequence partly filled.
GROUP_DOCS = 10_000
#: Words whose ids a tokenizing worker remembers; packing needs the rest of its memory.
REMEMBERED_WORDS = 200_000


class OpenBins:
    """Bins by remaining capacity, with a segment tree over the capacities that have any.

    ``place`` finds the tightest bin that has room in a number of steps logarithmic in the capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.width = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.width)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def count(self, room: int, change: int) -> None:
        node = self.width + room
        while node:
            self.tree[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of any open bin that is at least ``size``."""
        tree, node = self.tree, self.width + size
        if tree[node]:
            return size
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node + (not tree[2 * node])
                return node - self.width
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes a piece of ``size``, and the piece's offset in it."""
        room = self.tightest(size)
        if room is None:
            room, chosen = self.capacity, self.opened
            self.opened += 1
        else:
            chosen = self.bins[room].pop()
            self.count(room, -1)
        if room > size:
            self.bins[room - size].append(chosen)
            self.count(room - size, 1)
        return chosen, self.capacity - room


def pack(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """Place pieces of documents into sequences of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``ids`` (little-endian unsigned 32-bit integers, at most
    ``capacity``). Returns them with ``sequence_id`` and ``offset``; pieces fill a sequence from 0 on without
    gaps. They are dealt by hash to ``groups`` groups, each packed by one task that reads its pieces from the
    longest down and keeps only its open sequences in memory. Repeated rows are packed like others.
    """
    small_batches(pieces.sparkSession)
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, own = OpenBins(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [bins.place(n) for n in batch.column(3).to_pylist()]
            found = pa.array([own + x for x, _ in places], pa.int64()), pa.array([x for _, x in places], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *found], ["doc_id", "piece", "ids", "sequence_id", "offset"]
            )
            pa.default_memory_pool().release_unused()

    size, group = (F.octet_length("ids") / 4).cast("int"), F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    pieces = pieces.select("doc_id", "piece", "ids", size.alias("size"), group.alias("group"))
    dealt = pieces.repartitionById(groups, "group").sortWithinPartitions(F.desc("size"), "doc_id", "piece").drop("group")
    return dealt.mapInArrow(place, f"doc_id {id_type}, piece int, ids binary, sequence_id long, offset long")


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048, **columns: str) -> DataFrame:
    """``pack`` over a table of texts, tokenized by ``definition``, each ended by ``end_id`` and cut to fit.

    Adds ``start``, the tokens of the document before the piece.
    """
    pieces = token_ids(docs, definition, end_id, capacity, remembered=REMEMBERED_WORDS, **columns)
    packed = pack(pieces, 1 + docs.count() // GROUP_DOCS, capacity)
    return packed.withColumn("start", F.col("piece").cast("long") * capacity)


def packing_report(pieces: DataFrame) -> DataFrame:
    """Where each piece went, with its length and the checksum of its ids instead of the ids."""
    size, check = (F.octet_length("ids") / 4).cast("long"), F.crc32("ids")
    return pieces.select("doc_id", "piece", "start", size.alias("length"), check.alias("ids_crc32"), "sequence_id", "offset")


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return packing_report(pack_documents(docs, read_definition("word_bpe_49k.json")))
