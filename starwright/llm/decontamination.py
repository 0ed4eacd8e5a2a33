"""Benchmark passages inside documents, found by SimHash over windows of each item's size."""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import joinable, stored, texts

SHINGLE_WORDS = 5
BITS = 128
BLOCKS = BITS // 16
#: Bits by which a window's fingerprint may differ from an item's. At a similarity of 0.8 about 19 differ, with a
#: standard deviation of 4; between unrelated texts 64 do.
MAX_BITS = 39
#: Items held by a task at a time; a longer benchmark takes more passes over the documents.
ITEMS_PER_PASS = 20_000
PUNCTUATION = string.punctuation.encode()


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()


def shingles_of(words: list[bytes]) -> Counter:
    """Shingles of five words (fewer: all words) with their numbers."""
    size = min(SHINGLE_WORDS, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if size else Counter()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all, repeats included."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared) if shared else 0.0


def fingerprints(words: list[bytes], size: int) -> np.ndarray:
    """The fingerprint of every window of ``size`` words, as rows of eight 16-bit blocks.

    Shingles vote on each bit. The first, second and further copies of a shingle in a window vote independently, so
    that the angle between two sums of votes follows the weighted similarity, however often a passage repeats itself.
    """
    width = min(SHINGLE_WORDS, size)
    shingles = [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
    inside = size - width + 1
    counts: Counter = Counter()
    hashes, signs = [], []
    for at, shingle in enumerate(shingles):
        if at >= inside:
            gone = shingles[at - inside]
            hashes.append(xxhash.xxh3_128_digest(gone, counts[gone]))
            counts[gone] -= 1
            signs.append(-1)
        counts[shingle] += 1
        hashes.append(xxhash.xxh3_128_digest(shingle, counts[shingle]))
        signs.append(1)
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, BITS // 8), axis=1)
    sums = np.cumsum((bits.astype(np.int32) * 2 - 1) * np.array(signs)[:, None], axis=0)
    return np.packbits(sums[inside - 1 :: 2] > 0, axis=1).view(np.uint16)


class ItemIndex:
    """Benchmark items by size, with an index of their fingerprints' blocks.

    If two fingerprints differ by at most 39 bits, one of their eight blocks differs by at most 4.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.shingles = [], []
        rows: dict[int, list[int]] = defaultdict(list)
        prints: dict[int, list[np.ndarray]] = defaultdict(list)
        self.sizes: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            rows[len(words)].append(len(self.ids))
            prints[len(words)].append(fingerprints(words, len(words))[0])
            self.ids.append(item_id)
            self.shingles.append(shingles_of(words))
            for shingle in self.shingles[-1]:
                self.sizes[shingle].add(len(words))
        self.by_size = {size: (np.array(rows[size]), np.stack(prints[size])) for size in rows}
        self.words = {w for s in self.sizes for w in s}
        self.shingle_sizes = {len(s) for s in self.sizes}
        # Neighbouring windows have most blocks in common, so few lookups are new.
        self.block_matches = lru_cache(maxsize=50_000)(self.find_block)

    def find_block(self, size: int, block: int, value: int) -> np.ndarray:
        """Which items of a size have a block close to a value."""
        items = self.by_size[size][1][:, block]
        return np.flatnonzero(np.bitwise_count(items ^ np.uint16(value)) <= MAX_BITS // BLOCKS)

    def near(self, size: int, fingerprint: np.ndarray) -> list[int]:
        """The rows of all items of a size whose fingerprints differ by at most 39 bits."""
        rows, prints = self.by_size[size]
        close = np.unique(np.concatenate([self.block_matches(size, b, v) for b, v in enumerate(fingerprint.tolist())]))
        return rows[close[np.bitwise_count(prints[close] ^ fingerprint).sum(1) <= MAX_BITS]].tolist()

    def windows(self, words: list[bytes]) -> dict[int, set[int]]:
        """By size, the starts of item-sized windows that hold a shingle of an item of that size.

        Other windows share no shingle with such an item, so their similarity to it is zero. A text shorter than
        an item is one window as a whole.
        """
        known = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        found: dict[int, set[int]] = defaultdict(set)
        for n in self.shingle_sizes:
            runs = np.convolve(known, np.ones(n, int), "valid") if len(words) >= n else np.zeros(0)
            for at in np.flatnonzero(runs == n).tolist():
                for size in self.sizes.get(tuple(words[at : at + n]), ()):
                    last = max(0, len(words) - size)
                    found[size].update(range(max(0, at + n - size), min(at, last) + 1))
        return found

    def search(self, text: str, least: float) -> dict[int, tuple[float, int, int]]:
        """For each item found in a text: its similarity, and the best window's first word and size."""
        words = words_of(text)
        best: dict[int, tuple[float, int, int]] = {}
        for item_size, found in self.windows(words).items():
            size = min(item_size, len(words))
            starts = np.array(sorted(found))
            if not len(starts):
                continue
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
                first = int(part[0])
                prints = fingerprints(words[first : int(part[-1]) + size], size)
                for start, own in zip(part.tolist(), prints[part - first]):
                    near = self.near(item_size, own)
                    inside = shingles_of(words[start : start + size]) if near else None
                    for row in near:
                        alike = similarity(inside, self.shingles[row])
                        if alike >= least and (alike, -start) > (best.get(row, (0, 0))[0], -best.get(row, (0, 0))[1]):
                            best[row] = (alike, start, size)
        return best


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_similarity: float = 0.8,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of benchmark items inside documents.

    ``benchmark`` has ``item_id`` and ``text``. Case and ASCII punctuation don't count. A row stands for the most
    similar window, the first of equals, of an item's size, or the whole of a shorter text. Items without
    words match nothing. The benchmark goes to the tasks in groups of at most 20,000 items, one pass over the
    documents for each.
    """
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").where("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    shape = f"doc_id {id_type}, item_id long, similarity double, first_word int, n_words int"
    result = docs.sparkSession.createDataFrame([], shape)
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    for number in range(passes):
        held = [(r.item_id, r.text) for r in items.where(group == number).collect()]

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held)
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column(1)):
                    for item, match in index.search(text.as_py(), least_similarity).items():
                        rows.append(row)
                        found.append((index.ids[item], *match))
                columns = list(zip(*found)) or [()] * 4
                kinds = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

        result = result.union(source.mapInArrow(run, shape))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a NULL id stay."""
    found = find_benchmark(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("_found_id")).distinct()
    found = joinable(stored(found, "contaminated"))
    return docs.join(found, docs[id_col] == found._found_id, "left_anti")


def run_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
