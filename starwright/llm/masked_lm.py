"""Pseudo-likelihood of documents under a masked word model trained on the corpus itself.

A small network sees the two words on either side of a hidden word and predicts it. Words are hashed to 65,536
ids. Ids form 128 classes of about equal weight in the corpus, so that frequent words have classes of their own;
the network predicts the class from both sides, and the corpus's counts the word within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import stored, texts

IDS = 1 << 16
CLASSES = 128
HIDDEN = 32
SIDE = 2
#: Positions scored, and positions learned from, at a time.
BLOCK = 1 << 11
BATCH = 512


@dataclass
class Network:
    """Weights as one vector: a table for each place around the hidden word, then the output layer."""

    weights: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        tables = rng.normal(0, 0.1, 2 * SIDE * (CLASSES + 1) * HIDDEN)
        output = rng.normal(0, 0.1, HIDDEN * CLASSES)
        return cls(np.concatenate([tables, output, np.zeros(CLASSES)]).astype(np.float32))

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = 2 * SIDE * (CLASSES + 1) * HIDDEN, HIDDEN * CLASSES
        w = self.weights
        return w[:a].reshape(2 * SIDE, CLASSES + 1, HIDDEN), w[a : a + b].reshape(HIDDEN, CLASSES), w[a + b :]

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and log-probabilities of the classes, for rows of the four classes around a word."""
        tables, output, bias = self.parts()
        hidden = np.tanh(sum(tables[i][around[:, i]] for i in range(2 * SIDE)))
        scores = (output.T @ hidden.T + bias[:, None]).T  # so laid out, rows are summed side by side
        scores -= scores.max(1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def learn(self, around: np.ndarray, target: np.ndarray, squares: np.ndarray, rate: float) -> None:
        """One Adagrad step towards the targets' classes."""
        tables, output, _ = self.parts()
        hidden, scores = self.forward(around)
        error = np.exp(scores)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ output.T) * (1 - hidden**2)
        back, columns = back.astype(float).ravel(), np.arange(HIDDEN)
        places = [(HIDDEN * side[:, None] + columns).ravel() for side in around.T.astype(np.int64)]
        to_tables = [np.bincount(at, back, tables[0].size) for at in places]
        slope = np.concatenate([*to_tables, (hidden.T @ error).ravel(), error.sum(0)]).astype(np.float32)
        squares += slope**2
        self.weights -= rate * slope / (np.sqrt(squares) + 1e-6)


def word_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the hashes of every word of every whole text, as unsigned 16-bit integers."""
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            ids = []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().lower().split()
                if len(known) > 500_000:
                    known.clear()
                known.update((w, crc32(w) % IDS) for w in set(words).difference(known))
                ids.append(np.fromiter(map(known.__getitem__, words), "<u2", len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return source.mapInArrow(run, f"doc_id {id_type}, ids binary")


def summed(rows: DataFrame) -> np.ndarray:
    """Sums of ``value`` by ``place``. The places are those of a model of fixed size, whatever the corpus."""
    found = rows.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return np.bincount(found["place"].to_numpy(np.int64), found["value"].to_numpy(np.float64))


def surroundings(batch: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of documents: ids, classes of the words around each, and words per document.

    Places before a document's first word and after its last have a class of their own.
    """
    data = [np.frombuffer(x.as_buffer(), "<u2") for x in batch]
    sizes = np.array([len(x) for x in data], np.int64)
    gap = np.full(SIDE, CLASSES, np.uint8)
    line = np.concatenate([gap, *(part for x in data for part in (classes[x], gap))]) if data else gap
    at = np.arange(sizes.sum()) + SIDE * (1 + np.repeat(np.arange(len(sizes)), sizes))
    places = [line[at + step] for step in range(-SIDE, SIDE + 1) if step]
    return np.concatenate([np.zeros(0, "<u2"), *data]), np.stack(places, 1), sizes


def fit(ids: DataFrame, rounds: int = 2, rate: float = 0.1):
    """Class of each id, log-probability of each id within its class, and the trained network.

    In each round every partition trains the current network on every word of its own documents, and the results
    are averaged, weighted by the number of words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(IDS, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.bincount(np.frombuffer(x.as_buffer(), "<u2"), minlength=IDS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(float))], ["place", "value"])

    counts = np.ones(IDS)
    found = summed(ids.select("ids").mapInArrow(count, "place long, value double"))
    counts[: len(found)] += found
    order = np.argsort(-counts, kind="stable")
    classes = np.zeros(IDS, np.uint8)
    classes[order] = np.minimum(np.cumsum(counts[order]) / counts.sum() * CLASSES, CLASSES - 1)
    within = np.log(counts / np.bincount(classes, counts, CLASSES)[classes]).astype(np.float32)

    network = Network.new()
    for number in range(rounds):
        weights = network.weights

        def train(batches: Iterator[pa.RecordBatch], weights=weights, number=number) -> Iterator[pa.RecordBatch]:
            own, squares, learned = Network(weights.copy()), np.full(len(weights), 1e-3, np.float32), 0
            for batch in batches:
                for start in range(0, batch.num_rows, 200):
                    words, around, _ = surroundings(batch.column(0).slice(start, 200), classes)
                    chosen = np.random.default_rng(number).permutation(len(words))
                    for at in range(0, len(chosen), BATCH):
                        some = chosen[at : at + BATCH]
                        own.learn(around[some], classes[words[some]], squares, rate)
                    learned += len(chosen)
            if learned:
                values = np.append(own.weights.astype(float), 1) * learned
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        total = summed(ids.select("ids").mapInArrow(train, "place long, value double"))
        if len(total):
            network = Network((total[:-1] / total[-1]).astype(np.float32))
    return classes, within, network


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every whole text.

    ``log_likelihood`` sums each word's log-probability given the words on both sides. A text without words has 0
    and a NULL mean. Repeated rows are scored alike and each count in training.

    Files often hold one source or language each. All documents' words are therefore gathered and dealt anew, so
    that each partition trains on a mixture like the whole corpus.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = stored(word_ids(docs, id_col, text_col).repartition(parts), "word-ids")
    id_type = ids.schema["doc_id"].dataType.simpleString()
    classes, within, network = fit(ids, **options)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                words, around, sizes = surroundings(part.column(1), classes)
                found = within[words].astype(float)
                for at in range(0, len(words), BLOCK):
                    some = slice(at, at + BLOCK)
                    target = classes[words[some]]
                    found[some] += network.forward(around[some])[1][np.arange(len(target)), target]
                ends = np.cumsum(sizes)
                sums = np.array([found[a:b].sum() for a, b in zip(ends - sizes, ends)])
                columns = [part.column(0), pa.array(sizes), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_likelihood"])

    scored = ids.mapInArrow(score, f"doc_id {id_type}, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("mean_log_likelihood", mean)


def run_pseudo_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log-likelihood under a masked word model of the whole corpus."""
    return pseudo_likelihood(spark.read.parquet(f"{source_dir}/documents.parquet"))
