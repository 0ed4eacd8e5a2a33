"""Document quality: Gaussian-kernel ridge regression on text statistics, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import joinable, stored, texts

#: Random cosine features that stand for the kernel, the kernel's width in standard deviations, and the ridge.
FEATURES = 200
WIDTH = 3.0
RIDGE = 1.0
#: Steps of the score between 0 and 1 in which the calibration counts labels.
STEPS = 1000
#: Classes of bytes whose shares are statistics.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"'\"()-", b"\n"]
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(data: bytes) -> list[float]:
    """Numbers that describe how a whole text is written, not what it says."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    words, lines = data.split(), data.split(b"\n")
    shares = [counts[list(kind)].sum() / size for kind in [*KINDS, SYMBOLS]]
    distinct = len(set(words)) / max(len(words), 1)
    return [
        np.log1p(len(data)),
        *np.sqrt(shares),
        np.sqrt(counts[128:].sum() / size),
        np.log1p(len(data) / max(len(words), 1)),
        distinct,
        distinct * np.log1p(len(words)),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; NULL counts as empty."""
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(x.as_buffer().to_pybytes()) for x in batch.column(1)]
            columns = [batch.column(0), pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "statistics"])

    return source.mapInArrow(run, f"doc_id {id_type}, statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


@dataclass
class Model:
    """A fitted score: standardised statistics, random cosine features, ridge weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) / self.scale @ self.directions + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values`` in weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, seed: int = 0) -> Model:
    """Fit ``label`` (0 or 1) on ``statistics``, over all rows that have both.

    Every partition sums its part of the normal equations; only sums of fixed size meet. Three quarters of the
    rows, chosen by a hash of their statistics, fit the ridge; the others calibrate it. Without labels every
    score is 0.5; with labels of one kind it is near that label.
    """
    labelled = labelled.select("statistics", F.col("label").cast("double").alias("label")).dropna()
    fits = F.pmod(F.xxhash64("statistics"), F.lit(4)) > 0
    width = len(statistics(b""))
    moments = [f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width)]
    found = np.array([x or 0.0 for x in labelled.agg(*moments).first()])
    rng = np.random.default_rng(seed)
    model = Model(
        found[:width],
        np.where(found[width:] > 1e-9, found[width:], 1.0),
        rng.normal(0, 1 / WIDTH, (width, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(matrix(batch.column(0)))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = labelled.where(fits).mapInArrow(equations, "place long, value double")
    sums = sums.groupBy("place").agg(F.sum("value").alias("value")).toPandas()  # as many as features squared
    if not len(sums):
        return model
    total = np.bincount(sums["place"].to_numpy(np.int64), sums["value"].to_numpy(np.float64))
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-6
    model.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = pa.array(np.round(model.raw(matrix(batch.column(0))) * STEPS).astype(np.int64))
                yield pa.RecordBatch.from_arrays([step, batch.column(1)], ["step", "label"])

    seen = labelled.where(~fits).mapInArrow(judge, "step long, label double").groupBy("step")
    seen = seen.agg(F.avg("label").alias("label"), F.count("*").alias("n")).toPandas().sort_values("step")
    if len(seen):
        model.steps = seen["step"].to_numpy(float) / STEPS
        model.chances = isotonic(seen["label"].to_numpy(float), seen["n"].to_numpy(float))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    ``labels`` has ``doc_id`` and ``label``; ``learn_from`` is a condition on ``doc_id`` for the labels that may
    be learned from. Empty texts get a score too. Repeated rows count each time they occur.
    """
    found = stored(document_statistics(docs, id_col, text_col), "text-statistics")
    labels = labels.select("doc_id", "label").where(F.lit(True) if learn_from is None else learn_from)
    model = fit(found.join(labels, "doc_id"))
    id_type = found.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.score(matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return found.mapInArrow(run, f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the scores: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


#: The score from which a document counts as good.
GOOD = 0.7


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for a score of 0.7 or more) of every document."""
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    kept = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    scored = score_quality(docs, labels, ~kept)
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't judged poor; rows with a NULL ``doc_id`` stay."""
    poor = judged_documents(docs, labels).where("predicted = 0").select(F.col("doc_id").alias("_poor_id"))
    poor = joinable(stored(poor, "poor-documents"))
    return docs.join(poor, docs.doc_id == poor._poor_id, "left_anti")


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents."""
    return judged_documents(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
