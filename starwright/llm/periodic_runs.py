"""Stretches of text whose words repeat with a fixed period, found exactly by recompression.

The words of a batch of texts are rewritten in rounds: first blocks of one repeated symbol become one symbol, then
chosen pairs do. The rounds form a run-length grammar, in which equal passages have mostly the same symbols. How far
two places agree to the right or left is then answered in a few steps, from large symbols to small ones and back. For
each period only places on a grid of that width need the question, as every run covers some of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import texts

#: Words that a run must have, and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Grid points compared at a time.
SLICE = 1 << 18

#: Rounds of pairs, each of which takes away about a quarter of the symbols.
MOST_ROUNDS = 60

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def named(*parts: np.ndarray, first: int) -> np.ndarray:
    """One number from ``first`` on for each distinct combination of values."""
    key = parts[0].astype(np.int64) << 32 | parts[1]
    return first + np.unique(key, return_inverse=True)[1]


class Grammar:
    """A run-length grammar of a sequence of numbers, its symbols by rounds, one round after the other.

    A symbol of a round stands for neighbouring symbols of the round before, from ``first`` on, and belongs to the symbol
    ``parent`` of the next round. Symbols of one name stand for equal words, ``lengths`` of them. A block repeats the
    symbol named ``base`` so many ``times``.
    """

    def __init__(self, words: np.ndarray) -> None:
        names, lengths = words.astype(np.int32), np.ones(len(words), np.int32)
        base, times, first = names, lengths, np.full(len(words), -1, np.int32)
        rounds, offset, free, number = [], 0, int(words.max(initial=0)) + 1, 0
        while True:
            rounds.append([names, lengths, base, times, first, np.zeros(len(names), np.int32)])
            starts, blocks = self.blocks(names), True
            if len(starts) == len(names):
                number, starts, blocks = number + 1, self.pairs(names, number), False
            if len(names) < 3 or number > MOST_ROUNDS:
                break
            times = np.diff(np.append(starts, len(names))).astype(np.int32)
            rounds[-1][-1] = np.repeat(np.arange(len(starts), dtype=np.int32) + np.int32(offset + len(names)), times)
            joined, base = times > 1, names[starts]
            new = base.copy()
            new[joined] = named(base[joined], times[joined] if blocks else names[starts[joined] + 1], first=free)
            free = max(free, int(new.max()) + 1)
            if not blocks:
                base, times = new, np.ones(len(new), np.int32)
            lengths, first = np.add.reduceat(lengths, starts), (offset + starts).astype(np.int32)
            offset, names = offset + len(names), new
        self.names, self.lengths, self.base, self.times, self.first, self.parent = map(np.concatenate, zip(*rounds))

    @staticmethod
    def blocks(names: np.ndarray) -> np.ndarray:
        """Where blocks of one repeated symbol start."""
        return np.flatnonzero(np.append(True, names[1:] != names[:-1]))

    @staticmethod
    def pairs(names: np.ndarray, number: int) -> np.ndarray:
        """Where symbols start if each symbol of one half of the names takes the next one, if that is of the other half.

        The halves depend on the names alone. Whichever of the two directions joins more pairs is taken.
        """
        half = (names.astype(np.int64) * 0x4F1BBCDCBFA53E0B >> (20 + number % 40)) & 1
        forward, backward = half[:-1] < half[1:], half[:-1] > half[1:]
        taken = forward if forward.sum() >= backward.sum() else backward
        return np.flatnonzero(np.append(True, ~taken))

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """For each pair of places, the number of equal words from there on (``step`` 1), or before them (-1).

        The sequence must start and end with words that occur once.
        """
        def edge(x: np.ndarray) -> np.ndarray:
            """The inner symbol at which a symbol is entered; negative for a word."""
            return self.first[x] if step > 0 else self.first[x + 1] - 1

        total, waiting = np.zeros(len(a), np.int64), np.arange(len(a))
        a, b = (a, b) if step > 0 else (a - 1, b - 1)
        while len(waiting):
            same = self.names[a] == self.names[b]
            # Blocks of one symbol agree as far as the shorter one goes; their inner symbols follow.
            common = np.where(self.base[a] == self.base[b], np.minimum(self.times[a], self.times[b]), 0)
            unit = self.lengths[a] // self.times[a]
            total[waiting] += np.where(same, self.lengths[a], common * unit)
            more = same | (self.first[a] >= 0)
            waiting, a, b, same, common = waiting[more], a[more], b[more], same[more], common[more]
            down = step * common
            a = np.where(same, a + step, edge(a) + down)
            b = np.where(same, b + step, edge(b) + down)
            # Go up where both places are at the edge of a larger symbol.
            up_a, up_b = self.parent[a], self.parent[b]
            up = same & (up_a > 0) & (up_b > 0)
            up[up] = (edge(up_a[up]) == a[up]) & (edge(up_b[up]) == b[up])
            a, b = np.where(up, up_a, a), np.where(up, up_b, b)
        return total


def grid_candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring grid points of each period up to ``longest`` after which three words are equal, in slices.

    From the first grid point inside a run on, at least nine words repeat one period later.
    """
    found, periods, size = [], [], 0
    for period in range(1, longest + 1):
        for begin in range(0, len(words) - period - 2, SLICE * period):
            end = min(begin + SLICE * period, len(words) - period - 2)
            at = begin + period * np.flatnonzero(words[begin:end:period] == words[begin + period : end + period : period])
            for n in (1, 2):
                at = at[words[at + n] == words[at + period + n]]
            if not len(at):
                continue
            found.append(at)
            periods.append(np.full(len(at), period))
            size += len(at)
        if found and (size > SLICE or period == longest):
            yield np.concatenate(found), np.concatenate(periods)
            found, periods, size = [], [], 0


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs with periods up to ``longest``, as rows of start, end and smallest period, by start and period.

    ``words`` starts and ends with a number that occurs once.
    """
    grammar, found = None, [np.zeros((0, 3), np.int64)]
    for at, period in grid_candidates(words, longest):
        grammar = grammar or Grammar(words)
        start = at - grammar.agreement(at, at + period, -1)
        end = at + period + grammar.agreement(at, at + period, 1)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats with multiples of its period; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def sequence(docs: list[np.ndarray], free: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents one after the other with numbers from ``free`` on between and around them, and where each starts."""
    ends = np.cumsum([len(d) + 1 for d in docs])
    words = np.zeros(ends[-1] + 1, np.int64)
    words[np.append(0, ends)] = free + np.arange(len(docs) + 1)
    starts = np.append(0, ends[:-1]) + 1
    for start, doc in zip(starts, docs, strict=True):
        words[start : start + len(doc)] = doc
    return words, starts


def runs_of_all(docs: list[np.ndarray], free: int) -> dict[int, np.ndarray]:
    """The runs of the documents that have any, by the document's place in the list, counted from its first word."""
    longest = max(map(len, docs), default=0) // LEAST_PERIODS
    if not longest:
        return {}
    words, starts = sequence(docs, free)
    hits = [np.unique(np.searchsorted(starts, at, "right")) - 1 for at, _ in grid_candidates(words, longest)]
    if not hits:
        return {}
    # Only documents with candidates need a grammar.
    kept = np.unique(np.concatenate(hits))
    words, starts = sequence([docs[i] for i in kept], free)
    runs = find_runs(words, longest)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, :2] -= starts[owner][:, None]
    return {int(kept[i]): runs[owner == i] for i in np.unique(owner)}


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are in no run, or in its first period only."""
    keep = np.ones(len(words), bool)
    for start, end, period in runs:
        keep[start + period : end] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every whole text.

    A run is a stretch of at least 24 words and three periods that goes on as far as its words repeat; ``runs`` gives
    the number of its first word from 0 on, its words and its smallest period. Words are what stands between spaces,
    tabs and line ends. ``collapsed`` has each run's first period only, with single spaces between words. A NULL or
    empty text has no runs and an empty ``collapsed``. Repeated rows are treated alike; other columns are left out.
    """
    source = texts(docs, id_col, text_col)
    source = source.withColumn("text", F.col("text").cast("binary"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [t.split() for t in batch.column(1).to_pylist()]
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            docs = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
            found = runs_of_all(docs, len(numbers))
            rows = [
                [{"start": s, "length": e - s, "period": p} for s, e, p in found[i].tolist()] if i in found else []
                for i in range(len(split))
            ]
            collapsed = [collapse(w, found[i]) if i in found else b" ".join(w) for i, w in enumerate(split)]
            columns = [batch.column(0), pa.array(rows, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, f"doc_id {id_type}, runs {RUNS}, collapsed string")


def runs_report(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and checksums of all runs and of the rest.

    Of runs that repeat equally often the first counts, then that of the smallest period.
    """
    often = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    ))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("most", F.array_max(often))
    start, period, length = -F.col("most.start"), -F.col("most.period"), F.col("most.length")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
