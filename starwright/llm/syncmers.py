"""Document fingerprints from closed syncmers, with built-in functions only.

Words are cut into units of up to four characters, and a k-mer is five consecutive units. It is a closed syncmer
if the smallest hash of its four inner unit pairs is that of its first or last pair. That depends on the k-mer's
own characters alone, so equal passages have equal anchors wherever they stand, and a change touches only the
anchors around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_UNITS = 5


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """The closed syncmers of a whole text: an array of their ``position`` (in units, from 0) and 32-bit ``hash``.

    A text of fewer than five units has one anchor, all its units; an empty or NULL text has none.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,4}"), F.lit(0))

    def closed(pairs: Column, i: Column) -> Column:
        inner = F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
        return F.least(F.get(pairs, i), F.get(pairs, i + 3)) <= inner

    def anchor(position: Column, *hashes: Column) -> Column:
        value = F.xxhash64(*hashes).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.struct(position.alias("position"), value.alias("hash"))

    def found(hashes: Column) -> Column:
        last = F.size(hashes) - KMER_UNITS
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        starts = with_value(pairs, lambda p: F.filter(F.sequence(F.lit(0), last), lambda i: closed(p, i)))
        kmers = F.transform(starts, lambda i: anchor(i, *(F.get(hashes, i + n) for n in range(KMER_UNITS))))
        short = F.filter(F.array(anchor(F.lit(0), hashes)), lambda _: F.size(hashes) > 0)
        return F.when(last >= 0, kmers).otherwise(short)

    return with_value(F.transform(units, lambda u: F.xxhash64(u)), found)


def fingerprint(text: Column) -> Column:
    """All anchors of a text, sorted, as 64-bit numbers: the hash in the upper half, the position in the lower."""
    return F.sort_array(F.transform(anchors(text), lambda a: F.shiftleft(a["hash"], 32) + a["position"]))


def as_text(prints: Column) -> Column:
    """A fingerprint written as one string: its numbers with spaces between; without anchors it is empty."""
    return F.array_join(prints.cast("array<string>"), " ")


def upper(x: Column) -> Column:
    return F.shiftright(x, 32)


def lower(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF))


def common_shift(a: Column, b: Column) -> Column:
    """How far anchors of ``b`` stand behind the same ones of ``a``: the distance that most of them have.

    Of an anchor that a text repeats, the first place counts. Without shared anchors it is 0.
    """

    def firsts(prints: Column, side: int) -> Column:
        """First places of anchors, with the text's side as the lowest bit."""
        new = F.filter(prints, lambda x, i: (i == 0) | (upper(x) != upper(F.get(prints, i - 1))))
        return F.transform(new, lambda x: x + lower(x) + F.lit(side))

    def distance(x: Column, y: Column) -> Column:
        apart = F.shiftright(lower(y), 1) - F.shiftright(lower(x), 1)
        return F.when(upper(x) == upper(y), F.when(x.bitwiseAND(F.lit(1)) == 0, apart).otherwise(-apart))

    def add(done: Column, x: Column) -> Column:
        run = F.when(x == done["last"], done["run"] + 1).otherwise(F.lit(1))
        best = F.when(run > done["most"], x).otherwise(done["best"])
        return F.struct(x.alias("last"), run.alias("run"), best.alias("best"), F.greatest(run, done["most"]).alias("most"))

    both = F.sort_array(F.concat(firsts(a, 0), firsts(b, 1)))
    found = with_value(both, lambda m: F.transform(m, lambda x, i: distance(x, F.get(m, i + 1))))
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("last"), F.lit(0).alias("run"), zero.alias("best"), F.lit(0).alias("most"))
    return F.aggregate(F.sort_array(F.filter(found, lambda x: x.isNotNull())), start, add, lambda done: done["best"])


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two fingerprinted texts have in common, from 0 to 1.

    Anchors count as common only where their positions agree up to one shift for the whole text, so passages in
    another order and text moved by an insertion in the middle don't. Two texts without words are alike.
    """

    def alike(x: Column, y: Column) -> Column:
        moved = with_value(common_shift(x, y), lambda shift: F.transform(x, lambda anchor: anchor + shift))
        return with_value(F.size(F.array_intersect(moved, y)), lambda n: n / (F.size(x) + F.size(y) - n))

    pair = F.array(F.struct(a.alias("a"), b.alias("b")))
    return F.when(a == b, F.lit(1.0)).otherwise(F.get(F.transform(pair, lambda p: alike(p["a"], p["b"])), F.lit(0)))
