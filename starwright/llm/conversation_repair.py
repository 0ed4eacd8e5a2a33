"""Cheapest repair of conversations whose turns are lost, emptied, cut off, repeated or given to the wrong speaker.

A repaired conversation has at most one system turn, then user and assistant in turn, and ends with the assistant. The
edits that lead there are found as Knuth's lightest derivation: an item says which speaker was last after so many rows,
each edit deduces an item from another, and items are taken from an agenda by cost, then by the edits' letters, until
the goal is final. Both only grow along a derivation, so the first derivation of an item is its best.

Long conversations are worked on in blocks of turns. A block's lightest derivations from each possible last speaker are
edits of a larger kind, and the same agenda chooses among them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.storage import small_batches, stored

#: Turns that are worked on together.
BLOCK_TURNS = 512
#: Which initial may follow which; "" is the start of a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What a conversation may end with; "" means that nothing is left of it.
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}
#: Marks of rows that must go, and of truncated rows.
MUST_GO, CUT_OFF = "-", "+"
WHITE = string.whitespace

Edits = dict[str, list[tuple[str, int, str]]]
Item = tuple[int, str]


def lightest(steps: list[Edits], start: str, inserts: Edits) -> dict[Item, tuple[int, str, Item]]:
    """The lightest derivation of every item from the speaker ``start``: its cost, its edits and the item before it.

    An item is a number of steps done and the last speaker. Each step maps the last speaker to what may come next: the
    new last speaker, the cost and the letters of the edit. ``inserts`` can be done at any point.
    """
    agenda: list[tuple[int, str, Item, Item]] = [(0, "", (0, start), (0, start))]
    final: dict[Item, tuple[int, str, Item]] = {}
    while agenda:
        cost, audit, item, before = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit, before
        done, last = item
        following = [(done, e) for e in inserts.get(last, ())]
        if done < len(steps):
            following += [(done + 1, e) for e in steps[done].get(last, ())]
        for n, (speaker, more, letters) in following:
            if (n, speaker) not in final:
                heappush(agenda, (cost + more, audit + letters, (n, speaker), item))
    return final


def goal(final: dict[Item, tuple[int, str, Item]], steps: int) -> Item:
    """The cheaper one of the items that end a conversation."""
    return min(((steps, last) for last in ENDS if (steps, last) in final), key=lambda item: final[item][:2])


#: An empty turn of the user or the assistant costs 2.
INSERTS: Edits = {last: [(x, 2, "I") for x in follow if x in SPEAKERS] for last, follow in FOLLOWS.items()}


@lru_cache(maxsize=1000)
def row_edits(kind: str) -> Edits:
    """What can be done with a row, given its initial and mark: delete it for 3, keep it, or change its role for 2."""
    extra = int(CUT_OFF in kind)
    edits: Edits = {}
    for last, follow in FOLLOWS.items():
        edits[last] = [(last, 3, "D")]
        if MUST_GO not in kind:
            edits[last] += [(x, extra, "K") for x in follow if x == kind[0]]
            edits[last] += [(x, 2 + extra, "R") for x in follow if x in SPEAKERS]
    return edits


@lru_cache(maxsize=50_000)
def cheapest_repair(kinds: tuple[str, ...]) -> tuple[int, str]:
    """Cost and edits for a whole conversation. Many conversations have rows of the same kinds."""
    final = lightest([row_edits(k) for k in kinds], "", INSERTS)
    return final[goal(final, len(kinds))][:2]


def inspect(turns: list[dict]) -> tuple[str, ...]:
    """Each row's kind: its role's initial, and a mark and a letter for its first fault.

    The faults are b for blank, d for a role and text that an earlier row has, and t for a text without an end.
    """
    seen, kinds = set(), []
    for t in turns:
        text, key = t["text"].strip(WHITE), (t["role"], t["text"])
        fault = MUST_GO + "b" if not text else MUST_GO + "d" if t["repeated"] or key in seen else "" if text[-1] in ".!?" else CUT_OFF + "t"
        seen.add(key)
        kinds.append((t["role"][:1] or "?") + fault)
    return tuple(kinds)


def apply_edits(turns: list[dict], audit: str, last: str) -> list[str]:
    """The repaired turns as ``role:text``."""
    lines, rows = [], iter(turns)
    for edit in audit:
        row = next(rows) if edit != "I" else {"role": "", "text": ""}
        if edit == "D":
            continue
        role = row["role"]
        if edit != "K":
            role = SPEAKERS[next(x for x in FOLLOWS[last] if x in SPEAKERS)]
        last = role[0]
        lines.append(f"{role}:{row['text']}")
    return lines


def repaired_block(block: dict) -> dict:
    """A block's faults and its repair: the one chosen before, or the cheapest if the block is a whole conversation."""
    turns, kinds = block["turns"], inspect(block["turns"])
    cost, audit = (block["cost"], block["audit"]) if block["audit"] is not None else cheapest_repair(kinds)
    spoken = block["before"] + "".join(k[0] for k in kinds)
    known = {t["turn"] for t in turns} - {None}
    faults = [k[-1] for k in kinds if len(k) > 1]
    lines = apply_edits(turns, audit, block["last"])
    return {
        "first_turn": min(known, default=None),
        "last_turn": max(known, default=None),
        "turns": len(known),
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(spoken, spoken[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": "\n".join(lines) if lines else None,
    }


def block_options(block: dict) -> dict:
    """The lightest repairs of a block from and to every last speaker, and the initial of its last row."""
    kinds, options = inspect(block["turns"]), []
    for last in FOLLOWS:
        final = lightest([row_edits(k) for k in kinds], last, INSERTS)
        ends = [(n, *found[:2]) for (done, n), found in final.items() if done == len(kinds)]
        options += [{"last": last, "next": n, "cost": cost, "audit": audit} for n, cost, audit in ends]
    return {"ending": kinds[-1][0], "options": options}


def chosen_repairs(conversation: dict) -> dict:
    """For each block of a conversation, its part of the cheapest repair of the whole."""
    blocks, steps = conversation["blocks"], []
    for block in blocks:
        edits: Edits = {last: [] for last in FOLLOWS}
        for o in block["options"]:
            edits[o["last"]].append((o["next"], o["cost"], o["audit"]))
        steps.append(edits)
    final = lightest(steps, "", {})
    item, chosen = goal(final, len(steps)), []
    while item[0]:
        before = final[item][2]
        n, last = before
        _, cost, audit = next(e for e in steps[n][last] if e[0] == item[1])
        ending = blocks[n - 1]["ending"] if n else ""
        chosen.append({"block": blocks[n]["block"], "last": last, "before": ending, "cost": cost, "audit": audit})
        item = before
    return {"chosen": chosen}


def per_row(df: DataFrame, keys: int, schema: str, made: Callable[[dict], dict]) -> DataFrame:
    """The first ``keys`` columns of ``df``, and ``made(row)`` for each row."""
    small_batches(df.sparkSession)
    own, kept = StructType.fromDDL(schema), StructType(df.schema.fields[:keys])
    arrow = to_arrow_schema(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([made(row) for row in batch.to_pylist()], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:keys], *found.columns], batch.schema.names[:keys] + arrow.names)

    return df.mapInArrow(run, StructType(kept.fields + own.fields))


REPAIRED = (
    "first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired string"
)
OPTION = "last: string, next: string, cost: bigint, audit: string"
CHOICE = "block: bigint, last: string, before: string, cost: bigint, audit: string"
BLOCK = ["conv_id", "block"]


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows of each block in order."""
    turn = F.struct("turn", "role", "text", "repeated")
    return rows.groupBy(*BLOCK).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def with_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` of long conversations, with those marked whose role and text an earlier block has."""
    said = ["conv_id", "role", "text"]
    firsts = rows.groupBy(*said).agg(F.min("block").alias("first"), F.max("block").alias("final"))
    firsts = stored(firsts.where("first < final").select(*said, "first"), "repeated-turns")
    same = [rows[c].eqNullSafe(firsts[c]) for c in said]
    repeated = F.coalesce(F.col("block") > F.col("first"), F.lit(False))
    return rows.join(firsts, same, "left").select(*[rows[c] for c in rows.columns if c != "repeated"], repeated.alias("repeated"))


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame | None]:
    """Repairs conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a table of whole conversations, and one of the blocks of those that span more than ``block_turns`` turns
    (None if there are none). Both count the faults and have the cost, the edits' letters and the repaired turns, one
    ``role:text`` after the other with line breaks between (NULL if none is left).

    A conversation's rows are taken by turn, NULLs first, and those of one turn by role and text. A NULL role or text
    counts as one space, and rows without an id form one conversation. Other columns are left out.
    """
    block = F.greatest(F.floor(F.col("turn") / block_turns), F.lit(0).cast("long"))  # the first one has NULLs too
    words = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *words, block.alias("block"), F.lit(False).alias("repeated"))
    spans = rows.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("final"))
    long = stored(spans.where("first < final").select("conv_id"), "long-conversations")
    start = [F.lit("").alias("last"), F.lit("").alias("before"), F.lit(None).cast("long").alias("cost"), F.lit(None).cast("string").alias("audit")]
    if long.isEmpty():
        return per_row(in_blocks(rows).select("*", *start), 2, REPAIRED, repaired_block), None
    same = rows["conv_id"].eqNullSafe(long["conv_id"])
    whole = per_row(in_blocks(rows.join(long, same, "left_anti")).select("*", *start), 2, REPAIRED, repaired_block)
    blocks = stored(in_blocks(with_repeats(rows.join(long, same, "left_semi"))), "conversation-blocks")
    options = per_row(blocks, 2, f"ending string, options array<struct<{OPTION}>>", block_options)
    by_conversation = options.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ending", "options"))).alias("blocks"))
    chosen = per_row(by_conversation, 1, f"chosen array<struct<{CHOICE}>>", chosen_repairs)
    chosen = chosen.select(F.col("conv_id").alias("of"), F.inline("chosen")).withColumnRenamed("block", "number")
    both = blocks.join(chosen, blocks["conv_id"].eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return whole, per_row(both.drop("of", "number"), 2, REPAIRED, repaired_block)


def digests(blocks: DataFrame) -> DataFrame:
    """The SHA-256 of each long conversation's repaired turns. Its blocks pass one task in order, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(key, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["of", "sha256"])

        key = digest = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != key:
                    if digest is not None:
                        yield made(key, digest)
                    key, digest, between = conv_id, sha256(), b""
                if text is not None:
                    digest.update(between + text.encode())
                    between = b"\n"
        if digest is not None:
            yield made(key, digest)

    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").select("conv_id", "repaired")
    return ordered.mapInArrow(run, f"of {blocks.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(whole: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Per conversation its faults, the cost and edits of its repair, and a checksum of the repaired turns."""
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0).cast("long"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id", gaps.alias("gaps"), *counts, "audit", "repaired_sha256"]
    report = whole.withColumn("repaired_sha256", F.sha2(F.coalesce("repaired", F.lit("")), 256)).select(*columns)
    if blocks is None:
        return report
    blocks = stored(blocks, "repaired-blocks")
    audits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "audit"))), lambda b: b["audit"]), "")
    sums = [F.sum(c).alias(c) for c in ("turns", *counts)]
    joined = blocks.groupBy("conv_id").agg(F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"), audits.alias("audit"), *sums)
    found = digests(blocks)
    joined = joined.join(found, joined["conv_id"].eqNullSafe(found["of"])).withColumnRenamed("sha256", "repaired_sha256")
    return report.unionByName(joined.select(*columns))
