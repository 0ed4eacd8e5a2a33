"""Repairs of made-up conversations against trying all edits, in one piece and in blocks."""

import re
from functools import lru_cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.conversation_repair import inspect, repair, repair_report, repaired_block

SCHEMA = "conv_id long, turn long, role string, text string, block string, lang string"


def expected(rows):
    """Faults and cheapest repair by trying every edit at every place. ``rows`` are (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults = []
    for n, (_, role, text) in enumerate(rows):
        seen = any((role, text) == r[1:] for r in rows[:n])
        end = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("b" if not end else "d" if seen else "" if end in ".!?" else "t")

    @lru_cache(None)
    def best(n, out, inserted=0):
        """The cheapest (cost, letters, turns) for the rows from n on, after the initials ``out`` (the last two) and so
        many empty turns."""
        found = []
        if n == len(rows) and out in ("", "ua"):
            found.append((0, "", ()))

        def go(cost, letter, m, line, initial, inserted=0):
            if initial is not None and (out[-1:], initial) not in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                return
            after = out if initial is None else (out + initial)[-2:]
            rest = best(m, after, inserted)
            if rest:
                found.append((cost + rest[0], letter + rest[1], (line, *rest[2]) if line else rest[2]))

        if n < len(rows):
            _, role, text = rows[n]
            go(3, "D", n + 1, None, None)
            if faults[n] in ("", "t"):
                more = faults[n] == "t"
                go(more, "K", n + 1, f"{role}:{text}", role[:1])
                for new in ("user", "assistant"):
                    go(2 + more, "R", n + 1, f"{new}:{text}", new[0])
        if inserted < 2:  # more in a row never help
            new = "assistant" if out[-1:] == "u" else "user"
            go(2, "I", n, f"{new}:", new[0], inserted + 1)
        return min(found, default=None)

    cost, audit, lines = best(0, "")
    turns = {t for t, *_ in rows} - {None}
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


ROLES, TEXTS = ["system", "user", "assistant", "tool", None], ["One.", "Two!", "Three", "", " \n", None]
TURN = st.tuples(st.none() | st.integers(0, 9), st.sampled_from(ROLES), st.sampled_from(TEXTS))


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, min_size=1, max_size=9))
def test_the_cheapest_edits_are_found(rows):
    ordered = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = [{"turn": t, "role": r, "text": x, "repeated": False} for t, r, x in ordered]
    found = repaired_block({"turns": turns, "before": "", "last": "", "cost": None, "audit": None})
    want = expected(rows)
    assert (found["blank"], found["duplicate"], found["truncated"], found["illegal"], found["cost"], found["audit"]) == want[1:7]
    assert sha256((found["repaired"] or "").encode()).hexdigest() == want[7]


def test_blocks_of_long_conversations_are_repaired_like_whole_ones(spark):
    rows = []
    for conv in range(12):
        for turn in range(6 + conv):
            n = conv * 7 + turn * turn
            rows.append((conv if conv else None, None if n % 13 == 0 else turn, ROLES[n % 3 + (n % 11 == 0)], f"Text {n % 9}" + ".!? "[n % 4]))
    rows += rows[5:30:4]
    table = spark.createDataFrame([(*r, "x", "en") for r in rows], SCHEMA)
    whole, none = repair(table)
    assert none is None
    want = sorted((tuple(r) for r in repair_report(whole, None).collect()), key=repr)
    parts = repair(table, block_turns=4)
    assert parts[1].count() > 12
    assert sorted((tuple(r) for r in repair_report(*parts).collect()), key=repr) == want
    assert len(want) == 12


def test_an_empty_table_has_no_conversations(spark):
    assert repair_report(*repair(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("text, kind", [("Yes. \n", "u"), ("Yes", "u+t"), (" ", "u-b"), ("\xa0", "u+t"), ("…", "u+t")])
def test_faults_of_a_single_turn(text, kind):
    assert inspect([{"role": "user", "text": text, "repeated": False}]) == (kind,)
