"""Periodic runs against a search that compares every word with the one a period later."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import periodic_runs
from starwright.llm.periodic_runs import Grammar, runs_of_all, sequence


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [x == y for x, y in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted([s, e, p] for (s, e), p in found.items())


@st.composite
def repetitive(draw):
    """Words of a few kinds, with stretches that repeat, also within one another."""
    words = draw(st.lists(st.integers(0, 3), max_size=12))
    for _ in range(draw(st.integers(0, 4))):
        a = draw(st.integers(0, len(words)))
        part = words[a : a + draw(st.integers(1, 9))] * draw(st.integers(1, 12))
        words = words[:a] + part[: draw(st.integers(0, 90))] + words[a:]
    return words


@settings(max_examples=400, deadline=None)
@given(st.lists(repetitive(), min_size=1, max_size=5))
def test_runs_equal_those_of_a_plain_search(docs):
    found = runs_of_all([np.array(d, np.int64) for d in docs], 4)
    assert [sorted(found[i].tolist()) if i in found else [] for i in range(len(docs))] == [plain_runs(d) for d in docs]


@settings(max_examples=200, deadline=None)
@given(repetitive(), st.data())
def test_the_grammar_knows_how_far_two_places_agree(words, data):
    whole, _ = sequence([np.array(words, np.int64)], 4)
    a, b = sorted(data.draw(st.integers(1, len(whole) - 1)) for _ in range(2))
    if a == b:
        return
    grammar, text = Grammar(whole), whole.tolist()
    after = next(n for n in range(len(text)) if text[a + n] != text[b + n])
    before = next(n for n in range(len(text)) if text[a - 1 - n] != text[b - 1 - n])
    places = np.array([a]), np.array([b])
    assert (grammar.agreement(*places, 1)[0], grammar.agreement(*places, -1)[0]) == (after, before)


def test_small_slices_find_the_same_runs(monkeypatch):
    docs = [np.array(([1, 2, 3, 1] * 40 + [0] * 100) * 4, np.int64)]
    whole = runs_of_all(docs, 4)[0].tolist()
    monkeypatch.setattr(periodic_runs, "SLICE", 7)
    assert runs_of_all(docs, 4)[0].tolist() == whole == sorted(plain_runs(docs[0].tolist()), key=lambda r: (r[0], r[2]))


def test_odd_rows_and_the_collapsed_text(table, odd_rows):
    # Made up for the test: a line that a faulty page repeats.
    rows = odd_rows + [(8, "start " + "buy it now \n" * 9 + "buy end"), (9, "é " * 24), (10, "é " * 23)]
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(table(rows)).collect()}
    assert [tuple(r) for r in found[8].runs] == [(1, 28, 3)] and found[8].collapsed == "start buy it now end"
    assert [tuple(r) for r in found[9].runs] == [(0, 24, 1)] and found[9].collapsed == "é"
    assert all(found[i].runs == [] for i in (1, 2, 3, 4, 5, None, 7, 10))
    assert found[2].collapsed == found[3].collapsed == found[7].collapsed == ""
    assert found[4].collapsed == odd_rows[3][1]
    assert periodic_runs.periodic_runs(table(rows)).count() == len(rows)
    assert periodic_runs.periodic_runs(table([])).count() == 0


def test_the_report_names_the_run_that_repeats_most(table):
    text = "a b c d " * 6 + "x " + "e f " * 12 + "y " + "g h " * 12
    row = periodic_runs.runs_report(periodic_runs.periodic_runs(table([(1, text), (2, None)]))).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 25, 24, 2, 12_000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
