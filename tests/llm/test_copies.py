"""Near-duplicates, repeated passages and benchmark passages against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starwright.llm.chunk_dedup import chunk_ends, remove_repeats
from starwright.llm.components import connected_components
from starwright.llm.decontamination import ItemIndex, drop_contaminated, find_benchmark, shingles_of, similarity, words_of
from starwright.llm.simhash import cells, close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def groups(nodes, links):
    """The smallest member reachable from each node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (2, 1), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({x for p in links for x in p}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_within_two_bits_is_found(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in list(values) for k in (1, 2, 3, 4)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    want = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {(r.a, r.b) for r in found.collect()} == want and len(want) >= 80


def test_grid_cells_are_never_sent_whole_to_every_executor(spark):
    pairs = close_fingerprints(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long"))
    assert sorted(map(tuple, pairs.collect())) == [(1, 3), (1, 1 << 40)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=2))
def test_fingerprints_within_two_bits_share_a_cell(value, bits):
    other = value ^ sum(1 << b for b in bits)
    a, b = (set(cells(np.array([v], np.uint64).view(np.int64))[1].tolist()) for v in (value, other))
    assert a & b


def test_near_duplicates_of_odd_rows(table, odd_rows):
    rows = [*odd_rows, (20, prose(1, 300)), (21, prose(1, 300).upper()), (22, prose(2, 300))]
    found = near_duplicates(table(rows)).collect()
    assert len(found) == len(rows)
    prints = [(r.doc_id, r.fingerprint) for r in found]
    assert sorted(map(str, prints)) == sorted(str((i, fingerprint(t or "", 3, 42))) for i, t in rows)
    named = {r.doc_id: r.component_id for r in found}
    assert (named[21], named[22], named[5], named[3], named[7], named[2]) == (20, 22, 4, 2, 2, 2)
    kept = [r.doc_id for r in drop_near_duplicates(table(rows)).collect()]
    assert sorted(i or 0 for i in kept) == [0, 1, 2, 4, 20, 22]
    assert near_duplicates(table([])).count() == 0


def test_an_insertion_moves_chunks_without_changing_them():
    text = prose(3, 400).encode()
    moved = b"new words first " + text

    def parts(data):
        ends = chunk_ends(data)
        return {data[a:b] for a, b in zip([0, *ends], ends)}

    assert len(parts(text) & parts(moved)) >= len(parts(text)) - 3
    japanese = ("これは長い文章です。" * 30).encode()
    assert all(japanese[:e].decode() for e in chunk_ends(japanese)) and chunk_ends(b"") == []


def test_a_repeated_passage_stays_in_the_first_document_only(table, odd_rows):
    passages = [prose(100 + i, 60) for i in range(20)]
    rows = [(10 + 100 * k + i, f"{prose(1000 * k + i, 80)} {p} {prose(50_000 * k + i, 80)}") for k in (1, 2) for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in remove_repeats(table([*rows, *odd_rows])).collect()}
    texts = dict(rows)
    for i, p in enumerate(passages):
        assert found[110 + i].text == texts[110 + i] and found[110 + i].removed_spans is None
        left, words = found[210 + i].text, p.split()
        assert not any(" ".join(words[a : a + 45]) in left for a in range(16))
        assert left.startswith(prose(2000 + i, 80)[:300]) and left.endswith(prose(100_000 + i, 80)[-300:])
    assert found[4].text == dict(odd_rows[:5])[4] and len(found[5].text) < 200
    assert found[2].text is None and found[3].text == "" and found[None].text == "no id here"
    assert remove_repeats(table([])).count() == 0


@pytest.fixture(scope="module")
def items(spark):
    rows = [(i, prose(500 + i, 12 + 3 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "two words")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_benchmark_items_are_found_wherever_they_stand(table, odd_rows, items):
    texts = {r.item_id: r.text for r in items.collect()}
    rows = [(100 + i, f"{prose(i, 50)} {texts[i].upper()}!! {prose(70 + i, 40)}") for i in range(12)]
    changed = texts[11].split()
    changed[0] = "other"
    half = " ".join(texts[11].split()[:20])
    rows += [(200, " ".join(changed)), (201, half), (202, prose(9999, 500)), (203, f"{texts[3]} {texts[4]} {texts[3]}")]
    found = {(r.doc_id, r.item_id): r for r in find_benchmark(table([*rows, *odd_rows]), items).collect()}
    assert set(found) == {(100 + i, i) for i in range(12)} | {(200, 11), (203, 3), (203, 4)}
    assert all(found[100 + i, i].first_word == 50 and found[100 + i, i].similarity == 1 for i in range(12))
    assert 0.8 <= found[200, 11].similarity < 1 and found[203, 3].first_word == 0
    kept = drop_contaminated(table([*rows, *odd_rows]), items)
    assert kept.count() == 2 + len(odd_rows) and kept.columns == table([]).columns
    assert find_benchmark(table(rows), items.limit(0)).count() == 0 == find_benchmark(table([]), items).count()


def test_changed_benchmark_items_are_found_as_by_brute_force(spark, table):
    rng = random.Random(4)
    items = {i: prose(3000 + i, 30 + i % 30).split() for i in range(60)}
    rows = []
    for i, words in items.items():
        cut, inside = len(words) - rng.randint(1, len(words) // 9), list(words)
        inside[rng.randrange(len(words))] = "other"
        rows += [(100 + i, [*words[:cut], *prose(4000 + i, 12).split()]), (200 + i, [*prose(5000 + i, 6).split(), *inside])]
        rows.append((300 + i, [*words[:cut], *["same"] * 12]))
    want = set()
    for doc, text in rows:
        for item, words in items.items():
            size, goal = len(words), shingles_of(words_of(" ".join(words)))
            windows = [words_of(" ".join(text[a : a + size])) for a in range(len(text) - size + 1)]
            if any(similarity(shingles_of(w), goal) >= 0.8 for w in windows):
                want.add((doc, item))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = find_benchmark(table([(i, " ".join(t)) for i, t in rows]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 120


def test_long_and_repetitive_benchmark_items_are_found_as_by_brute_force():
    rng = random.Random(5)
    for n in range(120):
        size = rng.choice([10, 15, 25, 60, 150, 300, 500])
        item = prose(6000 + n, size).split()
        if n % 3 == 0:
            item[size // 2 :] = (item[:3] * size)[: size - size // 2]
        copy = item[: size - rng.randint(0, size // 8)]
        if n % 2:
            copy[rng.randrange(len(copy))] = "other"
        text = [*prose(7000 + n, 8).split(), *copy, *["same"] * size]
        index, goal = ItemIndex([(n, " ".join(item))]), shingles_of(words_of(" ".join(item)))
        windows = [similarity(shingles_of(words_of(" ".join(text[a : a + size]))), goal) for a in range(len(text) - size + 1)]
        found = index.search(" ".join(text), 0.8)
        assert bool(found) == (max(windows) >= 0.8)
        assert not found or found[0][:2] == (max(windows), windows.index(max(windows)))


def test_a_document_shorter_than_a_benchmark_item_is_compared_as_a_whole(table, items):
    words = next(r.text for r in items.collect() if r.item_id == 11).split()
    rows = [(1, " ".join(words[:-1])), (2, " ".join(words[1:])), (3, " ".join(words[:3] + words[4:])), (4, " ".join(words[:20]))]
    found = {r.doc_id: r for r in find_benchmark(table(rows), items).collect()}
    assert set(found) == {1, 2, 3} and {r.item_id for r in found.values()} == {11}
    assert all((r.first_word, r.n_words) == (0, len(words) - 1) for r in found.values())
    assert [r.doc_id for r in drop_contaminated(table(rows), items).collect()] == [4]
