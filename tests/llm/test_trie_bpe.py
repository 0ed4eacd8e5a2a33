"""Trie encoding against the tokenizers library itself, and against plain merging by rank."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm.tokens import read_definition
from starwright.llm.trie_bpe import Merges, TrieEncoder, decode, encode

FILE = "word_bpe_49k.json"
ODD = [
    "", " ", "a  b", "a \nb", "end. \n", "don't can't!! x's", "é é ΑΣ. Σ İ", "a\x01b", "日本 語。12ab", "x" * 3000 + " y",
    "<|endoftext|> x a<|startoftext|>b <| |>", "\x1c\x1d a\x1fb\xa0c d", "é ́", "٣٤ x½²", "ſ ŉ ǅ", "\x00 \x7f~",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_definition(FILE))


@pytest.fixture(scope="module")
def own():
    return TrieEncoder(read_definition(FILE), remembered=50)


def test_odd_texts_get_the_ids_of_the_library(library, own):
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<i4").tobytes() for t in ODD]
    assert own.encode_all(ODD) == want
    assert own.encode_all(ODD[::-1]) == want[::-1]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40) | st.text("aeinstrhl' é.", max_size=40))
def test_any_text_gets_the_ids_of_the_library(library, own, text):
    assert np.frombuffer(own.encode_all([text])[0], "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def merged(word, rank):
    """A word's tokens by doing the leftmost merge of the lowest rank until none is left."""
    parts = [*word[:-1], word[-1] + "."]
    while found := [(rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank]:
        i = min(found)[1]
        parts[i : i + 2] = ["".join(parts[i : i + 2])]
    return parts


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_last_tokens_agree_with_merging_by_rank(data):
    # Rules over two letters, each joining tokens that earlier rules have made: many borders depend on their order.
    tokens, rules = ["a", "b", "a.", "b."], []
    for _ in range(data.draw(st.integers(0, 9))):
        pair = data.draw(st.sampled_from([(x, y) for x in tokens if x[-1] != "." for y in tokens if x + y not in tokens]))
        rules.append(pair)
        tokens.append("".join(pair))
    merges = Merges({t: n for n, t in enumerate(tokens)}, rules, ".")
    words = data.draw(st.sets(st.text("ab", min_size=1, max_size=12), max_size=10))
    rank = {pair: n for n, pair in enumerate(rules)}
    assert {w: [tokens[i] for i in ids] for w, ids in merges.encode(words).items()} == {w: merged(w, rank) for w in words}


def test_whole_tables_are_encoded_and_decoded(table, odd_rows, library):
    definition = read_definition(FILE)
    rows = odd_rows + [(100 + n, t) for n, t in enumerate(ODD)]
    found = decode(encode(table(rows), definition), definition).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    key = repr
    assert sorted(((r.doc_id, r.ids) for r in found), key=key) == sorted(want, key=key)
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in found)
    assert decode(encode(table([]), definition), definition).count() == 0
