"""Token ids, token files and packing against the tokenizers library itself and exact round trips."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm.packing import OpenBins, pack_documents
from starwright.llm.token_files import canonical_codes, code_lengths, decode, encode, read_token_files, write_token_files
from starwright.llm.storage import new_folder
from starwright.llm.tokens import encoder, read_definition, token_ids

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ODD = ["", " ", "a  b", "a \nb", "end. \n", "don't can't!! x's", "é é ΑΣ. Σ İ", "a\x01b", "日本 語。12ab", "<|endoftext|> x", "a <|endoftext|>b<|startoftext|>", "<|ENDOFTEXT|> <|end", "x" * 300 + " y"]


def whole(file, text):
    tokenizer = Tokenizer.from_str(read_definition(file))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


@pytest.mark.parametrize("file", FILES)
def test_word_by_word_encoding_equals_that_of_whole_texts(file):
    found = encoder(read_definition(file)).encode_all(ODD)
    assert found == [whole(file, t).tobytes() for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["the", " ", "\n", "  ", ".", "é", "Ñandú", "12", "'s", "\t", "!?", "\u0301"]), max_size=12))
def test_any_mix_of_words_and_space_encodes_as_a_whole(parts):
    text = "".join(parts)
    for file in FILES:
        assert encoder(read_definition(file)).encode_all([text])[0] == whole(file, text).tobytes()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), max_size=30), min_size=1, max_size=8), st.integers(6, 9))
def test_huffman_codes_round_trip_within_the_length_limit(docs, longest):
    tokens, sizes = np.array(sum(docs, []), np.int64), np.array([len(d) for d in docs])
    counts = np.bincount(tokens, minlength=41) ** 3
    lengths = code_lengths(counts, longest)
    assert lengths.max() <= longest and (0.5 ** lengths[lengths > 0]).sum() <= 1
    codes = canonical_codes(lengths)
    data, ends, _ = encode(tokens, sizes, lengths, codes)
    starts = 8 * np.append(0, ends[:-1])
    assert decode(data, starts, sizes, lengths, codes).tolist() == tokens.tolist()


def test_code_lengths_are_optimal_when_unlimited():
    # Fibonacci counts need the longest codes: 1, 2, 3, 4 and 4 bits.
    assert sorted(code_lengths(np.array([1, 1, 2, 3, 5]), 16)) == [1, 2, 3, 4, 4]
    assert max(code_lengths(np.array([1, 1, 2, 3, 5]), 3)) == 3


def test_token_files_give_back_every_document_in_order(spark, table, odd_rows):
    path = new_folder(spark, "token-files")
    write_token_files(token_ids(table(odd_rows), read_definition(FILES[0]), end_id=2), path)
    rows = read_token_files(spark, path).collect()
    want = sorted((i is not None, i or 0, whole(FILES[0], t).tobytes() + b"\2\0\0\0") for i, t in odd_rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in rows) == want
    rows.sort(key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == [None, *sorted(i for i in ids if i)]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_token_files_of_an_empty_table(spark, table):
    path = new_folder(spark, "token-files")
    write_token_files(token_ids(table([]), read_definition(FILES[0]), end_id=2), path)
    assert read_token_files(spark, path).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_the_tightest_open_bin_is_chosen(sizes):
    bins, left = OpenBins(20), []
    for size in sorted(sizes, reverse=True):
        room = min((x for x in left if x >= size), default=None)
        chosen, offset = bins.place(size)
        if room is None:
            assert chosen == len(left) and offset == 0
            left.append(20 - size)
        else:
            assert left[chosen] == room and offset == 20 - room
            left[chosen] -= size


def test_packed_pieces_hold_all_tokens_without_gaps(table, odd_rows):
    definition = read_definition(FILES[1])
    rows = pack_documents(table(odd_rows), definition, capacity=64).collect()
    sequences, docs = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
        docs.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 64
    for i in (1, 2, 3, 4, None, 7):
        text = next(t for j, t in odd_rows if j == i)
        assert crc32(b"".join(x for _, x in sorted(docs[i]))) == crc32(whole(FILES[1], text).tobytes() + bytes(4))
    assert pack_documents(table([]), definition).count() == 0
