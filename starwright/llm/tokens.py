"""Token ids of whole texts, by the files of public tokenizers."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.storage import texts

#: Words whose ids a Python worker remembers, and the longest of them in characters.
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 100
#: A control character that stands between words while they are learned.
MARK = "\x01"
#: Byte-level tokenizers spell a byte as its Latin-1 character if that is printable, else as one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = sorted(set(range(256)) - PRINTABLE)
SPELLED = [chr(b if b in PRINTABLE else 256 + OTHERS.index(b)) for b in range(256)]


class Encoder:
    """Encodes texts by a definition for the tokenizers library, one distinct word at a time.

    Such tokenizers never merge over the start of a word, so a text's ids are those of its words (each with the
    space before it) in order; nor do they merge letters with the punctuation after them. Words repeat, and
    remembering their ids saves most of the work. A text with white space beside white space is encoded whole,
    unless the tokenizer drops white space. So is one that spells a special token, which becomes that token.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS) -> None:
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.space = " " if self.ids(" ") else ""
        self.known: dict[str, bytes] = {}
        self.before = SPELLED[32] if self.space else ""
        self.tokenize = self.tokenizer.model.tokenize
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.ascii_lower = self.normalize("A") == "a"
        self.mark = np.frombuffer(self.ids(" " + MARK), "<u4")

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def learn_plain(self, words: list[str]) -> None:
        """Encode many words in one text, with a mark after each."""
        text = "".join(f" {w} {MARK}" for w in words)
        found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(found == self.mark[-1]) + 1
        data, starts = found.tobytes(), np.append(0, ends[:-1])
        cuts = zip(words, (4 * starts).tolist(), (4 * (ends - len(self.mark))).tolist(), strict=True)
        self.known.update((w, data[a:b]) for w, a, b in cuts)

    def word(self, word: str, after_space: bool) -> bytes | None:
        """The ids of letters with punctuation after them, straight from the model; None for anything else."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return None
        ids = self.known.get(letters) if after_space else None
        if ids is None:
            before = self.before if after_space else ""
            if letters.isascii():
                spelled = before + (letters.lower() if self.ascii_lower else letters)
            else:
                normal = self.normalize(letters)
                if not normal.isalpha():
                    return None
                spelled = before + "".join(map(SPELLED.__getitem__, normal.encode()))
            ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
            if after_space:
                self.known[letters] = ids
        return ids + self.ending(word[len(letters) :]) if len(letters) < len(word) else ids

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words as they stand after a space. The words met first are kept longest."""
        known, plain = self.known, []
        if len(known) > self.remembered:
            for w in list(islice(reversed(known), self.remembered // 2)):
                del known[w]
        for w in words.difference(known):
            if len(w) > REMEMBERED_LENGTH:
                continue
            if w.isascii() and w.isalpha():  # most words
                if w not in known:
                    spelled = self.before + (w.lower() if self.ascii_lower else w)
                    known[w] = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
                continue
            line, end, next_line = w.partition("\n")
            ids = self.word(line, True)
            if end and ids is not None:
                more = self.word(next_line, False)
                ids = None if more is None else ids + self.ending(end) + more
            if ids is not None:
                known[w] = ids
            elif w and not (w[0].isspace() or w[-1].isspace() or MARK in w):
                plain.append(w)
            elif not w and not self.space:
                known[w] = b""
        if plain:
            self.learn_plain(plain)

    @lru_cache(maxsize=10_000)
    def ending(self, text: str) -> bytes:
        return self.ids(text)

    def encode_all(self, batch: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if any(s in t for s in self.special for t in batch):
            return [self.ids(t) if any(s in t for s in self.special) else self.encode_all([t])[0] for t in batch]
        words = [t.split(" ") for t in batch]
        firsts = [self.ids(w.pop(0)) if self.space else b"" for w in words]
        self.learn(set().union(*words))
        return [self.joined(*x) for x in zip(batch, firsts, words)]

    def joined(self, text: str, first: bytes, words: list[str]) -> bytes:
        try:
            return first + b"".join(map(self.known.__getitem__, words))
        except KeyError:  # a word too long to remember, or white space beside white space
            return self.ids(text)


@lru_cache(maxsize=2)
def encoder(definition: str, remembered: int = REMEMBERED_WORDS) -> Encoder:
    return Encoder(definition, remembered)


def read_definition(tokenizer: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], tokenizer).read_text(encoding="utf-8")


def token_ids(
    docs: DataFrame,
    definition: str,
    end_id: int,
    piece_tokens: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered: int = REMEMBERED_WORDS,
) -> DataFrame:
    """``doc_id``, ``piece`` and ``ids`` of every whole text: its token ids, then ``end_id``, as little-endian
    unsigned 32-bit integers.

    With ``piece_tokens`` longer documents are cut into pieces of that many tokens, numbered from 0, the last one
    shorter. A NULL text counts as empty and has the end id alone. Workers remember the ids of ``remembered`` words.
    """
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(definition, remembered).encode_all
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, pieces, ids = [], [], []
                for row, found in enumerate(encode_all(part.column(1).to_pylist())):
                    found += end
                    step = 4 * piece_tokens if piece_tokens else len(found)
                    for number, begin in enumerate(range(0, len(found), step)):
                        rows.append(row)
                        pieces.append(number)
                        ids.append(found[begin : begin + step])
                columns = [part.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "ids"])
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, f"doc_id {id_type}, piece int, ids binary")
