"""BPE encoding of whole texts by a trie of their distinct words, and decoding.

For tokenizers that drop white space and mark the end of each word. The last token of a BPE encoding follows from
the word read so far: it is the one vocabulary entry ending there that keeps its border to the last token before
it. So every node of a trie of words has one last token, found from those of its ancestors, and words that start
alike share the work of their common start.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starwright.llm.storage import small_batches, texts
from starwright.llm.tokens import SPELLED, read_definition

#: Chunks of text between spaces whose ids a Python worker remembers.
REMEMBERED = 500_000
#: Texts whose new words go through one trie.
TOGETHER = 1000
#: Below this character text is in its normal form, and every library tells letters and digits apart alike.
PLAIN_END = "\u0250"


class Merges:
    """The merge rules of a BPE model: which tokens exist, and which may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], end: str) -> None:
        self.end = end
        self.rank = {(a, b): n for n, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.borders: dict[int, bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        whole = {t for t in vocabulary if t not in self.parts}
        for (a, b), n in self.rank.items():
            if a in whole and b in whole and self.keeps_border(a, b, n):
                whole.add(a + b)
        self.whole = {t: vocabulary[t] for t in whole}
        self.spelled = {i: t for t, i in vocabulary.items()}
        self.longest = max(map(self.length, whole))

    def length(self, token: str) -> int:
        """Characters that a token stands for."""
        return len(token) - len(self.end) if token.endswith(self.end) and token != self.end else len(token)

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at the left (0) or right (1) edge of a token while it is built, each with the rank of the merge
        that ends it."""
        if (token, side) not in self.edges:
            found, until = [], math.inf
            part = token
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                until = self.rank[self.parts[part]]
                part = self.parts[part][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def keeps_border(self, left: str, right: str, before: float = math.inf) -> bool:
        """Whether no merge of a rank under ``before`` joins the end of one token with the start of the next.

        Of equal merges that overlap, the left one is done first.
        """
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                n = self.rank.get((a, b), math.inf)
                if n < a_until and n <= b_until and n < before:
                    return False
        return True

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of distinct words, each spelled in the vocabulary's characters."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word[:-1]:
                node = node.setdefault(letter, {})
            node[word[-1] + self.end] = word
        found: dict[str, list[int]] = {}
        last, starts = [0], [0]  # by depth on the way to the current node: its last token and where that starts
        waiting = [(1, edge, child) for edge, child in trie.items()]
        while waiting:
            depth, path, child = waiting.pop()
            start, token = self.last_token(path, last, depth)
            last[depth:], starts[depth:] = (token,), (start,)
            if isinstance(child, dict):
                waiting += [(depth + 1, path + edge, c) for edge, c in child.items()]
                continue
            ids = [token]
            while start:
                ids.append(last[start])
                start = starts[start]
            found[child] = ids[::-1]
        return found

    def last_token(self, path: str, last: list[int], depth: int) -> tuple[int, int]:
        """Where the last token of a path of ``depth`` letters starts, and its id."""
        whole, borders = self.whole, self.borders
        for start in range(depth - 1, max(-1, depth - 1 - self.longest), -1):
            token = whole.get(path[start:])
            if token is not None:
                if not start:
                    return 0, token
                pair = last[start] << 32 | token
                fits = borders.get(pair)
                if fits is None:
                    fits = borders[pair] = self.keeps_border(self.spelled[last[start]], path[start:])
                if fits:
                    return start, token
        raise ValueError(f"the vocabulary has no token for the end of {path!r}")


class TrieEncoder:
    """Encodes texts as the tokenizers library does by the same definition.

    Chunks between spaces repeat, so their ids are remembered; only new chunks are cut into words, and all new words of
    a batch go through one trie. Special tokens that a text spells keep their own ids, as in the library.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED) -> None:
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        model = settings["model"]
        if not model["end_of_word_suffix"]:
            raise ValueError("this encoder needs a tokenizer that marks the ends of words")
        library = Tokenizer.from_str(definition)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges = Merges(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"])
        self.special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in settings["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.remembered, self.known = remembered, {"": b""}

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk, spelled in the vocabulary's characters."""
        if max(chunk, default="") < PLAIN_END:
            return [w if w.isascii() and w.isprintable() else "".join(map(SPELLED.__getitem__, w.encode())) for w in self.pattern.findall(chunk.lower())]
        return [w for w, _ in self.cut(self.normalize(chunk))]

    def learn(self, chunks: set[str]) -> None:
        known = self.known
        new = {c: self.words(c) for c in chunks if c not in known}
        if len(known) + len(new) > self.remembered:
            # Frequent chunks were met first.
            kept = {*islice(known, self.remembered // 2), *chunks}
            for c in [c for c in known if c not in kept]:
                del known[c]
        ids = self.merges.encode(set(chain.from_iterable(new.values())))
        spelled = {w: array("i", i).tobytes() for w, i in ids.items()}
        known.update((c, b"".join(map(spelled.__getitem__, words))) for c, words in new.items())

    def encode_all(self, batch: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        cut = [self.specials.split(t) if "<" in t else [t] for t in batch]
        parts = [[p.replace("\n", " ").split(" ") if n % 2 == 0 else [p] for n, p in enumerate(c)] for c in cut]
        self.learn({c for text in parts for p in text[::2] for c in p})
        known = self.known
        return [
            b"".join(self.special[p[0]] if n % 2 else b"".join(map(known.__getitem__, p)) for n, p in enumerate(text))
            for text in parts
        ]


@lru_cache(maxsize=2)
def trie_encoder(definition: str) -> TrieEncoder:
    return TrieEncoder(definition)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (an array of ints) of every whole text.

    A NULL or empty text has no ids. Repeated rows and rows without an id are encoded like others; other columns are
    left out. The definition's truncation and padding are not applied.
    """
    source = texts(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                found = encoder.encode_all(part.column(1).to_pylist())
                ids = lists(pa.array(np.frombuffer(b"".join(found), "<i4")), np.array([len(f) // 4 for f in found], np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, f"doc_id {id_type}, ids array<int>")


@lru_cache(maxsize=2)
def spellings(definition: str) -> pa.Array:
    """Every id's token, as the vocabulary spells it."""
    settings = json.loads(definition)
    if settings["decoder"]:
        raise ValueError("only tokenizers without a decoder of their own can be decoded here")
    spelled = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return pa.array([spelled.get(i) for i in range(max(spelled) + 1)])


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (with an array column ``ids``) and ``decoded``, the tokens' spellings with spaces between them.

    That is how the library decodes for a definition without a decoder, special tokens included. No ids (NULL too)
    give an empty text.
    """
    small_batches(encoded.sparkSession)
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(definition)
        for batch in batches:
            ids = batch.column(at)
            words = lists(spelled.take(ids.flatten()), pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(words, " ")], schema.names)
            pa.default_memory_pool().release_unused()

    return encoded.mapInArrow(run, schema)


def run_word_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    definition = read_definition("word_bpe_49k.json")
    found = decode(encode(docs, definition), definition)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
