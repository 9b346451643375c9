"""Byte-level BPE over a trie of distinct words.

The last token of a prefix's encoding depends only on that prefix, and a
sequence of tokens is the encoding of its text exactly if no merge crosses a
border between neighbours.  Words are visited in sorted order, which walks
their trie depth first, so the state of a shared prefix is computed once.  A
word's tokens are read off by going back from its end.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import whole_text
from .tokens import ID_TYPE, byte_symbols, text_blocks

# The byte-level split: contractions, words, numbers and signs with a leading space, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
IRREGULAR = regex.compile(r"\s\s|\x00")


class TrieEncoder:
    """Ids of texts by a byte-level BPE vocabulary in a tokenizers JSON file.

    ``known`` maps pieces of text to their ids; beyond ``max_known`` pieces only
    those of the current texts stay, which changes no result.
    """

    def __init__(self, path: str, max_known: int = 250_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        value = {c: b for b, c in enumerate(byte_symbols())}
        raw = lambda token: bytes(value[c] for c in token)
        self.vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in value for c in t)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocabulary = {t: i for t, i in self.vocabulary.items() if i not in self.specials.values()}
        self.longest = max(map(len, self.vocabulary))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        # Parts at a token's left and right edge, each with the rank of the merge that takes it up.
        never = len(pairs)
        self.left_edge = {i: [(i, never)] for t, i in self.vocabulary.items() if len(t) == 1}
        self.right_edge = {i: [(i, never)] for i in self.left_edge}
        for rank, (a, b) in enumerate(pairs):
            one, two = self.vocabulary[raw(a)], self.vocabulary[raw(b)]
            whole = self.vocabulary[raw(a) + raw(b)]
            self.rank[one, two] = rank
            if whole not in self.left_edge:
                self.left_edge[whole] = [(whole, never), (one, rank), *self.left_edge[one][1:]]
                self.right_edge[whole] = [(whole, never), (two, rank), *self.right_edge[two][1:]]
        self.apart: dict[tuple[int, int], bool] = {}
        self.max_known = max_known
        self.known: dict[str, bytes] = {}

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Merges happen in order of rank, and from the left at equal rank, so a
        pair across the border merges if its rank comes before the merges
        that take up its two parts.
        """
        if (known := self.apart.get((left, right))) is None:
            known = not any(
                (rank := self.rank.get((a, b))) is not None and rank < end_a and rank <= end_b
                for a, end_a in self.right_edge[left] for b, end_b in self.left_edge[right])
            if len(self.apart) > 4 * self.max_known:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Tokens of distinct words, by a depth-first walk of their trie."""
        vocabulary, apart, longest = self.vocabulary.get, self._apart, self.longest
        out, before = {}, b""
        last, begin = [-1], [0]  # by prefix length: the encoding's last token, and where it starts
        for word in sorted(words):
            depth, most = 0, min(len(word), len(before))
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1:], begin[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = vocabulary(word[start:end])
                    if token is not None and (not start or apart(last[start], token)):
                        last.append(token)
                        begin.append(start)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = begin[end]
            out[word] = tokens[::-1]
            before = word
        return out

    def _learn(self, pieces: set[str]) -> None:
        split = {piece: [w.encode() for w in PIECES.findall(piece)] for piece in pieces}
        tokens = self.encode_words(set().union(*split.values()))
        for piece, words in split.items():
            self.known[piece] = np.array([t for w in words for t in tokens[w]], dtype=ID_TYPE).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own: cuts before single spaces and around single line breaks."""
        if IRREGULAR.search(text):
            return PIECES.findall(text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        plain, special = [], {}
        for k, text in enumerate(texts):
            if any(s in text for s in self.specials):
                special[k] = regex.split("(" + "|".join(map(regex.escape, self.specials)) + ")", text)
            plain.append(self._pieces("" if k in special else text))
        parts = {p for run in special.values() for x in run if x not in self.specials for p in self._pieces(x)}
        new = parts.union(*plain)
        if len(self.known) + len(new) > self.max_known:
            self.known = {p: self.known[p] for p in new if p in self.known}
        self._learn(new.difference(self.known))
        known = self.known.__getitem__
        out = [b"".join(map(known, pieces)) for pieces in plain]
        for k, run in special.items():
            out[k] = b"".join(np.array([self.specials[x]], ID_TYPE).tobytes() if x in self.specials
                              else b"".join(map(known, self._pieces(x))) for x in run)
        return out


@functools.cache
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per worker process and file."""
    return TrieEncoder(path)


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id."""
    encoder = trie_encoder(path)
    table = {i: t for t, i in encoder.vocabulary.items()} | {i: s.encode() for s, i in encoder.specials.items()}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row; a null text counts as empty."""
    def encode(batches):
        encoder = trie_encoder(path)
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(encoder.encode(block.column(1).to_pylist()), pa.binary())], names=["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), whole_text(text).alias("text")).mapInArrow(
        encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_ids(ids: Column, path: str) -> Column:
    """The text of binary ``ids``; bytes that are no UTF-8 become replacement characters, null stays null."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        table = token_bytes(path).__getitem__
        return pa.array([None if x is None else b"".join(map(table, np.frombuffer(x, ID_TYPE).tolist())).decode(errors="replace")
                         for x in column.to_pylist()], pa.string())

    return decode(ids)
