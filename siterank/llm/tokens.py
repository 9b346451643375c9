"""Token ids of whole texts, with each distinct word encoded once per worker.

Tokenizers that drop white space never join characters across it, so a text's
ids are the ids of its space-separated pieces in order.  A worker keeps the
pieces it has seen and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import whole_text

ID_TYPE = np.dtype("<u4")
# Words of Latin letters with closing signs: their ids come from the BPE model alone.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
MARK = "\x01"  # stands between pieces sent together; pieces that hold it are sent alone


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Ids of texts by a tokenizer that never joins characters across white space.

    ``known`` maps a piece to its ids as little-endian unsigned 32-bit integers.
    Beyond ``max_known`` pieces only those of the current texts stay, which bounds
    memory and changes no result.
    """

    def __init__(self, path: str, max_known: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_known = max_known
        self.known: dict[str, bytes] = {}
        mark = self._ids(f"a {MARK} a")
        if len(mark) != 3 or mark[0] != mark[2]:
            raise ValueError(f"{path}: the tokenizer does not treat white space as a mere separator")
        self.mark = mark[1]
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))
        # Simple words may skip the normalizer and splitter only if these lower-case letters and map bytes.
        self.direct = all(self._word(w) == self._ids(w).tobytes() for w in ("Apple", "ÉTÉ", "naïveté", "straße", "Ñandú"))

    def _word(self, word: str) -> bytes:
        symbols = word.lower().encode().decode("latin-1").translate(self.symbols)
        return np.array([t.id for t in self.model.tokenize(symbols)], dtype=ID_TYPE).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE)

    def _learn(self, pieces: list[str]) -> None:
        plain, signs, words = [], {"": b""}, {}
        for p in pieces:
            if MARK in p:
                self.known[p] = self._ids(p).tobytes()
            elif self.direct and (simple := SIMPLE.fullmatch(p)):
                word, end = simple.groups()
                if end not in signs:
                    signs[end] = self._ids(end).tobytes()
                if word not in words:
                    words[word] = self._word(word)
                self.known[p] = words[word] + signs[end]
            else:
                plain.append(p)
        for k in range(0, len(plain), 2000):
            group = plain[k:k + 2000]
            ids = self._ids(f" {MARK} ".join(group) + f" {MARK}")
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, np.flatnonzero(ids == self.mark).tolist(), strict=True):
                self.known[piece] = raw[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split)
        if len(self.known) + len(new) > self.max_known:
            self.known = {p: self.known[p] for p in new if p in self.known}
        self._learn(list(new.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, path: str, end_id: int | None = None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every row: the whole text's token ids, then ``end_id`` if given.

    ``ids`` is binary, little-endian unsigned 32-bit.  A null text counts as
    empty and gives only the end id.  Repeated rows give repeated rows.
    """
    end = b"" if end_id is None else np.array([end_id], dtype=ID_TYPE).tobytes()

    def encode(batches):
        encoder = word_encoder(path)
        for block in text_blocks(batches, "text"):
            ids = [x + end for x in encoder.encode(block.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(ids, pa.binary())], names=["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)
