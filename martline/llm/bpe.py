"""Byte-pair encoding and decoding with a tokenizer's own vocabulary and merges.

A word starts as a doubly linked list of single-character symbols. A priority queue
holds every adjacent pair that has a merge rank; the lowest rank (leftmost first) is
merged, its new neighbours are queued, and entries whose symbols have changed since are
skipped. Words are encoded once per Python worker and remembered in a bounded table.
"""

from __future__ import annotations

import json
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martline.llm.staging import extended, with_arrays

#: Bytes of remembered words, and characters of the longest of them.
REMEMBERED_BYTES, REMEMBERED_CHARS = 1 << 26, 64
#: Python's str.split treats these as white space, the vocabularies' patterns do not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordTable(dict):
    """Ids of short words as packed integers; it starts anew when it holds ``REMEMBERED_BYTES``."""

    held = 0

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= REMEMBERED_CHARS:
            # A dictionary's entry, a string and a bytes object, besides what they hold.
            self.held += 200 + 2 * len(word) + len(ids)
            if self.held > REMEMBERED_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes and decodes with a lower-casing, word-wise BPE vocabulary file.

    ``definition`` is the text of a tokenizer JSON file whose normalizer composes (NFC)
    and lower-cases, whose pattern keeps no white space, and whose words end in a suffix.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or spec["decoder"] is not None:
            raise ValueError("this vocabulary file normalizes, splits or decodes in another way")
        vocab = model["vocab"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.suffix = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + self.suffix] for s in symbols]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.strings = {i: s for s, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.known = WordTable()

    def merge(self, word: str) -> bytes:
        """Ids of one word that the pattern has cut out, as packed 32-bit integers."""
        data = word.encode("utf-8", "surrogatepass")
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        end = len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        merges = self.merges
        queue = [(found[0], at, found[1], *pair) for at, pair in enumerate(pairwise(ids)) if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            _, at, new, left, right = heappop(queue)
            follower = after[at]
            if ids[at] != left or follower >= end or ids[follower] != right:
                continue
            ids[at], ids[follower] = new, -1
            after[at] = beyond = after[follower]
            if beyond < end:
                before[beyond] = at
                if found := merges.get((new, ids[beyond])):
                    heappush(queue, (found[0], at, found[1], new, ids[beyond]))
            if (previous := before[at]) >= 0 and (found := merges.get((ids[previous], new))):
                heappush(queue, (found[0], previous, found[1], ids[previous], new))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a stretch without white space, as packed 32-bit integers."""
        known = self.known
        packed = [known.get(word) or known.keep(word, self.merge(word)) for word in self.pattern.findall(chunk)]
        return known.keep(chunk, b"".join(packed))

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        known, chunk = self.known.get, self._chunk
        return b"".join([known(c) or chunk(c) for c in chunks])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as packed little-endian 32-bit integers."""
        if not text:
            return b""
        if not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.special_pattern.split(text))

    def decode(self, ids: list[int]) -> str:
        """The ids' vocabulary strings, one blank between them, as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


_LOADED: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with the words it remembers, per Python worker."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """Text of a vocabulary file; tasks get it by broadcast and need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text as an array of integers.

    ``tokenizer`` is the path of the vocabulary file on the driver. A NULL or empty text
    has no ids. With ``decoded``, that column holds the text that the ids stand for, made in
    the same step. Columns that are already called like the new ones are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    new = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})
    kept, schema = extended(docs, new)
    at = docs.columns.index(text)

    def run(batches):
        encoder = _tokenizer(shared.value)
        for batch in batches:
            packed = [encoder.encode(t.as_py()) for t in batch.column(at)]
            starts = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=starts[1:])
            values = pa.Array.from_buffers(pa.int32(), int(starts[-1]), [None, pa.py_buffer(b"".join(packed))])
            found = {ids: pa.ListArray.from_arrays(pa.array(starts), values)}
            if decoded:
                found[decoded] = pa.array((encoder.decode(np.frombuffer(p, np.int32).tolist()) for p in packed), pa.string())
            yield with_arrays(batch, kept, found)

    return docs.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that each row's ids stand for; no ids or NULL give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    kept, schema = extended(df, {text: T.StringType()})
    at = df.columns.index(ids)

    def run(batches):
        decoder = _tokenizer(shared.value)
        for batch in batches:
            decoded = [decoder.decode(found.as_py() or []) for found in batch.column(at)]
            yield with_arrays(batch, kept, {text: pa.array(decoded, pa.string())})

    return df.mapInArrow(run, schema)
