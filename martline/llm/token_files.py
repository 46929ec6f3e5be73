"""Token ids in directly addressable files.

Each id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id; a bitmap
beside it tells which ids go on, and only those have a chunk on the next level. A rank
directory counts the set bits before every block of 512, so that the place of any token
on the next level is known at once: a token, or a stretch of them, is read without
decoding what lies before it.

A table of segments holds the files: one row per segment of whole documents in id order,
``data`` being the bytes of one ``TokenSegment``.
"""

from __future__ import annotations

import json
import re
import struct
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm.bpe import WordTable, byte_symbols, read_definition
from martline.llm.staging import text_key

MAGIC = b"DACS"
BLOCK = 512
#: Tokens after which a segment is closed; a longer document makes a longer segment.
SEGMENT_TOKENS = 1 << 20


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class TokenSegment:
    """Ids of some documents, end to end, with direct access to any of them."""

    def __init__(self, data: bytes):
        magic, levels, self.documents, self.tokens = struct.unpack_from("<4sIQQ", data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = 24
        sizes = struct.unpack_from(f"<{levels}Q", data, at)
        at += 8 * levels

        def take(kind, count):
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += -(-part.nbytes // 8) * 8
            return part

        self.doc_ids, self.known_ids = take("<i8", self.documents), take("u1", self.documents)
        self.ends = take("<i8", self.documents)
        self.levels = [(take("u1", n), take("u1", -(-n // 8)), take("<u8", n // BLOCK + 1)) for n in sizes]

    @staticmethod
    def pack(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
        """Bytes of a segment; ids are non-negative 32-bit integers."""
        rest = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
        total, sizes, parts = len(rest), [], []
        while len(rest) or not sizes:
            further = rest > 0xFF
            counts = np.add.reduceat(further, np.arange(0, len(rest), BLOCK), dtype=np.uint64) if len(rest) else []
            ranks = np.zeros(len(rest) // BLOCK + 1, "<u8")
            ranks[1:] = np.cumsum(counts, dtype=np.uint64)[: len(ranks) - 1]
            parts += [rest.astype(np.uint8), np.packbits(further, bitorder="little"), ranks]
            sizes.append(len(rest))
            rest = rest[further] >> 8
        head = struct.pack(f"<4sIQQ{len(sizes)}Q", MAGIC, len(sizes), len(documents), total, *sizes)
        owners = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], np.uint8),
                  np.cumsum([len(d) for d in documents], dtype="<i8")]
        return head + b"".join(_padded(p.tobytes()) for p in [*owners, *parts])

    def _rank(self, level: int, at: int) -> int:
        """Ids before position ``at`` of a level that go on to the next one."""
        _, more, ranks = self.levels[level]
        block = at // BLOCK
        start = block * BLOCK // 8
        bits = np.unpackbits(more[start: -(-at // 8)], bitorder="little")[: at - block * BLOCK]
        return int(ranks[block]) + int(bits.sum())

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from ``start`` up to ``end``, touching only their own chunks."""
        chunks, more, _ = self.levels[level]
        ids = chunks[start:end].astype(np.uint32)
        bits = np.unpackbits(more[start // 8: -(-end // 8)], bitorder="little")
        further = bits[start % 8: start % 8 + end - start].view(bool)
        if further.any():
            first = self._rank(level, start)
            ids[further] |= self.read(first, first + int(np.count_nonzero(further)), level + 1) << 8
        return ids

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        return int(self.read(at, at + 1)[0])


class ByteLevelEncoder:
    """Encodes with the tokenizers library, which sees a short word or a piece of one once while it is remembered.

    ``definition`` is the text of a byte-level tokenizer file. Its pattern never joins a blank
    to the word before it, so texts can be cut there without changing an id. New words are cut by that
    pattern and their pieces go straight to the library's merges, which takes a third of the time of encoding text.
    """

    #: A blank after white space may only be cut off if a word follows.
    CUT, RUN = re.compile(r"(?<=\S) "), re.compile(r"\s (?!\S)")
    #: Characters that are a letter, digit or neither in every version of Unicode, in Python as in the library.
    SETTLED = re.compile("[\n!-~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u0220\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5]+")
    PIECES = re.compile(r"'(?:[sdmt]|ll|ve|re)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")

    def __init__(self, definition: str):
        spec = json.loads(definition)
        level, model = spec["pre_tokenizer"], spec["model"]
        if (level["type"], level["add_prefix_space"], level["use_regex"]) != ("ByteLevel", False, True) or (
                model["type"] != "BPE" or spec["normalizer"]):
            raise ValueError("this tokenizer file cuts texts in another way")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.has_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)").search
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge, self.symbols = self.tokenizer.model.tokenize, dict(enumerate(byte_symbols()))
        #: Words that follow a blank, and pieces that follow none.
        self.known, self.bare = WordTable(), WordTable()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _merged(self, piece: str) -> bytes:
        tokens = self.merge(piece.encode().decode("latin-1").translate(self.symbols))
        return array("I", [t.id for t in tokens]).tobytes()

    def _piece(self, piece: str) -> bytes:
        table, key = (self.known, piece[1:]) if piece[0] == " " and len(piece) > 1 else (self.bare, piece)
        found = table.get(key)
        if not found:
            found = table.keep(key, self._merged(piece))
        return found

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a blank."""
        text = " " + word
        if not self.SETTLED.fullmatch(word) or self.has_special(word):
            ids = self._ids(text)
        elif word.isalpha():
            ids = self._merged(text)
        else:
            ids = b"".join([self._piece(piece) for piece in self.PIECES.findall(text)])
        return self.known.keep(word, ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        whole = self.RUN.search(text) or self.has_special(text)
        first, *words = self.CUT.split(text) if whole else text.split(" ")
        known, new = self.known.get, self._word
        return np.frombuffer(b"".join([self._ids(first), *[known(word) or new(word) for word in words]]), "<u4")


_ENCODERS: dict[int, ByteLevelEncoder] = {}


def _encoder(definition: str) -> ByteLevelEncoder:
    """One encoder, with the words it remembers, per Python worker."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteLevelEncoder(definition)
    return _ENCODERS[key]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Segments of all ``docs`` in ascending ``doc_id`` order, to be written as a table.

    Every text (NULL: empty) is encoded whole and followed by ``end_id``. Rows with equal
    ids lie side by side; a NULL id comes first and is kept as NULL. Columns: ``part``
    (place of the range of ids), ``first_token`` (counted from the start of the part),
    ``n_tokens``, ``data``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches):
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        ids, tokens, held, done = [], [], 0, 0
        end = np.array([end_id], np.uint32)

        def segment():
            row = [[part], [done], [held], [TokenSegment.pack(ids, tokens)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["part", "first_token", "n_tokens", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.encode(text.as_py() or "")
                ids.append(doc_id)
                tokens.append(np.concatenate([found, end]))
                held += len(found) + 1
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    ids, tokens, held, done = [], [], 0, done + held
        if ids:
            yield segment()

    key = F.col("doc_id").cast("long")
    ordered = (docs.select(key.alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", text_key(F.col("text"))))
    return ordered.mapInArrow(run, "part int, first_token long, n_tokens long, data binary")


def read_documents(segments: DataFrame) -> DataFrame:
    """Documents of a table of segments.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``tokens`` (its ids
    as little-endian unsigned 32-bit integers).
    """
    def run(batches):
        for batch in batches:
            for part, first, data in zip(*(batch.column(i) for i in range(3))):
                segment = TokenSegment(data.as_py())
                flat, ends = segment.read(0, segment.tokens).astype("<u4"), segment.ends
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64) * 4), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), part.as_py(), np.int32)),
                     pa.array(segment.doc_ids, mask=segment.known_ids == 0),
                     pa.array(starts + first.as_py()), tokens.cast(pa.binary())],
                    ["part", "doc_id", "start", "tokens"])

    # One row per range of ids: their number follows the number of partitions, not of documents.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = segments.select("part", "first_token", "data").mapInArrow(
        run, "part int, doc_id long, start long, tokens binary")
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "tokens")
