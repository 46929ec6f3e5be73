"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``radius`` of 64 bits agree on at least one of
``radius + 1`` bands of bits, so tiles are cut within each band's values and no pair is
missed. Inside a tile task the fingerprints are sorted by their number of set bits; pairs
of tiles whose bit counts lie further apart than the radius are skipped, the others are
compared exactly with exclusive-or and bit counts. A tile reports a spanning forest of its
links, not every pair, and the links are joined to groups by star contraction.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.staging import carrying, staged, text_key

UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Fingerprints of a cell that are compared in one task; larger cells are dealt out over several.
CELL = 8192
#: Side of the tiles that are compared at once.
TILE = 512
#: Cells up to this size are compared by shifting instead of tiling.
SMALL = 16
HASHES_AT_ONCE = 1 << 16


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words; of the whole sequence if there are fewer."""
    parts = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not parts:
        return np.empty(0, np.uint64)
    line = memoryview(b" ".join(parts))
    ends = [e - 1 for e in accumulate(len(p) + 1 for p in parts)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[min(words, len(parts)) - 1:])), np.uint64)


def _majority(hashes: list[np.ndarray]) -> np.ndarray:
    """Fingerprint of each array of hashes: bits set in over half of them, zero for none."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    counts = np.zeros((len(hashes), 64), np.int64)
    flat = np.concatenate([*hashes, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(hashes)), sizes)
    for at in range(0, len(flat), HASHES_AT_ONCE):
        part, rows = flat[at: at + HASHES_AT_ONCE], owner[at: at + HASHES_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        counts[rows[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(counts * 2 > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and the 64-bit ``fingerprint`` (signed long) of every row."""
    def run(batches):
        for batch in batches:
            found, hashes, held = [np.empty(0, np.uint64)], [], 0
            for text in batch.column(2):
                hashes.append(shingle_hashes(text.as_py(), shingle_words))
                held += len(hashes[-1])
                if held >= HASHES_AT_ONCE:
                    found.append(_majority(hashes))
                    hashes, held = [], 0
            found.append(_majority(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(found).view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


class _Forest:
    """Groups of the fingerprints of one cell, and the links that joined them."""

    def __init__(self, size: int):
        self.parent = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def _root(self, at: int) -> int:
        parent = self.parent
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def _roots(self, a: int, b: int) -> np.ndarray:
        return np.array([self._root(i) for i in range(a, b)])

    def join(self, near: np.ndarray, a: int, b: int) -> None:
        """Add the links of a tile: ``near[i, j]`` links ``a + i`` and ``b + j``."""
        while near.any():
            near = near & (self._roots(a, a + near.shape[0])[:, None] != self._roots(b, b + near.shape[1]))
            rows = np.flatnonzero(near.any(axis=1))
            for i, j in zip(rows.tolist(), near[rows].argmax(axis=1).tolist()):
                left, right = self._root(a + i), self._root(b + j)
                if left != right:
                    self.parent[max(left, right)] = min(left, right)
                    self.links.append((a + i, b + j))


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs within ``radius`` bits would."""
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    ones = np.bitwise_count(prints).astype(np.int64)
    forest = _Forest(len(prints))
    for a in range(0, len(prints), TILE):
        left = prints[a: a + TILE]
        most = ones[min(a + TILE, len(prints)) - 1] + radius
        for b in range(a, len(prints), TILE):
            if ones[b] > most:
                break
            forest.join(np.bitwise_count(left[:, None] ^ prints[None, b: b + TILE]) <= radius, a, b)
    pairs = np.array(forest.links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _links_of_cells(cells: np.ndarray, prints: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links within each run of equal ``cells``."""
    left, right = [], []
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
    sizes = np.diff(starts, append=len(cells))
    small = np.repeat(sizes <= SMALL, sizes)
    for shift in range(1, min(SMALL, sizes.max())):
        near = (cells[shift:] == cells[:-shift]) & small[shift:]
        near &= np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= radius
        left.append(prints[:-shift][near])
        right.append(prints[shift:][near])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        a, b = tile_links(prints[start: start + size], radius)
        left.append(a)
        right.append(b)
    return [np.concatenate([*side, np.empty(0, np.uint64)]).view(np.int64) for side in (left, right)]


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits."""
    bands, width = radius + 1, 64 // (radius + 1)
    value = F.expr(f"shiftrightunsigned(fingerprint, band * {width}) & {(1 << width) - 1}")
    cells = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(bands)))).alias("band"))
             .select("fingerprint", (value * bands + F.col("band")).alias("cell")))
    large = cells.groupBy("cell").count().where(F.col("count") > CELL).select(
        "cell", F.ceil(F.col("count") / CELL).cast("int").alias("shares"))
    share = F.expr(f"pmod(xxhash64(fingerprint), shares)")
    dealt = (cells.join(large, "cell", "left").fillna(1, ["shares"]).withColumn("own", share.cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))
    key = F.xxhash64("cell", "i", "j").alias("key")

    def run(batches):
        cells, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            last = np.searchsorted(cells, cells[-1])
            if last:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _links_of_cells(cells[:last], prints[:last], radius)], ["a", "b"])
                cells, prints = cells[last:], prints[last:]
        if len(cells):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in _links_of_cells(cells, prints, radius)], ["a", "b"])

    ordered = dealt.select(key, "fingerprint").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "a long, b long")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``) that has a smaller one in its group: ``node``, ``label``.

    Alternates between linking a node's larger neighbours and its smaller neighbours to its
    smallest one, until the links are stars. Each pass is one written table.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    stars = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        stars = staged(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label"))


def near_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs`` with the group of near copies it belongs to.

    Columns: ``doc_id``, ``text_key``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself included) and
    ``stays`` (true for the rows that stand for their group: those with its smallest
    ``doc_id``, of these with the smallest ``text_key``). A text without words has the
    fingerprint zero and is linked like any other. A NULL id counts as larger than all
    others; a group that has only such ids has a NULL ``component_id``.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first")
    distinct = staged(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    labels = smallest_reachable(links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("of"))
    groups = labelled.join(groups, "label").select("fingerprint", "of")
    stays = F.col("doc_id").eqNullSafe(F.col("of.doc_id")) & (F.col("text_key") == F.col("of.text_key"))
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("of.doc_id").alias("component_id"), stays.alias("stays"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, whole and with all its columns."""
    def keyed(df, key):
        doc_id = F.col("doc_id").cast("long")
        return df.withColumns({"row_id": F.coalesce(doc_id, F.lit(0)), "row_unnamed": doc_id.isNull(), "row_text": key})

    row = ["row_id", "row_unnamed", "row_text"]
    kept = keyed(near_groups(docs, shingle_words, radius).where("stays"), F.col("text_key")).select(row)
    # Both steps deal rows out by the same columns, so the texts are shuffled once.
    return carrying(docs, ["doc_id", "text"], lambda rows: keyed(rows, text_key(F.col("text"))).join(
        kept, row, "left_semi").dropDuplicates(row))
