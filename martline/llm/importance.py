"""Resampling documents by importance, so that they resemble a target collection.

Every run of words falls into one of a fixed number of buckets. How much more frequent a
bucket is in the target than in the documents is its gain, kept in one array, and a
document's weight is the mean gain of its runs. Weights plus seeded noise are scores: taking
the highest ones draws documents without replacement in proportion to their weights.

The last winner is found by distributed quickselect. Random documents' keys serve as pivots,
and exact counts of the keys below and equal to each narrow the search until one key is left.
Only the winners are then sorted and ranked.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.staging import bound, staged

#: Letters A to Z in lower case, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Keys that split the candidates in each step of the search.
PIVOTS = 16
SCORED = ["n_words", "n_features", "weight", "score"]


def _runs_in_buckets(words: Column, longest: int, buckets: int) -> Column:
    """Bucket of every run of 1 to ``longest`` consecutive words."""
    def of(run: Column) -> Column:
        return F.crc32(run) % buckets

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
        found = F.transform(starts, lambda i: of(F.concat_ws(" ", F.slice(words, i, length))))
        return F.when(F.size(words) >= length, found).otherwise(F.array().cast("array<bigint>"))

    return F.concat(F.transform(words, of), *(runs(n) for n in range(2, longest + 1)))


def features(text: Column, longest: int = 1, buckets: int = BUCKETS) -> Column:
    """Number of words (``n_words``) and buckets of all their runs (``found``) of a whole text; NULL is empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return bound(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _runs_in_buckets(words, longest, buckets).alias("found")))


def _bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> list[int]:
    """Runs of words in each bucket; one row per bucket reaches the driver."""
    # The outer form keeps Spark from filtering on the size first, which would read every text twice.
    found = texts.select(F.explode_outer(features(F.col(text), longest, buckets)["found"]).alias("bucket"))
    counts = [0] * buckets
    for bucket, n in found.groupBy("bucket").count().collect():
        if bucket is not None:
            counts[bucket] = n
    return counts


def learn_gains(docs: DataFrame, target: DataFrame, text: str = "text", longest: int = 1,
                buckets: int = BUCKETS) -> list[int]:
    """A thousand times the log of how much more frequent each bucket is in ``target`` than in ``docs``."""
    own, wanted = (_bucket_counts(texts, text, longest, buckets) for texts in (docs, target))
    all_own, all_wanted = sum(own) + buckets, sum(wanted) + buckets
    return [math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted)]


def score(docs: DataFrame, gains: list[int], text: str = "text", longest: int = 1, seed: int = 2024) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score`` in place of the text.

    The weight is the floored mean gain of the document's runs of words, 0 without any; NULL is
    an empty text. The noise depends on ``seed`` and ``doc_id`` only (NULL: as an empty id).
    Columns already called like the new ones are replaced.
    """
    # One literal array; as many single literals would be slow to plan.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")

    def mean(found: Column) -> Column:
        n = F.greatest(F.size(found), F.lit(1)).cast("long")
        return F.aggregate(found, F.lit(0).cast("long"), lambda total, b: total + F.get(table, b.cast("int")),
                           lambda total: F.floor((total - F.pmod(total, n)) / n))

    of = bound(features(F.col(text), longest, len(gains)), lambda f: F.struct(
        f["n_words"].alias("n_words"), F.size(f["found"]).cast("long").alias("n_features"),
        mean(f["found"]).alias("weight")))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    others = [c for c in docs.columns if c.lower() not in (*SCORED, text.lower())]
    found = docs.select(*others, of.alias("_of"), noise.alias("_noise"))
    return found.select(*others, "_of.*", (F.col("_of.weight") + F.col("_noise")).alias("score"))


def _literal(key: tuple[int, int | None]) -> Column:
    return F.struct(F.lit(key[0]).cast("long").alias("falls"), F.lit(key[1]).cast("long").alias("id"))


def _order(key: tuple[int, int | None]) -> tuple:
    """Python's order of keys as Spark has it: a missing id comes first."""
    return key[0], key[1] is not None, key[1] or 0


def kth_key(rows: DataFrame, k: int, seed: int = 0) -> tuple[int, int | None]:
    """The ``k``-th smallest value (from 1) of the struct ``key`` of ``rows``, equal ones counted singly.

    ``rows`` are read twice a step, and a step leaves about a sixteenth of them.
    """
    below, low, high, step = 0, None, None, 0
    while True:
        left = rows
        if low is not None:
            left = left.where(F.col("key") > _literal(low))
        if high is not None:
            left = left.where(F.col("key") < _literal(high))
        some = left.select("key").orderBy(F.xxhash64("key", F.lit(seed + step))).limit(PIVOTS).collect()
        pivots = sorted({tuple(r.key) for r in some}, key=_order)
        keys = F.array(*map(_literal, pivots))
        place = F.size(F.filter(keys, lambda p: p < F.col("key")))
        parts = left.groupBy(place.alias("place"), F.exists(keys, lambda p: p == F.col("key")).alias("equal")).count()
        counts = {(r["place"], r["equal"]): r["count"] for r in parts.collect()}
        for i, pivot in enumerate(pivots):
            less, equal = counts.get((i, False), 0), counts.get((i, True), 0)
            if k <= below + less:
                high = pivot
                break
            if k <= below + less + equal:
                return pivot
            low, below = pivot, below + less + equal
        step += 1


def draw(scored: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scored`` documents with ``rank`` (from 1) of the drawn ones, NULL for all others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred (rounded
    down) with the highest scores are drawn, ties going to the smaller ``doc_id``. A missing
    id comes first. Repeated rows count, and are drawn, one by one. ``scored`` is written once,
    so it should hold no texts.
    """
    columns = [c for c in scored.columns if c.lower() != "rank"]
    key = F.struct((-F.col("score")).alias("falls"), F.col("doc_id").cast("long").alias("id"))
    rows = staged(scored.select(F.struct(*columns).alias("row"), key.alias("key"),
                                (F.col("n_words") >= least_words).alias("open")), "scored-documents")
    k = rows.where("open").count() * percent // 100
    none = F.lit(None).cast("long").alias("rank")
    if not k:
        return rows.select("row.*", none)
    wins = F.col("open") & (F.col("key") <= _literal(kth_key(rows.where("open"), k)))
    # Ranges of keys follow each other, and so do the rows in each: a row's number tells both places.
    ordered = rows.where(wins).repartitionByRange("key").sortWithinPartitions("key")
    ordered = staged(ordered.select("row", F.monotonically_increasing_id().alias("at")), "drawn-documents")
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition.
    sizes = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    # Copies of the last winner's row may go beyond the number to draw.
    winners = ordered.join(sizes, part == F.col("part")).select("row.*", F.when(rank <= k, rank).alias("rank"))
    return winners.unionByName(rows.where(~wins).select("row.*", none))
