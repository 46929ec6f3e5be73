"""Exact top-k search by inner product with a uniform threshold in three phases.

Vectors are cut into slices of components, and every slice gives each row a local score;
a row's score is the sum of its local scores.

1. Every block of rows offers, for each query, its best rows by each local score with their
   whole scores. The k-th best score offered for a query is a safe cutoff: at least k rows
   reach it.
2. The cutoffs are broadcast. A row that reaches the cutoff has a local score of at least
   cutoff / slices somewhere, so only those rows are candidates.
3. For the candidates the other local scores are resolved, and their exact sums are ranked.

Queries are taken in blocks of bounded size, each in one pass over all rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.staging import staged

#: Queries that are broadcast at once.
QUERY_BLOCK = 4096
ROW_BLOCK = 2048
SLICES = 2
#: Sums up to this size are exact in double precision.
EXACT = 1 << 53
LONG = (1 << 63) - 1
CANDIDATE = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x), x as double.

    Vectors that are NULL or hold NULL or non-finite components are left out, and so are rows
    without an id. Repeated rows of an id with equal vectors count once.
    """
    def whole(x):
        # From this size on every double is a whole number, and may be too large for a long.
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: whole(x * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return found.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")).distinct()


def _local_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Scores of all rows for all queries, slice by slice; exact whole numbers."""
    width = -(-queries.shape[1] // SLICES) or 1
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, rows)]
    if largest[0] * largest[1] * max(queries.shape[1], 1) < EXACT:
        return [queries[:, a: a + width] @ rows[:, a: a + width].T for a in range(0, max(queries.shape[1], 1), width)]
    big = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (queries, rows)]
    return [big[0][:, a: a + width] @ big[1][:, a: a + width].T for a in range(0, queries.shape[1], width)]


def _blocks(batches):
    """Arrays of ids and vectors of equal length, ``ROW_BLOCK`` rows at most."""
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            ids, flat = part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(len(part), length)
            for at in range(0, len(ids), ROW_BLOCK):
                yield ids[at: at + ROW_BLOCK], flat[at: at + ROW_BLOCK]


def _rows(query_ids, vec_ids, scores) -> pa.RecordBatch:
    if scores.dtype == object:
        scores = np.array([max(-LONG - 1, min(LONG, int(s))) for s in scores], np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (query_ids, vec_ids, scores)],
                                      ["query_id", "vec_id", "score"])


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(rows: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    by_length: dict[int, tuple] = {}
    for length in {len(v) for _, v in queries}:
        own = [(i, v) for i, v in queries if len(v) == length]
        by_length[length] = np.array([i for i, _ in own], np.int64), np.array([v for _, v in own]).reshape(len(own), length)
    shared = context.broadcast(by_length)

    def offer(batches):
        for ids, vectors in _blocks(batches):
            if vectors.shape[1] not in shared.value:
                continue
            query_ids, queries = shared.value[vectors.shape[1]]
            local = _local_scores(queries, vectors)
            whole = sum(local)
            # One more than k, as the query's own row may be among them.
            best = np.concatenate([np.argsort(-part, axis=1, kind="stable")[:, : k + 1] for part in local], axis=1)
            best.sort(axis=1)
            new = np.ones(best.shape, bool)
            new[:, 1:] = best[:, 1:] != best[:, :-1]
            new &= ids[best] != query_ids[:, None]
            line, place = np.nonzero(new)
            found = best[line, place]
            yield _rows(query_ids[line], ids[found], whole[line, found])

    offered = _best(rows.mapInArrow(offer, CANDIDATE), k)
    # The lowest long may stand for a lower score, so it cuts nothing off.
    usable = (F.col("rank") == k) & (F.col("score") > -LONG - 1)
    cutoffs = dict(offered.where(usable).select("query_id", "score").collect())
    shared_cutoffs = context.broadcast(cutoffs)

    def resolve(batches):
        for ids, vectors in _blocks(batches):
            if vectors.shape[1] not in shared.value:
                continue
            query_ids, queries = shared.value[vectors.shape[1]]
            local = _local_scores(queries, vectors)
            least = [shared_cutoffs.value.get(int(i), -np.inf) for i in query_ids]
            least = np.array(least, local[0].dtype)[:, None]
            # Compared without division: a local score times the number of slices stays exact.
            enough = reduce(np.logical_or, [part * len(local) >= least for part in local]).astype(bool)
            line, place = np.nonzero(enough & (ids != query_ids[:, None]))
            scores = sum(part[line, place] for part in local)
            reached = (scores >= least[line, 0]).astype(bool)
            yield _rows(query_ids[line][reached], ids[place][reached], scores[reached])

    return _best(rows.mapInArrow(resolve, CANDIDATE), k)


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's k best rows.

    ``is_query`` is a condition on ``vec_id``; candidates are all rows of other ids whose
    vectors are as long. A query with fewer candidates gets all of them. Scores outside the
    range of a long are reported as its nearest end.
    """
    rows = staged(whole_vectors(vectors, scale), "whole-vectors")
    queries = rows.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        taken = [(r.vec_id, r.vector) for r in own.collect()]
        if taken:
            found.append(staged(_search_block(rows, taken, k), "nearest"))
    if not found:
        return rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                    F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "vec_id", "score")
