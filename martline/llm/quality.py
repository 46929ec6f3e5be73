"""Text quality by a byte-level convolutional network in numpy.

The bytes of a whole document are laid out in blocks; a chunk is a block and its follower,
so chunks overlap by half and cover the document. Learned filters run over the bytes'
embeddings at every ``STEP``-th place, each filter's largest response in a chunk is kept,
and the average over all chunks gives one probability through a logistic layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 512
STEP = 4
#: A filter spans two steps.
WIDTH = 2 * STEP
FILTERS = 32
DIMENSIONS = 8
#: Stands behind the end of a text; its embedding stays zero.
PADDING = 256
#: Texts per label that the network learns from at most.
SAMPLE = 1000
#: Batches it learns from, whatever the number of texts.
TRAINING_STEPS = 1000
BATCH = 16
BLOCKS_AT_ONCE = 512


@dataclass
class QualityModel:
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]

    def responses(self, blocks: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each block (blocks, places, filters).

        ``goes_on`` marks blocks whose text goes on in the next one.
        """
        steps = self.embedding[blocks].reshape(len(blocks) * BLOCK // STEP, STEP * DIMENSIONS)
        halves = self.filters.reshape(2, STEP * DIMENSIONS, FILTERS)
        first = (steps @ halves[0]).reshape(len(blocks), -1, FILTERS)
        second = (steps @ halves[1]).reshape(len(blocks), -1, FILTERS)
        first[:, :-1] += second[:, 1:]
        first[:-1, -1] += second[1:, 0] * goes_on[:-1, None]
        return first

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights + self.offset[0])))


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in blocks, one block at least each, and the number of blocks of each."""
    counts = np.array([max(1, -(-len(t) // BLOCK)) for t in texts], np.int64)
    blocks = np.full((int(counts.sum()), BLOCK), PADDING, np.int16)
    flat, start = blocks.reshape(-1), 0
    for text, count in zip(texts, counts):
        flat[start: start + len(text)] = np.frombuffer(text, np.uint8)
        start += int(count) * BLOCK
    return blocks, counts


def chunk_features(strongest: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average over each document's chunks of the largest response in a block and its follower."""
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    ends = starts + counts - 1
    chunks = strongest.copy()
    chunks[:-1] = np.maximum(strongest[:-1], strongest[1:])
    chunks[ends] = strongest[ends]
    sums = np.add.reduceat(chunks, starts, axis=0)
    # The last block alone is a chunk only of a text of one block.
    sums -= np.where(counts[:, None] > 1, chunks[ends], 0)
    return sums / np.maximum(counts - 1, 1)[:, None]


def scores(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality of each whole text."""
    blocks, counts = lay_out(texts)
    goes_on = np.ones(len(blocks), np.float32)
    goes_on[np.cumsum(counts) - 1] = 0
    strongest = np.empty((len(blocks), FILTERS), np.float32)
    for at in range(0, len(blocks), BLOCKS_AT_ONCE):
        # One block more, for the filters that reach into it.
        part = slice(at, at + BLOCKS_AT_ONCE + 1)
        best = model.responses(blocks[part], goes_on[part]).max(axis=1)[:BLOCKS_AT_ONCE]
        strongest[at: at + len(best)] = np.maximum(best + model.bias, 0)
    return model.score(chunk_features(strongest, counts))


def _gradients(model: QualityModel, texts: list[bytes], answers: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean logistic loss, in the order of ``parameters``."""
    blocks, counts = lay_out(texts)
    goes_on = np.ones(len(blocks), np.float32)
    goes_on[np.cumsum(counts) - 1] = 0
    found = model.responses(blocks, goes_on)
    places = found.argmax(axis=1)
    strongest = np.maximum(np.take_along_axis(found, places[:, None], axis=1)[:, 0] + model.bias, 0)
    features = chunk_features(strongest, counts)
    error = (model.score(features) - answers) / len(texts)
    # Back through the averages and the larger block of each chunk to single places.
    of_chunk = np.repeat((error / np.maximum(counts - 1, 1))[:, None] * model.weights, counts, axis=0)
    slope = np.zeros_like(strongest)
    pairs = goes_on[:-1] > 0
    left = strongest[:-1] >= strongest[1:]
    slope[:-1] += of_chunk[:-1] * (pairs[:, None] & left)
    slope[1:] += of_chunk[:-1] * (pairs[:, None] & ~left)
    alone = (np.cumsum(counts) - 1)[counts == 1]
    slope[alone] += of_chunk[alone]
    slope *= strongest > 0
    block, filter_ = np.nonzero(slope)
    weight = slope[block, filter_]
    at = block * BLOCK + places[block, filter_] * STEP
    spots = at[:, None] + np.arange(WIDTH)
    padded = np.append(blocks.reshape(-1), np.full(WIDTH, PADDING, np.int16))
    symbols = padded[spots]
    ended = (goes_on[block] == 0)[:, None] & (spots >= ((block + 1) * BLOCK)[:, None])
    symbols[ended] = PADDING
    windows = model.embedding[symbols].reshape(len(block), WIDTH * DIMENSIONS)
    filters = np.zeros_like(model.filters)
    for f in range(FILTERS):
        own = filter_ == f
        filters[:, f] = weight[own] @ windows[own]
    embedding = np.zeros_like(model.embedding)
    np.add.at(embedding, symbols.reshape(-1),
              (weight[:, None] * model.filters[:, filter_].T).reshape(-1, DIMENSIONS))
    embedding[PADDING] = 0
    return [embedding, filters, slope.sum(axis=0), error @ features, np.array([error.sum()])]


def train(texts: list[bytes], answers: list[int], share: float, seed: int = 3) -> QualityModel:
    """Fit the network by Adam on texts of both labels; ``share`` is that of label 1 among all."""
    random = np.random.default_rng(seed)
    model = QualityModel(
        random.normal(0, 0.5, (PADDING + 1, DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.3, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(1, np.float32))
    model.embedding[PADDING] = 0
    target = np.array(answers, np.float32)
    first = [np.zeros_like(p) for p in model.parameters()]
    second = [np.zeros_like(p) for p in model.parameters()]
    queue: list[int] = []
    for step in range(1, TRAINING_STEPS + 1 if texts else 1):
        while len(queue) < BATCH:
            queue += random.permutation(len(texts)).tolist()
        chosen, queue = queue[:BATCH], queue[BATCH:]
        slopes = _gradients(model, [texts[i] for i in chosen], target[chosen])
        rate = 0.01 * (1 - step / (TRAINING_STEPS + 1))
        for p, g, m, v in zip(model.parameters(), slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    # The sample has its own share of label 1; the odds are shifted to that of all labels.
    own, share = ((min(max(s, 1e-3), 1 - 1e-3)) for s in (target.mean() if len(texts) else 0.5, share))
    model.offset += np.log(share / (1 - share)) - np.log(own / (1 - own))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | str = "true") -> QualityModel:
    """Train on at most ``SAMPLE`` whole texts a label of the labelled rows where ``usable`` holds.

    Without any labelled text every document has the probability 0.5.
    """
    known = labels.where(usable).where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE).drop("n")
    # Bounded by ``SAMPLE`` ids a label; only their texts are read on.
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(found.collect())
    return train([r.text.encode() for r in rows], [r.quality for r in rows],
                 shares.get(1, 0) / max(sum(shares.values()), 1) if shares else 0.5)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher: better) of each whole text; NULL counts as empty."""
    rest = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found, held, size = [np.empty(0)], [], 0
            for text in batch.column("text"):
                held.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
                size += len(held[-1]) + BLOCK
                if size > BLOCK * BLOCKS_AT_ONCE:
                    found.append(scores(shared.value, held))
                    held, size = [], 0
            if held:
                found.append(scores(shared.value, held))
            column = pa.array(np.concatenate(found).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "quality_score"])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField("quality_score", T.DoubleType())]))
