"""Language identification by averaged embeddings of hashed subwords.

A text is the average of the embeddings of all its runs of ``SIZES`` bytes (A-Z in lower
case, white space and digits as blanks, so word starts and ends count); a linear softmax over
the average gives the languages. Both are trained by stochastic gradient descent in numpy on a
bounded sample. A temperature fitted on texts kept aside calibrates the probabilities.

The probabilities only compare the learned languages, so a text in another one can have a
high one, too. Its subwords are rare in every learned language, though: a text is rejected if it
has no letter, or if its subwords are on average less usual in its language than the limit
that the texts kept aside set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.llm.staging import carrying

SIZES = (2, 4)
BUCKETS = 1 << 14
DIMENSIONS = 16
#: Texts the model learns from and is calibrated on, per language at most.
SAMPLE = 500
EPOCHS = 12
#: Share of the texts kept aside that may be rejected, and how usual a text must be against their median.
REJECTED, USUAL = 0.001, 1 / 3
#: Short texts vary more: over the root of its bytes, this is added to how usual a text is.
SPREAD = 8.0
#: Added to a subword's frequency, in units of the mean over all buckets.
RARE = 0.05
UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 20
LETTER = regex.compile(r"\p{L}")
#: Bytes with white space and digits as blanks and A-Z in lower case.
FOLDED = np.frombuffer(bytes(range(9)) + b" " * 5 + bytes(range(14, 48)) + b" " * 10 + bytes(range(58, 65))
                       + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Buckets of all subwords of a text's bytes, one array per size."""
    data = FOLDED[data].astype(np.uint32)
    found = []
    for size in SIZES:
        code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
        for i in range(size):
            code = (code << np.uint32(8)) | data[i: i + len(code)]
        found.append((code * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return found


def frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and each one's share of its subwords."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = sum(np.bincount(part, minlength=BUCKETS) for part in subwords(data))
    used = np.flatnonzero(counts)
    return used, counts[used] / max(counts.sum(), 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Score of each bucket for each language (its embedding times the linear layer), then
    #: how usual the bucket is in each language (logarithm; 0: as frequent as the mean bucket).
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    #: How usual a text of each language must be on average.
    limits: np.ndarray

    def scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled scores of a whole text and how usual it is, for each language.

        The text is read in stretches that overlap by a subword.
        """
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        total, count = np.zeros(self.table.shape[1]), 0
        for at in range(0, len(data), BYTES_AT_ONCE):
            for part in subwords(data[at: at + BYTES_AT_ONCE + max(SIZES) - 1]):
                part = part[:BYTES_AT_ONCE]
                total += self.table[part].sum(axis=0)
                count += len(part)
        scores, usual = np.split(total / max(count, 1), 2)
        return scores + self.bias, usual + SPREAD / max(len(data), 1) ** 0.5

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the text is accepted."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        scores, usual = self.scores(text)
        chances = softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(usual[best] >= self.limits[best])


def usual_subwords(inputs: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, count: int) -> np.ndarray:
    """Logarithm of each bucket's frequency in each of ``count`` languages, against the mean bucket."""
    found = np.zeros((BUCKETS, count))
    for (used, shares), answer in zip(inputs, answers):
        found[used, answer] += shares
    return np.log((found / np.maximum(found.mean(axis=0), 1e-12) + RARE) / (1 + RARE))


def usual_limits(usual: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """Limit of each language, from how usual texts are in each; a language without texts has none."""
    limits = np.full(usual.shape[1], -np.inf)
    for answer in np.unique(answers):
        own = usual[answers == answer, answer]
        limits[answer] = min(np.quantile(own, REJECTED), np.median(own) * USUAL)
    return limits


def train(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Fit embeddings and linear layer; every fifth text is kept aside to calibrate."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros(0))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    inputs = [frequencies(texts[i]) for i in order]
    answers = np.array([languages.index(labels[i]) for i in order])
    aside = np.arange(len(order)) % 5 == 4
    embeddings = random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    linear, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    learned = np.flatnonzero(~aside)
    for epoch in range(EPOCHS):
        rate = 4.0 * (1 - epoch / EPOCHS)
        for i in random.permutation(learned):
            used, shares = inputs[i]
            average = shares @ embeddings[used]
            error = softmax(average @ linear + bias)
            error[answers[i]] -= 1
            slope = linear @ error
            linear -= rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            embeddings[used] -= rate * shares[:, None] * slope
    table = embeddings @ linear
    checked = np.flatnonzero(aside) if aside.any() else learned
    scores = np.array([inputs[i][1] @ table[inputs[i][0]] + bias for i in checked])
    own = answers[checked]
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(own)), own] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    usual = usual_subwords([inputs[i] for i in learned], answers[learned], len(languages))
    limits = usual_limits(np.array([inputs[i][1] @ usual[inputs[i][0]] for i in checked]), own)
    return LanguageModel(languages, np.hstack([table, usual]), bias, temperature, limits)


def labelled_sample(docs: DataFrame, label: str, usable: Column | str, each: int) -> DataFrame:
    """``text`` and ``label`` of ``each`` rows per label at most, chosen by a hash of their ids."""
    rows = docs.where(usable).where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= each).select("doc_id").distinct()
    # Bounded by ``each`` ids a label; only their texts are read on.
    found = docs.where(usable).where(F.col(label).isNotNull() & F.col("text").isNotNull())
    return found.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", F.col(label).alias("label"))


def learn_languages(docs: DataFrame, usable: Column | str = "true") -> LanguageModel:
    """Train on at most ``SAMPLE`` whole texts a language from the rows where ``usable`` holds."""
    rows = sorted(labelled_sample(docs, "lang", usable, SAMPLE).collect())
    return train([r.text for r in rows], [r.label for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` of each whole text.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected; so is every
    text if nothing could be learned. Columns of those names are replaced, others stay.
    """
    new = ["lang_pred", "lang_score", "lang_accepted"]
    rest = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new])

    kinds = (T.StringType(), T.DoubleType(), T.BooleanType())
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *map(T.StructField, new, kinds)]))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is rejected, learned from their own labels."""
    model = learn_languages(docs)
    return carrying(docs, ["text"], lambda rows: identify(rows, model).where("lang_accepted"))
