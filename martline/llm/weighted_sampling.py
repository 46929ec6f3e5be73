"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, a word's weight being the number of times it occurs. For every
word and sample, gamma-distributed numbers drawn from a hash of the two give a value that
falls with the weight, in steps; the smallest value is the sample. Two texts share a sample
with a probability equal to their generalised Jaccard similarity: the sum of the smaller
weights of all words over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.staging import WORD

SAMPLES = 64
PARTS = 1 << 21


def _uniform(bits: Column, part: int) -> Column:
    """One of three numbers between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND(PARTS - 1) + 0.5) / float(PARTS)


def _value(sample: int) -> Column:
    """Value of a ``word`` (hash) of a ``weight`` for one sample.

    With r and c from Gamma(2, 1) and b uniform, the weight is rounded down to a step
    t = floor(ln(weight) / r + b), and the value is c * exp(r * (b - t - 1)). Drawing r as
    the sum of two exponentials, r * b being the first, leaves c * u for t = 0, which holds
    for every word that occurs once.
    """
    bits = F.xxhash64("word", F.lit(sample))
    u = _uniform(bits, 0)
    once = -F.ln(_uniform(bits, 1) * _uniform(bits, 2)) * u
    first = -F.ln(_uniform(F.xxhash64("word", F.lit(SAMPLES + sample)), 0))
    r = first - F.ln(u)
    step = F.floor((F.ln("weight") + first) / r)
    return F.when(F.col("weight") == 1, once).otherwise(once * F.exp(-r * step))


def word_weights(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with one row per distinct word instead of the text: ``word`` (hash), ``weight``.

    A text without words has one word of its own kind, so such texts equal each other only.
    """
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    some = F.when(F.size("hashes") > 0, F.sort_array("hashes")).otherwise(F.array(F.lit(0).cast("long")))
    rows = texts.withColumn(text, F.coalesce(text, F.lit(""))).withColumn("hashes", hashes).drop(text)
    rows = rows.withColumn("hashes", some)
    # Equal hashes lie side by side: a word's weight is the length of its run.
    ends = F.expr("filter(sequence(1, size(hashes)), i -> i = size(hashes) or get(hashes, i) <> get(hashes, i - 1))")
    runs = F.expr("""zip_with(ends, concat(array(0), slice(ends, 1, size(ends) - 1)),
        (e, s) -> named_struct('word', get(hashes, s), 'weight', e - s))""")
    rows = rows.withColumn("ends", ends).withColumn("runs", runs).drop("hashes", "ends")
    # Every text has a word. The outer form keeps Spark from filtering on the size of the runs
    # first, which would compute them anew for every word.
    return rows.select(*(c for c in rows.columns if c != "runs"), F.inline_outer("runs"))


def signatures(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``key`` columns and ``signature``, an array of ``SAMPLES`` integers, of each whole text.

    ``key`` must tell different texts apart; repeated rows give one row. NULL is an empty
    text. Work and shuffled rows follow the number of texts, never pairs of them.
    """
    words = word_weights(texts.select(*key, text), text)
    # All words of a text are in one task, so this sends one row per text.
    smallest = words.groupBy(*key).agg(*(F.min(_value(i)).alias(f"sample_{i}") for i in range(SAMPLES)))
    return smallest.select(*key, F.array(*(F.hash(f"sample_{i}") for i in range(SAMPLES))).alias("signature"))


def fingerprint(signature: Column) -> Column:
    """A signature as hexadecimal digits, eight a sample."""
    digits = F.transform(signature, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda s: s["a"] == s["b"])) / float(SAMPLES)
