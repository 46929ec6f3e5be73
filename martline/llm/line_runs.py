"""Removal of lines that many documents share, by levelled sorted runs of line keys.

Documents are taken in batches of falling ids. A run is a table of line keys, sorted by key,
with the document that keeps the line. Each batch anti-joins its keys with all runs, and
writes those that are new as a run of its own on level 0; once a level holds ``FAN_OUT``
runs they are merged into one run on the next level, so a batch meets few runs however
many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.staging import BLANKS, carrying, staged, text_key

FAN_OUT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_a", "key_b"]
#: Stands for a missing document id, which counts as smaller than all others.
NO_ID = -(1 << 63)


class LineRuns:
    """Line keys seen so far, each with the document that keeps the line."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.repartition(*KEY).sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == FAN_OUT:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take a batch of (key, ``doc``); the largest ``doc`` of it keeps a line that no run holds."""
        new = lines.groupBy(*KEY).agg(F.max("doc").alias("keeper"))
        for run in self.runs():
            new = new.join(run.hint("merge"), KEY, "left_anti")
        self._store(new, 0)

    def keepers(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.runs())


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Keys of all lines whose stripped, lower-cased (A-Z) text has ``min_chars`` characters or more."""
    line = F.translate(F.btrim(F.col("line"), F.lit(BLANKS)), UPPER, LOWER)
    lines = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n", -1))
                        .alias("place", "line")).withColumn("line", line)
    return lines.where(F.length("line") >= min_chars).select(
        "doc", "text_key", "place", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b"))


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 8) -> DataFrame:
    """Places (from 0) of the lines to drop, one row per document text that loses any.

    A line is dropped where its key occurs in ``min_docs`` documents or more, except in the
    largest id that holds it. Repeated rows of one id count as one document; missing ids
    together count as one document, smaller than all others.
    """
    lines = staged(line_keys(docs, min_chars), "line-keys")
    shared = (lines.select("doc", *KEY).distinct().groupBy(*KEY).count()
              .where(F.col("count") >= min_docs).select(*KEY))
    lines = staged(lines.join(shared, KEY, "left_semi"), "shared-lines")
    cuts = lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    bounds = [None, *sorted({int(c) for c in cuts}, reverse=True), None]
    runs = LineRuns(docs.sparkSession)
    for above, from_ in zip(bounds, bounds[1:]):
        batch = lines if above is None else lines.where(F.col("doc") < above)
        runs.add(batch if from_ is None else batch.where(F.col("doc") >= from_))
    dropped = lines.join(runs.keepers(), KEY).where("doc < keeper")
    return dropped.groupBy("doc", "text_key").agg(F.sort_array(F.collect_set("place")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 8) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, the others joined as they were.

    Adds ``n_lines`` (before) and ``n_dropped``, both long. Every row stays: a document that
    loses all its lines, like a NULL text, has an empty text. Columns of ``docs`` with those
    names are replaced.
    """
    found = repeated_lines(docs, min_chars, min_docs, batches).select(
        F.col("doc").alias("row_doc"), F.col("text_key").alias("row_text"), F.col("dropped").alias("row_dropped"))
    # Slices between the dropped places: time in proportion to the lines, however many go.
    between = F.expr("""flatten(zip_with(
        concat(array(0), transform(row_dropped, p -> p + 1)), concat(row_dropped, array(size(row_lines))),
        (a, b) -> slice(row_lines, a + 1, b - a)))""")
    text = F.when(F.col("row_dropped").isNull(), F.col("text")).otherwise(F.array_join(between, "\n"))
    n_dropped = F.coalesce(F.size("row_dropped"), F.lit(0))

    def without(rows):
        own = rows.withColumns({"row_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                                "row_text": text_key(F.col("text")), "text": F.coalesce("text", F.lit(""))})
        joined = own.join(found, ["row_doc", "row_text"], "left").withColumn("row_lines", F.split("text", "\n", -1))
        return joined.withColumns({
            "n_lines": F.size("row_lines").cast("long"),
            "n_dropped": F.when(F.col("row_dropped").isNull(), 0).otherwise(n_dropped).cast("long"), "text": text})

    return carrying(docs, ["doc_id", "text"], without, ["n_lines", "n_dropped"])
