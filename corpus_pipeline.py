"""Prepares a corpus for training: from raw documents to token ids, stage by stage.

Every stage takes (spark, docs, sf_dir) and works on all rows that the stage before it kept.
Its result is written as Parquet, and the next stage starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import bpe, language, line_runs, mixing, simhash
from martline.llm.jobs import table, vocabulary
from martline.llm.staging import carrying, staged


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` (where it is one) that of the text as it is now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and rejected ones go."""
    return language.keep_identified(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that five or more of them share."""
    return _counted(carrying(docs, ["doc_id", "text"], line_runs.drop_repeated_lines), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, three bits at most."""
    return simhash.drop_near_copies(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often, and as far, as the mix of sources takes them."""
    return _counted(mixing.mixed_documents(docs), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, and the text they decode to."""
    return bpe.encode(docs, vocabulary("word_bpe_49k.json"), decoded="decoded").drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
