"""Jobs over the corpus tables: each applies one operator to its whole table and reports per row.

Texts, spans and files themselves come from the operators; the jobs add digests of them, so
that two runs, or two machines, can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import (bpe, chat, importance, language, line_runs, mixing, quality, repeats, simhash, token_files,
                          topk, warc)
from martline.llm.staging import staged

#: Probability from which a text counts as good.
GOOD = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """One of ``parts`` folds of documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def chat_digests(turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()) -> DataFrame:
    """Format all conversations and report what can be read back from the formatted text."""
    formatted = chat.format_conversations(turns, template)
    whole = formatted.select("conv_id", "refused_turn", chat.formatted_text(F.col("segments")).alias("formatted"),
                             chat.learned_text(F.col("segments"), template).alias("learned"))
    read = whole.withColumn("turns", chat.read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "refused_turn")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of every document."""
    found = mixing.mix(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = table(spark, sf_dir, "documents")
    model = language.learn_languages(docs, fold(4) != 2)
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document by word-wise BPE, decode the ids again, and report digests of both."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary("word_bpe_49k.json"), decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def predict_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of good quality of every document; a fifth of the documents is held out of training."""
    docs = table(spark, sf_dir, "documents")
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels"), fold(5) != 0)
    score = F.col("quality_score")
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that each document loses because at least five documents share them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best matches among all vectors for every hundredth vector."""
    return topk.top_k(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_groups(table(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents as directly addressable files and read them back."""
    docs = table(spark, sf_dir, "documents")
    files = staged(token_files.pack_documents(docs, vocabulary("byte_bpe_50k.json")), "token-files")
    return token_files.read_documents(files).select(
        "doc_id", "start", F.expr("cast(octet_length(tokens) div 4 as long)").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def resample_towards_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words resemble those of the benchmark texts most."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    gains = importance.learn_gains(docs, table(spark, sf_dir, "benchmark"))
    return importance.draw(importance.score(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most repetitions, and digests."""
    found = repeats.collapse_repeats(docs.select("doc_id", "text")).drop("text")
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked)["run"])
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archive_and_read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records that these hold."""
    files = staged(warc.archive_pages(table(spark, sf_dir, "pages")), "archives")
    return warc.read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
