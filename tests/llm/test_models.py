"""Trained models on held-out rows, and vector search against brute force. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martline.llm import language, quality, topk

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "eit", "ver"], "cc": ["eau", "oux", "ié", "que"]}


def sentence(random, lang, words=30):
    return " ".join("".join(random.choice(SYLLABLES[lang], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(4)
    rows = [(i, sentence(random, lang), lang) for i in range(240) for lang in [["aa", "bb", "cc"][i % 3]]]
    rows += [(900, None, "aa"), (901, "", None), (902, "123 -- 456", "bb"), (903, rows[0][1] * 200, None), rows[5]]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, lang_pred string")


def test_languages_of_held_out_texts(docs):
    held_out = F.col("doc_id") % 4 == 2
    model = language.learn_languages(docs, ~held_out)
    found = language.identify(docs, model)
    assert found.count() == docs.count()
    aside = found.where(held_out & (F.col("doc_id") < 900))
    assert aside.where("lang_pred = lang").count() >= 0.95 * aside.count()
    odd = {r.doc_id: r for r in found.where("doc_id >= 900").collect()}
    assert [odd[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.lang_score <= 1 for r in odd.values())


def test_rejected_languages_go(docs):
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {900, 901, 902} and len(ids) >= 235


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"], ["bb", "cc"]])
def test_languages_left_out_of_training_are_rejected(learned):
    random = np.random.default_rng(6)
    labels = learned * 80
    model = language.train([sentence(random, lang) for lang in labels], labels)
    for lang in SYLLABLES:
        for words in (4, 30):
            accepted = [model.predict(sentence(random, lang, words))[2] for _ in range(50)]
            assert all(accepted) if lang in learned else not any(accepted)
    assert model.predict(f"{sentence(random, learned[0], 4)} 4045 6507 5468 1188")[2]


def test_language_without_rows(docs):
    none = docs.where("false")
    assert language.keep_identified(none).isEmpty()
    assert {r.lang_pred for r in language.identify(docs, language.learn_languages(none)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, docs):
    # Texts of the second kind of syllables count as bad.
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("lang") != "bb").cast("int").alias("quality"))
    held_out = F.col("doc_id") % 5 == 0
    found = quality.score_quality(docs, quality.learn_quality(docs, labels, ~held_out))
    rows = found.where(held_out & (F.col("doc_id") < 900)).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.lang != "bb") for r in rows]) >= 0.9
    assert found.where("quality_score between 0 and 1").count() == docs.count()


def test_long_texts_score_as_their_parts_do(docs):
    random = np.random.default_rng(0)
    model = quality.train([b"good " * 50, b"bad! " * 50] * 8, [1, 0] * 8, 0.5)
    long = bytes(random.integers(97, 123, quality.BLOCK * (quality.BLOCKS_AT_ONCE + 3)).astype(np.uint8))
    together = quality.scores(model, [b"", b"good " * 50, long, b"bad! " * 50])
    alone = [quality.scores(model, [t])[0] for t in (b"", b"good " * 50, long, b"bad! " * 50)]
    assert np.allclose(together, alone, atol=1e-5)
    assert together[1] > 0.8 and together[3] < 0.2


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(0, 1, (400, 12)).round(1)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 6), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (None, [9.0] * 12)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 400, 40):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in topk.top_k(table, F.col("vec_id") % 40 == 0).collect()} == expected


def test_search_among_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert topk.top_k(table.where("false"), F.lit(True)).isEmpty()
