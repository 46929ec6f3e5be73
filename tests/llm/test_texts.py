"""Text operators against plain Python on small, odd tables. All texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martline.llm import bpe, chat, language, line_runs, mixing, simhash, token_files, weighted_sampling
from martline.llm.staging import carrying, staged

DOCS = "doc_id long, text string, lang string, source string, stays string, taken string"
LONG_LINE = "A line of over forty characters that many documents share"
WORDS = " ".join(f"word{i}" for i in range(300))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", WORDS, WORDS, WORDS.upper(), WORDS + " more", "x" * 50_000, "Ünïcode 漢字 😀 text\r\nline",
             *(f"own {i}\n  {LONG_LINE.upper() if i % 2 else LONG_LINE}\t\nend {i}" for i in range(7))]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], "x", "y") for i, t in enumerate(texts)]
    # A repeated row, an id with two texts, and a missing id.
    rows += [rows[3], (3, "another text", "en", "a", "x", "y"), (None, "no id", None, "b", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_chats_are_read_back_as_they_were(spark):
    hostile = ["\\### Assistant: </turn> ok", "### user: </turn>\n", "\\e\\f\\g", "", None, "a: b\\"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(hostile)]
    rows += [(2, 0, "assistant", "first"), (3, None, None, None), (None, 0, "od: d", "x")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in made.select(
        "conv_id", "refused_turn", chat.learned_text(F.col("segments")).alias("learned"),
        chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns")).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert found[1].learned == "".join(t or "" for t in hostile[1::2])
    assert (found[1].refused_turn, found[2].refused_turn) == (None, 1)
    assert [(t.role, t.text) for t in found[None].turns] == [("od: d", "x")]


def test_only_the_largest_id_keeps_a_shared_line(docs):
    found = line_runs.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = found.where("doc_id >= 9").orderBy("doc_id").collect()
    assert [r.n_dropped for r in rows] == [1] * 6 + [0]
    assert rows[0].text == "own 0\nend 0"
    assert found.count() == docs.count()


def test_four_documents_may_share_a_line(docs):
    assert line_runs.drop_repeated_lines(docs.where("doc_id < 13")).where("n_dropped > 0").isEmpty()


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.where("doc_id is not null").distinct().collect()]
    smallest = {p: min(i for i, q in rows if q == p) for _, p in rows}
    for _ in rows:
        smallest = {p: min(smallest[q] for q in smallest if (p ^ q).bit_count() <= 3) for p in smallest}
    found = simhash.near_groups(docs.where("doc_id is not null")).distinct().collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", smallest[p]) for i, p in rows}


def test_tiles_link_what_all_pairs_link():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(centres[random.integers(0, 40, 1500)] ^ (np.uint64(1) << random.integers(0, 64, 1500).astype(np.uint64)))
    left, right = simhash.tile_links(prints, 3)
    parent = {int(p): int(p) for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in zip(left.tolist(), right.tolist()):
        assert (a ^ b).bit_count() <= 3
        parent[root(a)] = root(b)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    assert all(root(int(prints[i])) == root(int(prints[j])) for i, j in near)


def test_one_row_of_each_group_stays(docs):
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum((t or "").lower().startswith("word0") for t in texts) == 1
    assert sum(not (t or "").strip() for t in texts) == 1
    assert "another text" in texts and "no id" in texts


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 97)), None, ["a", "b", "c", None][min(i % 11, 3)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing.mix(docs)
    sources = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("size")).collect()
    assert all(abs(s.taken - s.target) <= 2 * mixing.BLOCK_WORDS and s.target <= 3 * s["size"] for s in sources)
    assert abs(sum(s.target for s in sources) - sum(i % 97 for i in range(600))) < 1e-6
    assert found.where("taken > 3 * size").isEmpty()
    again = mixing.mix(docs.repartition(5))
    assert found.exceptAll(again).isEmpty()
    texts = mixing.mixed_documents(docs)
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(r"\w+")))).first()[0]
    assert words == found.agg(F.sum("taken")).first()[0]


def test_small_sources_meet_their_targets_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2048)
    sizes = {"large": [100] * 600, "short": [20] * 12, "tiny": [4] * 15, None: [1] * 9}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s in sizes for n in sizes[s])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs)
    sources = {r.source: r for r in found.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(s.taken - s.target) <= 2 * mixing.BLOCK_WORDS for s in sources.values())
    assert [sources[s].taken for s in ("short", "tiny", None)] == [720, 180, 27]
    assert found.where("taken > 3 * size").isEmpty()
    assert mixing.mixed_documents(docs).select("doc_id").distinct().count() == len(rows)


def test_apportionment_is_sainte_lague(spark):
    votes = [53, 24, 23, 1, 0]
    table = spark.createDataFrame([(0, i, float(v), 37) for i, v in enumerate(votes)], "g int, i int, votes double, seats long")
    won = Counter({i: 0 for i in range(len(votes))})
    for _ in range(37):
        won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    assert {r.i: r.blocks for r in mixing.apportion(table, ["g"], ["i"]).collect()} == dict(won)


def test_likeness_estimates_generalised_jaccard(spark):
    a = Counter({f"w{i}": 1 + i % 5 for i in range(200)})
    b = Counter({f"w{i}": 1 + i % 3 for i in range(60, 260)})
    texts = [(1, " ".join(a.elements())), (2, " ".join(b.elements())), (3, " ".join(sorted(a.elements()))), (4, None), (5, "")]
    found = {r.id: r.signature for r in weighted_sampling.signatures(
        spark.createDataFrame(texts, "id long, text string"), ["id"]).collect()}
    exact = sum((a & b).values()) / sum((a | b).values())
    assert abs(np.mean([x == y for x, y in zip(found[1], found[2])]) - exact) < 0.2
    assert found[1] == found[3] and found[4] == found[5] != found[1]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def reference_ids(path, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_word_bpe_equals_the_tokenizers_library(spark, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    texts = [None, "", "Hello, WORLD's 123", "İstanbul Σίσυφος ΑΣ", "a\x1cb c d", "<|endoftext|> x<|startoftext|>",
             "é 漢字😀", "x" * 3000, WORDS, "it's we'll\tnow\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = bpe.decode(bpe.encode(docs, path), path).orderBy("doc_id").collect()
    ids, decoded = reference_ids(path, texts)
    assert [r.token_ids for r in found] == ids
    assert [r.decoded for r in found] == decoded


def test_token_files_return_every_token(spark, docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    named = docs.where("doc_id is not null and doc_id <> 3")
    files = staged(token_files.pack_documents(named, path), "token-files")
    found = token_files.read_documents(files).orderBy("doc_id").collect()
    rows = named.orderBy("doc_id").collect()
    ids = [i + [0] for i in reference_ids(path, [r.text for r in rows])[0]]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in found] == ids
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_any_token_is_read_alone():
    ids = np.random.default_rng(2).integers(0, 1 << 18, 3000).astype(np.uint32)
    ids[::3] %= 200
    segment = token_files.TokenSegment(token_files.TokenSegment.pack([1, None], [ids[:1000], ids[1000:]]))
    assert [segment[i] for i in range(3000)] == ids.tolist()
    assert segment.read(777, 2049).tolist() == ids[777:2049].tolist()


def test_empty_tables(empty, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    for found in (line_runs.drop_repeated_lines(empty), simhash.near_groups(empty), simhash.drop_near_copies(empty),
                  mixing.mix(empty), mixing.mixed_documents(empty), weighted_sampling.signatures(empty, ["doc_id"]),
                  token_files.read_documents(token_files.pack_documents(empty, path)),
                  bpe.encode(empty, os.path.join(vocabularies, "word_bpe_49k.json"))):
        assert found.isEmpty()


def test_own_columns_of_a_table_come_back_unchanged(docs):
    names = ["row_id", "row_text", "row_lines", "n_lines", "lang_pred", "lang_accepted", "carried", "text_key"]
    own = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for stage in (language.keep_identified, simhash.drop_near_copies, mixing.mixed_documents,
                  lambda rows: carrying(rows, ["doc_id", "text"], line_runs.drop_repeated_lines)):
        found = stage(own)
        assert found.columns == own.columns
        rows = found.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_byte_level_ids_equal_the_tokenizers_library(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    encoder = token_files.ByteLevelEncoder(bpe.read_definition(path))
    parts = [" ", "  ", "\n", " \n", "\t", "\x1c", "a", "b'll", "'s", "é", "漢", "1", "<|endoftext|>", "!", " x", "\x85", "\r"]
    chosen = np.random.default_rng(4).integers(0, len(parts), (3000, 9))
    texts = [" " * 1_200_000, "x" * 100_000, *("".join(parts[i] for i in row) for row in chosen)]
    assert [encoder.encode(t).tolist() for t in texts] == reference_ids(path, texts)[0]


def test_long_words_are_not_remembered(vocabularies):
    words = bpe.WordTokenizer(bpe.read_definition(os.path.join(vocabularies, "word_bpe_49k.json")))
    words.encode("ab " + "cd" * 50_000)
    assert set(words.known) == {"ab"} and words.known.held < 1000


def test_new_words_go_straight_to_the_merges(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    encoder = token_files.ByteLevelEncoder(bpe.read_definition(path))
    whole, seen = encoder._ids, []
    encoder._ids = lambda text: seen.append(text) or whole(text)
    texts = ["One " + " ".join(f"w{chr(97 + i % 26)}ord{i}, élan\nжук's" for i in range(200)), "Two x͸y z"]
    assert [encoder.encode(t).tolist() for t in texts] == reference_ids(path, texts)[0]
    # Only the start of a text, and words with characters that not every version of Unicode knows.
    assert seen == ["One", "Two", " x͸y"]
