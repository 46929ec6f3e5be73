"""Importance resampling, periodic runs and web archives against plain Python. All texts are made up for the tests."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martline.llm import importance, warc
from martline.llm.staging import staged

TEXTS = [None, "", " \n\t", "one two three " * 9, "One TWO three " * 9, "Ünï 漢字 x-y 42 " * 8, "w " * 60_000,
         "a b " * 12 + "c " * 7, *(" ".join(f"word{i * j % 17}" for j in range(25 + i)) for i in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine", "own") for i, t in enumerate(TEXTS)]
    # A repeated row and a missing id; both other columns are called like new ones.
    rows += [rows[-1], (None, "one two three " * 9, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, Runs string, weight string")


def plain_words(text, longest):
    kept = "".join(c.lower() if c.isascii() and c.isalnum() else c if ord(c) > 127 else " " for c in text or "")
    words = [w for w in kept.split(" ") if w]
    return words, [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_equal_plain_python(spark, docs, longest):
    target = spark.createDataFrame([("word1 word2 two three",), (None,), ("",)], "text string")
    gains = importance.learn_gains(docs, target, longest=longest, buckets=97)
    rows = docs.collect()
    runs = [[zlib.crc32(f.encode()) % 97 for f in plain_words(r.text, longest)[1]] for r in rows]
    own = Counter(b for r in runs for b in r)
    wanted = Counter(zlib.crc32(f.encode()) % 97 for f in plain_words("word1 word2 two three", longest)[1])
    assert gains == [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 97) / ((own[b] + 1) * (wanted.total() + 97))))
                     for b in range(97)]
    expected = []
    for row, found in zip(rows, runs):
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        name = f"7:{'' if row.doc_id is None else row.doc_id}"
        noise = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([row.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    open_ = [e for e, r in zip(expected, rows) if len(plain_words(r.text, 1)[0]) >= 20]
    best = sorted(open_, key=lambda e: (-e[3], e[0] is not None, e[0] or 0))
    for rank, row in enumerate(best[:len(open_) * 40 // 100], 1):
        row[4] = rank
    scored = importance.score(docs, gains, longest=longest, seed=7)
    assert "Runs" in scored.columns and scored.columns.count("weight") == 1
    found = importance.draw(scored, percent=40).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, expected)))


def test_kth_key_among_ties(spark):
    keys = [(i % 7, i // 40 or None) for i in range(400)]
    rows = spark.createDataFrame([(k,) for k in keys], "key struct<falls:long,id:long>")
    ordered = sorted(keys, key=importance._order)
    assert [importance.kth_key(rows, k) for k in (1, 57, 399, 400)] == [ordered[i] for i in (0, 56, 398, 399)]


def plain_runs(words):
    """Every maximal stretch per period, by extending each position to the right."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_pages_are_read_back_from_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    html = [None, "", "<p>same</p>", "<p>same</p>", "é" * 30_000, *(f"<html><body>{'text ' * (i % 40)}{i % 90}</body>" for i in range(300))]
    rows = [(i - 2, [f"https://example.org/{i}", None, "http://a b\r\nWARC-Type: x"][i % 3], h, "x") for i, h in enumerate(html)]
    # Repeats of the smallest id of a payload and of another one, and a missing id.
    rows += [rows[2], rows[3], (None, None, "<p>same</p>", "x"), (2**63 - 1, None, "last", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first string")
    archives = staged(warc.archive_pages(pages), "archives")
    assert archives.count() > 1
    found = warc.read_archives(archives).collect()
    first = {}
    for page, _, text, _ in rows:
        if page is not None:
            first[text or ""] = min(page, first.get(text or "", page))
    expected = [(page, len((text or "").encode()), None if first[text or ""] == page else first[text or ""])
                for page, _, text, _ in rows]
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.refers_to)) for r in found)
    texts = {r[0]: r[2] or "" for r in rows}
    for row in found:
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
        assert row.payload_digest == warc.payload_digest(texts[row.page_id].encode())
        assert row.payload is None if row.refers_to is not None else row.payload.decode() == texts[row.page_id]
    assert {r.url for r in found if r.page_id == 0} == {"http://a%20b%0D%0AWARC-Type:%20x"}
    short = warc.read_archives(warc.archive_pages(pages.where("page_id between -1 and 1").distinct(), least_bytes=12), False)
    assert short.where(F.col("record_type") == "revisit").isEmpty() and "payload" not in short.columns


def test_archives_have_their_dictionary_in_front():
    records = [warc.write_record(i, None, b"<html>%d some text</html>" % i * 9, None, "2024-01-01T00:00:00Z") for i in range(500)]
    content = warc.pack_archive(records)
    assert int.from_bytes(content[:4], "little") == warc.DICTIONARY_FRAME
    assert len(content) < len(b"".join(map(warc.zstandard.ZstdCompressor().compress, records)))
    assert [head[b"warc-record-id"].decode() for head, _, _ in warc.read_records(content)] == [
        f"<{warc.record_id(i)}>" for i in range(500)]
    assert [warc.page_of(warc.record_id(i)) for i in (None, 0, -1, -2**63, 2**63 - 1)] == [None, 0, -1, -2**63, 2**63 - 1]
    damaged = content[:-40] + bytes(20) + content[-20:]
    with pytest.raises(warc.zstandard.ZstdError):
        list(warc.read_records(damaged))
