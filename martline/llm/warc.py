"""Web archives of pages: WARC records, each compressed by itself with a dictionary of its file.

An archive file starts with a skippable frame that holds a Zstandard dictionary built from the
file's own records. Every record follows as a frame of its own, so that any of them can be read
alone. A page whose payload another page already has becomes a ``revisit`` record that names
that page's record instead of holding the payload again.

Archives are rows of ``path``, ``length`` and ``content``, the columns of Spark's ``binaryFile``
source: ``read_archives`` takes a table of them as well as a folder of ``.warc.zst`` files.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
import struct
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions.dates import utc_now
from martline.llm.staging import staged

#: Magic numbers of the frame with the dictionary, and of any Zstandard frame.
DICTIONARY_FRAME, ZSTANDARD_FRAME = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES = 1 << 16
#: A dictionary is built from records spread over its file, of about so many bytes together.
SAMPLE_BYTES = 100 * DICTIONARY_BYTES
#: Bytes of records after which a file is closed; a longer record makes a longer file.
ARCHIVE_BYTES = 1 << 25
LEVEL = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids are UUIDs of the kind whose content is free: this mark, then the page's id.
MARK, NO_ID = 0x77617263, 0xFFF
#: Blanks and control characters would end an address or its line.
UNSAFE = re.compile(r"[\x00-\x20\x7f-\xa0]")
#: Payloads with at least this share of all pages are matched without a shuffle: a thousand at most.
FREQUENT = 1 / 1000


def record_id(page_id: int | None) -> str:
    """URN of the record of a page; a missing id has one of its own."""
    value = (page_id or 0) & (1 << 64) - 1
    high = NO_ID if page_id is None else value >> 62
    return UUID(int=MARK << 80 | 8 << 76 | high << 64 | 2 << 62 | value & (1 << 62) - 1).urn


def page_of(record: str) -> int | None:
    """Id of the page that a record id stands for."""
    value = UUID(record.strip("<>")).int
    high = value >> 64 & 0xFFF
    if high == NO_ID:
        return None
    found = high << 62 | value & (1 << 62) - 1
    return found - (1 << 64) if found >> 63 else found


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` is the page that has the same payload, if this one revisits it."""
    revisits = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisits else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}", f"WARC-Record-ID: <{record_id(page_id)}>",
            f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {UNSAFE.sub(lambda c: quote(c[0]), url)}")
    if revisits:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{record_id(refers_to)}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack_archive(records: list[bytes]) -> bytes:
    """An archive file of the given records."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=1024, d=8, f=18, accel=4)
    except zstandard.ZstdError:
        # Too few or too short records to learn from: the format allows for files without a dictionary.
        compress = zstandard.ZstdCompressor(LEVEL).compress
        return b"".join(map(compress, records))
    held = zstandard.ZstdCompressor(LEVEL).compress(dictionary.as_bytes())
    compress = zstandard.ZstdCompressor(LEVEL, dict_data=dictionary).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(held)), held, *map(compress, records)])


def _headers(file) -> dict[bytes, bytes]:
    """Header lines up to the empty one, by name in lower case; the first line stands under ''."""
    found = {b"": file.readline().rstrip(b"\r\n")}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(content: bytes):
    """Headers, HTTP headers and payload of every record of an archive file, one after another."""
    dictionary, start = None, 0
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_FRAME:
            start = 8 + size
            held = content[8:start]
            if struct.unpack_from("<I", held)[0] == ZSTANDARD_FRAME:
                held = zstandard.ZstdDecompressor().decompress(held)
            dictionary = zstandard.ZstdCompressionDict(held)
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(content)[start:], read_across_frames=True)
    with io.BufferedReader(stream, 1 << 17) as file:
        while file.peek(1):
            head = _headers(file)
            if not head[b""].startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            block = io.BytesIO(file.read(int(head[b"content-length"])))
            file.readline(), file.readline()
            http = _headers(block) if head.get(b"content-type", b"").startswith(b"application/http") else {}
            yield head, http, block.read()


def _with_first_copy(pages: DataFrame, html: str, least_bytes: int) -> DataFrame:
    """``pages`` with ``first``: the smallest id with the same payload, where several pages share it.

    Very frequent payloads are few and looked up by broadcast, so their pages are dealt out evenly.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", text.alias("html"),
                        F.sha2(text, 256).alias("same"))
    shared = (rows.where(F.octet_length("html") >= least_bytes).groupBy("same")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")))
    shared = staged(shared.where("n > 1"), "shared-payloads")
    often = F.col("n") >= F.lit(FREQUENT) * pages.count()
    frequent = F.broadcast(shared.where(often).select("same", F.col("first").alias("frequent")))
    rows = rows.join(frequent, "same", "left")
    own = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.expr("uuid()")))
    rows = rows.withColumn("same", F.when(F.col("frequent").isNull(), F.col("same")).otherwise(own))
    rows = rows.join(shared.where(~often).select("same", "first"), "same", "left")
    return rows.select("page_id", "url", "html", F.coalesce("frequent", "first").alias("first"))


def archive_pages(pages: DataFrame, html: str = "html", least_bytes: int = 0,
                  written_at: dt.datetime | None = None) -> DataFrame:
    """Archives of all ``pages`` (``page_id``, ``url`` and the ``html`` column), one record a row.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is
    the response, and the others revisit it. A NULL payload is empty, a NULL url is left out.
    Rows that repeat the smallest id are responses as well; among pages without an id only, all
    are. Columns beyond the three are not archived.
    """
    date = (written_at or utc_now()).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        task, files, records, held = TaskContext.get().partitionId(), 0, [], 0

        def archive():
            content = pack_archive(records)
            return pa.RecordBatch.from_pydict({"path": [f"pages-{task:05}-{files:05}.warc.zst"],
                                               "length": pa.array([len(content)], pa.int64()), "content": [content]})

        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns):
                page_id, first = page_id.as_py(), first.as_py()
                records.append(write_record(page_id, url.as_py(), payload.as_py().encode(),
                                            first if first != page_id else None, date))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield archive()
                    files, records, held = files + 1, [], 0
        if records:
            yield archive()

    return _with_first_copy(pages, html, least_bytes).mapInArrow(run, "path string, length long, content binary")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of pages in the ``content`` of archive files.

    Columns: ``page_id``, ``record_type``, ``url``, ``refers_to`` (page with the same payload, of
    revisits), ``payload_digest`` (SHA-1 in base 32) and ``payload_bytes``, both of the full payload,
    and with ``payloads`` the ``payload`` itself, NULL for revisits. A damaged payload raises an error.
    """
    schema = ("page_id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long"
              + (", payload binary" if payloads else ""))
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(content: bytes):
        for head, http, payload in read_records(content):
            kind, digest = head[b"warc-type"].decode(), head[b"warc-payload-digest"].decode().removeprefix("sha1:")
            refers, url = head.get(b"warc-refers-to"), head.get(b"warc-target-uri")
            response = kind == "response"
            if response and payload_digest(payload) != digest:
                raise ValueError(f"damaged payload in {head[b'warc-record-id'].decode()}")
            yield (page_of(head[b"warc-record-id"].decode()), kind, url and url.decode(),
                   page_of(refers.decode()) if refers else None, digest,
                   len(payload) if response else int(http[b"content-length"]), payload if response else None)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for _, c, k in zip(names, zip(*found), kinds)], names)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                found, held = [], 0
                for row in rows(content.as_py()):
                    found.append(row)
                    held += row[5]
                    if held >= ARCHIVE_BYTES:
                        yield batch_of(found)
                        found, held = [], 0
                if found:
                    yield batch_of(found)

    return archives.select("content").mapInArrow(run, schema)
