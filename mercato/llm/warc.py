"""Web pages as compressed WARC archives, and back.

Each file is a run of Zstandard frames.  The first is a skippable frame that holds the
dictionary, built from records of that file; then each record is a frame of its own, so it can
be read alone.  An empty skippable frame, which every decoder passes over, stands between
records: it is the line separator with which Spark's text writer commits the files, on any
store that Spark can write to.

A payload seen before is not stored again: its record is a revisit of the first page with it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import scratch_path, shared_dir

LEAST_SHARED = 100
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
DICTIONARY_FRAME, GAP_FRAME = 0x184D2A5D, 0x184D2A50
GAP = struct.pack("<II", GAP_FRAME, 0)
PIECE = 16 << 10


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload, of at least 100 bytes,
    an earlier page (by id) has, too."""
    shared_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    payloads = (pages.select("page_id", F.sha2(html, 256).alias("digest"),
                             F.octet_length(html).alias("_size"))
                .where(F.col("_size") >= LEAST_SHARED).drop("_size").checkpoint())
    firsts = (payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                             F.count("*").alias("_n"))
              .where("_n > 1").drop("_n"))
    return (payloads.join(firsts, "digest").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit, which has the response's headers only."""
    page = "" if page is None else page
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page}")
    more = "" if refers_to is None else (
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{page}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\n"
            f"{more}WARC-Payload-Digest: sha256:{sha256(payload).hexdigest()}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records; where there are too few to train one, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, url, html or b"", refers_to, date) for batch in batches
                   for page, url, html, refers_to in zip(*(batch.column(k).to_pylist() for k in range(4))))
        sample, size = [], 0
        for one in records:
            sample.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = build_dictionary(sample)
        raw = dictionary.as_bytes()
        writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        frames, size = [struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw], 0
        for one in chain(sample, records):
            frames.append(writer.compress(one))
            size += len(frames[-1])
            if size > SAMPLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are
    ignored) to new files in ``path``, one per partition.  A NULL ``html`` is an empty payload, a
    NULL ``url`` is named after the page.  A page without an id is always a response, and pages
    that share an id are each compared by payload.  ``date`` is when the pages were fetched; now,
    if not given.  An empty table writes no archive."""
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select("page_id", "url", F.col("html").cast("binary").alias("html"),
                         F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
            .join(shared_payloads(pages), ["page_id", "digest"], "left"))
    frames = rows.select("page_id", "url", "html", "refers_to").mapInArrow(_frames(when), "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=GAP.decode())


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, decompressed one at a time."""
    at, reader, view = 0, zstandard.ZstdDecompressor(), memoryview(archive)
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic == DICTIONARY_FRAME:
            reader = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
        if magic & 0xFFFFFFF0 == GAP_FRAME:
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("an archive ends within a record")
            parts.append(frame.decompress(view[at:at + PIECE]))
            at = min(at + PIECE, len(archive))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse(one: bytes) -> dict:
    """Headers of a record and what is known of its payload, checked against its digest."""
    head, _, rest = one.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    if fields["WARC-Type"] == "response" and sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(),
           "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """One row per record; with ``payload``, also the payload of responses as bytes."""
    columns = COLUMNS | ({"payload": pa.binary()} if payload else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(columns.items()))
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for one in records_of(archive.as_py()):
                    rows.append({k: v for k, v in parse(one).items() if k in columns})
                    size += len(one)
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long" + ", payload binary" * payload))


def archived_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, then list the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(folder, "pages.parquet")), path)
    return read_archives(spark, path).drop("url")
