"""Write web pages to WARC archives compressed with a dictionary of their own, and read them."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks
from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize

#: A frame that decompressors skip; readers of .warc.zst files take the dictionary from it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of records from which an archive's dictionary is built, and of records per archive.
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 1 << 30
_LEVEL = 3


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _record(page: dict, date: str) -> bytes:
    """A response record with the page, or a revisit record that names an equal one."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary built from records; none if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=known)


def equal_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) for pages whose html another page with a larger id has too.

    A null html equals an empty one. Html of fewer than `least_bytes` bytes has no equals.
    Groups are reduced before the shuffle, so one html on a third of all pages is no burden.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html).alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    last = broadcast_if_small(materialize(last.drop("n"), "repeated_payloads"))
    return digests.join(last, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page to `.warc.zst` files in `folder`; returns (path, records).

    `pages` has page_id (distinct), url and html. Of pages with equal html, that with the
    largest page_id becomes a response record, and the others revisit records without the
    html. Each archive starts with a skippable frame that holds a Zstandard dictionary built
    from its first records; every record is a frame of its own, so it can be read alone.

    `folder` must be storage that all executors reach. Attempts of a task write files of
    different names, and the returned table lists only those of attempts that succeeded.
    """
    revisits = broadcast_if_small(materialize(equal_payloads(pages, least_bytes), "revisits"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        store, at = _files(folder)
        record = next(records, None)
        while record is not None:
            sample, size = [], 0
            while record is not None and size < SAMPLE_BYTES:
                sample.append(record)
                size += len(record)
                record = next(records, None)
            path = f"{at}/{uuid.uuid4().hex}.warc.zst"
            dictionary = _dictionary(sample)
            compressor, n = _compressor(dictionary), len(sample)
            with store.open_output_stream(path) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                for first in sample:
                    out.write(compressor.compress(first))
                while record is not None and size < ARCHIVE_BYTES:
                    out.write(compressor.compress(record))
                    size, n = size + len(record), n + 1
                    record = next(records, None)
            yield path, n

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for block in blocks(batches, "html") for page in block.to_pylist())
        for path, n in archives(records):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    store, at = _files(folder)
    store.create_dir(at)
    return materialize(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archive(stream: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive: page_id, url, record_type, refers_to, payload, its size and digest."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = stream.read(size)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    text = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=known).stream_reader(stream, read_across_frames=True), 1 << 16
    )
    number = lambda name: int(name) if (name := name.removeprefix("<urn:page:").removesuffix(">")) != "None" else None
    while text.readline():
        head = {}
        while line := text.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
            head[name] = value
        http, _, payload = text.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        text.read(4)
        revisit = head["WARC-Type"] == "revisit"
        yield {
            "page_id": number(head["WARC-Record-ID"]),
            "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"],
            "refers_to": number(head["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else payload,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:")
            if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }


_RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
_READ_BYTES = 4 << 20


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives whose `path` a table lists, with payloads.

    A revisit record has no payload; its size and digest are those of the html it stands for.
    """
    schema = pa.schema(
        [(n, pa.int64()) for n in ("page_id",)]
        + [("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _files(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                with store.open_input_stream(path) as stream:
                    for record in read_archive(stream):
                        held.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    parts = max(archives.count(), 1)
    return archives.select("path").repartition(parts, "path").mapInArrow(read, _RECORD)
