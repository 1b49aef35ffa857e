"""Web archives in Zstandard form, with a dictionary.

A file starts with a skippable frame that holds the dictionary, followed by one frame per
WARC record, so a reader can stream records or start at any frame. Pages with equal payloads
are stored once: one record is the response and the others are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import file_system, shared_folder, slices, stored

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A dictionary is trained on a file's first records: at most so many, so many bytes each.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_384, 65_536
BREAK = b"\r\n"
READ_BYTES = 1 << 16


class InvalidArchive(ValueError):
    """An archive whose frames, headers or lengths do not hold."""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None = None, fetched: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response with its payload, or a revisit with HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": fetched,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in headers.items()) + BREAK + block + BREAK * 2


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for the records, or empty bytes where they are too few to train one."""
    sample = [r[:SAMPLE_BYTES] for r in records]
    size = min(DICTIONARY_BYTES, sum(map(len, sample)) // 10)
    if len(sample) < 10 or size < 1024:
        return b""
    try:
        return zstandard.train_dictionary(size, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> None:
    """Write the dictionary's frame and then each record as a frame of its own."""
    first = [r for _, r in zip(range(SAMPLE_RECORDS), records, strict=False)]
    dictionary = train_dictionary(first)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for group in (first, records):
        for r in group:
            out.write(packer.compress(r))


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary's."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise InvalidArchive("the archive does not start with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = source.read(size)
    if len(dictionary) < size:
        raise InvalidArchive("the dictionary is cut short")
    if dictionary.startswith(zstandard.FRAME_HEADER):
        # Writers may store the dictionary as a compressed frame.
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
    rest = b""
    while rest or (rest := source.read(READ_BYTES)):
        frame, parts = opener.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
            elif not (rest := source.read(READ_BYTES)):
                raise InvalidArchive("a record's frame is cut short")
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(urn: str) -> int | None:
    kind, _, page = urn.strip("<>").rpartition(":")
    if kind != "urn:page":
        raise InvalidArchive(f"unknown record name {urn}")
    return None if page == "none" else int(page)


def parse_record(data: bytes) -> dict:
    """The fields of a record, after checks of its version, headers, lengths and digest."""
    head, found, rest = data.partition(BREAK * 2)
    if not found or not head.startswith(b"WARC/1.1\r\n"):
        raise InvalidArchive("a record has no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - set(fields)
    if missing:
        raise InvalidArchive(f"a record lacks {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != BREAK * 2:
        raise InvalidArchive("a record's length differs from its header")
    http, found, payload = rest[:length].partition(BREAK * 2)
    size = int(_fields(http).get("content-length", -1))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if not found or size < 0 or kind not in ("response", "revisit"):
        raise InvalidArchive("a record holds no HTTP response")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise InvalidArchive("a payload differs from its length or digest")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": _page(fields["warc-refers-to"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record per page and return the archives: ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a NULL html is an empty payload and other
    columns are ignored. Of equal payloads of at least ``min_revisit_bytes``, the page with the
    largest id is the response and the others revisit it. Pages without an id are responses.
    Repeated rows are written each, all as responses if they hold the largest id. A task that
    runs twice leaves an extra file that the returned list does not name.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    copies = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
    copies = copies.where("copies > 1").select("digest", "response")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0

        def records() -> Iterator[bytes]:
            nonlocal written
            for batch in slices(batches):
                for row in batch.to_pylist():
                    other = row["response"] if None not in (row["response"], row["page_id"]) and row["response"] != row["page_id"] else None
                    written += 1
                    yield record(row["page_id"], row["url"], row["html"].encode(), row["digest"], other)

        path = f"{folder}/archive-{uuid.uuid4().hex}.warc.zst"
        system, name = file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name, compression=None) as out:
            write_archive(out, records())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})

    return stored(pages.join(copies, "digest", "left").mapInArrow(run, "path string, records bigint"), folder, "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``path``, each checked as it is read."""
    schema = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = file_system(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as source:
                    for data in read_frames(source):
                        rows.append(parse_record(data) | ({} if payloads else {"payload": None}))
                        held += len(data)
                        if held > 1 << 24 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=types)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=types)

    # A row stands for a whole file, so the number of tasks follows the files, not the bytes.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)


def archived(pages: DataFrame, min_revisit_bytes: int = 1000, payloads: bool = True) -> DataFrame:
    """Write pages to new archives on shared storage and read their records back."""
    folder = shared_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, min_revisit_bytes), payloads)
