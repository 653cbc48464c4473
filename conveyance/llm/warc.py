"""WARC archives: written one gzip member a record, read back in sequence.

The writer makes archives that any WARC tool can read. The reader holds one record at a
time: it inflates a member piece by piece, takes the header up to the blank line, then as
many bytes as Content-Length says, and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm.stored import stored
from conveyance.workspace import fresh_path

PIECE = 1 << 16
# Uncompressed payload bytes after which the writer begins another archive.
ARCHIVE_BYTES = 1 << 30
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive breaks off, or a record does not hold what its header says."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()),
                     packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()])


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as the pieces that it inflates to."""
    rest = file.read(PIECE)
    while rest:
        inflater = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflater.eof:
                rest = rest or file.read(PIECE)
                if not rest:
                    raise WarcError("the archive breaks off within a record")
                out = inflater.decompress(rest)
                rest = inflater.unused_data
                yield out

        yield pieces()
        rest = rest or file.read(PIECE)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in order; raises ``WarcError`` for a
    record that is not framed as its header says or, if it has a payload, fails its digest."""
    for pieces in _members(file):
        held = bytearray()
        while (end := held.find(b"\r\n\r\n")) < 0:
            if (piece := next(pieces, None)) is None:
                raise WarcError("a record has no end of header")
            held += piece
        version, *lines = held[:end].decode("utf-8").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        if not version.startswith("WARC/") or not headers.get("content-length", "").isdigit():
            raise WarcError("a record has no version or length")
        del held[:end + 4]
        for piece in pieces:
            held += piece
        length = int(headers["content-length"])
        if held[length:] != b"\r\n\r\n":
            raise WarcError("a record is not as long as its header says")
        block = bytes(held[:length])
        if headers.get("warc-type") == "response" and "warc-payload-digest" in headers:
            payload = block.partition(b"\r\n\r\n")[2]
            if headers["warc-payload-digest"] != f"sha1:{payload_digest(payload)}":
                raise WarcError("a payload does not match its digest")
        yield headers, block


def _page_record(page: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "").split()),
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response"}
    if first is None or first == page:
        return record_bytes(headers, http + payload)
    return record_bytes(headers | {"WARC-Type": "revisit", "WARC-Profile": _REVISIT,
                                   "WARC-Refers-To": f"<urn:page:{first}>"}, http)


def _write(folder: str):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "first_id"))):
                page, url, payload, first = (x.as_py() for x in row)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_page_record(page, url, payload, first))
                size, count = size + len(payload), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": [count]})
                    out, size, count = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": [count]})
    return emit


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; returns ``archive`` (its path in
    shared storage) and ``n_records``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest
    ``page_id`` is stored whole and the others refer to it. A null html is an empty payload. Each
    attempt of a task writes files of its own, and only those of finished tasks are listed.
    """
    folder = folder or fresh_path(pages.sparkSession, "warc")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= least_revisit_bytes, F.sha2("payload", 256)))
    copied = (rows.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return stored(rows.join(copied, "digest", "left").select("page_id", "url", "payload", "first_id")
                  .mapInArrow(_write(folder), "archive string, n_records long"), "warc-list")


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _describe(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if headers.get("warc-type") == "revisit":
        size = next((int(line.partition(b":")[2]) for line in head.split(b"\r\n")
                     if line.lower().startswith(b"content-length:")), None)
    return {"page_id": _page(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "record_type": headers.get("warc-type"), "refers_to": _page(headers.get("warc-refers-to")),
            "payload": payload if headers.get("warc-type") == "response" else None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    for path in (path for batch in batches for path in batch.column("archive").to_pylist()):
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        rows, size = [], 0
        with store.open_input_stream(name, compression=None) as file:
            for headers, block in read_records(file):
                rows.append(_describe(headers, block))
                size += len(block) + 1024
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the files named in ``archive``: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base32), ``record_type``, ``refers_to`` and ``payload`` (null for
    revisits). Length and digest are those of the full payload for revisits too."""
    # A number of its own keeps Spark from merging the short list of paths into one task.
    tasks = max(1, min(archives.count(), 4 * archives.sparkSession.sparkContext.defaultParallelism))
    return (archives.select("archive").repartition(tasks)
            .mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, "
                               "record_type string, refers_to long, payload binary"))
