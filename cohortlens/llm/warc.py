"""Web archives: writing pages as WARC records and reading archives that may be damaged.

Every record is a gzip member of its own. A payload that another page already
has is written as a revisit, which names that page and repeats its digest.

The reader checks each record (compression, headers, lengths, payload digest).
After a failed check it looks for the next member or version line that starts a
valid record and goes on there; the bytes in between are reported as a gap.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import NO_ID, packed, same_row, stored
from cohortlens.sources.storage import scratch_path

READ_BYTES = 1 << 20
STARTS = (b"\x1f\x8b\x08", b"WARC/1.")
RECORDS = "path string, start long, end long, record_type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


class Damaged(ValueError):
    """A record failed a check."""


def record_bytes(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(uri, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 64 << 20, shared_from: int = 100) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to archives in ``folder``; returns their paths.

    Of equal payloads of at least ``shared_from`` bytes the page with the smallest
    id is written in full, the others revisit it. Rows that repeat an id and a
    payload are all written in full. A NULL page is an empty payload, a NULL URL
    an empty one, a NULL id is written as ``none`` and counts as the smallest.
    ``folder`` is a URI that all executors can write to. A task that is run again
    writes new files, and only files of finished tasks are returned.
    """
    frame = packed(pages.select("page_id", "url", "html"), "page_id", "html")
    digests = frame.where(F.octet_length("text") >= shared_from).select("id", "row_hash", F.sha2("text", 256).alias("digest"))
    digests = stored(digests, "payload-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = digests.join(first, "digest").where("id > first").select("id", "row_hash", "first").distinct()
    rows = frame.join(revisits, same_row(frame, revisits), "left").select(frame["id"], "rest.url", "text", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, out = None, None
        name_of = lambda i: "none" if i == NO_ID else str(i)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("id", "url", "text", "first"))):
                page, url, html, refers = (v.as_py() for v in row)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                deflate = zlib.compressobj(4, wbits=31)
                record = record_bytes(name_of(page), url or "", date, (html or "").encode(), None if refers is None else name_of(refers))
                out.write(deflate.compress(record) + deflate.flush())
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stored(rows.mapInArrow(write, "path string"), "archives")


class Archive:
    """Random access to a file with one block in memory."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.size, self.at, self.block = self.file.size(), 0, b""

    def read(self, start: int, length: int = 1) -> memoryview:
        """At least ``length`` bytes from ``start``, fewer at the end of the file."""
        if start < self.at or start + length > self.at + len(self.block):
            self.file.seek(start)
            self.at, self.block = start, self.file.read(max(length, READ_BYTES))
        return memoryview(self.block)[start - self.at :]


def read_record(archive: Archive, start: int) -> tuple[dict, int]:
    """The record that starts at ``start`` and the place after it; raises ``Damaged``."""
    if bytes(archive.read(start, 3)[:3]) == STARTS[0]:
        inflate, parts, end = zlib.decompressobj(wbits=31), [], start
        while not inflate.eof:
            piece = archive.read(end)
            if not len(piece):
                raise Damaged("the member is cut off")
            try:
                parts.append(inflate.decompress(piece))
            except zlib.error as e:
                raise Damaged(str(e)) from e
            end += len(piece) - len(inflate.unused_data)
        record, whole = b"".join(parts), True
        head, _, block = record.partition(b"\r\n\r\n")
    else:
        length, whole = 1 << 14, False
        while (close := bytes(archive.read(start, length)[:length]).find(b"\r\n\r\n")) < 0:
            if length > 1 << 20 or start + length > archive.size:
                raise Damaged("the headers don't end")
            length *= 2
        head = bytes(archive.read(start, close)[:close])
    if not head.startswith(STARTS[1]):
        raise Damaged("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not (size := fields.get("content-length", "")).isdigit():
        raise Damaged("no length")
    if not whole:
        begin = start + len(head) + 4
        end = begin + int(size) + 4
        if end > archive.size:
            raise Damaged("the record is cut off")
        block = bytes(archive.read(begin, end - begin)[: end - begin])
    if len(block) != int(size) + 4 or not block.endswith(b"\r\n\r\n"):
        raise Damaged("the length is wrong")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = fields.get("warc-type")
    if kind == "revisit":
        stated = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(stated[0]) if stated and stated[0].isdigit() else None
    elif digest and hashlib.sha256(payload).hexdigest() != digest:
        raise Damaged("the payload's digest is wrong")
    else:
        size = len(payload)
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    found = {"record_type": kind, "record_id": name("warc-record-id"), "uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to")}
    return found | {"payload_bytes": size, "payload_digest": digest or None, "payload": payload if kind != "revisit" else None}, end


def next_start(archive: Archive, start: int) -> int:
    """The next place from ``start`` on where a member or a version line may begin, or the file's end."""
    while start < archive.size:
        block = bytes(archive.read(start, 8))
        found = [p for p in map(block.find, STARTS) if p >= 0]
        if found:
            return start + min(found)
        start += max(1, len(block) - 7)
    return archive.size


def salvage(path: str) -> Iterator[dict]:
    """All valid records of an archive in order, and a ``gap`` for each run of bytes that belongs to none."""
    archive, start, gap = Archive(path), 0, None
    while start < archive.size:
        try:
            record, end = read_record(archive, start)
        except Damaged:
            gap = start if gap is None else gap
            start = next_start(archive, start + 1)
            continue
        if gap is not None:
            yield {"path": path, "start": gap, "end": start, "record_type": "gap"}
            gap = None
        yield record | {"path": path, "start": start, "end": end}
        start = end
    if gap is not None:
        yield {"path": path, "start": gap, "end": archive.size, "record_type": "gap"}


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives named in ``path``, one archive per task at a time.

    Columns: ``path``, ``start``, ``end``, ``record_type`` (``gap`` for bytes that
    belong to no valid record), ``record_id``, ``uri``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits) and ``payload``, which is NULL for revisits and without ``payloads``.
    A path named twice is read twice.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for record in salvage(path):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = paths.where("path is not null")
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages as archives in the shared checkpoint folder and list the records read back from them."""
    folder = scratch_path(pages.sparkSession, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    number = lambda c: F.expr(f"try_cast({c} as bigint)")
    records = read_archives(write_archives(pages, folder, date), payloads=False).where("record_type <> 'gap'")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
