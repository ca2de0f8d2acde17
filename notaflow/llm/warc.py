"""Web archive files with a two-level capture index.

Pages become gzip-compressed WARC records, one file per task. The index sorts captures by a key
of the reversed host, the path and the page id, packs them into compressed blocks and ends each
index file with a sparse directory: one entry per block. A lookup searches the directory, then
the block, then reads just the bytes of the record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.llm.files import Inputs, Output, new_folder

REVISIT_BYTES = 1000  # shorter payloads are always stored in full
BLOCK_CAPTURES = 500
INDEX_FILE_CAPTURES = 100_000
RECORD_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time


@dataclass(frozen=True)
class Archive:
    """Where the index of an archive lies: the first key and the path of each index file."""

    first_keys: list[str]
    index_files: list[str]


def capture_key(url, page_id):
    """Host labels reversed, then the rest of the URL, then the page id; nulls count as empty."""
    url = F.coalesce(F.lower(F.trim(url)), F.lit(""))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1)
    rest = F.regexp_replace(url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*", "")
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    tail = F.coalesce(page_id.cast("string"), F.lit(""))
    return F.regexp_replace(F.concat(labels, F.lit(")"), rest), r"[\x00-\x20]", "%20"), tail


def _record(kind: str, url: str, page: str, digest: str, size: int, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {url}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n", 1, mtime=0)


def read_record(data: bytes) -> dict:
    """Headers and payload of one compressed record; checks the digest of a stored payload."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To", "")
    return {"record_type": fields["WARC-Type"], "payload": payload, "payload_bytes": size, "payload_digest": digest, "refers_to": int(refers[10:-1]) if refers else None}


def write_archive(pages: DataFrame, folder: str | None = None) -> Archive:
    """Write every page as a record and index the records.

    Among pages with equal payloads of at least REVISIT_BYTES bytes the one with the largest
    page_id is stored; the others refer to it. A null html counts as empty, a null url as an empty
    one. Rows that repeat a page_id are records of their own.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    stored = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(digest.alias("same")).agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    key, tail = capture_key(F.col("url"), F.col("page_id"))
    plan = rows.withColumn("digest", digest).join(stored, F.col("digest") == F.col("same"), "left").select(
        key.alias("surt"), tail.alias("page"), F.regexp_replace("url", r"[\r\n]", "%0A").alias("url"), "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).cast("long").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            found = []
            for surt, page, url, html, sha, refers in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or Output(f"{folder}/data", ".warc.gz")
                payload = html.encode()
                record = _record("response" if refers is None else "revisit", url, page, sha, len(payload), payload if refers is None else b"", refers)
                found.append((f"{surt} {page}", out.path, out.write(record), len(record)))
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "file", "offset", "length"), f)) for f in found], CAPTURES)
        if out:
            out.stream.close()

    CAPTURES = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    plan.mapInArrow(write, "key string, file string, offset long, length long").write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.parquet(f"{folder}/captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory, lines = None, [], []

        def flush() -> None:
            block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 1, mtime=0)
            directory.append([lines[0][0], out.write(block), len(block)])
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or Output(f"{folder}/index", ".idx")
                lines.append(line)
                if len(lines) == BLOCK_CAPTURES:
                    flush()
        if out:
            if lines:
                flush()
            tail = gzip.compress(json.dumps(directory).encode(), 1, mtime=0)
            out.write(tail + struct.pack("<Q", len(tail)))
            out.stream.close()
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "file": [out.path]})

    files = max(1, -(-captures.count() // INDEX_FILE_CAPTURES))
    order = captures.repartitionByRange(files, "key").sortWithinPartitions("key", "file", "offset")
    found = sorted(order.mapInArrow(index, "first_key string, file string").collect())  # one row per index file
    return Archive([f.first_key for f in found], [f.file for f in found])


class ArchiveReader:
    """Finds captures by key: file list, then directory, then block, then record."""

    def __init__(self, archive: Archive) -> None:
        self.archive, self.inputs = archive, Inputs()
        self.directory: tuple[str, list] = ("", [])
        self.block: tuple[tuple[str, int], dict[str, list]] = (("", 0), {})

    def _open(self, path: str) -> list:
        if self.directory[0] != path:
            end = self.inputs.open(path).size()
            size = struct.unpack("<Q", self.inputs.read(path, end - 8, 8))[0]
            self.directory = (path, json.loads(gzip.decompress(self.inputs.read(path, end - 8 - size, size))))
        return self.directory[1]

    def captures(self, key: str) -> list:
        """(key, file, offset, length) of all captures of a key; equal keys may span blocks."""
        found: list = []
        at = bisect_right(self.archive.first_keys, key) - 1
        while at >= 0:
            path = self.archive.index_files[at]
            directory = self._open(path)
            entry = bisect_right(directory, key, key=lambda d: d[0]) - 1
            while entry >= 0:
                first, offset, length = directory[entry]
                if self.block[0] != (path, offset):
                    held: dict[str, list] = {}
                    for line in gzip.decompress(self.inputs.read(path, offset, length)).splitlines():
                        capture = json.loads(line)
                        held.setdefault(capture[0], []).append(capture)
                    self.block = ((path, offset), held)
                found += self.block[1].get(key, [])
                if first != key:
                    return found
                entry -= 1
            at -= 1
        return found


def read_pages(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Look up pages by url and page_id; one row per stored record of each distinct pair.

    Returns page_id, record_type, payload (empty for a revisit), payload_bytes, payload_digest
    and refers_to. Pairs without a record give no row.
    """
    key, tail = capture_key(F.col("url"), F.col("page_id"))
    keys = wanted.select("page_id", F.concat(key, F.lit(" "), tail).alias("key")).distinct()
    keys = keys.repartitionByRange("key").sortWithinPartitions("key")
    names = ["page_id", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kind = wanted.schema["page_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(archive)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [
                    {"page_id": page} | read_record(reader.inputs.read(*capture[1:]))
                    for page, k in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for capture in reader.captures(k)
                ]
                types = [part.schema.field(0).type, pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))

    return keys.mapInArrow(look_up, f"page_id {kind}, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages as an archive and read every record back through the index."""
    found = read_pages(write_archive(pages), pages)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
