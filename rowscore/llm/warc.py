"""Web archives: writing pages as gzipped WARC records, and a reader that splits archives at any byte.

Every record is a gzip member of its own.  A reading task takes a byte range,
looks for the first gzip header in it that unpacks to a WARC version line, and
reads records from there; a record belongs to the range in which its first
byte lies, so every record is read exactly once wherever archives are cut.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.storage import new_folder, open_store, stored
from rowscore.sources.tables import read_table

#: Payloads from this size on are stored once; further copies become revisit records.
REVISIT_BYTES = 1000
GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(page_id: int | None, url: str | None, sha1: str, size: int, refers_to: int | None, payload: bytes | None) -> bytes:
    """One WARC record: the page's HTTP response, or a revisit that names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        *([] if refers_to is None else [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _sha1(digest: str | None) -> str | None:
    """A labelled digest (base 32 or hex) as bare hex; None if it isn't a SHA-1."""
    label, _, value = (digest or "").partition(":")
    if label.lower() != "sha1":
        return None
    try:
        raw = base64.b32decode(value.upper()) if len(value) == 32 else bytes.fromhex(value)
    except ValueError:
        return None
    return raw.hex() if len(raw) == 20 else None


def parse_record(raw: bytes) -> dict:
    """The fields of one unpacked record of any type.

    The payload of an HTTP message is its body, that of any other record the
    whole block.  A revisit holds no payload, so its size is what the HTTP
    header says.  A missing or foreign payload digest is computed, or null for
    a revisit.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _header(head.decode("utf-8", "replace").split("\r\n")[1:])
    length = fields.get("content-length", "")
    payload, http = rest[: int(length)] if length.isdecimal() else rest, {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _header(top.decode("latin-1").split("\r\n")[1:])
    revisit = fields.get("warc-type") == "revisit"
    size, digest = http.get("content-length", ""), _sha1(fields.get("warc-payload-digest"))
    urn = lambda name: fields[name].strip("<>") if fields.get(name) else None
    return {
        "record_id": urn("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "payload_bytes": int(size) if revisit and size.isdecimal() else len(payload),
        "payload_digest": digest or (None if revisit else hashlib.sha1(payload).hexdigest()),
        "refers_to": urn("warc-refers-to"),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to ``.warc.gz`` files below ``folder``; returns the finished files as path and size.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest id holds the payload.  A null page is an empty payload.  Each
    attempt of a task writes a file of its own name and only those of finished
    tasks are listed, so a lost executor leaves no half archive in the list.
    """
    rows = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
        F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "utf-8").alias("payload"),
    ).withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    holders = stored(
        rows.where(F.col("size") >= REVISIT_BYTES).groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").select("sha1", "holder"),
        "payload-holders",
    )
    copy = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    planned = rows.join(holders, "sha1", "left").select(
        "page_id", "url", "sha1", "size", F.when(copy, F.col("holder")).alias("refers_to"), F.when(~copy, F.col("payload")).alias("payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        path, size, out = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        store, inner = open_store(path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in zip(*(c.slice(start, 256).to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                        out = store.open_output_stream(inner, compression=None)
                    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = pack.compress(format_record(*row)) + pack.flush()
                    out.write(member)
                    size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return stored(planned.mapInArrow(write, "path string, size long"), "archive-list")


class Archive:
    """Byte access to one archive file through a window that moves forward."""

    def __init__(self, file, size: int):
        self.file, self.size, self.at, self.held = file, size, 0, b""

    def read(self, start: int, length: int) -> bytes:
        if not self.at <= start <= start + length <= self.at + len(self.held):
            self.at = start
            self.held = self.file.read_at(min(max(length, _READ), self.size - start), start) if start < self.size else b""
        return self.held[start - self.at : start - self.at + length]

    def member(self, start: int) -> tuple[bytes, int] | None:
        """The unpacked WARC record whose gzip member starts here and where the member ends; None if there is none."""
        unpack, parts, at = zlib.decompressobj(31), [], start
        try:
            while not unpack.eof:
                packed = self.read(at, 4096 if at == start else 1 << 16)
                if not packed:
                    return None
                parts.append(unpack.decompress(packed))
                at += len(packed)
                if parts and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        raw = b"".join(parts)
        return (raw, at - len(unpack.unused_data)) if raw.startswith(b"WARC/") else None


def records(archive: Archive, start: int, end: int) -> Iterator[dict]:
    """Every record whose first byte lies in ``start`` to ``end``.

    After damaged bytes the search for the next record goes on.
    """
    at = start
    while at < end:
        found = archive.member(at) if archive.read(at, 3) == GZIP_MAGIC else None
        if found:
            yield parse_record(found[0])
            at = found[1]
            continue
        part = archive.read(at + 1, min(_READ, archive.size - at - 1))
        next_ = part.find(GZIP_MAGIC)
        at += 1 + (next_ if next_ >= 0 else max(len(part) - 2, 0) or end)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the listed archives (path, size): ids as text, url, type, payload and what is known of it."""
    schema = "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    text = ("record_id", "url", "record_type", "payload_digest", "refers_to")
    arrow = pa.schema([(c.split()[0], pa.string() if c.split()[0] in text else pa.int64() if c.endswith("long") else pa.binary()) for c in schema.split(", ")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = open_store(split["path"])
                with store.open_input_file(path) as f:
                    rows, held = [], 0
                    for record in records(Archive(f, split["size"]), split["start"], min(split["start"] + split_bytes, split["size"])):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    splits = files.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    n = splits.count()
    return splits.repartition(max(n, 1)).mapInArrow(scan, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back: size, digest and kind of every page's record."""
    files = write_archives(read_table(spark, root, "pages"), new_folder(spark, "archives"))
    page = lambda urn: F.regexp_extract(urn, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
