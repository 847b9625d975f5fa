"""Web archives: writes pages as WARC records and reads damaged archives back.

Equal payloads are stored once. The page with the smallest id holds the payload;
the others are ``revisit`` records that refer to it.

The reader goes through an archive record by record. When a record fails a
check, it searches for the next gzip member or version line from which a valid
record follows, goes on there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.binary_files import read_files, write_records
from casereports.sources.tables import read_table
from casereports.storage import new_run_dir

_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FILE_RECORDS = 4000

_RECORDS = ("path string, offset long, length long, damage string, record_type string, record_id string, "
            "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")
_NAMES = [field.split()[0] for field in _RECORDS.split(", ")]
_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                    for n, t in (field.split() for field in _RECORDS.split(", "))])


class Damaged(ValueError):
    """The bytes at this place are no valid record."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record; ``original`` is the page that holds the same payload, if another one does."""
    name = _PAGE + ("" if page_id is None else str(page_id))
    header = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": " ".join((url or name).split()), "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    block = _HTTP + payload
    if original is not None:
        header |= {"WARC-Refers-To": f"<{_PAGE}{original}>", "WARC-Profile": _PROFILE, "Payload-Length": str(len(payload))}
        block = _HTTP
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page to gzipped archives, one member a record, in the new folder ``path``.

    Payloads under ``min_bytes`` are stored with every page. A null ``html`` is an
    empty payload. A page without an id or with the same id as the page that holds
    the payload stores its own.
    """
    own = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    own = own.withColumn("digest", F.sha1("payload"))
    shared = (own.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    rows = own.join(shared, "digest", "left").select("page_id", "url", "payload", F.when(
        (F.octet_length("payload") >= min_bytes) & (F.col("page_id") != F.col("original")), F.col("original")).alias("original"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "original")))
            yield pa.RecordBatch.from_arrays([pa.array([_member(record_bytes(*r, date)) for r in rows], pa.binary())],
                                             names=["member"])

    # An empty gzip member may stand between members, so it serves as the separator.
    write_records(rows.mapInArrow(members, "member binary"), "member", path, _member(b""), _FILE_RECORDS)


def _unpacked(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unpacker, out, place = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and place < len(data):
            out.append(unpacker.decompress(data[place : place + 65536]))
            place = min(place + 65536, len(data))
    except zlib.error as e:
        raise Damaged(f"gzip: {e}") from e
    if not unpacker.eof:
        raise Damaged("gzip: cut off")
    return b"".join(out), place - len(unpacker.unused_data)


def _number(field: str) -> int | None:
    """A length as written in a header; None if it is damaged, such as one of thousands of digits."""
    return int(field) if field.isascii() and field.isdigit() and len(field) <= 18 else None


def _record(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends. Raises Damaged if any check fails."""
    if bytes(data[at : at + len(_VERSION)]) != _VERSION:
        raise Damaged("no version line")
    head, size = b"", 4096
    while b"\r\n\r\n" not in head:
        if at + len(head) >= len(data):
            raise Damaged("header without end")
        head, size = bytes(data[at : at + size]), size * 2
    head = head[: head.index(b"\r\n\r\n")]
    fields = dict(line.partition(":")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {k.strip().lower(): v.strip() for k, v in fields.items()}
    length = _number(fields.get("content-length", ""))
    if length is None:
        raise Damaged("no length")
    begin = at + len(head) + 4
    end = begin + length
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise Damaged("wrong length")
    payload = bytes(data[begin:end])
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit" and digest and digest != payload_digest(payload):
        raise Damaged("wrong digest")
    size = _number(fields.get("payload-length", "")) if kind == "revisit" else None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest, "payload_bytes": len(payload) if size is None else size, "payload": payload}, end + 4


def records_of(data: bytes | memoryview) -> Iterator[dict]:
    """All records of an archive, gzipped or not, and its gaps (rows with ``damage``), in order."""
    data, at, gap, damage = memoryview(data), 0, None, ""
    whole = None
    while at < len(data):
        try:
            if bytes(data[at : at + 3]) == _GZIP:
                content, end = _unpacked(data, at)
                record, used = _record(content, 0) if content else (None, 0)
                if used != len(content):
                    raise Damaged("bytes after the record")
            else:
                record, end = _record(data, at)
        except Damaged as e:
            if gap is None:
                gap, damage = at, str(e)
            whole = bytes(data) if whole is None else whole
            places = [p for mark in (_GZIP, _VERSION) if (p := whole.find(mark, at + 1)) >= 0]
            at = min(places, default=len(data))
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "damage": damage}
            gap = None
        if record:
            yield {"offset": at, "length": end - at} | record
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "damage": damage}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, size = [], 0
            for row in records_of(content.as_buffer()):
                rows.append(row | {"path": path})
                size += len(row.get("payload") or b"")
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in a folder, and one for each damaged stretch.

    ``damage`` says why the bytes from ``offset`` on could not be read and is null
    for records. ``payload_bytes`` and ``payload_digest`` of a revisit are those of
    the payload it refers to. Each archive is held in memory whole.
    """
    return read_files(spark, path).mapInArrow(_rows, _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to archives, reads them back, and returns what each page's record says."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, f"^{_PAGE}(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, path).where("damage IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
