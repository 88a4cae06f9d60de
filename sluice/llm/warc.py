"""Web pages in WARC archives: writing them, and reading them back however damaged they are.

Each record is a gzip member of its own, so that one bad spot costs one record.
Of several equal payloads one is stored; the others become revisit records that
refer to it.

The reader takes archives of such members, plain ones, and files compressed as a
whole. It checks everything that a record says of itself: version line, length,
closing line breaks, gzip checksum and digests. Where a check fails, it looks for
the next place where a valid member or version line begins and goes on there. The
bytes in between are reported as a gap, so nothing is lost without a trace.

Spark lists and reads the archives, whatever file system they lie in. One task
holds one archive at a time, which is why the writer bounds them.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.session import work_dir
from sluice.sources.tables import read_table

SHARED_BYTES = 1000  # equal payloads of at least this size are stored once
ARCHIVE_RECORDS = 4000
SALTS = 16
ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
MOST_HEAD = 1 << 20  # bytes that the header lines of a record may take
STEP = 1 << 16
BATCH_BYTES = 8_000_000

# ---------------------------------------------------------------------------
# Writing


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(version: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([version, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, revisit: bool, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload that refers to the page with the same one."""
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if not revisit:
        block += payload
    uri = url and re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block),
              "WARC-Refers-To": f"<{ID}{refers_to}>" if revisit else None, "WARC-Profile": REVISIT if revisit else None,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return _lines("WARC/1.1", fields) + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as gzip, always ending in a zero byte.

    The last byte tells how often 16 MB go into the size; an empty member follows
    where that isn't zero.
    """
    packed = zlib.compress(data, wbits=31)
    return packed if packed.endswith(b"\0") else packed + zlib.compress(b"", wbits=31)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   records: int = ARCHIVE_RECORDS, date: str | None = None) -> None:
    """One record for each row of ``pages``, in archives of up to ``records`` records in the folder ``path``.

    Of equal payloads of ``SHARED_BYTES`` or more, the page with the largest id is
    the response; rows that repeat it are responses too. A null page is an empty
    payload, a null url leaves out the address. Other columns are not read.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    large = F.octet_length("payload") >= SHARED_BYTES
    copies = (rows.filter(large).groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1 AND first IS NOT NULL"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")  # a payload may have very many pages

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for page, address, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                made.append(member(record(page, address, payload, first, first is not None and first != page, date))[:-1])
                size += len(made[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])
                    made, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    with stored(copies.select("digest", "first", salts), "warc_copies") as known:
        keyed = rows.withColumn("digest", F.when(large, F.sha1("payload"))).withColumn(
            "salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
        joined = keyed.join(known, ["digest", "salt"], "left").select("id", "url", "payload", "first")
        # The zero byte that ends each member is what ends a line of this text file.
        (joined.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
         .write.option("lineSep", "\0").option("maxRecordsPerFile", records).text(path))


# ---------------------------------------------------------------------------
# Reading


class Damaged(ValueError):
    """A check that failed; ``content`` is what a broken member gave up to there."""

    def __init__(self, problem: str, content: bytes = b""):
        super().__init__(problem)
        self.content = content


@dataclass
class Found:
    """A record, or a gap if there is a ``problem``, and the bytes of the archive that it takes."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    payload: bytes = b""
    payload_bytes: int | None = None


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; lines that begin with a blank continue the one before."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _digest_fits(stated: str | None, data: bytes) -> bool:
    """Whether a digest is right; one that is missing or of another kind can't be wrong."""
    kind, _, value = (stated or "").partition(":")
    return kind.lower() != "sha1" or value.lower() in (_sha1(data)[5:].lower(), hashlib.sha1(data).hexdigest())


def _record(data: bytes, start: int) -> Found:
    """The record whose version line is at ``start``."""
    head_end = data.find(b"\r\n\r\n", start, start + MOST_HEAD)
    if head_end < 0:
        raise Damaged("header without end")
    fields = _fields(data[start:head_end])
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        raise Damaged("no length")
    end = head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("length does not fit")
    block = data[head_end + 4 : end]
    if not _digest_fits(fields.get("warc-block-digest"), block):
        raise Damaged("block digest differs")
    payload, payload_bytes = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length", "")
        payload_bytes = len(payload)
    if fields.get("warc-type") == "revisit":
        payload_bytes = int(stated) if block is not payload and stated.isdecimal() else None
    elif not _digest_fits(fields.get("warc-payload-digest"), payload):
        raise Damaged("payload digest differs")
    return Found(start, end + 4, None, fields, payload, payload_bytes)


def _unpacked(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(data[at : at + STEP]))
            at += STEP
    except zlib.error:
        raise Damaged("broken member", b"".join(parts)) from None
    if not unpack.eof:
        raise Damaged("member without end", b"".join(parts))
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def _member(data: bytes, start: int) -> Iterator[Found]:
    """What the gzip member at ``start`` holds; each part takes the place of the whole member."""
    content, end = _unpacked(data, start)
    for part in scan(content, packed=False):
        problem = part.problem and f"{part.problem}, bytes {part.start} to {part.end} of a member"
        yield Found(start, end, problem, part.fields, part.payload, part.payload_bytes)
    if not content:
        yield Found(start, end)


def scan(data: bytes, packed: bool = True) -> Iterator[Found]:
    """All valid records of an archive, and the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        found = []
        try:
            if packed and data.startswith(MEMBER, at):
                found = list(_member(data, at))
            elif VERSION.match(data, at):
                found = [_record(data, at)]
            else:
                raise Damaged("no version line")
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            for part in scan(damage.content, packed=False):
                if part.fields:
                    yield Found(at, at, None, part.fields, part.payload, part.payload_bytes)
            following = (START if packed else VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at, problem)
            gap = None
        yield from (f for f in found if f.fields or f.problem)
        at = found[-1].end
    if gap is not None:
        yield Found(gap, at, problem)


SCHEMA = """archive string, start long, length long, problem string, record_id string, record_type string, target_uri string,
refers_to string, payload_digest string, payload_bytes long, payload binary"""
NAMES = [c.split()[0] for c in SCHEMA.split(",")]


def _hex_digest(stated: str | None) -> str | None:
    """A SHA-1 digest in hexadecimal digits, whichever way the archive writes it."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``, and one per gap: there ``problem`` says what was wrong.

    ``start`` and ``length`` are bytes of the archive. Records saved from a broken
    member have length 0 and lie at the start of its gap. Without ``payloads`` the
    column ``payload`` is null. ``payload_bytes`` and ``payload_digest`` of a revisit
    are those of the payload that it refers to. Empty archives give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for part in scan(data.as_py()):
                    f = part.fields or {}
                    digest = f.get("warc-payload-digest")
                    if part.fields and not digest and f.get("warc-type") != "revisit":
                        digest = _sha1(part.payload)
                    rows.append((archive, part.start, part.end - part.start, part.problem, f.get("warc-record-id", "").strip("<>") or None,
                                 f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-refers-to", "").strip("<>") or None,
                                 _hex_digest(digest), part.payload_bytes, part.payload if payloads and part.fields else None))
                    size += len(part.payload) + 200
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in SCHEMA.split(",")]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * len(NAMES)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The ``pages`` written to archives in ``path``, and what these hold of each page."""
    path = path or work_dir(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), path)

    def page(uri: str) -> F.Column:
        return F.nullif(F.substr(uri, F.lit(len(ID) + 1)), F.lit("")).cast("long")

    return read_archives(spark, path, payloads=False).filter("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
