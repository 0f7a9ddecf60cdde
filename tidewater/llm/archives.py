"""Web archives (WARC 1.1): pages written as records, and records read back as streams of chunks.

Spark writes and reads the archives as compressed files of lines, so they may lie wherever Spark can
write.  No step needs a whole record in one piece: a long payload is written as a record and its
continuations, and the reader gives each record as rows of bounded size, with the length and the digest
of what has been read so far carried along.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

_ID = "urn:x-record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
           "declared_bytes long, chunk_no long, data binary, payload_bytes long, payload_digest string")
#: A payload that more than one in so many rows share is common; there can be no more common ones than this.
_COMMON = 1000


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base 32, as archives write it."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def repeated_payloads(payloads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which rows repeat the payload of a row with a smaller id, and that id: id, content, first.

    ``payloads`` has id, content (a digest) and size; those of fewer than least_bytes are never repeats.
    The few common payloads go to all rows, so that no task has to hold all rows of one of them.
    """
    sized = payloads.where(F.col("size") >= least_bytes)
    firsts = stored(sized.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"), "payloads")
    limit = sized.count() // _COMMON
    common, others = (firsts.where(x).select("content", "first") for x in (F.col("rows") > limit, F.col("rows") <= limit))
    common = F.broadcast(common)
    found = sized.join(common, "content").unionByName(sized.join(common, "content", "left_anti").join(others, "content"))
    return found.where("id > first or (id is null and first is not null)").select("id", "content", "first")


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines of a record; fields without a value are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit("\r\n"))


def _urn(number: Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.url_encode(number.cast("string")), F.lit("")), F.lit(">"))


def _one_line(text: Column) -> Column:
    """An address without blanks or line breaks, which would end its header."""
    for character in "\r\n\t ":
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, segment_bytes: int = 1 << 20) -> None:
    """One record for each row of pages, in compressed archives below path, a folder that does not exist yet.

    Of rows with equal payloads of least_bytes or more, that with the smallest key holds the payload; the
    others are revisits that refer to it.  Null payloads count as empty and null keys as greatest.  Payloads
    longer than segment_bytes are written as several records, as the format foresees.
    """
    rows = pages.select(F.col(key).alias("id"), _one_line(F.col(url).cast("string")).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("data")) \
        .withColumns({"content": F.sha2("data", 256), "size": F.octet_length("data").cast("long")})
    known = stored(rows.select("id", "url", "content", "size", base32_sha1(F.col("data")).alias("digest")), "payloads")
    repeats = stored(repeated_payloads(known, least_bytes), "payloads")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def same_row(a: DataFrame, b: DataFrame) -> Column:
        return a["id"].eqNullSafe(b["id"]) & (a["content"] == b["content"])

    again = repeats.dropDuplicates(["id", "content"])
    revisits = known.join(again, same_row(known, again)).select(_headers(
        ("WARC-Type", F.lit("revisit")), ("WARC-Record-ID", _urn(known["id"])), ("WARC-Date", now), ("WARC-Target-URI", F.col("url")),
        ("WARC-Profile", F.lit(_PROFILE)), ("WARC-Refers-To", _urn(F.col("first"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("Payload-Length", F.col("size")),
        ("Content-Length", F.lit(0))).cast("binary").alias("record"))

    last = F.greatest(F.ceil(F.col("size") / segment_bytes) - 1, F.lit(0)).cast("int")
    parts = rows.join(again, same_row(rows, again), "left_anti").select(
        "id", "url", "size", "data", base32_sha1(F.col("data")).alias("digest"), last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("nth"))
    piece = F.substr("data", F.col("nth") * segment_bytes + 1, F.lit(segment_bytes))
    split, number = F.col("last") > 0, F.col("nth") + 1
    first = F.concat(_headers(
        ("WARC-Type", F.lit("response")), ("WARC-Record-ID", _urn(F.col("id"))), ("WARC-Date", now), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Segment-Number", F.when(split, number)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(piece) + len(_HTTP))), F.lit(_HTTP))
    further = _headers(
        ("WARC-Type", F.lit("continuation")), ("WARC-Record-ID", F.concat(F.lit(f"<{_ID}part:"), F.uuid(), F.lit(">"))), ("WARC-Date", now),
        ("WARC-Segment-Origin-ID", _urn(F.col("id"))), ("WARC-Segment-Number", number),
        ("WARC-Segment-Total-Length", F.when(F.col("nth") == F.col("last"), F.col("size") + len(_HTTP))),
        ("Content-Length", F.octet_length(piece)))
    responses = parts.select(F.concat(F.when(F.col("nth") == 0, first).otherwise(further).cast("binary"), piece).alias("record"))
    # The writer ends each row with the last line feed of its record.
    responses.unionByName(revisits).select(F.concat("record", F.lit(b"\r\n\r")).cast("string")) \
        .write.option("lineSep", "\n").option("compression", "gzip").text(path)


@dataclass
class _Record:
    """A record that is being read: its headers, and what is known of its payload so far."""

    headers: dict[str, str]
    chunk_no: int = 0
    size: int = 0
    digest: object = field(default_factory=sha1)
    held: list[bytes] = field(default_factory=list)
    waiting: int = 0

    def add(self, data: bytes) -> None:
        self.held.append(data)
        self.waiting += len(data)

    def row(self, last: bool) -> tuple:
        data = b"".join(self.held)
        self.digest.update(data)
        self.size += len(data)
        given = self.headers.get
        length = given("payload-length", "")
        out = (_bare(given("warc-record-id")), given("warc-type"), given("warc-target-uri"), _bare(given("warc-refers-to")),
               given("warc-payload-digest"), int(length) if length.isdigit() else None, self.chunk_no, data, self.size,
               base64.b32encode(self.digest.digest()).decode() if last else None)
        self.chunk_no, self.held, self.waiting = self.chunk_no + 1, [], 0
        return out


def _bare(urn: str | None) -> str | None:
    return None if urn is None else urn.strip("<>")


def _chunks(lines: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of all records in lines; each record ends with a chunk that has a digest."""
    headers: dict[str, str] | None = None
    record: _Record | None = None
    name, left, in_http = "", 0, False
    for line in lines:
        if left:
            # Within a record's block.
            part = (line + b"\n")[:left]
            left -= len(part)
            if in_http:
                in_http = line not in (b"\r", b"")
            else:
                record.add(part)
                if record.waiting >= chunk_bytes:
                    yield record.row(last=False)
        elif headers is None:
            if line.startswith(b"WARC/"):
                headers, name = {}, ""
        elif line not in (b"\r", b""):
            text = line.decode(errors="replace").rstrip("\r")
            if text[0] in " \t":
                headers[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                headers[name] = value.strip()
        else:
            goes_on = record is not None and headers.get("warc-type") == "continuation" \
                and headers.get("warc-segment-origin-id") == record.headers.get("warc-record-id")
            if not goes_on:
                if record is not None:
                    yield record.row(last=True)
                record = _Record(headers)
            left = int(headers.get("content-length", "0"))
            in_http = not goes_on and headers.get("content-type", "").startswith("application/http")
            headers = None
    if record is not None:
        yield record.row(last=True)


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = 1 << 16) -> DataFrame:
    """The records of compressed archives, each as one or more rows with consecutive chunk_no.

    data is the next part of the payload, without HTTP headers: chunk_bytes long, or up to the line end
    behind that.  payload_bytes counts the bytes up to and with this row.  A record's last row, which may have
    no data, has payload_digest, the digest of the whole payload.  declared_digest and declared_bytes are what
    the record says of its payload.  Continuations add to their record when they follow it; others
    are records of their own.  Archives must be compressed, as a compressed file is read by one task
    from its start; parts of plain files are refused.
    """
    start = F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.when(start == 0, F.col("value")).otherwise(
        F.raise_error(F.lit("archives must be compressed, as they can only be read from their start"))).cast("binary").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for row in _chunks((x for batch in batches for x in batch.column(0).to_pylist()), chunk_bytes):
            rows.append(row)
            held += len(row[7]) + 500
            if held > 1 << 24:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return lines.mapInArrow(run, _CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in _CHUNKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def payload_summary(chunks: DataFrame) -> DataFrame:
    """One row for each record written by write_archives: key, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a revisit are those that it declares for the payload it refers to; those of other
    records come from what was read.  key and refers_to are text.
    """
    def key(urn: str) -> Column:
        return F.url_decode(F.nullif(F.substring(urn, len(_ID) + 1, 1 << 30), F.lit("")))

    revisit = F.col("record_type") == "revisit"
    return chunks.where("payload_digest is not null").select(
        key("record_id").alias("key"),
        F.when(revisit, F.col("declared_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring("declared_digest", 6, 32)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", key("refers_to").alias("refers_to"))
