"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its header lines; every
record is one such line, then as many bytes as the line declares. Each record becomes a
WARC record with an identifier, an ISO timestamp and a payload digest made from it. Of
captures with the same payload the earliest is a response and the others revisit it, with
headers only. Archives are read one per task at a time, record by record.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.sources.workspace import work_dir

_CAPTURE = "place string, url string, archived string, mime string, http string, payload binary, payload_bytes long, payload_digest string"
_RECORD = (
    "record_id string, record_type string, date string, url string, refers_to string, http string, "
    "payload binary, payload_bytes long, payload_digest string"
)
#: Bytes of payload that go from Python to Spark at once.
_BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> io.BufferedReader:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The response's head, with the blank line that ends it, and its body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, body = block.partition(b"\r\n\r\n")
    return head + blank, body


def arc_records(archive: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of every record after the version block.

    Version 1 lines hold url, IP-address, archive-date, content-type and archive-length;
    version 2 adds result code, checksum, location, offset and file name. The version block
    names them in order. Only the URL, which comes first, may hold spaces."""
    fields: list[str] = []
    while line := archive.readline():
        text = line.rstrip(b"\r\n").decode("utf-8", "replace")
        if not text:
            continue
        if text.startswith("filedesc://"):
            block = archive.read(int(text.rsplit(" ", 1)[1])).decode("utf-8", "replace").split("\n")
            fields = block[1].lower().split(" ")
            continue
        if not fields:
            raise ValueError("an ARC file must open with its version block")
        values = dict(zip(fields, text.rsplit(" ", len(fields) - 1)))
        length = int(values["archive-length"])
        content = archive.read(length)
        if len(content) < length:
            raise ValueError(f"record of {values['url']} ends after {len(content)} of {length} bytes")
        yield values, content


def warc_records(archive: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every WARC record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _batches(rows: Iterator[tuple], schema: pa.Schema, payload: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload]) + 500
        if size > _BATCH_BYTES:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all ARC files under ``path``, plain or gzipped."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch.column("path"), batch.column("content")):
                    for number, (fields, block) in enumerate(arc_records(_opened(content.as_py()))):
                        http, body = _split_http(block)
                        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                        place = f"{name.as_py().rsplit('/', 1)[-1]}#{number:012d}"
                        yield place, fields["url"], fields["archive-date"], fields["content-type"], http.decode("utf-8", "replace"), body, len(body), digest

        yield from _batches(rows(), _arrow(_CAPTURE), 5)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``, plain or gzipped. A revisit has no payload,
    but the length and digest of the payload it repeats. Records that don't state them, such as
    ``warcinfo``, get those of their own content."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column("content"):
                    for fields, block in warc_records(_opened(content.as_py())):
                        http, body = _split_http(block)
                        own = base64.b32encode(hashlib.sha1(body).digest()).decode()
                        yield (
                            fields["warc-record-id"], fields["warc-type"], fields["warc-date"], fields.get("warc-target-uri"),
                            fields.get("warc-refers-to"), http.decode("utf-8", "replace"), body, int(fields.get("payload-length", len(body))),
                            fields.get("warc-payload-digest", own).removeprefix("sha1:"),
                        )

        yield from _batches(rows(), _arrow(_RECORD), 6)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def _record_id(place: Column | str) -> Column:
    """A UUID (version 5 layout) made from the capture's place in its archive."""
    digest = F.sha1(place)
    part = lambda start, length: F.substring(digest, start, length)
    return F.concat(
        F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-5"), part(14, 3), F.lit("-a"), part(18, 3), F.lit("-"), part(21, 12), F.lit(">")
    )


def _timestamp(archived: Column) -> Column:
    return F.regexp_replace(archived, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Write every capture of the ARC files under ``source`` to gzipped WARC files in ``target``.

    Identifiers follow from file name and place in the file, so converting again gives the
    same records. Payloads are equal when length and SHA-1 digest are; empty ones too. The
    capture with the earliest archive date is the response, the first in the files of those
    with one date; ``order``, an expression over the columns of ``read_arc``, comes before the
    date if given. Bytes of payloads are copied as they are."""
    captures = read_arc(spark, source)
    payload = ["payload_digest", "payload_bytes"]
    place = work_dir(spark, "archives")
    # Only payloads with several captures, written so that Spark knows its size when it joins.
    order = F.lit(0) if order is None else order
    first = F.min(F.struct(order.alias("order"), "archived", "place", "url")).alias("first")
    captures.groupBy(*payload).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(place)
    known = captures.join(spark.read.parquet(place), payload, "left")
    again = F.coalesce(F.col("first.place") != F.col("place"), F.lit(False))
    block = F.concat(F.encode("http", "utf-8"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    origin = lambda x: F.when(again, x)
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id("place")),
        _header("WARC-Date", _timestamp(F.col("archived"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", origin(F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Refers-To", origin(_record_id(F.coalesce("first.place", F.lit(""))))),
        _header("WARC-Refers-To-Target-URI", origin(F.col("first.url"))),
        _header("WARC-Refers-To-Date", origin(_timestamp(F.col("first.archived")))),
        _header("Payload-Length", F.col("payload_bytes").cast("string")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), block).cast("string")
    known.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
