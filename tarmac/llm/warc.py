"""Convert legacy ARC archives to WARC and read WARC archives.

An ARC file opens with a version block that names the fields of its header
lines: five in version 1, ten in version 2.  Every record is one header line
that ends in a declared length, that many bytes, and a newline.  The converter
gives each record what WARC asks for and ARC lacks: an identifier derived from
its file and offset, an ISO timestamp, a type, and digests of block and payload.

Archives are read as rows of ``path`` and ``content``, as Spark's ``binaryFile``
source returns them, and written by Spark's text writer: a WARC record ends in
two line ends, so they serve as the line separator.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
_RECORD = ("record_id string, type string, date string, target_uri string, ip string, mime string, "
           "http_headers binary, payload binary, payload_bytes bigint, payload_digest string, block_digest string")
_END = b"\r\n"


def _plain(content: bytes) -> bytes:
    """Undo gzip, whether it wraps the file or each record."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP headers with their empty line, and the payload; no headers if the block is not a response."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record, the version block first.

    Fields are split from the right, since old URLs may hold spaces.  A line
    that is no header is skipped, up to the next one.  A block that the file
    cuts short is what there is of it.
    """
    at, fields = 0, _FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        parts = line.rsplit(b" ", (5 if line.startswith(b"filedesc:") else len(fields)) - 1)
        names = _FIELDS[b"1"] if line.startswith(b"filedesc:") and len(parts) == 5 else fields
        if len(parts) == len(names) and parts[-1].isdigit():
            block = content[end + 1 : end + 1 + int(parts[-1])]
            if parts[0].startswith(b"filedesc:"):
                fields = _FIELDS.get(block[:1], _FIELDS[b"1"])
            yield at, {n: p.decode("utf-8", "replace") for n, p in zip(names, parts, strict=True)}, block
            end += int(parts[-1])
        at = end + 1


def _iso(date: str) -> str:
    """A date of up to 14 digits as ISO 8601; missing digits are the earliest possible."""
    date = date if date.isdigit() and len(date) >= 4 else "1970"
    date = date[:14] + "00000101000000"[len(date[:14]) :]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _in_batches(rows: Iterator[tuple], ddl: str, size_of) -> Iterator[pa.RecordBatch]:
    schema, held, size = _arrow(ddl), [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size > 4 << 20:
            yield _rows(held, schema)
            held, size = [], 0
    if held:
        yield _rows(held, schema)


def read_arc(files: DataFrame) -> DataFrame:
    """All records of ARC files as WARC records, their types ``response``, ``resource`` (not HTTP) or ``warcinfo``.

    ``files`` has ``path`` and ``content``, gzipped or not; a null or empty file has no records.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                for at, head, block in arc_records(_plain(content.as_py() or b"")):
                    http, payload = _split_http(block)
                    kind = "warcinfo" if head["url"].startswith("filedesc:") else "response" if http else "resource"
                    name = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}"
                    yield (name, kind, _iso(head["date"]), head["url"], head["ip"], head["mime"], http, payload, len(payload),
                           digest(payload), digest(block))
    return files.select("path", "content").mapInArrow(
        lambda batches: _in_batches(rows(batches), _RECORD, lambda r: r[8] + 500), _RECORD)


def mark_revisits(records: DataFrame, latest: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of responses with equal payloads, the id of the one with the largest ``latest``.

    It is null for that one, for records of other types and for payloads of
    fewer than ``least_bytes``.  Only digests are grouped, so a payload that a
    third of all records share moves no payloads to one task.
    """
    small = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)).select(
        "record_id", "payload_digest", F.struct(latest.alias("rank"), F.col("record_id").alias("id")).alias("key"))
    first = small.groupBy("payload_digest").agg(F.max("key")["id"].alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = small.join(first, "payload_digest").where("record_id <> refers_to").select("record_id", "refers_to")
    return records.join(again.hint("shuffle_hash"), "record_id", "left")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to gzipped WARC files in a new folder.

    Records with ``refers_to`` become revisits, which keep the HTTP headers but not the payload.
    """
    revisit = F.col("refers_to").isNotNull()
    none = F.lit("").cast("binary")
    block = F.concat(F.coalesce("http_headers", none), F.when(revisit, none).otherwise(F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.when(F.col("http_headers").isNotNull(), "application/http; msgtype=response").otherwise(F.coalesce("mime", F.lit("application/octet-stream")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("target_uri"))), line("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), F.col("block_digest")))),
        line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("Content-Type", http), line("Content-Length", F.octet_length("block_").cast("string")), F.lit("\r\n"))
    text = records.withColumn("block_", block).select(F.concat(head.cast("binary"), F.col("block_")).cast("string").alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of every record."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = (x.partition(b":") for x in content[at:end].split(b"\r\n")[1:])
        head = {name.decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}
        size = int(head.get("content-length", 0))
        yield head, content[end + 4 : end + 4 + size]
        at = end + 4 + size


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of a folder of WARC files, gzipped or not.

    ``payload_bytes`` and ``payload_digest`` are taken from the payload itself;
    a revisit has no payload, only the digest that its header states and the
    record it ``refers_to``.  Without ``payloads`` the payload column stays null.
    """
    ddl = f"{_RECORD}, refers_to string"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                for head, block in warc_records(_plain(content.as_py())):
                    get, kind = head.get, head.get("warc-type")
                    http, payload = _split_http(block)
                    again = kind == "revisit"
                    stated = (get("warc-payload-digest") or "").removeprefix("sha1:")
                    yield ((get("warc-record-id") or "").strip("<>"), kind, get("warc-date"), get("warc-target-uri"), get("warc-ip-address"),
                           get("content-type"), http, payload if payloads and not again else None, None if again else len(payload),
                           stated if again else digest(payload), digest(block), (get("warc-refers-to") or "").strip("<>") or None)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        lambda batches: _in_batches(rows(batches), ddl, lambda r: len(r[7] or b"") + 500), ddl)
