"""Conversion of legacy ARC web archives to WARC, and a WARC reader.

An ARC file starts with a version block (``filedesc://...``) whose second line
names the version. Each record is one header line and as many bytes as the line
declares. Version 1 lines hold URL, IP address, date, content type and length;
version 2 lines put result code, checksum, location, offset and file name
before the length. The converter reads both and synthesises what WARC wants
beside that: record identifiers, ISO timestamps, record types, and base32
SHA-1 digests of payload and block. Captures with equal payloads become one
response and revisits that refer to it.

Archives are read with Spark's file reader and written with its text writer,
whose separators are the formats' own record ends, so any store that Spark
reaches will do. One archive file is held by one task, as is usual for files
of up to a gigabyte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import stage

VERSION_LINES = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
COMMON = 1000
CRLF = b"\r\n"
CAPTURE = "record_id string, url string, ip string, date string, kind string, payload_digest string, payload_bytes long, error string, rank decimal(38,0)"
RECORD = "record_id string, type string, date string, url string, refers_to string, payload_digest string, http_headers map<string,string>, payload binary"


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """The content of a file, whether stored plain or as one or many gzip members."""
    if content[:2] != b"\x1f\x8b":
        return content
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        return file.read()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP status line and headers with their closing empty line, and the payload; no headers: all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(CRLF * 2)
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def header_fields(head: bytes) -> dict[str, str]:
    """Field names in lower case, and values, of a block of ``name: value`` lines."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each capture in an ARC file.

    Every version block sets the layout of the header lines after it; a file
    without one is read as version 1. A record that cannot be read has the one
    field ``error`` and all its bytes as block. If it declares its length, the
    next record follows; if not, or if it is cut short, it takes the rest of the file.
    """
    fields, at = VERSION_LINES["1"].split(), 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = end if end >= 0 else len(content)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if not line:
            at += 1 if end == at else 2
            continue
        values = line.split(" ")
        length = int(values[-1]) if re.fullmatch("[0-9]+", values[-1]) else None
        if length is None or end + 1 + length > len(content):
            yield at, {"error": "no length" if length is None else f"declares {length} bytes but {max(0, len(content) - end - 1)} follow"}, content[at:]
            return
        block = content[end + 1 : end + 1 + length]
        if line.startswith("filedesc:"):
            version = block.split(b"\n", 1)[0].split(b" ")[0].decode("utf-8", "replace")
            if version in VERSION_LINES:
                fields = VERSION_LINES[version].split()
            else:
                yield at, {"error": f"unknown version {version[:20]!r}"}, content[at : end + 1 + length]
        elif len(values) != len(fields) or not re.fullmatch("[0-9]{14}", values[fields.index("Archive-date")]):
            yield at, {"error": f"the header line does not fit the layout of {len(fields)} fields"}, content[at : end + 1 + length]
        else:
            yield at, dict(zip(fields, values, strict=True)), block
        at = end + 1 + length


def iso_date(date: str) -> str:
    """A 14-digit ARC date as WARC writes it."""
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def captures(arcs: DataFrame, rank_header: str, with_block: bool) -> DataFrame:
    """A row per ARC record, with the identifier, date and payload digest that its WARC record gets.

    Of a record that could not be read, the row has the ``error``, the file
    and offset as ``url``, and its number of bytes.
    """
    names = [c.split()[0] for c in CAPTURE.replace("decimal(38,0)", "decimal").split(", ")] + ["block"] * with_block
    kinds = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.string(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, held = [], 0
                for offset, fields, block in arc_records(unpacked(content.as_buffer().to_pybytes())):
                    name = f"{path.rpartition('/')[2]}#{offset}"
                    if "error" in fields:
                        rows.append((None, name, None, None, None, None, len(block), fields["error"], None, *[None] * with_block))
                        continue
                    head, payload = split_http(block)
                    row = (
                        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", fields["URL"], fields["IP-address"], iso_date(fields["Archive-date"]),
                        fields["Content-type"], sha1_base32(payload), len(payload), None, header_fields(head).get(rank_header.lower()),
                    )
                    rows.append((*row, block) if with_block else row)
                    held += len(block) * with_block
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)

    schema = CAPTURE.replace("decimal(38,0)", "string") + ", block binary" * with_block
    return arcs.mapInArrow(parse, schema).withColumn("rank", F.expr("try_cast(rank as decimal(38,0))"))


def warc_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC record but for the two line ends that close it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank_header: str = "X-Capture-Number") -> DataFrame:
    """Convert the ARC files in ``arc_path`` to gzipped WARC files in the new folder ``warc_path``.

    Of captures with equal payloads (empty ones too), the one with the
    largest number in its HTTP header ``rank_header``, then the latest,
    becomes the response; the others become revisits, which keep their HTTP
    headers but not the payload. Records that cannot be read don't stop the
    conversion; they are returned with their ``place``, ``bytes`` and ``error``.
    """
    arcs = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    found = stage(captures(arcs, rank_header, with_block=False), "arc-captures")
    light = found.where("error is null")
    first = F.max(F.struct("rank", "date", "record_id", "url")).alias("first")
    payload = ["payload_digest", "payload_bytes"]
    owners = stage(light.groupBy(*payload).agg(first, F.count("*").alias("many")), "payload-owners")
    # A payload of many captures, such as the empty one, would fill one task of a join. Fewer than COMMON payloads can have
    # more than that share of the captures each, so those are broadcast. The blocks are joined by their own identifier.
    is_common = F.col("many") > light.count() // COMMON
    common = light.join(F.broadcast(owners.where(is_common)), payload, "left")
    rare = common.where("first is null").drop("first", "many").join(owners.where(~is_common), payload)
    fates = common.where("first is not null").select("record_id", "first").unionByName(rare.select("record_id", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                head, payload = split_http(row["block"])
                revisit = row["record_id"] != row["of_id"]
                block = head if revisit else row["block"]
                http = "application/http; msgtype=response" if head else row["kind"]
                fields = [
                    ("WARC-Type", "revisit" if revisit else "response" if head else "resource"),
                    ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["date"]), ("WARC-Target-URI", row["url"]),
                    ("WARC-IP-Address", row["ip"]), ("Content-Type", http), ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                    ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
                ]
                if revisit:
                    fields += [
                        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                        ("WARC-Refers-To", row["of_id"]), ("WARC-Refers-To-Target-URI", row["of_url"]), ("WARC-Refers-To-Date", row["of_date"]),
                    ]
                out.append(warc_record(fields, block))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    first = [F.col(f"first.{c}").alias(f"of_{n}") for c, n in (("record_id", "id"), ("url", "url"), ("date", "date"))]
    whole = captures(arcs, rank_header, with_block=True).where("error is null").join(fates, "record_id").drop("rank", "error").select("*", *first).drop("first")
    text = whole.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    text.write.options(lineSep="\r\n\r\n", compression="gzip").text(warc_path)
    return found.where("error is not null").select(F.col("url").alias("place"), F.col("payload_bytes").alias("bytes"), "error")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record in a WARC file."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(CRLF * 2, at)
        fields = header_fields(content[at:end])
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``path``; digests of stored payloads are checked.

    Columns: ``record_id``, ``type``, ``date``, ``url``, ``refers_to``,
    ``payload_digest`` (bare base32 SHA-1), ``http_headers`` (names in lower
    case) and ``payload`` (null for revisits, or without ``with_payload``).
    """
    names = ["record_id", "type", "date", "url", "refers_to", "payload_digest", "http_headers", "payload"]
    kinds = [*[pa.string()] * 6, pa.map_(pa.string(), pa.string()), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in warc_records(unpacked(content.as_buffer().to_pybytes())):
                    head, payload = split_http(block)
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    revisit = fields["warc-type"] == "revisit"
                    if digest and not revisit and digest != sha1_base32(payload):
                        raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
                    given = (fields.get(f"warc-{n}") for n in ("record-id", "type", "date", "target-uri", "refers-to"))
                    rows.append((*given, digest, list(header_fields(head).items()), None if revisit or not with_payload else payload))
                    held += len(payload) * with_payload
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def capture_rows(records: DataFrame, number: Column) -> DataFrame:
    """What each record says of its payload, with ``refers_to`` as the ``number`` of the record it revisits."""
    light = stage(
        records.select(
            "record_id", number.alias("number"), F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
            "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").alias("refers_to_id"),
        ),
        "warc-captures",
    )
    responses = light.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"))
    columns = ("number", "payload_bytes", "payload_digest", "record_type", "refers_to")
    # Only revisits are joined; the missing references of all others would meet in one task.
    revisits = light.where("record_type = 'revisit'").join(responses, "refers_to_id", "left").select(*columns)
    others = light.where("record_type != 'revisit'").withColumn("refers_to", F.lit(None).cast(light.schema["number"].dataType))
    return revisits.unionByName(others.select(*columns))
