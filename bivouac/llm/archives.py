"""Converting legacy ARC web archives to WARC files, and reading WARC files.

An ARC file starts with a version block that names its version and origin. Every record is a
header line, whose fields depend on the version, and as many bytes as the line declares. The
converter gives each record what WARC asks for and ARC lacks: an identifier, an ISO timestamp, a
record type and a payload digest. Of equal payloads only the latest capture keeps its bytes; the
earlier ones become revisit records that refer to it.

Archives are read as whole files, plain or gzipped, so files should stay within a few hundred
megabytes, as both formats advise. WARC files are gzipped and written by Spark's text writer with the
record separator as its line separator, which reaches any file system that Spark does.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bivouac.session import stored

#: Header fields by version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Shorter payloads are always kept in full.
LEAST_REVISIT = 1000
_LATER_HEADER = re.compile(rb"\n(?=[a-zA-Z][\w+.-]*:\S* \S+ \d{8,14} \S+ (?:\S+ )*\d+\n)")


@dataclass
class ArcRecord:
    offset: int
    version: str
    fields: dict[str, str]
    content: bytes


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head and payload of a record's content; other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file, its version block first.

    What follows a damaged header line or a wrong length is skipped up to the next header line. A
    last record that is cut short keeps the bytes it has.
    """
    at, version = 0, "1"
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        names = ARC_FIELDS["1"] if line.startswith("filedesc:") else ARC_FIELDS[version]
        parts = line.rsplit(" ", len(names) - 1)
        fields = dict(zip(names, parts))
        if end < 0 or len(parts) < len(names) or not re.fullmatch(r"\d{8,14}", fields["date"]) or not fields["length"].isdigit():
            later = _LATER_HEADER.search(data, at)
            at = later.end() if later else len(data)
            continue
        content = data[end + 1 : end + 1 + int(fields["length"])]
        if line.startswith("filedesc:"):
            given = content.split(b" ", 1)[0].decode("ascii", "replace")
            version = given if given in ARC_FIELDS else "1"
        yield ArcRecord(at, version, fields, content)
        at = end + 1 + int(fields["length"])


def record_id(path: str, offset: int) -> str:
    """The same identifier for a record whenever its file is read."""
    return f"urn:uuid:{uuid.UUID(bytes=hashlib.blake2b(f'{path}#{offset}'.encode(), digest_size=16).digest(), version=5)}"


def iso_date(date: str) -> str:
    d = date + "00000101000000"[len(date) :] if len(date) < 14 else date
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without the separator that ends it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size


def _plain(data: pa.Scalar) -> bytes:
    raw = data.as_py()
    return gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def _arc_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows: list[tuple] = []
            held = 0
            for r in read_arc(_plain(data)):
                head, payload = http_parts(r.content)
                info = r.fields["url"].startswith("filedesc:")
                rows.append((record_id(path, r.offset), r.fields["url"], iso_date(r.fields["date"]), r.fields["ip"],
                             r.fields["mime"], info, hashlib.sha1(payload).hexdigest(), len(payload), head, payload))
                held += len(r.content)
                if held > 8 << 20:
                    yield _capture_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _capture_batch(rows)


_CAPTURES = (
    "id string, uri string, date string, ip string, mime string, info boolean, digest string, size bigint, "
    "head binary, payload binary"
)


def _capture_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _CAPTURES.split(", ")]
    kinds = [*[pa.string()] * 5, pa.bool_(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def _warc_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out = []
            for r in batch.slice(at, 500).to_pylist():
                again = r["kept"] is not None and r["kept"] != r["id"]
                web = r["head"].startswith(b"HTTP/")
                kind = "warcinfo" if r["info"] else "revisit" if again else "response" if web else "resource"
                fields = {
                    "WARC-Type": kind,
                    "WARC-Record-ID": f"<{r['id']}>",
                    "WARC-Date": r["date"],
                    "WARC-Target-URI": None if r["info"] else r["uri"],
                    "WARC-Filename": r["uri"].removeprefix("filedesc://") if r["info"] else None,
                    "WARC-IP-Address": None if r["info"] or r["ip"] in ("0.0.0.0", "-") else r["ip"],
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(r["digest"])).decode(),
                    "WARC-Payload-Length": str(r["size"]),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                    "WARC-Refers-To": f"<{r['kept']}>" if again else None,
                    "Content-Type": "application/http; msgtype=response" if web else r["mime"],
                }
                out.append(warc_record(fields, r["head"] if again else r["head"] + r["payload"]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def convert_arc(
    spark: SparkSession, arc_folder: str, warc_folder: str, least_revisit: int = LEAST_REVISIT, order: Column | None = None
) -> None:
    """Write the ARC files of one folder as WARC files to another, which must be new.

    Payloads of at least ``least_revisit`` bytes that occur more than once are kept in the last
    capture: that with the largest ``order``, an expression over ``uri``, ``date`` and the HTTP
    ``head``; the date by default. Empty records, repeated records and records without an HTTP head are
    converted like any other; an empty archive gives its warcinfo record alone.
    """
    captures = _files(spark, arc_folder).mapInArrow(_arc_captures, _CAPTURES)
    latest = (
        captures.where((F.col("size") >= least_revisit) & ~F.col("info"))
        .groupBy("digest")
        .agg(F.max(F.struct((F.col("date") if order is None else order).alias("order"), "id")).getField("id").alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "kept")
    )
    # Stored, so that adaptive execution can split the records of a payload with very many captures.
    with_latest = captures.join(stored(latest, "latest-captures"), "digest", "left")
    lines = with_latest.mapInArrow(_warc_lines, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").text(warc_folder, compression="gzip")


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in a folder of WARC files.

    Columns: id, type, uri, date, http_head, payload_bytes, payload_digest (hexadecimal SHA-1) and
    refers_to. Size and digest are taken from the payload itself where the record holds it, and
    from the header of a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for fields, block in read_warc(_plain(data)):
                    kind = fields["warc-type"]
                    if kind == "warcinfo":
                        continue
                    head, payload = http_parts(block)
                    if kind == "revisit":
                        size = int(fields["warc-payload-length"])
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"],
                                 head.decode("utf-8", "replace"), size, digest, fields.get("warc-refers-to")))
                if rows:
                    kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.string()]
                    names = ["id", "type", "uri", "date", "http_head", "payload_bytes", "payload_digest", "refers_to"]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    return _files(spark, folder).mapInArrow(
        read,
        "id string, type string, uri string, date string, http_head string, payload_bytes bigint, "
        "payload_digest string, refers_to string",
    )
