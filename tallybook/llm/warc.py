"""Web archives (WARC): write pages as compressed records and read them back.

Every record is a gzip member of its own, so a reader can start at any of them
and a damaged one harms no other. Pages with equal payloads are stored once;
the others become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Date of all records, so that equal pages give equal archives.
RECORD_DATE = "2025-01-01T00:00:00Z"
_CHUNK = 1 << 16
_ROWS_PER_FILE = 8


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(data: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without its payload if refers_to names another page.

    The HTTP header in the record keeps the payload's full length either way.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {RECORD_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = 0, file_bytes: int = 1 << 28) -> None:
    """Write one record per page to gzip archives in a new folder.

    Of pages with equal payloads of at least least_shared_bytes, the one with
    the largest page_id holds the payload. NULL html is an empty payload. Rows
    without a page_id are left out. Rows that repeat a page_id get records of the
    same id, each with its own payload or reference. A file takes up to file_bytes;
    only pages that are larger than an eighth of that can make it longer.
    """
    rows = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), (F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")).alias("url"),
        F.coalesce(F.encode(F.col("html").cast("string"), "utf-8"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = (rows.filter(F.octet_length("payload") >= least_shared_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored_in"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when((F.octet_length("payload") >= least_shared_bytes) & (F.col("stored_in") != F.col("page_id")), F.col("stored_in"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for page_id, url, payload, digest, other in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                member = gzip_member(make_record(page_id, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), other))
                if members and size + len(member) > file_bytes // _ROWS_PER_FILE:
                    yield row(members)
                    members, size = [], 0
                members.append(member)
                size += len(member)
        if members:
            yield row(members)

    def row(members: list[bytes]) -> pa.RecordBatch:
        if members[-1][-1]:  # a record of 16 MB or more: an empty member after it ends in a zero byte again
            members.append(gzip_member(b""))
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], names=["value"])

    # Spark's text files put a separator after every row. A gzip member ends in
    # the high byte of its length, zero, so that byte is left to the separator.
    packed = rows.join(copies, "digest", "left").withColumn("refers_to", refers_to).mapInArrow(pack, "value binary")
    (packed.select(F.col("value").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", _ROWS_PER_FILE).text(path))


def read_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Unpack gzip members one after the other from the chunks of a file, holding one member at a time."""
    unpacker, parts, started = zlib.decompressobj(31), [], False
    for chunk in chunks:
        while chunk:
            parts.append(unpacker.decompress(chunk))
            started = True
            if not unpacker.eof:
                break
            chunk = unpacker.unused_data
            yield b"".join(parts)
            unpacker, parts, started = zlib.decompressobj(31), [], False
    if started:
        raise ValueError("the archive ends within a record")


def parse_record(data: bytes) -> dict:
    """Headers (lower-case names) and payload of a record, framed by its Content-Length.

    The payload of an HTTP message is its body, that of any other record its whole block. A SHA-1 digest
    (base32 or hex) of a complete payload is checked, except where a transfer coding leaves open which bytes it covers.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(headers["content-length"])
    if len(rest) < length + 4 or rest[length : length + 4] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} is not as long as it says")
    payload, http = rest[:length], {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in start.split(b"\r\n")[1:])}
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if digest and ":" not in digest and not revisit and b"transfer-encoding" not in http:
        if digest.upper() not in (payload_digest(payload), hashlib.sha1(payload).hexdigest().upper()):
            raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
    stated = http.get(b"content-length", b"")
    return headers | {"payload": payload, "payload_bytes": int(stated) if revisit and stated.isdigit() else len(payload), "digest": digest or None}


def _page(record_id: str | None) -> int | None:
    """The page_id in a record id that write_archives gave; other archives have none."""
    kind, _, page = (record_id or "").strip("<>").rpartition(":")
    return int(page) if kind == "urn:page" else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """All records of the gzip archives in a folder, whoever wrote them, each file read from front to back.

    Returns page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, record_id, refers_to_id and, if asked for, payload (NULL for
    revisits). page_id and refers_to are NULL in archives that write_archives
    did not make. A damaged record fails the read with its name.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string, refers_to_id string" + ", payload binary" * with_payload
    target = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string()), ("refers_to_id", pa.string()), *([("payload", pa.binary())] * with_payload)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data, rows, held = memoryview(content.as_buffer()), [], 0
                for member in read_members(bytes(data[i : i + _CHUNK]) for i in range(0, len(data), _CHUNK)):
                    if not member:
                        continue
                    r = parse_record(member)
                    revisit = r["warc-type"] == "revisit"
                    rows.append({"page_id": _page(r.get("warc-record-id")), "url": r.get("warc-target-uri") or None, "payload_bytes": r["payload_bytes"],
                                 "payload_digest": r["digest"], "record_type": r["warc-type"], "refers_to": _page(r.get("warc-refers-to")),
                                 "record_id": r.get("warc-record-id"), "refers_to_id": r.get("warc-refers-to"),
                                 **({"payload": None if revisit else r["payload"]} if with_payload else {})})
                    held += len(r["payload"]) if with_payload else 0
                    if len(rows) >= 5000 or held > 1 << 25:
                        yield pa.RecordBatch.from_pylist(rows, schema=target)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=target)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
