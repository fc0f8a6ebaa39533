"""Writing web pages as WARC archives and reading archives back, damaged ones included.

Every record is a gzip member of its own, so a reader can start at any of them.
When a member or a record fails its checks, the reader looks for the next place
where a record can start, goes on from there and reports the bytes in between,
so one damaged spot costs only the records it touches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.common import stored

PAGE_URN = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member or, in archives that aren't compressed, the version line of a record.
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORDS = ("archive string, offset long, length long, problem string, record_type string, page_id long, "
           "target_uri string, payload_digest string, payload_bytes long, refers_to long, payload binary")
# Compressed bytes after which an archive ends; readers hold one archive in memory.
ARCHIVE_BYTES = 32 << 20
DIGESTS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")


def with_first_copies(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``.

    ``refers_to`` names the smallest ``page_id`` among equal payloads of at least
    ``least_bytes``, and is null for that page itself, for unique payloads and for
    smaller ones. Null html is an empty payload.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # Only payloads that occur more than once are of interest, which keeps this side small.
    firsts = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("digest").alias("known"), "first"), "first-payloads")
    joined = rows.join(firsts, F.col("digest") == F.col("known"), "left")
    return joined.select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, and with it the payload's length, but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url.strip()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends with a zero byte.

    The last byte is the highest of the data's length and thus zero below 16 MiB;
    longer data gets an empty member after it, which readers skip.
    """
    def packed(part: bytes) -> bytes:
        z = zlib.compressobj(6, zlib.DEFLATED, 31)
        return z.compress(part) + z.flush()

    out = packed(data)
    return out if out[-1] == 0 else out + packed(b"")


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes the result of :func:`with_first_copies` as archives below ``path``.

    An archive ends with the record that takes it to ``archive_bytes``. Every task
    numbers its archives from 0 and writes each into the folder of its number.

    Spark's text writer puts the members into the files, so any file system that
    Spark can write to will do and a task that is repeated leaves no half file.
    It ends each row with a byte of our choice: the zero that ends every member.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = held = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                rows = batch.slice(i, 64).to_pylist()
                members = [member(record(**row, date=date))[:-1] for row in rows]
                volumes = []
                for data in members:
                    volumes.append(volume)
                    held += len(data) + 1
                    if held >= archive_bytes:
                        volume, held = volume + 1, 0
                yield pa.RecordBatch.from_pydict({
                    "member": pa.array(members, pa.binary()), "volume": pa.array(volumes, pa.int32())})

    pages.mapInArrow(packed, "member binary, volume int").select(
        F.col("member").cast("string"), "volume").write.partitionBy("volume").option("lineSep", "\0").text(path)


def inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """The content and the length of the gzip member at a place; ValueError if it is cut off."""
    z, parts, end = zlib.decompressobj(31), [], at
    while not z.eof:
        if end >= len(data):
            raise ValueError("member is cut off")
        parts.append(z.decompress(data[end:end + 65_536]))
        end += 65_536
    return b"".join(parts), min(end, len(data)) - len(z.unused_data) - at


def fits_digest(payload: bytes, digest: str) -> bool:
    """False if a payload has another digest, in hex or base 32; true where the algorithm is unknown."""
    name, _, value = digest.rpartition(":")
    name = name.lower().replace("-", "") or "sha256"
    if name not in DIGESTS:
        return True
    found = hashlib.new(name, payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at a place in ``data`` and its length; ValueError if a check fails."""
    found = data.find(b"\r\n\r\n", at)
    head = data[at:max(found, at)]
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("no record header")
    if RECORD_START.search(head, 1):
        raise ValueError("header is cut off by another record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", size):
        raise ValueError("no content length")
    start = found + 4
    end = start + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record doesn't end where it should")
    http, _, payload = data[start:end].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields.get("warc-type") == "revisit"
    if digest and not revisit and not fits_digest(payload, digest):
        raise ValueError("payload doesn't match its digest")
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)

    def page(name: str) -> int | None:
        number = re.fullmatch(f"<{PAGE_URN}(-?[0-9]+)>", fields.get(name, ""))
        return int(number[1]) if number else None

    return {
        "record_type": fields.get("warc-type"), "page_id": page("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None,
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "refers_to": page("warc-refers-to"), "payload": None if revisit else payload,
    }, end + 4 - at


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and a row with a ``problem`` for every gap.

    Records and gaps inside a gzip member have the member's place and length.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 2] == b"\x1f\x8b":
                text, length = inflate(data, at)
                found = list(salvage(text))
                if found and all(r.get("problem") for r in found):
                    raise ValueError(found[0]["problem"])
            else:
                record, length = parse_record(data, at)
                found = [record]
        except (ValueError, zlib.error) as e:
            if gap is None:
                gap, problem = at, str(e)
            start = RECORD_START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in found:
            yield {**row, "offset": at, "length": length}
        at += length
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, with their place; ``problem`` is null for sound records.

    A row with a ``problem`` stands for bytes that hold no sound record: where
    they start, how many they are and what failed first. One task reads one
    archive at a time, in memory.
    """
    schema = pa.schema([
        ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
        ("record_type", pa.string()), ("page_id", pa.int64()), ("target_uri", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
        ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for row in salvage(content.as_py()):
                    rows.append({"archive": name, **row})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(records, RECORDS)


def salvage_archives(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """The sound records below ``path`` without their payloads; the gaps between them go to ``quarantine``.

    That table has one row for every stretch of bytes without a sound record:
    ``archive``, ``offset``, ``length`` and ``problem``. It is empty if all is sound.
    """
    rows = stored(read_archives(spark, path).drop("payload"), "archive-records")
    rows.where("problem is not null").select("archive", "offset", "length", "problem").write.parquet(quarantine)
    return rows.where("problem is null").drop("problem")
