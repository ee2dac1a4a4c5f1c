"""Web archives: writing pages as WARC records, making the archives seekable, reading them back.

``write_archives`` compresses many records into one gzip stream per file, as
some crawlers leave them; nothing can be read there without inflating all that
comes before.  ``normalise_archives`` inflates each stream once, writes every
record as a gzip member of its own, and a sidecar index of offsets beside it.
``read_archives`` then goes from record to record by the index.

Pages with equal payloads are stored once: the one with the largest page_id is
a response, the others are revisits that name it.  Where several rows have that
largest page_id, each is a response.  Null html is an empty payload; a null url
is an empty target; a null page_id is kept as null, and is the smallest.

Spark writes and reads all files, so they can lie in any store it knows, and a
task that runs again replaces what it had written.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved

#: Bytes of records in one archive before compression.
ARCHIVE_BYTES = 32 << 20
GZIP = 31
_END = b"\r\n\r\n"
_FILES = "archive string, kind string, content binary"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, html and ``original``: the page that holds the payload, where another one does."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    repeated = saved(repeated.where("n > 1").select("digest", "latest"))
    original = F.when(F.col("latest") > F.coalesce("page_id", F.lit(-(1 << 63))), F.col("latest"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "html", original.alias("original"))


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One record.  A revisit keeps the length and the digest of the payload, not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        headers.insert(4, f"WARC-Refers-To: {record_uri(original)}")
        headers.insert(5, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + _END + block + _END


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``."""
    head, _, rest = record.partition(_END)
    warc = parse_headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(_END)
    refers = warc.get("warc-refers-to")
    kind = warc["warc-type"]
    return (
        page_of(warc["warc-record-id"]),
        warc["warc-target-uri"],
        int(parse_headers(http)["content-length"]),
        warc["warc-payload-digest"].removeprefix("sha1:"),
        kind,
        page_of(refers) if refers else None,
        payload if kind == "response" else None,
    )


def split_records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, holding no more than one record and one piece of the stream."""
    held, need = bytearray(), None
    for piece in stream:
        held += piece
        while True:
            if need is None:
                end = held.find(_END)
                if end < 0:
                    break
                need = end + 4 + int(parse_headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"an archive ends within a record, {len(held)} bytes after the last whole one")


def inflated(content: bytes, piece: int = 1 << 20) -> Iterator[bytes]:
    """What a gzip file holds, bit by bit, whether it has one member or many; zero bytes may pad it."""
    rest = content
    while rest.strip(b"\0") if len(rest) < 64 else rest:
        member = zlib.decompressobj(GZIP)
        out = member.decompress(rest, piece)
        while out or not member.eof:
            if not out:
                raise ValueError("a gzip stream ends too early")
            yield out
            out = member.decompress(member.unconsumed_tail, piece)
        rest = member.unused_data


def _file(archive: str, kind: str, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([kind]), pa.array([content], pa.binary())], ["archive", "kind", "content"])


def _write_files(files: DataFrame, folder: str) -> None:
    """Each row becomes a file of its content and a zero byte, which gzip readers take as padding."""
    content = files.select("archive", "kind", F.col("content").cast("string").alias("value"))
    content.write.partitionBy("kind", "archive").option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder)


def _read_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/kind={kind}")
    return files.select(F.regexp_extract("path", "archive=([^/]+)", 1).alias("archive"), "content")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write rows of ``with_originals`` as archives of one gzip stream each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, size = TaskContext.get().partitionId(), 0, 0
        stream, parts = zlib.compressobj(6, wbits=GZIP), []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "original"))):
                page_id, url, html, original = (v.as_py() for v in row)
                record = warc_record(page_id, url, html.encode(), original)
                parts.append(stream.compress(record))
                size += len(record)
                if size >= archive_bytes:
                    yield _file(f"{task:06d}-{number:06d}", "stream", b"".join([*parts, stream.flush()]))
                    stream, parts, size, number = zlib.compressobj(6, wbits=GZIP), [], 0, number + 1
        if size:
            yield _file(f"{task:06d}-{number:06d}", "stream", b"".join([*parts, stream.flush()]))

    _write_files(pages.mapInArrow(packed, _FILES), folder)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite archives so that each record is a gzip member, and write an index of (offset, length) beside each."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("archive"), batch.column("content")):
                members, index, offset = [], [], 0
                for record in split_records(inflated(content.as_py())):
                    member = zlib.compressobj(6, wbits=GZIP)
                    members.append(member.compress(record) + member.flush())
                    index.append({"offset": offset, "length": len(members[-1])})
                    offset += len(members[-1])
                yield _file(archive.as_py(), "warc", b"".join(members))
                yield _file(archive.as_py(), "index", "\n".join(map(json.dumps, index)).encode())

    _write_files(_read_files(spark, source, "stream").mapInArrow(rewritten, _FILES), target)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of normalised archives, each inflated by itself at the place its index gives."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, RECORDS.split(", "))])
        for batch in batches:
            for content, index in zip(batch.column("content"), batch.column("index")):
                archive = memoryview(content.as_buffer())
                entries = [json.loads(line) for line in index.as_py().rstrip(b"\0").splitlines()]
                for at in range(0, len(entries), 1000):
                    spans = [archive[e["offset"] : e["offset"] + e["length"]] for e in entries[at : at + 1000]]
                    rows = [parse_record(zlib.decompress(span, GZIP)) for span in spans]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    index = _read_files(spark, folder, "index").withColumnRenamed("content", "index")
    return _read_files(spark, folder, "warc").join(index, "archive").mapInArrow(records, RECORDS)


def archived_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Store pages as seekable archives in new folders below ``folder``, and read them back."""
    if pages.isEmpty():
        return pages.sparkSession.createDataFrame([], RECORDS)
    spark, run = pages.sparkSession, f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(with_originals(pages, min_bytes), f"{run}/streams")
    normalise_archives(spark, f"{run}/streams", f"{run}/archives")
    return read_archives(spark, f"{run}/archives")
