"""Web archives: writes pages as WARC files and reads such files record by record.

Every record is one gzip member, so a reader can start at any record. Pages whose payload another
page has too are stored once: the page of largest id as a response, the others as revisits of it.

Files are written by Spark's text writer, which commits them as a whole and works on any storage.
It ends each row with a separator byte; a gzip member ends with the top byte of its length, which
is zero below 16 MiB, so that byte is left to the writer. A longer record is followed by an empty
member, which ends with a zero byte too.

They are read by Spark's text reader, with the header that all members share as the separator. So a
task holds one record after another, never a file, and large files are shared out between tasks.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.workspace import new_workspace

FILE_BYTES = 256 << 20
ROWS_PER_FILE = 64  # rows of the text writer, each with as many records as fit
MAGIC = b"\x1f\x8b"  # the first bytes of a gzip member
HEADER = "\b\0\0\0\0\0\0\3"  # and those after them: deflate, no name, no time
CHUNK = 1 << 16
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block += b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else f"urn:page:{page_id}",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in headers.items())
    member = _member(head.encode() + END + block + END)
    return member if member.endswith(b"\0") else member + _member(b"")


def _members(data: bytes) -> Iterator[bytes]:
    """What each gzip member holds, inflated a chunk at a time; empty members are passed over.

    The data may end with the first bytes of a member that lies elsewhere.
    """
    view, at = memoryview(data), 0
    while at < len(data) and data[at : at + 3] != MAGIC:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = view[at : at + CHUNK]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(chunk))
            at += len(chunk)
        at -= len(unpacker.unused_data)
        if content := b"".join(parts):
            yield content


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of each record of an archive, in order.

    Raises ``ValueError`` where a record isn't as long as it says or a digest doesn't match.
    """
    for content in _members(data):
        head, _, rest = content.partition(END)
        headers = _headers(head)
        size = int(headers["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != END:
            raise ValueError(f"wrong length: {headers['warc-record-id']}")
        http, _, payload = block.partition(END)
        whole = headers["warc-type"] != "revisit"
        if f"sha1:{digest(block)}" != headers["warc-block-digest"] or whole and f"sha1:{digest(payload)}" != headers["warc-payload-digest"]:
            raise ValueError(f"wrong digest: {headers['warc-record-id']}")
        yield headers, _headers(http), payload


def write(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives into a new ``folder``.

    Payloads are the html in UTF-8, null being empty. Equal payloads of at least ``least_bytes``
    are stored once; rows that repeat the largest page_id are all responses. A missing url is
    replaced by the record's id. A file ends with the record that takes a part of it over its share of
    ``file_bytes``. Other columns play no part; an empty table gives no records.
    """
    rows = pages.select(
        F.col("page_id").cast("string").alias("id"), "page_id", F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(
        F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).where("copies > 1").select(F.col("sha").alias("_sha"), "first_id")
    linked = rows.join(shared, F.col("sha") == F.col("_sha"), "left").select(
        "id", "url", "payload", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).cast("string").alias("refers_to")
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["members"])
        for batch in batches:
            for page, url, payload, refers_to in zip(*batch.columns):
                held.append(record(page.as_py() or "", url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(held[-1])
                if size >= file_bytes // ROWS_PER_FILE:
                    yield row()
                    held, size = [], 0
        if held:
            yield row()

    members = linked.mapInArrow(pack, "members binary").select(F.col("members").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", ROWS_PER_FILE).option("compression", "none").text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id string, url, record_type, payload_bytes, payload_digest, refers_to, payload) of each record.

    A revisit has the length and digest of the full payload but no payload of its own. An empty folder
    gives no rows. Archives by other writers are read too, those with other gzip headers file by file.
    """
    names = "page_id string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [name.split()[0] for name in names.split(", ")]
        types = [pa.int64() if " bigint" in name else pa.binary() if " binary" in name else pa.string() for name in names.split(", ")]
        page = lambda uri: (uri or "").removeprefix("<urn:page:").removesuffix(">") or None
        for batch in batches:
            for data in batch.column(0):
                held = []
                member = data.as_py()
                # What follows a separator lacks it and the bytes before; the start of a file lacks nothing.
                member = member if member.startswith(MAGIC) else MAGIC + HEADER.encode() + member
                for headers, http, payload in read_records(member):
                    revisit = headers["warc-type"] == "revisit"
                    held.append((
                        page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], int(http["content-length"]),
                        headers["warc-payload-digest"].removeprefix("sha1:"), page(headers.get("warc-refers-to")), None if revisit else payload,
                    ))
                    if len(held) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)

    members = spark.read.option("lineSep", HEADER).option("pathGlobFilter", "part-*").text(folder)
    return members.select(F.col("value").cast("binary")).mapInArrow(unpack, names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages under ``folder`` and list the records that are read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = new_workspace(spark, "warc")
    write(pages, archive)
    kind = pages.schema["page_id"].dataType
    return read(spark, archive).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
