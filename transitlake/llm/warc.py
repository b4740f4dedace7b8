"""Web archives of pages: WARC records in segments, written and put together again.

A page becomes an HTTP response in chunked framing. A response longer than a segment
goes on in continuation records, which may lie in any file of the archive. The reader
groups segments by the record that they began in, orders them, and checks the length.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import text as T
from transitlake.plans.workspace import fresh_root, shared_dir

SEGMENT_BYTES = 8192
CHUNK_BYTES = 4096
#: With segments of SEGMENT_BYTES, a file holds at most about 64 MB.
FILE_RECORDS = 8000

_HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")
_BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as in ``WARC-Payload-Digest``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a chunked body. Raises ``ValueError`` if the framing breaks off."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        parts.append(body[at:at + size])
        at += size + 2


def _payload(response: bytes) -> bytes:
    """The body of an HTTP response, without its framing if it is chunked."""
    head, _, body = response.partition(b"\r\n\r\n")
    return from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(kind: str, name: str, block: bytes, date: str, **more: object) -> bytes:
    """A record without the two line ends that follow it in a file."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "Content-Length": len(block)}
    fields |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def _records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page. ``first`` names the page that it repeats, if any."""
    payload = (page["html"] or "").encode()
    name = f"urn:page:{'' if page['page_id'] is None else page['page_id']}#{page['row']}"
    about = {"WARC_Payload_Digest": f"sha1:{payload_digest(payload)}",
             "WARC_Target_URI": " ".join((page["url"] or "").split()) or None}
    if page["first"] is not None and page["first"] != page["page_id"]:
        yield _record("revisit", name, _HTTP, date, WARC_Refers_To=f"<urn:page:{page['first']}>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      **about)
        return
    block = _HTTP + to_chunks(payload)
    starts = range(0, len(block), SEGMENT_BYTES)
    if len(starts) == 1:
        yield _record("response", name, block, date, **about)
        return
    for number, start in enumerate(starts, 1):
        last = len(block) if number == len(starts) else None
        part = block[start:start + SEGMENT_BYTES]
        if number == 1:
            yield _record("response", name, part, date, WARC_Segment_Number=1, **about)
        else:
            yield _record("continuation", f"{name}/{number}", part, date, WARC_Segment_Number=number,
                          WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Total_Length=last)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html`` as compressed WARC files in a new folder.

    Of pages with equal payloads the one with the smallest id is a response, and the
    others are revisits of it. A null html is an empty payload. Pages without an id
    are responses unless an equal page has one.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.sha1(F.coalesce("html", F.lit("")))
    repeated = (pages.groupBy(payload.alias("payload"))
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").checkpoint())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(len(batch)):
                for record in _records(batch.slice(i, 1).to_pylist()[0], date):
                    held.append(record)
                    size += len(record)
                if size >= _BATCH_BYTES or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0

    (T.look_up(pages.select("page_id", "url", "html", payload.alias("payload")), repeated, "payload")
     .select("page_id", "url", "html", "first", F.monotonically_increasing_id().alias("row"))
     .mapInArrow(build, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def _parse(data: bytes) -> Iterator[dict]:
    """The records of one file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        name = fields["WARC-Record-ID"].strip("<>")
        yield {"origin": fields.get("WARC-Segment-Origin-ID", f"<{name}>").strip("<>"),
               "segment": int(fields.get("WARC-Segment-Number", 1)),
               "total": int(fields.get("WARC-Segment-Total-Length", 0)) or None,
               "type": fields["WARC-Type"], "digest": fields.get("WARC-Payload-Digest"),
               "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
               "block": data[start:at]}
        at += 4


_FIELDS = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                     ("type", pa.string()), ("digest", pa.string()), ("refers_to", pa.string()),
                     ("block", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            held, size = [], 0
            for record in _parse(gzip.decompress(content.as_buffer())):
                held.append(record)
                size += len(record["block"])
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, _FIELDS)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _FIELDS)


def _page_id(name: Column) -> Column:
    return F.regexp_extract(name, r"^urn:page:(-?\d+)", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, type, payload, digest, refers_to`` for every page in the archive.

    Files may be compressed as a whole or record by record. Records of other writers have no
    ``page_id``.

    ``payload`` is null for revisits, and for responses whose segments don't add up to
    the stated length. ``digest`` is as the record states it.
    """
    records = (spark.read.format("binaryFile").load(folder).select("content")
               .mapInArrow(_read, "origin string, segment int, total long, type string, "
                                  "digest string, refers_to string, block binary"))

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array, total: pa.Array) -> pa.Array:
        found = []
        for parts, length in zip(blocks.to_pylist(), total.to_pylist(), strict=True):
            whole = b"".join(parts)
            complete = length == len(whole) or length is None and len(parts) == 1
            found.append(_payload(whole) if complete else None)
        return pa.array(found, pa.binary())

    first = F.col("segment") == 1
    whole = records.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
        F.max("total").alias("total"), F.max(F.when(first, F.col("type"))).alias("type"),
        F.max("digest").alias("digest"), F.max("refers_to").alias("refers_to"))
    blocks = F.when(F.col("type") == "response", F.col("segments.block")).otherwise(F.array())
    return whole.select(_page_id(F.col("origin")).alias("page_id"), "type",
                        F.when(F.col("type") == "response", payload(blocks, "total")).alias("payload"),
                        F.regexp_extract("digest", "^sha1:(.*)$", 1).alias("digest"),
                        _page_id(F.col("refers_to")).alias("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and tell what it holds of each page.

    Sizes and digests of responses come from their reassembled payloads; a revisit has
    those of the response that it refers to.
    """
    shared_dir(spark)
    folder = fresh_root(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)

    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([None if p is None else payload_digest(p) for p in payloads.to_pylist()],
                        pa.string())

    pages = read_archive(spark, folder).select(
        "page_id", "type", "refers_to", F.col("digest").alias("stated"),
        F.octet_length("payload").cast("long").alias("size"), digest("payload").alias("digest")).checkpoint()
    pages = pages.withColumn("of", F.coalesce("digest", "stated"))
    payloads = (pages.groupBy("of").agg(F.max("size").alias("of_size"), F.count("*").alias("copies"))
                .checkpoint())
    known = F.when(F.col("of_size").isNotNull(), F.col("of"))
    return (T.look_up(pages, payloads, "of")
            .select("page_id", F.coalesce("size", "of_size").alias("payload_bytes"),
                    F.coalesce("digest", known).alias("payload_digest"),
                    F.col("type").alias("record_type"), "refers_to"))
