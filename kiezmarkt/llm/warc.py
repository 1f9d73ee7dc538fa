"""Web archives: write pages as WARC records with an index, and read chosen records back.

The index is written with the archives and holds file, offset, length, URL and payload digest of
every record, so that selecting records never opens an archive. Reading sorts the chosen
records by place and merges neighbouring ones into one byte range per request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiezmarkt.operators.common import hot_keys, spread_join
from kiezmarkt.session import new_job_folder, stored

FILE_BYTES = 1 << 30
# Largest byte range of one request, and the unused bytes worth reading to save a request.
RANGE_BYTES, GAP_BYTES = 8 << 20, 64 << 10
INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORDS = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long", "payload_bytes": "long",
           "payload_digest": "string", "payload": "binary"}
# Archive bytes that one task reads.
TASK_BYTES = 64 << 20


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """The base32 SHA-1 of the payload, and the page's WARC record as one gzip member.

    A revisit holds the HTTP header of its page alone and names the record with the payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return digest, gzip.compress(data, compresslevel=5, mtime=0)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def parse_record(data: bytes) -> dict:
    """Type, ids, digest and payload of one record; raises if the payload does not match its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if response else None}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, key: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write one WARC record per page below ``folder`` and return the index.

    ``folder`` is a place that every executor can write to. Of pages with the same payload of
    at least ``min_revisit_bytes`` bytes, the one with the smallest key is a response and the
    others revisit it. A null html is an empty payload. A null key or URL stays null; a page
    without a key is a response only if no page with a key has its payload. Repeated rows get
    a record each, and other columns are ignored. Each attempt of a task writes files of its
    own and only a successful attempt's files are in the index, so lost executors do no harm.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = stored(rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "copies")
    rows = spread_join(rows, copies, "digest", hot_keys(copies, "digest"), "left", by=["page_id", "url"])
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            index = []
            for page_id, url, payload, first in zip(*batch.columns):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest, data = record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)
                out.write(data)
                index.append((page_id.as_py(), url.as_py(), digest, name, offset, len(data)))
                offset += len(data)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), schema)],
                                                 schema=schema)
        if out is not None:
            out.close()

    return stored(rows.select("page_id", "url", "payload", refers_to.alias("first")).mapInArrow(write, INDEX),
                  "archive-index")


def read_records(index: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records that ``index`` lists, with their payloads; revisits have none of their own.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for both. Any selection
    of index rows may be read; an empty one gives no rows. ``columns`` names those to return, all by
    default. The work is dealt by the length of the records, not of the index.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    columns = columns or list(RECORDS)
    schema = pa.schema([schema.field(c) for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in merged_ranges(batch.to_pylist()):
                first, last = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
                with store.open_input_file(f"{root}/{run[0]['file']}") as source:
                    data = source.read_at(last - first, first)
                rows = []
                for place in run:
                    at = place["offset"] - first
                    rows.append(parse_record(data[at:at + place["length"]]) | {"url": place["url"]})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    places = index.select("url", "file", "offset", "length")
    total = places.agg(F.sum("length")).collect()[0][0] or 0
    parts = max(total // TASK_BYTES + 1, min(index.sparkSession.sparkContext.defaultParallelism, total // RANGE_BYTES + 1))
    dealt = places.repartitionByRange(int(parts), "file", "offset").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, ", ".join(f"{c} {RECORDS[c]}" for c in columns))


def merged_ranges(places: list[dict]) -> Iterator[list[dict]]:
    """Sorted record places in runs that one request each can fetch."""
    run: list[dict] = []
    for place in places:
        if run and (place["file"] != run[0]["file"]
                    or place["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES
                    or place["offset"] + place["length"] - run[0]["offset"] > RANGE_BYTES):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe the records as read back from the archives."""
    archives = new_job_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_records(index, archives, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
