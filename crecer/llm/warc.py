"""Web archives (WARC) with an index, written and read by Spark tasks.

Each task writes one archive of gzip members, a record each, and returns the
index: file, offset, length, address and payload digest of every record.  Only
files named in the written index count, so a task that was lost and run again
leaves no double records.  To read, the index is filtered first; its records are
then sorted by file and offset, neighbours are coalesced into one byte-range
read, and only those ranges are fetched.

Of pages with equal payloads of at least ``LEAST_BYTES`` bytes, the one with the
smallest id is stored (``response``) and the others refer to it (``revisit``).
Rows that repeat that smallest id are all stored.  A null payload is an empty
one, a null address is left out of the record.  Archives live in any store that
pyarrow's file systems reach.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.plans.common import write_table
from crecer.session import new_run_dir, ship_package

LEAST_BYTES = 100
READ_BYTES = 8_000_000  # fetched at once, unless one record is longer
GAP_BYTES = 65_536  # unwanted bytes that are read along rather than skipped
ROWS = 256

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("page_id", pa.int64())])
INDEX_SQL = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_SQL = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed."""
    kind = "response" if refers_to is None else "revisit"
    body = HTTP + payload if refers_to is None else HTTP
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"Payload-Length: {len(payload)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict[str, object]:
    """A page's fields from its record; a stored payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        number = re.search(r"-?\d+", fields.get(name, ""))
        return int(number[0]) if number else None

    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return dict(page_id=page("WARC-Record-ID"), record_type=fields["WARC-Type"], refers_to=page("WARC-Refers-To"), payload_bytes=size, payload_digest=digest, payload=payload)


def _store(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as every task must see it."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(own).toString()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``folder``; returns the written index."""
    spark = pages.sparkSession
    ship_package(spark)
    target = _qualified(spark, f"{folder}/archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where(F.octet_length("payload") >= LEAST_BYTES).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeats = large.join(firsts, "digest").where("refers_to != page_id").select("page_id", "digest", "refers_to").distinct()
    repeats = write_table(repeats, f"{folder}/repeats")  # its size is known, so it is broadcast only if small
    # Joined by page as well, so that the payloads of a common page stay spread.
    planned = rows.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _store(target)
        files.create_dir(base, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for r in batch.to_pylist():
                    data = gzip.compress(record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date), 3, mtime=0)
                    out.write(data)
                    index.append(dict(file=f"{target}/{name}", offset=offset, length=len(data), url=r["url"], digest=r["digest"], page_id=r["page_id"]))
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(index, INDEX)

    return write_table(planned.mapInArrow(run, INDEX_SQL), f"{folder}/index")


def ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by file and offset, that one read fetches."""
    run: list[dict] = []
    for r in rows:
        if run:
            end = run[-1]["offset"] + run[-1]["length"]
            near = r["file"] == run[0]["file"] and r["offset"] - end <= GAP_BYTES
            if not near or r["offset"] + r["length"] - run[0]["offset"] > READ_BYTES:
                yield run
                run = []
        run.append(r)
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows name, with their payloads (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for own in ranges(r for batch in batches for r in batch.to_pylist()):
            if own[0]["file"] != path:
                path = own[0]["file"]
                files, name = _store(path)
                source = files.open_input_file(name)
            start, end = own[0]["offset"], own[-1]["offset"] + own[-1]["length"]
            data = source.read_at(end - start, start)
            for i in range(0, len(own), ROWS):
                cut = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in own[i : i + ROWS])
                yield pa.RecordBatch.from_pylist([parse(gzip.decompress(c)) for c in cut], RECORD)

    wanted = index.select("file", "offset", "length").withColumn("part", F.floor(F.col("offset") / (4 * READ_BYTES)))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # index rows are small, what they name is not
    ordered = wanted.repartition(tasks, "file", "part").sortWithinPartitions("file", "offset").drop("part")
    return ordered.mapInArrow(run, RECORD_SQL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to archives and read back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_run_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
