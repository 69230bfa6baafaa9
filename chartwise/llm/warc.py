"""Web archives in which every payload is stored once.

Pages become WARC records.  Only their headers are shuffled by payload digest; all
pages of a digest but one turn into revisit records that name the response holding
the payload.  Archives are written by Spark's text writer (a record ends in a line
end, so records follow each other without gaps) and read back record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table
from chartwise.operators.joins import sized_broadcast
from chartwise.session import fresh_folder, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Most payload bytes of one archive, unless a single page is longer: a reading task holds it whole.
ARCHIVE_BYTES = 256_000_000
# Records per archive.  Each number serves the pages of which so many fit.
RECORDS_PER_FILE = (4000, 250, 16, 1)
# What a reading task gathers before it hands rows on.
READ_BATCH_BYTES = 8_000_000


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, as archives write it.

    Five hexadecimal digits are twenty bits, hence four base32 digits."""
    digest = F.sha1(payload)
    parts = [
        F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Which pages revisit another page's payload: (page_id, digest, refers_to, refers_to_url).

    headers has page_id, url, digest and n_bytes.  Of equal payloads of at least
    min_bytes, the page with the largest id holds the response.  The originals are
    found by partial maxima, so a payload that a third of all pages share costs each
    task one row."""
    originals = (
        headers.filter(F.col("n_bytes") >= min_bytes)
        .groupBy("digest", "n_bytes")
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    return (
        headers.select("page_id", "digest", "n_bytes")
        .join(originals, ["digest", "n_bytes"])
        .filter(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "digest", F.col("original.page_id").alias("refers_to"), F.col("original.url").alias("refers_to_url"))
        .distinct()
    )


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page (page_id, url, html) into gzip archives.

    A null html is an empty payload.  A page without id, and rows that repeat the id
    and payload of a response, are responses themselves.  Line ends within a url are
    left out.  Other columns are ignored.

    No archive holds more than archive_bytes of payload, but for a single longer page.  Long
    pages therefore go to archives of fewer records, each kind written by a pass of its own."""
    pages = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\r\n]+", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumns({"digest": base32_sha1(F.col("payload")), "n_bytes": F.octet_length("payload")})
    headers = materialize(pages.drop("payload"), "page-headers")
    # While this table is small, payloads are written where they were read.
    revisits = sized_broadcast(materialize(resolve_revisits(headers, min_bytes), "revisits"))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.when(is_revisit, F.col("refers_to_url"))),
        _header("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
        # The writer's own line end completes the two that close a record.
        F.lit("\r\n\r"),
    )
    size_class = F.lit(len(RECORDS_PER_FILE) - 1)
    for place, records in reversed(list(enumerate(RECORDS_PER_FILE[:-1]))):
        size_class = F.when(F.col("n_bytes") * records <= archive_bytes, place).otherwise(size_class)
    found = [row[0] for row in headers.select(size_class).distinct().collect()]
    for place in sorted(found) or [0]:
        (
            pages.filter(size_class == place)
            .join(revisits, ["page_id", "digest"], "left")
            .withColumn("block", block)
            .select(record.alias("value"))
            .write.mode("error" if place == min(found, default=0) else "append")
            .option("compression", "gzip").option("lineSep", "\n")
            .option("maxRecordsPerFile", RECORDS_PER_FILE[place]).text(folder)
        )


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip archive.  Blocks are read by
    their length, so a payload may hold anything, record headers too."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            headers = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


def _parse(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    length = next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload_bytes": int(length.partition(b":")[2]),
        "refers_to": headers.get("warc-refers-to"),
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip archives in a folder.  payload_bytes is the
    length of the full payload, for revisits too; a payload that does not match its
    digest fails the job.  payloads=False leaves that column null."""
    fields = {"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
              "payload_bytes": pa.int64(), "refers_to": pa.string(), "payload": pa.binary()}
    schema = pa.schema(list(fields.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column(0):
                for headers, block in read_records(archive.as_py()):
                    rows.append(_parse(headers, block) | ({} if payloads else {"payload": None}))
                    held += len(block) if payloads else 500
                    if held >= READ_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    columns = "record_id string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    return files.mapInArrow(read, columns)


def page_of(record_id: str) -> Column:
    """The page id within a record id that write_archives gave; null for others."""
    return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1).try_cast("long")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, read the archives back, and
    list how every page is held."""
    folder = fresh_folder(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"),
    )
