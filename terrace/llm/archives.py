"""Web archives (WARC 1.1) in which equal payloads are stored once.

Only headers are shuffled by payload digest to choose one response for each; the other records
become revisits that name it. Archives are written and read by Spark, so they may lie in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import scratch_path
from terrace.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 8192


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as archives write it."""
    letter = lambda bits, shift: F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
    # Five hexadecimal digits are four of base 32. The digest is bound once, so it is computed once.
    parts = lambda digest: F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda at: F.conv(
        F.substring(digest, at, F.lit(5)), 16, 10).cast("int"))
    spelled = lambda digest: F.array_join(F.transform(parts(digest), lambda bits: F.concat(
        *[letter(bits, shift) for shift in (15, 10, 5, 0)])), "")
    return F.transform(F.array(F.sha1(payload)), spelled)[0]


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to to rows (page_id, payload_digest, payload_bytes): the largest page_id with an
    equal payload of at least ``least_bytes``, or NULL if the row is itself the response."""
    key = ["payload_digest", "payload_bytes"]
    originals = (headers.where(F.col("payload_bytes") >= least_bytes).groupBy(*key)
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    return headers.join(originals.drop("copies"), key, "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write a record for each page to new archive files under ``path``.

    ``date`` (2024-08-01T00:00:00Z) is the capture time. A NULL html is an empty payload, a NULL
    url an empty one; line breaks in a url are percent-encoded. A row without a page_id is always a
    response; repeated page_ids repeat their record. Each file is one gzip stream; unpack it for
    tools that want a stream per record.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    target = F.replace(F.replace(F.coalesce(F.col(url), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    records = pages.select(F.col(page_id).cast("bigint").alias("page_id"), target.alias("url"), payload.alias("payload"),
                           base32_sha1(payload).alias("payload_digest"),
                           F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    revisits = resolve_revisits(records.drop("payload", "url"), least_bytes).where("refers_to IS NOT NULL").select(
        "page_id", "refers_to").distinct()
    records = records.join(revisits, "page_id", "left")

    identity = lambda number: F.regexp_replace(F.md5(number.cast("string")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$",
                                               "<urn:uuid:$1-$2-$3-$4-$5>")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), identity(F.concat(number, F.lit(" "), F.col("url"))),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(is_revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nRefers-To-Page: "), F.col("refers_to"))
               ).otherwise(F.lit("")),
        F.lit("\r\nPage-ID: "), number,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r"))  # the writer adds the last line feed
    (records.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records that ``write_archives`` wrote: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes and payload (binary; NULL for revisits)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held, head, lines, size, need = 0, None, [], 0, 0
        for batch in batches:
            for line in batch["value"].to_pylist():
                if head is None and line != b"\r":
                    name, _, value = line.rstrip(b"\r").decode().partition(": ")
                    lines.append((name, value))
                elif head is None:
                    head = dict(lines)
                    lines, size, need = [], 0, int(head["Content-Length"]) + 4
                else:
                    lines.append(line)
                    size += len(line) + 1
                    if size == need:
                        block = b"\n".join(lines)[:-3]
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = head["WARC-Type"] == "revisit"
                        rows.append((int(head["Page-ID"]) if head["Page-ID"] else None, head["WARC-Target-URI"], head["WARC-Type"],
                                     int(head["Refers-To-Page"]) if revisit else None,
                                     head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     int(http.rpartition(b"Content-Length: ")[2]), None if revisit else payload))
                        held += size
                        head, lines = None, []
            if held > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("value")).mapInArrow(
        parse, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
               "payload_bytes bigint, payload binary")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record.

    Sizes and digests of responses are taken from the payloads that were read.
    """
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path, "2024-08-01T00:00:00Z")
    stored = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        "page_id", F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
