"""Write web pages as WARC archives that store each distinct payload once, and read them.

Pages are grouped by the SHA-1 digest of their payload. The page with the smallest id keeps
its payload as a ``response`` record; the others become ``revisit`` records that name it.
Archives are written with Spark's text writer, whose line separator is the blank line that
ends a WARC record, so they land on any file system Spark knows and a lost task is retried."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from careflow.session import fresh_folder
from careflow.sources.tables import load

RECORDS_PER_FILE = 2000
ARCHIVED_AT = "2024-01-01T00:00:00Z"
_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def _base32(sha1: Column) -> Column:
    """Base 32 of a SHA-1 in hexadecimal: ten hexadecimal digits are eight characters."""
    groups = [F.lpad(F.conv(F.substr(sha1, F.lit(i), F.lit(10)), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    A payload that many pages share is reduced to one row per task before it is shuffled, and
    the join only carries ids and digests. Payloads under ``smallest_revisit`` bytes are always
    stored. ``page_id`` should be unique; rows that repeat a stored page's id and payload are
    all stored."""
    body = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("sha"))
    first = (known.filter(F.length("payload") >= smallest_revisit).groupBy(F.col("sha").alias("first_sha"))
             .agg(F.min("page_id").alias("first_id")))
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return (known.join(first, F.col("sha") == F.col("first_sha"), "left")
            .select("page_id", "url", _base32(F.col("sha")).alias("payload_digest"),
                    F.length("payload").cast("long").alias("payload_bytes"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("first_id")).alias("refers_to"),
                    F.when(~revisit, F.col("payload")).alias("payload")))


def _urn(page_id: Column) -> Column:
    """A record id that follows from the page id, the same in every attempt of a task."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("none"))))
    return F.concat_ws("-", *[F.substr(h, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def warc_record(archived_at: str = ARCHIVED_AT) -> Column:
    """One record without the blank line that ends it."""
    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END)).cast("binary")
    block = F.concat(http, F.coalesce("payload", F.lit("").cast("binary")))
    one_line = F.regexp_replace("url", r"[\r\n]+", "%0A")
    revisit = F.col("record_type") == "revisit"
    head = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), _urn(F.col("page_id")), F.lit(">"))),
        header("WARC-Date", F.lit(archived_at)), header("WARC-Target-URI", one_line),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:uuid:"), _urn(F.col("refers_to")), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
        header("X-Page-ID", F.col("page_id").cast("string")), header("X-Refers-To-Page", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(block).cast("string"), F.lit(_END)).cast("binary")
    return F.concat(head, block).cast("string")


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``pages`` (page_id, url, html; more columns are ignored) into a new folder of
    archives. A missing html is an empty payload, a missing url leaves out its header."""
    (resolve_revisits(pages, smallest_revisit).select(warc_record().alias("value"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, found by their lengths, whatever the payloads hold."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in content[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        start = content.index(b"\r\n\r\n", body) + 4
        length = int(content[body:start].decode().split("Content-Length: ")[1].split("\r\n")[0])
        number = {k: int(head[k]) if k in head else None for k in ("X-Page-ID", "X-Refers-To-Page")}
        yield {"page_id": number["X-Page-ID"], "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": length,
               "refers_to": number["X-Refers-To-Page"],
               "payload": content[start:end] if head["WARC-Type"] == "response" else None}
        at = end + 4


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            if rows := list(parse_archive(gzip.decompress(content))):
                yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of archives; revisits have a null ``payload``."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInPandas(_parse_files, _RECORD)


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    path = fresh_folder(spark, "page-archives")
    write_archives(load(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
