"""Web archives (WARC): writing captures, and assembling them from their records again.

A capture is up to three records: the request, the response (or a revisit record, if the same
payload was archived before) and metadata.  The request and the metadata name the response in
``WARC-Concurrent-To``; reading joins the three and gives one nested row per capture, wherever in
the archives its records are.

Archives are text files that Spark writes, compressed with gzip, so they can lie in any storage
that Spark reaches.  They are read by ``Content-Length`` as the format demands, one file at a time
in each task; ``RECORDS_PER_FILE`` keeps the files small enough for that.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.frames import stored, whole_text
from repolens.session import new_work_dir

RECORDS_PER_FILE = 3000
DATE = "2027-01-01T00:00:00Z"
RECORD = ("id string, type string, concurrent_to string, refers_to string, target string, "
          "digest string, bytes long, payload string, fields map<string,string>")


def _base32(hex_digits: Column) -> Column:
    """SHA-1 in base 32 from its 40 hex digits: each 10 of them are 8 base-32 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """One record without the two line ends that follow it; fields that are null are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.lit(f"WARC-Date: {DATE}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    lines += [F.lit(f"Content-Type: {content_type}"),
              F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> str:
    """Archive ``pages`` (``page_id, url, html``) in ``folder``; a null html is an empty payload.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is written as a response and the others revisit it.  Rows that repeat an id are captures of
    their own, told apart by their place in the input.
    """
    html = whole_text(pages["html"])
    rows = pages.select(F.struct(F.col("page_id").cast("long").alias("page_id"),
                                 F.monotonically_increasing_id().alias("place")).alias("capture"),
                        F.regexp_replace(whole_text(pages["url"]), r"\s", "%20").alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha1"))
    first = (rows.where(F.octet_length("html") >= least_revisit_bytes)
             .groupBy("sha1").agg(F.min("capture").alias("first")))
    captures = rows.join(first, "sha1", "left").withColumn(
        "again", F.col("first").isNotNull() & (F.col("first") != F.col("capture")))

    def name(capture: str, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(f"{capture}.page_id").cast("string"), F.lit("")),
                        F.lit(":"), F.col(f"{capture}.place").cast("string"), F.lit(f":{part}>"))

    payload, response = F.col("html"), name("capture", "response")
    about = {"WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1")))}
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    http_type = "application/http; msgtype=response"
    path = F.regexp_extract("url", r"^[a-z]+://[^/]*(/.*)$", 1)
    records = F.array(
        _record("request", {"WARC-Record-ID": name("capture", "request"), "WARC-Concurrent-To": response, **about},
                "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(F.col("again"), _record(
            "revisit", {"WARC-Record-ID": response, **about, **digest, "WARC-Refers-To": name("first", "response"),
                        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
            http_type, http))
        .otherwise(_record("response", {"WARC-Record-ID": response, **about, **digest}, http_type,
                           F.concat(http, payload))),
        _record("metadata", {"WARC-Record-ID": name("capture", "metadata"), "WARC-Concurrent-To": response, **about},
                "application/warc-fields",
                F.concat(F.lit("payloadLength: "), F.octet_length(payload).cast("string"), F.lit("\r\n"))))
    (captures.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))
    return folder


def _unpacked(data: bytes) -> bytes:
    """The content of a plain or gzip file, which may have a gzip member for each record."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


def records_of(data: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one archive file, in the order of the columns of ``RECORD``.

    ``bytes`` and ``digest`` are those of the payload that is there; a record without one, such as
    a revisit, has the digest that it names.
    """
    data, at = _unpacked(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        fields = {k.strip().lower(): v.strip() for k, _, v in (
            line.partition(":") for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])}
        block = data[head + 4:(at := head + 4 + int(fields["content-length"]))]
        kind, payload = fields.get("warc-type"), None
        digest, more = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, {}
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith(
                "application/http") else block
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif fields.get("content-type") == "application/warc-fields":
            more = dict(re.findall(r"([^:\r\n]+): *([^\r\n]*)", block.decode("utf-8", "replace")))
        yield (fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), digest, None if payload is None else len(payload),
               payload.decode("utf-8", "replace") if payload is not None and with_payload else None, more)


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archive files in ``folder``; see ``RECORD`` for the columns."""
    files = spark.sparkContext.binaryFiles(f"{folder}/*.gz")
    return spark.createDataFrame(files.flatMap(lambda file: records_of(file[1], with_payload)), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``id, target, response, request, metadata``.

    The last three are structs of the records' columns; a capture without a request or metadata
    record has null there.
    """
    def part(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).select(
            F.col("concurrent_to").alias("id"), F.struct("*").alias(kind))

    return (records.where(F.col("type").isin("response", "revisit"))
            .select("id", "target", F.struct("*").alias("response"))
            .join(part("request"), "id", "left").join(part("metadata"), "id", "left"))


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` and read them back, one row per page: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.  An empty table gives an empty result."""
    spark = pages.sparkSession
    folder = write_archives(pages, folder or new_work_dir(spark, "archives"))
    # The three sides of the join read this table, so that every archive is unpacked and hashed once.
    captures = assemble_captures(stored(read_records(spark, folder, with_payload=False), "archive-records"))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:capture:(-?\d*):", 1).try_cast("long")

    return captures.select(
        page("id").alias("page_id"),
        F.coalesce("response.bytes", F.element_at("metadata.fields", "payloadLength").cast("long"))
        .alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"))
