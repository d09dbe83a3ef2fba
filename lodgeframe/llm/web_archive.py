"""A content-addressed web archive: payload bytes once, record headers apart.

The archive is two tables. ``payloads`` holds every distinct payload once, named
by its SHA-256 digest. ``records`` holds one WARC header per capture, byte for
byte, with the digest of its payload. Reading joins the two, checks each payload
against its digest and gives back complete WARC records. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEX_BASE_32, _RFC_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_NEW_LINE = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: eight groups of five hex digits make four letters each."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), _HEX_BASE_32, _RFC_BASE_32)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                  id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one WARC record per page to the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is a response and the others are revisits of it. A null
    payload is empty; a null url gives an empty target. Ids tell records apart:
    repeated rows with one id and payload give equal records, the first of
    them counting as response each time. ``date`` stamps records that carry no date.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    url = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), "[\\r\\n]+", "%0A")  # a header line holds no line break
    captures = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), payload.alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    named = captures.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("payload_digest"),
                            F.octet_length("payload").cast("long").alias("payload_bytes"))
    first = named.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    # Copies are dropped within each task first, so a payload that very many pages share is never gathered.
    captures.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    refers = (F.col("payload_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    records = named.join(first, "digest").withColumn("refers_to", F.when(refers, F.col("first_id")))
    revisit = F.col("refers_to").isNotNull()
    kind = F.when(revisit, "revisit").otherwise("response")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_NEW_LINE))

    header = F.concat(
        F.lit(f"WARC/1.1{_NEW_LINE}"), line("WARC-Type", kind), line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit(_REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(_NEW_LINE))
    records.select("page_id", "url", "digest", header.cast("binary").alias("header")).write.parquet(f"{path}/records")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, header, payload, record_type, refers_to, payload_digest, record.

    ``payload`` is the full payload, of revisits too; ``record`` is the complete
    WARC record, whose block is empty for a revisit. The digest is computed from
    the payload that was read; a payload that does not match its name fails the job.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    sound = stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                          .otherwise(damaged.cast("binary")).alias("payload"),
                          base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/records").withColumn("_text", F.col("header").cast("string"))

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("_text", rf"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    refers_to = field("WARC-Refers-To", "<urn:page:(.*?)>").cast(records.schema["page_id"].dataType)
    record_type = field("WARC-Type", "([a-z]+)")
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    end = F.lit((_NEW_LINE * 2).encode())
    return (records.withColumns({"record_type": record_type, "refers_to": refers_to}).join(sound, "digest")
            .select("page_id", "url", "header", "payload", "record_type", "refers_to", "payload_digest",
                    F.concat("header", block, end).alias("record")))
