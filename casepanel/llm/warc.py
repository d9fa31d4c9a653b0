"""A content-addressed web archive: WARC records whose payloads are stored once.

The archive is two tables in one folder.  ``payloads`` holds each different payload under its SHA-256
digest; ``headers`` holds the exact header bytes of every record with the digest of its payload.
Joining them gives back the original records byte by byte.  Of records with equal payloads the first
is a *response*, and the others *revisit* it.  Digests and sizes are verified when records are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as in ``WARC-Payload-Digest``."""
    digest = F.sha1(payload)
    signs = []
    for group in range(8):  # five hexadecimal digits make four signs
        number = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        signs += [F.substring(F.lit(_BASE32), F.shiftright(number, bits).bitwiseAND(31) + 1, F.lit(1))
                  for bits in (15, 10, 5, 0)]
    return F.concat(*signs)


def _record_id(page_id: Column, copy: Column) -> Column:
    own = F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))
    return F.when(copy > 0, F.concat(own, F.lit(":"), copy)).otherwise(own)


def write_archive(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Store a record per row of ``page_id``, ``url`` and ``html`` in a new archive at ``root``.

    The payload is the text in UTF-8; NULL is an empty one.  Among equal payloads of at least
    ``min_bytes`` the record with the smallest ``page_id`` is the response (rows without an id come
    last; of repeated rows one counts as the first); smaller ones are all responses.  Other columns
    are ignored.  ``date`` is when the pages were fetched.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{root}/payloads"))

    records = (pages.withColumn("sha1", base32_sha1(F.col("payload")))
               .groupBy("page_id", "url", "digest", "sha1", F.octet_length("payload").cast("long").alias("bytes"))
               .agg(F.count(F.lit(1)).cast("int").alias("n"))
               .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n") - 1))))
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", F.coalesce("url", F.lit("")).alias("url"),
                     F.col("url").isNull().alias("no_url"), "copy")
    first = records.groupBy("digest").agg(F.min(place).alias("first"))
    records = records.join(first, "digest").withColumn(
        "revisit", (F.col("bytes") >= min_bytes) & (place != F.col("first")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), _record_id(F.col("page_id"), F.col("copy")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit(_REVISIT)),
            line("WARC-Refers-To", F.concat(F.lit("<"), _record_id(F.col("first.page_id"), F.lit(0)), F.lit(">")))))
        .otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n"))
    (records.select("page_id", header.cast("binary").alias("header"), "digest", "bytes")
     .write.parquet(f"{root}/headers"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, header, payload, record_type, payload_digest, refers_to, record), a row per record.

    ``record`` holds the bytes of the WARC record; a revisit has no content of its own in it, while
    ``payload`` is always the full one.  A payload that does not match its digests stops the job.
    """
    joined = spark.read.parquet(f"{root}/headers").join(spark.read.parquet(f"{root}/payloads"), "digest", "left")
    text = F.col("header").cast("string")
    value = lambda name: F.regexp_extract(text, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    whole = ((F.sha2("payload", 256) == F.col("digest")) & (F.octet_length("payload") == F.col("bytes"))
             & (F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))) == value("WARC-Payload-Digest")))
    kind, end = value("WARC-Type"), F.lit("\r\n\r\n").cast("binary")
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged or missing payload "), "digest")).cast("binary"))
    refers = F.regexp_extract(value("WARC-Refers-To"), r"^<urn:page:(-?\d+)", 1)
    return (joined.select("page_id", "header", checked.alias("payload"), kind.alias("record_type"),
                          F.substring(value("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
                          F.when(refers != "", refers).cast("long").alias("refers_to"))
            .withColumn("record", F.when(F.col("record_type") == "revisit", F.concat("header", end))
                        .otherwise(F.concat("header", "payload", end))))
