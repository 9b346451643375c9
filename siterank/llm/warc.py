"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest.  The exact header
block of every record is stored separately with that digest.  Joining the two
tables gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .rows import small_side, whole_text

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def header_field(name: str, value: Column) -> Column:
    """One header line, or nothing if the value is null.  Line breaks are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z",
                  min_revisit_bytes: int = 100) -> None:
    """Write one record per page below ``path``: tables ``payloads`` and ``headers``.

    Needs page_id, url and html; html is stored as UTF-8, null as empty.  Of
    pages with equal payloads of at least ``min_revisit_bytes`` that with the
    smallest page_id is a response and the others revisit it; smaller
    payloads are all responses.  Rows that repeat a page_id give a record
    each.  A null url leaves out the target line.
    """
    payload = whole_text("html").cast("binary")
    index = materialize(pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"),
                                     F.octet_length(payload).cast("long").alias("size")))
    owners = index.groupBy("digest").agg(F.min("page_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
    shared = materialize(owners.where("copies > 1").select("digest", "owner"))

    later = (F.col("page_id") > F.col("owner")) | (F.col("page_id").isNull() & F.col("owner").isNotNull())
    revisit = F.coalesce((F.col("size") >= min_revisit_bytes) & later, F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        header_field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header_field("WARC-Record-ID", record_uri(F.col("page_id"))),
        header_field("WARC-Date", F.lit(captured_at)),
        header_field("WARC-Target-URI", F.col("url")),
        header_field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header_field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header_field("WARC-Refers-To", F.when(revisit, record_uri(F.col("owner")))),
        header_field("Content-Type", F.lit("text/html")),
        header_field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))
    index.join(small_side(shared, 80), "digest", "left").select(
        "page_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")

    # Only payloads that occur more than once are brought together to keep one of each.
    payloads = pages.select(payload.alias("payload")).select(F.sha2("payload", 256).alias("digest"), "payload")
    single = payloads.join(small_side(shared, 80), "digest", "left_anti")
    repeated = payloads.join(small_side(shared, 80), "digest", "left_semi").dropDuplicates(["digest"])
    single.unionByName(repeated).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: page_id, header and payload bytes, and the header's fields.

    The payload is the full one for revisits too.  Its digest is computed
    from the bytes read; a record whose header names another digest raises an
    error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    records = spark.read.parquet(f"{path}/headers").join(payloads, "digest")
    text = F.col("header").cast("string")
    field = lambda name: F.nullif(F.regexp_extract(text, rf"\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    digest = F.sha2("payload", 256)
    return records.select(
        "page_id", "header", "payload", field("WARC-Type").alias("record_type"),
        F.when(field("WARC-Payload-Digest") == F.concat(F.lit("sha256:"), digest), digest).otherwise(
            F.raise_error(F.lit("payload differs from its digest"))).alias("payload_digest"),
        F.regexp_extract(text, r"\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1).try_cast("long").alias("refers_to"))
