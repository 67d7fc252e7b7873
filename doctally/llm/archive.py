"""A content-addressed web archive: every payload is stored once, every record header as it is.

``records`` holds one row per capture with the exact WARC record header and the
SHA-256 digest of its payload.  ``payloads`` holds the bytes of each distinct
payload under its digest.  A repeated payload becomes a revisit record, which
names the record that it repeats.  Reading joins the two tables on the digest
and hashes the bytes again, so damaged payloads are found.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    date_col: str | None = None, archived_at: dt.datetime | None = None,
) -> None:
    """Archive ``pages`` under the new folder ``path``.

    Records are dated by the timestamps of ``date_col``, and by ``archived_at``
    (the present, if not given) where that is null or missing.

    Of records with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the
    one with the smallest id is a response and the others revisit it.  A null
    body is an empty payload and a null URL an empty one.  Records with a null
    id are responses.  Rows that repeat the smallest id are responses too.
    Other columns are ignored, and an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    archived_at = F.lit(archived_at or dt.datetime.now(dt.timezone.utc))
    seconds = F.unix_seconds(F.coalesce(F.col(date_col).cast("timestamp"), archived_at) if date_col else archived_at)
    date = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    captures = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        date.alias("date"),
        F.encode(F.coalesce(F.col(body_col), F.lit("")), "utf-8").alias("payload"),
    )
    captures = captures.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})
    captures.select("id", "url", "date", "digest", "size").write.parquet(f"{path}/captures")
    listed = spark.read.parquet(f"{path}/captures")

    firsts = listed.groupBy("digest", "size").agg(F.min("id").alias("first"))
    shared = firsts.filter((F.col("size") >= LEAST_SHARED_BYTES) & F.col("first").isNotNull())
    records = listed.join(shared.select("digest", "first"), "digest", "left")
    records = records.withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first")
    records.select("id", "digest", _header().alias("header")).write.parquet(f"{path}/records")

    # Equal digests mean equal bytes, so copies go before anything is shuffled.
    captures.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def _header() -> Column:
    """WARC and HTTP header of a record with columns id, url, digest, size and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.col("date"), F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:capture:"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http\r\nContent-Length: "), length, F.lit("\r\n\r\n"), http,
    )


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record: ``id``, ``record_type``, ``refers_to`` (an id as text), ``digest``, ``header`` and ``payload``.

    A revisit gets the payload of the record that it refers to.  Fails
    when bytes are missing or do not match their digest.  Without
    ``with_payload`` the payloads are measured and hashed where they are stored
    and stay there: ``payload_bytes`` and ``payload_digest`` take their place.
    """
    records = spark.read.parquet(f"{path}/records")
    payloads = spark.read.parquet(f"{path}/payloads").withColumns(
        {"found": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")}
    )
    if not with_payload:
        payloads = payloads.withColumn("payload", F.col("payload_bytes"))
    joined = records.join(payloads, "digest", "left")
    damaged = F.raise_error(F.concat(F.lit("payload missing or damaged: "), "digest"))
    kind = "binary" if with_payload else "bigint"
    payload = F.when(F.col("found").eqNullSafe(F.col("digest")), F.col("payload")).otherwise(damaged.cast(kind))
    refers_to = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:capture:([^>]*)>", 1)
    return joined.select(
        "id",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).alias("refers_to"),
        "digest",
        "header",
        *([payload.alias("payload")] if with_payload else [payload.alias("payload_bytes"), F.col("found").alias("payload_digest")]),
    )


def record_bytes(header: Column, payload: Column, record_type: Column) -> Column:
    """The exact bytes of a record as they stand in a WARC file."""
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "utf-8"), body, F.lit(b"\r\n\r\n"))
