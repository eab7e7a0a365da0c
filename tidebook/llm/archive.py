"""A WARC archive that stores each payload once, addressed by its content.

The archive is two tables.  ``payloads`` holds the bytes of every distinct
payload under its SHA-256 digest.  ``records`` holds each record's exact head,
that is its WARC header and HTTP header, with the digest of its payload.
Joining the two gives back the records byte for byte.  Readers recompute the
digests, so damaged bytes are reported and never returned.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.session import materialize

LEAST_BYTES = 0          # smaller payloads are never replaced by a reference
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def base32_sha1(payload: Column | str) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    # conv() writes eight base-32 digits for ten hexadecimal ones, as 0-9 and A-V.
    hexed = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES,
                  written: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive.

    Of records with equal payloads of at least ``least_bytes`` bytes, that
    with the largest page_id is the response and the others revisit it.  A
    null html is an empty payload; a null url is left out of the header.
    Rows without page_id can refer to others but are never referred to.
    Repeated rows of the page referred to are all responses.  Other columns
    are ignored, and an empty table gives an empty archive.
    """
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    addressed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.unhex(F.sha2("payload", 256)))
    (addressed.groupBy("digest").agg(F.max("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))

    heads = materialize(addressed.select("page_id", "url", "digest", base32_sha1("payload").alias("sha1"),
                                         F.length("payload").alias("bytes")))
    owners = heads.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("owner"))
    revisit = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"
                          "Content-Length: "), F.col("bytes"), F.lit(_LINE * 2))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    refers = F.when(revisit, line("WARC-Refers-To", _uri("owner")))
    header = F.concat_ws(
        _LINE, F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _uri("page_id")), F.lit(f"WARC-Date: {date}"),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        refers, F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"), line("Content-Length", length))
    (heads.join(owners, "digest", "left")
     .select("page_id", F.encode(F.concat(header, F.lit(_LINE * 2), http), "UTF-8").alias("head"),
             "digest", (~revisit).alias("holds_payload"))
     .write.parquet(f"{folder}/records"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads (digest, payload), each checked against its digest."""
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as written to a WARC file: page_id and record (bytes)."""
    records = spark.read.parquet(f"{folder}/records")
    end = F.lit((_LINE * 2).encode())
    whole = (records.where("holds_payload").join(read_payloads(spark, folder), "digest")
             .select("page_id", F.concat("head", "payload", end).alias("record")))
    return whole.union(records.where("not holds_payload").select("page_id", F.concat("head", end)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each record says and holds: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Every record is rebuilt and read as a WARC reader would, from its bytes
    alone.  Lengths and digest in its head must fit the payload that follows,
    and a revisit must name a payload that some response holds; else reading
    fails.  An empty archive gives no rows.
    """
    text, end = F.col("record").cast("string"), _LINE * 2
    split = read_records(spark, folder).select(
        "page_id", "record", F.substring_index(text, end, 1).alias("warc"), F.substring_index(text, end, 2).alias("head"))
    body = F.octet_length("record") - F.octet_length("head") - 2 * len(end)
    field = lambda name, value: F.nullif(F.regexp_extract("head", rf"\r\n{name}: {value}(?:\r\n|$)", 1), F.lit(""))
    http = F.col("head").substr(F.length("warc") + 1, F.length("head"))
    said = split.select(
        "page_id", field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        F.regexp_extract(http, r"Content-Length: ([0-9]+)", 1).cast("long").alias("payload_bytes"),
        F.regexp_extract("warc", r"Content-Length: ([0-9]+)", 1).cast("long").alias("block_bytes"),
        (F.octet_length("record") - F.octet_length("warc") - 2 * len(end)).alias("found_bytes"),
        body.alias("body_bytes"),
        base32_sha1(F.col("record").substr(F.octet_length("head") + len(end) + 1, F.greatest(body, F.lit(0)))).alias("body_digest"))
    response = F.col("record_type") == "response"
    fits = (F.col("block_bytes") == F.col("found_bytes")) & (~response | (
        (F.col("payload_bytes") == F.col("body_bytes")) & (F.col("payload_digest") == F.col("body_digest"))))
    checked = materialize(said.select(
        "page_id", "payload_bytes", F.when(fits, F.col("payload_digest")).otherwise(
            F.raise_error(F.lit("a record's head does not fit its payload"))).alias("payload_digest"),
        "record_type", "refers_to"))
    held = checked.where(response).select("payload_digest", "payload_bytes").distinct().withColumn("held", F.lit(True))
    known = F.when(response | F.col("held"), F.col("record_type")).otherwise(
        F.raise_error(F.lit("a revisit names a payload that no response holds")))
    return checked.join(held, ["payload_digest", "payload_bytes"], "left").select(
        "page_id", "payload_bytes", "payload_digest", known.alias("record_type"), "refers_to")
