"""Web archives (WARC) in which a payload is stored once.

Payload digests decide what is a repeat: of equal payloads the record with the
smallest id keeps the content, the others become revisit records that refer to it.
Reading resolves the revisits again.  Both ways only headers meet on the digest.

An archive is a folder of gzipped WARC files.  Every record starts with its
version line and the id of the folder's archive, which is drawn anew for each
archive and so stands in no payload; files can therefore be read record by
record, without loading a whole one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always stored: a revisit record would be no shorter.
LEAST_BYTES = 100
#: A group of equal payloads is dealt over so many tasks.
PARTS = 256
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
RECORD_START, ARCHIVE_FIELD = "WARC/1.1\r\n", "WARC-Warcinfo-ID: "
BLANK_LINE = "\r\n\r\n"


def with_first(rows: DataFrame, key: str, first: Column, spread: Column) -> DataFrame:
    """Give every row of a ``key`` that several rows share the least ``first`` among them, as column ``first``.

    Rows that share no key, or have none, get null.  ``spread`` deals the rows of a
    key over :data:`PARTS` sub-keys, so that no task gets a whole large group.
    """
    part = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(spread), F.lit(PARTS))).otherwise(F.xxhash64(spread))
    dealt = rows.withColumn("__part", part)
    parts = dealt.where(F.col(key).isNotNull()).groupBy(key, "__part").agg(F.min(first).alias("first"), F.count("*").alias("n"))
    shared = parts.groupBy(key).agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("__part").alias("parts"))
    return dealt.join(shared.where("n > 1").select(key, F.explode("parts").alias("__part"), "first"), [key, "__part"], "left").drop("__part")


def _field(name: str, value: Column) -> Column:
    """A header line; a null value gives none.  Line breaks in values are percent-encoded."""
    text = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), text)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    A null ``html`` is an empty payload.  Rows without an id are stored with their
    payload, and so are repeated rows of one id.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest")).withColumn(
        "repeatable", F.when((F.octet_length("payload") >= LEAST_BYTES) & F.col("page_id").isNotNull(), F.col("digest")))
    records = with_first(records, "repeatable", F.struct("page_id", "url"), F.struct("page_id", "url"))
    revisit = F.coalesce(F.col("first.page_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BLANK_LINE))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "payload"))
    original = F.when(revisit, F.col("first"))
    header = F.concat_ws(
        "\r\n", F.lit(f"{RECORD_START}{ARCHIVE_FIELD}{archive}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), original["page_id"].cast("string"), F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", original["url"]),
        _field("Content-Type", F.when(~revisit, "application/http;msgtype=response")),
        _field("Content-Length", F.octet_length("block")))
    lines = records.withColumn("block", block).select(F.concat(header, F.lit(BLANK_LINE), "block").alias("value"))
    lines.write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder that :func:`write_archive` wrote: ``page_id``, ``url``, ``record_type``,
    ``refers_to`` (the id of the record that has a revisit's payload), ``digest`` as the header has it
    and ``payload`` (null for revisits)."""
    # The first match in the first file is a header line: payloads come after it.
    found = spark.read.option("lineSep", "\r\n").text(path).where(F.col("value").startswith(ARCHIVE_FIELD)).first()
    start = RECORD_START + (found.value if found else ARCHIVE_FIELD) + "\r\n"
    records = spark.read.option("lineSep", start).text(path).where(F.length("value") > 0)
    end = F.instr("value", BLANK_LINE)
    split = records.select(F.substring("value", F.lit(1), end - 1).alias("header"), F.substr("value", end + 4).alias("block"))

    def field(name: str) -> Column:
        return F.regexp_extract(F.concat(F.lit("\n"), "header"), rf"\n{name}: ([^\r]*)", 1)

    def page(name: str) -> Column:
        return F.regexp_extract(field(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    size = F.length("block") - len(BLANK_LINE)  # the record's own end follows the block
    body = F.instr("block", BLANK_LINE) + len(BLANK_LINE)
    return split.select(
        page("WARC-Record-ID").alias("page_id"), F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("digest"),
        F.when(field("WARC-Type") == "response", F.substr("block", body, size - body + 1)).alias("payload"))


def payload_digests(records: DataFrame) -> DataFrame:
    """Size and SHA-256 of every record's full payload; revisits take those of the record they refer to."""
    stored = F.col("payload").isNotNull()
    own = records.select("page_id", "url", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes"),
                         F.sha2(F.col("payload").cast("binary"), 256).alias("sha256"), stored.alias("stored"))
    own = own.withColumn("repeatable", F.when(~F.col("stored") | (F.col("bytes") >= LEAST_BYTES), F.col("digest")))
    resolved = with_first(own, "repeatable", F.struct((~F.col("stored")).alias("missing"), "bytes", "sha256"), F.struct("page_id", "url"))
    return resolved.select("page_id", F.coalesce("bytes", "first.bytes").alias("payload_bytes"),
                           F.coalesce("sha256", "first.sha256").alias("payload_digest"), "record_type", "refers_to", "url")
