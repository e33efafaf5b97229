"""A content-addressed web archive: WARC records whose payloads are stored once, under their SHA-256 digest.

An archive is a folder of two Parquet tables. ``payloads`` holds each distinct payload by its digest; ``records``
holds every record's exact header and the digest of its payload. A join of the two gives the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read_table, saved
from orderflow.session import run_folder

END = "\r\n"
CRAWL_DATE = "2026-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column | str) -> Column:
    """The SHA-1 digest in upper-case base 32: eight characters for every ten hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _fields(**fields: Column | str) -> Column:
    """Header lines; fields that are null are left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), F.lit(value) if isinstance(value, str) else value)
             for name, value in fields.items()]
    return F.concat(F.array_join(F.array_compact(F.array(*lines)), END), F.lit(END + END))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = CRAWL_DATE) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest page_id is a response; others
    are revisits that refer to it. Smaller payloads are always responses. A null html is an empty payload, a null
    url leaves its field out, and white space in a url is written as %20. Rows that repeat a page_id and payload get
    a record each, of the same type. A null page_id is written as ``null`` and never referred to if another page has
    the payload. An empty table gives an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    keyed.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")
    light = saved(keyed.select("page_id", "url", "sha256", base32_sha1("payload").alias("sha1"),
                               F.octet_length("payload").alias("bytes")), "archive-records")
    first = light.groupBy("sha256").agg(F.min("page_id").alias("first_id"))
    named = light.join(first, "sha256").withColumn(
        "kind", F.when(F.col("page_id").eqNullSafe(F.col("first_id")) | (F.col("bytes") < least_bytes), "response")
        .otherwise("revisit"))
    repeated = F.col("kind") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK" + END), _fields(
        Content_Type="text/html; charset=UTF-8", Content_Length=F.col("bytes").cast("string")))
    uri = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("null")), F.lit(">"))
    block = F.octet_length("http") + F.when(repeated, 0).otherwise(F.col("bytes"))
    header = F.concat(F.lit("WARC/1.1" + END), _fields(
        WARC_Type=F.col("kind"), WARC_Record_ID=uri("page_id"), WARC_Date=date,
        WARC_Target_URI=F.regexp_replace("url", r"\s", "%20"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("sha1")),
        WARC_Refers_To=F.when(repeated, uri("first_id")), WARC_Profile=F.when(repeated, SAME_PAYLOAD),
        Content_Type="application/http;msgtype=response", Content_Length=block.cast("string")))
    named.withColumn("http", http).select(F.concat(header, "http").alias("header"), "sha256").write.parquet(
        f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, put together again.

    ``record`` is the whole record as bytes; ``payload`` is the page's, for revisits too. The other columns come from
    the header, but for ``payload_bytes``, ``payload_digest`` and ``record_bytes``, which are measured. Reading fails if
    a payload does not have the digest it is stored under, or a record has another one, or another length, in its
    header.
    """
    store = spark.read.schema("sha256 string, payload binary").parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256"))
        .otherwise(F.raise_error(F.lit("a payload has changed since it was stored"))).alias("sha256"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"))
    records = spark.read.schema("header string, sha256 string").parquet(f"{path}/records")

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        found = F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    page = "<urn:page:([-0-9]+)>"
    kind = field("WARC-Type")
    parts = F.when(kind == "response", F.concat(F.col("header").cast("binary"), "payload")).otherwise(
        F.col("header").cast("binary"))
    stated = field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")
    record = F.concat(parts, F.lit(END + END).cast("binary"))
    # Up to the first empty line stands the record's own header, which tells the length of what follows it.
    own_header = F.octet_length(F.substring_index("header", END + END, 1)) + len(END + END)
    length = own_header + F.regexp_extract("header", "\r\nContent-Length: ([0-9]+)\r\n\r\n", 1).cast("int") + len(END + END)
    return records.join(store, "sha256").withColumn("record", record).select(
        field("WARC-Record-ID", page).cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"),
        "payload_bytes", F.when(stated == F.col("payload_digest"), stated).otherwise(
            F.raise_error(F.lit("a record's payload is not the one in its header"))).alias("payload_digest"),
        kind.alias("record_type"), field("WARC-Refers-To", page).cast("long").alias("refers_to"), "payload",
        "record", F.when(F.octet_length("record") == length, length)
        .otherwise(F.raise_error(F.lit("a record does not have the length in its header"))).alias("record_bytes"))


def archive_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive all pages (default: in a new shared folder) and list the records read back from the archive."""
    path = target or run_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                            "record_bytes")
