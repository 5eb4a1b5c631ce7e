"""Build and parse WARC 1.1 records for crawled pages.

A record consists of a header, a payload and two CRLFs. The header is everything before the
payload, so it includes the HTTP headers.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRLF = "\r\n"
BLANK_LINE = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def record_id(key: Column) -> Column:
    """Return a deterministic, name-based UUID so that a retried task writes an identical record."""
    return F.regexp_replace(
        F.md5(key), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def sanitize_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    url = F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL))
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(CRLF, F.lit(start_line), *lines), F.lit(BLANK_LINE))


def build_page_header(
    capture: Column, original: Column, captured_at: datetime
) -> Column:
    """Build the header of a response record, or of a revisit record if ``original`` is not null.

    ``capture`` and ``original`` are structs of ``page_id``, ``record_id``, ``uri``, ``payload_sha1``
    and ``payload_bytes``.
    """
    is_revisit = original.isNotNull()
    timestamp = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    size = capture["payload_bytes"]
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": capture["uri"],
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), capture["payload_sha1"]),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )


def _up_to_blank_line(record: Column, occurrence: int) -> Column:
    # The cast and the search operate on bytes, so this is safe for binary payloads.
    return F.substring_index(record.cast("string"), BLANK_LINE, occurrence)


def field(record: Column, name: str) -> Column:
    """Extract a WARC field from a record or header by case-insensitive name. Return null if it is missing."""
    value = F.regexp_extract(
        _up_to_blank_line(record, 1), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``header`` and ``payload``. Skip nulls and raise on a Content-Length mismatch."""
    record = F.col("record")
    parsed = records.filter(record.isNotNull()).select(
        record,
        (F.octet_length(_up_to_blank_line(record, 1)) + len(BLANK_LINE)).alias(
            "block_start"
        ),
        field(record, "Content-Length").try_cast("int").alias("block_bytes"),
        F.lower(field(record, "Content-Type"))
        .startswith("application/http")
        .alias("is_http"),
    )
    block_end = F.col("block_start") + F.col("block_bytes")
    is_valid = F.substr(record, block_end + 1) == F.lit(BLANK_LINE.encode())
    http_header_end = F.least(
        F.octet_length(_up_to_blank_line(record, 2)) + len(BLANK_LINE), block_end
    )
    header_end = F.when(F.col("is_http"), http_header_end).otherwise(
        F.col("block_start")
    )
    header_end = F.when(is_valid, header_end).otherwise(
        F.raise_error("A WARC record does not end where its Content-Length says")
    )
    return parsed.withColumn("cut", header_end).select(
        F.substr(record, F.lit(1), "cut").alias("header"),
        F.substr(record, F.col("cut") + 1, block_end - F.col("cut")).alias("payload"),
    )
