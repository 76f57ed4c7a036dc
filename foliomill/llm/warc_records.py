"""WARC records (ISO 28500) represented as DataFrame rows.

A record consists of ``head``, ``payload`` and a fixed terminator. ``head`` is the WARC header,
followed by the HTTP header if the record has one. Both columns hold the raw bytes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import let
from foliomill.operators.joins import SkewedRows
from foliomill.workspace import materialize

# A record is identified by its source file and its index within that file.
RECORD_KEY = ["file", "record_no"]
RECORD_SCHEMA = "file string, record_no bigint, head binary, payload binary"
CRLF = "\r\n"
RESPONSE = "response"
REVISIT = "revisit"

# Spark's conv() uses a different base32 alphabet than RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 of a payload in uppercase base32, the encoding used in WARC headers."""

    def hex_to_base32(hex_digits: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digits, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        let(F.sha1(payload), hex_to_base32),
        _SPARK_BASE32_ALPHABET,
        _RFC4648_BASE32_ALPHABET,
    )


def build_header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including the trailing blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def get_header_field(name: str) -> Column:
    """Extract a WARC header field from ``head`` by case-insensitive name, or null if absent."""
    header = F.substring_index(F.col("head").cast("string"), CRLF * 2, 1)
    value = F.regexp_extract(header, rf"(?i)\n\Q{name}\E:([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))


def list_records(records: DataFrame, id_field: str = "WARC-Record-ID") -> DataFrame:
    """List the metadata of each record, resolving revisits to the original record's payload.

    Returns the record key, ``id`` (the value of ``id_field``), ``record_type``, ``target_uri``, the
    computed ``payload_bytes`` and ``payload_digest``, ``digest_ok`` (null unless the header has a
    base32 SHA-1 digest), and ``refers_to`` (the ``id`` of a revisit's original). The last four are
    null for a revisit whose original is not in ``records``.
    """
    header_digest = F.regexp_extract(
        get_header_field("WARC-Payload-Digest"), r"(?i)^sha1:(\w{32})$", 1
    )
    payload = F.coalesce("payload", F.lit(b""))
    payload_stats = F.struct(
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    )
    metadata = materialize(
        records.select(
            *RECORD_KEY,
            get_header_field(id_field).alias("id"),
            get_header_field("WARC-Type").alias("record_type"),
            get_header_field("WARC-Target-URI").alias("target_uri"),
            get_header_field("WARC-Record-ID").alias("record_id"),
            get_header_field("WARC-Refers-To").alias("original_id"),
            F.nullif(F.upper(header_digest), F.lit("")).alias("stated"),
            payload_stats.alias("measures"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = metadata.filter(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min(F.struct("id", "measures")).alias("original")
    )
    revisits = (
        SkewedRows(metadata.filter(is_revisit), "original_id", RECORD_KEY)
        .join(originals.hint("merge"), "left")
        .withColumns(
            {"measures": F.col("original.measures"), "refers_to": F.col("original.id")}
        )
    )
    digest_ok = (F.col("stated") == F.col("measures.payload_digest")).alias("digest_ok")
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        *RECORD_KEY,
        "id",
        "record_type",
        "target_uri",
        "measures.*",
        digest_ok,
        "refers_to",
    )
