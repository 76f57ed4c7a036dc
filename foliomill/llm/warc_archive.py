"""A content-addressed web archive that stores each distinct payload once.

    payloads/   Parquet, bucketed by ``address``: the payloads, keyed by SHA-256
    heads/      Parquet: each record's raw header bytes and the address of its payload
    layout/     Parquet: the bucket count; written last, as the archive's commit marker

Addresses are always computed from the payload bytes, never read from a header. Payloads with the
same address must also match in length and SHA-1, and each payload's hash is verified on read.
Because the payloads are bucketed, reconstructing the records only shuffles their headers.
"""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.groups import select_hot_groups
from foliomill.llm.tables import deduplicate_by_key
from foliomill.llm.warc_records import (
    RECORD_KEY,
    RESPONSE,
    REVISIT,
    build_header_block,
    payload_digest,
)
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import top_k_per_group
from foliomill.operators.partitioning import repartition_if_small, estimate_task_count
from foliomill.workspace import (
    list_paths,
    materialize,
    qualify_path,
    scratch_scope,
    sql_literal,
)

# The WARC header field that holds the page id.
PAGE_ID_FIELD = "Page-ID"
# The standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class ContentArchive:
    """Reader for an archive written by :func:`archive_pages` or :func:`archive_records`."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = qualify_path(spark, folder)
        n_buckets = spark.read.parquet(f"{folder}/layout").first()["n_buckets"]
        self.payloads = spark.table(_register_payload_table(spark, folder, n_buckets))
        self.heads = spark.read.parquet(f"{folder}/heads")

    def records(self) -> DataFrame:
        """Every record exactly as it was archived. A damaged or lost payload raises an error."""
        has_payload = F.isnotnull("address")
        error_msg = F.concat(
            F.lit("the payload is damaged or lost: "), F.hex("address")
        )
        is_intact = _address() == F.col("address")
        payload = F.when(is_intact, F.col("payload")).otherwise(
            F.raise_error(error_msg)
        )
        joined = (
            SkewedRows(self.heads.filter(has_payload), "address", RECORD_KEY)
            .join(self.payloads.hint("merge"), "left")
            .select(*RECORD_KEY, "head", payload.alias("payload"))
        )
        return joined.union(
            self.heads.filter(~has_payload).select(*RECORD_KEY, "head", F.lit(b""))
        )

    def faults(self) -> DataFrame:
        """Return the key and ``address`` of each record whose payload is missing or corrupt.

        ``fault`` is ``lost`` or ``damaged``, and the result is empty for a valid archive. Each
        payload is hashed once, without being shuffled, however many records reference it.
        """
        is_intact = _address().eqNullSafe(F.col("address")).alias("is_intact")
        hash_checks = materialize(self.payloads.select("address", is_intact))
        payload_refs = self.heads.select(*RECORD_KEY, "address").dropna(
            subset="address"
        )
        fault = F.when(F.isnull("is_intact"), "lost").when(
            ~F.col("is_intact"), "damaged"
        )
        joined = SkewedRows(payload_refs, "address", RECORD_KEY).join(
            hash_checks.hint("merge"), "left"
        )
        return joined.select(*RECORD_KEY, "address", fault.alias("fault")).dropna(
            subset="fault"
        )


def archive_records(records: DataFrame, folder: str) -> ContentArchive:
    """Archive WARC records, such as those from ``read_warc_files``, in a new or empty folder.

    All rows are kept, including duplicates. Null payloads are treated as empty, and other columns
    are ignored.
    """
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    with scratch_scope(records.sparkSession):
        staged = materialize(records.select(*RECORD_KEY, "head", payload))
        metadata, payload_stats = _split_metadata_and_payloads(staged)
        return _write(staged, payload_stats, metadata, folder)


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> ContentArchive:
    """Archive one record per page (``page_id``, ``url``, ``html``) in a new or empty folder.

    Among pages with identical html of at least ``min_revisit_bytes``, the one with the smallest id
    becomes a response record and the rest become revisit records that refer to it. All records are
    timestamped with ``captured_at``, which defaults to the current time.

    Null html is treated as empty, and html is never truncated. Pages without a URL get a URN, and
    control characters in URLs are escaped or removed to keep the header valid. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the greatest html. Other columns are
    ignored, and an empty input produces an empty archive.
    """
    deduped = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    records = repartition_if_small(deduped, "page_id").select(
        F.lit("pages").alias("file"),
        F.col("page_id").cast("long").alias("record_no"),
        _target_uri().alias("uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_scope(pages.sparkSession):
        metadata, payload_stats = _split_metadata_and_payloads(records, "uri")
        duplicates = payload_stats.filter(
            (F.col("n_rows") > 1) & (F.col("n_bytes") >= min_revisit_bytes)
        )
        is_revisit = F.col("first.record_no") < F.col("record_no")
        headers = (
            SkewedRows(metadata, "address", RECORD_KEY)
            .join(duplicates.select("address", "first").hint("merge"), "left")
            .withColumn("original", F.when(is_revisit, F.col("first")))
            .withColumn("head", _build_page_header(date))
            .withColumn("address", F.when(F.isnull("original"), F.col("address")))
        )
        return _write(records, payload_stats, headers, folder)


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _split_metadata_and_payloads(
    records: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-record metadata and per-payload statistics.

    The metadata replaces each payload with its address, digest and size. The statistics include
    the key and ``extra_cols`` of the ``first`` record with that payload.
    """
    metadata_cols = {
        "address": _address(),
        "digest": payload_digest("payload"),
        "n_bytes": F.octet_length("payload"),
    }
    metadata = materialize(records.withColumns(metadata_cols).drop("payload"))
    fingerprint = F.struct("n_bytes", "digest")
    payload_stats = materialize(
        metadata.groupBy("address").agg(
            F.count("*").alias("n_rows"),
            F.min("n_bytes").alias("n_bytes"),
            F.min(F.struct(*RECORD_KEY, *extra_cols)).alias("first"),
            (F.min(fingerprint) != F.max(fingerprint)).alias("differ"),
        )
    )
    if collision := payload_stats.filter("differ").first():
        raise ValueError(
            f"different payloads share the address {collision['address'].hex()}"
        )
    return metadata, payload_stats


def _write(
    records: DataFrame, payload_stats: DataFrame, headers: DataFrame, folder: str
) -> ContentArchive:
    spark = records.sparkSession
    n_buckets = estimate_task_count(records)
    folder = qualify_path(spark, folder)
    if list_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")

    # Drop duplicates of very frequent payloads before the shuffle to avoid skew.
    hot_keys = select_hot_groups(payload_stats, ["address"]).select(
        "address", "first.file", "first.record_no"
    )
    is_duplicate = (F.col("address") == F.col("common")) & ~(
        F.col("file").eqNullSafe(F.col("first_file"))
        & F.col("record_no").eqNullSafe(F.col("first_no"))
    )
    bucketed = (
        records.filter(F.octet_length("payload") > 0)
        .withColumn("address", _address())
        .join(
            F.broadcast(hot_keys.toDF("common", "first_file", "first_no")),
            is_duplicate,
            "anti",
        )
        .select("address", "payload")
        .repartition(n_buckets, "address")
    )
    deduped = top_k_per_group(bucketed, ["address"], ["address"], 1, "copy").drop(
        "copy"
    )
    deduped.write.insertInto(_register_payload_table(spark, folder, n_buckets))

    address = F.when(F.col("n_bytes") > 0, F.col("address")).alias("address")
    headers.select(*RECORD_KEY, "head", address).write.parquet(
        f"{folder}/heads", compression="zstd"
    )
    layout = spark.range(1, numPartitions=1).select(F.lit(n_buckets).alias("n_buckets"))
    layout.write.parquet(f"{folder}/layout")
    return ContentArchive(spark, folder)


def _register_payload_table(spark: SparkSession, folder: str, n_buckets: int) -> str:
    """Register the payloads as an external table, since bucketing metadata lives in the catalog."""
    name = (
        f"warc_payloads_{hashlib.sha256(folder.encode()).hexdigest()[:16]}_{n_buckets}"
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (address BINARY, payload BINARY)
        USING parquet OPTIONS (compression 'zstd', parquet.block.size {32 << 20})
        CLUSTERED BY (address) INTO {n_buckets} BUCKETS
        LOCATION {sql_literal(f"{folder}/payloads")}
        """)
    spark.catalog.refreshTable(name)
    return name


def _target_uri() -> Column:
    escaped = F.col("url")
    for char in " \t\r\n":
        escaped = F.replace(escaped, F.lit(char), F.lit(f"%{ord(char):02X}"))
    sanitized = F.nullif(F.regexp_replace(escaped, r"\p{Cntrl}", ""), F.lit(""))
    return F.coalesce(
        sanitized, F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    )


def _record_id(page_id: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can derive its original's record id."""
    name = F.concat(page_id.cast("string"), F.lit(f" {date} "), F.hex("address"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_page_header(date: str) -> Column:
    """Build the WARC and HTTP headers for a response, or for a revisit if ``original`` is set."""
    is_revisit = F.isnotnull("original")
    n_bytes = F.col("n_bytes").cast("long")
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": n_bytes},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.col("record_no"), date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original.record_no"), date),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("record_no"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(n_bytes),
    }
    return F.concat(build_header_block("WARC/1.1", fields), http_header).cast("binary")
