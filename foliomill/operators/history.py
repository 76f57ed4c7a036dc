"""URL version history, run audits and summary statistics over records from successive runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import sum_or_zero
from foliomill.functions.urls import host
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import add_row_numbers
from foliomill.operators.totals import ensure_grand_total_row
from foliomill.records import ERROR, FILLABLE, SUCCESS

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each URL's text, page count and fillable status.

    A window partitioned by URL would send all records of a frequently scraped URL to one task.
    Instead, the records and then the first record of each version get global row numbers, so that
    lag and lead become self-joins on a unique key. Text is shuffled as SHA-256 digests.
    """
    valid_records = records.dropna(subset=["pdf_url", "scraped_at"])
    scraped = valid_records.filter(F.col("scrape_status") == SUCCESS)
    state = F.struct(
        "pdf_url", "num_pages", "is_fillable", F.sha2("text", 256).alias("digest")
    )
    timeline = add_row_numbers(
        scraped.select("record_id", "scraped_at", state.alias("state")),
        ["state.pdf_url", "scraped_at", "record_id"],
        "position",
    )
    previous = timeline.select(F.col("position") + 1, "state").toDF(
        "position", "previous"
    )
    changes = timeline.join(previous, "position", "left").filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    )
    versions = add_row_numbers(
        changes.select("position", "record_id", "scraped_at", "state.*").drop("digest"),
        ["position"],
        "start_no",
    )
    next_versions = versions.select(
        F.col("start_no") - 1, "pdf_url", "scraped_at", "position"
    ).toDF("start_no", "pdf_url", "valid_to", "next_position")
    first_versions = versions.groupBy("pdf_url").agg(
        F.min("start_no").alias("first_start_no")
    )
    url_ends = timeline.groupBy("state.pdf_url").agg(
        (F.max("position") + 1).alias("end_position")
    )
    return (
        SkewedRows(versions, "pdf_url", ["start_no"])
        .join(first_versions.join(url_ends, "pdf_url"))
        .join(next_versions, ["start_no", "pdf_url"], "left")
        .select(
            "pdf_url",
            (F.col("start_no") - F.col("first_start_no") + 1).alias("version_no"),
            "record_id",
            F.col("scraped_at").alias("valid_from"),
            "valid_to",
            "num_pages",
            "is_fillable",
            (F.coalesce("next_position", "end_position") - F.col("position")).alias(
                "n_records"
            ),
        )
    )


def audit_runs(records: DataFrame) -> DataFrame:
    """Check that each run has exactly one record per link.

    ``stray_errors`` counts links with both ``Error`` and non-error rows; ``real_errors`` counts
    links with only ``Error`` rows.
    """
    is_error = F.col("dl_status") == ERROR
    link_stats = (
        records.groupBy("run_id", "pdf_id", "dl_status")
        .count()
        .groupBy("run_id", "pdf_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("statuses"),
            F.bool_or(is_error).alias("has_error"),
        )
    )
    n_rows, n_links = F.sum("rows"), F.count("*")
    n_missing = F.max("pdf_id") - F.min("pdf_id") + 1 - n_links
    return link_stats.groupBy("run_id").agg(
        n_rows.alias("n_rows"),
        n_links.alias("n_links"),
        n_missing.alias("missing_ids"),
        (n_rows - F.sum("statuses")).alias("repeated_rows"),
        F.count_if(F.col("has_error") & (F.col("statuses") > 1)).alias("stray_errors"),
        F.count_if(F.col("has_error") & (F.col("statuses") == 1)).alias("real_errors"),
        ((n_missing == 0) & (n_rows == n_links)).alias("is_clean"),
    )


def roll_up_hosts(records: DataFrame) -> DataFrame:
    """Roll up totals per host and download status, per host, and overall, labeled by ``level``."""
    level = F.when(F.grouping("host") == 1, "all").when(
        F.grouping("dl_status") == 1, "host"
    )
    totals = (
        records.withColumn("host", host("pdf_url"))
        .rollup("host", "dl_status")
        .agg(
            level.otherwise("status").alias("level"),
            F.count("*").alias("n_records"),
            F.count_distinct("pdf_url").alias("n_urls"),
            F.count_if(F.col("scrape_status") == SUCCESS).alias("n_scraped"),
            F.count_if(F.col("is_fillable") == FILLABLE).alias("n_fillable"),
            sum_or_zero("num_pages").alias("total_pages"),
        )
    )
    return ensure_grand_total_row(
        totals.select("level", *totals.drop("level").columns), records
    )


def estimate_size_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of document ``pages`` and ``chars`` by ``is_fillable``."""
    sizes = records.filter(F.isnotnull("is_fillable")).select(
        "is_fillable",
        F.col("num_pages").alias("pages"),
        F.length("text").alias("chars"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("size").cast("long"), fractions, QUANTILE_ACCURACY
    )
    return (
        sizes.unpivot("is_fillable", ["pages", "chars"], "measure", "size")
        .filter(F.isnotnull("size"))
        .groupBy("is_fillable", "measure")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
