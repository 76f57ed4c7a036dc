"""Tests that approximate counts and quantiles are within tolerance of the exact values."""

import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from foliomill.operators.history import roll_up_hosts
from foliomill.operators.link_reports import estimate_crawl_size
from foliomill.plans import links, results
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)


def test_approx_distinct_counts_per_host_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for link in read_table_rows(data_dir, "pdf_links"):
        if ".pdf" in (link["pdf_url"] or ""):
            host_match = re.match("https?://([^/:?#]*)", link["pdf_url"].lower())
            groups["host", host_match and host_match[1]].append(link)
            groups["all", None].append(link)
    estimates = collect_dicts(links.approx_distinct_urls(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["level"], row["host"]]
        assert row["n_links"] == len(group)
        for estimate_col, source_col in (
            ("approx_urls", "pdf_url"),
            ("approx_referrers", "from_page"),
        ):
            exact = len({link[source_col] for link in group} - {None})
            assert abs(row[estimate_col] - exact) <= 0.05 * exact


def test_duplicate_links_do_not_change_estimates(spark):
    url = F.format_string("http://h.example/%d.pdf", "id")
    links_df = (
        spark.range(50_000, numPartitions=1)
        .select(url, url)
        .toDF("from_page", "pdf_url")
    )
    baseline = collect_dicts(estimate_crawl_size(links_df))
    assert all(abs(row["approx_urls"] - 50_000) < 2_500 for row in baseline)
    assert_rows_equal(
        estimate_crawl_size(links_df.union(links_df).repartition(5)).drop("n_links"),
        baseline,
    )


def test_counts_are_zero_for_null_or_empty_input():
    null_referrer_df = make_df([(1, None, "a.pdf", None)], "pdf_links")
    assert_rows_equal(
        estimate_crawl_size(null_referrer_df),
        [("all", None, 1, 1, 0), ("host", None, 1, 1, 0)],
    )
    assert_rows_equal(
        estimate_crawl_size(make_df([], "pdf_links")), [("all", None, 0, 0, 0)]
    )
    assert_rows_equal(
        roll_up_hosts(make_df([], "scrape_records")),
        [("all", None, None, 0, 0, 0, 0, 0)],
    )


def test_approx_size_quantiles_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for record in read_table_rows(data_dir, "scrape_records"):
        n_chars = None if record["text"] is None else len(record["text"])
        for measure, size in (("pages", record["num_pages"]), ("chars", n_chars)):
            if None not in (record["is_fillable"], size):
                groups[record["is_fillable"], measure].append(size)
    estimates = collect_dicts(results.approx_size_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        sizes = sorted(groups[row["is_fillable"], row["measure"]])
        assert row["n_values"] == len(sizes)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(sizes)), 1)
            assert (
                row[column]
                in sizes[min_rank - 1 : math.ceil((quantile + 0.005) * len(sizes))]
            )
