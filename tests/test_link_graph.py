"""Tests for link collections and score propagation against in-memory reference implementations."""

import random
from collections import defaultdict
from statistics import fmean

from foliomill.operators import components, link_graph
from foliomill.plans import links
from foliomill.records import FILLABLE, NOT_FILLABLE
from tests.support.frames import assert_rows_equal, make_df, read_table_rows


def build_adjacency_maps(link_rows) -> tuple[dict, dict]:
    pages_by_url = defaultdict(set)
    urls_by_page = defaultdict(set)
    for link in link_rows:
        if link["from_page"] is not None and ".pdf" in (link["pdf_url"] or ""):
            pages_by_url[link["pdf_url"]].add(link["from_page"])
            urls_by_page[link["from_page"]].add(link["pdf_url"])
    return pages_by_url, urls_by_page


def reference_collections(link_rows) -> list[tuple]:
    pages_by_url, urls_by_page = build_adjacency_maps(link_rows)
    rows, unvisited = [], set(pages_by_url)
    while unvisited:
        urls, pages = [unvisited.pop()], set()
        for url in urls:
            neighbors = unvisited & set().union(
                *(urls_by_page[page] for page in pages_by_url[url] - pages)
            )
            pages |= pages_by_url[url]
            unvisited -= neighbors
            urls.extend(neighbors)
        rows.extend((url, min(urls), len(urls), len(pages)) for url in urls)
    return rows


def test_collections_match_reference_implementation(spark, data_dir):
    expected = reference_collections(read_table_rows(data_dir, "pdf_links"))
    assert_rows_equal(links.link_collections(spark, data_dir), expected)


def test_long_chains_and_hubs_are_connected_across_chunks(monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 100)
    rng = random.Random(1)
    chain_edges = [
        (f"{n}.pdf", f"{n + step}.pdf") for n in range(600) for step in (0, 1)
    ]
    hub_edges = [(f"page {n}", "hub.pdf") for n in range(500)]
    random_edges = [
        (f"p{rng.randrange(300)}", f"u{rng.randrange(300)}.pdf") for _ in range(300)
    ]
    edges_df = make_df(
        {*chain_edges, *hub_edges, *random_edges}, "from_page string, pdf_url string"
    )
    assert_rows_equal(
        link_graph.find_collections(edges_df), reference_collections(edges_df.collect())
    )


def test_scores_propagate_for_ten_iterations(spark, data_dir):
    pages_by_url, urls_by_page = build_adjacency_maps(
        read_table_rows(data_dir, "pdf_links")
    )
    labels_by_url = defaultdict(list)
    for record in read_table_rows(data_dir, "scrape_records"):
        if record["pdf_url"] in pages_by_url and record["is_fillable"] in (
            FILLABLE,
            NOT_FILLABLE,
        ):
            labels_by_url[record["pdf_url"]].append(record["is_fillable"] == FILLABLE)
    seed_scores = {url: fmean(labels) for url, labels in labels_by_url.items()}
    scores = dict.fromkeys(pages_by_url, fmean(seed_scores.values())) | seed_scores
    for _ in range(10):
        page_scores = {
            page: fmean(scores[url] for url in urls)
            for page, urls in urls_by_page.items()
        }
        scores = {
            url: fmean(page_scores[page] for page in pages_by_url[url])
            for url in pages_by_url
        } | seed_scores
    expected = [(url, url in seed_scores, score) for url, score in scores.items()]
    assert_rows_equal(links.form_score_spreading(spark, data_dir), expected)


def test_scores_default_to_half_when_graph_has_no_seed_urls():
    edges_df = make_df([("page", "a.pdf")], "from_page string, pdf_url string")
    unlinked_seeds_df = make_df([("unlinked.pdf", 1.0)], "pdf_url string, score double")
    assert_rows_equal(
        link_graph.propagate_scores(edges_df, unlinked_seeds_df, 1),
        [("a.pdf", False, 0.5)],
    )
