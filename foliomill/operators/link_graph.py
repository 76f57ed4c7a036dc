"""Operators on the bipartite graph of referring pages and the PDF URLs they link to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import sum_or_zero
from foliomill.functions.urls import is_pdf_link
from foliomill.operators.components import connected_components
from foliomill.operators.joins import SkewedRows
from foliomill.workspace import materialize

CHECKPOINT_INTERVAL = 5


def build_link_edges(links: DataFrame) -> DataFrame:
    """Return the distinct ``(from_page, pdf_url)`` edges whose URL looks like a PDF."""
    is_valid = F.isnotnull("from_page") & is_pdf_link("pdf_url")
    return links.filter(is_valid).select("from_page", "pdf_url").distinct()


def propagate_scores(
    edges: DataFrame, known_scores: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate ``(pdf_url, score)`` over the graph. Returns ``pdf_url``, ``known`` and ``score``.

    Unscored URLs are initialized to the mean known score. Each iteration sets every page to the
    mean of its URLs, then every unscored URL to the mean of its pages. Known scores are fixed, so
    they are summed per page once and the iterations only process the edges of unscored URLs.
    """
    # Use 16-byte digests as node IDs; they shuffle and sort much faster than URL strings.
    url_id, page_id = (F.unhex(F.md5(name)) for name in ("pdf_url", "from_page"))
    linked_urls = edges.select("pdf_url").distinct().withColumn("url", url_id)
    nodes = materialize(linked_urls.join(known_scores, "pdf_url", "left"))
    id_edges = edges.select(url_id.alias("url"), page_id.alias("page"))
    scored = materialize(
        SkewedRows(id_edges, "url", ["page"]).join(nodes.select("url", "score"))
    )
    page_stats = scored.groupBy("page").agg(
        sum_or_zero("score").alias("fixed"), F.count("*").alias("size")
    )
    unscored = scored.filter(F.isnull("score")).drop("score")
    active_edges = materialize(SkewedRows(unscored, "page", ["url"]).join(page_stats))
    by_url = SkewedRows(active_edges, "url", ["page"])
    by_page = SkewedRows(active_edges.select("url", "page"), "page", ["url"])

    initial_score = nodes.agg(F.coalesce(F.avg("score"), F.lit(0.5))).first()[0]
    estimates = nodes.filter(F.isnull("score")).select(
        "url", F.lit(initial_score).alias("guess")
    )
    page_mean = (F.first("fixed") + F.sum("guess")) / F.first("size")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            estimates = materialize(estimates)
        page_scores = (
            by_url.join(estimates).groupBy("page").agg(page_mean.alias("mean"))
        )
        estimates = (
            by_page.join(page_scores).groupBy("url").agg(F.avg("mean").alias("guess"))
        )
    return nodes.join(estimates, "url", "left").select(
        "pdf_url",
        F.isnotnull("score").alias("known"),
        F.coalesce("score", "guess").alias("score"),
    )


def find_collections(edges: DataFrame) -> DataFrame:
    """Group URLs into connected components, linked transitively by shared referring pages.

    Returns ``pdf_url``, ``collection`` (the component's min URL), ``n_urls`` and ``n_referrers``.
    """
    # Prefix node IDs by type so that a page and a PDF with the same URL remain distinct nodes.
    graph = edges.select(
        F.concat(F.lit("u"), "pdf_url"), F.concat(F.lit("p"), "from_page")
    )
    node = F.col("node")
    members = connected_components(graph).select(
        "component",
        F.when(node.startswith("u"), F.substr(node, F.lit(2))).alias("pdf_url"),
    )
    collections = members.groupBy("component").agg(
        F.min("pdf_url").alias("collection"),
        F.count("pdf_url").alias("n_urls"),
        F.count_if(F.isnull("pdf_url")).alias("n_referrers"),
    )
    urls = SkewedRows(members.dropna(), "component", ["pdf_url"])
    return urls.join(collections).drop("component")
