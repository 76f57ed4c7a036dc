"""Archive downloaded files so that later jobs can reuse them without downloading again."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.operators.downloads import download
from foliomill.operators.joins import SkewedRows, broadcast_if_small
from foliomill.operators.ordering import latest_per_key
from foliomill.sources.folders import write_files
from foliomill.sources.generations import MARKED
from foliomill.sources.indexed import ROW_ADDRESS_SCHEMA, AddressableRows
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.stored import AppendTable
from foliomill.sources.web import HTTP_OK, WebClient
from foliomill.workspace import materialize, scratch_scope

# Response bodies are keyed by request URL and download run (visit). Links that differ only in
# their fragment share a body.
_BODY_KEY = ["request_url", "visit"]
_BODY_KEY_SCHEMA = "request_url string, visit bigint"
# Use small row groups and pages to limit read amplification when looking up a single body.
_BODY_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 32,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


class _BodyStore(AppendTable):
    """Response bodies, one load per download run, hash-partitioned and sorted by request URL."""

    def _save(self, df: DataFrame, folder: str) -> None:
        sorted_df = df.hint("rebalance", "request_url").sortWithinPartitions(
            "request_url"
        )
        sorted_df.write.options(**MARKED, **_BODY_WRITE_OPTIONS).parquet(folder)

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def put(self, bodies: DataFrame, load_no: int) -> DataFrame:
        """Append a load and return the key and storage location of each body in it."""
        self.append(bodies, load_no)
        return _to_addressable_rows(self.read_load(load_no)).places("visit")

    def files(self) -> DataFrame:
        """Return ``load`` and row count (``n_stored``) per ``file_id`` without reading bodies."""
        if not (folders := list(self.loads().values())):
            return self.spark.createDataFrame(
                [], "load bigint, file_id bigint, n_stored bigint"
            )
        locations = _to_addressable_rows(self._read(folders)).places("load")
        return locations.groupBy("load", "file_id").agg(F.count("*").alias("n_stored"))


class Archive:
    """A download archive in ``folder``, keyed by URL so that identical file names do not collide.

    ``bodies`` stores the content and ``index`` maps each URL to the location of its current body.
    All reads use the index, so their cost is roughly proportional to the files requested. An
    archive also implements :class:`WebClient`, and its folder can be moved or copied as a whole.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.bodies = _BodyStore(
            spark, f"{folder}/bodies", f"{_BODY_KEY_SCHEMA}, content binary"
        )
        schema = f"pdf_url string, file_name string, {_BODY_KEY_SCHEMA}, {ROW_ADDRESS_SCHEMA}"
        self.index = KeyedTable(
            spark, f"{folder}/index", schema, ["request_url", "pdf_url"]
        )
        self._listed: tuple[dict, DataFrame] | None = None

    def add(self, links: DataFrame, web: WebClient) -> None:
        """Download each ``pdf_url`` and upsert the successful downloads into the archive.

        The index is committed last, so an interrupted run does not affect readers.
        """
        with scratch_scope(self.spark):
            requests = _build_pdf_requests(links)
            self._enter(requests, self._visit(requests, web))

    def add_missing(self, links: DataFrame, web: WebClient) -> None:
        """Like :meth:`add`, but download only request URLs that are not yet archived.

        Existing entries are unchanged. A new link to an archived URL reuses its latest body.
        """
        with scratch_scope(self.spark):
            requests = _build_pdf_requests(links)
            existing = materialize(self.index.lookup(requests))
            new_links = materialize(
                requests.join(existing.hint("merge"), "pdf_url", "left_anti")
            )
            latest_locations = materialize(_get_latest_locations(existing))
            skewed_links = SkewedRows(new_links, "request_url", ["pdf_url"])
            missing = materialize(
                skewed_links.join(latest_locations.hint("merge"), "left_anti")
            )
            self._enter(
                new_links, self._visit(missing, web).unionByName(latest_locations)
            )

    def usage(self) -> DataFrame:
        """Count the total (``n_stored``) and indexed (``n_live``) bodies per non-empty ``load``."""
        live = (
            self.index.read()
            .groupBy("file_id")
            .agg(F.count_distinct("row_no").alias("n_live"))
        )
        files = self.bodies.files().join(live, "file_id", "left").fillna(0, "n_live")
        return files.groupBy("load").agg(
            *(F.sum(c).alias(c) for c in ("n_stored", "n_live"))
        )

    def compact(self, min_live_share: float = 0.5) -> None:
        """Rewrite the live bodies of loads whose live fraction is below ``min_live_share``.

        The compacted loads then appear in :meth:`obsolete_folders`. With a threshold of 1, the
        remaining loads contain exactly the indexed bodies. Nothing is downloaded and each body
        keeps its ``visit``. The index is committed last, so an interruption does not affect
        readers.
        """
        if not 0 <= min_live_share <= 1:
            raise ValueError("min_live_share must be between 0 and 1")
        n_live = F.col("n_live")
        is_sparse = (n_live > 0) & (n_live < min_live_share * F.col("n_stored"))
        if not (
            sparse_loads := [
                row.load for row in self.usage().filter(is_sparse).collect()
            ]
        ):
            return
        with scratch_scope(self.spark):
            files = self.bodies.files().filter(F.col("load").isin(sparse_loads))
            files = broadcast_if_small(materialize(files))
            live_entries = materialize(
                self.index.read().join(files, "file_id", "left_semi")
            )
            new_locations = self.bodies.put(
                self._bodies_at(live_entries), self.bodies.next_load()
            )
            entries = SkewedRows(
                live_entries.drop("file_id", "row_no"), _BODY_KEY, ["pdf_url"]
            )
            self.index.upsert(entries.join(new_locations.hint("merge")))

    def entries(self, links: DataFrame | None = None) -> DataFrame:
        """Return index entries that exactly match a ``pdf_url`` in ``links``, or all if omitted."""
        if links is None:
            return self.index.read()
        requests = _with_request_urls(links)
        return materialize(
            self.index.lookup(requests).join(requests, "pdf_url", "left_semi")
        )

    def read(
        self, links: DataFrame | None = None, measures: Sequence[Column] = ()
    ) -> DataFrame:
        """Return ``pdf_url``, ``file_name`` and ``content`` for ``links``, or for all entries.

        Pass ``measures`` to return expressions computed from ``content`` in its place, which
        avoids shuffling the bodies.
        """
        entries = self.entries(links)
        bodies = self._bodies_at(entries).select(*_BODY_KEY, *(measures or ["content"]))
        files = entries.select("pdf_url", "file_name", *_BODY_KEY)
        return (
            SkewedRows(files, _BODY_KEY, ["pdf_url"])
            .join(bodies.hint("merge"))
            .drop(*_BODY_KEY)
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return a response with the latest body for each archived ``request_url``."""
        return self._bodies_at(
            _get_latest_locations(self.index.lookup(requests))
        ).select(
            "request_url",
            F.lit(HTTP_OK).alias("http_status"),
            "content",
            F.lit(None).cast("string").alias("download_error"),
        )

    def export(self, links: DataFrame, folder: str) -> DataFrame:
        """Write the body of each archived ``pdf_url`` in ``links`` to a file under ``folder``.

        Returns each distinct URL with its ``file_name`` and relative ``file_path``, which is
        null if the URL is not archived. Paths are deterministic and unique per URL.
        """
        requested = materialize(links.select("pdf_url").distinct())
        files = self.read(requested).select(
            "pdf_url", urls.safe_file_path("pdf_url").alias("path"), "content"
        )
        return requested.join(write_files(files, folder), "pdf_url", "left").select(
            "pdf_url",
            urls.file_name("pdf_url").alias("file_name"),
            F.col("path").alias("file_path"),
        )

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders that a retention job can delete.

        The latest load is always excluded because its index commit may still be pending.
        """
        older_loads = list(self.bodies.loads().items())[:-1]
        live_loads = {
            row.load for row in self.usage().filter(F.col("n_live") > 0).collect()
        }
        unreferenced = [
            folder for load_no, folder in older_loads if load_no not in live_loads
        ]
        return unreferenced + self.index.obsolete_folders()

    def _visit(self, requests: DataFrame, web: WebClient) -> DataFrame:
        """Download ``requests``, store the successful responses and return their locations."""
        load_no = self.bodies.next_load()
        downloaded = download(requests, web).filter(F.isnull("download_error"))
        return self.bodies.put(downloaded.withColumn("visit", F.lit(load_no)), load_no)

    def _enter(self, requests: DataFrame, locations: DataFrame) -> None:
        entries = SkewedRows(requests, "request_url", ["pdf_url"]).join(locations)
        self.index.upsert(entries.withColumn("file_name", urls.file_name("pdf_url")))

    def _bodies_at(self, locations: DataFrame) -> DataFrame:
        # Cache the file listing and refresh it only when the set of loads changes.
        loads = self.bodies.loads()
        if self._listed is None or self._listed[0] != loads:
            self._listed = loads, self.bodies.read()
        bodies = self._listed[1]
        return _to_addressable_rows(bodies).at(locations) if loads else bodies


def _to_addressable_rows(bodies: DataFrame) -> AddressableRows:
    return AddressableRows(bodies, "request_url", files_by="file_name")


def _get_latest_locations(entries: DataFrame) -> DataFrame:
    return latest_per_key(
        entries.drop("pdf_url", "file_name"), "request_url", ["visit"]
    )


def _build_pdf_requests(links: DataFrame) -> DataFrame:
    return materialize(_with_request_urls(links.filter(urls.is_pdf_link("pdf_url"))))


def _with_request_urls(links: DataFrame) -> DataFrame:
    return (
        links.select("pdf_url")
        .distinct()
        .withColumn("request_url", urls.request_url("pdf_url"))
    )
