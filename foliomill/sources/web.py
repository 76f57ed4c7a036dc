"""Web clients that download from a stored crawl or the live web."""

import math
import string
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from itertools import islice
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.deadline import (
    DEFAULT_TIMEOUT_SECONDS,
    DeadlineExceeded,
    run_with_timeout,
)
from foliomill.functions.urls import host
from foliomill.operators.partitioning import partition_by
from foliomill.sources.batches import iter_content_batches
from foliomill.sources.indexed import IndexedTable

HTTP_OK = 200
RESPONSE_SCHEMA = (
    "request_url string, http_status int, content binary, download_error string"
)
_CHUNK_BYTES = 1 << 20
# Maximum number of requests a task buffers while looking for idle hosts.
_LOOKAHEAD = 10_000


class WebClient(Protocol):
    """Interface for fetching a DataFrame of URLs."""

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return at most one row per distinct ``request_url``, and none for unrequested URLs.

        Rows follow ``RESPONSE_SCHEMA``. A successful download has ``content`` and a null
        ``download_error``. A missing row means the request got no response.
        """


class LastModifiedWebClient(WebClient, Protocol):
    """A web client that also reports last-modified times."""

    def modified_times(self, requests_df: DataFrame) -> DataFrame:
        """Return ``modified_at`` for each distinct downloadable ``request_url``.

        Response bodies are not read. The timestamp is null if the host does not report one.
        """


class StoredWeb:
    """Serves requests from a table of ``(url, http_status, content)`` with unique URLs.

    A Parquet crawl is indexed on the first request, after which only the files containing a
    requested URL are read. Set ``index_folder`` to persist the index across applications.
    """

    def __init__(self, files: DataFrame, index_folder: str | None = None):
        self._files = files.withColumnRenamed("url", "request_url")
        self._indexed = IndexedTable(self._files, "request_url", index_folder)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        is_ok = F.col("http_status").eqNullSafe(HTTP_OK)
        error_message = F.concat(
            F.lit("HTTP status "), F.col("http_status").cast("string")
        )
        return self._indexed.fetch(requests_df).select(
            "request_url",
            "http_status",
            F.when(is_ok, F.coalesce("content", F.lit(b""))).alias("content"),
            F.when(~is_ok, F.coalesce(error_message, F.lit("no answer"))).alias(
                "download_error"
            ),
        )

    def modified_times(self, requests_df: DataFrame) -> DataFrame:
        """Return the stored last-modified times. The table must have a ``modified_at`` column."""
        successful_df = self._files.filter(F.col("http_status") == HTTP_OK)
        urls_df = requests_df.select("request_url").distinct()
        return successful_df.select("request_url", "modified_at").join(
            urls_df, "request_url", "left_semi"
        )


def web_opener() -> urllib.request.OpenerDirector:
    """Build an opener that follows redirects and only allows HTTP(S), as links are untrusted."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.HTTPHandler,
        urllib.request.HTTPSHandler,
        urllib.request.HTTPRedirectHandler,
        urllib.request.HTTPErrorProcessor,
        urllib.request.HTTPDefaultErrorHandler,
        urllib.request.UnknownHandler,
    ):
        opener.add_handler(handler())
    opener.addheaders = [("User-Agent", "foliomill")]
    return opener


class _HttpResponse(NamedTuple):
    http_status: int | None = None
    content: bytes | None = None
    error: str | None = None
    modified_at: datetime | None = None


@dataclass(frozen=True)
class LiveWeb:
    """Downloads from live hosts.

    Each host's requests are salted across at most ``connections_per_host`` tasks. A task runs up
    to ``downloads_per_task`` concurrent downloads, but only one per host. This reduces skew from
    large hosts while limiting the load on them. A download fails if its total time exceeds
    ``seconds`` or its size exceeds ``max_bytes``, when set. A re-executed task repeats its
    downloads, so disable speculative execution.
    """

    seconds: float = DEFAULT_TIMEOUT_SECONDS
    max_bytes: float = math.inf
    connections_per_host: int = 8
    downloads_per_task: int = 16
    make_opener: Callable[[], urllib.request.OpenerDirector] = web_opener

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        return self._ask(requests_df, "GET").drop("modified_at")

    def modified_times(self, requests_df: DataFrame) -> DataFrame:
        successful_df = self._ask(requests_df, "HEAD").filter(
            F.isnull("download_error")
        )
        return successful_df.select("request_url", "modified_at")

    def _ask(self, requests_df: DataFrame, method: str) -> DataFrame:
        schema = StructType.fromDDL(f"{RESPONSE_SCHEMA}, modified_at timestamp")

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (row for batch in batches for row in batch.to_pylist())
            return iter_content_batches(self.download_all(requests, method), schema)

        url_hash = F.xxhash64("request_url")
        urls_df = (
            requests_df.select("request_url")
            .distinct()
            .withColumn("host", host("request_url"))
        )
        partitioned_df = partition_by(
            urls_df, "host", F.pmod(url_hash, self.connections_per_host)
        )
        return partitioned_df.sortWithinPartitions(url_hash).mapInArrow(
            fetch_partition, schema
        )

    def download_all(
        self, requests: Iterable[dict], method: str = "GET"
    ) -> Iterator[tuple]:
        """Download one task's requests and yield the responses in completion order.

        Each request has a ``request_url`` and a ``host``. Requests are queued per host, so pending
        ones block neither a thread nor another host.
        """
        opener = self.make_opener()
        requests = iter(requests)
        queues = defaultdict(deque)
        idle_hosts = deque()
        in_flight = {}
        n_buffered = 0
        with ThreadPoolExecutor(self.downloads_per_task) as pool:
            while True:
                for request in islice(requests, _LOOKAHEAD - n_buffered):
                    if request["host"] not in queues:
                        idle_hosts.append(request["host"])
                    queues[request["host"]].append(request["request_url"])
                    n_buffered += 1
                if not n_buffered:
                    return
                while idle_hosts and len(in_flight) < self.downloads_per_task:
                    hostname = idle_hosts.popleft()
                    in_flight[
                        pool.submit(self._download, opener, queues[hostname][0], method)
                    ] = hostname
                for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                    hostname, n_buffered = in_flight.pop(future), n_buffered - 1
                    yield queues[hostname].popleft(), *future.result()
                    if queues[hostname]:
                        idle_hosts.append(hostname)
                    else:
                        del queues[hostname]

    def _download(
        self, opener: urllib.request.OpenerDirector, url: str, method: str
    ) -> _HttpResponse:
        # Socket timeouts cover neither DNS lookups nor a host that keeps sending data very slowly.
        try:
            return run_with_timeout(
                lambda: self._transfer(opener, url, method), self.seconds
            )
        except DeadlineExceeded:
            return _HttpResponse(
                error=f"no full answer within {self.seconds:g} seconds"
            )

    def _transfer(
        self, opener: urllib.request.OpenerDirector, url: str, method: str
    ) -> _HttpResponse:
        deadline = time.monotonic() + self.seconds
        body = bytearray()
        try:
            encoded_url = urllib.parse.quote(url, safe=string.punctuation)
            request = urllib.request.Request(encoded_url, method=method)
            with opener.open(request, timeout=self.seconds) as response:
                if method == "HEAD":
                    last_modified = _parse_http_date(
                        response.headers.get("Last-Modified")
                    )
                    return _HttpResponse(response.status, modified_at=last_modified)
                while chunk := response.read1(_CHUNK_BYTES):
                    body += chunk
                    if len(body) > self.max_bytes or time.monotonic() > deadline:
                        return _HttpResponse(
                            response.status, error="the file is too large or too slow"
                        )
                if len(body) < int(response.headers.get("Content-Length") or 0):
                    return _HttpResponse(
                        response.status, error="the answer was cut off"
                    )
                return _HttpResponse(response.status, bytes(body))
        except urllib.error.HTTPError as http_error:
            http_error.close()
            return _HttpResponse(
                http_error.code, error=f"HTTP status {http_error.code}"
            )
        except Exception as error:
            return _HttpResponse(error=f"{type(error).__name__}: {error}")


def _parse_http_date(header: str | None) -> datetime | None:
    try:
        parsed = parsedate_to_datetime(header)
    except (ValueError, OverflowError):
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
