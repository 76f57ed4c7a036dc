"""Column expressions for parsing and normalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/]*)?"
_HTTP_HOST_PATTERN = r"^(?i:https?)://([^/:?#]*)"


def is_pdf_link(url: Column | str) -> Column:
    """Return true if the URL contains ``.pdf`` (case-sensitive). Only these URLs are requested."""
    return F.contains(url, F.lit(".pdf"))


def escape_spaces(url: Column | str) -> Column:
    """Encode spaces as ``%20``, leaving all other characters unchanged."""
    return F.replace(url, F.lit(" "), F.lit("%20"))


def request_url(url: Column | str) -> Column:
    """Return the URL to request, with the fragment removed and spaces escaped."""
    return escape_spaces(F.substring_index(url, "#", 1))


def file_name(url: Column | str) -> Column:
    """Return the last path segment without ``;params``, with spaces as ``_``. May be empty."""
    path = F.regexp_replace(
        F.substring_index(request_url(url), "?", 1), _SCHEME_AND_HOST_PATTERN, ""
    )
    segment = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    return F.replace(segment, F.lit("%20"), F.lit("_"))


def host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL without the port; null for other URLs."""
    return F.when(
        F.rlike(url, F.lit(_HTTP_HOST_PATTERN)),
        F.lower(F.regexp_extract(url, _HTTP_HOST_PATTERN, 1)),
    )


def safe_file_path(url: Column | str) -> Column:
    """Return a relative path that is unique to the URL and safe from path traversal.

    The path is the URL's SHA-256 digest followed by its sanitized file name, sharded into one of
    256 directories by digest prefix.
    """
    digest = F.sha2(url, 256)
    stem = F.regexp_replace(file_name(url), r"(?i)\.pdf\z", "")
    sanitized_stem = F.left(F.regexp_replace(stem, "[^A-Za-z0-9_-]+", "_"), F.lit(80))
    return F.concat(
        F.left(digest, F.lit(2)),
        F.lit("/"),
        digest,
        F.lit("-"),
        sanitized_stem,
        F.lit(".pdf"),
    )
