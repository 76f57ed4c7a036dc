"""Tests for listing large flat folders, using a fake object store backed by sorted synthetic keys."""

import bisect
import hashlib
import tracemalloc

import pytest

from foliomill.sources.listing import (
    ListingEntry,
    KeyRangeLister,
    list_files,
    list_folders,
)
from tests.support.frames import assert_rows_equal

PAGE_SIZE = 50
NAMES = {
    "digests": [hashlib.md5(b"%d" % n).hexdigest() + ".pdf" for n in range(20_000)],
    "counted": [f"scans/form-{n:09}.pdf" for n in range(20_000)],
    "foreign": [
        f"{chr(0x4E00 + n % 140)}{chr(0x410 + n // 140)}.pdf" for n in range(20_000)
    ],
}


def make_fake_store(names: list[str]):
    unrelated_keys = ["a.pdf", "pdfs", "pdfs/", "pdfs/empty/", "pdfs2/b"]
    keys = sorted(unrelated_keys + [f"pdfs/{name}" for name in names])

    class FakeS3Client:
        def list_objects_v2(self, Bucket, Prefix, StartAfter="", ContinuationToken=""):
            assert (Bucket, Prefix) == ("bucket", "pdfs/")
            start = bisect.bisect(keys, ContinuationToken or StartAfter)
            page = [
                key for key in keys[start : start + PAGE_SIZE] if key.startswith(Prefix)
            ]
            contents = {"Contents": [{"Key": key} for key in page]} if page else {}
            continuation = (
                {"NextContinuationToken": page[-1]} if len(page) == PAGE_SIZE else {}
            )
            return contents | continuation | {"IsTruncated": bool(continuation)}

    return FakeS3Client


def test_folder_listing_streams_with_bounded_memory(tmp_path):
    for n in range(5000):
        (tmp_path / f"{n:0100}.pdf").touch()
    tracemalloc.start()
    n_files = sum(
        entry.is_file
        for entry in list_folders(f"file:{tmp_path}", [ListingEntry("", False)])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_files == 5000 and peak_bytes < 50_000


@pytest.mark.parametrize("kind", NAMES)
def test_flat_folder_is_split_into_bounded_key_ranges(kind):
    lister, key_ranges = KeyRangeLister(
        make_fake_store(NAMES[kind]), pages_per_range=2
    ), [ListingEntry("", False)]
    file_paths, n_rounds = [], 0
    while key_ranges:
        listings = [
            list(lister("s3a://bucket/pdfs", [key_range])) for key_range in key_ranges
        ]
        assert all(
            sum(entry.is_file for entry in entries) <= 2 * PAGE_SIZE
            for entries in listings
        )
        file_paths += [
            entry.path for entries in listings for entry in entries if entry.is_file
        ]
        key_ranges = [
            entry for entries in listings for entry in entries if not entry.is_file
        ]
        n_rounds += 1
    assert sorted(file_paths) == sorted(NAMES[kind]) and n_rounds <= 12


def test_spark_lists_object_store_by_key_range(spark):
    names = [*NAMES["digests"][:600], "a", "c", "_hidden", "x y/é.pdf"]
    files_df = list_files(
        spark,
        "s3a://bucket/pdfs/",
        KeyRangeLister(make_fake_store(names), pages_per_range=1),
    )
    assert_rows_equal(files_df, zip(names))
