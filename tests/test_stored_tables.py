"""Test that per-load listing and read costs stay roughly constant as a stored table grows."""

import pytest

from foliomill.sources import stored
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.stored import RangePartitionedTable
from tests.support.frames import assert_rows_equal, make_df

SCHEMA = "id bigint, n int"
LARGE_OFFSET = 10**12


@pytest.fixture
def listed(monkeypatch):
    """Record the glob patterns passed to `stored.list_paths`."""
    patterns = []
    original_list_paths = stored.list_paths

    def spy_list_paths(spark, folder, pattern):
        patterns.append(pattern)
        return original_list_paths(spark, folder, pattern)

    monkeypatch.setattr(stored, "list_paths", spy_list_paths)
    return patterns


def keys(*ids):
    return make_df([(key,) for key in ids], "id bigint")


def test_compacted_loads_return_each_row_once(spark, tmp_path, listed):
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "id", fan_in=2)
    expected = []
    for load_no in range(9):
        rows = (
            []
            if load_no in (0, 3)
            else [(1, load_no), (LARGE_OFFSET, load_no), (None, load_no)]
        )
        table.append(make_df(rows, SCHEMA), load_no)
        table.append(make_df([(1, -1)], SCHEMA), load_no)
        expected += rows[:1]
        assert_rows_equal(table.fetch(keys(1), load_no), expected)
    assert_rows_equal(table.fetch(keys(), 8), [])
    assert table.fetch(keys(None, LARGE_OFFSET), 8).count() == 2 * len(expected)
    assert not any("load=*" in pattern for pattern in listed)
    assert table.obsolete_folders() == list(table.loads(*range(7)).values())


def test_fetch_prunes_partitions_by_key(spark, tmp_path):
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "id")
    table.append(make_df([(1, 0), (LARGE_OFFSET, 0)], SCHEMA), 0)
    partition = table.read_load(0).filter(f"id = {LARGE_OFFSET}").first()["shelf"]
    # Deliberately corrupt this file so the fetch fails if its partition is read.
    (file,) = tmp_path.glob(f"*/*/shelf={partition}/part-*")
    file.write_bytes(b"damaged")
    assert_rows_equal(table.fetch(keys(1), 0), [(1, 0)])


def test_fetch_raises_on_missing_load(spark, tmp_path):
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "id")
    table.append(make_df([(1, 0)], SCHEMA), 1)
    with pytest.raises(FileNotFoundError, match=r"loads \[0\]"):
        table.fetch(keys(1), 1)


def test_subsequent_upserts_list_only_recent_loads(spark, tmp_path, listed):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id", fan_in=2)
    for load_no in range(6):
        listed.clear()
        table.upsert(make_df([(-1, load_no), (load_no, 0)], SCHEMA), load_no)
        assert load_no == 0 or not any("load=*" in pattern for pattern in listed)
    assert_rows_equal(table.read(), [(-1, 5), *((key, 0) for key in range(6))])
