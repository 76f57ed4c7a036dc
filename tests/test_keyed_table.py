"""Tests that KeyedTable behaves like a dict and that loads access only the affected buckets."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foliomill.sources import keyed
from foliomill.sources.keyed import KeyedTable, Run
from tests.support.frames import assert_rows_equal, collect_dicts, make_df

VERSIONS_SCHEMA = "key string, version int, value string"


def corrupt_files(folders) -> None:
    """Deliberately overwrite part files with invalid bytes so that any read of them fails."""
    for folder in folders:
        for file in Path(folder).glob("part-*"):
            file.write_bytes(b"x" * file.stat().st_size)


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "with space"), VERSIONS_SCHEMA, "key")
    assert_rows_equal(table.read(), [])
    table.upsert(make_df([("a", 1, "old")], VERSIONS_SCHEMA))
    updates_df = make_df(
        [("a", 2, "new"), ("b", 1, "new")], VERSIONS_SCHEMA
    ).repartition(2)
    with pytest.raises(PySparkException):
        table.upsert(
            updates_df.withColumn(
                "value", F.when(F.col("key") == "b", F.raise_error("lost"))
            )
        )
    assert_rows_equal(table.read(), [("a", 1, "old")])
    with pytest.MonkeyPatch.context() as patch:
        # Simulate a load that writes all data files but no commit marker.
        patch.setattr(keyed, "MARKED", dict.fromkeys(keyed.MARKED, False))
        table.upsert(updates_df.withColumn("value", F.lit("unfinished")))
    assert_rows_equal(table.read(), [("a", 1, "old")])
    table.upsert(updates_df)
    assert_rows_equal(table.read(), collect_dicts(updates_df))


def test_upsert_keeps_latest_version_and_writes_only_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key", ["version"])
    batches = [
        [("a", 2, "kept"), ("a", 1, "older"), ("b", None, "undated")],
        [("b", 1, "replaced"), ("c", 1, "kept")],
        [("a", 1, "late"), ("b", 2, "kept")],
        [("a", None, "late"), ("d", 1, "kept")],
    ]
    for batch in batches:
        table.upsert(make_df(batch, VERSIONS_SCHEMA))
    assert_rows_equal(table.read().drop("version"), [(key, "kept") for key in "abcd"])
    assert table.last_load().count() == 1


def test_small_upsert_and_lookup_prune_unrelated_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), VERSIONS_SCHEMA, "key", ["version"], fan_in=2
    )
    table.upsert(make_df([(str(n), 0, "first") for n in range(400)], VERSIONS_SCHEMA))
    table.upsert(make_df([("7", 1, "later")], VERSIONS_SCHEMA))
    (updated_bucket,) = tmp_path.glob("load=1/*/_bucket=*")
    corrupt_files(
        run
        for run in tmp_path.glob("load=0/*/_bucket=*")
        if run.name != updated_bucket.name
    )
    for version in range(2, 5):
        table.upsert(make_df([("7", version, "later")], VERSIONS_SCHEMA))
    assert {run.name for run in tmp_path.glob("load=[1-4]/*/_bucket=*")} == {
        updated_bucket.name
    }
    assert table.obsolete_folders()
    assert_rows_equal(
        table.lookup(make_df(zip(["7", "7", None]), "key string")), [("7", 4, "later")]
    )


def test_table_matches_dict_across_compactions_and_bucket_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MIN_BUCKETS", 2)
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(keyed, "FEW_KEYS", 3)
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, "key", fan_in=2)
    rng, expected_by_key = random.Random(1), {}
    for load_no, size in enumerate([30, 60, 3, 90, 0, 200, 1, 200, 40, 200]):
        keys = map(str, rng.sample(range(500), size))
        batch = [(key, load_no, rng.randbytes(20).hex()) for key in keys]
        table.upsert(make_df(batch, VERSIONS_SCHEMA), load_no)
        expected_by_key |= {row[0]: row for row in batch}
        corrupt_files(table.obsolete_folders())
        assert_rows_equal(table.read(), expected_by_key.values())
        assert load_no == 0 or table.last_load().count() < len(expected_by_key)
    assert (
        table.obsolete_folders() and len(list(tmp_path.glob("load=9/*/_bucket=*"))) >= 8
    )

    table.upsert(make_df([("0", -1, "replayed")], VERSIONS_SCHEMA), 9)
    rows_from_parts = [
        row for part_df in table.read_parts(3) for row in part_df.collect()
    ]
    assert sorted(rows_from_parts) == sorted(expected_by_key.values())
    for lookup_keys in (["0", "1", "x"], list(map(str, range(0, 600, 9)))):
        matched_df = table.lookup(make_df(zip(lookup_keys), "key string"))
        assert_rows_equal(
            matched_df,
            [expected_by_key[key] for key in lookup_keys if key in expected_by_key],
        )


def test_run_count_and_write_amplification_grow_logarithmically():
    buckets = {n: [] for n in range(16)}
    n_loads = 4096
    total_bytes_written = 0
    for load_no in range(n_loads):
        compaction_plan = keyed._select_runs_to_compact(buckets, fan_in=4, most=4)
        bytes_written = 0
        for bucket_no, runs in buckets.items():
            selected_runs = compaction_plan.get(bucket_no, [])
            merged_run = Run(load_no, "", 1 + sum(run.n_bytes for run in selected_runs))
            buckets[bucket_no] = [*runs[: len(runs) - len(selected_runs)], merged_run]
            bytes_written += merged_run.n_bytes
        assert (
            bytes_written <= 16 + 16 * load_no / 4
            and max(map(len, buckets.values())) <= 16
        )
        total_bytes_written += bytes_written
    assert total_bytes_written <= 8 * 16 * n_loads
