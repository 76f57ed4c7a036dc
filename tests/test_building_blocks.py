"""Tests for joins, row numbering, stored tables and the workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from foliomill.functions.columns import deterministic_sum
from foliomill.operators import joins
from foliomill.operators.joins import SkewedRows, TermLookup, broadcast_if_small
from foliomill.operators.ordering import add_row_numbers
from foliomill.sources.stored import AppendTable
from foliomill.workspace import materialize, scratch_scope, get_shared_folder
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    get_physical_plan,
)


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(tight_limits, how):
    keys = ["hot"] * 40 + [None] * 20 + ["lost"] * 9 + ["cold"]
    left_df = make_df(enumerate(keys), "id int, key string")
    right_df = make_df(
        enumerate(["hot", "hot", "cold", None, "unused"]), "n int, key string"
    )
    expected = collect_dicts(left_df.join(right_df, "key", how))
    assert_rows_equal(SkewedRows(left_df, "key", ["id"]).join(right_df, how), expected)


def test_hot_key_is_distributed_across_partitions(spark, tight_limits, many_tasks):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    )
    joined_df = SkewedRows(skewed_df, "key", ["id"]).join(spark.range(4000).toDF("key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_lookup_broadcasts_only_frequent_terms_within_limit(tight_limits):
    entries = [(f"term{n}", 2**n) for n in range(40)]
    lookup = TermLookup(
        materialize(make_df(entries, "term string, n long")), "term", "n"
    )
    joined_df = lookup.attach(make_df(zip([*dict(entries), "unknown"]), "term string"))
    assert_rows_equal(joined_df, entries)
    plan = get_physical_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "n_rows, join", [(0, "Broadcast"), (10, "Broadcast"), (500, "SortMerge")]
)
def test_broadcast_threshold_uses_row_size_not_file_size(
    spark, monkeypatch, n_rows, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200_000)
    materialized_df = materialize(
        spark.range(n_rows).withColumn("padding", F.lit("x" * 1000))
    )
    joined_df = spark.range(1000).join(
        broadcast_if_small(materialized_df), "id", "left"
    )
    assert join in get_physical_plan(joined_df) and joined_df.dropna().count() == n_rows


def test_row_numbers_are_consecutive_across_partitions(many_tasks):
    names = [f"{n * 7919 % 1000}" for n in range(1000)] + ["𝑥", "ﬁ", ""]
    numbered_df = add_row_numbers(
        make_df(zip(names), "name string"), ["name"], "n", start=5
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df, [(name, n) for n, name in enumerate(sorted(names), 5)]
    )


def test_deterministic_sum_is_independent_of_row_order(spark):
    values_df = spark.range(5000).select((F.sin("id") * 30).alias("value"))
    sums = {
        values_df.repartition(n).agg(deterministic_sum(F.col("value"))).first()[0]
        for n in (1, 3, 7)
    }
    assert list(sums) == [
        pytest.approx(values_df.agg(F.sum("value")).first()[0], abs=1e-9)
    ]


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "with space"), "n int")
    assert_rows_equal(table.read(), [])
    for load_no, n in ((0, 1), (10, 2), (10, 3), (9, 4)):
        table.append(make_df([(n,)], "n int"), load_no)
    assert_rows_equal(table.read(), [(1,), (2,), (4,)])
    assert_rows_equal(table.last_load(), [(2,)])


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and scoped_file.exists()
        )
    assert not scoped_file.exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
