"""Tests for size-aware broadcast joins, salting, ranking and shared scratch storage."""

import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import spark_partition_id

from tests.frames import clique_edges, frame, create_edges_df, rows
from trisketch.functions.numeric import interval_index
from trisketch.operators.graph.triangles import list_triangles
from trisketch.plans.joins import HotKeys, Sized, lookup_join, salted_join
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import checkpoint, materialize, scratch_path, scratch_scope
from trisketch.queries import frequencies, sketch_accuracy, sketches


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def test_only_skewed_key_is_detected_as_hot(spark):
    is_hot = HotKeys(skewed(spark), ["key"]).test("key")
    assert rows(skewed(spark).filter(is_hot).select("key").distinct()) == [(0,)]
    assert HotKeys(skewed(spark), ["id"]).test("id") == "false"


def test_large_lookup_join_skips_broadcast_and_salts_hot_key(shuffling, capsys):
    session = shuffling.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup = Sized(
        session.range(20_000).selectExpr("id AS key", "-id AS value"), rows=10**9
    )
    joined_df = lookup_join(skewed(session), lookup, ["key"])
    assert rows(joined_df) == rows(skewed(session).join(lookup.frame, "key", "left"))
    assert "Broadcast" not in get_final_plan(joined_df, capsys)
    partition_sizes = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 30_000 / 4


def test_salted_join_handles_hot_keys_on_both_sides(shuffling):
    left = frame(
        shuffling, [(key, i) for key in (1, 2, 3, 4) for i in range(9)], "key, x"
    )
    right = left.withColumnRenamed("x", "y")
    joined = salted_join(
        left, right, ["key"], hot_left="key IN (1, 3)", hot_right="key IN (2, 3)"
    )
    assert rows(joined) == rows(left.join(right, "key"))


@pytest.mark.parametrize("k", [3, 2000, "k"])
def test_top_rows_per_group(spark, k):
    df = spark.range(6000).selectExpr("id % 2 AS g", "id", "id % 2 + 1 AS k")
    limits = (1, 2) if k == "k" else (k, k)
    expected = [(g, r + 1, 5998 + g - 2 * r) for g in (0, 1) for r in range(limits[g])]
    assert rows(top_rows(df, k, ["id"], ["g"]).select("g", "rank", "id")) == expected


def test_interval_index(spark):
    result_df = spark.range(7).select("id", interval_index("id", [1, 2, 5]))
    assert [index for _, index in rows(result_df)] == [0, 1, 2, 2, 2, 3, 3]


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped = materialize(spark.range(3), "outside")
    with scratch_scope():
        scoped = materialize(spark.range(5), "inside", top="max(id)")
        assert (scoped.rows, scoped.metrics["top"]) == (5, 4)
        assert Path(scoped.folder.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scoped.folder.path).exists()
    assert unscoped.frame.count() == 3


def test_checkpoint_is_deleted_on_scope_exit_and_preserves_config(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    config = spark.conf.getAll
    files_before = set(checkpoint_dir.rglob("part-*"))
    with scratch_scope():
        assert (
            checkpoint(spark.range(10).selectExpr("id % 3 AS id").distinct()).count()
            == 3
        )
        assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert (
        set(checkpoint_dir.rglob("part-*")) <= files_before
        and spark.conf.getAll == config
    )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda self: time.sleep(5)))
    monkeypatch.setattr("trisketch.plans.scratch._OBSERVATION_WAIT_SECONDS", 0.01)
    assert materialize(spark.range(5), "lost", top="max(id)").metrics == {
        "rows": 5,
        "top": 4,
    }


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_final_plan(sketches.count_sketch(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(item,-1000000)" in plan
    assert "ReadSchema: struct<item:bigint>" in plan


def test_neighbor_lists_are_intersected_once(spark, capsys):
    triangles_df = list_triangles(create_edges_df(spark, clique_edges(range(5))))
    assert get_final_plan(triangles_df, capsys).count("array_intersect") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    assert "TakeOrderedAndProject" in get_final_plan(
        frequencies.top_k(spark, sample_dir), capsys
    )
    per_port_plan = get_final_plan(frequencies.top_k_by_port(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in per_port_plan


@pytest.mark.parametrize(
    "query",
    [
        frequencies.top_k_by_port,
        sketch_accuracy.top_k_estimates,
        sketch_accuracy.sketch_error_by_frequency,
        sketches.degree_sketch_wedges,
    ],
)
def test_plan_branches_reuse_single_scan(spark, sample_dir, capsys, query):
    assert get_final_plan(query(spark, sample_dir), capsys).count("FileScan") == 1
