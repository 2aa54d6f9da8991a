"""Ball-tree search matches brute-force search and prunes candidates where possible."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect_row_counts
from trisketch.llm.ball_tree import NO_SCORE, BallTree
from trisketch.llm.queries import nearest_embeddings
from trisketch.llm.vector_search import quantize, top_inner_products

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(rows, k):
    rows = [
        (i, v) for i, v in rows if i is not None and v is not None and None not in v
    ]
    matches = Counter()
    for index, (query_id, query) in enumerate(rows):
        if query_id % 5 == 0:
            candidates = rows[:index] + rows[index + 1 :]
            top_k = sorted(
                (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
            )[:k]
            matches.update(
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
            )
    return matches


def search(spark, rows, k, **sizes):
    vectors_df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    return collect_row_counts(
        top_inner_products(vectors_df, col("vec_id") % 5 == 0, k, **sizes)
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 150, "block_rows": 100}])
def test_handles_ties_duplicates_nulls_and_ragged_vectors(spark, sizes):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-3, 4, (600, 4)).tolist(), -20))
    rows += [(1000 + i, [3, 3, 3, 3]) for i in range(300)]
    rows += [
        (5, [1, 2]),
        (5, [1, 2]),
        (10, []),
        (15, None),
        (20, [1, None]),
        (None, [9, 9, 9, 9]),
    ]
    assert search(spark, rows, 5, **sizes) == brute_force_top_k(rows, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [2**30 + 1, i % 7 + 1]) for i in range(30)]
    assert search(spark, rows, 3) == brute_force_top_k(rows, 3)


def test_large_magnitude_vectors_raise_only_if_returned_score_overflows(spark):
    rows = [
        (0, [3, -3]),
        (1, [2**62 + 1, 2**62]),
        (2, [-(2**62), 2**62]),
        (3, [2**40, 0]),
    ]
    assert search(spark, rows, 2) == brute_force_top_k(rows, 2)
    with pytest.raises(OverflowError):
        search(spark, rows, 3)


def test_every_finite_embedding_is_a_candidate(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [0.5, 3e38]),
        (3, None),
        (50, [1.0, np.inf]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 1, 655_360_000_000), (0, 2, 2, 32_768)]
    assert collect_row_counts(nearest_embeddings(spark, str(tmp_path))) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(0, None), (50, [None])]])
def test_returns_no_matches_without_valid_embeddings(spark, tmp_path, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert not collect_row_counts(nearest_embeddings(spark, str(tmp_path)))


def test_components_beyond_64_bits_keep_their_sign_and_value(spark):
    rows = [(0, [1.0, 1.0, 1.0]), (1, [2.0**70, -(2.0**70), 7.0]), (2, [1.0, 2.0, 3.0])]
    vectors_df = spark.createDataFrame(
        [*rows, (3, [2.0**70])], "vec_id long, vector array<double>"
    )
    is_query = col("vec_id") == 0
    assert collect_row_counts(
        top_inner_products(vectors_df.filter("vec_id < 3"), is_query, 1)
    ) == {(0, 1, 1, 7): 1}
    with pytest.raises(OverflowError):
        top_inner_products(vectors_df, is_query, 1)


def test_prunes_most_shards_for_clustered_vectors(spark, caplog):
    rng = np.random.default_rng(4)
    centers = rng.choice([-300, 300], (12, 16))
    vectors = rng.permutation(
        np.repeat(centers, 100, 0) + rng.integers(-20, 20, (1200, 16))
    )
    rows = list(enumerate(vectors.tolist()))
    with caplog.at_level("INFO", "trisketch.llm.vector_search"):
        assert search(spark, rows, 5, shard_rows=70) == brute_force_top_k(rows, 5)
    scored_pairs, total_pairs = next(
        r.args for r in caplog.records if r.msg.startswith("scored")
    )
    assert 0 < scored_pairs < total_pairs / 3


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1]), (2, [1])], [(0, [1]), (1, [-4])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows, 5) == brute_force_top_k(rows, 5)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 0.0039, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [128, -1, 0, None, None, None]


def test_bounds_and_score_thresholds_prune_most_inner_products():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-500, 500, (16, 8)), 256, 0) + rng.integers(
        -20, 20, (4096, 8)
    )
    queries = vectors[::64]
    no_exclusions = np.full(64, -1)
    tree = BallTree(vectors, leaf_rows=16)
    baseline = tree.search(queries, 3, np.full(64, NO_SCORE), no_exclusions)
    assert (baseline.scores == -np.sort(-(queries @ vectors.T))[:, :3]).all()
    with_thresholds = tree.search(queries, 3, baseline.scores[:, -1], no_exclusions)
    assert (with_thresholds.rows == baseline.rows).all()
    assert with_thresholds.scored < baseline.scored < 64 * 4096 / 4
