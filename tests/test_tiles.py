"""Tests that skewed blocks are split into tiles within the task that processes them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from askalike.operators import blocking
from askalike.operators.lookup import BROADCAST_SETTING
from tests.support.tables import assert_same_rows


def make_skewed_vectors(num_vectors, vocab_size):
    """Generate vectors of decreasing norm that all contain term 0, as a matrix and as ``id, members, term_ids, weights`` columns."""
    rng, matrix = np.random.default_rng(1), np.zeros((num_vectors, vocab_size))
    for row in matrix:
        row[[0, *rng.choice(vocab_size, 5)]] = rng.uniform(0.5, 1.5, 6)
    matrix /= (
        np.linalg.norm(matrix, axis=1, keepdims=True)
        * np.linspace(1, 1.3, num_vectors)[:, None]
    )
    term_ids = [np.flatnonzero(row).tolist() for row in matrix]
    weights = [row[row > 0].tolist() for row in matrix]
    return matrix, {
        "id": np.arange(num_vectors),
        "members": np.arange(num_vectors),
        "term_ids": term_ids,
        "weights": weights,
    }


def test_skewed_block_vectors_are_not_rematerialized(spark, monkeypatch):
    matrix, vectors = make_skewed_vectors(2500, 150)
    monkeypatch.setattr(
        blocking, "materialize", lambda _: pytest.fail("postings were stored")
    )
    vectors_df = spark.createDataFrame(pa.table(vectors))
    cosines = matrix @ matrix.T
    expected = [
        (a, b, float(cosines[a, b])) for a, b in np.argwhere(cosines >= 0.7).tolist()
    ]
    assert_same_rows(blocking.matches_between(vectors_df, vectors_df, 0.7), expected)


def test_shuffles_once_when_blocks_exceed_broadcast_limit(spark, settings, capsys):
    settings({BROADCAST_SETTING: "600", blocking.TILE_SETTING: "100"})
    matrix, vectors = make_skewed_vectors(300, 150)
    cosines = np.triu(matrix @ matrix.T, 1)
    matches_df = blocking.matches_within(spark.createDataFrame(pa.table(vectors)), 0.5)
    matches_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_same_rows(
        matches_df.selectExpr("least(left, right)", "greatest(left, right)", "cosine"),
        [(a, b, float(cosines[a, b])) for a, b in np.argwhere(cosines >= 0.5).tolist()],
    )


def test_batch_matching_does_not_rematerialize_indexed_postings(spark, monkeypatch):
    matrix, vectors = make_skewed_vectors(300, 150)
    vectors_df = spark.createDataFrame(pa.table(vectors))
    cosines = matrix @ matrix.T
    materialized_dfs = []
    materialize = blocking.materialize
    monkeypatch.setattr(
        blocking,
        "materialize",
        lambda postings_df: materialized_dfs.append(materialize(postings_df))
        or materialized_dfs[-1],
    )
    matches_df = blocking.matches_against(
        vectors_df.filter("id < 20"),
        blocking.build_inverted_index(vectors_df, 0.5),
        0.5,
    )
    assert_same_rows(
        matches_df,
        [
            (a, b, float(cosines[a, b]))
            for a, b in np.argwhere(cosines[:20] >= 0.5).tolist()
        ],
    )
    assert not any(
        postings_df.filter("is_right").count() for postings_df in materialized_dfs
    )


def test_batched_shuffle_of_many_postings_returns_same_matches(
    spark, either_size, monkeypatch, capsys
):
    matrix, vectors = make_skewed_vectors(120, 150)
    vectors_df = spark.createDataFrame(pa.table(vectors))
    cosines = matrix @ matrix.T
    monkeypatch.setattr(blocking, "_TASK_ROWS", 2000)
    matches_df = blocking.matches_between(vectors_df, vectors_df, 0.5)
    matches_df.explain()
    assert "Exchange hashpartitioning(block" not in capsys.readouterr().out
    assert_same_rows(
        matches_df,
        [(a, b, float(cosines[a, b])) for a, b in np.argwhere(cosines >= 0.5).tolist()],
    )


def test_partition_count_accounts_for_shuffled_unmatched_postings(
    spark, settings, monkeypatch
):
    settings({BROADCAST_SETTING: "0"})
    monkeypatch.setattr(blocking, "_TASK_ROWS", 100)
    vectors_df = spark.range(1000).selectExpr(
        "id", "id AS members", "array(id % 999) AS term_ids", "array(1D) AS weights"
    )
    matches_df = blocking.matches_within(vectors_df, 0.5)
    assert matches_df.rdd.getNumPartitions() >= 10
    assert_same_rows(matches_df, [(0, 999, 1.0)])
