import numpy as np
import pytest

from askalike.llm import queries
from askalike.llm.kernels.vantage import TopKSearch, VantagePointTree
from askalike.llm.neighbours import SAMPLE_NUMBERS, nearest_neighbours, shard_rows
from tests.llm.support import create_test_df, sort_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def create_embeddings_df(spark, vectors):
    return create_test_df(spark, list(enumerate(vectors.tolist())), SCHEMA)


def brute_force_neighbours(vectors, k):
    expected = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[
            :, -1
        ].tolist()
        top_k_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return expected


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_relax_factor_one_is_exact_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 3)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[np.abs(vectors).sum(axis=1).argmax()]
    embeddings_df = create_embeddings_df(spark, vectors)
    actual_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        7,
        relax=1,
        numbers_per_task=1600,
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_neighbours(vectors, 7)
    )


@pytest.mark.parametrize("relax", [1, 3])
def test_clustered_queries_prune_most_shards_without_replicating_vectors(
    spark, settings, relax
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(21, 16))[np.arange(4000) % 21] + rng.normal(
        0, 0.15, (4000, 16)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    embeddings_df = create_embeddings_df(spark, vectors)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    sharded_pdf = (
        shard_rows(embeddings_df, queries_df, 10, relax, 2000, SAMPLE_NUMBERS)
        .select("shard", "vec_id", "asks")
        .toPandas()
    )
    assert (
        sorted(sharded_pdf[~sharded_pdf.asks].vec_id) == list(range(4000))
        and sharded_pdf.shard.nunique() >= 32
    )
    assert sharded_pdf.asks.sum() < 200 * sharded_pdf.shard.nunique() / 8
    actual = nearest_neighbours(
        embeddings_df, queries_df, 10, relax, numbers_per_task=2000
    ).collect()
    expected = brute_force_neighbours(vectors, 10)
    assert compute_recall(actual, expected) >= 0.95 and (
        relax > 1 or sort_rows(actual) == sort_rows(expected)
    )


def test_dimensions_missing_from_sample_are_searched_in_full(spark):
    vectors = np.random.default_rng(4).normal(size=(100, 4)).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, vectors)
    actual_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        5,
        1,
        numbers_per_task=90,
        sample_numbers=3,
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_neighbours(vectors, 5)
    )


def test_larger_relax_factor_compares_fewer_vectors():
    vectors = np.random.default_rng(1).normal(size=(8000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantagePointTree(np.arange(8000), vectors)
    exact_comparisons, relaxed_comparisons = (
        TopKSearch(tree, np.arange(50), vectors[:50], 5, relax).compared
        for relax in (1, 4)
    )
    assert (
        relaxed_comparisons < exact_comparisons / 2
        and exact_comparisons < 50 * 8000 / 3
    )


def test_excessive_relax_factor_is_reduced_to_meet_min_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 12)).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, vectors)
    with_min_recall, without_min_recall = (
        nearest_neighbours(
            embeddings_df,
            embeddings_df.where("vec_id % 20 = 0"),
            20,
            relax=100,
            min_recall=min_recall,
        ).collect()
        for min_recall in (0.98, 0)
    )
    expected = brute_force_neighbours(vectors, 20)
    assert (
        compute_recall(with_min_recall, expected)
        >= 0.95
        > 0.7
        > compute_recall(without_min_recall, expected)
    )


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3.0, 1.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = create_test_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    expected = [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (1, 1, 2, 3.0),
        (1, 2, 0, 2.0),
        (2, 1, 1, 3.0),
        (2, 2, 0, -1.0),
    ]
    assert (
        sort_rows(
            nearest_neighbours(
                embeddings_df, embeddings_df, 20, numbers_per_task=5
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_test_df(spark, [], SCHEMA)
    single_row_df = create_test_df(spark, [(1, [1.0])], SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).collect()
        == nearest_neighbours(single_row_df, empty_df, 3).collect()
        == []
    )


def test_relax_factor_below_one_raises(spark):
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(
            create_test_df(spark, [], SCHEMA),
            create_test_df(spark, [], SCHEMA),
            3,
            relax=0.5,
        )


def test_recall_on_stored_embeddings(spark, small_data):
    embedding_rows = (
        queries.read_table(spark, small_data, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_neighbours(
        np.array([row.embedding for row in embedding_rows]), 20
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, small_data).collect(), expected
        )
        >= 0.95
    )
