import math
import random
from pathlib import Path

import numpy as np
import pytest

from askalike.operators import blocking
from askalike.operators.blocking import TILE_SETTING
from askalike.plans import similarity
from askalike.runtime.scratch import shared_folder
from tests.support.tables import assert_same_rows, write_dataset


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write short texts with a vocabulary small enough to produce large blocks and many tied cosine scores.

    A third of the texts are near-duplicates, each with one unique token.
    """
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(14)]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 15), k=rng.randint(1, 6)))
        for _ in range(600)
    ]
    texts[::3] = [
        f"{rng.choice(texts[:3])} {' '.join(vocabulary[: n % 2 * 9])} serial{n}"
        for n in range(200)
    ]
    pairs = [
        (n, 2 * n, 2 * n + 1, texts[2 * n], texts[2 * n + 1], 0) for n in range(300)
    ]
    new_questions = [(550 + n, rng.choice(texts) + " w3", None) for n in range(200)]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        question_pairs=pairs,
        new_questions=new_questions,
    )


def test_rejects_zero_similarity_threshold(spark):
    vectors_df = spark.range(2).selectExpr(
        "id", "id AS members", "array(id) AS term_ids", "array(1D) AS weights"
    )
    with pytest.raises(ValueError, match="threshold"):
        blocking.matches_within(vectors_df, 0)


@pytest.fixture(params=["awkward_data", "small_data"])
def folder(request):
    return request.getfixturevalue(request.param)


# Text pairs where the rare terms before the first shared term account for much of one vector's norm.
INDEXING_EDGE_CASES = {
    "one word more": lambda n: (f"a{n} b{n} c{n}", f"a{n} b{n} c{n} x{n}"),
    "two words more": lambda n: (f"a{n} b{n}", f"a{n} b{n} x{n} y{n}"),
    "just over the threshold": lambda n: (f"a{n} b{n}", f"a{n} b{n} x{n // 2}"),
}


@pytest.fixture(params=["awkward_data", "medium_data", *INDEXING_EDGE_CASES])
def searched(request, tmp_path):
    if request.param not in INDEXING_EDGE_CASES:
        return request.getfixturevalue(request.param)
    pairs = [
        (n, 2 * n, 2 * n + 1, *INDEXING_EDGE_CASES[request.param](n), 1)
        for n in range(600)
    ]
    return write_dataset(tmp_path, question_pairs=pairs)


@pytest.fixture(scope="module")
def one_dense_cluster(tmp_path_factory):
    """Write texts that share the same six terms at varying frequencies, so no term can be used to split a block."""
    rng = random.Random(6)
    texts = [
        " ".join(f"w{term_id} " * rng.randint(1, 9) for term_id in range(6))
        for _ in range(600)
    ]
    pairs = [
        (n, 2 * n, 2 * n + 1, texts[2 * n], texts[2 * n + 1], 0) for n in range(300)
    ]
    return write_dataset(tmp_path_factory.mktemp("dense"), question_pairs=pairs)


def test_sample_matches_are_exact_with_or_without_broadcast(spark, either_size):
    angles = [i / 20 for i in range(30)]
    rows = [
        (n, n, [1, 2], [math.cos(angle), math.sin(angle)])
        for n, angle in enumerate(angles)
    ] + [(30, 30, [], [])]
    vectors_df = spark.createDataFrame(
        rows, "id bigint, members bigint, term_ids array<bigint>, weights array<double>"
    )
    similarities = [
        (a, b, math.cos(angles[a] - angles[b]))
        for a in range(0, 30, 10)
        for b in range(30)
    ]
    matches_df = blocking.matches_of_sample(
        vectors_df.filter("id % 10 = 0"), vectors_df, 0.9, top=30
    )
    assert_same_rows(matches_df, [match for match in similarities if match[2] >= 0.9])


def test_sample_matching_prunes_only_vectors_with_insufficient_norm(spark):
    rows = [(n, n, [1], [(7 * n % 40 + 1) / 40]) for n in range(40)]
    vectors_df = spark.createDataFrame(
        rows, "id bigint, members bigint, term_ids array<bigint>, weights array<double>"
    )
    similarities = [(a[0], b[0], a[3][0] * b[3][0]) for a in rows for b in rows]
    matches_df = blocking.matches_of_sample(vectors_df, vectors_df, 0.5, top=40)
    assert_same_rows(
        matches_df, [match for match in similarities if round(match[2], 9) >= 0.5]
    )


def test_approx_top_k_is_empty_without_questions_or_neighbours(
    spark, empty_data, tmp_path
):
    unrelated_data = write_dataset(
        tmp_path, question_pairs=[(1, 1, 2, "one thing", "quite another", 0)]
    )
    assert [
        similarity.cosine_top_k_approx(spark, data_dir).count()
        for data_dir in (empty_data, unrelated_data)
    ] == [0, 0]


def test_recall_report_retains_only_vector_and_count_scratch_tables(
    spark, crowded_data
):
    scratch_root = Path(shared_folder(spark))
    initial_dirs = set(scratch_root.glob("*/scratch-*"))
    assert similarity.neighbour_recall(spark, crowded_data).count()
    assert len(set(scratch_root.glob("*/scratch-*")) - initial_dirs) == 3
