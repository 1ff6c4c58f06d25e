import math

import numpy as np
import pytest

from askalike.kernels.transport import estimated_cost, least_cost
from askalike.operators.lookup import BROADCAST_SETTING
from askalike.operators.wmd import WordSpace
from askalike.plans import features
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "m, n, problems", [(1, 1, 3), (1, 5, 10), (4, 4, 60), (7, 5, 40), (70, 64, 1)]
)
def test_transport_is_optimal_even_with_tied_costs_and_masses(m, n, problems):
    rng = np.random.default_rng(m)
    a = rng.integers(1, 3, (problems, m))
    b = rng.integers(1, 3, (problems, n))
    supply = a * b.sum(axis=1, keepdims=True)
    demand = b * a.sum(axis=1, keepdims=True)
    cost = 2 * rng.random((problems, m, n))
    cost[1::2] = cost[1::2].round()
    expected = [
        brute_force.compute_transport_cost(*problem) / problem[0].sum()
        for problem in zip(supply, demand, cost)
    ]
    assert least_cost(supply, demand, cost) == pytest.approx(expected, abs=1e-9)
    assert estimated_cost(supply, demand, cost, 0.01) == pytest.approx(
        expected, abs=0.01
    )


def test_known_distances(spark):
    vectors = [
        ("cat", [3.0, 0.0]),
        ("dog", [0.0, 2.0]),
        ("kitten", [4.0, 3.0]),
        ("void", [0.0, 0.0]),
    ]
    cases = [
        ("cat", "dog", math.sqrt(2)),
        ("cat", "kitten", math.sqrt(0.4)),
        ("cat dog", "cat", math.sqrt(2) / 2),
        ("cat cat dog", "cat dog dog", math.sqrt(2) / 3),
        ("cat zzz void", "cat cat", 0.0),
        ("zzz void Cat", "cat", math.inf),
        ("", "", math.inf),
    ]
    pairs_df = spark.createDataFrame(
        [(pair_id, *case[:2]) for pair_id, case in enumerate(cases)],
        ["id", "stripped1", "stripped2"],
    )
    word_space = WordSpace(
        spark.createDataFrame(vectors, "word string, vector array<float>")
    )
    assert_same_rows(word_space.with_distance(pairs_df).drop("id"), cases)


@pytest.mark.parametrize("vectors_that_fit", [0, 10, 31, 1000])
def test_distances_are_exact_regardless_of_broadcast_limit(
    spark, awkward_data, settings, vectors_that_fit
):
    settings({BROADCAST_SETTING: str(vectors_that_fit * 6 * 4)})
    expected = brute_force.feature_table(awkward_data)[["id", "wmd"]]
    assert_same_rows(features.word_movers_distance(spark, awkward_data), expected, 1e-7)


def test_subsequent_calls_reuse_first_broadcast(spark, settings, monkeypatch):
    settings({BROADCAST_SETTING: "16"})
    vectors = [("cat", [3.0, 0.0]), ("dog", [0.0, 2.0]), ("kitten", [4.0, 3.0])]
    word_space = WordSpace(
        spark.createDataFrame(vectors, "word string, vector array<float>")
    )
    for other_word, expected in (("dog", math.sqrt(2)), ("kitten", math.sqrt(0.4))):
        pairs_df = spark.createDataFrame(
            [(0, "cat", other_word)], ["id", "stripped1", "stripped2"]
        )
        assert word_space.with_distance(pairs_df).first().wmd == pytest.approx(expected)
        monkeypatch.setattr(word_space, "_broadcast", None)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_approximation_is_within_tolerance_and_lower_bound_holds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_df = brute_force.feature_table(data_dir)[["id", "wmd"]]
    estimates = dict(collect_rows(features.wmd_approx(spark, data_dir)))
    assert estimates == pytest.approx(dict(collect_rows(exact_df)), abs=0.01)
    comparison_df = (
        features.wmd_lower_bound(spark, data_dir).toPandas().merge(exact_df, on="id")
    )
    assert (comparison_df.lower_bound <= comparison_df.wmd + 1e-9).all()
