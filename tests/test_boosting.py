"""Test that boosted trees match reference calculations and are unaffected by partitioning or restarts."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from askalike.operators.boosting import (
    TASK_PAIRS_SETTING,
    Booster,
    Boosting,
    TrainingSet,
)
from askalike.operators.early_stopping import EarlyStoppingRule, fit_with_early_stopping
from askalike.operators.features import FEATURES
from askalike.plans.classifier import boosted_tree_model, scaled_split
from askalike.sources.store import Output, Table
from tests.support import brute_force
from tests.support.tables import assert_same_rows
from tests.test_classifier import generate_noisy_features, generate_random_features

NO_SUBSAMPLING = {"row_sample": 1.0, "feature_sample": 1.0}


def soft_threshold(gradient):
    return np.sign(gradient) * np.maximum(np.abs(gradient) - 0.05, 0)


def compute_reference_margins(nodes: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
    values = {name: pairs[name].to_numpy() for name in FEATURES}
    margins = np.zeros(len(pairs))
    node_masks = {}
    for node in nodes.sort_values(["round_no", "node_no"]).itertuples():
        mask = (
            node_masks[node.node_no] if node.node_no > 1 else np.ones(len(pairs), bool)
        )
        if node.feature is None:
            margins[mask] += node.leaf_value
        else:
            goes_left = values[node.feature] < node.threshold
            node_masks[2 * node.node_no], node_masks[2 * node.node_no + 1] = (
                mask & goes_left,
                mask & ~goes_left,
            )
    return margins


@pytest.fixture(scope="module")
def rows(spark):
    return generate_noisy_features(spark, 600)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows)


@pytest.mark.parametrize(
    "penalty, left, right",
    [(0, -1.5 / 2.25, 2.5 / 2.25), (1, -0.5 / 2.25, 1.5 / 2.25), (2, 0, 0.5 / 2.25)],
)
def test_leaf_value_is_l1_regularized_newton_step(spark, penalty, left, right):
    """With 1 of 5 positives in the left leaf and 5 of 5 in the right, G is 1.5 and -2.5, and H is 1.25 in both."""
    pairs = generate_random_features(
        spark, 10, **dict.fromkeys(FEATURES, "0") | {"wmd": "id DIV 5"}
    ).drop("is_duplicate")
    training = TrainingSet(pairs.selectExpr("*", "int(id >= 4) AS is_duplicate"))
    model = training.fit(Boosting(1, 1.0, l1_penalty=penalty, **NO_SUBSAMPLING))
    expected = [(1, 1, "wmd", 0.5, 10, -1.0, 2.5, None)]
    expected += [
        (1, 2, None, None, 5, 1.5, 1.25, float(left)),
        (1, 3, None, None, 5, -2.5, 1.25, right),
    ]
    assert_same_rows(model.to_table(spark).drop("gain"), expected)
    assert (
        training.fit(Boosting(1, min_child_weight=1.26, **NO_SUBSAMPLING))
        .to_table(spark)
        .count()
        == 1
    )


def test_every_node_selects_max_gain_split(spark):
    discrete_df = generate_noisy_features(
        spark,
        200,
        **{name: f"pmod(xxhash64(id, '{name}'), 12) / 8 - 0.2" for name in FEATURES},
    )
    nodes = (
        TrainingSet(discrete_df)
        .fit(Boosting(6, 0.5, **NO_SUBSAMPLING))
        .to_table(spark)
        .toPandas()
    )
    pairs = discrete_df.toPandas()
    for round_no, tree in nodes.groupby("round_no"):
        probability = 1 / (
            1
            + np.exp(
                -compute_reference_margins(nodes[nodes.round_no < round_no], pairs)
            )
        )
        gradient, hessian = probability - pairs.is_duplicate.to_numpy(), probability * (
            1 - probability
        )
        node_masks = {1: np.ones(len(pairs), bool)}

        def score_node(mask):
            return soft_threshold(gradient[mask].sum()) ** 2 / (hessian[mask].sum() + 1)

        def compute_gain(mask, goes_left):
            children = mask & goes_left, mask & ~goes_left
            return (
                sum(map(score_node, children)) - score_node(mask)
                if min(hessian[child].sum() for child in children) >= 1
                else 0
            )

        for node in tree.sort_values("node_no").itertuples():
            mask = node_masks[node.node_no]
            expected_stats = mask.sum(), gradient[mask].sum(), hessian[mask].sum()
            assert (node.n_pairs, node.gradient, node.curvature) == pytest.approx(
                expected_stats, abs=1e-7
            )
            best_gain = max(
                compute_gain(mask, pairs[name].to_numpy() < value)
                for name in FEATURES
                for value in pairs[name].unique()
            )
            if node.feature is None:
                assert node.node_no >= 8 or best_gain < 1e-7
            else:
                goes_left = pairs[node.feature].to_numpy() < node.threshold
                assert (
                    compute_gain(mask, goes_left)
                    == pytest.approx(best_gain)
                    == node.gain
                )
                node_masks[2 * node.node_no], node_masks[2 * node.node_no + 1] = (
                    mask & goes_left,
                    mask & ~goes_left,
                )


def test_distributed_early_stopping_trains_no_extra_trees(rows, training, settings):
    params = Boosting(60, 0.8, max_depth=1)
    rule = EarlyStoppingRule(patience=2, min_improvement=0.05)
    single_task = fit_with_early_stopping(training, rows, params, rule)
    settings({TASK_PAIRS_SETTING: "0"})
    distributed = fit_with_early_stopping(training, rows, params, rule)
    assert (
        1 + rule.patience
        < distributed.grown.n_trees
        == distributed.best_round + rule.patience
        < single_task.grown.n_trees
    )
    assert distributed.best.trees.tobytes() == single_task.best.trees.tobytes()
    assert np.allclose(distributed.validation_losses, single_task.validation_losses)


@pytest.mark.parametrize(
    "setting",
    [{"max_depth": 0}, {"l2_penalty": 0}, {"l1_penalty": -1}, {"row_sample": 0}],
)
def test_rejects_invalid_hyperparameters(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Boosting(**setting)


def test_job_writes_all_rounds_and_scores_test_set(spark, medium_data, tmp_path):
    nodes = boosted_tree_model(spark, medium_data, tmp_path).toPandas()
    output = Output(spark, tmp_path)
    split, _ = scaled_split(output.table("pair_features").read())
    roots = nodes[nodes.node_no == 1]
    leaves = nodes[nodes.feature.isna()]
    children = nodes[nodes.node_no > 1]
    assert sorted(roots.round_no) == list(range(1, 5001)) and nodes.node_no.max() == 15
    assert (roots.n_pairs / split.n_train).between(
        0.75, 0.85
    ).all() and roots.n_pairs.nunique() > 50
    assert (
        nodes.groupby("round_no").feature.nunique().max() <= 8
        and nodes.feature.nunique() == 12
    )
    assert np.allclose(
        leaves.leaf_value,
        -0.01 * soft_threshold(leaves.gradient) / (leaves.curvature + 1),
        atol=1e-15,
    )
    assert (
        nodes.leaf_value.isna() == nodes.threshold.notna()
    ).all() and children.curvature.min() >= 1
    stat_cols = ["n_pairs", "gradient", "curvature"]
    child_totals = children.groupby(["round_no", children.node_no // 2])[
        stat_cols
    ].sum()
    assert np.array_equal(
        child_totals,
        nodes.dropna(subset="feature").sort_values(["round_no", "node_no"])[stat_cols],
    )

    test = split.test.toPandas().merge(
        output.table("tree_predictions").read().toPandas()
    )
    assert np.allclose(
        test.probability,
        1 / (1 + np.exp(-compute_reference_margins(nodes, test))),
        atol=1e-6,
    )
    accuracy, auc, loss = brute_force.compute_metrics(
        test.is_duplicate, test.probability
    )
    assert_same_rows(
        output.table("tree_metrics").read(), [(split.n_test, accuracy, auc, loss)]
    )
    assert (
        auc
        > brute_force.compute_metrics(test.is_duplicate, test.cos_similarity)[1] - 0.02
    )
    baseline_probs = np.full(len(test), split.train.toPandas().is_duplicate.mean())
    assert loss < brute_force.compute_metrics(test.is_duplicate, baseline_probs)[2]


def test_resumed_job_does_not_retrain_checkpointed_trees(
    spark, awkward_data, tmp_path, monkeypatch
):
    params = {"rounds": 100, "rounds_per_write": 40}
    original_add = Table.add
    original_grow = Booster.grow
    batches = []

    def add_then_fail(table, rows):
        original_add(table, rows)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(
        Booster,
        "grow",
        lambda booster, count: batches.append(original_grow(booster, count))
        or batches[-1],
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Table, "add", add_then_fail)
        boosted_tree_model(spark, awkward_data, tmp_path, **params)
    resumed_df = boosted_tree_model(spark, awkward_data, tmp_path, **params)
    assert [batch.n_trees for batch in batches] == [40, 40, 20]

    split, _ = scaled_split(Output(spark, tmp_path).table("pair_features").read())
    assert_same_rows(
        resumed_df,
        TrainingSet(split.train).fit(Boosting(100, 0.01)).to_table(spark).drop("gain"),
        0,
    )
    retrained_df = boosted_tree_model(
        spark, awkward_data, tmp_path, rounds=2, max_depth=1
    )
    assert retrained_df.count() == 6


def test_empty_training_set_produces_no_trees(spark, empty_data):
    assert boosted_tree_model(spark, empty_data).count() == 0
