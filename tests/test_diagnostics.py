import numpy as np
import pytest

from askalike.operators import early_stopping, metrics
from askalike.operators.boosting import Boosting, TrainingSet
from askalike.operators.early_stopping import EarlyStoppingRule, fit_with_early_stopping
from askalike.plans import steps
from askalike.plans.features import tfidf_vocabulary
from tests.support.tables import assert_same_rows
from tests.test_classifier import generate_noisy_features, generate_random_features


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("diagnostics"))


@pytest.mark.parametrize(
    "losses, best",
    [
        ([5, 4, 3], 3),
        ([5, 4.5, 4.5, 1], 1),
        ([5, 4.7, 4.4, 4.4, 4.4, 1], 3),
        ([5, 6, 4, 7], 3),
        ([5], 1),
    ],
)
def test_best_round_respects_min_improvement_and_patience(losses, best):
    assert EarlyStoppingRule(patience=2, min_improvement=0.5).best_round(losses) == best


def test_incremental_training_matches_single_fit_loss_curve(spark, monkeypatch):
    monkeypatch.setattr(early_stopping, "_ROUNDS_PER_CHECK", 3)
    features_df = generate_random_features(spark, 400)
    training_set = TrainingSet(features_df)
    params = Boosting(7, 0.1)
    result = fit_with_early_stopping(
        training_set, features_df, params, EarlyStoppingRule(2, 0)
    )
    assert result.validation_losses == pytest.approx(
        training_set.fit(params).losses_by_round(features_df)
    )


def test_validation_loss_determines_tree_count(spark):
    features_df = generate_noisy_features(spark, 12_000)
    training_set = TrainingSet(features_df.filter("id % 10 > 0"))
    validation_df = features_df.filter("id % 10 = 0")
    assert (
        10
        < fit_with_early_stopping(
            training_set,
            validation_df,
            Boosting(learning_rate=0.2),
            EarlyStoppingRule(),
        ).best.n_trees
        < 125
    )
    assert (
        fit_with_early_stopping(
            training_set, validation_df, Boosting(20, 0.05), EarlyStoppingRule(10, 0)
        ).best.n_trees
        == 20
    )


def test_leaf_sizes_are_computed_without_explode(spark, capsys):
    features_df = generate_noisy_features(spark, 300).repartition(3)
    model = TrainingSet(features_df).fit(Boosting(4, row_sample=1.0))
    leaves_df = (
        model.to_table(spark)
        .filter("feature IS NULL")
        .selectExpr("round_no - 1", "node_no", "n_pairs")
    )
    assert_same_rows(model.leaf_sizes(features_df), leaves_df.collect())
    model.leaf_sizes(features_df).explain()
    assert "explode" not in capsys.readouterr().out


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.0), (1, 0.25), (0, 0.75), (1, 1.0)],
        "is_duplicate int, probability double",
    )
    assert sorted(metrics.calibration(scored_df, 4).collect()) == [
        (1, 0.0, 0.25, 1, 0, 0.0, 0.0, 0.0),
        (2, 0.25, 0.5, 1, 1, 0.25, 1.0, -0.75),
        (3, 0.5, 0.75, 0, 0, None, None, None),
        (4, 0.75, 1.0, 2, 1, 0.875, 0.5, 0.375),
    ]
