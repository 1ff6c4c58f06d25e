import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from askalike.operators import metrics
from askalike.operators.boosting import Boosting, TrainingSet
from askalike.operators.features import FEATURE_FAMILIES, FEATURES
from askalike.operators.scaling import Scaler
from askalike.plans import classifier
from askalike.plans.features import features_scaled, incoming_pair_features
from askalike.runtime.parallel import concurrently
from askalike.sources.store import Output
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import assert_same_rows, collect_rows, write_dataset


@pytest.fixture(scope="module")
def trained(spark, medium_data):
    """Run the shared jobs once, concurrently, and return their results keyed by job name."""
    job_kwargs = {
        classifier.classifier_train_only_fit: {"data_dir": medium_data},
        classifier.score_incoming_pairs: {"data_dir": medium_data},
        classifier.classify_candidate_pairs: {"data_dir": medium_data},
        incoming_pair_features: {"data_dir": medium_data},
        classifier.classifier_grid_search: {"data_dir": medium_data},
        classifier.feature_ablation: {"data_dir": medium_data},
        features_scaled: {"data_dir": medium_data},
    }
    results = concurrently(
        spark, *(partial(job, spark, **kwargs) for job, kwargs in job_kwargs.items())
    )
    return {job.__name__: result.toPandas() for job, result in zip(job_kwargs, results)}


def compute_baseline_log_loss(labels):
    return brute_force.compute_metrics(labels, np.full(len(labels), labels.mean()))[2]


def generate_random_features(spark, size, **overrides):
    feature_exprs = {
        name: f"pmod(xxhash64(id, '{name}'), 1000) / 1000" for name in FEATURES
    } | overrides
    df = spark.range(size).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    return df.selectExpr("*", "int(cos_similarity + lev_dist > 1) AS is_duplicate")


def generate_noisy_features(spark, size, **overrides):
    noisy_label_expr = (
        "int(cos_similarity + lev_dist + pmod(xxhash64(id, 1), 1000) / 1000 > 1.5)"
    )
    return generate_random_features(spark, size, **overrides).withColumn(
        "is_duplicate", F.expr(noisy_label_expr)
    )


def test_roc_auc_counts_ties_as_half(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.2)], "is_duplicate int, probability double"
    )
    assert_same_rows(
        metrics.classification_metrics(scored_df), [(4, 0.75, 0.875, 0.438905)], 1e-6
    )
    assert (
        metrics.classification_metrics(scored_df.where("is_duplicate = 1"))
        .first()
        .roc_auc
        is None
    )


def test_scaling_caps_infinity_and_zeroes_constant_features(spark):
    df = generate_random_features(
        spark, 4, wmd="array(0.2D, 0.8, 1.5, double('Infinity'))[id]", lev_dist="7"
    )
    scaled = Scaler.fit(df).transform(df).orderBy("id").toPandas()
    assert scaled.wmd.tolist() == pytest.approx([0, 0.505498, 1.095246, 1], abs=1e-6)
    assert scaled.lev_dist.tolist() == [0, 0, 0, 0]
    assert Scaler.fit(df, wmd_cap=None).bounds["wmd"] == (0.2, 1.5)


@pytest.mark.parametrize("flaw", ["NULL", "'NaN'", "'Infinity'"])
def test_training_set_rejects_null_and_non_finite_values(spark, flaw):
    with pytest.raises(ValueError, match="1 training rows"):
        TrainingSet(
            generate_random_features(spark, 5, wmd=f"if(id = 3, double({flaw}), 0)")
        )


def test_model_is_independent_of_partitioning(spark):
    df = generate_random_features(spark, 400)
    first, second = (
        TrainingSet(train_df).fit(Boosting(rounds=3))
        for train_df in (df, df.repartition(7))
    )
    assert_same_rows(first.predict(df), second.predict(df), 0)


def test_trains_all_rounds_on_single_row(spark):
    assert (
        TrainingSet(generate_random_features(spark, 1)).fit(Boosting(rounds=16)).n_trees
        == 16
    )


def test_fit_applies_hyperparameters(spark):
    df = generate_random_features(spark, 400)
    training = TrainingSet(df)
    for constraint in ({"min_child_weight": 75}, {"min_gain": 400}):
        assert (
            training.fit(Boosting(rounds=1, **constraint)).to_table(spark).count() == 1
        )
    weighted_model = training.fit(
        Boosting(rounds=1, learning_rate=1, min_gain=1e6, positive_weight=50)
    )
    assert weighted_model.predict(df).first().probability > 0.8


def test_job_beats_baseline_and_report_matches_output_tables(
    spark, medium_data, tmp_path
):
    report = classifier.duplicate_classifier_job(spark, medium_data, tmp_path).first()
    output = Output(spark, tmp_path)
    features = output.table("pair_features").read().toPandas()
    predictions = output.table("test_predictions").read().toPandas()
    complete = features[features.is_complete]
    test = predictions.merge(features)
    positive_rate = complete[~complete.id.isin(test.id)].is_duplicate.mean()

    assert report[:4] == (
        len(features),
        len(complete),
        len(complete) * 4 // 5,
        len(test),
    )
    assert report[4:7] == pytest.approx(
        brute_force.compute_metrics(test.is_duplicate, test.probability)
    )
    *_, baseline_loss = brute_force.compute_metrics(
        test.is_duplicate, np.full(len(test), positive_rate)
    )
    assert report.baseline_log_loss == pytest.approx(baseline_loss)
    assert report.log_loss < 0.75 * report.baseline_log_loss
    assert (
        report.roc_auc
        > brute_force.compute_metrics(test.is_duplicate, test.cos_similarity)[1]
    )
    assert (test.prediction == (test.probability > 0.5)).all()

    feature_dirs = output.table("pair_features").folders()
    assert_same_rows(
        classifier.duplicate_predictions(spark, medium_data, tmp_path), predictions
    )
    assert output.table("pair_features").folders() == feature_dirs


def test_similar_incoming_pairs_score_higher_than_unrelated_pairs(trained):
    scores = trained["score_incoming_pairs"]
    joined = scores.merge(
        trained["incoming_pair_features"], on=["test_id", "is_complete"]
    )
    similar = joined[joined.cos_similarity >= 0.8]
    unrelated = joined[joined.cos_similarity <= 0.2]
    assert (
        len(joined) == len(scores)
        and similar.probability.mean() - unrelated.probability.mean() >= 0.3
    )


def test_train_only_fit_has_no_test_set_leakage(spark, awkward_data, tmp_path):
    tables = make_edge_case_tables()
    *other_pairs, last_pair = sorted(tables["question_pairs"])
    modified_pairs = [
        *other_pairs,
        (*last_pair[:3], "car " * 300, "chess unheard", 1 - last_pair[5]),
    ]
    before, after = (
        sorted(
            collect_rows(
                classifier.classifier_train_only_fit(spark, data_dir, rounds=3)
            )
        )
        for data_dir in (
            awkward_data,
            write_dataset(tmp_path, **tables | {"question_pairs": modified_pairs}),
        )
    )
    assert len(before) == math.ceil(len(modified_pairs) / 10)
    assert_same_rows(after[:-1], before[:-1])


def test_grid_search_marks_lowest_loss_as_best(trained):
    grid = trained["classifier_grid_search"]
    assert sorted(zip(grid.max_depth, grid.learning_rate)) == [
        (3, 0.01),
        (3, 0.1),
        (5, 0.01),
        (5, 0.1),
    ]
    assert (
        grid.n_pairs == len(trained["features_scaled"])
    ).all() and grid.n_pairs.min() >= 1000
    assert grid[grid.is_best].mean_log_loss.tolist() == [grid.mean_log_loss.min()]
    assert grid.mean_log_loss.min() < compute_baseline_log_loss(
        trained["features_scaled"].is_duplicate
    )


def test_ablation_excludes_each_feature_family_once(trained):
    ablation = trained["feature_ablation"].set_index("left_out")
    assert sorted(
        name for family in FEATURE_FAMILIES.values() for name in family
    ) == sorted(FEATURES)
    assert ablation.n_features.to_dict() == {
        "none": 12,
        **{name: 12 - len(family) for name, family in FEATURE_FAMILIES.items()},
    }
    assert ablation.log_loss_increase.tolist() == pytest.approx(
        (ablation.log_loss - ablation.log_loss["none"]).tolist()
    )
    assert ablation.n_test.nunique() == 1 and ablation.log_loss_increase["tfidf"] != 0
    assert ablation.log_loss.max() < compute_baseline_log_loss(
        trained["features_scaled"].is_duplicate
    )


def test_ablated_models_differ_only_in_features(spark, awkward_data, monkeypatch):
    models, original_fit = {}, TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda training, params: models.setdefault(
            params, original_fit(training, params)
        ),
    )
    classifier.feature_ablation(spark, awkward_data)
    assert [model.n_trees for model in models.values()] == [Boosting.rounds] * 7
    for params, model in models.items():
        assert params == Boosting(features=params.features)
        assert {
            name for name, importance in model.importances().items() if importance
        } <= set(params.features)
