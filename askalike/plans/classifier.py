"""Jobs that train, evaluate and apply the duplicate classifier.

Extra keyword arguments, such as ``rounds`` and ``learning_rate``, are passed to ``operators.boosting.Boosting``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from askalike.operators import metrics, splits
from askalike.operators.boosting import Booster, Boosting, TrainingSet
from askalike.operators.catalogue import join_pair_sides, labelled_links, questions
from askalike.operators.classifier import Classifier, empty_trees
from askalike.operators.distances import side_vocabulary
from askalike.operators.features import (
    FEATURE_FAMILIES,
    FEATURES,
    LanguageResources,
    feature_table,
)
from askalike.operators.lookup import Lookup
from askalike.operators.reports import with_all_lines
from askalike.operators.scaling import Scaler
from askalike.operators.texts import stripped_texts
from askalike.operators.tfidf import Vocabulary
from askalike.plans import steps
from askalike.plans.model import DuplicateModel
from askalike.plans.similarity import cosine_join
from askalike.runtime.parallel import concurrently
from askalike.runtime.scratch import materialize
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output

__all__ = [
    "duplicate_predictions",
    "duplicate_classifier_job",
    "boosted_tree_model",
    "classifier_train_only_fit",
    "classifier_grid_search",
    "feature_ablation",
    "score_incoming_pairs",
    "classify_candidate_pairs",
]

SCORE_COLUMNS = ("is_complete", "probability", "prediction")

_PREDICTION_COLUMNS = ("id", "is_duplicate", "probability", "prediction")


def duplicate_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **boosting: Any
) -> DataFrame:
    """Train on 80% of the stored feature table, building it if absent, and predict the holdout pairs."""
    features = steps.stored_features(
        Dataset(spark, data_dir), Output(spark, output_dir)
    )
    return _predict_holdout(features, Boosting(**boosting))[0]


def duplicate_classifier_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **boosting: Any
) -> DataFrame:
    """Run the pipeline from raw pairs to holdout evaluation, writing the features, predictions and metrics.

    On restart, the job resumes from the feature table if it was fully written.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    data.check(*steps.FEATURE_INPUTS)
    features = steps.stored_features(data, output)
    predictions, training_set = _predict_holdout(features, Boosting(**boosting))
    written = output.table("test_predictions").replace(predictions)
    baseline = written.withColumn(
        "share", lit(training_set.duplicate_share).cast("double")
    ).filter("share IS NOT NULL")
    report = metrics.classification_metrics(written).selectExpr(
        f"{features.count()}L AS n_pairs",
        f"{training_set.size}L + n_pairs AS n_complete",
        f"{training_set.size}L AS n_train",
        "n_pairs AS n_test",
        "accuracy",
        "roc_auc",
        "log_loss",
    )
    baseline_log_loss = baseline.selectExpr(
        f"avg({metrics.log_loss('share')})"
    ).scalar()
    return output.table("test_metrics").replace(
        report.withColumn("baseline_log_loss", baseline_log_loss)
    )


def boosted_tree_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = 5000,
    learning_rate: float = 0.01,
    rounds_per_write: int = 500,
    **boosting: Any,
) -> DataFrame:
    """Train for the full boosting schedule with checkpointing, and publish the trees as a table.

    New trees are appended to ``trees`` every ``rounds_per_write`` rounds; see ``Classifier.to_table`` for the schema.
    When restarted with the same inputs and parameters (``rounds`` may be increased), the job resumes from those trees
    and produces the same model as an uninterrupted run. The 20% holdout set is scored with the stored trees, and the
    results are written to ``tree_predictions`` and ``tree_metrics``.
    """
    if rounds_per_write < 1:
        raise ValueError("rounds_per_write must be at least 1")
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    params = Boosting(rounds, learning_rate, **boosting)
    table = output.table("trees")
    split, _ = scaled_split(steps.stored_features(data, output))
    source = f"{data.stamp(*steps.FEATURE_INPUTS)};{replace(params, rounds=0)}"
    checkpoint = Classifier.from_table(
        table.read_or_build(lambda: Classifier(empty_trees()).to_table(spark), source)
    )
    with Booster(TrainingSet(split.train), params, checkpoint) as booster:
        while not booster.is_finished:
            first_round = booster.classifier.n_trees + 1
            table.add(booster.grow(rounds_per_write).to_table(spark, first_round))

    stored_trees = table.read().filter(f"round_no <= {rounds}")
    predictions = (
        Classifier.from_table(stored_trees)
        .predict(split.test)
        .select(*_PREDICTION_COLUMNS)
    )
    written = output.table("tree_predictions").replace(predictions)
    output.table("tree_metrics").replace(metrics.classification_metrics(written))
    return stored_trees.drop("gain")


def classifier_train_only_fit(
    spark: SparkSession, data_dir: str, **boosting: Any
) -> DataFrame:
    """Predict the tail split from corrected features, fitting term weights and scaling on the training split only."""
    data = Dataset(spark, data_dir)
    texts, language, split = concurrently(
        spark,
        lambda: materialize(steps.prepared_texts(data, corrected=True)),
        lambda: steps.load_language(data),
        lambda: splits.split_head_tail(data.pairs),
    )
    vocabulary = Vocabulary(
        side_vocabulary(
            texts.filter(split.in_train), split.n_train, data.stop_lists.extended
        )
    )
    features = feature_table(texts, vocabulary, language, corrected=True).select(
        *steps.LABELLED_FEATURES
    )
    features = materialize(features.fillna(1.0, "braycurtis_dis"))
    scaler = Scaler.fit(features.filter(split.in_train), wmd_cap=None)
    scaled = scaler.transform(features.withColumn("cosine", col("cos_similarity")))
    classifier = TrainingSet(scaled.filter(split.in_train)).fit(Boosting(**boosting))
    return classifier.predict(scaled.filter(~split.in_train)).selectExpr(
        "id", "is_duplicate", "cosine AS cos_similarity", "probability", "prediction"
    )


def classifier_grid_search(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.01, 0.1),
    folds: int = 3,
    rounds: int = Boosting.rounds,
) -> DataFrame:
    """Cross-validate tree depth and learning rate. Folds run concurrently; fits within a fold share data passes."""
    with_folds = splits.with_folds(
        steps.scaled_features(Dataset(spark, data_dir)), folds
    )
    grid = {
        Boosting(rounds, rate, depth): (
            f"{depth} AS max_depth",
            f"{rate}D AS learning_rate",
        )
        for depth, rate in product(depths, learning_rates)
    }

    def run_fold(fold: int) -> list[DataFrame]:
        models = TrainingSet(with_folds.filter(f"fold != {fold}")).fit_all(list(grid))
        return [
            model.predict(with_folds.filter(f"fold = {fold}")).selectExpr(
                *exprs, "fold", "is_duplicate", "probability"
            )
            for exprs, model in zip(grid.values(), models)
        ]

    trials = chain.from_iterable(
        concurrently(spark, *(partial(run_fold, fold) for fold in range(folds)))
    )
    param_columns = ["max_depth", "learning_rate"]
    fold_metrics = metrics.classification_metrics(
        reduce(DataFrame.union, trials), by=[*param_columns, "fold"]
    )
    mean_metrics = fold_metrics.groupBy(*param_columns).agg(
        expr("sum(n_pairs) AS n_pairs"),
        expr("avg(log_loss) AS mean_log_loss"),
        expr("avg(roc_auc) AS mean_roc_auc"),
    )
    is_best_expr = "row_number() OVER (ORDER BY mean_log_loss, max_depth, learning_rate) = 1 AS is_best"
    return (
        with_all_lines(mean_metrics, list(grid.values()))
        .fillna(0, "n_pairs")
        .selectExpr("*", is_best_expr)
    )


def feature_ablation(spark: SparkSession, data_dir: str, **boosting: Any) -> DataFrame:
    """Measure each feature family's contribution by training without it, holding everything else fixed."""
    split = splits.split_shuffled(steps.scaled_features(Dataset(spark, data_dir)))
    variants = {}
    for family, excluded in {"none": (), **FEATURE_FAMILIES}.items():
        cols = tuple(name for name in FEATURES if name not in excluded)
        variants[f"'{family}' AS left_out", f"{len(cols)} AS n_features"] = cols

    models = TrainingSet(split.train).fit_all(
        [Boosting(**boosting, features=cols) for cols in variants.values()]
    )
    trials = (
        model.predict(split.test).selectExpr(*exprs, "is_duplicate", "probability")
        for exprs, model in zip(variants, models)
    )
    report = metrics.classification_metrics(
        reduce(DataFrame.union, trials), by=["left_out", "n_features"]
    )
    return with_all_lines(report, list(variants)).selectExpr(
        "left_out",
        "n_features",
        "coalesce(n_pairs, 0) AS n_test",
        "log_loss",
        "roc_auc",
        "log_loss - max(if(left_out = 'none', log_loss, NULL)) OVER () AS log_loss_increase",
    )


def score_incoming_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **boosting: Any
) -> DataFrame:
    """Train on all labelled pairs, save the model, and write a CSV submission using the reloaded model."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    features, texts = concurrently(
        spark, lambda: steps.fit_features(data), lambda: steps.incoming_texts(data)
    )
    DuplicateModel.train(features, Boosting(**boosting)).save(
        spark, output.path("model")
    )
    scored = DuplicateModel.load(spark, output.path("model")).score(
        texts, features.language
    )
    scores = materialize(scored.selectExpr("id AS test_id", *SCORE_COLUMNS))
    output.csv("submission").replace(
        scores.selectExpr("test_id", "probability AS is_duplicate")
    )
    return scores


def classify_candidate_pairs(
    spark: SparkSession, data_dir: str, **boosting: Any
) -> DataFrame:
    """Find new duplicates by classifying the unlabelled candidate pairs from the cosine similarity join.

    Repeated questions produce many candidates with the same two texts, so each text pair is scored only once.
    Candidates are deduplicated by their text digests before the full texts are joined in.
    """
    data = Dataset(spark, data_dir)

    def find_candidates() -> tuple[DataFrame, DataFrame]:
        unlabelled = cosine_join(spark, data_dir).join(
            labelled_links(data.pairs), ["qid_a", "qid_b"], "left_anti"
        )
        lookup = Lookup(
            questions(data.pairs).selectExpr(
                "qid", "text", "unhex(md5(text)) AS digest"
            ),
            "qid",
        )
        digests = Lookup(lookup.table.drop("text"), "qid")
        pairs = materialize(
            join_pair_sides(
                materialize(unlabelled.toDF("qid1", "qid2", "cosine")),
                digests,
                "digest",
            )
        )
        min_qids = (F.min(qid).alias(qid) for qid in ("qid1", "qid2"))
        distinct = pairs.groupBy("digest1", "digest2").agg(
            expr("count(1) AS count"), *min_qids
        )
        texts = join_pair_sides(
            materialize(distinct.withColumn("id", monotonically_increasing_id())),
            lookup,
            "text",
        )
        texts = texts.withColumnsRenamed({"text1": "question1", "text2": "question2"})
        return pairs, materialize(stripped_texts(texts, data.stop_lists.basic))

    def train_model() -> tuple[DuplicateModel, LanguageResources]:
        features = steps.fit_features(data)
        return DuplicateModel.train(features, Boosting(**boosting)), features.language

    (candidates, texts), (model, language) = concurrently(
        spark, find_candidates, train_model
    )
    predictions = model.score(texts, language).select(
        "digest1", "digest2", "count", *SCORE_COLUMNS
    )
    scored = Lookup(predictions, ("digest1", "digest2"), uses="count").join(
        candidates, *SCORE_COLUMNS
    )
    return scored.selectExpr("qid1 AS qid_a", "qid2 AS qid_b", "cosine", *SCORE_COLUMNS)


def scaled_split(features: DataFrame) -> tuple[splits.Split, Scaler]:
    """Scale the complete rows of a feature table and return a random train/test split and the fitted scaler."""
    complete = steps.complete_rows(features)
    scaler = Scaler.fit(complete)
    return splits.split_shuffled(scaler.transform(complete)), scaler


def _predict_holdout(
    features: DataFrame, boosting: Boosting
) -> tuple[DataFrame, TrainingSet]:
    """Return predictions for a random 20% holdout of the complete pairs, along with the training set."""
    split, _ = scaled_split(features)
    training_set = TrainingSet(split.train)
    predictions = training_set.fit(boosting).predict(split.test)
    return predictions.select(*_PREDICTION_COLUMNS), training_set
