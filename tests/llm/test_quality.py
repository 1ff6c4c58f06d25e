import random
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from askalike.llm import queries
from askalike.llm.documents import ROW_KEY_SQL
from askalike.llm.kernels import ranker
from askalike.llm.kernels.ranker import fit_pairwise_ranker, sample_preference_pairs
from askalike.llm.quality import score_quality
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled():
    """Return labelled synthetic documents, with every fourth text deliberately corrupted."""
    rng = random.Random(10)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: (text[:9] + " ") * 40,
    ]
    texts = [generate_text(rng, rng.randint(20, 90)) for _ in range(400)]
    return [
        (100 + n, text if n % 4 else corruptions[n % 3](text), int(n % 4 > 0))
        for n, text in enumerate(texts)
    ]


def scores(spark, rows, labels, **kwargs):
    documents_df = create_test_df(spark, [row[:2] for row in rows])
    labels = create_test_df(spark, [(row[0], row[-1]) for row in labels], LABELS_SCHEMA)
    return score_quality(documents_df, labels, **kwargs).collect()


def test_ranker_recovers_latent_scores_from_noisy_preferences():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 2))
    true_scores, (a, b) = features @ [1.5, -0.5], rng.integers(300, size=(2, 40_000))
    a_wins = rng.random(len(a)) < 1 / (1 + np.exp(true_scores[b] - true_scores[a]))
    fitted_scores = fit_pairwise_ranker(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a), 1e-6
    ).merits(features)
    assert np.std(fitted_scores - true_scores) < 0.08


def test_every_pair_prefers_the_higher_grade():
    grades = np.array([1, 0, 2, 1, 1, 0])
    winners, losers = sample_preference_pairs(grades, 5)
    assert len(winners) == 30 and (grades[winners] > grades[losers]).all()


def test_unlabelled_and_edge_case_rows_are_scored_by_text_only(spark, labelled):
    labels = [*labelled[:200], labelled[0], (None, 0), (399, None), (9999, 0)]
    scored_rows = scores(
        spark, labelled + make_edge_case_rows(), labels, max_labelled_rows=150
    )
    assert sort_rows((row.doc_id,) for row in scored_rows) == sort_rows(
        row[:1] for row in labelled + make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(
        rows_by_id[doc_id].predicted == quality for doc_id, _, quality in labelled[200:]
    )
    assert (
        rows_by_id[1].score == rows_by_id[2].score
        and rows_by_id[4].score == rows_by_id[13].score
    )


def test_rejects_documents_below_given_quantile(spark, labelled):
    scored_rows = scores(spark, labelled, labelled[:100], quantile=0.6)
    assert np.mean([row.predicted for row in scored_rows]) == pytest.approx(
        0.4, abs=0.03
    )


@pytest.mark.parametrize("labels, verdict", [([], 1), ([(4, 1)], 1), ([(4, 0)], 0)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    assert {row.predicted for row in scores(spark, make_edge_case_rows(), labels)} == {
        verdict
    }


def test_empty_input_returns_no_rows(spark):
    assert scores(spark, [], [(1, 1), (2, 0)]) == []


def plain_features(text):
    text_bytes = text.encode()
    tokens = [word.encode() for word in words(text)]
    class_counts = [
        sum(map(text_bytes.count, chars.encode()))
        for chars in ranker._CHARACTER_CLASSES.values()
    ]
    n_ascii = len(text.encode("ascii", "ignore"))
    token_lengths = np.array([len(word) for word in tokens])
    token_stats = (
        token_lengths.sum(),
        (token_lengths <= 3).sum(),
        (token_lengths > 20).sum(),
        sum(a == b for a, b in pairwise(tokens)),
        len(set(tokens)),
    )
    trigrams = [
        tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    return [
        *(
            count / max(1, len(text_bytes))
            for count in [
                *class_counts,
                n_ascii - sum(class_counts),
                len(text_bytes) - n_ascii,
            ]
        ),
        np.log1p(len(tokens)),
        *(total / max(1, len(tokens)) for total in token_stats),
        len(set(trigrams)) / max(1, len(trigrams)),
    ]


def test_report_matches_reference_ranking_thresholded_at_its_quantile(
    spark, medium_data
):
    keyed_df = queries.read_table(spark, medium_data, "documents").selectExpr(
        "doc_id", "text", ROW_KEY_SQL
    )
    joined_df = keyed_df.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id", "left"
    )
    joined_df = joined_df.join(
        queries.quality_scores(spark, medium_data), "doc_id"
    ).selectExpr("*", "xxhash64(row_key) AS lot")
    scored_pdf = joined_df.toPandas().sort_values("lot")
    assert scored_pdf.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    features = np.array(list(map(plain_features, scored_pdf.text)), np.float32)
    train_mask = ~scored_pdf.held_out & scored_pdf.quality.notna()
    raw_scores = fit_pairwise_ranker(
        features[train_mask],
        *sample_preference_pairs(scored_pdf.quality[train_mask].to_numpy(), 4),
        1e-3,
    ).merits(features)

    (quantile,) = scored_pdf["quantile"].unique()
    assert (
        scored_pdf.predicted
        == (raw_scores >= np.sort(raw_scores)[round(quantile * len(scored_pdf))])
    ).all()
    min_errors = min(
        ((raw_scores >= threshold) != scored_pdf.quality)[train_mask].sum()
        for threshold in raw_scores
    )
    assert (scored_pdf.predicted != scored_pdf.quality)[train_mask].sum() == min_errors
    assert np.ptp(np.log(scored_pdf.score / (1 - scored_pdf.score)) - raw_scores) < 1e-3


def test_held_out_accuracy_on_stored_labels(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data).join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    accuracy_by_label = (
        scored_df.where("held_out")
        .toPandas()
        .eval("right = predicted == quality")
        .groupby("quality")
        .right.mean()
    )
    assert len(accuracy_by_label) == 2 and accuracy_by_label.min() >= 0.95
