import pytest

from askalike.operators.features import FEATURES
from askalike.plans import features, reports
from askalike.sources.store import Output
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    run_spec_query,
    write_dataset,
)


def test_pair_features_and_stored_columns_match_reference(
    spark, awkward_data, either_size, tmp_path
):
    expected = brute_force.feature_table(awkward_data).drop(columns="is_complete")
    assert_same_rows(
        features.pair_features(spark, awkward_data, tmp_path), expected, 1e-7
    )
    stored_df = Output(spark, tmp_path).table("pair_features").read()
    for job_name in (
        "normalize_text",
        "remove_stopwords",
        "synonym_expansion",
        "sentiment_counts",
        "length_features",
    ):
        assert_matches_spec(
            stored_df.select(run_spec_query(awkward_data, job_name).column_names),
            awkward_data,
            job_name,
        )


def test_incomplete_pairs_are_dropped(spark, small_data):
    expected = (
        brute_force.feature_table(small_data)
        .query("is_complete")
        .drop(columns="is_complete")
    )
    assert_same_rows(features.features_complete(spark, small_data), expected, 1e-7)


def test_scaled_features_match_brute_force(spark, awkward_data):
    assert_same_rows(
        features.features_scaled(spark, awkward_data),
        brute_force.compute_scaled_features(awkward_data),
        1e-7,
    )


def test_feature_label_report_matches_brute_force(spark, small_data):
    scaled_features = brute_force.compute_scaled_features(small_data)
    labels = scaled_features.is_duplicate
    expected = [
        (
            name,
            values[labels == 1].mean(),
            values[labels == 0].mean(),
            values.corr(labels),
            auc,
        )
        for name, values in scaled_features[list(FEATURES)].items()
        for _, auc, _ in [brute_force.compute_metrics(labels, values.round(6))]
    ]
    assert_same_rows(reports.feature_label_report(spark, small_data), expected, 1e-7)


def test_incoming_pair_features_match_identical_labelled_pairs(spark, awkward_data):
    rows_by_id = {
        row[0]: row
        for row in collect_rows(features.incoming_pair_features(spark, awkward_data))
    }
    oov_features = dict(zip(FEATURES, rows_by_id.pop(5000)[1:]))
    assert (oov_features["cos_similarity"], oov_features["num_syn_words"]) == (0, 1)
    labelled_features = brute_force.feature_table(awkward_data).drop(
        columns="is_duplicate"
    )
    incoming_ids = [row[0] for row in make_edge_case_tables()["incoming_pairs"]]
    assert_same_rows(
        rows_by_id.values(),
        labelled_features[labelled_features.id.isin(incoming_ids)],
        1e-7,
    )


def test_corrected_features_match_brute_force(spark, awkward_data):
    expected = brute_force.compute_corrected_features(awkward_data)
    assert_same_rows(
        features.pair_features_corrected(spark, awkward_data), expected, 1e-7
    )


def test_corrected_features_fix_known_bugs(spark, tmp_path):
    texts = [
        ("car", "Auto auto"),
        ("film", "movie"),
        ("good, I think not", "it isn't good"),
    ]
    texts += [(None, "the cat"), ("the", "it"), ("What is the car", "car")]
    pairs = [(pair_id, 1, 2, *questions, 0) for pair_id, questions in enumerate(texts)]
    data_dir = write_dataset(
        tmp_path, **make_edge_case_tables() | {"question_pairs": pairs}
    )
    rows = features.pair_features_corrected(spark, data_dir).orderBy("id").collect()
    assert [rows[0].num_syn_words, rows[1].num_syn_words, rows[2].num_pos_diff] == [
        1,
        1,
        1,
    ]
    assert (rows[3].char_length_ratio, rows[3].lev_dist, rows[3].euclidean_dis) == (
        0,
        3,
        pytest.approx(1),
    )
    assert (rows[4].braycurtis_dis, rows[4].wmd) == (None, float("inf"))
    assert (rows[5].lev_dist, rows[5].cos_similarity) == (0, pytest.approx(1))
