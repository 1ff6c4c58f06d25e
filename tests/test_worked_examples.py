"""Tests that compare job output with hand-calculated results."""

from math import log

import pytest

from askalike.jobs import JOBS
from tests.support.tables import assert_same_rows, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on pairs of ``qid1, qid2, question1, question2, is_duplicate``."""

    def run_job(job_name, pairs):
        pairs_with_ids = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
        return JOBS[job_name](
            spark, write_dataset(tmp_path / job_name, question_pairs=pairs_with_ids)
        )

    return run_job


def test_threshold_curve_groups_pairs_with_tied_scores(run):
    identical = (1, 2, "red fox", "red fox")
    unrelated = (3, 4, "red fox", "blue whale")
    curve_df = run(
        "threshold_curve",
        [
            (*identical, 1),
            (*identical, 1),
            (*identical, 0),
            (*unrelated, 1),
            (*unrelated, 0),
        ],
    )
    assert_same_rows(
        curve_df, [(1_000_000, 2, 1, 2 / 3, 2 / 3, 1 / 2), (0, 3, 2, 3 / 5, 1.0, 1.0)]
    )


def test_recall_drops_when_threshold_exceeds_duplicate_similarity(run):
    """Questions 1, 2 and 3 are identical. 4 and 5 have term counts (3, 1) and (1, 2) with equal IDF, so cosine similarity is 0.707."""
    pairs = [
        (1, 2, "aa bb", "aa bb", 1),
        (3, 2, "aa bb", "aa bb", 0),
        (4, 5, "cc cc cc dd", "cc dd dd", 1),
    ]
    expected = [(70, 4, 2, 1, 1, 1.0), (80, 3, 1, 1, 1, 0.5), (90, 3, 1, 1, 1, 0.5)]
    assert_same_rows(run("retrieval_recall", pairs), expected)
