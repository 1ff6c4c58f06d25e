"""Tests that jobs handle stop word lists of any size."""

import pytest

from askalike.jobs import JOBS
from tests.support.awkward import make_edge_case_tables
from tests.support.running import run_concurrently
from tests.support.tables import assert_matches_spec, write_dataset


def write_dataset_with_extra_stop_words(data_dir, extra_rows):
    tables = make_edge_case_tables()
    return write_dataset(
        data_dir, **tables | {"stop_words": [*extra_rows, *tables["stop_words"]]}
    )


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    unused_stop_words = [
        (list_name, f"unused{i}")
        for list_name in ("basic", "extended", "cloud")
        for i in range(200_000)
    ]
    data_dir = write_dataset_with_extra_stop_words(
        tmp_path_factory.mktemp("long_lists"), unused_stop_words
    )
    return run_concurrently(
        request, lambda job_name: JOBS[job_name](spark, data_dir).toArrow()
    )


def test_many_duplicate_stop_words_do_not_affect_output(spark, awkward_data, tmp_path):
    data_dir = write_dataset_with_extra_stop_words(
        tmp_path, make_edge_case_tables()["stop_words"][:1] * 200_000
    )
    assert_matches_spec(
        JOBS["remove_stopwords"](spark, data_dir), awkward_data, "remove_stopwords"
    )
