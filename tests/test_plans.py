"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from askalike.plans import features, reports, similarity
from askalike.runtime.parallel import TASK_TEXT_SETTING
from tests.support.tables import assert_matches_spec


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def extract_shuffle_keys(plan):
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    }


def test_features_shuffle_only_by_pair_id_and_use_one_python_eval(
    spark, awkward_data, capsys
):
    plan = get_query_plan(features.pair_features_corrected(spark, awkward_data), capsys)
    assert (
        extract_shuffle_keys(plan) == {"id"} and plan.count("ENSURE_REQUIREMENTS") == 1
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_cosine_join_shuffles_postings_once_and_avoids_large_table_joins(
    spark, awkward_data, capsys
):
    plan = get_query_plan(similarity.cosine_join(spark, awkward_data), capsys)
    assert extract_shuffle_keys(plan) == {"block, tile", "left, right"}
    assert not re.search("SortMergeJoin|NestedLoopJoin|CartesianProduct", plan)


@pytest.mark.parametrize(
    "job, text, word",
    [
        (features.pair_distances, "id", "term"),
        (similarity.tfidf_plain, "qid", "term"),
    ],
)
def test_large_vocabulary_shuffles_only_by_text_id_and_term(
    spark, awkward_data, as_if_large, capsys, job, text, word
):
    """Spark adds three shuffles: rare words by term, the vocabulary by term, and lookup results by text ID."""
    plan = get_query_plan(job(spark, awkward_data), capsys)
    assert sorted(
        re.findall(r"hashpartitioning\((\w+)#\w+, \d+\), ENSURE_REQUIREMENTS", plan)
    ) == [text, word, word]
    assert (
        extract_shuffle_keys(plan) == {text, word}
        and "Union" not in plan
        and "regexp_extract_all" not in plan
    )


@pytest.mark.parametrize("job", [features.pair_distances, features.tfidf_sublinear])
def test_term_aggregation_partition_count_scales_with_input_size(
    spark, awkward_data, settings, job
):
    settings({TASK_TEXT_SETTING: "1000"})
    result_df = job(spark, awkward_data)
    assert result_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_matches_spec(result_df, awkward_data, job.__name__)


def test_roc_auc_partitions_distinct_scores_by_band(spark, awkward_data, capsys):
    assert extract_shuffle_keys(
        get_query_plan(reports.classification_metrics(spark, awkward_data), capsys)
    ) == {"id", "ppm", "band"}


@pytest.mark.parametrize(
    "job", [features.pair_features_corrected, features.features_complete]
)
def test_features_avoid_object_aggregates_sort_merge_joins_and_repeated_udfs(
    spark, awkward_data, capsys, job
):
    plan = get_query_plan(job(spark, awkward_data), capsys)
    assert "ObjectHashAggregate" not in plan and "SortMergeJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1
