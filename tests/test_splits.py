import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from askalike.operators import splits
from askalike.operators.ranking import nth_smallest
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_shuffled_split_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(70)
    assignments = sorted(collect_rows(splits.mark_shuffled(ids_df)))
    assert (
        sorted(collect_rows(splits.mark_shuffled(ids_df.repartition(5)))) == assignments
    )
    assert sorted(collect_rows(splits.mark_shuffled(ids_df, seed=1))) != assignments
    assert_same_rows(
        splits.split_shuffled(ids_df).train,
        [(row_id,) for row_id, _, split_name in assignments if split_name == "train"],
    )


@pytest.mark.parametrize("size, n_train", [(0, 0), (1, 0), (7, 5)])
def test_train_size_rounds_down_for_small_tables(spark, size, n_train):
    split = splits.split_shuffled(spark.range(size))
    assert (split.n_train, split.train.count(), split.test.count()) == (
        n_train,
        n_train,
        size - n_train,
    )


def test_rejects_out_of_range_split_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        splits.split_head_tail(spark.range(3), share=80)


@pytest.mark.parametrize("place", [1, 123_457, 300_000])
def test_nth_smallest_is_exact_on_large_input(spark, place):
    permuted_value = expr("id * 7919 % 300000 - 1000")
    assert (
        nth_smallest(spark.range(300_000), permuted_value, place, 300_000)
        == place - 1001
    )
