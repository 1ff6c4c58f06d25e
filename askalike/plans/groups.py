"""Jobs that resolve duplicate labels transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askalike.operators import groups
from askalike.operators.conflicts import label_conflicts
from askalike.sources.dataset import Dataset

__all__ = ["duplicate_groups", "transitive_label_conflicts"]


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group questions linked by duplicate labels into connected components, each identified by its smallest qid."""
    return groups.duplicate_groups(Dataset(spark, data_dir).pairs).drop("n")


def transitive_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled non-duplicate whose questions are transitively linked by duplicate labels."""
    return label_conflicts(Dataset(spark, data_dir).pairs)
