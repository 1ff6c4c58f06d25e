"""Jobs that use bucketed copies of the large tables to speed up repeated joins.

The first job that needs a copy shuffles the table once and writes it to ``output_dir``. Until the inputs change, later
joins on ``id`` or ``qid``, in any session, read the buckets without shuffling the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from askalike.operators import catalogue
from askalike.operators.bucket_lookup import BucketLookup
from askalike.operators.features import FEATURES
from askalike.plans import steps
from askalike.runtime.parallel import concurrently
from askalike.sources.buckets import read_or_build_buckets
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output

__all__ = ["bucketed_pair_features", "bucketed_pair_lookup"]


class Warehouse:
    """Pairs and features bucketed by ``id``, and questions by ``qid``. Defaults to one bucket per shuffle partition."""

    def __init__(self, data: Dataset, output: Output, buckets: int | None = None):
        self._data, self._output = data, output
        self.buckets = buckets or int(
            data.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def pairs(self) -> DataFrame:
        """Return the labelled pairs."""
        return self._table("pairs", "id", lambda: self._data.pairs, "question_pairs")

    def features(self) -> DataFrame:
        """Return ``id``, the twelve features and ``is_complete`` for each pair."""

        def build() -> DataFrame:
            return steps.stored_features(self._data, self._output).select(
                "id", *FEATURES, "is_complete"
            )

        return self._table("features", "id", build, *steps.FEATURE_INPUTS)

    def questions(self) -> DataFrame:
        """Return the question catalogue as ``qid, text, has_text, n``."""
        return self._table(
            "questions",
            "qid",
            lambda: catalogue.questions(self._data.pairs),
            "question_pairs",
        )

    def _table(
        self, name: str, key: str, build: Callable[[], DataFrame], *input_tables: str
    ) -> DataFrame:
        path = self._output.path(f"{name}_by_{key}")
        fingerprint = self._data.stamp(*input_tables)
        return read_or_build_buckets(
            self._data.spark, path, build, key, self.buckets, fingerprint
        )


def bucketed_pair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Join each pair's ids, raw texts and label to its features with a shuffle-free sort-merge join."""
    warehouse = Warehouse(Dataset(spark, data_dir), Output(spark, output_dir), buckets)
    pairs, features = concurrently(spark, warehouse.pairs, warehouse.features)
    return pairs.join(features.hint("merge"), "id")


def bucketed_pair_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add both questions' canonical text and occurrence count to each pair, without shuffling the stored catalogue."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(data, Output(spark, output_dir), buckets)
    lookup = BucketLookup(warehouse.questions(), "qid", "n", warehouse.buckets)
    with_q1 = lookup.join(
        data.pairs.select("id", "qid1", "qid2"), "qid1", text1="text", n1="n"
    )
    return lookup.join(with_q1, "qid2", text2="text", n2="n").select(
        "id", "qid1", "qid2", "text1", "text2", "n1", "n2"
    )
