"""Word Mover's Distance (Kusner et al. 2015) between the stripped texts of each pair.

A vector is a hundred times larger than its word, so joining vectors to every occurrence would
dominate the job's cost. Instead, the most frequently used vectors are broadcast once, up to the
broadcast limit, and only the rest are joined to the pairs that need them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    broadcast,
    concat,
    explode,
    expr,
    lit,
    size,
)

from askalike.functions.tokens import words
from askalike.kernels.arrays import to_matrix
from askalike.kernels.word_bags import (
    WordBags,
    EmbeddingTable,
    movers_distance,
    nearest_word_costs,
)
from askalike.operators.lookup import WordLookup, broadcast_limit
from askalike.runtime.scratch import materialize, materialize_with_metrics
from askalike.sources.resources import USABLE_VECTOR

_NO_RARE_VECTORS = "CAST(array() AS array<struct<word: string, vector: array<float>>>)"


class WordSpace:
    """Computes distances for ``id, stripped1, stripped2`` texts using pretrained ``word, vector`` embeddings.

    Pass materialized texts, since they are scanned more than once if the vectors exceed the broadcast limit. In that
    case, the first input determines which vectors are broadcast, and later inputs (e.g. micro-batches) reuse them.
    """

    def __init__(self, word_vectors: DataFrame):
        self._vectors = word_vectors.select("word", "vector")
        sample = self._vectors.select(size("vector")).first()
        self._width = sample[0] if sample else 1
        self._capacity = broadcast_limit(word_vectors.sparkSession) // (4 * self._width)
        self._whole = (
            self._broadcast(self._vectors)
            if self._vectors.count() <= self._capacity
            else None
        )
        self._common: Broadcast | None = None

    def with_distance(self, texts: DataFrame) -> DataFrame:
        """Add the exact distance as ``wmd``. It is infinite if either text has no in-vocabulary words."""
        return self._with(texts, "wmd", "double", movers_distance)

    def with_estimate(self, texts: DataFrame, max_error: float) -> DataFrame:
        """Add a cheaper, approximate ``wmd``, guaranteed to be within ``max_error`` of each pair's exact distance."""
        estimated_df = self._with(
            texts, "wmd", "double", partial(movers_distance, max_error=max_error)
        )
        return estimated_df.withColumn("wmd", F.round("wmd", 9))

    def with_lower_bound(self, texts: DataFrame) -> DataFrame:
        """Add the nearest-word costs ``left_cost`` and ``right_cost``, and their maximum as ``lower_bound``."""
        return_type = "struct<left_cost: double, right_cost: double>"
        costs_df = self._with(texts, "_costs", return_type, nearest_word_costs)
        return costs_df.selectExpr(
            *texts.columns,
            "_costs.*",
            "greatest(_costs.left_cost, _costs.right_cost) AS lower_bound",
        )

    def _with(
        self,
        texts: DataFrame,
        output_col: str,
        return_type: str,
        kernel: Callable[[WordBags], pa.Array],
    ) -> DataFrame:
        broadcast_vectors, rare_vectors_df = (
            (self._whole, None) if self._whole else self._split_by_use(texts)
        )
        if rare_vectors_df is None:
            enriched_df = texts.withColumn("_rare", expr(_NO_RARE_VECTORS))
        else:
            enriched_df = texts.join(rare_vectors_df.hint("merge"), "id", "left")

        @arrow_udf(return_type)
        def compare_bags(
            left: pa.Array, right: pa.Array, rare_vectors: pa.Array
        ) -> pa.Array:
            return kernel(
                WordBags(
                    left, right, rare_vectors, EmbeddingTable(*broadcast_vectors.value)
                )
            )

        return enriched_df.withColumn(
            output_col, compare_bags("stripped1", "stripped2", "_rare")
        ).drop("_rare")

    def _split_by_use(self, texts: DataFrame) -> tuple[Broadcast, DataFrame | None]:
        """Return a broadcast of the most frequently used vectors, and each pair's remaining vectors, if any."""
        pair_words = texts.select(
            "id",
            explode(array_union(words("stripped1"), words("stripped2"))).alias("word"),
        )
        word_counts = materialize(pair_words.groupBy("word").count())
        required_vectors = self._vectors.join(word_counts, "word", "left_semi")
        vocab_df, stats = materialize_with_metrics(
            word_counts.join(required_vectors, "word", "left"), vectors="count(vector)"
        )
        if self._common is None:
            matched_df = vocab_df.filter("vector IS NOT NULL")
            frequency_cutoff = (
                self._highest_count_left_out(matched_df)
                if stats["vectors"] > self._capacity
                else 0
            )
            self._common = self._broadcast(
                matched_df.filter(f"count > {frequency_cutoff}")
            )
            if not frequency_cutoff:
                return self._common, None
        broadcast_words = texts.sparkSession.createDataFrame(
            pa.table({"word": self._common.value[0]})
        )
        lookup_df = vocab_df.join(
            broadcast(broadcast_words.withColumn("sent", lit(True))), "word", "left"
        )
        lookup_df = lookup_df.selectExpr(
            "word", "count", "if(sent IS NULL, vector, NULL) AS vector"
        )
        pair_vectors = WordLookup(lookup_df, "word", uses="count").join(
            pair_words, "vector", how="left"
        )
        rare_vectors_df = pair_vectors.groupBy("id").agg(
            expr(
                "collect_list(if(vector IS NULL, NULL, struct(word, vector))) AS _rare"
            )
        )
        return self._common, rare_vectors_df

    def _highest_count_left_out(self, word_counts: DataFrame) -> int:
        """Return the highest word frequency excluded from the broadcast.

        The window runs over distinct frequencies, so it has at most ``sqrt(2 * sum(count))`` rows.
        """
        histogram = word_counts.groupBy("count").agg(expr("count(1) AS words"))
        cumulative_counts = histogram.selectExpr(
            "count", "sum(words) OVER (ORDER BY count DESC) AS words"
        )
        return (
            cumulative_counts.filter(f"words > {self._capacity}")
            .agg(F.max("count"))
            .first()[0]
        )

    def _broadcast(self, vectors: DataFrame) -> Broadcast:
        table = vectors.select("word", "vector").toArrow()
        matrix = to_matrix(table["vector"].combine_chunks(), self._width)
        return vectors.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), matrix)
        )


def out_of_vocabulary_words(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary words that WMD ignores, with their frequencies and a case-mismatch flag."""
    tokens = concat(words("stripped1"), words("stripped2"))
    occurrences = texts.select(tokens.alias("words")).selectExpr(
        "size(words) AS n",
        "posexplode_outer(concat(words, array_distinct(words))) AS (place, word)",
    )
    word_counts = occurrences.groupBy("word").agg(
        expr("count_if(place < n) AS n_occurrences"),
        expr("count_if(place >= n) AS n_pairs"),
    )
    case_variants = word_vectors.filter(USABLE_VECTOR).selectExpr(
        "lower(word) AS word", "word = lower(word) AS exact"
    )
    vocab_df = case_variants.groupBy("word").agg(expr("bool_or(exact) AS exact"))
    oov_df = word_counts.join(vocab_df, "word", "left").filter(
        "word IS NOT NULL AND exact IS NOT TRUE"
    )
    return oov_df.selectExpr(
        "word", "n_occurrences", "n_pairs", "exact IS NOT NULL AS other_case"
    )
