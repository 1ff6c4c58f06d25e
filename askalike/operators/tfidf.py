"""TF-IDF with smoothed IDF and L2 normalization, over a vocabulary of any size.

A documents DataFrame has an array column ``terms``; its other columns identify the document and
are passed through. MLlib's vectorizer and ``IDF`` keep the whole vocabulary in one process and use
a different formula, so the weights are computed with aggregations instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)
from pyspark.sql.types import StringType

from askalike.functions.tokens import terms, words
from askalike.operators.catalogue import join_pair_sides, questions
from askalike.operators.lookup import Lookup, WordLookup
from askalike.runtime.parallel import partition_texts
from askalike.runtime.scratch import materialize, materialize_with_metrics

_UNNORMALIZED_COLUMNS = ("entries.raw AS weights", "length")


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Count the documents containing each term, returning ``term, df``."""
    return (
        documents.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .agg(F.expr("count(1) AS df"))
    )


def idf(n_documents: int) -> Column:
    """Compute the smoothed IDF from the ``df`` column. ``n_documents`` includes documents with no terms."""
    return F.expr(f"1 + ln({1 + n_documents} / (1 + df))")


class Vocabulary(WordLookup):
    """Fitted ``term, df, idf`` rows, each with a numeric ``term_id``. Out-of-vocabulary terms are ignored."""

    def __init__(self, rows: DataFrame, uses: str | None = None):
        """Assign ``term_id`` if missing. A saved vocabulary keeps its IDs so that saved vectors stay valid."""
        if "term_id" not in rows.columns:
            rows = rows.withColumn("term_id", monotonically_increasing_id())
        super().__init__(rows, "term", uses)

    def weights(self, documents: DataFrame, sublinear: bool = False) -> DataFrame:
        """Return one row per document and in-vocabulary ``term``, with its L2-normalized ``weight``.

        Partition the documents by their ID (the first column) to avoid shuffling the exploded terms.
        """
        key_cols = _keys(documents)
        l2_norm = sqrt(F.sum(F.expr("raw * raw")).over(Window.partitionBy(*key_cols)))
        return self._raw_weights(documents, sublinear).select(
            *key_cols, "term", (col("raw") / l2_norm).alias("weight")
        )

    def vectors(
        self, documents: DataFrame, min_df: int = 1, unit: bool = True
    ) -> DataFrame:
        """Build a sparse vector per document with in-vocabulary terms: ``term_ids`` (rarest first) and ``weights``.

        Terms below ``min_df`` contribute to the L2 norm but are omitted from the vector. Identical
        documents get bitwise-identical weights.

        If ``unit`` is False, the weights are unnormalized and the norm is returned in a ``length`` column. Unnormalized
        weights have few distinct values, so they compress much better in a shuffle or on disk.
        """
        key_cols = _keys(documents)
        entry_fields = {
            "df": "df",
            "tie": "xxhash64(term)",
            "term_id": "term_id",
            "raw": "raw",
        }
        collect_exprs = [
            F.expr(f"collect_list({expr}) AS {name}")
            for name, expr in entry_fields.items()
        ]
        l2_norm = "sqrt(aggregate(entries.raw, 0D, (total, raw) -> total + raw * raw)) AS length"
        weight_exprs = (
            ["transform(entries.raw, raw -> raw / length) AS weights"]
            if unit
            else _UNNORMALIZED_COLUMNS
        )
        # inline() makes Spark evaluate the norm once per row instead of once per weight.
        return (
            self._raw_weights(documents)
            .groupBy(*key_cols)
            .agg(*collect_exprs, F.expr(f"int(count_if(df >= {min_df})) AS listed"))
            .filter("listed > 0")
            .selectExpr(
                *key_cols,
                "listed",
                f"sort_array(arrays_zip({', '.join(entry_fields)})) AS entries",
            )
            .selectExpr(
                *key_cols,
                "slice(entries, -listed, listed) AS entries",
                f"inline(array(struct({l2_norm})))",
            )
            .selectExpr(*key_cols, "entries.term_id AS term_ids", *weight_exprs)
        )

    def _raw_weights(self, documents: DataFrame, sublinear: bool = False) -> DataFrame:
        """Compute unnormalized TF-IDF weights. Counting runs in the sorted term array is cheaper than a groupBy."""
        key_cols = _keys(documents)
        run_length = "if(term <=> get(terms, place - 1), place + 2 - array_position(terms, term), 1)"
        term_counts = (
            documents.withColumn("terms", sort_array("terms"))
            .selectExpr("*", "posexplode_outer(terms) AS (place, term)")
            .filter("term IS DISTINCT FROM get(terms, place + 1)")
            .selectExpr(*key_cols, "term", f"{run_length} AS count")
        )
        matched_df = self.within(key_cols[0]).join(
            term_counts, *(name for name in self.table.columns if name != "term")
        )
        return matched_df.withColumn(
            "raw", F.expr("(1 + ln(count)) * idf" if sublinear else "count * idf")
        )


class Corpus(NamedTuple):
    """The tokenized question catalogue (``qid, has_text, terms``) and the vocabulary fitted on it."""

    documents: DataFrame
    size: int
    vocabulary: Vocabulary

    @classmethod
    def of(cls, pairs: DataFrame, n_buckets: int | None = None) -> Corpus:
        """Fit on each question's canonical text. If ``n_buckets`` is set, hash terms into that many buckets."""
        return cls.of_questions(questions(pairs), n_buckets)

    @classmethod
    def of_questions(cls, catalogue: DataFrame, n_buckets: int | None = None) -> Corpus:
        """Fit like :meth:`of`, using an existing ``qid, has_text, text`` catalogue of all questions."""
        terms_col = terms("text")
        if n_buckets:
            terms_col = transform(
                terms_col, lambda term: pmod(xxhash64(term), lit(n_buckets))
            )
        documents, stats = materialize_with_metrics(
            catalogue.select("qid", "has_text", terms_col.alias("terms")),
            qids="count(qid)",
        )
        if stats["qids"] == stats["rows"]:
            # Spark infers this filter on only some join branches. Apply it to all of them so they reuse one shuffle.
            documents = documents.filter("qid IS NOT NULL")
        term_stats = document_frequencies(documents).withColumn(
            "idf", idf(stats["rows"])
        )
        return cls(documents, stats["rows"], Vocabulary(term_stats, uses="df"))

    def searchable(self) -> Corpus:
        """Filter to questions that have their own text, keeping the fitted term weights."""
        return self._replace(documents=self.documents.filter("has_text"))

    def weights(self) -> DataFrame:
        """Return the TF-IDF weights as ``qid, term, weight``."""
        return self.vocabulary.weights(self._by_qid())

    def vectors(self, unit: bool = True) -> DataFrame:
        """Return sparse vectors as ``qid, term_ids, weights``; see :meth:`Vocabulary.vectors`."""
        return self.vocabulary.vectors(self._by_qid(), unit=unit)

    def shared_vectors(self) -> DataFrame:
        """Return the searchable vectors for pairwise comparison, omitting terms that occur in only one question.

        Cosine similarities are unchanged. Questions that differ only in such terms, like typos or
        serial numbers, get identical vectors that a search can deduplicate.
        """
        return self.vocabulary.vectors(self.searchable()._by_qid(), min_df=2)

    def _by_qid(self) -> DataFrame:
        """Partition by ``qid``. Terms contain no spaces, so shuffle them as one string, half the size of an array."""
        if not isinstance(
            self.documents.schema["terms"].dataType.elementType, StringType
        ):
            return partition_texts(self.documents.select("qid", "terms"), "qid")
        serialized_df = self.documents.select(
            "qid", array_join("terms", " ").alias("joined")
        )
        return partition_texts(serialized_df, "qid").select(
            "qid", words("joined").alias("terms")
        )


def with_paired_cosine(
    pairs: DataFrame, corpus: Corpus, vectors: Lookup | None = None
) -> DataFrame:
    """Add the ``cosine_similarity`` and ``cosine_distance`` between ``qid1`` and ``qid2``.

    The distance is half the squared Euclidean distance, which equals 1 minus the similarity unless a vector is empty.
    Pass ``vectors``, keyed by ``qid``, to reuse corpus vectors that are already materialized.
    """
    vectors = vectors or Lookup(corpus.vectors(), "qid")
    dot_product = """
        aggregate(array_intersect(term_ids1, term_ids2), 0D, (total, term) -> total
            + weights1[array_position(term_ids1, term) - 1] * weights2[array_position(term_ids2, term) - 1])"""
    scored_df = join_pair_sides(
        pairs, vectors, "term_ids", "weights", how="left"
    ).selectExpr(
        *pairs.columns,
        f"least(coalesce({dot_product}, 0D), 1D) AS cosine_similarity",
        "(int(weights1 IS NOT NULL) + int(weights2 IS NOT NULL)) / 2 AS mean_square",
    )
    return scored_df.withColumn(
        "cosine_distance", F.expr("mean_square - cosine_similarity")
    ).drop("mean_square")


def top_keywords(weights: DataFrame, k: int) -> DataFrame:
    """Return each question's top ``k`` terms by weight as ``qid, rank, term, weight``."""
    rank_expr = "row_number() OVER (PARTITION BY qid ORDER BY round(weight, 9) DESC, term) AS rank"
    return weights.selectExpr("qid", rank_expr, "term", "weight").filter(f"rank <= {k}")


def mean_cosine_similarity(corpus: Corpus) -> DataFrame:
    """Compute each question's mean cosine similarity to all others in linear time, returning ``qid, mean_cosine``.

    The sum of a vector's dot products with the others equals its dot product with their sum, so no
    pairwise comparison is needed.
    """
    weights = materialize(corpus.weights())
    term_totals = weights.groupBy("term").agg(
        F.expr("sum(weight) AS total"), F.expr("count(1) AS df")
    )
    contributions = WordLookup(term_totals, "term", uses="df").join(weights, "total")
    contributions = contributions.selectExpr(
        "qid", "weight * (total - weight) AS share"
    )
    zero_filled_df = contributions.union(corpus.documents.selectExpr("qid", "0D"))
    return zero_filled_df.groupBy("qid").agg(
        F.expr(f"try_divide(sum(share), {corpus.size - 1}) AS mean_cosine")
    )


def _keys(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "terms"]
