"""Jobs that compare catalogue questions by their TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, get, lit

from askalike.functions.tokens import terms
from askalike.operators import latent, search
from askalike.operators.catalogue import PLACEHOLDER_TEXT, labelled_links, questions
from askalike.operators.lookup import Lookup
from askalike.operators.neighbour_graph import shortcuts
from askalike.operators.texts import stripped_texts
from askalike.operators.tfidf import (
    Corpus,
    top_keywords,
    mean_cosine_similarity,
    with_paired_cosine,
)
from askalike.operators.wmd import WordSpace
from askalike.runtime.parallel import concurrently
from askalike.runtime.scratch import (
    materialize_and_clean_up,
    shuffle_cleanup,
    materialize,
)
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output

__all__ = [
    "tfidf_plain",
    "question_keywords",
    "question_typicality",
    "paired_cosine",
    "hashed_paired_cosine",
    "cosine_join",
    "cosine_join_approx",
    "cosine_top_k",
    "cosine_top_k_approx",
    "neighbour_recall",
    "search_new_questions",
    "wmd_rerank",
    "retrieval_recall",
    "svd_factors",
    "lsa_projection",
]

# Minimum cosine similarity for two questions to count as near-duplicates or as related.
NEAR_DUPLICATE_THRESHOLD = 0.8
RELATED_THRESHOLD = 0.5

NUM_NEIGHBOURS = 5
LATENT_RANK = 3


def tfidf_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain TF-IDF weights for every question's main text."""
    return _load_corpus(spark, data_dir).weights()


def question_keywords(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each question's top ``k`` terms by TF-IDF weight."""
    return top_keywords(_load_corpus(spark, data_dir).weights(), k)


def question_typicality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's mean cosine similarity to all others, to separate generic from unusual questions."""
    return mean_cosine_similarity(_load_corpus(spark, data_dir))


def paired_cosine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every pair by cosine similarity, and export distances and similarities as CSV."""
    pairs = Dataset(spark, data_dir).pairs
    return export_paired_cosine(pairs, Corpus.of(pairs), Output(spark, output_dir))


def export_paired_cosine(pairs: DataFrame, corpus: Corpus, output: Output) -> DataFrame:
    scored = materialize(with_paired_cosine(pairs, corpus).fillna(PLACEHOLDER_TEXT))
    concurrently(
        output.spark,
        lambda: output.csv("cosine_distances").replace(
            scored.drop("cosine_similarity")
        ),
        lambda: output.csv("cosine_similarities").replace(
            scored.drop("cosine_distance")
        ),
    )
    return scored


def hashed_paired_cosine(
    spark: SparkSession, data_dir: str, slots: int = 2**22
) -> DataFrame:
    """Score every pair using feature hashing, so the number of weights is bounded regardless of vocabulary size."""
    pairs = Dataset(spark, data_dir).pairs
    scored = with_paired_cosine(
        pairs.select("id", "qid1", "qid2"), Corpus.of(pairs, slots)
    )
    return scored.selectExpr("id", "cosine_similarity AS cosine")


def cosine_join(
    spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find all near-duplicate question pairs, whether or not they are paired in the input."""
    return search.similar_pairs(
        _load_corpus(spark, data_dir).shared_vectors(), threshold
    )


def cosine_join_approx(
    spark: SparkSession,
    data_dir: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    may_miss: float = 0.1,
) -> DataFrame:
    """Find near-duplicate question pairs at a lower cost, with a measured miss rate of at most ``may_miss``."""
    return search.similar_pairs(
        _load_corpus(spark, data_dir).shared_vectors(), threshold, may_miss
    )


def cosine_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    threshold: float = RELATED_THRESHOLD,
) -> DataFrame:
    """Find each question's ``k`` nearest neighbours by cosine similarity."""
    return search.nearest_within(
        _load_corpus(spark, data_dir).shared_vectors(), k, threshold
    )


def cosine_top_k_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    threshold: float = RELATED_THRESHOLD,
    may_miss: float = 0.1,
    **effort: Any,
) -> DataFrame:
    """Find approximate nearest neighbours at a lower cost, using a pruned search and neighbour-of-neighbour expansion.

    If an exact search on a sample shows a miss rate above ``may_miss``, the search is retried with more terms, finally
    falling back to an exact search. ``effort`` may set ``filed_length`` and ``turns`` of ``operators.neighbour_graph``;
    use ``neighbour_recall`` to measure the effect.
    """
    vectors = _load_corpus(spark, data_dir).shared_vectors()
    neighbours = search.nearest_within(
        vectors, k, threshold, shortcuts(threshold, **effort), may_miss
    )
    return neighbours.select("qid", "neighbour_qid", "rank", "cosine")


def neighbour_recall(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    threshold: float = RELATED_THRESHOLD,
    may_miss: float = 0.1,
    **effort: Any,
) -> DataFrame:
    """Measure the recall of ``cosine_top_k_approx`` against the exact search, in cosine buckets of width 0.1.

    For each ``cosine_from`` bucket, ``n_exact`` counts the exact neighbours, ``n_hits`` counts those the approximate
    search also finds or replaces with one tied for the last rank, and ``recall`` is ``n_hits / n_exact``.
    """

    def count_neighbours(alias: str, *approx_args: Any) -> DataFrame:
        neighbours = search.nearest_within(vectors, k, threshold, *approx_args)
        return neighbours.groupBy(
            "qid", expr(f"{search.ROUNDED_COSINE} AS cosine")
        ).agg(count("*").alias(alias))

    # Clean up each search's shuffle files to free disk space before the next one starts.
    with shuffle_cleanup(spark):
        vectors = materialize_and_clean_up(
            lambda: _load_corpus(spark, data_dir).shared_vectors()
        )
        exact = materialize_and_clean_up(lambda: count_neighbours("n_exact"))
        approx = materialize_and_clean_up(
            lambda: count_neighbours(
                "n_found", shortcuts(threshold, **effort), may_miss
            )
        )
    buckets = exact.join(approx, ["qid", "cosine"], "left").groupBy(
        expr("least(9, floor(cosine * 10)) / 10 AS cosine_from")
    )
    hits = buckets.agg(
        expr("sum(n_exact) AS n_exact"),
        expr("sum(least(n_exact, coalesce(n_found, 0))) AS n_hits"),
    )
    return hits.withColumn("recall", expr("n_hits / n_exact"))


def search_new_questions(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    threshold: float = RELATED_THRESHOLD,
) -> DataFrame:
    """Find the most similar catalogue questions for each new question."""
    data = Dataset(spark, data_dir)
    return _search_new_questions(data, Corpus.of(data.pairs), k, threshold)


def wmd_rerank(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rerank each new question's TF-IDF matches by semantic similarity, using Word Mover's Distance."""
    data = Dataset(spark, data_dir)
    lookup = Lookup(questions(data.pairs).select("qid", "has_text", "text"), "qid")
    matches, word_space = concurrently(
        spark,
        lambda: materialize(
            _search_new_questions(
                data, Corpus.of_questions(lookup.table), k, RELATED_THRESHOLD
            )
        ),
        lambda: WordSpace(data.table("word_vectors")),
    )
    queries = (
        data.table("new_questions")
        .selectExpr("qid", "question AS question1")
        .distinct()
    )
    pairs = lookup.join(matches, "text AS question2", on="match_qid").join(
        queries, "qid"
    )
    pairs = pairs.selectExpr(
        "struct(qid, match_qid, rank AS cosine_rank) AS id", "question1", "question2"
    )
    scored = word_space.with_distance(
        materialize(stripped_texts(pairs, data.stop_lists.basic))
    ).select("id.*", "wmd")
    wmd_rank_expr = "row_number() OVER (PARTITION BY qid ORDER BY round(wmd, 4), cosine_rank) AS wmd_rank"
    return scored.selectExpr("*", wmd_rank_expr)


def retrieval_recall(
    spark: SparkSession, data_dir: str, thresholds_pct: Sequence[int] = (70, 80, 90)
) -> DataFrame:
    """Report the cosine search's recall of labelled duplicates and its candidate count at each threshold.

    A single search at the lowest threshold counts the candidates. Labelled pairs are scored directly, so candidates
    need not be enumerated. Both use the same vectors, since a term unique to one question can never match another.
    """
    pairs = Dataset(spark, data_dir).pairs
    corpus = Corpus.of(pairs)
    links = (
        labelled_links(pairs)
        .filter("qid_a != qid_b")
        .withColumnsRenamed({"qid_a": "qid1", "qid_b": "qid2"})
    )
    vectors = Lookup(corpus.shared_vectors(), "qid")
    candidate_counts, labelled = concurrently(
        spark,
        lambda: search.count_similar_pairs(vectors.table, min(thresholds_pct) / 100),
        lambda: with_paired_cosine(links, corpus.searchable(), vectors),
    )
    scored = candidate_counts.selectExpr(
        "cosine", "n_pairs", "boolean(NULL) AS is_duplicate"
    ).union(labelled.selectExpr("cosine_similarity", "0L", "n_duplicate > 0"))
    row_exprs = []
    for pct in thresholds_pct:
        meets_threshold = f"{search.ROUNDED_COSINE} >= {pct / 100}D"
        row_exprs.append(f"""struct({pct} AS threshold_pct,
                                coalesce(sum(n_pairs) FILTER (WHERE {meets_threshold}), 0) AS n_candidates,
                                count_if({meets_threshold} AND is_duplicate) AS n_duplicates,
                                count_if({meets_threshold} AND NOT is_duplicate) AS n_non_duplicates,
                                count_if(is_duplicate) AS n_known)""")
    return scored.selectExpr(f"inline(array({', '.join(row_exprs)}))").selectExpr(
        "* EXCEPT (n_known)",
        "n_candidates - n_duplicates - n_non_duplicates AS n_unlabelled",
        "try_divide(n_duplicates, n_known) AS recall",
    )


def svd_factors(
    spark: SparkSession, data_dir: str, rank: int = LATENT_RANK
) -> DataFrame:
    """Compute the leading singular values of the TF-IDF matrix and every term's loadings."""
    factors = latent.truncated_svd(_load_corpus(spark, data_dir), rank)
    singular_value = get(lit(factors.singular_values).cast("array<double>"), "place")
    loadings = factors.terms.selectExpr(
        "term", "posexplode(loadings) AS (place, loading)"
    )
    return loadings.select(
        expr("place + 1 AS component"),
        "term",
        singular_value.alias("singular_value"),
        "loading",
    )


def lsa_projection(
    spark: SparkSession, data_dir: str, rank: int = LATENT_RANK
) -> DataFrame:
    """Project every question into the latent space spanned by the leading singular vectors."""
    corpus = _load_corpus(spark, data_dir)
    return latent.project(corpus, latent.truncated_svd(corpus, rank), rank)


def _search_new_questions(
    data: Dataset, corpus: Corpus, k: int, threshold: float
) -> DataFrame:
    queries = (
        data.table("new_questions")
        .distinct()
        .select("qid", terms("question").alias("terms"))
    )
    index = materialize(
        search.neighbour_index(corpus.searchable().vectors(unit=False), k), "zstd"
    )
    matches = search.nearest(
        corpus.vocabulary.for_other_rows().vectors(queries, unit=False),
        index,
        k,
        threshold,
    )
    return matches.withColumnRenamed("neighbour_qid", "match_qid")


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.of(Dataset(spark, data_dir).pairs)
