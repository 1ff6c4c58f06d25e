"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pandas as pd

from askalike.operators.features import FEATURES
from tests.support.tables import collect_rows, run_sql, run_spec_query

RESOURCE_TABLES = ("stop_words", "word_forms", "synsets")


def compute_transport_cost(supply, demand, cost) -> float:
    """Return the minimum transport cost using successive shortest paths (Bellman-Ford on the full residual graph)."""
    m, n = len(supply), len(demand)
    source, sink = m + n, m + n + 1
    capacity, edge_cost = np.zeros((2, m + n + 2, m + n + 2))
    capacity[source, :m], capacity[m:source, sink], capacity[:m, m:source] = (
        supply,
        demand,
        sum(supply),
    )
    edge_cost[:m, m:source] = cost
    edge_cost -= edge_cost.T
    total_cost = 0.0
    while capacity[source, :m].any():
        distance = np.full(len(capacity), np.inf)
        predecessor = np.zeros(len(capacity), int)
        distance[source] = 0
        while True:
            candidates = distance[:, None] + np.where(capacity > 0, edge_cost, np.inf)
            improved = candidates.min(axis=0) < distance - 1e-12
            if not improved.any():
                break
            distance[improved], predecessor[improved] = (
                candidates.min(axis=0)[improved],
                candidates.argmin(axis=0)[improved],
            )
        path = [sink]
        while path[-1] != source:
            path.append(predecessor[path[-1]])
        flow = capacity[path[1:], path[:-1]].min()
        capacity[path[1:], path[:-1]] -= flow
        capacity[path[:-1], path[1:]] += flow
        total_cost += flow * distance[sink]
    return total_cost


def compute_word_movers_distance(left: str, right: str, unit_vectors: dict) -> float:
    a, b = (
        Counter(word for word in text.split() if word in unit_vectors)
        for text in (left, right)
    )
    if not a or not b:
        return math.inf
    cost = [[np.linalg.norm(unit_vectors[x] - unit_vectors[y]) for y in b] for x in a]
    supply = [n * b.total() for n in a.values()]
    demand = [n * a.total() for n in b.values()]
    return float(compute_transport_cost(supply, demand, cost) / (a.total() * b.total()))


@cache
def unit_vectors(folder: str) -> dict:
    table = run_spec_query(folder, "word_vectors_unit").to_pandas()
    return dict(zip(table.word, table.unit_vector))


@cache
def feature_table(folder: str) -> pd.DataFrame:
    """Return ``id``, the label, the twelve features and ``is_complete`` for each pair."""
    table = run_sql(folder, "SELECT id, is_duplicate FROM question_pairs").to_pandas()
    families = (
        "length_features",
        "edit_distance",
        "synonym_overlap",
        "sentiment_counts",
        "pair_distances",
    )
    for name in ("remove_stopwords", *families):
        table = table.merge(run_spec_query(folder, name).to_pandas(), on="id")
    table["wmd"] = [
        compute_word_movers_distance(*texts, unit_vectors(folder))
        for texts in zip(table.stripped1, table.stripped2)
    ]
    has_texts = ~table[["stripped1", "stripped2"]].isin(["", "nan", "null"]).any(axis=1)
    table["is_complete"] = has_texts & table[list(FEATURES)].notna().all(axis=1)
    return table[["id", "is_duplicate", *FEATURES, "is_complete"]]


def compute_corrected_features(folder: str) -> list[tuple]:
    """Return ``id``, the label and the twelve corrected features, computed per pair from the corrected texts."""
    pairs = run_sql(folder, "SELECT id, is_duplicate FROM question_pairs").to_pandas()
    for name in ("normalize_text_corrected", "remove_stopwords_corrected"):
        pairs = pairs.merge(run_spec_query(folder, name).to_pandas(), on="id")
    stop_words, word_forms, synsets = (
        collect_rows(run_sql(folder, f"FROM {name}")) for name in RESOURCE_TABLES
    )
    lexicon = set(collect_rows(run_spec_query(folder, "lexicon_load")))
    doc_freq = Counter(
        word
        for text in [*pairs.stripped1, *pairs.stripped2]
        for word in set(text.split())
    )
    terms = [
        word
        for word in doc_freq
        if len(word) > 1 and ("extended", word) not in stop_words
    ]
    idf = 1 + np.log(
        (1 + 2 * len(pairs)) / (1 + np.array([doc_freq[term] for term in terms]))
    )

    def tokenize(text):
        contractions = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
        return [
            part
            for word in text.lower().split()
            for part in ([word[:3], word[3:]] if word in contractions else [word])
        ]

    def expand_synonyms(words):
        base_forms = {
            *words,
            *(lemma.lower() for form, lemma in word_forms if form.lower() in words),
        }
        matched_ids = {
            synset_id for synset_id, lemma in synsets if lemma.lower() in base_forms
        }
        return {
            *words,
            *(
                lemma.lower()
                for synset_id, lemma in synsets
                if synset_id in matched_ids
            ),
        }

    def count_sentiment_words(words, polarity):
        return sum(
            (word, polarity) in lexicon
            for prev, word in zip(["", *words], words)
            if prev not in ("not", "no")
        )

    def compute_tfidf(text):
        weights = idf * [
            1 + math.log(n) if (n := text.split().count(term)) else 0 for term in terms
        ]
        return weights / (np.linalg.norm(weights) or 1)

    def compute_pair_features(pair_id, label, clean1, clean2, stripped1, stripped2):
        left = tokenize(stripped1)
        right = tokenize(stripped2)
        a = compute_tfidf(stripped1)
        b = compute_tfidf(stripped2)
        mean_lengths = [
            len("".join(tokens)) / max(1, len(tokens)) for tokens in (left, right)
        ]
        return (
            pair_id,
            label,
            len(clean1) / max(1, len(clean2)),
            len(expand_synonyms(left) & set(tokenize(clean2))),
            compute_word_movers_distance(stripped1, stripped2, unit_vectors(folder)),
            duckdb.execute(
                "SELECT levenshtein(?, ?)", [stripped1, stripped2]
            ).fetchall()[0][0],
            mean_lengths[0],
            abs(mean_lengths[0] - mean_lengths[1]),
            abs(len(left) - len(right)),
            a @ b,
            np.linalg.norm(a - b),
            np.abs(a - b).sum() / (a + b).sum() if (a + b).any() else None,
            *(
                abs(
                    count_sentiment_words(tokenize(clean1), polarity)
                    - count_sentiment_words(tokenize(clean2), polarity)
                )
                for polarity in ("positive", "negative")
            ),
        )

    return [compute_pair_features(*row) for row in collect_rows(pairs)]


def compute_scaled_features(folder: str) -> pd.DataFrame:
    table = (
        feature_table(folder)
        .query("is_complete")
        .drop(columns="is_complete")
        .replace(math.inf, 1.386948)
    )
    for name in FEATURES:
        low = table[name].min()
        high = 1.386948 if name == "wmd" else table[name].max()
        table[name] = (table[name] - low) / (high - low) if high != low else 0.0
    return table


def compute_metrics(labels, probabilities) -> tuple[float, float, float]:
    """Return accuracy, ROC AUC (by comparing every positive with every negative) and log loss."""
    y = np.asarray(labels)
    p = np.asarray(probabilities, float)
    auc = (np.sign(p[y == 1][:, None] - p[y == 0]).mean() + 1) / 2
    clipped = p.clip(1e-15, 1 - 1e-15)
    return (
        float(((p > 0.5) == y).mean()),
        float(auc),
        float(-np.log(np.where(y, clipped, 1 - clipped)).mean()),
    )


def compute_svd(folder: str, rank: int = 3) -> tuple[list[tuple], list[tuple]]:
    """Return the term factor rows and projection rows from a dense SVD."""
    weights = (
        run_spec_query(folder, "tfidf_plain")
        .to_pandas()
        .pivot(index="qid", columns="term", values="weight")
    )
    matrix = weights.reindex(
        [row[0] for row in collect_rows(run_spec_query(folder, "main_texts"))]
    ).fillna(0)
    _, singular_values, vectors = np.linalg.svd(matrix.to_numpy(), full_matrices=False)
    vectors = vectors[: min(rank, (singular_values > 1e-9).sum())]
    vectors *= np.sign(
        [vector[np.abs(vector).round(9).argmax()] for vector in vectors]
    )[:, None]
    factors = [
        (component + 1, term, float(singular_values[component]), float(loading))
        for component, vector in enumerate(vectors)
        for term, loading in zip(matrix.columns, vector)
    ]
    coordinates = np.pad(
        matrix.to_numpy() @ vectors.T, ((0, 0), (0, rank - len(vectors)))
    )
    return factors, [
        (qid, *point) for qid, point in zip(matrix.index.tolist(), coordinates.tolist())
    ]
