"""A context-aware part-of-speech tagger.

Each token has a few features: the token itself, and the surrounding words or word shapes. A feature
votes for its most frequent tag in training, with a weight that increases with supporting examples
and decreases with counterexamples, as in Yarowsky's (1994) decision lists. Training is one aggregation
and tagging is one join, so neither is iterative and the model can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit

from askalike.operators.lookup import WordLookup, broadcast_limit
from askalike.operators.tagging import majority_tags, spelling_tag, text_keys

# Feature templates used in addition to the token itself: lower-cased words and word shapes at these offsets.
_CONTEXTS = (
    {0: "shapes"},
    {-1: "words", 0: "shapes", 1: "shapes"},
    {-1: "shapes", 0: "shapes", 1: "words"},
    {-1: "words", 0: "shapes", 1: "words"},
    {-2: "words", -1: "shapes", 0: "shapes"},
    {0: "shapes", 1: "shapes", 2: "words"},
)

VOTES_PER_TOKEN = 1 + len(_CONTEXTS)

_OWN_WEIGHT = 2.5

# A frequent token that nearly always has the same tag outweighs all context features.
_UNAMBIGUOUS_CONDITION = "n_total >= 20 AND 20 * n_tag >= 19 * n_total"
_UNAMBIGUOUS_WEIGHT = 1000
# The most frequent ones skip context features: one per this many bytes of the broadcast limit. The rest win on weight.
_BYTES_PER_UNAMBIGUOUS_WORD = 256

_DEFAULT_TAG = "NN"


def gold_texts(sentences: DataFrame) -> DataFrame:
    """Return ``sentence_id, tokens, tags, places`` from ``(token, tag)`` items, dropping null tokens.

    An untagged token is not a training example, but still provides context for its neighbours.
    """
    items_expr = """
        filter(transform(tokens, (item, place) -> struct(place + 1 AS place, item.token AS token, item.tag AS tag)),
               item -> item.token IS NOT NULL)"""
    return sentences.selectExpr("sentence_id", f"{items_expr} AS items").selectExpr(
        "sentence_id",
        "items.token AS tokens",
        "items.tag AS tags",
        "items.place AS places",
    )


class ContextTagger:
    """A weighted-vote tagger, trained at construction on the output of :func:`gold_texts`."""

    def __init__(self, gold: DataFrame):
        examples = (
            _clues(gold.select("tags", "tokens"))
            .withColumn("tag", F.expr("tags[place]"))
            .dropna(subset="tag")
        )
        weight_expr = f"""
            ln((n_total + 1) / (n_total - n_tag + 1))
            * CASE WHEN kind > 0 THEN 1 WHEN {_UNAMBIGUOUS_CONDITION} THEN {_UNAMBIGUOUS_WEIGHT} ELSE {_OWN_WEIGHT}D END"""
        # Integer weights make the sums order-independent, so identical texts get identical tags.
        feature_tags = majority_tags(examples, "kind", "clue")
        votes = feature_tags.selectExpr(
            "clue", "tag", "n_tag", f"bigint(1e6 * {weight_expr}) AS weight"
        )
        self._votes = WordLookup(
            votes, "clue", commonest="max_by(tag, struct(n_tag, tag))"
        )
        unambiguous = self._votes.table.filter(
            f"weight >= 1e6 * {_UNAMBIGUOUS_WEIGHT}"
        ).orderBy(desc("n_tag"), "clue")
        self._settled = unambiguous.limit(
            broadcast_limit(gold.sparkSession) // _BYTES_PER_UNAMBIGUOUS_WORD
        ).select("clue")

    def tag(self, texts: DataFrame) -> DataFrame:
        """Return ``token_no, token, tag`` per token, defaulting to the most common tag if no feature is known.

        Partition the texts by id first to avoid shuffling the features and votes.
        """
        keys = text_keys(texts)
        votes = self._votes.within(keys[0]).join(
            _clues(texts, self._settled), "tag", "weight", how="left"
        )
        tag_scores = votes.groupBy(*keys, "place", "token", "tag").agg(
            F.expr("coalesce(sum(weight), -1) AS weight")
        )
        best_tags = tag_scores.groupBy(*keys, "place", "token").agg(
            F.expr("max_by(tag, struct(weight, tag)) AS tag")
        )
        fallback = lit(self._votes.stats["commonest"] or _DEFAULT_TAG)
        return best_tags.select(
            *keys,
            F.expr("place + 1 AS token_no"),
            "token",
            coalesce("tag", fallback).alias("tag"),
        )


def _clues(texts: DataFrame, settled: DataFrame | None = None) -> DataFrame:
    """Return one row per token and feature ``kind``, with the feature hash in ``clue``; kind 0 is the token itself.

    ``settled`` holds the hashes of unambiguous tokens, for which context features are skipped.
    """
    keys = text_keys(texts)
    hashed_texts = texts.selectExpr(
        "*",
        "transform(tokens, token -> xxhash64(lower(token))) AS words",
        f"transform(tokens, token -> xxhash64({spelling_tag('token')})) AS shapes",
    )
    context_exprs = [
        ", ".join(
            f"coalesce(get({column}, place + {offset}), 0)"
            for offset, column in context.items()
        )
        for context in _CONTEXTS
    ]
    token_hash, *context_hashes = (
        f"xxhash64({kind}, {expr})"
        for kind, expr in enumerate(["token", *context_exprs])
    )
    features_expr = f"array({token_hash}, {', '.join(context_hashes)})"
    tokens = hashed_texts.selectExpr(
        *keys, "words", "shapes", "posexplode_outer(tokens) AS (place, token)"
    )
    if settled is not None:
        tokens = tokens.join(
            broadcast(settled.toDF("settled")),
            F.expr(f"settled = {token_hash}"),
            "left",
        )
        features_expr = f"if(settled IS NULL, {features_expr}, array({token_hash}))"
    return tokens.filter("place >= 0").selectExpr(
        *keys, "place", "token", f"posexplode({features_expr}) AS (kind, clue)"
    )
