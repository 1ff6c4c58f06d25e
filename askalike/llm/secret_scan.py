"""Detect credentials in text using regex rules and a conditional random field (CRF).

The rules match well-known formats. The CRF assigns each token a BIO tag based on its shape, neighbouring words and the
file type, which covers secrets with no fixed format: tokens from unknown vendors, passwords in URLs and prose, and key
blocks. The model has a fixed size of a few megabytes and is broadcast, so the scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from askalike.llm.documents import texts
from askalike.llm.kernels.crf import Example, Tagger, fit, scan_batches

# Maps each kind to (regex, minimum secret length). The secret is the last capture group, if the regex has any.
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f][0-9a-f]{31,}", 32),
}
TAGGED = "tagged"


def train_tagger(examples: Sequence[Example], epochs: int = 4) -> Tagger:
    """Train a tagger on texts labelled with ``start, end`` secret spans. See ``secret_examples`` for synthetic data."""
    if not examples:
        raise ValueError("the tagger needs at least one example")
    return fit(examples, epochs)


def find_secrets(
    documents: DataFrame, tagger: Tagger, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id, spans`` for every input row, including duplicate rows and null ids.

    A span is ``kind, start, end`` in code points, with an exclusive end. Each rule yields its leftmost non-overlapping
    matches. The tagger adds spans of kind ``tagged``, unless they are contained in a rule's span. Spans are sorted by
    start, then by kind in ``RULES`` order. Texts are never truncated; null or empty texts have no spans. Other columns
    are ignored, and an empty input returns no rows.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the name: ``token = "value``.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tuple(tagger))
    return texts(documents).mapInArrow(
        lambda batches: scan_batches(
            batches, RULES, Tagger(*broadcast_tagger.value), TAGGED, whole_matches
        ),
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )
