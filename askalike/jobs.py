"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from askalike.plans import (
    classifier,
    corpus_study,
    deliveries,
    diagnostics,
    features,
    groups,
    profile,
    reports,
    similarity,
    tagging,
    text,
    warehouse,
    word_cloud,
)
from askalike.streaming import incoming_pairs, labelled_pairs, new_questions

JOB_MODULES = (
    deliveries,
    profile,
    text,
    word_cloud,
    features,
    reports,
    classifier,
    diagnostics,
    similarity,
    tagging,
    groups,
    warehouse,
    corpus_study,
    labelled_pairs,
    new_questions,
    incoming_pairs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(mod, name) for mod in JOB_MODULES for name in mod.__all__
}
