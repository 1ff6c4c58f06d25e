"""Gradient boosting with early stopping on the validation loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askalike.operators.boosting import Booster, Boosting, TrainingSet
from askalike.operators.classifier import Classifier
from askalike.operators.features import FEATURES
from askalike.runtime.scratch import materialize, release

_ROUNDS_PER_CHECK = 50


@dataclass(frozen=True)
class EarlyStoppingRule:
    """Stop after ``patience`` rounds that fail to improve on the best loss by more than ``min_improvement``."""

    patience: int = 10
    min_improvement: float = 0.001

    def __post_init__(self) -> None:
        if self.patience < 1 or self.min_improvement < 0:
            raise ValueError(
                "patience must be at least 1 and min_improvement at least 0"
            )

    def best_round(self, losses: Sequence[float]) -> int:
        """Return the best round (1-based), ignoring losses after the stopping point."""
        best = 1
        for round_no, loss in enumerate(losses, 1):
            if (
                round_no <= best + self.patience
                and losses[best - 1] - loss > self.min_improvement
            ):
                best = round_no
        return best


class EarlyStoppingResult(NamedTuple):
    """Training result. ``validation_losses`` end at the stopping round; ``grown`` may include later trees."""

    grown: Classifier
    best_round: int
    validation_losses: list[float]

    @property
    def best(self) -> Classifier:
        return self.grown.first_rounds(self.best_round)


def fit_with_early_stopping(
    training: TrainingSet,
    validation: DataFrame,
    params: Boosting,
    rule: EarlyStoppingRule,
) -> EarlyStoppingResult:
    """Train until ``rule`` triggers or ``params.rounds`` is reached. An empty training set yields no rounds.

    Trees are added in batches. When each tree requires passes over the pairs, a batch is limited to the rounds that the
    rule is guaranteed to need. Validation margins are updated incrementally, so earlier trees are not re-evaluated.
    """
    scored = materialize(
        validation.selectExpr("is_duplicate", *FEATURES, "0D AS margin")
    )
    losses = []
    best_round = 0
    with Booster(training, params) as booster:
        while not booster.is_finished:
            required_rounds = max(best_round, 1) + rule.patience - len(losses)
            new_trees = booster.grow(
                required_rounds
                if booster.takes_passes
                else max(required_rounds, _ROUNDS_PER_CHECK)
            )
            losses += new_trees.losses_by_round(scored, "margin")
            best_round = rule.best_round(losses)
            if best_round + rule.patience <= len(losses):
                break
            previous, scored = scored, materialize(
                scored.withColumn("margin", col("margin") + new_trees.margin())
            )
            release(previous)
    release(scored)
    return EarlyStoppingResult(
        booster.classifier, best_round, losses[: best_round + rule.patience]
    )
