"""Min-max feature scaling, fitted once and reusable on any set of pairs."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askalike.operators.features import FEATURES

# Legacy replacement value for an infinite Word Mover's Distance, also used as its upper scaling bound.
WMD_CAP = 1.386948

_FINITE_WMD = "nullif(wmd, double('Infinity'))"


class Scaler(NamedTuple):
    """Min-max scaler that stores, for each feature, the bounds that map to 0 and 1."""

    bounds: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, features: DataFrame, wmd_cap: float | None = WMD_CAP) -> Scaler:
        """Compute the bounds from ``features``. If ``wmd_cap`` is None, use the largest finite distance as the cap."""
        feature_exprs = {name: name for name in FEATURES}
        feature_exprs["wmd"] = (
            _FINITE_WMD if wmd_cap is None else f"coalesce({_FINITE_WMD}, {wmd_cap}D)"
        )
        min_max_exprs = [
            f"array(double(min({expr})), max({expr})) AS {name}"
            for name, expr in feature_exprs.items()
        ]
        observed_bounds = features.selectExpr(*min_max_exprs).first().asDict()
        bounds = {
            name: (low or 0.0, high or 0.0)
            for name, (low, high) in observed_bounds.items()
        }
        if wmd_cap is not None:
            bounds["wmd"] = (bounds["wmd"][0], wmd_cap)
        if not all(math.isfinite(bound) for pair in bounds.values() for bound in pair):
            raise ValueError(
                f"features must be finite to be scaled, but range over {bounds}"
            )
        return cls(bounds)

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value. Features that were constant during fitting become 0."""
        scaled_cols = {}
        for name, (low, high) in self.bounds.items():
            expr = (
                f"if(wmd = double('Infinity'), {high!r}D, wmd)"
                if name == "wmd"
                else name
            )
            scaled_cols[name] = F.expr(
                "0D" if low == high else f"({expr} - ({low!r}D)) / ({high - low!r}D)"
            )
        return features.withColumns(scaled_cols)
