"""Skew-tolerant many-to-one joins that never shuffle the bucketed table, even if a third of the rows share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from askalike.operators.lookup import Lookup


class BucketLookup:
    """A lookup table with one row per integer ``key``, in ``buckets`` buckets. ``uses`` is each key's lookup count.

    Only the probe side is shuffled, by join key. Salting would shuffle the lookup table too, so hot keys are resolved
    from a separate small table instead, and their rows are spread across all buckets. A key is hot if it accounts for
    more than a quarter of an average bucket's lookups, so there are at most four hot keys per bucket.
    """

    def __init__(self, table: DataFrame, key: str, uses: str, buckets: int):
        self._table, self._key = table, key
        total_uses = table.agg(F.sum(uses)).first()[0] or 0
        self._hot = Lookup(
            table.filter(f"{uses} > {total_uses // (4 * buckets)}"), key, uses
        )

    def join(self, df: DataFrame, on: str, **values: str) -> DataFrame:
        """Left-join ``values``, named SQL expressions over the lookup table, onto ``df``. Unmatched keys get nulls."""
        value_struct = (
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in values.items())})"
        )
        with_hot_values = self._hot.join(
            df, f"{value_struct} AS _hot", on=on, how="left"
        )
        probe_df = with_hot_values.withColumn(
            "_route",
            when(col("_hot").isNull(), col(on)).otherwise(xxhash64(*df.columns)),
        )
        lookup_df = self._table.selectExpr(
            f"{self._key} AS _route", f"{value_struct} AS _stored"
        )
        joined = probe_df.join(lookup_df.hint("merge"), "_route", "left")
        return joined.select(
            *df.columns, coalesce("_hot", "_stored").alias("_found")
        ).select(*df.columns, "_found.*")
