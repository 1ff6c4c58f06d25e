"""Many-to-one joins that handle skewed join keys.

The lookup table is materialized and its size estimated first. It is broadcast only if it is no
larger than ``spark.askalike.broadcastBytes``; otherwise hot keys are salted or broadcast separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from askalike.runtime.scratch import materialize, materialize_with_metrics

BROADCAST_SETTING = "spark.askalike.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_MIN_ROWS_PER_SALT = 100


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum size for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A materialized lookup table with one row per key. If it is too large to broadcast, hot keys are salted.

    ``uses`` names a column with the number of probe-side rows per key. Without it, joining a large
    table takes an extra pass over those rows to count them. Additional keyword arguments are SQL
    aggregates that are computed during materialization and exposed in ``stats``.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str | Sequence[str],
        uses: str | None = None,
        **aggregates: str,
    ):
        self.key = _names(key)
        self._uses = uses
        self._row_bytes = _row_bytes(table.schema)
        self._store(table, **aggregates)

    def _store(self, table: DataFrame, **aggregates: str) -> None:
        sum_exprs = {
            "bytes": f"coalesce(sum({self._row_bytes}), 0)",
            "uses": f"coalesce(sum({self._uses or 0}), 0)",
        }
        self.table, self.stats = materialize_with_metrics(
            table, **sum_exprs, **aggregates
        )
        self.fits = self.stats["bytes"] <= broadcast_limit(table.sparkSession)
        self._sent: dict[str, Broadcast] = {}

    def for_other_rows(self) -> Self:
        """Return a copy that ignores ``uses``, for joining to rows that those counts do not describe."""
        clone = copy(self)
        clone._uses = None
        return clone

    def join(
        self,
        df: DataFrame,
        *value_exprs: str,
        on: str | Sequence[str] | None = None,
        how: str = "inner",
        count_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``df``, adding ``value_exprs``, which are SQL select expressions over the table.

        ``on`` names the join key in ``df`` if it differs from the table's; ``how`` is ``inner`` or
        ``left``. ``count_in`` is a DataFrame with the same keys as ``df`` that is cheaper to count.
        """
        on = _names(on or self.key)
        projection = [
            *(
                f"{lookup_key} AS {join_key}"
                for lookup_key, join_key in zip(self.key, on)
            ),
            *value_exprs,
        ]
        if self.fits:
            return df.join(broadcast(self.table.selectExpr(*projection)), on, how)
        if self._uses:
            key_counts = self.table.selectExpr(*self.key, f"{self._uses} AS _uses")
            return self._join_large(
                df, projection, on, how, key_counts, self.stats["uses"]
            )
        probe_counts = (
            (df if count_in is None else count_in)
            .groupBy(*on)
            .count()
            .toDF(*self.key, "_uses")
        )
        probe_keys = Lookup(probe_counts, self.key, uses="_uses")
        pruned = self._narrowed(probe_keys)
        if pruned.fits:
            return pruned.join(df, *value_exprs, on=on, how=how)
        return pruned._join_large(
            df, projection, on, how, probe_keys.table, probe_keys.stats["uses"]
        )

    def _narrowed(self, probe_keys: Lookup) -> Self:
        """Prune the table to ``probe_keys`` if there are few, so that a small batch never shuffles a large table."""
        if not probe_keys.fits or 2 * probe_keys.stats["rows"] > self.stats["rows"]:
            return self
        pruned = copy(self)
        pruned._store(
            self.table.join(broadcast(probe_keys.table), self.key, "left_semi")
        )
        return pruned

    def _join_large(
        self,
        df: DataFrame,
        projection: list[str],
        on: list[str],
        how: str,
        key_counts: DataFrame,
        total_rows: int,
    ) -> DataFrame:
        """Run a salted join, splitting each key above a quarter of the mean partition size into buckets of that size.

        At most four keys per shuffle partition can be that large, which bounds the hot key broadcast.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows // (4 * n_partitions))
        hot_keys = key_counts.filter(f"_uses > {rows_per_salt}").selectExpr(
            *self.key, f"ceil(_uses / {rows_per_salt})"
        )
        hot_keys = broadcast(hot_keys.toDF(*on, "_slices"))
        n_salts = coalesce("_slices", lit(1))
        salted = df.join(hot_keys, on, "left").withColumn(
            "_salt", pmod(xxhash64(*df.columns), n_salts)
        )
        replicated = self.table.selectExpr(*projection).join(hot_keys, on, "left")
        replicated = replicated.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            salted.drop("_slices")
            .join(replicated.drop("_slices").hint("merge"), [*on, "_salt"], how)
            .drop("_salt")
        )


class WordLookup(Lookup):
    """A lookup whose keys follow Zipf's law.

    If the table is too large to broadcast in full, its most frequent keys are still broadcast. They
    cover nearly all lookups map-side, so only rare words, which cause no skew, are shuffled.
    """

    _text_id: str | None = None

    def within(self, text_id: str) -> Self:
        """Return a copy whose joins preserve the input's partitioning by ``text_id``.

        Only the keys of rare words are shuffled. Their values are joined back as one small map per text.
        """
        clone = copy(self)
        clone._text_id = text_id
        return clone

    def supply(
        self, texts: DataFrame, words: Column, value_expr: str, output_col: str
    ) -> tuple[DataFrame, Broadcast]:
        """Prepare batched, in-task lookups of the SQL ``value_expr`` for the distinct ``words`` of materialized texts.

        Returns the texts and a broadcast Arrow table of key and value. The array ``output_col`` holds each text's
        entries that are not broadcast. It is joined on ``id``, so the words are never regrouped, and only rare ones
        are shuffled.
        """
        (key,) = self.key
        text_words = texts.select("id", explode(words).alias(key))
        lookup = self
        if not self.fits:
            probe_keys = Lookup(
                text_words.groupBy(key).count().toDF(key, "_uses"), key, uses="_uses"
            )
            lookup = self._narrowed(probe_keys)
        table = lookup.table.selectExpr(key, value_expr)
        if lookup.fits:
            if value_expr not in lookup._sent:
                lookup._sent[value_expr] = _broadcast(table)
            return (
                texts.withColumn(output_col, array().cast(ArrayType(table.schema))),
                lookup._sent[value_expr],
            )
        frequent = lookup._commonest(probe_keys.table)
        rare = text_words.join(broadcast(frequent.select(key)), key, "left_anti").join(
            table.hint("merge"), key
        )
        rare_entries = rare.groupBy("id").agg(
            collect_list(struct(*table.columns)).alias(output_col)
        )
        broadcast_table = _broadcast(
            frequent.filter("_known").selectExpr(key, value_expr)
        )
        return texts.join(rare_entries.hint("merge"), "id", "left"), broadcast_table

    def _join_large(
        self,
        df: DataFrame,
        projection: list[str],
        on: list[str],
        how: str,
        key_counts: DataFrame,
        total_rows: int,
    ) -> DataFrame:
        frequent = self._commonest(key_counts)
        table = self.table.selectExpr(*projection).hint("merge")
        rare = df.join(
            broadcast(frequent.selectExpr(*projection[: len(on)])), on, "left_anti"
        )
        if self._text_id is None:
            frequent_entries = frequent if how == "left" else frequent.filter("_known")
            return df.join(
                broadcast(frequent_entries.selectExpr(*projection)), on
            ).unionByName(rare.join(table, on, how))

        key = struct(*on)
        values = struct(*table.columns[len(on) :])
        rare_entries = (
            rare.select(self._text_id, *on)
            .distinct()
            .join(table, on)
            .groupBy(self._text_id)
        )
        rare_entries = rare_entries.agg(
            map_from_entries(collect_list(struct(key, values))).alias("_rare")
        )
        frequent_entries = (
            frequent.filter("_known")
            .selectExpr(*projection)
            .select(*on, values.alias("_common"))
        )
        joined = df.join(rare_entries.hint("merge"), self._text_id, "left").join(
            broadcast(frequent_entries), on, "left"
        )
        resolved = joined.withColumn(
            "_found", explode(array(coalesce("_common", col("_rare")[key])))
        )
        return (
            resolved if how == "left" else resolved.filter("_found IS NOT NULL")
        ).select(*df.columns, "_found.*")

    def _commonest(self, key_counts: DataFrame) -> DataFrame:
        """Return the most frequent keys that fit in a broadcast. Keys missing from the table have a null ``_known``.

        The unpartitioned window covers only the distinct frequencies, of which there are fewer than sqrt(2 * their sum).
        """
        candidates = key_counts.filter("_uses > 1").join(
            self.table.withColumn("_known", lit(True)), self.key, "left"
        )
        bytes_by_frequency = candidates.groupBy("_uses").agg(
            expr(f"sum({self._row_bytes}) AS bytes")
        )
        cumulative = bytes_by_frequency.selectExpr(
            "_uses", "sum(bytes) OVER (ORDER BY _uses DESC) AS bytes"
        )
        min_frequency = cumulative.filter(
            f"bytes <= {broadcast_limit(key_counts.sparkSession)}"
        ).selectExpr("min(_uses)")
        return materialize(candidates.filter(col("_uses") >= min_frequency.scalar()))


def _broadcast(table: DataFrame) -> Broadcast:
    return table.sparkSession.sparkContext.broadcast(table.toArrow().combine_chunks())


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(
                _value_bytes(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _value_bytes(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"12 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes(data_type, f"{value_expr}.")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_bytes = _value_bytes("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value_expr}, 0L, (total, item) -> total + {item_bytes}), 0)"
    return "8"
