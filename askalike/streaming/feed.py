"""Run a handler on each micro-batch of an input table, optionally tracking previously seen keys in state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from askalike.runtime.scratch import materialize, scratch_scope
from askalike.runtime.settings import overriding
from askalike.sources.dataset import Dataset
from askalike.sources.store import Output

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def consume_stream(
    data: Dataset,
    table: str,
    output: Output,
    handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch of ``prepare(stream)``, checkpointing to ``output``.

    After a restart, the last batch may be replayed with the same ID, so the handler must pass that
    ID to every ``Table.add``. If it reads a table to determine which rows are new, it must write that
    table last.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = (
        prepare(data.stream(table, files_per_batch))
        .writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Default to RocksDB unless the session sets a provider, so that state can grow beyond executor memory.
    with overriding(
        data.spark,
        _STATE_STORE_SETTING,
        data.spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
    ):
        query = writer.option("checkpointLocation", output.path("progress")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_aggregated_by_key(
    data: Dataset,
    table: str,
    output: Output,
    handler: BatchHandler,
    key: Sequence[str],
    aggregates: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    known: DataFrame | None = None,
    **stream_options: Any,
) -> None:
    """Run :func:`consume_stream` with one materialized row per ``key`` in each batch, holding the SQL ``aggregates``
    for that batch and the key's cumulative row count ``before`` and ``after`` it.

    The counts are held in Spark's state store and checkpointed with the query. A batch accesses only its own keys, so
    its cost does not grow with the history, and hot keys are pre-aggregated before the shuffle. Keys in the
    ``known`` stream are treated as already seen.
    """

    def union_running_counts(stream_df: DataFrame) -> DataFrame:
        df = prepare(stream_df)
        keys = df.select(*key) if known is None else df.select(*key).unionByName(known)
        return df.unionByName(
            keys.groupBy(*key).agg(expr("count(1) AS _total")), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = (
            "max(_total) - count_if(_total IS NULL) AS before",
            "max(_total) AS after",
        )
        handler(
            materialize(
                batch_df.groupBy(*key)
                .agg(*map(expr, (*count_exprs, *aggregates)))
                .filter("before < after")
            ),
            batch_id,
        )

    consume_stream(
        data, table, output, process_batch, union_running_counts, **stream_options
    )


def consume_deduplicated(
    data: Dataset,
    table: str,
    output: Output,
    handler: BatchHandler,
    key: str,
    **options: Any,
) -> None:
    """Run :func:`consume_stream` on the first row per ``key``, dropping duplicates no matter how late they arrive."""
    aggregates = [
        f"any_value({name}, true) AS {name}"
        for name in data.stream(table).columns
        if name != key
    ]

    def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df.filter("before = 0").drop("before", "after"), batch_id)

    consume_aggregated_by_key(
        data, table, output, process_new_keys, [key], aggregates, **options
    )
