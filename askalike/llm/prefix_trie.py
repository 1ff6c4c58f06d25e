"""A prefix trie of conversation turns, built from range-partitioned shards and a broadcast splitter trie.

Each conversation is encoded as a path of 128-bit digests, so no text is shuffled. Splitters partition the sorted paths
into shards of roughly equal size, and the trie of the splitters' own paths is broadcast. Each shard emits partial sums
for the splitter trie's nodes, which one small aggregation merges, and computes all other nodes locally. A splitter
includes the conversation id, so a common prefix or a heavily duplicated conversation is spread over as many shards as
needed. So is a very long conversation, which is split into segments of bounded length (``llm.legs``).
"""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, greatest, lit

from askalike.llm.documents import num_splits
from askalike.llm.kernels.trie import (
    NUMERIC_COLUMNS,
    PATH_FIELDS,
    STEP_BYTES,
    SUM_COLUMNS,
    SplitterTrie,
    digest_runs,
    shard_nodes,
)
from askalike.llm.legs import split_into_segments
from askalike.operators.lookup import broadcast_limit
from askalike.runtime.scratch import materialize_and_clean_up, materialize, release

SHARD_TURNS = 200_000
SEGMENT_TURNS = 512

_SAMPLES_PER_SHARD = 16
# Broadcast size of one splitter step, covering its path entry and its splitter trie node.
_BROADCAST_BYTES_PER_STEP = 3 * STEP_BYTES
_NULL_SUBTREE_SUMS = "cast(NULL AS array<bigint>) AS below"


class PrefixTrie(NamedTuple):
    """A trie with nodes keyed by ``conv_id``, the smallest id sharing the prefix, and ``depth``, its length in turns.

    ``nodes`` also has ``parent_conv_id``, counts of member conversations, children and subtree leaves,
    ``saved_tokens`` and ``n_chars``, the length of the last turn's text in code points. ``saved_tokens`` is the number
    of code points saved by storing each node of the subtree once. ``endings`` lists the conversations that end at a
    node as ascending runs of ``ids``, each no larger than a shard.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the ascending, comma-separated decimal ids ending there.

        Partial digests cannot be merged, so each node's runs are streamed through the hash in order.
        """
        runs = self.endings.selectExpr(
            "conv_id", "depth", "array_join(ids, ',') AS run", "ids[0] AS first"
        )
        ordered = (
            runs.repartition("conv_id", "depth")
            .sortWithinPartitions("conv_id", "depth", "first")
            .drop("first")
        )
        digests = ordered.mapInArrow(
            digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
        )
        joined = self.nodes.join(digests.hint("merge"), ["conv_id", "depth"], "left")
        return joined.withColumn(
            "ends_sha256", expr("coalesce(ends_sha256, sha2('', 256))")
        )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    leg_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct conversation prefix.

    ``conversations`` optionally lists every ``conv_id``; those without turns then end at the root. ``shard_turns``
    limits the work per task and ``leg_turns`` limits the row size; neither affects the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest; a duplicate row counts as another turn.
    Null roles and texts are treated as empty, texts are never truncated, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    segments = materialize_and_clean_up(
        lambda: split_into_segments(turns, conversations, leg_turns)
    )
    if segments.filter("leg > 0").isEmpty():
        trie = _sharded_trie(
            segments.selectExpr("*", "1L AS first_depth", _NULL_SUBTREE_SUMS),
            shard_turns,
        )
    else:
        trie = _build_segment_trie(segments, shard_turns, leg_turns)
    release(segments)
    return trie


def _build_segment_trie(
    segments: DataFrame, shard_turns: int, leg_turns: int
) -> PrefixTrie:
    """Build the trie when some conversations span multiple segments.

    Segments after the first form a separate trie, in which each anchor is a placeholder for the last node of a full
    segment. That trie is built twice: first to compute each anchor's subtree sums, then with those sums added to the
    preceding segments. Depths include the anchors until the final step.
    """
    stride = leg_turns + 1
    segments = segments.withColumn("first_depth", expr(f"greatest(1, leg * {stride})"))
    sums = _subtree_sums(segments.filter("leg > 0"), shard_turns, stride)
    with_sums = materialize(
        segments.join(sums.hint("merge"), ["conv_id", "leg"], "left")
    )
    head_trie, tail_trie = (
        _sharded_trie(with_sums.filter(predicate), shard_turns)
        for predicate in ("leg = 0", "leg > 0")
    )
    release(with_sums)

    nodes = head_trie.nodes.union(tail_trie.nodes.filter(f"depth % {stride} > 0"))
    endings = head_trie.endings.union(tail_trie.endings).filter(
        f"depth % {stride} < {leg_turns}"
    )
    return PrefixTrie(
        *(
            df.withColumn("depth", expr(f"depth - depth DIV {stride}"))
            for df in (nodes, endings)
        )
    )


def _subtree_sums(tail_segments: DataFrame, shard_turns: int, stride: int) -> DataFrame:
    """Return the subtree sums below each full segment as ``conv_id, leg, below``.

    An anchor is counted once in every earlier segment of its member conversation with the smallest id.
    """
    nodes = _sharded_trie(
        tail_segments.selectExpr("*", _NULL_SUBTREE_SUMS), shard_turns
    ).nodes
    # The node that an anchor represents is already counted as one leaf.
    anchors = nodes.filter(f"depth % {stride} = 0").selectExpr(
        "conv_id",
        f"depth DIV {stride} AS leg",
        "n_children",
        "n_leaves - 1 AS n_leaves",
        "saved_tokens",
    )
    segment_sums = (
        tail_segments.select("conv_id", "leg")
        .join(anchors.hint("merge"), ["conv_id", "leg"], "left")
        .fillna(0)
    )
    window_sql = "OVER (PARTITION BY conv_id ORDER BY leg DESC)"
    subtree_sums_sql = f"array(n_children, sum(n_leaves) {window_sql}, sum(saved_tokens) {window_sql}) AS below"
    return segment_sums.selectExpr("conv_id", "leg", subtree_sums_sql).withColumn(
        "leg", expr("leg - 1")
    )


def _sharded_trie(paths: DataFrame, shard_turns: int) -> PrefixTrie:
    """Build a trie from a materialized DataFrame with the ``PATH_FIELDS`` columns."""
    spark = paths.sparkSession
    splitters = _sample_shard_boundaries(
        paths, paths.selectExpr("sum(size(sizes) + 1)").first()[0] or 1, shard_turns
    )
    splitters_broadcast = spark.sparkContext.broadcast(
        (splitters, tuple(SplitterTrie.of([path for path, _ in splitters])))
    )

    @arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        keys = zip(path.to_pylist(), conv_id.to_pylist())
        return pa.array(
            [bisect_right(splitters_broadcast.value[0], key) for key in keys],
            pa.int32(),
        )

    sharded = paths.select(assign_shard("path", "conv_id").alias("shard"), *PATH_FIELDS)
    ordered = sharded.repartitionById(len(splitters) + 1, "shard").sortWithinPartitions(
        "shard", "path", "conv_id"
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in NUMERIC_COLUMNS), "ends array<bigint>"]
    )
    shard_results = materialize(
        ordered.mapInArrow(
            lambda batches: shard_nodes(
                batches, SplitterTrie(*splitters_broadcast.value[1])
            ),
            schema,
        )
    )
    return _merge_shard_tries(shard_results)


def _sample_shard_boundaries(
    paths: DataFrame, total_steps: int, shard_turns: int
) -> list[tuple[bytes, int]]:
    """Return the sorted ``path, conv_id`` lower bounds of all shards but the first, from a length-weighted sample.

    Boundaries only affect load balancing. If their paths together exceed the broadcast limit, the longest are dropped.
    """
    spark = paths.sparkSession
    num_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_splits(total_steps, shard_turns),
    )
    stride = max(1, total_steps // (num_shards * _SAMPLES_PER_SHARD))
    path_lengths = paths.selectExpr("path", "conv_id", "size(sizes) + 1L AS steps")
    sample = path_lengths.filter(
        f"pmod(xxhash64(conv_id), {stride}) < steps"
    ).withColumn("weight", greatest("steps", lit(stride)))
    cumulative_weights = sample.selectExpr(
        "*", "sum(weight) OVER (ORDER BY path, conv_id) AS reach"
    )
    steps_per_shard = num_splits(total_steps, num_shards)
    boundaries = cumulative_weights.filter(
        f"reach DIV {steps_per_shard} > (reach - weight) DIV {steps_per_shard}"
    )
    cumulative_sizes = boundaries.selectExpr(
        "path", "conv_id", "sum(steps) OVER (ORDER BY steps, conv_id) AS total"
    )
    within_limit = cumulative_sizes.filter(
        f"total * {_BROADCAST_BYTES_PER_STEP} <= {broadcast_limit(spark)}"
    )
    return sorted((bytes(row.path), row.conv_id) for row in within_limit.collect())


def _merge_shard_tries(shard_results: DataFrame) -> PrefixTrie:
    """Merge each splitter node's partial sums and propagate its smallest ``conv_id`` to its children and endings."""
    splitter_nodes = shard_results.filter("joint IS NOT NULL").groupBy(
        "joint", "parent_joint", "depth", "n_chars"
    )
    splitter_nodes = materialize(
        splitter_nodes.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
    )

    def with_min_conv_id(df: DataFrame, join_key: str) -> DataFrame:
        """Add the splitter node's smallest id. The broadcast is no larger than the splitter trie broadcast earlier."""
        return df.join(
            broadcast(
                splitter_nodes.selectExpr(f"joint AS {join_key}", "conv_id AS smallest")
            ),
            join_key,
            "left",
        )

    all_nodes = (
        shard_results.filter("joint IS NULL")
        .drop("ends")
        .unionByName(splitter_nodes, allowMissingColumns=True)
    )
    nodes = with_min_conv_id(all_nodes, "parent_joint").selectExpr(
        "conv_id",
        "depth",
        "coalesce(smallest, parent_conv_id) AS parent_conv_id",
        *SUM_COLUMNS,
        "n_chars",
    )
    endings = with_min_conv_id(shard_results.filter("size(ends) > 0"), "joint")
    return PrefixTrie(
        nodes,
        endings.selectExpr(
            "coalesce(smallest, conv_id) AS conv_id", "depth", "ends AS ids"
        ),
    )
