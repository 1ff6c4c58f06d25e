"""Encode conversations as paths of 128-bit digests, split into *segments* (the ``leg`` column) to bound the row size.

Every full segment is followed by another that starts with an *anchor*: a step with no text that hashes all earlier
segments. Two continuation segments therefore share a prefix only as far as their full conversations do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from askalike.llm.kernels.trie import STEP_BYTES
from askalike.operators.lookup import Lookup
from askalike.operators.ranking import number_rows
from askalike.runtime.scratch import materialize


def split_into_segments(
    turns: DataFrame, conversations: DataFrame | None, turns_per_segment: int
) -> DataFrame:
    """Split conversations into segments and return ``conv_id, leg, path, sizes`` for each.

    ``leg`` is the zero-based segment index, ``path`` holds the step digests and ``sizes`` the text lengths in code points.
    """
    steps = materialize(
        _turn_steps(turns, conversations).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    turn_counts = steps.groupBy("conv_id").agg(expr("count(step.size) AS n"))
    long_conversations = Lookup(
        turn_counts.filter(f"n >= {turns_per_segment}"), "conv_id", uses="n"
    )
    if not long_conversations.stats["rows"]:
        return _collect_segment_paths(steps.selectExpr("*", "0L AS leg"))
    with_counts = long_conversations.join(steps, "n", how="left")
    unsplit = _collect_segment_paths(
        with_counts.filter("n IS NULL").selectExpr("*", "0L AS leg")
    )
    segments = materialize(
        _collect_segment_paths(
            _assign_segments(
                with_counts.dropna(subset=["n", "step"]), turns_per_segment
            )
        )
    )
    return unsplit.unionByName(segments.filter("leg = 0")).unionByName(
        _add_anchors(segments, turns_per_segment)
    )


def _turn_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return ``conv_id, step`` for each turn, plus a row with a null step for each row of ``conversations``."""
    filled = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    digest_sql = (
        f"left(sha2(concat(length(role), ':', role, text), 256), {2 * STEP_BYTES})"
    )
    steps = filled.selectExpr(
        "conv_id", f"struct(turn, {digest_sql} AS digest, length(text) AS size) AS step"
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return steps.dropna(subset="conv_id").selectExpr(
        "bigint(conv_id) AS conv_id", "step"
    )


def _assign_segments(steps: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add each step's segment index as ``leg``. Range partitioning spreads a conversation's sort over many tasks."""
    numbered = number_rows(steps, "conv_id", "step", "serial").rows
    offsets = Lookup(
        numbered.groupBy("conv_id", "n").agg(expr("min(row_no) AS first")),
        "conv_id",
        uses="n",
    )
    return offsets.join(numbered, "first").withColumn(
        "leg", expr(f"(row_no - first) DIV {turns_per_segment}")
    )


def _collect_segment_paths(steps: DataFrame) -> DataFrame:
    segments = steps.groupBy("conv_id", "leg").agg(
        expr("sort_array(collect_list(step)) AS steps")
    )
    return segments.selectExpr(
        "conv_id",
        "leg",
        "unhex(concat_ws('', steps.digest)) AS path",
        "steps.size AS sizes",
    )


def _add_anchors(segments: DataFrame, turns_per_segment: int) -> DataFrame:
    """Return the segment following each full one, prefixed with its anchor. If no turns remain, it is just the anchor.

    An anchor is the XOR of the earlier segments' digests, each salted with its segment index, so the window function
    only processes 16 bytes per segment.
    """
    digests = segments.filter(f"size(sizes) = {turns_per_segment}").selectExpr(
        "conv_id",
        "leg + 1 AS leg",
        "sha2(concat(binary(string(leg)), path), 256) AS digest",
    )
    halves = (
        f"bigint(conv(substring(digest, {start}, 16), 16, -10))" for start in (1, 17)
    )
    running_xors = (
        f"lpad(hex(bit_xor({half}) OVER (PARTITION BY conv_id ORDER BY leg)), 16, '0')"
        for half in halves
    )
    anchors = digests.selectExpr(
        "conv_id", "leg", f"unhex({' || '.join(running_xors)}) AS anchor"
    )
    return anchors.join(segments.hint("merge"), ["conv_id", "leg"], "left").selectExpr(
        "conv_id",
        "leg",
        "anchor || coalesce(path, X'') AS path",
        "array(0) || coalesce(sizes, array()) AS sizes",
    )
