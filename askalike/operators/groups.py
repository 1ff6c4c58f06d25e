"""Groups of questions connected by duplicate labels, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from askalike.kernels.graph import EDGES_PER_CHUNK, local_leaders
from askalike.operators.catalogue import count_occurrences
from askalike.operators.lookup import Lookup
from askalike.runtime.scratch import materialize, materialize_with_metrics, release

# The number of graph edges that one task processes at a time.
GROUP_SETTING = "spark.askalike.localGroupRows"
DEFAULT_GROUP_ROWS = 250_000


def edges_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_SETTING, str(DEFAULT_GROUP_ROWS)))


def duplicate_links(pairs: DataFrame) -> DataFrame:
    """Return the distinct edges ``a < b`` between questions labelled as duplicates."""
    return _canonical_edges(pairs.filter("is_duplicate = 1"), "qid1", "qid2")


def duplicate_groups(pairs: DataFrame) -> DataFrame:
    """Return each ``qid`` with its occurrence count ``n``, ``group_id`` (the smallest qid) and ``group_size``."""
    leaders = connected_components(duplicate_links(pairs))
    members = count_occurrences(pairs).join(
        leaders.toDF("qid", "leader"), "qid", "left"
    )
    members = materialize(
        members.selectExpr("qid", "n", "coalesce(leader, qid) AS leader")
    )
    groups = members.groupBy("leader").agg(
        expr("min(qid) AS group_id"), expr("count(1) AS group_size")
    )
    non_singletons = Lookup(
        groups.filter("group_size > 1"), "leader", uses="group_size"
    )
    return non_singletons.join(
        members, "group_id", "group_size", how="left"
    ).selectExpr(
        "qid",
        "n",
        "coalesce(group_id, qid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, leader`` for the nodes of edges ``a, b``, one leader per component, by randomised contraction.

    Each iteration hashes the nodes and assigns each to the lowest-hash node reachable over the edges
    of any one task. Nodes with the same leader are merged. Even on a path graph this removes a constant
    fraction of the nodes, so the iteration count is logarithmic in the graph size (Boegeholz et al. 2020).
    The hash of a 64-bit id is one-to-one, so there are no ties. The last iteration is the one
    in which a single task processes all remaining edges.
    """
    leader_maps: list[Lookup] = []
    rows_per_task = max(1, edges_per_task(links.sparkSession))
    edges, metrics = materialize_with_metrics(links)
    while True:
        coalesced = edges.coalesce(1 + metrics["rows"] // rows_per_task)
        hashed = coalesced.selectExpr(
            "a",
            "b",
            *(f"xxhash64({len(leader_maps)}, {side}) AS lot_{side}" for side in "ab"),
        )
        candidates = hashed.mapInArrow(
            local_leaders, "node bigint, leader bigint, lot bigint"
        )
        leaders = Lookup(
            candidates.groupBy("node").agg(expr("min_by(leader, lot) AS leader")),
            "node",
        )
        leader_maps.append(leaders)
        previous_edges = edges
        if metrics["rows"] < min(rows_per_task, EDGES_PER_CHUNK):
            break
        for side in "ab":
            edges = leaders.join(edges, f"leader AS leader_{side}", on=side)
        edges, metrics = materialize_with_metrics(
            _canonical_edges(edges, "leader_a", "leader_b")
        )
        release(previous_edges)
    roots = leader_maps.pop()
    while leader_maps:
        resolved = roots.join(
            leader_maps.pop().table, "leader AS final", on="leader", how="left"
        )
        roots = Lookup(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader"), "node"
        )
    return roots.table


def _canonical_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    without_self_loops = df.filter(f"{src} != {dst}")
    return without_self_loops.selectExpr(
        f"least({src}, {dst}) AS a", f"greatest({src}, {dst}) AS b"
    ).distinct()
