"""Label conflicts: pairs labelled non-duplicate whose questions are connected by a path of duplicate labels.

Long paths consist mostly of nodes of degree one or two. Such a node can be contracted without changing any
distance: its two edges are replaced by one of their summed length, and a search endpoint on it advances to its
neighbours (Miller and Reif 1985). This contracts paths and trees in a logarithmic number of iterations.

The graph is an edge table of ``group_id, u < v, hops``. Each query pair ``a, b`` has two *endpoints*, rows of
``group_id, a, b, from_a, node, depth`` that track the position and depth of the search from each side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from askalike.kernels.graph import shortest_chains
from askalike.operators.catalogue import join_pair_sides
from askalike.operators.groups import duplicate_groups, duplicate_links, edges_per_task
from askalike.operators.lookup import Lookup
from askalike.runtime.parallel import concurrently
from askalike.runtime.scratch import materialize, release

_ENDPOINTS_PER_TASK = 10_000
_CONTRACTION_CUTOFF = 4
_ARCS_PER_SLICE = 10_000
_MIN_ARC_BUDGET = 64

_ENDPOINT_COLUMNS = ("a", "b", "from_a", "node")


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Return ``id, qid1, qid2, group_id, hops`` for each label-0 pair within a duplicate group.

    ``hops`` is the length of the shortest path of label-1 pairs between the two questions.
    """
    groups = Lookup(
        duplicate_groups(pairs).select("qid", "n", "group_id"), "qid", uses="n"
    )
    negatives = join_pair_sides(
        pairs.filter("is_duplicate = 0").select("id", "qid1", "qid2"),
        groups,
        "group_id",
        "n",
    )
    # Use the more frequent question as the source ``a``, so that one search can serve many pairs.
    endpoint_exprs = (
        "if((n1, qid1) > (n2, qid2), qid1, qid2) AS a",
        "if(a = qid1, qid2, qid1) AS b",
    )
    same_group = negatives.filter("group_id1 = group_id2")
    conflicts = materialize(
        same_group.selectExpr(
            "id", "qid1", "qid2", "group_id1 AS group_id", *endpoint_exprs
        )
    )
    query_pairs = conflicts.filter("a != b").select("group_id", "a", "b").distinct()
    endpoints = query_pairs.selectExpr(
        "*", "stack(2, true, a, false, b) AS (from_a, node)", "0 AS depth"
    )
    edges = groups.join(duplicate_links(pairs), "group_id", on="a")
    edges = edges.selectExpr("group_id", "a AS u", "b AS v", "1 AS hops")
    min_hops = (
        reduce(DataFrame.union, _shortest_path_lengths(edges, endpoints))
        .groupBy("a", "b")
        .agg(expr("min(hops) AS hops"))
    )
    with_hops = Lookup(min_hops, ("a", "b")).join(conflicts, "hops", how="left")
    return with_hops.selectExpr(
        "id", "qid1", "qid2", "group_id", "if(a = b, 0, hops) AS hops"
    )


def _shortest_path_lengths(edges: DataFrame, endpoints: DataFrame) -> list[DataFrame]:
    """Return DataFrames of candidate ``a, b, hops`` rows that include each pair's shortest path length.

    Groups are contracted until they fit in one task. Oversized groups that cannot be contracted are searched by joins.
    """
    max_edges, path_lengths, graph = (
        edges_per_task(edges.sparkSession),
        [],
        _materialize_graph(edges, endpoints),
    )
    iterations_left = 3 * graph[0].count().bit_length()
    while True:
        sizes = _group_sizes(*graph, max_edges)
        edges, endpoints = (
            sizes.join(df, "fits", "n_ends").filter("n_ends > 0") for df in graph
        )
        if not sizes.stats["large"]:
            return [*path_lengths, _search_in_tasks(edges, endpoints)]
        if sizes.stats["small"]:
            path_lengths.append(
                materialize(
                    _search_in_tasks(edges.filter("fits"), endpoints.filter("fits"))
                )
            )

        edges, endpoints = (
            df.filter("NOT fits").drop("fits", "n_ends") for df in (edges, endpoints)
        )
        low_degree = Lookup(_low_degree_nodes(edges, seed=iterations_left), "node")
        if low_degree.stats["rows"] <= _CONTRACTION_CUTOFF or not iterations_left:
            return [*path_lengths, *_search_by_joins(edges, endpoints)]
        previous_graph, graph, iterations_left = (
            graph,
            _materialize_graph(*_contracted(edges, endpoints, low_degree)),
            iterations_left - 1,
        )
        release(*previous_graph, sizes.table, low_degree.table)
        path_lengths.append(
            materialize(
                _frontier_intersections(graph[1])
                .filter("hops IS NOT NULL")
                .select("a", "b", "hops")
            )
        )


def _group_sizes(edges: DataFrame, endpoints: DataFrame, max_edges: int) -> Lookup:
    combined = edges.selectExpr("group_id", "true AS is_edge").union(
        endpoints.selectExpr("group_id", "false")
    )
    sizes = combined.groupBy("group_id").agg(
        expr("count(1) AS n"),
        expr(f"count_if(is_edge) <= {max_edges} AS fits"),
        expr("count_if(NOT is_edge) AS n_ends"),
    )
    conflict_metrics = {
        "small": "count_if(fits AND n_ends > 0)",
        "large": "count_if(NOT fits AND n_ends > 0)",
    }
    return Lookup(sizes, "group_id", uses="n", **conflict_metrics)


def _materialize_graph(edges: DataFrame, endpoints: DataFrame) -> list[DataFrame]:
    return concurrently(
        edges.sparkSession, lambda: materialize(edges), lambda: materialize(endpoints)
    )


def _search_in_tasks(edges: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Search each group in memory. If it has many conflicts, shard them across tasks and replicate its edges."""
    n_shards = f"ceil(n_ends / {_ENDPOINTS_PER_TASK})"
    replicated_edges = edges.selectExpr(
        "group_id", "u", "v", "hops", f"explode(sequence(0, {n_shards} - 1)) AS share"
    )
    sharded_endpoints = endpoints.selectExpr(
        "group_id",
        *_ENDPOINT_COLUMNS,
        "depth",
        f"pmod(xxhash64(a, b), {n_shards}) AS share",
    )
    cogrouped = replicated_edges.groupBy("group_id", "share").cogroup(
        sharded_endpoints.groupBy("group_id", "share")
    )
    return cogrouped.applyInArrow(shortest_chains, "a bigint, b bigint, hops int")


def _arcs(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("group_id", "stack(2, u, v, v, u) AS (node, next)", "hops")


def _low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return nodes with at most two ``arcs``. ``leaves`` flags a node for removal if it hashes below its neighbours."""
    arcs_expr = "array_distinct(array(min(struct(next, hops)), max(struct(next, hops)))) AS arcs"
    nodes = (
        _arcs(edges)
        .groupBy("group_id", "node")
        .agg(expr(arcs_expr), expr("count(1) AS degree"))
    )
    removal_expr = f"forall(arcs, arc -> xxhash64({seed}, node) < xxhash64({seed}, arc.next)) AS leaves"
    return nodes.filter("degree <= 2").selectExpr(
        "group_id", "node", "arcs", removal_expr
    )


def _contracted(
    edges: DataFrame, endpoints: DataFrame, low_degree: Lookup
) -> tuple[DataFrame, DataFrame]:
    for side in "uv":
        edges = (
            low_degree.join(edges, "leaves", on=side, how="left")
            .filter("leaves IS NOT TRUE")
            .drop("leaves")
        )
    shortcuts = low_degree.table.filter("leaves AND size(arcs) = 2").selectExpr(
        "group_id",
        "arcs[0].next AS u",
        "arcs[1].next AS v",
        "arcs[0].hops + arcs[1].hops AS hops",
    )
    steps_expr = (
        "inline(if(leaves, arcs, array(named_struct('next', node, 'hops', 0))))"
    )
    advanced = (
        low_degree.join(endpoints, "arcs", "leaves", how="left")
        .selectExpr("*", steps_expr)
        .withColumn("node", col("next"))
    )
    return (
        shortcuts.unionByName(edges)
        .groupBy("group_id", "u", "v")
        .agg(expr("min(hops) AS hops")),
        advanced.groupBy("group_id", *_ENDPOINT_COLUMNS).agg(
            expr("min(depth + hops) AS depth")
        ),
    )


def _frontier_intersections(endpoints: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate by pair and node, returning ``hops`` (null unless both searches reached it) and ``extra_aggs``."""
    return endpoints.groupBy("a", "b", "node").agg(
        *map(expr, ["if(count(1) = 2, int(sum(depth)), NULL) AS hops", *extra_aggs])
    )


def _search_by_joins(edges: DataFrame, endpoints: DataFrame) -> list[DataFrame]:
    """Run a bidirectional search for all pairs at once. A node is ``open`` until it is expanded at its minimum depth.

    One side pauses while its frontier has far more outgoing arcs than the other's, so the searches meet at a
    high-degree node instead of expanding it.
    """
    arcs, degrees = _sliced_arcs(edges)
    visited = endpoints.selectExpr(*_ENDPOINT_COLUMNS, "depth", "true AS open")
    path_lengths = []
    to_release = []
    while True:
        visited = materialize(
            degrees.join(visited, "n_arcs", how="left").fillna(0, "n_arcs")
        )
        release(*to_release)
        progress = Lookup(
            _search_progress(visited),
            ("a", "b"),
            uses="n",
            unfinished="count_if(NOT finished)",
        )
        path_lengths.append(progress.table.filter("finished").select("a", "b", "hops"))
        if not progress.stats["unfinished"]:
            return path_lengths
        own_arcs = "if(from_a, ahead_a, ahead_b)"
        opposite_arcs = "if(from_a, ahead_b, ahead_a)"
        active = progress.join(visited, "finished", "ahead_a", "ahead_b").filter(
            "NOT finished"
        )
        active = active.withColumn(
            "moves",
            expr(f"{own_arcs} <= greatest(2 * {opposite_arcs}, {_MIN_ARC_BUDGET})"),
        )
        frontier = active.filter("moves AND open AND n_arcs > 0")
        frontier = frontier.withColumn(
            "slice", expr(f"explode(sequence(0, (n_arcs - 1) DIV {_ARCS_PER_SLICE}))")
        )
        expanded = frontier.join(arcs, ["node", "slice"]).selectExpr(
            "a", "b", "from_a", "next", "depth + hops", "true"
        )
        candidates = (
            active.selectExpr(*_ENDPOINT_COLUMNS, "depth", "open AND NOT moves AS open")
            .union(expanded)
            .groupBy(*_ENDPOINT_COLUMNS)
        )
        to_release = [visited]
        visited = candidates.agg(expr("min(struct(depth, open)) AS best")).select(
            *_ENDPOINT_COLUMNS, "best.*"
        )


def _search_progress(visited: DataFrame) -> DataFrame:
    """Return each pair's best ``hops`` so far, its frontier arc counts, and whether that distance is final."""
    frontier_filters = {"a": "open AND from_a", "b": "open AND NOT from_a"}
    arc_counts = [
        f"sum(if({condition}, n_arcs, 0)) AS ahead_{side}"
        for side, condition in frontier_filters.items()
    ]
    min_depths = [
        f"min(if({condition}, depth, NULL)) AS nearest_{side}"
        for side, condition in frontier_filters.items()
    ]
    return (
        _frontier_intersections(visited, *arc_counts, *min_depths)
        .groupBy("a", "b")
        .agg(
            expr("min(hops) AS hops"),
            expr("sum(ahead_a) AS ahead_a"),
            expr("sum(ahead_b) AS ahead_b"),
            expr("count(1) AS n"),
            expr(
                "(min(nearest_a) + min(nearest_b) + 1 < coalesce(min(hops), double('inf'))) IS NOT TRUE AS finished"
            ),
        )
    )


def _sliced_arcs(edges: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return ``node, slice, next, hops`` in both directions and an ``n_arcs`` lookup. High-degree nodes are salted."""
    degrees = Lookup(
        _arcs(edges).groupBy("node").agg(expr("count(1) AS n_arcs")),
        "node",
        uses="n_arcs",
    )
    salt_expr = f"pmod(xxhash64(next), ceil(n_arcs / {_ARCS_PER_SLICE})) AS slice"
    salted_arcs = degrees.join(_arcs(edges), "n_arcs").selectExpr(
        "node", salt_expr, "next", "hops"
    )
    return materialize(salted_arcs), degrees.for_other_rows()
