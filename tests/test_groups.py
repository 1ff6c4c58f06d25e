import random

import numpy as np
import pyarrow as pa
import pytest

from askalike.kernels.graph import shortest_chains
from askalike.operators import groups
from askalike.operators.groups import GROUP_SETTING
from askalike.plans.groups import transitive_label_conflicts
from tests.support.tables import assert_matches_spec, assert_same_rows, write_dataset


def edges_to_pairs(edges):
    return [
        (pair_id, a, b, None, None, label)
        for pair_id, (a, b, label) in enumerate(edges)
    ]


def test_long_chain_across_partitions_forms_one_connected_component(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    chain_df = spark.range(300).selectExpr(
        "id + 5 AS qid1", "id + 6 AS qid2", "int(id != 99) AS is_duplicate"
    )
    expected = [
        (qid, 5, 100) if qid < 105 else (qid, 105, 201) for qid in range(5, 306)
    ]
    assert_same_rows(groups.duplicate_groups(chain_df).drop("n"), expected)


@pytest.mark.parametrize(
    "leaves, group_rows",
    [(0, "0"), (20_000, "6000")],
    ids=["by joins alone", "beside a hub"],
)
def test_conflict_detection_has_no_hop_limit(
    spark, tmp_path, settings, leaves, group_rows
):
    settings({GROUP_SETTING: group_rows})
    edges = [
        (0, 5000, 0),
        *((qid, qid + 1, 1) for qid in range(5000)),
        *((7, 9000 + n, 1) for n in range(leaves)),
    ]
    data_dir = write_dataset(tmp_path, question_pairs=edges_to_pairs(edges))
    assert_same_rows(
        transitive_label_conflicts(spark, data_dir), [(0, 0, 5000, 0, 5000)]
    )


def test_conflict_detection_scales_to_long_chain_with_many_conflicts(spark, tmp_path):
    rng = random.Random(7)
    negative_edges = [
        (rng.randrange(200_000), rng.randrange(200_000), 0) for _ in range(20_000)
    ]
    data_dir = write_dataset(
        tmp_path,
        question_pairs=edges_to_pairs(
            negative_edges + [(qid, qid + 1, 1) for qid in range(200_000)]
        ),
    )
    expected = [
        (pair_id, a, b, 0, abs(a - b))
        for pair_id, (a, b, _) in enumerate(negative_edges)
    ]
    assert_same_rows(transitive_label_conflicts(spark, data_dir), expected)


@pytest.mark.parametrize("seed", range(30))
def test_weighted_shortest_paths_match_floyd_warshall(seed):
    rng, distances = random.Random(seed), np.full((30, 30), np.inf)
    edges = {
        tuple(sorted(rng.sample(range(30), 2))): rng.randint(1, 1 + seed % 5)
        for _ in range(20 + 2 * seed)
    }
    for (u, v), hops in edges.items():
        distances[u, v] = distances[v, u] = hops
    for via in range(30):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    query_pairs = [(a, b) for a in range(30) for b in range(a)]
    endpoints = [
        dict(a=a, b=b, from_a=node == a, node=node, depth=0)
        for a, b in query_pairs
        for node in (a, b)
    ]
    edges = [dict(u=u, v=v, hops=hops) for (u, v), hops in edges.items()]
    expected = [
        (a, b, int(distances[a, b]) if distances[a, b] < np.inf else None)
        for a, b in query_pairs
    ]
    assert_same_rows(
        shortest_chains(pa.Table.from_pylist(edges), pa.Table.from_pylist(endpoints)),
        expected,
    )


@pytest.mark.parametrize("group_rows", ["1000", "0"], ids=["within tasks", "by joins"])
def test_shortest_paths_handle_hubs_cycles_and_leaf_nodes(
    spark, tmp_path, settings, group_rows
):
    settings({GROUP_SETTING: group_rows})
    rng = random.Random(6)
    edges = [(rng.randrange(40), rng.randrange(40), 1) for _ in range(45)]
    edges += [(leaf % 2, leaf, 1) for leaf in range(40, 240)] + [
        (leaf, leaf + 2, 1) for leaf in range(40, 200, 4)
    ]
    edges += [(rng.randrange(60), rng.randrange(60), 0) for _ in range(80)] + [
        (500, 501, 1),
        (501, 500, 0),
    ]
    data_dir = write_dataset(tmp_path, question_pairs=edges_to_pairs(edges))
    assert_matches_spec(
        transitive_label_conflicts(spark, data_dir),
        data_dir,
        "transitive_label_conflicts",
    )
