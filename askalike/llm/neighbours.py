"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Top-level vantage points are chosen from a sample. Each vector is assigned to the *cell* of the nearest one, and large
cells are hash-partitioned by id into several shards. A query probes only the cells that the relaxed triangle inequality
cannot prune. Each vector goes to one shard, whose task builds its tree once and streams any number of queries through
it, so task memory does not depend on the size of either table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from askalike.llm.documents import num_splits
from askalike.llm.kernels.cells import CellIndex, assign_cells, route_queries, split_by
from askalike.llm.kernels.vantage import search_shards
from askalike.runtime.scratch import materialize, materialize_with_metrics, release

RELAX = 3.0
MIN_RECALL = 0.98
NUMBERS_PER_TASK = 1 << 20
SAMPLE_NUMBERS = 1 << 21

_SAMPLES_PER_SHARD = 128
_LEAST_SAMPLES_PER_CELL = 16
_COLUMNS = "width int, vec_id bigint, vector array<double>"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float = RELAX,
    min_recall: float = MIN_RECALL,
    numbers_per_task: int = NUMBERS_PER_TASK,
    sample_numbers: int = SAMPLE_NUMBERS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches, excluding its own id.

    Both tables have ``vec_id`` and ``embedding``. Scores are exact double-precision inner products, with ties broken
    by smaller id. A cell or branch is pruned if the triangle inequality shows that it contains nothing ``relax`` times
    closer than the current k-th best, so ``relax=1`` is an exact search. Each shard first calibrates the factor on
    some of its queries, lowering it until they reach ``min_recall`` against brute force. A shard holds about
    ``numbers_per_task`` vector components. Cells are fitted on at most ``sample_numbers`` components, but all vectors
    are searched.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Only vectors of the same dimension are compared. For duplicate ids, only the lexicographically
    smallest vector is used. Other columns are ignored, and empty input returns no rows.
    """
    if relax < 1 or k < 1:
        raise ValueError("relax and k must be at least 1")
    sharded = shard_rows(vectors, queries, k, relax, numbers_per_task, sample_numbers)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        sharded.repartition(num_partitions, "shard")
        .sortWithinPartitions("shard", "asks", xxhash64("vec_id"))
        .mapInArrow(
            lambda batches: search_shards(
                batches, k, relax, min_recall, numbers_per_task
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def shard_rows(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float,
    numbers_per_task: int,
    sample_numbers: int,
) -> DataFrame:
    """Return ``shard, asks, width, vec_id, vector``, with each vector in one shard and each query in all it probes."""
    sc = vectors.sparkSession.sparkContext
    # Ties are broken by smaller id, so keep the first k copies of a vector, plus one in case the query is among them.
    duplicate_rank_sql = (
        "row_number() OVER (PARTITION BY vector ORDER BY vec_id) AS nth"
    )
    candidates, stats = materialize_with_metrics(
        _valid_vectors(vectors)
        .selectExpr("*", duplicate_rank_sql)
        .filter(f"nth <= {k + 1}")
        .drop("nth"),
        numbers="sum(width)",
    )
    indexes = _fit_shard_indexes(
        candidates,
        stats["rows"],
        stats["numbers"] or 1,
        numbers_per_task,
        sample_numbers,
    )

    centres_broadcast = sc.broadcast(
        {dim: index.centres for dim, index in indexes.items()}
    )
    assigned = candidates.mapInArrow(
        lambda batches: assign_cells(batches, centres_broadcast.value),
        f"{_COLUMNS}, cell int, radius double",
    )
    assigned = materialize(assigned)
    release(candidates)
    num_shards = expr(f"int(ceil(sum(width) / {numbers_per_task})) AS shards")
    # One row per cell fitted on the bounded sample, plus one per vector dimension missing from the sample.
    cells = materialize(
        assigned.groupBy("width", "cell").agg(num_shards, expr("max(radius) AS radius"))
    )
    routing_broadcast = sc.broadcast(
        ({dim: tuple(index) for dim, index in indexes.items()}, cells.toArrow())
    )

    vector_rows = assigned.join(broadcast(cells), ["width", "cell"]).withColumn(
        "part", pmod(xxhash64("vec_id"), "shards")
    )
    query_rows = _valid_vectors(queries).mapInArrow(
        lambda batches: route_queries(batches, *routing_broadcast.value, k, relax),
        f"{_COLUMNS}, cell int, shards int",
    )
    query_rows = query_rows.withColumn(
        "part", expr("explode(sequence(0L, shards - 1))")
    )
    columns = "xxhash64(width, cell, part) AS shard", "width", "vec_id", "vector"
    return vector_rows.selectExpr(*columns, "false AS asks").union(
        query_rows.selectExpr(*columns, "true")
    )


def _valid_vectors(df: DataFrame) -> DataFrame:
    is_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = df.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    by_id = valid.groupBy(
        expr("size(embedding) AS width"), expr("bigint(vec_id) AS vec_id")
    )
    return by_id.agg(expr("cast(min(embedding) AS array<double>) AS vector"))


def _fit_shard_indexes(
    vectors: DataFrame,
    num_rows: int,
    num_components: int,
    numbers_per_task: int,
    sample_numbers: int,
) -> dict[int, CellIndex]:
    """Fit a cell index for each vector dimension in a hash-based sample, with roughly one cell per shard."""
    fraction = min(
        1.0,
        _SAMPLES_PER_SHARD
        * num_splits(num_components, numbers_per_task)
        / max(1, num_rows),
        sample_numbers / num_components,
    )
    sampled = vectors.selectExpr("*", "xxhash64(vec_id, 1) AS lot").filter(
        f"abs(lot / {2**63}D) <= {fraction}D"
    )
    bounded = sampled.selectExpr(
        "*", "sum(width) OVER (ORDER BY lot, width) AS total"
    ).filter(f"total <= {sample_numbers}")
    sample = bounded.toArrow().sort_by("total")
    return {
        dim: CellIndex.of(
            group,
            math.ceil(
                len(group)
                * min(dim / fraction / numbers_per_task, 1 / _LEAST_SAMPLES_PER_CELL)
            ),
        )
        for dim, group in split_by(sample.combine_chunks().to_batches(), "width")
    }
