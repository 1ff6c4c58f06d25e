"""Cosine similarity join on sparse unit vectors, using prefix filtering to avoid a cross join.

Terms are ordered from rare to common. A vector's *suffix norm* at a term (the ``reach`` column) is
the L2 norm of its weights from that term on. The cosine of two vectors is at most the product of their
suffix norms at the first shared term, so a vector only needs to be indexed under terms where its suffix
norm is at least the threshold (Bayardo et al. 2007; Anastasiu and Karypis 2014). Common words are only
indexed when a text contains little else.

The vectors indexed under one term form a *block*. Each posting is shuffled once, to its block's task, and is never
materialized. Only blocks too large for a task's memory are split into tiles of bounded size, which go to different
tasks. Large volumes of postings are shuffled in compressed batches (*parcels*).

A task splits a large tile by the next shared term whenever that reduces work. It scores the resulting groups with
matrix multiplication and emits only the matches, each exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from askalike.kernels.tiles import SLACK, in_tile_order, score_sample, score_tiles
from askalike.operators.lookup import Lookup
from askalike.operators.parcels import in_parcels
from askalike.runtime.scratch import materialize

# Number of vectors on each side of a tile. A vector counts as one row per 32 terms, rounded up.
TILE_SETTING = "spark.askalike.tileRows"
DEFAULT_TILE_ROWS = 65_536

# Target number of vectors per task, counted as for tiles, so that the sort fits in memory.
_TASK_ROWS = 400_000
# Postings are batched from _TASK_ROWS / 4 rows upward. Above this many tasks, batches would be too small to help.
_MAX_BATCH_TASKS = 2000

SQUARED_LENGTH = (
    "least(aggregate(weights, 0D, (total, weight) -> total + weight * weight), 1D)"
)

_TERMS_PER_ROW = 32
_MAX_PUSHDOWN_TERMS = 200
_MAX_GRID_WIDTH = 8

# Unpacking one term of a vector costs about as much as scoring this many pairs.
_PAIRS_PER_ENTRY = 32

# Zero-weight sentinel appended to every vector. Its block holds the pairs with no further shared terms.
_END_TERM = -1
# Sentinel prepended to vectors that are compared without indexing, so that their tile can be split like a block.
_START_TERM = -2

_HAS_CANDIDATE_PAIRS = "n > 1 AND n_left > 0 AND n_right > 0"

# Default statistics for blocks that are not looked up.
_SINGLE_TILE_STATS = {
    "n": 2,
    "n_left": 1,
    "n_right": 1,
    "best_left": 1.0,
    "best_right": 1.0,
}

_VECTOR_COLUMNS = ("id", "members", "term_ids", "weights")


def matches_within(
    vectors: DataFrame,
    threshold: float,
    top: int | None = None,
    min_suffix_norm: float | None = None,
) -> DataFrame:
    """Return ``left, right, cosine`` once per pair of rows whose cosine, to nine decimals, is at least ``threshold``.

    ``vectors`` should be materialized. Besides ``id``, ``term_ids`` and ``weights``, it has a ``members`` column
    of any type, which is returned as ``left`` and ``right``. Terms that cannot be shared may be omitted.

    With ``top``, matches are returned in both directions, but a match may be dropped if ``top`` better ones
    are returned for its left row. A ``min_suffix_norm`` above the threshold indexes vectors under fewer
    terms. This is cheaper, but may miss pairs whose cosine is below that value.
    """
    postings = _extend_postings(
        _root_postings(vectors, "true", "true", "0"),
        max(threshold, min_suffix_norm or 0),
        math.sqrt(threshold),
    )
    return _match_postings(postings, threshold, top, one_way=True)


def matches_between(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    top: int | None = None,
    scope: str = "0",
) -> DataFrame:
    """Match ``left`` rows to ``right`` rows with the same integer ``scope``. See :func:`matches_within`.

    If both tables have a ``length`` column, their weights are divided by it lazily, at the point of use.
    """
    postings = _root_postings(left, "true", "false", scope).union(
        _root_postings(right, "false", "true", scope)
    )
    return _match_postings(
        _extend_postings(postings, threshold, threshold), threshold, top, one_way=False
    )


def build_inverted_index(vectors: DataFrame, threshold: float) -> DataFrame:
    """Build postings keyed by ``term_id`` that can be reused across :func:`matches_against` calls."""
    return _extend_postings(
        _root_postings(vectors, "false", "true", "0"), threshold, threshold
    )


def matches_against(
    queries: DataFrame, postings: DataFrame, threshold: float, top: int | None = None
) -> DataFrame:
    """Match a small table of ``queries`` against an inverted index. See :func:`matches_between`.

    Only the postings for the query terms are counted and shuffled. A short term list is pushed down to the scan,
    which skips most of a table that is sorted by ``term_id``.
    """
    query_postings = materialize(
        _extend_postings(
            _root_postings(queries, "true", "false", "0"), threshold, threshold
        )
    )
    terms = Lookup(query_postings.select("term_id").distinct(), "term_id")
    if terms.stats["rows"] <= _MAX_PUSHDOWN_TERMS:
        postings = postings.filter(
            col("term_id").isin([row.term_id for row in terms.table.collect()])
        )
    candidates = terms.join(postings).select(*query_postings.columns)
    # Running the broadcast filter twice is cheaper than materializing most of the postings again.
    return _match_postings(
        query_postings.union(candidates if terms.fits else materialize(candidates)),
        threshold,
        top,
        False,
    )


def matches_of_sample(
    sample: DataFrame, vectors: DataFrame, threshold: float, top: int
) -> DataFrame:
    """Like :func:`matches_between`, for a few thousand left rows whose terms would hit nearly every large block.

    If the sample can be broadcast, it is scored map-side against the stored ``vectors``, with no indexing or shuffle.
    """
    sample_lookup = Lookup(sample, "id")
    if not sample_lookup.fits:
        return matches_between(sample_lookup.table, vectors, threshold, top)

    def to_postings(rows: DataFrame, is_left: bool) -> DataFrame:
        tile_cols = (
            "0L AS block",
            "0L AS tile",
            f"sqrt({SQUARED_LENGTH}) AS reach",
            "array(0) AS path",
        )
        side_cols = f"{is_left} AS is_left", f"NOT {is_left} AS is_right"
        candidates = rows.selectExpr(*tile_cols, *_VECTOR_COLUMNS, *side_cols).filter(
            f"reach > {max(0, threshold - SLACK)}D"
        )
        sentinel_exprs = {
            "term_ids": f"concat(array({_START_TERM}L), term_ids, array({_END_TERM}L))",
            "weights": "concat(array(0D), weights, array(0D))",
        }
        return candidates.withColumns(
            {name: expr(value) for name, value in sentinel_exprs.items()}
        )

    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(
        to_postings(sample_lookup.table, True).toArrow()
    )
    score = partial(
        score_sample, threshold=threshold, top=top, tile_rows=_tile_rows(vectors)
    )
    return to_postings(vectors, False).mapInArrow(
        lambda batches: score(batches, broadcast_sample.value), _match_schema(vectors)
    )


def approximate_matches(
    vectors: DataFrame, threshold: float, top: int, min_norm_fraction: float
) -> tuple[DataFrame, Lookup | None]:
    """Return a subset of :func:`matches_within`, at a cost linear in the number of vectors.

    A vector is only indexed where its suffix norm is at least ``min_norm_fraction`` of its full norm. A block too large
    for a grid of a few tiles is randomly partitioned into single-tile cells. This is done twice so that the cells
    overlap, which means a pair may be returned twice. The second return value holds the ``id`` of each vector in such
    blocks, or is ``None`` if there are none.
    """
    min_suffix_norm = f"greatest({threshold}D, {min_norm_fraction}D * reach)"
    postings = _extend_postings(
        _root_postings(vectors, "true", "true", "0"),
        min_suffix_norm,
        math.sqrt(threshold),
    )
    (blocked, has_large_blocks, load), tile_rows = _assign_blocks(
        postings, threshold
    ), _tile_rows(vectors)
    is_oversized = f"double(n_left) * n_right > {(_MAX_GRID_WIDTH * tile_rows) ** 2}"
    approximate_ids = (
        Lookup(blocked.filter(is_oversized).select("id").distinct(), "id")
        if has_large_blocks
        else None
    )
    if approximate_ids is None or not approximate_ids.stats["rows"]:
        return _score_blocks(blocked, threshold, top, one_way=True, load=load), None
    replicated = blocked.withColumn(
        "deal", expr(f"explode(if({is_oversized}, array(0, 1), array(0)))")
    )
    cell = (
        f"xxhash64(block, deal, pmod(xxhash64(id, path, deal), ceil(n / {tile_rows})))"
    )
    overrides = {"block": cell, "n_left": 1, "n_right": 1}
    cells = replicated.withColumns(
        {
            name: expr(f"if({is_oversized}, {value}, {name})")
            for name, value in overrides.items()
        }
    )
    return (
        _score_blocks(cells, threshold, top, one_way=True, load=load),
        approximate_ids,
    )


def matches_in_groups(vectors: DataFrame, threshold: float, top: int) -> DataFrame:
    """Match ``is_left`` rows to ``is_right`` rows within each preassigned ``block``, regardless of their terms.

    ``n_left`` and ``n_right`` are the approximate row counts of the two sides. The output is as for
    :func:`matches_between`, except that a pair is returned once per shared block.
    """
    postings = vectors.selectExpr("*", "1D AS reach", "array(0) AS path")
    return _score_blocks(postings, threshold, top, one_way=False, by_term=False)


def norm_columns(vectors: DataFrame) -> list[str]:
    """Return the norm column that the weights still need to be divided by, if there is one."""
    return ["length"] if "length" in vectors.columns else []


def _squared_weight_sql(vectors: DataFrame) -> str:
    """Return the SQL expression for the square of a normalized ``weight``."""
    return (
        "(weight / length) * (weight / length)"
        if norm_columns(vectors)
        else "weight * weight"
    )


def _match_postings(
    postings: DataFrame, threshold: float, top: int | None, one_way: bool
) -> DataFrame:
    blocked, _, load = _assign_blocks(postings, threshold)
    return _score_blocks(blocked, threshold, top, one_way, load=load)


def _assign_blocks(
    postings: DataFrame, threshold: float
) -> tuple[DataFrame, bool, int]:
    """Add ``block`` and its sizes ``n``, ``n_left`` and ``n_right`` to postings, dropping those that cannot match.

    Also return whether any block has more pairs than fit in a tile, and the total row count across all tiles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    tile_rows = _tile_rows(postings)
    large_block_count = f"count_if(double(n_left) * n_right > {tile_rows**2})"
    load = f"coalesce(sum(n_left * ceil(n_right / {tile_rows}) + n_right * ceil(n_left / {tile_rows})), 0)"
    # Keep large blocks in the lookup even without candidate pairs, so that they are never treated as a single tile.
    in_lookup = f"{_HAS_CANDIDATE_PAIRS} OR greatest(n_left, n_right) > {tile_rows}"
    observation = Observation()
    excluded_rows = expr(
        f"coalesce(sum(if({in_lookup}, 0, greatest(n_left, n_right))), 0) AS unlisted"
    )
    block_stats = (
        _block_stats(postings, tile_rows)
        .observe(observation, excluded_rows)
        .filter(in_lookup)
    )
    blocks = Lookup(
        block_stats,
        ("parent", "term_id"),
        uses="n",
        crowded=large_block_count,
        load=load,
    )
    postings = postings.withColumn("block", expr("term_id ^ xxhash64(parent)"))
    if blocks.fits:
        joined = blocks.join(postings, *_SINGLE_TILE_STATS)
        unpruned_rows = 0
    else:
        # Joining all block stats would shuffle the postings again, and only the few blocks that are tiled need them.
        large_blocks = Lookup(
            blocks.table.filter(f"greatest(n_left, n_right) > {tile_rows}"), blocks.key
        )
        joined = large_blocks.join(postings, *_SINGLE_TILE_STATS, how="left").fillna(
            _SINGLE_TILE_STATS
        )
        unpruned_rows = observation.get["unlisted"]
    can_match = f"reach * greatest(if(is_left, best_right, 0), if(is_right, best_left, 0)) >= {threshold - SLACK}D"
    return (
        joined.filter(f"{_HAS_CANDIDATE_PAIRS} AND {can_match}"),
        blocks.stats["crowded"] > 0,
        blocks.stats["load"] + unpruned_rows,
    )


def _block_stats(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per block, with its sizes and the maximum suffix norm on each side."""
    rows = f"ceil(size(weights) / {_TERMS_PER_ROW})"
    return postings.groupBy("parent", "term_id").agg(
        expr("count(1) AS n"),
        *(
            expr(f"sum(if(is_{side}, {rows}, 0)) AS n_{side}")
            for side in ("left", "right")
        ),
        *(
            expr(f"max(if(is_{side}, reach, 0)) AS best_{side}")
            for side in ("left", "right")
        ),
    )


def _score_blocks(
    blocked: DataFrame,
    threshold: float,
    top: int | None,
    one_way: bool,
    by_term: bool = True,
    load: int = 0,
) -> DataFrame:
    entry_cost = _PAIRS_PER_ENTRY if by_term else None
    score = partial(
        score_tiles,
        threshold=threshold,
        top=top,
        one_way=one_way,
        entry_cost=entry_cost,
    )
    cores = blocked.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * math.ceil(load / (cores * _TASK_ROWS))
    # Scoring never reads the weights of skipped terms, and zeros compress to almost nothing in a shuffle.
    masked_weights = (
        "concat(array_repeat(0D, path[0]), slice(weights, path[0] + 1, size(weights)))"
    )
    tiled = _assign_tiles(
        blocked.withColumn("weights", expr(masked_weights)), _tile_rows(blocked)
    )
    if 4 * load >= _TASK_ROWS and n_tasks <= _MAX_BATCH_TASKS:
        with_task_id = tiled.withColumn(
            "task", expr(f"int(pmod(xxhash64(block, tile), {n_tasks}))")
        )
        packed, unpack = in_parcels(with_task_id, n_tasks, "task")

        def score_packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return score(
                in_tile_order(
                    unpack(payload for batch in batches for payload in batch["parcel"])
                )
            )

        return packed.mapInArrow(score_packed, _match_schema(blocked))
    partition_args = [n_tasks] if n_tasks > _MAX_BATCH_TASKS else []
    return (
        tiled.repartition(*partition_args, "block", "tile")
        .sortWithinPartitions("block", "tile", desc("reach"), "id")
        .mapInArrow(score, _match_schema(blocked))
    )


def _match_schema(vectors: DataFrame) -> StructType:
    members_type = vectors.schema["members"].dataType
    return (
        StructType()
        .add("left", members_type)
        .add("right", members_type)
        .add("cosine", "double")
    )


def _tile_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TILE_SETTING, str(DEFAULT_TILE_ROWS)))


def _root_postings(
    vectors: DataFrame, is_left: str, is_right: str, scope: str
) -> DataFrame:
    """Convert each vector to a posting with an empty path, using its scope as the block."""
    return vectors.selectExpr(
        "id",
        "members",
        f"array_append(term_ids, {_END_TERM}L) AS term_ids",
        "array_append(weights, 0D) AS weights",
        *norm_columns(vectors),
        f"{is_left} AS is_left",
        f"{is_right} AS is_right",
        f"bigint({scope}) AS block",
        "CAST(array() AS array<int>) AS path",
        f"sqrt(least(aggregate(weights, 0D, (total, weight) -> total + {_squared_weight_sql(vectors)}), 1D)) AS reach",
    )


def _extend_postings(
    postings: DataFrame, min_suffix_norm: float | str, min_left_norm: float
) -> DataFrame:
    """Index each posting under every later term where its suffix norm is at least ``min_suffix_norm`` (number or SQL).

    Terms on the path still count towards the suffix norm; skipped terms do not.
    """
    bound = f"pow(double({min_suffix_norm}) - {SLACK}D, 2)"
    squared_norms = f"""
        aggregate(slice(weights, first + 1, size(weights) - first - 1), array(reach * reach), (found, weight) ->
            if(element_at(found, -1) < {bound}, found,
               array_append(found, element_at(found, -1) - {_squared_weight_sql(postings)})))"""
    return (
        postings.selectExpr("*", "coalesce(try_element_at(path, -1) + 1, 0) AS first")
        .selectExpr("*", f"posexplode({squared_norms}) AS (step, squared_reach)")
        .filter(f"squared_reach >= {bound}")
        .selectExpr(
            *_VECTOR_COLUMNS,
            *norm_columns(postings),
            f"is_left AND squared_reach >= {(min_left_norm - SLACK) ** 2}D AS is_left",
            "is_right",
            "block AS parent",
            "term_ids[first + step] AS term_id",
            "array_append(path, first + step) AS path",
            "sqrt(squared_reach) AS reach",
        )
    )


def _assign_tiles(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Split each block into a tile grid, replicating left postings across one row and right ones down one column."""
    gridded = postings.selectExpr(
        "*",
        f"ceil(n_left / {tile_rows}) AS height",
        f"ceil(n_right / {tile_rows}) AS width",
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), height) AS grid_row",
        "pmod(xxhash64(id), width) AS grid_column",
    )
    tiles = """
        if(height * width = 1, array(0L), array_union(
            if(is_left, sequence(grid_row * width, grid_row * width + width - 1), array()),
            if(is_right, sequence(grid_column, height * width - 1, width), array())))"""
    return gridded.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        "block",
        "tile",
        "reach",
        "path",
        *_VECTOR_COLUMNS,
        *norm_columns(postings),
        "is_left AND tile DIV width = grid_row AS is_left",
        "is_right AND tile % width = grid_column AS is_right",
    )
