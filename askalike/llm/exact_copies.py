"""Exact deduplication in pure Spark SQL, using deterministic block naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer content id (the
``name`` column). Adjacent pairs of ids are then assigned ids in the same way, level by level, until each document
has a single id. Ids come from comparing full contents rather than hashes, so distinct texts never share an identity.

The corpus is shuffled once, in rows no larger than a block; each subsequent level shuffles half as many ids as
the previous one.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from askalike.llm.documents import select_keyed_texts, replicate_rows
from askalike.operators.lookup import Lookup
from askalike.runtime.scratch import shuffle_cleanup, materialize_with_metrics

BLOCK_BYTES = 1024

# Like Spark's range partitioner, id assignment samples the input first to balance its shuffle.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_HITS = 8


def find_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group equal texts and return ``doc_id, keep_id, group_size, kept, text_sha256, identity, row_key`` per row.

    Texts are compared in full, after lower-casing A to Z if ``ignore_case`` is set. Null text is treated as
    empty. Exactly one row per duplicate group is marked ``kept``: the one with the largest id, with null ids
    sorting lowest and ties broken deterministically. Other columns are ignored, and empty input returns no rows.
    """
    identities = compute_text_identities(documents, ignore_case, block_bytes)
    groups = identities.groupBy("identity").agg(
        expr("max(row_key) AS keeper"), expr("sum(n_rows) AS size")
    )
    duplicate_groups = Lookup(groups.filter("size > 1"), "identity", uses="size")
    rows = duplicate_groups.join(identities, "keeper", "size", how="left").selectExpr(
        "*", "explode(sequence(1, n_rows)) AS nth"
    )
    return rows.selectExpr(
        "row_key.doc_id AS doc_id",
        "coalesce(keeper, row_key).doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "nth = 1 AND (size IS NULL OR keeper = row_key) AS kept",
        "text_sha256",
        "identity",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their original columns."""
    return replicate_rows(
        documents,
        find_exact_duplicates(documents, ignore_case).selectExpr(
            "row_key", "kept AS copies"
        ),
    )


def compute_text_identities(
    documents: DataFrame, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``row_key, n_rows, text_sha256, identity``, where ``identity`` is a text's final level and content id."""
    normalized_sql = (
        f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
        if ignore_case
        else "text"
    )

    def split_into_blocks(rows: DataFrame) -> DataFrame:
        """Split each text into fixed-size blocks. An empty text yields one empty block."""
        block_starts_sql = f"sequence(1, greatest(1, length(bytes)), {block_bytes})"
        return (
            rows.selectExpr("row_key", f"binary({normalized_sql}) AS bytes")
            .selectExpr(
                "row_key",
                "sha2(bytes, 256) AS text_sha256",
                f"transform({block_starts_sql}, at -> substring(bytes, at, {block_bytes})) AS blocks",
            )
            .selectExpr(
                "row_key",
                "text_sha256",
                "1L AS n_rows",
                "posexplode_outer(blocks) AS (place, content)",
            )
        )

    level_results = []
    pending = select_keyed_texts(documents)
    split_fn = split_into_blocks
    may_be_skewed = True
    with shuffle_cleanup(documents.sparkSession):
        while True:
            # A pair is no more frequent than its elements, so once a level has no skew, later levels have none either.
            hot_keys = (
                _find_skewed_contents(
                    split_fn(pending.sample(_SAMPLE_FRACTION, seed=0))
                )
                if may_be_skewed
                else None
            )
            blocks_with_ids, may_be_skewed = (
                _assign_content_ids(split_fn(pending), hot_keys),
                hot_keys is not None,
            )
            level_df, stats = materialize_with_metrics(
                _collect_content_ids(blocks_with_ids),
                unfinished="count_if(size(names) > 1)",
            )
            identity_sql = f"named_struct('level', {len(level_results)}, 'name', names[0]) AS identity"
            level_results.append(
                level_df.filter("size(names) = 1").selectExpr(
                    "row_key", "n_rows", "text_sha256", identity_sql
                )
            )
            if not stats["unfinished"]:
                return reduce(DataFrame.union, level_results)
            pending, split_fn = level_df.filter("size(names) > 1"), _pairs


def _pairs(rows: DataFrame) -> DataFrame:
    """Split each row's content ids into non-overlapping adjacent pairs. A leftover last id forms its own block."""
    pairs_sql = "transform(sequence(1, size(names), 2), at -> slice(names, at, 2))"
    return rows.selectExpr(
        "row_key",
        "text_sha256",
        "n_rows",
        f"posexplode_outer({pairs_sql}) AS (place, content)",
    )


def _find_skewed_contents(sample: DataFrame) -> DataFrame | None:
    """Find hot keys: contents that would fill a large share of a partition.

    Return ``content, given``, where ``given`` is a preassigned negative id, or None if there is no skew.
    There are at most twice as many hot keys as shuffle partitions, which bounds the broadcast size.
    """
    max_hot_keys = 2 * int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sample.rollup("content").count().filter(f"count >= {_MIN_SAMPLE_HITS}")
    candidates = counts.selectExpr("*", "-1 - monotonically_increasing_id() AS given")
    candidates, stats = materialize_with_metrics(
        candidates, total="max(count)", highest="max(if(content IS NULL, 0, count))"
    )
    if not stats["rows"] or stats["highest"] * max_hot_keys <= stats["total"]:
        return None
    return candidates.filter(f"count * {max_hot_keys} > {stats['total']}").drop("count")


def _assign_content_ids(blocks: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Add a content id, ``name``, to each block: the sorted position of the first occurrence of its ``content``.

    Contents in ``hot_keys`` use their preassigned ids, and their blocks are spread evenly across partitions. The
    choice of hot keys affects only load balancing, since every content gets an id either way.
    """
    if hot_keys is None:
        blocks = blocks.withColumn("given", expr("bigint(NULL)"))
    else:
        blocks = blocks.join(broadcast(hot_keys), "content", "left")
    keyed_blocks = blocks.withColumns(
        {
            "content": expr("if(given IS NULL, content, NULL)"),
            "lane": expr(
                "if(given IS NULL, xxhash64(content), xxhash64(row_key, place))"
            ),
        }
    )
    sorted_blocks = keyed_blocks.repartition("lane").sortWithinPartitions(
        "lane", "content"
    )
    return sorted_blocks.withColumn(
        "position", monotonically_increasing_id()
    ).withColumn(
        "name", expr("coalesce(given, min(position) OVER (PARTITION BY lane, content))")
    )


def _collect_content_ids(blocks: DataFrame) -> DataFrame:
    """Collect each document's content ids into ``names``. Duplicate rows are merged and counted in ``n_rows``."""
    return blocks.groupBy("row_key", "text_sha256").agg(
        expr("sum(if(place = 0, n_rows, 0)) AS n_rows"),
        expr("sort_array(collect_set(struct(place, name))).name AS names"),
    )
