"""Near-duplicate detection with an exact Jaccard similarity join on word shingles, using T-occurrence search.

1. Identical texts are deduplicated into one *node*.
2. The document frequency of every shingle is counted (``kernels.census``). Shingles unique to one document only
   contribute to its set size, so most documents are filtered out here.
3. Two similar sets share one of their rarest shingles. Sets containing such a shingle are assigned to the *block*
   of the most typical of them, the *pivot*, so a cluster of near duplicates lands in few blocks.
4. Blocks are split into slices of bounded size, each searched with DivideSkip (``kernels.divide_skip``). Only sets
   that are still not connected to the pivot probe the other slices. The cost of a large cluster of near duplicates
   is therefore linear in its size, and no edge needed for connectivity is lost.
5. Connected components are computed from the resulting edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from askalike.llm.dealing import group_by_bucket
from askalike.llm.documents import (
    select_keyed_texts,
    replicate_rows,
    num_splits,
    small_arrow_batches,
)
from askalike.llm.kernels.census import (
    POSTING,
    count_document_frequencies,
    partition_postings,
    collect_shingle_sets,
)
from askalike.llm.kernels.divide_skip import link_tile
from askalike.llm.kernels.packs import pack_schema
from askalike.operators.groups import connected_components
from askalike.operators.lookup import Lookup
from askalike.runtime.scratch import (
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
PERCENT = 80
BUCKET_BYTES = 2 << 20
SLICE_SETS = 1024

# A set with more shared shingles than this counts as multiple sets when sizing a slice.
_SHINGLES_PER_SET = 500


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = PERCENT,
    bucket_bytes: int = BUCKET_BYTES,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept, row_key`` for every row.

    Each document is represented by its distinct shingles of ``shingle_size`` words, with ASCII letters lowercased;
    a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two documents match if their Jaccard
    similarity is at least ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component,
    and one row with that id is marked ``kept`` per component. ``bucket_bytes`` and ``slice_sets`` control task size
    and never affect the result.

    Null texts and texts without words match nothing. Texts are never truncated. Duplicate rows match like any other
    duplicates. Rows with a null id also match, but ``component_id`` is null only if the component has no other id.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with shuffle_cleanup(documents.sparkSession), small_arrow_batches(
        documents.sparkSession
    ):
        hashed = select_keyed_texts(documents).withColumn(
            "digest", expr("substring(unhex(sha2(text, 256)), 1, 16)")
        )
        rows = hashed.groupBy(
            "digest", "row_key", octet_length("text").alias("bytes")
        ).count()
        rows = materialize(
            rows.withColumn(
                "seniority", expr("struct(row_key.doc_id IS NULL AS nameless, row_key)")
            )
        )
        nodes = _build_node_lookup(rows)
        buckets = num_splits(nodes.stats["text_bytes"], bucket_bytes)
        sets = materialize(
            _shared_shingle_sets(
                _node_texts(hashed, nodes), shingle_size, threshold_pct, buckets
            )
        )
        component_labels = connected_components(
            _links(sets.filter("size(shared) > 0"), threshold_pct, slice_sets)
        )

    labelled = nodes.table.join(sets.select("node", "size"), "node").join(
        component_labels, "node", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "digest", "n", "size", "first", "coalesce(leader, node) AS leader"
        )
    )
    components = (
        labelled.filter("size > 0")
        .groupBy("leader")
        .agg(expr("min(first) AS first"), expr("sum(n) AS n"))
    )
    components = Lookup(components.filter("n > 1"), "leader", uses="n")
    digest_results = components.join(
        labelled, "first.row_key AS keeper", how="left"
    ).select("digest", "n", "size", "keeper")
    row_results = Lookup(digest_results, "digest", uses="n").join(
        rows, "size", "keeper"
    )
    return row_results.withColumn(
        "nth", expr("explode(sequence(1, count))")
    ).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "coalesce(keeper, row_key).doc_id AS component_id",
        "keeper IS NULL OR (keeper = row_key AND nth = 1) AS kept",
        "row_key",
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return replicate_rows(
        documents,
        find_near_duplicates(documents, **options).selectExpr(
            "row_key", "kept AS copies"
        ),
    )


def _build_node_lookup(rows: DataFrame) -> Lookup:
    """Build a lookup from each ``digest`` to its node id, row count and ``first`` row."""
    first_row_sql = "min(struct(seniority AS first, count > 1 AS repeated)) AS top"
    texts = rows.groupBy("digest", "bytes").agg(
        expr("sum(count) AS n"), expr(first_row_sql)
    )
    texts = texts.selectExpr(
        "digest", "bytes", "n", "top.*", "monotonically_increasing_id() AS node"
    )
    return Lookup(
        texts,
        "digest",
        uses="n",
        text_bytes="sum(bytes)",
        repeated="count_if(repeated)",
    )


def _node_texts(hashed: DataFrame, nodes: Lookup) -> DataFrame:
    """Return one ``node, text`` row per node. Only texts whose first row is duplicated need a shuffle."""
    first_rows = nodes.join(
        hashed, "node", "first.row_key AS first", "repeated"
    ).filter("row_key = first")
    texts = first_rows.filter("NOT repeated").select("node", "text")
    return (
        texts.union(first_rows.filter("repeated").select("node", "text").distinct())
        if nodes.stats["repeated"]
        else texts
    )


def _shared_shingle_sets(
    texts: DataFrame, shingle_size: int, threshold_pct: int, buckets: int
) -> DataFrame:
    schema = pack_schema(POSTING, buckets)
    postings = texts.mapInArrow(
        lambda batches: partition_postings(batches, shingle_size, buckets), schema
    )
    counted = group_by_bucket(postings, POSTING, buckets).applyInArrow(
        lambda packed: count_document_frequencies(packed, buckets), schema
    )
    return group_by_bucket(counted, POSTING, buckets).applyInArrow(
        lambda packed: collect_shingle_sets(packed, threshold_pct),
        "node bigint, size bigint, rarity double, shared array<bigint>",
    )


def _links(sets: DataFrame, threshold_pct: int, slice_sets: int) -> DataFrame:
    """Return edges ``a, b`` that yield the same connected components as the full set of similar pairs."""

    def search_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(sets.select("node", "size", "shared"), "node").groupBy(
            "pivot", "slice", "party"
        )
        return tiles.applyInArrow(
            lambda tile: link_tile(tile, threshold_pct),
            "pivot bigint, node bigint, label bigint",
        )

    members, stats = materialize_with_metrics(
        _assign_slices(_block_members(sets, threshold_pct), slice_sets),
        most_slices="max(slices)",
    )
    own_slices_sql = (
        "explode(if(node = pivot, sequence(0, slices - 1), array(slice))) AS slice"
    )
    assignments = members.selectExpr("pivot", "node", own_slices_sql, "0 AS party")
    labelled = search_tiles(
        assignments.selectExpr("*", "node AS label", "true AS indexed", "true AS asks")
    )
    if (stats["most_slices"] or 1) > 1:
        labelled = materialize(labelled)
        split_block_members = members.filter("slices > 1 AND node != pivot").join(
            labelled, ["pivot", "node"]
        )
        labelled = labelled.union(
            search_tiles(_assign_tiles(materialize(split_block_members)))
        )
    return labelled.filter("node != label").selectExpr("node AS a", "label AS b")


def _block_members(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign sets to blocks by prefix filtering and return ``pivot, node, n_shared, hosts``.

    A pair with a required overlap of k shingles shares one before the last k - 1 of either set. The smaller set needs
    a larger fraction to overlap, so its prefix is shorter; ``hosts`` marks sets assigned through that shorter prefix.
    """
    long_prefix_len = f"size(shared) - ({threshold_pct} * size + 99) DIV 100 + 1"
    short_prefix_len = f"size(shared) - ({2 * threshold_pct} * size + {99 + threshold_pct}) DIV {100 + threshold_pct} + 1"
    prefixes = sets.selectExpr(
        "node",
        "size(shared) AS n_shared",
        f"{short_prefix_len} AS hosting",
        "shiftleft(bigint(rarity * 1e6), 40) + shiftrightunsigned(xxhash64(node), 24) AS oddness",
        f"slice(shared, 1, int({long_prefix_len})) AS prefix",
    ).selectExpr(
        "node",
        "n_shared",
        "hosting",
        "oddness",
        "posexplode(prefix) AS (place, shingle)",
    )
    pivots = prefixes.groupBy("shingle").agg(
        expr("count(1) AS n"),
        expr("min_by(node, if(place < hosting, oddness, NULL)) AS pivot"),
    )
    assigned = Lookup(
        pivots.filter("n > 1 AND pivot IS NOT NULL"), "shingle", uses="n"
    ).join(prefixes, "pivot")
    return materialize(
        assigned.groupBy("pivot", "node", "n_shared").agg(
            expr("bool_or(place < hosting) AS hosts")
        )
    )


def _assign_slices(members: DataFrame, slice_sets: int) -> DataFrame:
    """Add each member's ``slice`` and ``load``, and its block's ``slices`` and ``host_slices`` counts.

    A block that fits in one slice is not split. In larger blocks, members flagged ``hosts`` fill the first slices.
    """
    members = members.withColumn(
        "load", expr(f"greatest(1, n_shared / {_SHINGLES_PER_SET}) / {slice_sets}")
    )
    blocks = members.groupBy("pivot").agg(
        expr("count(1) AS n"),
        expr("sum(load) AS total"),
        expr("ceil(sum(if(hosts, load, 0))) AS host_slices"),
        expr("ceil(sum(if(hosts, 0, load))) AS guest_slices"),
    )
    large_blocks = Lookup(blocks.filter("total > 1 AND n > 2"), "pivot", uses="n")
    slice_sql = "if(hosts, pmod(xxhash64(node), host_slices), host_slices + pmod(xxhash64(node), guest_slices))"
    return large_blocks.join(
        members, "host_slices", "guest_slices", how="left"
    ).selectExpr(
        "pivot",
        "node",
        "hosts",
        "load",
        "host_slices",
        "coalesce(host_slices + guest_slices, 1) AS slices",
        f"coalesce({slice_sql}, 0) AS slice",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each batch (``party``) of sets not connected to the pivot with every other slice.

    Every similar pair includes a set flagged ``hosts``, so unflagged sets only probe the slices of flagged ones.
    """
    unconnected = members.filter("label != pivot")
    batch_counts = Lookup(
        unconnected.groupBy("pivot").agg(expr("ceil(sum(load)) AS parties")), "pivot"
    )
    other_slices_sql = "explode(array_remove(sequence(0, if(hosts, slices, host_slices) - 1), slice)) AS slice"
    own_batch_sql = "pmod(xxhash64(node, 1), parties) AS party"
    all_batches_sql = "explode(sequence(0, parties - 1))"
    member_columns = ("pivot", "node", "label")
    probe_side = batch_counts.join(unconnected, "parties").selectExpr(
        *member_columns, other_slices_sql, own_batch_sql, "true AS asks"
    )
    index_side = batch_counts.join(members, "parties").selectExpr(
        *member_columns, "slice", all_batches_sql, "false"
    )
    return probe_side.union(index_side).withColumn("indexed", ~col("asks"))
