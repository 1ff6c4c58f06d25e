"""Substring deduplication: remove long passages that occur in an earlier document, using run-length indexes.

The corpus is far too large for one index, so it is sharded by content. Anchor occurrences are counted
(``kernels.anchors``) to route each candidate passage to the shard that contains its sources. Each shard
builds a run-length compressed Burrows-Wheeler transform of its sources, streams the passages through it, and marks
the long matches (``kernels.run_index``). Hashes are only used for routing: every removed byte was matched in an index.

Anchor counting shuffles about one record per 14 bytes, and the texts are shuffled once to extract the passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from askalike.llm.dealing import group_by_bucket
from askalike.llm.documents import (
    ROW_KEY_SQL,
    ROW_KEY_TYPE,
    select_keyed_texts,
    num_splits,
    texts,
)
from askalike.llm.kernels import anchors
from askalike.llm.kernels.packs import pack_schema
from askalike.llm.kernels.run_index import mark_repeats
from askalike.operators.lookup import Lookup
from askalike.runtime.scratch import (
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

WINDOW_BYTES = 50
BUCKET_BYTES = 6 << 20
SHARD_BYTES = 1 << 20
HOT_KEY_THRESHOLD = 2048


def remove_repeated_passages(
    documents: DataFrame, window_bytes: int = WINDOW_BYTES, **options: int
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_bytes, spans, kept, row_key`` for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window_bytes`` bytes that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross document boundaries.
    ``spans`` holds the maximal removed ranges (``start``, exclusive ``end``), and ``kept`` is the remaining text; it is
    binary because a span boundary may fall inside a multi-byte character.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are not
    compared with each other, so duplicate rows get the same result. Rows with a null id are left unchanged and
    cause no removals from other rows. Other columns are ignored, and empty input returns no rows.
    """
    span_lookup = Lookup(repeated_spans(documents, window_bytes, **options), "row_key")
    rows = span_lookup.join(
        select_keyed_texts(documents), "spans", how="left"
    ).selectExpr(
        "row_key", "binary(text) AS bytes", "coalesce(spans, array()) AS spans"
    )
    fragments_sql = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(bytes))),
                          (from, to) -> string(substring(bytes, int(from) + 1, int(to - from))))"""
    remaining_text_sql = f"binary(concat_ws('', {fragments_sql})) AS kept"
    return rows.selectExpr(
        "row_key.doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        remaining_text_sql,
        "row_key",
    )


def repeated_spans(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``row_key, spans`` for documents with repeated passages to remove.

    The last three parameters control task size and never affect the result: an anchor-counting bucket covers
    ``bucket_bytes`` of text, a shard holds ``shard_bytes`` of passages, and a passage or anchor shared by more than
    ``crowd`` documents is treated as a hot key and split across several shards.
    """
    if window_bytes < 8:
        raise ValueError("a window must have at least 8 bytes")
    with shuffle_cleanup(documents.sparkSession):
        routed = _route_passages(
            texts(documents, ROW_KEY_SQL).filter("doc_id IS NOT NULL"),
            window_bytes,
            bucket_bytes,
            crowd,
        )
        passages, stats = materialize_with_metrics(routed, bytes="sum(length(passage))")
    shard_sql = (
        f"pmod(xxhash64(route), {num_splits(stats['bytes'], shard_bytes)}) AS shard"
    )
    matches = (
        passages.selectExpr(
            shard_sql, "route", "role", "row_key", "row_key.doc_id", "start", "passage"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda rows: mark_repeats(rows, window_bytes),
            f"row_key {ROW_KEY_TYPE}, start bigint, end bigint",
        )
    )
    return _merge_overlapping_spans(matches)


def _route_passages(
    df: DataFrame, window_bytes: int, bucket_bytes: int, crowd: int
) -> DataFrame:
    num_buckets = num_splits(
        df.agg(F.sum(octet_length("text"))).first()[0], bucket_bytes
    )
    partition_segments = anchors.deal_segments
    resolve_anchors = anchors.settle_anchors
    extract_passages = anchors.cut_passages
    segments = df.select("doc_id", "text").mapInArrow(
        lambda batches: partition_segments(batches, window_bytes, crowd, num_buckets),
        pack_schema(anchors.SHUFFLED_SEGMENT, num_buckets),
    )
    by_anchor = group_by_bucket(segments, anchors.SHUFFLED_SEGMENT, num_buckets)
    requests = materialize(
        by_anchor.applyInArrow(
            lambda packed: resolve_anchors(packed, crowd, num_buckets),
            pack_schema(anchors.REQUEST, num_buckets),
        )
    )
    return (
        df.withColumn("bucket", expr(anchors.document_bucket_sql(num_buckets)))
        .groupBy("bucket")
        .cogroup(group_by_bucket(requests, anchors.REQUEST, num_buckets))
        .applyInArrow(
            lambda documents, packed: extract_passages(documents, packed, window_bytes),
            f"route bigint, role tinyint, row_key {ROW_KEY_TYPE}, start int, passage binary",
        )
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_sql = (
        "PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_start_flags = matches.withColumn(
        "opens", expr(f"start > coalesce(max(end) OVER ({window_sql} 1 PRECEDING), -1)")
    )
    spans = with_start_flags.withColumn(
        "run", expr(f"max(if(opens, start, NULL)) OVER ({window_sql} CURRENT ROW)")
    )
    spans = spans.groupBy("row_key", "run").agg(expr("max(end) AS end"))
    return spans.groupBy("row_key").agg(
        expr("sort_array(collect_list(struct(run AS start, end))) AS spans")
    )
