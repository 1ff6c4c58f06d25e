"""Score texts with a context-mixing language model and a unigram baseline.

1. Read the texts once, split them into (previous word, word) pairs and partition those into blocks
   (``kernels.word_pieces``).
2. Count the contexts in each block, then shuffle to look up the corpus-wide counts for only those contexts
   (``kernels.context_counts``). The counts grow with the corpus and are never pruned or broadcast.
3. Train the mixer online on all training text. Each task updates its own copy over a sequence of blocks, and the
   resulting parameters are averaged (``kernels.context_mixing``).
4. Compute the bit cost of each block's distinct pairs with the trained mixer, and aggregate the costs per text.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from askalike.llm.dealing import group_by_bucket
from askalike.llm.documents import (
    TEXT_SQL,
    find_count_threshold,
    num_splits,
    small_arrow_batches,
)
from askalike.llm.kernels import word_pieces
from askalike.llm.kernels.context_counts import (
    NO_PART,
    answer,
    ask,
    relay_responses,
    relay_requests,
)
from askalike.llm.kernels.context_mixing import Mixer, initial_parameters, learn, price
from askalike.llm.kernels.packs import MESSAGE_SCHEMA, pack_schema
from askalike.llm.kernels.word_pieces import (
    BIT_UNITS,
    ROW_TOTALS,
    LINK,
    LOG_UNITS,
    PART_BITS,
    PIECE,
    BlockPartitioner,
)
from askalike.operators.lookup import broadcast_limit
from askalike.runtime.scratch import (
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
    release,
)

SMOOTHING = 0.5
BLOCK_PIECES = 1_000_000

# Maximum number of parts that send requests to one task. Above this, relay stages merge the requests first.
_FAN_IN = 512
_SAMPLES_PER_BLOCK = 256
_BYTES_PER_SAMPLED_PIECE = 64
_BLOCKS_PER_LINK_BUCKET = 8
_PARTS_PER_TASK = 4
# Message payloads are already compressed.
_NO_COMPRESSION = "none"


def score_texts(
    documents: DataFrame, teaches: str = "true", block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for every row.

    Both models are trained on the full text of the rows matching the SQL predicate ``teaches``. If no rows match, every
    byte costs 8 bits. Tokens are the ASCII-lowercased words plus one end-of-text marker per text. ``score`` is their
    log10 probability under the mixer, and ``bits_per_byte`` expresses it as a rate. ``base_score`` is their log10
    probability under a unigram model with add-0.5 smoothing. ``block_pieces`` controls the task size, which affects
    the training order but not the counts.

    A null or empty text consists of only the end-of-text marker. Texts and words are never truncated. Duplicate rows
    and rows with a null ID are trained on and scored like any other. Other columns are ignored, and empty input returns
    no rows.
    """
    with shuffle_cleanup(documents.sparkSession), small_arrow_batches(
        documents.sparkSession
    ):
        corpus = CountedCorpus(documents, teaches, block_pieces)
        return corpus.score(corpus.fit_mixer())


class CountedCorpus:
    """The materialized pairs and links of a corpus, with the training-set counts of all their contexts."""

    def __init__(
        self,
        documents: DataFrame,
        teaches: str = "true",
        block_pieces: int = BLOCK_PIECES,
    ):
        row_id_sql = f"4 * monotonically_increasing_id() + 2 * int(doc_id IS NULL) + int(({teaches}) IS TRUE) AS row"
        texts = documents.selectExpr(
            row_id_sql, "coalesce(bigint(doc_id), 0) AS doc_id", f"{TEXT_SQL} AS text"
        )
        layout = _plan_block_layout(texts, block_pieces)
        part_size = block_pieces // 2
        self._digests, stats = materialize_with_metrics(
            _digests(texts, layout, part_size), _NO_COMPRESSION
        )
        self._pairs = self._digests.filter("place = -1")
        self._n_parts = max(1, stats["rows"] // 2)
        self._links = materialize(
            _links(self._pairs, layout, part_size), _NO_COMPRESSION
        )
        self._first_link, self._fan_out = layout.n_blocks << PART_BITS, min(
            self._n_parts, _FAN_IN
        )

        requests = self._pairs.union(self._links).mapInArrow(
            partial(ask, fan_out=self._fan_out), MESSAGE_SCHEMA
        )
        n_words_sql = f"coalesce(sum(if(part = {NO_PART}, place, 0)), 0)"
        self._counts, stats = materialize_with_metrics(
            _lookup_context_counts(requests, self._n_parts),
            _NO_COMPRESSION,
            words=n_words_sql,
        )
        self._n_words = stats["words"]

    def fit_mixer(self) -> Mixer:
        """Train one mixer per partition and average the parameters.

        The number of partitions and their size both scale with the square root of the corpus size.
        """
        messages = self._pairs.union(self._links).union(
            self._counts.filter(f"part != {NO_PART}")
        )
        partitioned = _partition_round_robin(
            messages, math.isqrt(self._n_parts - 1) + 1
        )
        partial_sums = partitioned.mapInArrow(
            partial(learn, fan_out=self._fan_out),
            "place bigint, total double, uses double",
        )
        averaged = materialize(
            partial_sums.groupBy("place").agg(expr("sum(total) / sum(uses) AS value"))
        )
        parameters = initial_parameters()
        for index, value in averaged.collect():
            parameters[index] = value
        release(averaged)
        return Mixer.of(parameters)

    def score(self, mixer: Mixer) -> DataFrame:
        """Score the corpus as in :func:`score_texts`. This releases the pairs and counts, so call it only once."""
        parallelism = self._digests.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            num_splits(self._n_parts, _PARTS_PER_TASK), min(self._n_parts, parallelism)
        )
        parts = _partition_round_robin(
            self._pairs.union(
                self._counts.filter(f"part >= 0 AND part < {self._first_link}")
            ),
            n_tasks,
        )
        compute_costs = partial(price, fan_out=self._fan_out, mixer=mixer)
        costs = materialize(
            parts.mapInArrow(compute_costs, MESSAGE_SCHEMA), _NO_COMPRESSION
        )
        release(self._counts, self._links)
        scored_parts = _partition_round_robin(
            self._digests.filter("place = -2").union(costs), n_tasks
        )
        sums, stats = materialize_with_metrics(
            _sum_credits_by_text(scored_parts, n_tasks),
            tokens="coalesce(sum(n_tokens * (row % 2)), 0)",
        )
        release(self._digests, costs)
        log_total = math.log10(stats["tokens"] + SMOOTHING * (self._n_words + 1))
        return sums.selectExpr(
            "if(row % 4 < 2, doc_id, NULL) AS doc_id",
            "n_tokens",
            "n_known",
            f"{stats['tokens']}L AS train_tokens",
            f"log_counts / {LOG_UNITS} - n_tokens * {log_total!r}D AS base_score",
            f"-bits / {BIT_UNITS} * log10(2) AS score",
            f"bits / {BIT_UNITS} / n_bytes AS bits_per_byte",
        )


def _plan_block_layout(texts: DataFrame, block_pieces: int) -> BlockPartitioner:
    """Build a balanced partitioner from a sample of the pieces. Texts are sampled first, so few need tokenizing."""
    stride = max(1, block_pieces // _SAMPLES_PER_BLOCK)
    text_rate_sql = (
        f"least(1D, (1 + octet_length(text) / {_BYTES_PER_SAMPLED_PIECE}) / {stride})"
    )
    sampled_texts = texts.filter(f"abs(xxhash64(row) / {2**63}D) <= {text_rate_sql}")
    sampled_texts = sampled_texts.withColumn(
        "chance", expr(f"1 / ({stride} * {text_rate_sql})")
    )
    sampled_cells = sampled_texts.mapInArrow(
        word_pieces.sample_cells, "initial bigint, cell bigint"
    )
    cell_counts = materialize(
        sampled_cells.groupBy("initial", "cell").agg(expr("count(1) AS n"))
    )
    sizes = np.full(256, 1e-6)
    for initial, count in cell_counts.groupBy("initial").sum("n").collect():
        sizes[initial] = count
    hot_candidates = cell_counts.filter(f"n * {stride} > {block_pieces // 4}")
    threshold = find_count_threshold(
        hot_candidates, "n", broadcast_limit(texts.sparkSession) // 8
    )
    hot_cells = np.sort(
        hot_candidates.filter(f"n > {threshold}").toArrow()["cell"].to_numpy()
    )
    release(cell_counts)
    return BlockPartitioner(
        np.append(0, sizes.cumsum() / sizes.sum())
        * math.ceil(sizes.sum() * stride / block_pieces),
        hot_cells,
    )


def _digests(
    texts: DataFrame, layout: BlockPartitioner, max_prefixes: int
) -> DataFrame:
    layout_bc = texts.sparkSession.sparkContext.broadcast(tuple(layout))
    schema = pack_schema(PIECE, layout.n_blocks, True)
    partition_pieces = word_pieces.deal_pieces
    dedup_block = word_pieces.digest_block
    blocks = group_by_bucket(
        texts.mapInArrow(
            lambda batches: partition_pieces(
                batches, BlockPartitioner(*layout_bc.value)
            ),
            schema,
        ),
        PIECE,
        layout.n_blocks,
    )
    return blocks.applyInArrow(
        lambda packed: dedup_block(
            packed, BlockPartitioner(*layout_bc.value), max_prefixes
        ),
        MESSAGE_SCHEMA,
    )


def _links(pairs: DataFrame, layout: BlockPartitioner, max_links: int) -> DataFrame:
    first_block = layout.n_blocks
    merge_links = word_pieces.gather_links
    buckets = num_splits(layout.n_blocks, _BLOCKS_PER_LINK_BUCKET)
    packed_links = pairs.mapInArrow(
        partial(word_pieces.deal_links, buckets=buckets),
        pack_schema(LINK, buckets, True),
    )
    return group_by_bucket(packed_links, LINK, buckets).applyInArrow(
        lambda packed: merge_links(packed, first_block, max_links), MESSAGE_SCHEMA
    )


def _lookup_context_counts(
    requests: DataFrame, n_senders: int, hop: int = 1
) -> DataFrame:
    """Look up the corpus-wide counts for the keys in each request. Relay stages merge shared contexts to limit fan-in."""
    if n_senders <= _FAN_IN:
        return requests.groupBy("place").applyInArrow(answer, MESSAGE_SCHEMA)
    n_relays = num_splits(n_senders, _FAN_IN)
    fan_out = min(n_relays, _FAN_IN)
    routed = materialize(
        requests.withColumn("relay", pmod(xxhash64("part"), lit(n_relays)))
    )
    merged = routed.groupBy("place", "relay").applyInArrow(
        lambda reqs: relay_requests(reqs, fan_out, hop), MESSAGE_SCHEMA
    )
    responses = materialize(_lookup_context_counts(merged, n_relays, hop + 1))
    to_relays = responses.filter(f"part != {NO_PART}").withColumn(
        "origin", expr(f"place DIV {fan_out}")
    )
    cogrouped = routed.groupBy("place", "relay").cogroup(
        to_relays.groupBy("origin", "part")
    )
    forwarded = cogrouped.applyInArrow(
        lambda reqs, resps: relay_responses(reqs, resps, fan_out, hop), MESSAGE_SCHEMA
    )
    return forwarded.union(responses.filter(f"part = {NO_PART}"))


def _sum_credits_by_text(scored_parts: DataFrame, buckets: int) -> DataFrame:
    pre_aggregate = partial(
        word_pieces.credit_texts, smoothing=SMOOTHING, buckets=buckets
    )
    by_text = group_by_bucket(
        scored_parts.mapInArrow(pre_aggregate, pack_schema(ROW_TOTALS, buckets, True)),
        ROW_TOTALS,
        buckets,
    )
    return by_text.applyInArrow(
        word_pieces.sum_credits,
        ", ".join(f"{name} bigint" for name in ROW_TOTALS.names),
    )


def _partition_round_robin(messages: DataFrame, n_partitions: int) -> DataFrame:
    """Assign parts to partitions round-robin, then sort each partition by a hash of the part ID and by ``place``."""
    partition_id = expr(
        f"int((part DIV {2**PART_BITS} + part % {2**PART_BITS}) % {n_partitions})"
    )
    return messages.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        xxhash64("part"), "place"
    )
