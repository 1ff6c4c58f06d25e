"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest

from askalike.llm.legs import split_into_segments
from askalike.llm.prefix_trie import prefix_trie
from tests.llm.support import create_test_df, sort_rows, brute_force_trie_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations where a third are identical and the rest diverge from shared prefixes at every depth."""
    rng = random.Random(count)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "héllo 🙂"),
        ("use", "rhi"),
        ("", ""),
    ]
    conv_ids = rng.sample(range(-50, 5000), count)
    return {
        conv_id: (
            turns[:3]
            if i % 3 == 0
            else rng.choices(turns, [9, 3, 2, 1, 1], k=rng.randrange(7))
        )
        for i, conv_id in enumerate(conv_ids)
    }


def build_trie(spark, conversations, **kwargs):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = create_test_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return prefix_trie(
        create_test_df(spark, rows, SCHEMA).selectExpr("*", "0 AS path", "0 AS depth"),
        conv_ids_df,
        **kwargs,
    )


def collect_nodes(trie):
    return sort_rows(trie.with_ending_digests().drop("n_chars").collect())


@pytest.mark.parametrize(
    "count, shard_turns", [(1, 100), (12, 1), (400, 50), (3000, 10**6)]
)
def test_matches_brute_force_for_any_shard_size(spark, count, shard_turns):
    assert collect_nodes(
        build_trie(spark, generate_conversations(count), shard_turns=shard_turns)
    ) == sort_rows(brute_force_trie_nodes(generate_conversations(count)))


def test_matches_brute_force_when_splitters_exceed_broadcast_limit(spark, as_if_large):
    assert collect_nodes(
        build_trie(spark, generate_conversations(400), shard_turns=50)
    ) == sort_rows(brute_force_trie_nodes(generate_conversations(400)))


@pytest.mark.parametrize("leg_turns", [1, 3])
def test_segmented_conversations_match_brute_force(spark, leg_turns):
    assert collect_nodes(
        build_trie(
            spark, generate_conversations(400), shard_turns=150, leg_turns=leg_turns
        )
    ) == sort_rows(brute_force_trie_nodes(generate_conversations(400)))


def test_segmented_conversations_match_brute_force_without_broadcast(
    spark, as_if_large
):
    assert collect_nodes(
        build_trie(spark, generate_conversations(400), leg_turns=2)
    ) == sort_rows(brute_force_trie_nodes(generate_conversations(400)))


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 6) AS conv_id", "0 AS turn", "'' role", "'' text"
    )
    segments = split_into_segments(turns_df, None, 100).filter("conv_id = -1").collect()
    assert sorted(len(segment.sizes) for segment in segments) == [1, 100, *[101] * 99]
    assert len({segment.path for segment in segments}) == len(segments)


def test_duplicate_conversations_are_spread_across_shards(spark):
    conversations = generate_conversations(900)
    id_groups = [
        row.ids
        for row in build_trie(spark, conversations, shard_turns=150).endings.collect()
    ]
    assert sorted(conv_id for group in id_groups for conv_id in group) == sorted(
        conversations
    )
    duplicate_groups = [
        group
        for group in id_groups
        if conversations[group[0]] == next(iter(conversations.values()))
    ]
    assert len(duplicate_groups) >= 6 and max(map(len, duplicate_groups)) < 100


def test_edge_cases_match_brute_force(spark):
    long_text = "x" * 300_000
    rows = [
        (1, 5, "user", long_text + "a"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text + "b"),
        *[(2**62, 7, "user", "again")] * 2,
        (None, 0, "user", "nobody's"),
        *((3, turn, "user", "again") for turn in range(1500)),
    ]
    expected = {
        1: [("", ""), ("user", long_text + "a")],
        2: [("", ""), ("user", long_text + "b")],
        2**62: [("user", "again")] * 2,
        3: [("user", "again")] * 1500,
    }
    assert collect_nodes(prefix_trie(create_test_df(spark, rows, SCHEMA))) == sort_rows(
        brute_force_trie_nodes(expected)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row.n_convs
        for row in prefix_trie(create_test_df(spark, rows, SCHEMA)).nodes.collect()
    ] == [2, 2, 2]


def test_empty_input_has_no_root_node(spark):
    assert collect_nodes(prefix_trie(create_test_df(spark, [], SCHEMA))) == []
