import random
from hashlib import sha256

import numpy as np
import pytest

from askalike.llm import queries
from askalike.llm.kernels.run_index import RunIndex
from askalike.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    brute_force_remove_repeats,
)


def assert_matches_brute_force(spark, rows, window=50, **kwargs):
    actual = remove_repeated_passages(
        create_test_df(spark, rows), window, **kwargs
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.spans)), row.kept) for row in actual]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, window))


def build_run_index(text, window):
    return RunIndex(
        np.frombuffer(text, np.uint8), np.zeros(len(text), np.int64), window
    )


@pytest.mark.parametrize("size", [0, 1, 6, 40, 900])
@pytest.mark.parametrize("alphabet", [b"\x00", b"\x00\xff", b"abc"])
def test_matching_statistics_returns_longest_matches(size, alphabet):
    rng = random.Random(size)
    text = bytes(rng.choices(alphabet, k=size)) * 2
    patterns = [
        text[size // 3 :] + b"?" + bytes(rng.choices(alphabet, k=600)),
        alphabet,
        b"?",
    ]
    offsets = np.cumsum([0, *map(len, patterns)])
    lengths, positions = build_run_index(text, 20).matching_statistics(
        np.frombuffer(b"".join(patterns), np.uint8), offsets
    )
    suffixes = [
        pattern[start : start + 20]
        for pattern in patterns
        for start in range(len(pattern))
    ]
    for suffix, length, position in zip(suffixes, lengths, positions, strict=True):
        assert length == max(
            size for size in range(len(suffix) + 1) if suffix[:size] in text
        )
        assert text[position : position + length] == suffix[:length]


def test_repeated_text_adds_few_runs_to_index():
    text = generate_text(random.Random(2), 100).encode()
    assert (
        len(build_run_index(text * 50, 50).symbols)
        < len(build_run_index(text, 50).symbols) + 10
    )


def test_edge_cases_match_brute_force(spark, either_size):
    assert_matches_brute_force(spark, make_edge_case_rows())


def test_matches_require_fifty_bytes_and_cannot_span_document_boundaries(spark):
    text = generate_text(random.Random(3), 80).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[60:140]),
        (4, f"<{text[:49]}>"),
        (5, f"é{text[7:57]}>"),
    ]
    actual = (
        remove_repeated_passages(create_test_df(spark, [*rows, (0, "©" + text[7:56])]))
        .filter("size(spans) > 0")
        .collect()
    )
    assert [(row.doc_id, row.kept) for row in actual] == [(5, b"\xc3>")]


@pytest.mark.parametrize("window, crowd", [(50, 2048), (50, 16), (12, 2)])
def test_overlapping_and_frequent_passages_match_brute_force_across_shards(
    spark, window, crowd
):
    rng = random.Random(4)
    texts = [generate_text(rng, 60)]
    boilerplate = generate_text(rng, 15)
    for i in range(240):
        sources = rng.choices(texts, k=3)
        excerpts = [
            text[rng.randrange(len(text)) :][: rng.randint(20, 150)] for text in sources
        ]
        parts = [
            *excerpts,
            generate_text(rng, 8),
            boilerplate * (i % 3 == 0),
            "la " * rng.choice([0, 0, 20, 45]),
        ]
        texts.append("".join(rng.sample(parts, len(parts))))
    rows = list(zip(rng.sample(range(-500, 500), 281), texts + [boilerplate] * 40))
    assert_matches_brute_force(
        spark, rows, window, bucket_bytes=20_000, shard_bytes=150_000, crowd=crowd
    )


def test_two_level_shuffle_matches_brute_force(spark, few_rows_per_chunk):
    assert_matches_brute_force(spark, make_edge_case_rows(), bucket_bytes=5000)


def test_empty_input_returns_no_rows(nothing):
    assert remove_repeated_passages(nothing).collect() == []


def test_report_counts_bytes_and_spans(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, spans, remaining_bytes in brute_force_remove_repeats(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(remaining_bytes),
                n_removed,
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert sort_rows(
        queries.repeated_passages(spark, small_data).collect()
    ) == sort_rows(expected)
