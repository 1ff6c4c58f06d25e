import random
from hashlib import sha256

import pytest

from askalike.llm import queries
from askalike.llm.lines import dedup_lines
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    brute_force_deduplicate_lines,
)


def assert_matches_brute_force(spark, rows, max_edits, min_chars=1):
    actual = dedup_lines(
        create_test_df(spark, rows), max_edits, min_chars, variants_per_bucket=20_000
    )
    actual = actual.select("doc_id", "removed", "text").collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_deduplicate_lines(rows, max_edits, min_chars)
    )


def test_edge_cases_and_long_character_runs_match_brute_force(spark, either_size):
    long_run_rows = [
        (20, "a" * 2999),
        (21, "a" * 1500 + "🙂" + "a" * 1500 + "\n\n\nx\ny\r\n"),
        (22, "a" * 2997),
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + long_run_rows, 1)


def test_very_long_lines_are_compared_in_full(spark):
    line = generate_text(random.Random(15), 40_000)
    rows = [(1, line), (2, line[:100_000] + line[100_001:]), (3, f"<{line}>")]
    actual = (
        dedup_lines(create_test_df(spark, rows)).select("doc_id", "removed").collect()
    )
    assert sort_rows(actual) == [(1, []), (2, [0]), (3, [])]


@pytest.mark.parametrize("edits, min_chars", [(0, 1), (1, 1), (2, 6)])
def test_randomly_edited_lines_match_brute_force(spark, edits, min_chars):
    rng = random.Random(7)
    lines = [generate_text(rng, rng.randint(1, 5)) for _ in range(60)]
    for _ in range(240):
        line = rng.choice(lines)
        for _ in range(rng.randrange(5)):
            position = rng.choice([0, len(line), rng.randint(0, len(line))])
            line = (
                line[:position]
                + rng.choice(["", "a", "ß", "🙂"])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    assert_matches_brute_force(
        spark, [(-i, "\n".join(lines[i::40])) for i in range(40)], edits, min_chars
    )


def make_similar_line_rows():
    rng = random.Random(16)
    return [
        (n, "\n".join(generate_text(rng, rng.randrange(3)) for _ in range(8)))
        for n in range(40)
    ] + [(40, None)]


def test_two_level_shuffle_matches_brute_force(spark, few_rows_per_chunk):
    actual_df = dedup_lines(
        create_test_df(spark, make_similar_line_rows()), variants_per_bucket=100
    ).select("doc_id", "removed", "text")
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_deduplicate_lines(make_similar_line_rows(), 1)
    )


def test_report_counts_lines_and_hashes_remaining_text(spark, tmp_path):
    create_test_df(spark, make_similar_line_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            1 if doc_id == 40 else 8,
            len(removed),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, removed, text in brute_force_deduplicate_lines(
            make_similar_line_rows(), 1
        )
    ]
    assert sort_rows(queries.line_dedup(spark, tmp_path).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert dedup_lines(nothing).collect() == []
