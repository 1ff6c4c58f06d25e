import random
from collections import Counter

import pytest

from askalike.llm.kernels.divide_skip import divide_skip
from askalike.llm.near_copies import find_near_duplicates
from tests.llm.support import (
    create_test_df,
    brute_force_jaccard_components,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def assert_matches_brute_force(
    spark, rows, shingle_size=5, threshold_percent=80, **kwargs
):
    actual = find_near_duplicates(
        create_test_df(spark, rows), shingle_size, threshold_percent, **kwargs
    ).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        brute_force_jaccard_components(rows, shingle_size, threshold_percent)
    )
    return actual


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_matches_brute_force_counting(seed):
    rng = random.Random(seed)
    posting_lists = [
        (sorted(rng.sample(range(60), size)), rng.randint(1, 4))
        for size in range(55, 0, -4)
    ]
    weights = Counter(
        record for postings, weight in posting_lists for record in postings * weight
    )
    for threshold in range(1, 30):
        expected = [
            record
            for record in range(seed, 60)
            if weights[record] >= threshold + record % 3
        ]
        assert (
            list(
                divide_skip(
                    posting_lists,
                    threshold,
                    lambda record: threshold + record % 3,
                    seed,
                )
            )
            == expected
        )


def test_edge_cases_and_pairs_at_threshold_match_brute_force(spark, either_size):
    tokens = [str(i) for i in range(300)]
    boundary_rows = [
        (20, tokens[:104]),
        (21, tokens[:84]),
        (22, tokens[150:254]),
        (23, tokens[150:233]),
    ]
    actual = assert_matches_brute_force(
        spark,
        make_edge_case_rows()
        + [(doc_id, " ".join(doc_tokens)) for doc_id, doc_tokens in boundary_rows],
    )
    retained_id_counts = Counter(row.doc_id for row in actual if row.kept)
    assert retained_id_counts == Counter(
        [None, None, -7, 1, 2, 3, 4, 5, 6, 6, 8, 9, 11, 20, 22, 23]
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 60)])
def test_mutated_copies_and_boilerplate_match_brute_force_across_slices(
    spark, width, percent
):
    rng = random.Random(6)
    texts = [generate_text(rng, 70).split() for _ in range(3)]
    boilerplate = generate_text(rng, 80).split()
    for _ in range(200):
        mutated = list(rng.choice(texts))
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            mutated[rng.randrange(len(mutated))] = generate_text(rng, 1)
        texts.append(mutated)
    texts += [
        boilerplate + generate_text(rng, rng.randint(3, 30)).split() for _ in range(100)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    assert_matches_brute_force(
        spark, rows, width, percent, bucket_bytes=30_000, slice_sets=12
    )


@pytest.mark.parametrize("slice_sets", [40, 1024])
def test_templated_pages_match_only_when_few_slots_differ(spark, slice_sets):
    rng = random.Random(17)
    swaps = [set(rng.sample(range(4, 104, 5), 8)) for _ in range(400)]
    rows = [
        (n, " ".join(f"{'ab'[i in swapped_slots]}{i}" for i in range(108)))
        for n, swapped_slots in enumerate(swaps)
    ]
    assert (
        200
        < sum(
            row.kept
            for row in assert_matches_brute_force(spark, rows, slice_sets=slice_sets)
        )
        < 380
    )


def test_two_level_shuffle_matches_brute_force(spark, few_rows_per_chunk):
    assert_matches_brute_force(spark, make_edge_case_rows(), bucket_bytes=5000)


def test_empty_input_returns_no_rows(nothing):
    assert find_near_duplicates(nothing).collect() == []
