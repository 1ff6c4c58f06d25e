import random

import duckdb
import pyarrow as pa
import pytest

from askalike.functions.edits import SMALL_TABLE_CELLS, edit_distance
from askalike.kernels import edit_bands
from askalike.kernels.edit_bands import banded_distance


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + "".join(rng.choices(alphabet, k=rng.randrange(3)))
            + text[pos + rng.randrange(3) :]
        )
    return text


@pytest.mark.parametrize("first_bound", [1, 3, 64])
def test_banded_distance_matches_full_levenshtein_for_any_initial_bound(first_bound):
    rng = random.Random(first_bound)
    pairs = [("", ""), ("", "abc"), ("a" * 50 + "b" * 50, "b" * 50 + "a" * 50)]
    for _ in range(1500):
        alphabet = rng.choice(["ab", "abcdefgh "])
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 5, 40, 200])))
        edited_text = apply_random_edits(
            rng, text, rng.choice([0, 1, 4, 30, 200]), alphabet
        )
        pairs.append(
            (text[rng.choice([0, 0, 9]) :], edited_text[: rng.choice([None, -9])])
        )
    reference_query = (
        "SELECT list_transform(?, lambda pair: levenshtein(pair[1], pair[2]))"
    )
    (expected,) = duckdb.execute(reference_query, [pairs]).fetchone()
    assert [banded_distance(*pair, first_bound) for pair in pairs] == expected


def test_long_near_duplicates_use_narrow_band(monkeypatch):
    rng = random.Random(2)
    bounds = []
    original_distance_within = edit_bands._distance_within
    text = "".join(rng.choices("abcdefgh ", k=7000))
    monkeypatch.setattr(
        edit_bands,
        "_distance_within",
        lambda a, b, bound: bounds.append(bound)
        or original_distance_within(a, b, bound),
    )
    assert (
        banded_distance(
            text,
            "".join("x" if pos % 70 == 0 else char for pos, char in enumerate(text)),
        )
        == 100
    )
    assert bounds == [64, 128]


@pytest.mark.parametrize("small_table", [0, SMALL_TABLE_CELLS])
def test_edit_distance_matches_spark_levenshtein(spark, small_table):
    rng, alphabet = random.Random(5), "aéé伛🙂 "
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 30, 199, 201, 1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, n_edits, alphabet))
        for text in texts
        for n_edits in (0, 2, 300)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, texts[-1]), (texts[-1], None), (texts[2], texts[-1])],
        "a string, b string",
    )
    comparison_df = pairs_df.selectExpr(
        "*", "levenshtein(a, b) AS expected"
    ).withColumn("found", edit_distance("a", "b", small_table))
    assert all(row.found == row.expected for row in comparison_df.collect())


def test_short_text_distances_match_banded_distance_across_64_bit_boundaries(
    monkeypatch,
):
    rng = random.Random(3)
    lengths = (0, 1, 63, 64, 65, 127, 128, 129, 200)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("ab", "abcé伛🙂 ")
        for length in lengths
    ]
    pairs = [
        (a, b)
        for a in texts
        for b in [*texts, apply_random_edits(rng, a, 3, "ab")[:200]]
    ]
    expected = [banded_distance(*pair) for pair in pairs]
    monkeypatch.delattr(edit_bands, "_distance_within")
    assert (
        edit_bands.edit_distances(
            *map(pa.array, zip(*pairs)), SMALL_TABLE_CELLS
        ).to_pylist()
        == expected
    )
