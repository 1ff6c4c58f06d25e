import random
from collections import Counter

import numpy as np
import pytest

from askalike.llm import queries
from askalike.llm.documents import ROW_KEY_SQL
from askalike.llm.mixing import mix_sources, mixed_documents
from tests.llm.support import create_test_df, make_edge_case_rows, sort_rows, words
from tests.support.tables import assert_same_rows

SCHEMA = "doc_id bigint, text string, source string"


def create_corpus_df(spark, documents_per_source, word_counts):
    rng = random.Random(9)
    sources = Counter(documents_per_source).elements()
    return create_test_df(
        spark,
        [
            (n, "w " * rng.choice(word_counts), source)
            for n, source in enumerate(sources)
        ],
        SCHEMA,
    )


def summarize_by_source(mix_pdf):
    grouped = mix_pdf.fillna({"source": "null"}).groupby("source")
    return grouped.agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    """In code point order, Z, a, b, é and null get weights 1, 2, 3, 1 and 2. b is capped first, then a after redistribution."""
    mix_pdf = mix_sources(
        create_corpus_df(spark, {"Z": 50, "a": 8, "b": 1, "é": 20, None: 11}, [10]),
        (1, 2, 3),
    ).toPandas()
    assert summarize_by_source(mix_pdf).target.to_dict() == pytest.approx(
        {"Z": 157.5, "a": 240, "b": 30, "é": 157.5, "null": 315}
    )
    assert mix_pdf[mix_pdf.source.isin(["a", "b"])].copies.eq(3).all()


def test_mix_is_deterministic_and_within_half_a_document_of_source_targets(spark):
    documents_df = create_corpus_df(
        spark, {"hot": 900, "x": 300, "y": 400, "z": 30}, range(1, 80)
    )
    input_dfs = documents_df, documents_df.repartition(5)
    mix_pdf, repartitioned_mix_pdf = (
        mix_sources(df, (1, 2, 3)).drop("row_key").toPandas() for df in input_dfs
    )
    totals = summarize_by_source(mix_pdf)
    assert ((totals.taken - totals.target).abs() <= totals.longest / 2).all()
    assert (mix_pdf.copies - mix_pdf.target // mix_pdf.source_size).isin(
        [0, 1]
    ).all() and mix_pdf.copies.max() == 3
    assert sort_rows(mix_pdf.values) == sort_rows(repartitioned_mix_pdf.values)


def test_documents_are_sampled_in_proportion_to_importance(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mix_pdf = mix_sources(
        create_corpus_df(spark, {"a": 6000, "b": 1}, [1, 3]),
        weights_df,
        budget=0.5,
        importance="size",
    ).toPandas()
    assert mix_pdf[mix_pdf.source == "a"].groupby(
        "size"
    ).copies.mean().to_dict() == pytest.approx({1: 0.2, 3: 0.6}, abs=0.03)
    assert mix_pdf[mix_pdf.source == "b"].taken.sum() == 0


def test_report_matches_reference_pareto_sampling(spark, medium_data):
    keyed_df = queries.read_table(spark, medium_data, "documents").selectExpr(
        "doc_id", "source", "text", ROW_KEY_SQL
    )
    documents_pdf = keyed_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(0L, row_key), 12) AS lot"
    ).toPandas()
    documents_pdf["n"] = [len(words(text)) for text in documents_pdf.text]
    source_sizes = documents_pdf.groupby("source").n.sum().sort_index()
    weights = np.resize([1, 2, 3], len(source_sizes))
    is_capped = source_sizes < 0
    for _ in source_sizes:
        targets = (3 * source_sizes).where(
            is_capped,
            weights
            * (source_sizes.sum() - 3 * source_sizes[is_capped].sum())
            / weights[~is_capped].sum(),
        )
        is_capped |= targets > 3 * source_sizes

    expected = []
    for source, group in documents_pdf.groupby("source"):
        (base_copies, remainder), u = (
            divmod(targets[source], source_sizes[source]),
            (group.lot + 0.5) / 2**52,
        )
        inclusion_prob = (
            remainder * np.log1p(group.n) / (group.n * np.log1p(group.n)).sum()
        )
        group = group.assign(
            odds=np.where(
                inclusion_prob >= 1,
                u - 1,
                u / (1 - u) * (1 - inclusion_prob) / inclusion_prob,
            )
        ).sort_values("odds")
        sampled_sizes = group.n * (
            int(base_copies) + (group.n.cumsum() - group.n / 2 < remainder)
        )
        expected += [
            (*row[:2], int(source_sizes[source]), float(targets[source]), row[2])
            for row in zip(group.doc_id, group.n, sampled_sizes)
        ]
    actual_df = queries.source_mix(spark, medium_data).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
    assert_same_rows(actual_df, expected)


def test_edge_case_rows_are_emitted_once_per_sampled_copy(spark, either_size):
    rows = [
        (*row, [None, "", "a"][len(row[1] or "") % 3]) for row in make_edge_case_rows()
    ] + [(50, "same old row", "b")] * 9
    documents_df = create_test_df(spark, rows, SCHEMA)
    mix_rows = mix_sources(documents_df, (1, 2, 3), budget=0.01).collect()
    assert sort_rows(row[:2] for row in mix_rows) == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    assert all(0 <= row.copies <= 3 * (row.size > 0) for row in mix_rows)
    mixed_df = mixed_documents(documents_df, (1, 2, 3), budget=0.01)
    assert mixed_df.columns == documents_df.columns
    expected_counts = Counter(row.doc_id for row in mix_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_samples_nothing(spark, rows):
    actual = mix_sources(create_test_df(spark, rows, SCHEMA), (1, 2, 3)).collect()
    assert sort_rows(row[:5] for row in actual) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]
