import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from askalike.llm import byte_pairs
from tests.llm.support import (
    create_test_df,
    brute_force_jaccard_components,
    lower,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"


def write_tables(spark, data_dir, rows, labels):
    create_test_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_test_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ranks):
    rng = random.Random(14)
    clean = {100 + n: generate_text(rng, 120) for n in range(60)}
    # Deliberately corrupted texts, exact duplicates and near duplicates.
    corrupted = {
        200 + n: generate_text(rng, 80).upper().replace(" ", "!! ") for n in range(20)
    }
    exact_duplicates = {30 + n: clean[100 + n].replace("ta", "TA") for n in range(5)}
    near_duplicates = {300 + n: clean[110 + n] + " postscript" for n in range(5)}
    rows = [
        *(clean | corrupted | exact_duplicates | near_duplicates).items(),
        *make_edge_case_rows(),
    ]
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in clean)) for doc_id in clean | corrupted],
    )

    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == create_test_df(spark, [], SCHEMA).columns
        stage(spark, documents_df, data_dir).write.parquet(f"{data_dir}/{stage_name}")
        documents_df = spark.read.parquet(f"{data_dir}/{stage_name}")
        stage_outputs[stage_name] = documents_df.collect()

    def get_generated_ids_after(stage_name):
        return {row.doc_id for row in stage_outputs[stage_name]} & (
            clean | corrupted | exact_duplicates | near_duplicates
        ).keys()

    assert (
        get_generated_ids_after("quality")
        == (clean | exact_duplicates | near_duplicates).keys()
    )
    assert get_generated_ids_after("exact_dedup") == (clean | near_duplicates).keys()
    assert (
        max(Counter(lower(row.text) for row in stage_outputs["exact_dedup"]).values())
        == 1
    )
    assert get_generated_ids_after("near_dedup") == clean.keys()
    assert (
        1
        < max(Counter((row.doc_id, row.text) for row in stage_outputs["mix"]).values())
        <= 3
    )
    assert get_generated_ids_after("mix") < clean.keys()
    decoded_rows = (
        byte_pairs.decode(documents_df, byte_pairs.build_model(ranks))
        .select("doc_id", "decoded")
        .collect()
    )
    assert sort_rows(decoded_rows) == sort_rows(
        (row.doc_id, (row.text or "").encode()) for row in stage_outputs["mix"]
    )


DUPLICATE_ID_ROWS = [(20, "a"), (20, "A"), (None, "b"), (None, "B")]
EDGE_CASE_ROWS = [
    (*row, [None, "", "a"][n % 3])
    for n, row in enumerate(make_edge_case_rows() + DUPLICATE_ID_ROWS)
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_ROWS,
        [(8, 1), (8, 1), (9, 0), (11, None), (None, 0)],
    )


def run_stage_on_edge_cases(spark, data_dir, stage):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_df = stage(spark, documents_df, data_dir)
    assert output_df.columns == documents_df.columns
    rows = output_df.collect()
    assert set(rows) <= set(documents_df.collect())
    return [row[:3] for row in rows]


def test_quality_stage_keeps_or_drops_all_rows_with_same_text(
    spark, odd_folder, either_size
):
    output_rows = run_stage_on_edge_cases(
        spark, odd_folder, corpus_pipeline.filter_quality
    )
    accepted_texts = {text or "" for _, text, _ in output_rows}
    assert sort_rows(output_rows) == sort_rows(
        row for row in EDGE_CASE_ROWS if (row[1] or "") in accepted_texts
    )
    assert {row[0] for row in output_rows} & {1, 2, 4, 8, 9, 13} == {1, 2, 4, 8, 13}


def test_exact_dedup_stage_keeps_one_row_per_text(spark, odd_folder):
    output_rows = run_stage_on_edge_cases(
        spark, odd_folder, corpus_pipeline.remove_exact_copies
    )
    assert sorted(lower(row[1]) for row in output_rows) == sorted(
        {lower(row[1]) for row in EDGE_CASE_ROWS}
    )


def test_near_dedup_stage_keeps_one_row_per_component_and_all_blank_rows(
    spark, odd_folder
):
    output_rows = run_stage_on_edge_cases(
        spark, odd_folder, corpus_pipeline.remove_near_copies
    )
    assert Counter(row[0] for row in output_rows) == Counter(
        [None, None, None, -7, 1, 2, 3, 4, 5, 6, 6, 8, 9, 11, 20]
    )
    assert all(
        doc_id == component
        for doc_id, _, component in brute_force_jaccard_components(
            [row[:2] for row in output_rows]
        )
    )


def test_mix_stage_caps_copies_at_three_and_drops_blank_rows(spark, odd_folder):
    row_counts = Counter(
        row[:2]
        for row in run_stage_on_edge_cases(spark, odd_folder, corpus_pipeline.mix)
    )
    assert row_counts and row_counts <= Counter(
        row[:2] for row in 3 * EDGE_CASE_ROWS if words(row[1])
    )


def test_encode_stage_round_trips_edge_case_rows(spark, odd_folder, ranks):
    encoded_df = corpus_pipeline.encode(
        spark, spark.read.parquet(f"{odd_folder}/documents.parquet"), odd_folder
    )
    decoded_rows = (
        byte_pairs.decode(encoded_df, byte_pairs.build_model(ranks))
        .select("doc_id", "decoded")
        .collect()
    )
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS
    )


@pytest.mark.usefixtures("ranks")
def test_empty_input_returns_no_tokens_and_only_final_checkpoint_remains(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_scratch_dirs = set(checkpoint_dir.glob("*/scratch-*"))
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert len(set(checkpoint_dir.glob("*/scratch-*")) - existing_scratch_dirs) == 1
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.collect() == []
    )
