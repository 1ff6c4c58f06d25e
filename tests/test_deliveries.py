import csv
import random
from collections import Counter

import pytest

from askalike.plans import deliveries, features
from askalike.sources.dataset import Dataset
from askalike.sources.deliveries import valid_records, parse_records
from askalike.sources.importing import import_table
from askalike.sources.store import Output
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables, format_csv
from tests.support.tables import (
    append_parquet_file,
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    run_spec_query,
    write_dataset,
)


def test_parsing_preserves_arbitrary_text(spark):
    rng = random.Random(4)

    def random_text():
        return "".join(
            rng.choices('a ,"\n\r\\#\t\0\ufeff\uffff🙂', k=rng.randint(1, 6))
        )

    records = [
        (pair_id, 1, -2, random_text(), random_text(), 1) for pair_id in range(500)
    ] + [(500, 1, 2, '"x",\n' * 50_000, "y", 0)]
    files = [
        (1, format_csv(records, ending="\r\n")),
        (2, format_csv(records, csv.QUOTE_ALL).removesuffix("\n")),
    ]
    parsed_df = valid_records(
        parse_records(spark.createDataFrame(files, "file_id bigint, csv_text string"))
    )
    assert_same_rows(
        parsed_df.drop("record_no"),
        [(file_id, *record) for file_id in (1, 2) for record in records],
    )


def test_unescaped_quote_does_not_corrupt_other_records(spark, tmp_path):
    (tmp_path / "pairs-17.csv").write_text(
        format_csv([]) + '1,2,3,a 5" disk,b,1\n2,2,3,c,d,0\n'
    )
    dataset = Dataset(spark, tmp_path)
    import_table(dataset, "pair_files", str(tmp_path / "pairs-17.csv"))
    parsed_df = valid_records(parse_records(dataset.table("pair_files")))
    assert_same_rows(
        parsed_df.select("file_id", "question1"), [(17, 'a 5" disk'), (17, "c")]
    )


def test_ingestion_processes_each_file_once_and_quarantines_invalid_records(
    spark, tmp_path
):
    files = make_edge_case_tables()["pair_files"]
    data_dir = write_dataset(tmp_path / "in", pair_files=files[:2])
    output_dir = str(tmp_path / "out")
    deliveries.ingest_pair_files(spark, data_dir, output_dir)
    append_parquet_file(
        data_dir, "pair_files", [*files[2:], (10, format_csv([("only", "bad")]))]
    )
    for _ in range(2):
        assert_matches_spec(
            deliveries.ingest_pair_files(spark, data_dir, output_dir),
            data_dir,
            "ingest_pair_files",
        )
    quarantined_rows = collect_rows(
        Output(spark, output_dir).table("ingest_quarantine").read()
    )
    assert Counter(reason for _, _, reason, _ in quarantined_rows) == {
        "bad_width": 7,
        "bad_id": 8,
        "bad_label": 4,
    }
    assert (10, 1, "bad_width", "only,bad") in quarantined_rows


def test_merge_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        merged_df = deliveries.merge_pair_files(spark, awkward_data, tmp_path)
        assert_matches_spec(merged_df, awkward_data, "merge_pair_files")
    assert Output(spark, tmp_path).table("merge_quarantine").read().count() == 18
    assert len(Output(spark, tmp_path).table("merged_pairs").folders()) == 2


def test_merge_rejects_target_built_from_different_source(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "in", question_pairs=[(1, 2, 3, "a", "b", 0)])
    deliveries.merge_pair_files(spark, data_dir, tmp_path / "out")
    append_parquet_file(data_dir, "question_pairs", [(4, 5, 6, "c", "d", 1)])
    with pytest.raises(ValueError, match="another question_pairs"):
        deliveries.merge_pair_files(spark, data_dir, tmp_path / "out")


def test_refresh_computes_only_new_and_changed_pairs(spark, awkward_data, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    original = {row[0]: row[3:] for row in tables["question_pairs"]}
    merged = {
        row[0]: row[3:6]
        for row in collect_rows(run_spec_query(awkward_data, "merge_pair_files"))
    }
    changed = {
        pair_id: content
        for pair_id, content in merged.items()
        if original.get(pair_id) != content
    }
    incoming_pairs = [
        (pair_id, *content[:2], None) for pair_id, content in changed.items()
    ]
    data_dir = write_dataset(
        tmp_path / "in", **tables | {"incoming_pairs": incoming_pairs}
    )
    recomputed_df = features.incoming_pair_features(spark, data_dir)
    expected = [
        (*row[:-1], False)
        for row in collect_rows(brute_force.feature_table(awkward_data))
        if row[0] not in changed
    ]
    expected += [
        (row[0], changed[row[0]][2], *row[1:-1], True)
        for row in collect_rows(recomputed_df)
    ]

    for _ in range(2):
        assert_same_rows(
            deliveries.refresh_pair_features(spark, awkward_data, output_dir),
            expected,
            1e-7,
        )
        _, upsert_dir = Output(spark, output_dir).table("refreshed_features").folders()
        assert spark.read.parquet(upsert_dir).count() == len(changed)
