"""Tests for table storage, CSV exports and materialized intermediate results."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from askalike.runtime.scratch import materialize, release, scratch_scope, shared_folder
from askalike.sources.store import CsvTable, KeyedTable, Table
from tests.support.tables import assert_same_rows


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_table_is_reused_only_if_committed_from_same_source(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    spark.range(99).write.parquet(str(tmp_path / "00000001-full"))
    assert not table.exists()
    assert table.read_or_build(lambda: spark.range(1), "first").count() == 1
    assert table.read_or_build(lambda: spark.range(2), "first").count() == 1
    assert table.read_or_build(lambda: spark.range(3), "second").count() == 3


def test_upserts_are_correct_after_batch_replay_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(
            spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n"), batch_id
        )
    assert_same_rows(table.read(), [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2), (5, 1)])
    assert len(table.folders()) == 2
    with pytest.raises(ValueError, match="with the key id"):
        Table(spark, str(tmp_path)).read()


def test_small_appends_are_compacted_without_rewriting_base_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_changes=2)
    table.replace(spark.range(50_000))
    for batch_id in range(7):
        table.add(
            spark.range(50_000 + batch_id, 50_001 + batch_id, numPartitions=1), batch_id
        )
        assert len(table.folders()) <= 3
    assert [path.name for path in tmp_path.glob("*-full")] == ["00000001-full"]
    assert_same_rows(
        table.read().selectExpr("count(1)", "count(DISTINCT id)"), [(50_007, 50_007)]
    )
    assert [
        str(tmp_path / name) for name in (tmp_path / "_current").read_text().split()
    ] == table.folders()


def test_pointer_file_references_latest_csv_export(spark, tmp_path):
    for start in (0, 100):
        CsvTable(spark, str(tmp_path)).replace(spark.range(start, start + 20))
    csv_paths = (tmp_path / (tmp_path / "_current").read_text().strip()).glob("*.csv")
    exported_ids = [
        int(row["id"])
        for path in csv_paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(exported_ids) == list(range(100, 120))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "null", "\\N"]
    texts += [
        "".join(rng.choices('a ,"\n\r\\#\té\0\x85\ufeff', k=length))
        for length in [1, 2, 3, 6] * 150
    ]
    rows = [(text, row_id, rng.choice(texts)) for row_id, text in enumerate(texts)]
    table = CsvTable(spark, str(tmp_path))
    assert_same_rows(
        table.replace(spark.createDataFrame(rows, "a string, id int, b string")), rows
    )

    csv_reader_rows = []
    for path in Path(table.folders()[0]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_reader_rows += [
                (row["a"], int(row["id"]), row["b"]) for row in csv.DictReader(csv_file)
            ]
    assert_same_rows(
        csv_reader_rows, [(a or "", row_id, b or "") for a, row_id, b in rows]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    release(materialized_df)
    assert not path.exists()
    with pytest.raises(KeyError):
        release(Table(spark, str(tmp_path)).replace(spark.range(3)))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
