"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from askalike.jobs import JOBS
from askalike.plans.classifier import score_incoming_pairs
from askalike.sources.store import Output, Versions
from askalike.streaming.incoming_pairs import stream_score_pairs
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    append_parquet_file,
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    write_dataset,
)


def write_dataset_with_half_feed(data_dir, source_table):
    """Write the edge-case tables with a random half of the rows in `source_table`, and return the other half."""
    tables = make_edge_case_tables()
    shuffled_rows = random.Random(8).sample(
        tables[source_table], len(tables[source_table])
    )
    write_dataset(data_dir, **tables | {source_table: shuffled_rows[::2]})
    return shuffled_rows[1::2]


@pytest.fixture(scope="module")
def run_until_next_write(spark):
    """Yield a function that runs a streaming job and injects a failure just after its next write."""
    failing_output_dirs = set()
    original_add = Versions.add

    def add_with_fault_injection(versions, *args):
        original_add(versions, *args)
        if any(
            versions.current()[-1].path.startswith(output_dir)
            for output_dir in list(failing_output_dirs)
        ):
            raise RuntimeError("stopped by the test")

    def run(stream_job, data_dir, output_dir):
        failing_output_dirs.add(output_dir)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream_job(spark, data_dir, output_dir)
        failing_output_dirs.remove(output_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Versions, "add", add_with_fault_injection)
        yield run


def test_micro_batch_updates_state_only_for_its_own_questions(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "in"
    progress = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.append(query.lastProgress) or original_stop(query),
    )
    write_dataset(
        data_dir, question_pairs=[(n, 0, n + 1, "a", "b", 0) for n in range(500)]
    )
    JOBS["stream_pair_profile"](spark, data_dir, tmp_path / "out")
    (processed_file,) = (data_dir / "question_pairs.parquet").iterdir()
    processed_file.write_text("Spoilt for the test, so that it cannot be read again.")
    append_parquet_file(data_dir, "question_pairs", [(500, 1, 900, "a", "b", 1)])
    assert JOBS["stream_pair_profile"](spark, data_dir, tmp_path / "out").first()[
        :4
    ] == (501, 1, 502, 2)
    (state_metrics,) = progress[-1]["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (2, 502)
    assert any(name.startswith("rocksdb") for name in state_metrics["customMetrics"])


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    remaining_rows = write_dataset_with_half_feed(tmp_path, "question_pairs")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_question_catalogue"], spark, tmp_path, every="200 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(tmp_path, "question_pairs", remaining_rows)
            while (
                query.isActive
                and sum(
                    progress["numInputRows"] > 0 for progress in query.recentProgress
                )
                < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_spec(future.result(), tmp_path, "stream_question_catalogue")


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_data, tmp_path, run_until_next_write
):
    batch_output = Output(spark, tmp_path / "batch")
    expected_df = score_incoming_pairs(
        spark, awkward_data, batch_output.folder, rounds=3
    )
    submission_df = (
        batch_output.csv("submission").read().select("test_id", "is_duplicate")
    )
    assert_same_rows(submission_df, expected_df.select("test_id", "probability"))
    scores_with_features = expected_df.toPandas().merge(
        brute_force.feature_table(awkward_data), left_on="test_id", right_on="id"
    )
    assert (
        scores_with_features.probability.notna() == scores_with_features.is_complete_y
    ).all()

    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    remaining_rows = write_dataset_with_half_feed(data_dir, "incoming_pairs")
    stream_score_pairs(
        spark, data_dir, output_dir, model_dir=batch_output.path("model")
    )
    append_parquet_file(data_dir, "incoming_pairs", remaining_rows)
    run_until_next_write(stream_score_pairs, data_dir, output_dir)
    streamed_df = stream_score_pairs(spark, data_dir, output_dir)
    assert_same_rows(streamed_df.drop("sent_at"), expected_df)
    expected_timestamps = {
        (test_id, sent_at)
        for test_id, *_, sent_at in make_edge_case_tables()["incoming_pairs"]
    }
    assert (
        set(collect_rows(streamed_df.select("test_id", "sent_at")))
        == expected_timestamps
    )
