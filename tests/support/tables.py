"""Helpers for writing input tables from Python rows and comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from askalike.specifications import specification

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "question_pairs": dict(
        id=_ID,
        qid1=_ID,
        qid2=_ID,
        question1=_TEXT,
        question2=_TEXT,
        is_duplicate=pa.int32(),
    ),
    "pair_files": dict(file_id=_ID, csv_text=_TEXT),
    "incoming_pairs": dict(
        test_id=_ID, question1=_TEXT, question2=_TEXT, sent_at=_TIME
    ),
    "new_questions": dict(qid=_ID, question=_TEXT, asked_at=_TIME),
    "tagged_sentences": dict(
        sentence_id=_ID, tokens=pa.list_(pa.struct(dict(token=_TEXT, tag=_TEXT)))
    ),
    "word_vectors": dict(word=_TEXT, vector=pa.list_(pa.float32())),
    "synsets": dict(synset_id=_TEXT, lemma=_TEXT),
    "word_forms": dict(form=_TEXT, lemma=_TEXT),
    "lexicon_lines": dict(polarity=_TEXT, line_no=_ID, line_bytes=pa.binary()),
    "stop_words": dict(list_name=_TEXT, word=_TEXT),
}


def append_parquet_file(data_dir, table: str, rows) -> None:
    """Add one Parquet file to a table's directory, simulating a file arriving at a streaming source."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[table]),
    )
    pq.write_table(arrow_table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_dataset(data_dir, **tables) -> str:
    """Write all input tables, defaulting to empty for any not provided."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def run_spec_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, specification(name))


def collect_rows(result) -> list[tuple]:
    """Convert a Spark or pandas DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order; floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_spec(result: DataFrame | pa.Table, data_dir: str, name: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_spec_query(data_dir, name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def _sort_key(row: tuple):
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return False
