import duckdb
import pytest

from askalike.llm import queries
from askalike.specifications import specification
from tests.llm.support import sort_rows


@pytest.mark.parametrize("name", ["exact_dedup", "near_duplicate_groups"])
def test_report_matches_sql_spec(spark, small_data, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
        expected = conn.sql(specification(name)).fetchall()
    assert sort_rows(getattr(queries, name)(spark, small_data).collect()) == sort_rows(
        expected
    )
