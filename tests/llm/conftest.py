import os

import pytest

from askalike.llm import byte_pairs
from askalike.llm.kernels import packs
from askalike.llm.queries import RANK_FILE
from tests.llm.support import create_test_df, make_edge_case_rows


@pytest.fixture
def odd(spark):
    return create_test_df(spark, make_edge_case_rows())


@pytest.fixture
def nothing(spark):
    return create_test_df(spark, [])


@pytest.fixture
def few_rows_per_chunk(monkeypatch):
    """Lower the chunk size so that a few buckets trigger the two-level code path intended for many thousands."""
    monkeypatch.setattr(packs, "MOST_ROWS_PER_CHUNK", 3)


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
