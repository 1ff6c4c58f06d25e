import random
from hashlib import sha256

import pytest
import regex
import tiktoken

from askalike.llm import queries
from askalike.llm.byte_pairs import SPLIT_PATTERN, build_model, decode, encode
from askalike.llm.kernels.pieces import pre_tokenize
from tests.llm.support import create_test_df, make_edge_case_rows, sort_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(1)
    fragments = [
        *"aeth 1\n\r\t'.é漢🙂▁\x00\xa0　",
        "'ll",
        "  ",
        "<unk>",
        "<|endoftext|>",
        "Ā",
        "ing",
        "\U000323b0's",
        "\U00011de0",
    ]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    model = build_model(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    actual = decode(encode(create_test_df(spark, rows), model), model).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_encoder(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=SINGLE_BYTE_RANKS, special_tokens={}
    )
    mismatches = set(pre_tokenize(regex.compile(kind), all_chars)) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )
    assert not mismatches


def test_handles_merge_ties_rank_gaps_and_unreachable_tokens(spark):
    ranks = SINGLE_BYTE_RANKS | {b"aa": 256, b"ab": 257, b"aaa": 300, b"xyz": 301}
    rows = list(enumerate(["aaaaa", "aaab", "xyz", "xyzx"]))
    model = build_model(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    actual = decode(encode(create_test_df(spark, rows), model), model).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_encoder(text), text.encode()) for doc_id, text in rows
    )


def test_decodes_null_ids_and_incomplete_utf8(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [97, None, 0xC3])], "doc_id int, ids array<bigint>"
    )
    assert [
        row.decoded
        for row in decode(encoded_df, build_model(SINGLE_BYTE_RANKS)).collect()
    ] == [b"", b"a\xc3"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="single bytes"):
        build_model({b"a": 0})


def test_empty_input_returns_no_rows(nothing):
    model = build_model(SINGLE_BYTE_RANKS)
    assert decode(encode(nothing, model), model).collect() == []


def test_round_trip_query_returns_id_and_text_digests(spark, small_data, ranks):
    expected = []
    reference_encoder = make_tiktoken_encoder(ranks)
    for row in queries.read_table(spark, small_data, "documents").collect():
        ids = reference_encoder(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sort_rows(
        queries.byte_pair_round_trip(spark, small_data).collect()
    ) == sort_rows(expected)
