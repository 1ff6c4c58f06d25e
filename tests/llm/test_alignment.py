import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from askalike.llm import byte_pairs
from askalike.llm.alignment import align_tokenizers, load_vocabularies
from askalike.llm.queries import (
    ALIGNED_FILES,
    read_table,
    tokenizer_alignment,
    tokenizer_file,
)
from tests.llm.support import create_test_df, make_edge_case_rows, sort_rows

pytestmark = pytest.mark.usefixtures("ranks")


@pytest.fixture(scope="module")
def vocabularies(ranks):
    return load_vocabularies(*map(tokenizer_file, ALIGNED_FILES))


def brute_force_alignment(rows) -> tuple[list[tuple], Counter]:
    """Compute expected document rows and token pair counts from token byte spans over each full text."""
    tokenizer_a = tokenizers.Tokenizer.from_file(tokenizer_file(ALIGNED_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(ALIGNED_FILES[1])
    )
    a_bytes = {
        rank: token
        for token, rank in byte_pairs.read_ranks(
            tokenizer_file("byte_bpe_50k.tiktoken")
        ).items()
    }

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def get_byte_spans(token_ids, to_bytes, text):
        ends = list(accumulate(len(to_bytes(token_id)) for token_id in token_ids))
        return (
            list(zip(token_ids, [0, *ends], ends))
            if text and b"".join(map(to_bytes, token_ids)) == f" {text}".encode()
            else []
        )

    alignments = []
    for doc_id, text in rows:
        a_spans = get_byte_spans(
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
            a_bytes.get,
            text,
        )
        b_spans = get_byte_spans(tokenizer_b.encode(text or ""), get_b_bytes, text)
        a_spans, b_spans = (a_spans, b_spans) if a_spans and b_spans else ([], [])
        spans_by_byte = [
            [span for span in spans for _ in range(span[1], span[2])]
            for spans in (a_spans, b_spans)
        ]
        links = [(a_span[0], b_span[0]) for a_span, b_span in set(zip(*spans_by_byte))]
        shared_boundaries = {span[2] for span in a_spans} & {
            span[2] for span in b_spans
        }
        serialized_ids = [
            "".join(
                f"{token_id}{' ' if end in shared_boundaries else ','}"
                for token_id, _, end in spans
            )
            for spans in (a_spans, b_spans)
        ]
        groups = ";".join(map("|".join, zip(*map(str.split, serialized_ids))))
        alignments.append(
            (
                (
                    doc_id,
                    len(a_spans),
                    len(b_spans),
                    len(shared_boundaries),
                    len(links),
                ),
                links,
                groups,
            )
        )
    pair_counts = Counter(link for _, links, _ in alignments for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    return [
        (
            *doc_stats,
            sum(pair_counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(map(pair_counts.get, links)),
            groups,
        )
        for doc_stats, links, groups in alignments
    ], pair_counts


def make_word_boundary_rows() -> list[tuple]:
    """Generate random texts from characters and tokens that could make splitting at word boundaries unsafe."""
    rng = random.Random(3)
    fragments = [
        *"     \n\t\r\xa0\x85 　 \x1c\x00.,'1é漢🙂ﬁ",
        "the",
        "aaaa",
        "'s",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for i in range(1500)
    ]
    return [*rows, (90, "a▁b"), (91, " "), (92, "end ")]


@pytest.mark.parametrize("by_words", [True, False])
def test_matches_brute_force_alignment(spark, vocabularies, by_words, either_size):
    assert vocabularies.by_words
    rows = make_edge_case_rows() + make_word_boundary_rows()
    expected_documents, expected_counts = brute_force_alignment(rows)
    result = align_tokenizers(
        create_test_df(spark, rows), vocabularies._replace(by_words=by_words)
    )
    assert sort_rows(result.documents.collect()) == sort_rows(expected_documents)
    assert sort_rows(result.pair_counts.collect()) == sort_rows(
        (*pair, count) for pair, count in expected_counts.items()
    )


def test_shared_tokens_have_identical_bytes_and_do_not_affect_alignment(
    spark, odd, vocabularies
):
    a_bytes = vocabularies.a_bytes.to_pylist()
    b_bytes = vocabularies.b_bytes.to_pylist()
    assert [b_bytes[b_id] for b_id in vocabularies.twins if b_id >= 0] == list(
        filter(set(b_bytes).__contains__, a_bytes)
    )
    result_without_mapping = align_tokenizers(
        odd, vocabularies._replace(twins=vocabularies.twins * 0 - 1)
    )
    assert sort_rows(result_without_mapping.documents.collect()) == sort_rows(
        brute_force_alignment(make_edge_case_rows())[0]
    )


def test_lossy_tokenization_yields_no_tokens(spark, vocabularies):
    # Make tokenizer A lossy by lowercasing its input.
    lossy_json = vocabularies.a_json.replace(
        '"normalizer":null', '"normalizer":{"type":"Lowercase"}'
    )
    lossy_json = lossy_json.replace(
        '"normalizer": null', '"normalizer": {"type": "Lowercase"}'
    )
    result = align_tokenizers(
        create_test_df(spark, [(1, "one Two"), (2, "one two")]),
        vocabularies._replace(a_json=lossy_json),
    )
    assert sort_rows(row[:7] for row in result.documents.collect()) == [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 2, 2, 2, 2, 2, 2),
    ]


def test_empty_input_returns_no_rows(nothing, vocabularies):
    assert [df.collect() for df in align_tokenizers(nothing, vocabularies)] == [[], []]


def test_query_matches_brute_force_on_stored_documents(spark, small_data):
    documents, _ = brute_force_alignment(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
        for row in documents
    ]
    assert sort_rows(tokenizer_alignment(spark, small_data).collect()) == sort_rows(
        expected
    )
