import random
import tracemalloc
from base64 import b64encode
from collections import Counter, defaultdict
from itertools import product
from math import exp, log, log10, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from askalike.llm import language_model, queries
from askalike.llm.kernels import context_counts, context_mixing, word_pieces
from askalike.llm.kernels.context_counts import ORDERS, STAGE_AT_DEPTH
from askalike.llm.kernels.context_mixing import (
    NUM_KNOTS,
    LOGIT_RANGE,
    LEARNING_RATE,
    Cases,
    OnlineTrainer,
    Mixer,
    initial_parameters,
)
from askalike.llm.kernels.packs import group_messages_by_part
from askalike.llm.kernels.word_pieces import PIECE_BYTES, BlockPartitioner
from askalike.llm.language_model import CountedCorpus, score_texts
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)

SINGLE_BLOCK_LAYOUT = BlockPartitioner(np.linspace(0, 1, 257), np.array([], np.int64))


def compute_word_frequency_scores(rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in [*words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text), None]]
        yield doc_id, len(token_counts), sum(
            n > 0 for n in token_counts
        ), counts.total(), sum(log10((n + 0.5) / smoothed_total) for n in token_counts)


def assert_word_frequencies(scored_rows, rows, training_rows):
    actual = sort_rows(scored_rows)
    expected = sort_rows(compute_word_frequency_scores(rows, training_rows))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=5e-6
    )


def create_df_with_training_rows(spark, rows, training_rows):
    all_rows = [(*row, False) for row in rows] + [(*row, True) for row in training_rows]
    return create_test_df(
        spark, all_rows, "doc_id bigint, text string, teaches boolean"
    )


def scores_of(spark, texts, training_texts, **kwargs):
    """Train on `training_texts` and return the scored rows for `texts` in input order."""
    documents_df = create_df_with_training_rows(
        spark, enumerate(texts), [(-1, text) for text in training_texts]
    )
    return sorted(
        score_texts(documents_df, "teaches", **kwargs).where("doc_id >= 0").collect()
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(11)
    return [
        (100 + i, generate_text(rng, 40)) for i in range(300)
    ] + make_edge_case_rows()[:12]


def test_edge_case_word_frequencies_match_reference(spark, training):
    long_word_rows = [
        (20, f"{'x' * 15} {'x' * 16} {'x' * 17} {'x' * 32} a{'x' * 31} x\0 \0x")
    ]
    rows = [*make_edge_case_rows(), (21, f"b{'x' * 31} {'X' * 32} x")]
    training = training + long_word_rows
    scored_rows = score_texts(
        create_df_with_training_rows(spark, rows, training), "teaches"
    ).collect()
    assert_word_frequencies(scored_rows, rows + training, training)
    assert all(row.score < 0 < row.bits_per_byte < 100 for row in scored_rows)


def test_unseen_prose_beats_shuffled_text_and_score_is_stable_across_block_sizes(
    spark, training
):
    rng = random.Random(12)
    training_texts = [text for _, text in training]
    text = generate_text(rng, 200)
    # The shuffled text is deliberately corrupted.
    texts = [text, "".join(rng.sample(text, len(text))), text.replace(" t", "\n T")]
    original, shuffled, respaced = scores_of(spark, texts, training_texts)
    assert original.bits_per_byte < 2.2 < 5 < shuffled.bits_per_byte
    assert respaced.score == original.score
    assert original.score == pytest.approx(
        -original.bits_per_byte * (len(text.encode()) + 2) * log10(2)
    )
    assert scores_of(spark, [text], training_texts, block_pieces=1300)[
        0
    ].score == pytest.approx(original.score, rel=0.01)


def test_text_probabilities_sum_to_one_and_depend_on_word_order(spark):
    training_texts = random.Random(13).choices(
        ["", "a", "a b", "b"], [1, 2, 4, 1], k=4000
    )
    texts = [
        " ".join(letters) for size in range(4) for letters in product("ab", repeat=size)
    ]
    probabilities = {
        text: 10**row.score
        for text, row in zip(texts, scores_of(spark, texts, training_texts))
    }
    assert 0.97 < sum(probabilities.values()) <= 1
    assert (
        probabilities["a b"] == pytest.approx(0.5, abs=0.05)
        and probabilities["b a"] < 0.001
    )


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    odd, nothing
):
    scored_rows = score_texts(odd, teaches="boolean(NULL)").collect()
    assert_word_frequencies(scored_rows, make_edge_case_rows(), [])
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx(
        [8] * len(scored_rows)
    )
    assert score_texts(nothing).collect() == []


def test_report_trains_on_80_percent_and_generalises_to_held_out_rows(
    spark, small_data
):
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    training_rows = [row for row in rows if crc32(str(row.doc_id).encode()) % 5 != 1]
    scored_df = queries.language_model_scores(spark, small_data)
    assert_word_frequencies(scored_df.drop("held_out").collect(), rows, training_rows)
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert (
        len(held_out_pdf) == len(rows) - len(training_rows)
        and held_out_pdf.bits_per_byte.median() < 2.6
    )


def test_mixer_trains_on_every_text_and_both_ends_of_long_text(spark):
    # Synthetic texts: the first byte of each letter has a refinement curve that no other text updates.
    letters = [chr(code_point) for code_point in range(0x100, 0x800, 0x80)]
    texts = [
        f"{letters[0]} {'plain words ' * 200}{letters[1]}",
        *letters[2:],
        *["plain words"] * 3000,
    ]
    curves = (
        CountedCorpus(create_test_df(spark, list(enumerate(texts))))
        .fit_mixer()
        .refinement[1]
        .reshape(256, -1)
    )
    assert all(curves[(256 + letter.encode()[0]) >> 1].any() for letter in letters)


def test_every_byte_is_conditioned_on_entire_previous_word(spark):
    texts = [
        "workstation master",
        "bankstation manual",
        "workstation manual",
        "bankstation master",
    ]
    scores = [row.score for row in scores_of(spark, texts, texts[:2] * 50)]
    assert min(scores[:2]) > max(scores[2:]) + 0.3


def iter_bits_with_context(text):
    previous_word = b""
    for word in [*text.encode().lower().split(), b""]:
        for offset, byte in enumerate(word + b" "):
            depth = offset % PIECE_BYTES
            history = word[: offset - depth] or previous_word
            piece = word[offset - depth : offset]
            preceding_bytes = bytes(4) + history + b" " + piece
            contexts = [
                (order, preceding_bytes[-order:], order < 3 and STAGE_AT_DEPTH[depth])
                for order in ORDERS
            ]
            contexts += [word[:offset], (history, word[:offset])]
            for bit_index, bit in enumerate(bits := f"{byte:08b}"):
                yield [(context, bits[:bit_index]) for context in contexts], int(bit)
        previous_word = word


def test_equal_weight_scores_match_reference_with_multiple_blocks_and_low_fan_in(
    spark, training, monkeypatch, few_rows_per_chunk
):
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    training_rows = [
        *training[:40],
        (3, "ta tane ta tari " * 300),
        (4, training[0][1].replace(" ", "")),
    ]
    rows = [
        *training[40:45],
        (1, ""),
        (2, "žluťoučký kůň"),
        (5, f"ta tamo {training_rows[-1][1][:40]}"),
    ]
    counts = Counter(
        (context, bit)
        for _, text in training_rows
        for contexts, bit in iter_bits_with_context(text)
        for context in contexts
    )

    def compute_log_probability(contexts, bit):
        logit = sum(
            log((counts[context, bit] + 0.2) / (counts[context, 1 - bit] + 0.2))
            for context in contexts
        )
        return -log10(1 + exp(-logit / len(contexts)))

    corpus = CountedCorpus(
        create_df_with_training_rows(spark, rows, training_rows),
        "teaches",
        block_pieces=400,
    )
    scored_rows = corpus.score(Mixer.of(initial_parameters())).collect()
    expected = {
        doc_id: sum(
            compute_log_probability(*example)
            for example in iter_bits_with_context(text)
        )
        for doc_id, text in rows + training_rows
    }
    assert {row.doc_id: row.score for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )
    assert_word_frequencies(scored_rows, rows + training_rows, training_rows)


def make_training_batch(texts):
    doc_ids = np.arange(len(texts))
    return pa.record_batch({"row": 4 * doc_ids + 1, "doc_id": doc_ids, "text": texts})


def build_partitions(texts, max_prefixes):
    pieces_table = pa.Table.from_batches(
        word_pieces.deal_pieces([make_training_batch(texts)], SINGLE_BLOCK_LAYOUT)
    )
    return word_pieces.digest_block(
        pieces_table, SINGLE_BLOCK_LAYOUT, max_prefixes
    ).to_batches()[::2]


def attach_context_counts(partition):
    return [
        partition,
        context_counts.answer(
            pa.Table.from_batches(context_counts.ask([partition], 1))
        ).to_batches()[0],
    ]


def test_online_training_matches_per_bit_adagrad_reference_across_partitions(training):
    trainer = OnlineTrainer()
    params = initial_parameters().astype(float)
    squared_gradient_sums = defaultdict(lambda: 1.0)
    weight_indices, knot_indices = Mixer.of(np.arange(len(params)))
    partitions = build_partitions([text for _, text in training[:12]], 700)
    partitions += word_pieces.gather_links(
        pa.Table.from_batches(word_pieces.deal_links(partitions, 1)), 1, 1000
    ).to_batches()
    for _, messages in group_messages_by_part(
        batch for partition in partitions for batch in attach_context_counts(partition)
    ):
        cases = Cases(messages, 1, left_out=1)
        trainer.learn(cases)
        total_weights = np.zeros(len(cases.occurs))
        for case_indices, sample_weights in cases.steps():
            gradients = Counter()
            np.add.at(total_weights, case_indices, sample_weights)
            for (case_index, sample_weight), bit_index in product(
                zip(case_indices, sample_weights), range(8)
            ):
                bits, context_logits = (
                    f"1{cases.symbols[case_index]:08b}",
                    cases.opinions[cases.places[case_index], bit_index],
                )
                inputs = dict(
                    zip(
                        weight_indices[cases.gates[case_index], :, bit_index],
                        (
                            context_logits
                            if bits[bit_index + 1] == "1"
                            else -context_logits
                        ),
                    )
                )
                mixed_logit = sum(params[i] * value for i, value in inputs.items())
                knot_offset, fraction = divmod(
                    min(max(mixed_logit, -LOGIT_RANGE), LOGIT_RANGE) + LOGIT_RANGE, 1
                )
                knot_index = knot_indices[
                    int(cases.part.pairs.only_links[0]),
                    int(bits[: bit_index + 1], 2) * NUM_KNOTS + int(knot_offset),
                ]
                inputs |= {knot_index: 1 - fraction, knot_index + 1: fraction}
                probability = 1 / (
                    1 + exp(-sum(params[i] * value for i, value in inputs.items()))
                )
                gradients.update(
                    {
                        i: sample_weight
                        * (probability - int(bits[bit_index + 1]))
                        * value
                        for i, value in inputs.items()
                    }
                )
            for i, gradient in gradients.items():
                squared_gradient_sums[i] += gradient**2
                params[i] -= LEARNING_RATE * gradient / sqrt(squared_gradient_sums[i])
        assert total_weights == pytest.approx(cases.occurs)
    assert len(partitions) > 2 and np.abs(params - initial_parameters()).max() > 0.1
    assert np.allclose(trainer.parameters, params, atol=1e-4)


def test_skewed_bigram_is_spread_across_blocks(spark, training):
    texts = [text for _, text in training[:300]] + ["so so " * 20] * 150
    layout = language_model._plan_block_layout(
        spark.createDataFrame(pa.table(make_training_batch(texts))), block_pieces=1024
    )
    block_sizes = np.bincount(
        layout.blocks(word_pieces._extract_pieces(make_training_batch(texts))[0])
    )
    assert len(block_sizes) > 15 and block_sizes.max() < 2 * 1024


def test_ten_megabyte_word_is_scored_in_bounded_partitions():
    # Synthetic word generated from random bytes.
    word = b64encode(random.Random(18).randbytes(7_500_000)).decode()
    mixer = Mixer.of(initial_parameters())
    tracemalloc.start()
    try:
        partitions = build_partitions([word], language_model.BLOCK_PIECES // 2)
        ((_, ((bits, *_),)),) = group_messages_by_part(
            context_mixing.price(attach_context_counts(partitions[0]), 1, mixer)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        len(bits) * PIECE_BYTES * len(partitions) == pytest.approx(len(word), rel=0.01)
        and peak_bytes < 300e6
    )
