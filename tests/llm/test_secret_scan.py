"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from askalike.llm import queries
from askalike.llm.kernels import crf
from askalike.llm.secret_examples import generate_synthetic_examples
from askalike.llm.secret_scan import find_secrets, train_tagger
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

# Fake credentials.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
VENDOR_TOKEN = "zz_" + "Qm7xT2vLp9Kd4RbW" * 2


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    return create_test_df(
        spark, [(doc_id, generate_text(rng, 30)) for doc_id in range(1000)]
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(generate_synthetic_examples(corpus.filter("doc_id < 700")))


def detect_secrets(spark, tagger, *texts):
    rows = sorted(
        find_secrets(create_test_df(spark, list(enumerate(texts))), tagger).collect()
    )
    return [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_rules_use_leftmost_matches_and_drop_short_values(spark, tagger):
    cases = {
        f"é🙂 Token = '{HEX}'": [("assign", HEX), ("hex", HEX)],
        f'"API_KEY": "{ACCESS}"': [("assign", ACCESS), ("access", ACCESS)],
        f"x{HEX}0g {HEX[1:]} {ACCESS[:15]} {ACCESS[:16]}": [
            ("hex", HEX + "0"),
            ("access", ACCESS[:16]),
        ],
        "passwd=1234567 apikey:12345678": [("assign", "12345678")],
        "token=secret: swallowed-by-the-short-match": [],
        "ſecret=abcdefghij toKen=abcdefghij password\t=abcdefghij": [],
    }
    detected = detect_secrets(spark, tagger, *cases)
    assert [
        [span for span in spans if span[0] != "tagged"] for spans in detected
    ] == list(cases.values())


def test_full_match_includes_key_but_min_length_applies_to_value(spark, tagger):
    (row,) = find_secrets(
        create_test_df(spark, [(1, "é🙂 Token = '12345678' password=1234567")]),
        tagger,
        True,
    ).collect()
    assert [tuple(span) for span in row.spans if span.kind != "tagged"] == [
        ("assign", 3, 20)
    ]


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    detected = detect_secrets(
        spark,
        tagger,
        f"voilà {VENDOR_TOKEN} ta ne",
        "tane the password is Walnut4417 rimo",
        "tane the title is Walnut4417 rimo",
        "write to ta.12@mail3.example.com or see 10.2.3.4",
    )
    assert detected == [[("tagged", VENDOR_TOKEN)], [("tagged", "Walnut4417")], [], []]


def test_high_precision_and_recall_on_held_out_secrets(spark, corpus, tagger):
    examples = generate_synthetic_examples(
        corpus.filter("doc_id >= 700"), count=600, seed=99
    )
    detected = find_secrets(
        create_test_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        ),
        tagger,
    ).collect()
    detected = {
        (row.doc_id, offset)
        for row in detected
        for span in row.spans
        for offset in range(span.start, span.end)
    }
    expected = {
        (doc_id, offset)
        for doc_id, (_, spans) in enumerate(examples)
        for span in spans
        for offset in range(*span)
    }
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-2, 4, (8, 3)) * [0, 1, 1]
    transitions = rng.normal(0, 1, (3, 3))
    paths = np.array([(0, *inner, 0) for inner in product(range(3), repeat=6)])
    path_scores = scores[range(8), paths].sum(axis=1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert list(crf.viterbi(scores[1:-1], transitions)) == list(
        paths[path_scores.argmax()][1:-1]
    )
    expected_marginals = np.einsum(
        "p,pty->ty", np.exp(path_scores) / np.exp(path_scores).sum(), np.eye(3)[paths]
    )
    assert np.allclose(
        crf.marginals(scores, transitions, np.arange(8) % 7 > 0)[0], expected_marginals
    )


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark, tagger):
    rows = find_secrets(
        create_test_df(spark, [*make_edge_case_rows(), (99, "é " * 300_000 + HEX)]),
        tagger,
    ).collect()
    expected = [
        (doc_id, [("hex", 0, 3000)] if text == "a" * 3000 else [])
        for doc_id, text in make_edge_case_rows()
    ]
    expected.append((99, [("hex", 600_000, 600_032)]))
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in rows
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(nothing):
    assert (
        find_secrets(
            nothing, train_tagger(generate_synthetic_examples(nothing, count=20))
        ).collect()
        == []
    )


def test_report_lists_all_spans_and_hashes_only_rule_spans(spark, corpus, tmp_path):
    secrets_df = create_test_df(spark, [(-1, f"token={HEX} ta {VENDOR_TOKEN} ne")])
    corpus.union(secrets_df).write.parquet(f"{tmp_path}/documents.parquet")
    rule_spans = "assign:0:38,hex:6:38"
    expected = (
        -1,
        1,
        0,
        1,
        sha256(rule_spans.encode()).hexdigest(),
        f"{rule_spans},tagged:42:77",
    )
    assert sort_rows(
        queries.secret_spans(spark, tmp_path).filter("spans != ''").collect()
    ) == [expected]


# Handwritten fake files in formats the synthetic example generator does not cover. Secrets are delimited by « and ».
OTHER_SECRET_FORMATS = (
    "#!/bin/sh\nexport REGION=eu-west-1\nexport DEPLOY_TOKEN=«tk9Xw2LqPz7RmB4vNc8YhJ3s»\n./release -v build_2024\n",
    "<server>\n  <id>main</id>\n  <username>deploy</username>\n  <password>«Vq8mZ2xLk4Tp9Rw6»</password>\n</server>",
    "curl -H 'X-Api-Key: «b7Kd93MzQx1Lw8TfR2nVy6Hp0Gs»' https://api.example.org/v2/orders?limit=100",
    "def connect():\n    return Client(host='db7.example.net', port=80, key='«r4Nf8sWq2ZxC7vLm1KpY9dTb»', retries=3)\n",
    "machine files.example.com\nlogin backup\npassword «Hq72xLm9Tz4k»\n",
    "[cache]\nmax_entries = 50000\nurl = redis://worker:«Zt5kP9qLx3Vn»@cache.example.com:6379/0\n",
    "Hello team,\nplease rotate «live_7GhT2kLq9XzR4mWc8NvB5pYs1DfJ» before Friday. Invoice 2024-0117 is attached.",
    "SELECT order_id, created_at FROM sales_2023 WHERE region = 'north-east' AND total_cents > 150000;",
    "2024-03-01T10:22:31Z INFO request 3f2b8c1e-77aa-4d10-9c55-0e1f2a3b4c5d took 212ms in HttpRequestHandlerFactory",
)


def test_detects_secrets_in_unseen_file_formats(spark, tagger):
    detected = detect_secrets(
        spark, tagger, *(re.sub("[«»]", "", text) for text in OTHER_SECRET_FORMATS)
    )
    detected, expected = {text for spans in detected for _, text in spans}, set(
        re.findall("«(.*?)»", "".join(OTHER_SECRET_FORMATS))
    )
    assert len(expected - detected) <= 1 and len(detected - expected) <= 1


def test_report_matches_reference_regex_scan(spark, medium_data):
    assign_pattern = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    expected = []
    for row in queries.read_table(spark, medium_data, "documents").collect():
        matches = [
            (kind, match)
            for kind in rules
            for match in re.finditer(rules[kind][0], row.text, re.ASCII)
        ]
        spans = [
            (kind, *match.span())
            for kind, match in matches
            if len(match[1]) >= rules[kind][1]
        ]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                row.doc_id,
                *map(serialized.count, rules),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sort_rows(queries.secret_spans(spark, medium_data).collect()) == sort_rows(
        expected
    )
    assert sum(bool(row[-1]) for row in expected) > 10
