"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed texts and CSV records.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta

NOUNS = "car cars auto film movie movies job work study glass class bus India Alps chess lamp boat tax".split()
MODIFIERS = "good great best bad poor cheap odd not no cannot gonna".split()
QUESTION_TEMPLATES = (
    "How do I find a {} {} for my {}?",
    "What is the best way to get {} {} in the {}",
    "Why is the {} {} a {} or not?",
    "What's {} about {}, and isn't {} better?",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "???",
    "nan",
    "null",
    "n/a",
    "OK",
    "the",
    "x y",
    "what is the the of the it",
    "is the cat the dog",
    "good or not",
    "good film no",
    "Gonna WANNA cannot's can't I'LL they'd've 's",
    "1/2+3=x, 50k or 5km; a*b-c in the USA, US or usa with us",
    "my e-mail, e - mail, she-mail and _e-mail_ business",
    'a "quoted, \\"text"\r\nover\ttwo lines ',
    "café cafe\u0301 naïve’s Ελλάδα Москва 伛俎侏 🙂 no\u00a0break",
    "3.5 1,000 12:30 4. well-made a--b x's 12's 7",
    "carss cars car glass glas " * 3,
    " ".join(
        f"{noun}{n % 3 or ''} {modifier}"
        for n, noun in enumerate(NOUNS * 3)
        for modifier in MODIFIERS[:2]
    ),
)

STOP_WORDS = {
    "basic": "a an and are can do how i in is it no not of or the the to we what why s t",
    "extended": "a about and for get how in is my the to what cannot",
    "cloud": "a and do for how in is isn't my or the to what why",
}

SYNONYM_GROUPS = (
    "car auto auto motor_car",
    "film Movie",
    "job work",
    "work study",
    "America USA",
)

LEXICON = {
    "positive": [b"; caf\xe9", b"", b"good\r", b" great\t", b"best", b"odd", b"good"],
    "negative": [b"bad", b" ;x", b"poor", b"odd", b"Cheap", b"na\xefve", b"\xa0"],
}

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = ("id", "qid1", "qid2", "question1", "question2", "is_duplicate")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    pairs = _pairs(rng)
    known_texts = [text for pair in pairs for text in pair[3:5]]
    return {
        "question_pairs": pairs,
        "pair_files": _generate_pair_files(rng, pairs),
        "incoming_pairs": _generate_stream_events(
            rng,
            [(pair[0], *pair[3:5]) for pair in pairs[::3]]
            + [(5000, "unseen car words", "Unseen auto")],
        ),
        "new_questions": _generate_stream_events(
            rng,
            [(9000 + n, rng.choice(known_texts)) for n in range(70)]
            + [(7, _FREQUENT_QUESTION), (9100, "unseen"), (9101, None)],
        ),
        "tagged_sentences": _generate_sentences(rng),
        "word_vectors": [
            *(
                (word, [rng.gauss(0, 2) for _ in range(6)])
                for word in (*NOUNS, *MODIFIERS, "find", "nan", "Way")
            ),
            ("better", [0.0] * 6),
        ],
        "synsets": [
            (f"s{n}", lemma)
            for n, lemmas in enumerate(SYNONYM_GROUPS)
            for lemma in lemmas.split()
        ],
        "word_forms": [
            ("cars", "car"),
            ("cars", "car"),
            ("Movies", "movie"),
            ("movies", "job"),
            ("boat", "ship"),
        ],
        "lexicon_lines": [
            (name, n, line)
            for name, lines in LEXICON.items()
            for n, line in enumerate(lines, 1)
        ],
        "stop_words": [
            (name, word) for name, words in STOP_WORDS.items() for word in words.split()
        ],
    }


def format_csv(records, quoting: int = csv.QUOTE_MINIMAL, ending: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=ending).writerows(
        [HEADER, *records]
    )
    return buffer.getvalue()


_FREQUENT_QUESTION = "How do I find a good car for my job?"


def _generate_question(rng: random.Random) -> str:
    return rng.choice(QUESTION_TEMPLATES).format(
        rng.choice(MODIFIERS), *rng.choices(NOUNS, k=2)
    )


def _pairs(rng: random.Random) -> list[tuple]:
    """Generate skewed pairs: one question is in a third of the rows, one text has 140 ids, and duplicates form a chain."""
    texts = {
        7: _FREQUENT_QUESTION,
        -(2**63): "the lowest id",
        2**63 - 1: "the highest id",
    }
    texts |= {100 + n: _generate_question(rng) for n in range(120)}
    texts |= {300 + n: text for n, text in enumerate(EDGE_CASE_TEXTS * 2)}
    texts |= {
        400 + n: rng.choice(["Is chess a good study?", "a GOOD study is chess"])
        for n in range(140)
    }
    edges = [(7, qid, int(qid % 5 == 0)) for qid in range(120, 220)]
    edges += [(qid, qid + 1, 1) for qid in range(100, 112)]
    edges += [(100, 112, 0), (103, 101, 0), (105, 104, 0), (125, 130, 0)]
    edges += [
        (300 + n, 300 + n + len(EDGE_CASE_TEXTS), 1)
        for n in range(len(EDGE_CASE_TEXTS))
    ]
    edges += [
        (rng.randrange(100, 220), 300 + n, 0) for n in range(len(EDGE_CASE_TEXTS))
    ]
    edges += [(qid, qid + 1, qid % 3 % 2) for qid in range(400, 540, 2)]
    edges += [(7, 7, 0), (7, 7, 1), (100, 112, 0), (-(2**63), 2**63 - 1, 1)]
    rows = [
        (left, right, texts[left], texts[right], label) for left, right, label in edges
    ]
    rows += [
        (7, 101, None, "A second text for one id", 0),
        (150, 151, "zebra", None, 1),
    ]
    ids = rng.sample(range(-50, 2000), len(rows))
    return [(pair_id, *row) for pair_id, row in zip(ids, rows)]


def _generate_pair_files(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    inserts = [
        (3000 + n, n, -n, text, _generate_question(rng), n % 2)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    updates = [
        (*pairs[0][:5], 1 - pairs[0][5]),
        (*pairs[1][:4], "NA", pairs[1][5]),
        pairs[2],
    ]
    malformed = [
        (1, 2, 3, "too few"),
        (1, 2, 3, "too", "many", 1, ""),
        ("#4", 2, 3, "a", "b", 1),
        (5, "+2", 3, "a", "b", "yes"),
        (6, 2, 2**63, "a", "b", 0),
        (7, " 2", "3\n", "a", "b", 0),
        (8, 2, 3, "a", "b", "01"),
        (9, 2, 3, "a", "b", ""),
        (" ",),
    ]
    duplicate_id_rows = [
        (3000, 1, 2, "first", "version", 0),
        (3000, 1, 2, "last", "version", 1),
        ("-007", 1, 2, '"', '""', 1),
    ]
    return [
        (
            9,
            format_csv(duplicate_id_rows + updates, ending="\r\n").removesuffix("\r\n"),
        ),
        (2, format_csv(inserts + malformed) + "\n\r\n"),
        (5, format_csv([])),
        (4, format_csv(malformed + inserts[:5] + pairs[:2], csv.QUOTE_ALL)),
        (6, ""),
    ]


def _generate_stream_events(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add out-of-order event times, some exactly a day apart and some null, and duplicate a few events."""
    timestamps = [
        None,
        START_TIME + timedelta(days=1, microseconds=1),
        *(START_TIME + timedelta(hours=12 * n) for n in range(8)),
    ]
    events = [(*row, rng.choice(timestamps)) for row in rows]
    return events + events[::9]


def _generate_sentences(rng: random.Random) -> list[tuple]:
    templates = (
        "I/PRP {}/VB the/DT {}/NN ?/.",
        "how/WRB to/TO {}/VB a/DT good/JJ {}/NN",
        "India/NNP is/VBZ {}/NN or/CC {}/NN",
    )
    lines = [
        rng.choice(templates).format(
            *rng.choices(["work", "study", "film", "tax"], k=2)
        )
        for _ in range(60)
    ]
    sentences = [[tuple(item.split("/")) for item in line.split()] for line in lines]
    malformed = [
        [],
        [
            ("odd", "NN"),
            (None, "NN"),
            None,
            ("odd", "JJ"),
            ("lamp", None),
            ("unheard", "JJ"),
        ],
    ]
    return [
        (3 * index, tokens)
        for index, tokens in enumerate(malformed + sentences + malformed)
    ]
