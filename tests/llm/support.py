"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Possible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "n",
    "size",
    "copies",
    "count",
    "name",
    "node",
    "bucket",
    "line",
    "ids",
    "score",
    "kept",
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = "ta ne ri mo su ka lé vo di pa ße gu".split()
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(syllables, range(12, 0, -1), k=count))
        for count in syllable_counts
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, ties, duplicate rows and IDs, and unusual characters."""
    rng = random.Random(0)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 60)
    long_text = "\n".join(generate_text(rng, 50) for _ in range(200))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, text_a),
        (4, text_a),
        (5, text_a.upper()),
        (6, text_b),
        (6, f"{text_a}\n{generate_text(rng, 30)}"),
        (None, text_b),
        (None, None),
        (None, "nameless and alone"),
        (-7, "İstanbul ÉCOLE Straße K 漢字 🙂🙂 x\x00y\x1cz\x85"),
        (2**62, long_text),
        (8, long_text[:30_000] + " changed " + long_text[30_000:]),
        (9, "a" * 3000),
        (10, "A" * 3000),
        (11, "two words"),
        (12, "Two\twords "),
        (13, text_a),
        (13, text_a),
    ]


def create_test_df(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a DataFrame from ``rows`` with extra columns that collide with internal column names."""
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def brute_force_remove_repeats(rows, window_size: int) -> list[tuple]:
    """Remove duplicate substrings by checking every byte window, and return ``doc_id, spans, kept``."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            (data[start : start + window_size], doc_id)
            for start in range(len(data) - window_size + 1)
        )
    result = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window_size + 1):
            if first_doc_by_window[data[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def brute_force_jaccard_components(
    rows, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity and return ``doc_id, n_shingles, component_id``."""
    shingle_sets = []
    for tokens in (words(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None),
        reverse=True,
    ):
        min_id_by_label[label] = doc_id
    return [
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch = next((index for index, (x, y) in enumerate(zip(a, b)) if x != y), None)
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def brute_force_deduplicate_lines(
    rows, max_edits: int, min_chars: int = 1
) -> list[tuple]:
    """Deduplicate lines by all-pairs edit distance and return ``doc_id, removed, text``."""

    def get_eligible_lines(doc_id, text):
        numbered_lines = (
            enumerate((text or "").split("\n")) if doc_id is not None else []
        )
        return [
            ((doc_id, line_no), line)
            for line_no, line in numbered_lines
            if words(line) and len(line) >= min_chars
        ]

    all_lines = [entry for row in rows for entry in get_eligible_lines(*row)]
    result = []
    for doc_id, text in rows:
        removed = [
            position[1]
            for position, line in get_eligible_lines(doc_id, text)
            if any(
                other_position < position
                and is_within_edit_distance(line, other, max_edits)
                for other_position, other in all_lines
            )
        ]
        retained_lines = [
            line
            for line_no, line in enumerate((text or "").split("\n"))
            if line_no not in removed
        ]
        result.append((doc_id, removed, "\n".join(retained_lines)))
    return result


def brute_force_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build trie nodes by enumerating all prefixes. Each node includes a digest of the conversation IDs ending there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter()
    n_leaves = Counter()
    chars_saved = Counter()
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[prefix], prefix[:-1] if prefix else None
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        n_leaves[prefix] += not n_children[prefix]
        chars_saved[prefix] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        stats = len(ids), n_children[prefix], n_leaves[prefix], chars_saved[prefix]
        nodes.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix.get(parent, [None])[0],
                *stats,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[prefix]
        chars_saved[parent] += chars_saved[prefix]
    return nodes
