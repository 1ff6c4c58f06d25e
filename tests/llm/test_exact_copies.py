import random
from collections import defaultdict
from hashlib import sha256

from askalike.llm import exact_copies as naming
from askalike.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import create_test_df, lower, make_edge_case_rows, sort_rows


def assert_matches_reference_grouping(spark, rows, **kwargs):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    assert sort_rows(
        row[:5]
        for row in find_exact_duplicates(
            create_test_df(spark, rows), **kwargs
        ).collect()
    ) == sort_rows(expected)


def test_edge_cases_match_reference(spark, either_size):
    assert_matches_reference_grouping(spark, make_edge_case_rows())


def test_keeps_one_row_when_duplicates_share_an_id(spark):
    assert_matches_reference_grouping(
        spark, [(2, "a"), (2, "A"), (None, "b"), (None, "B")]
    )


def test_distinguishes_texts_by_order_and_count_of_frequent_blocks(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(["ab", "AB", "é", "É", "a"], k=rng.randrange(8)))
        for _ in range(2000)
    ]
    assert_matches_reference_grouping(
        spark, list(enumerate(texts + ["ababab"] * 1000)), block_bytes=2
    )


def test_skewed_block_gets_one_content_id_across_many_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    blocks_df = spark.range(3000).selectExpr(
        "id AS row_key", "0 AS place", "if(id % 3 = 0, 0, id) AS content"
    )
    content_ids_df = naming._assign_content_ids(
        blocks_df, naming._find_skewed_contents(blocks_df)
    ).filter("row_key % 3 = 0")
    partition_counts = (
        content_ids_df.selectExpr("name", "spark_partition_id() AS task")
        .groupBy("name", "task")
        .count()
        .collect()
    )
    assert (
        len({row.name for row in partition_counts}) == 1
        and max(row["count"] for row in partition_counts) < 200
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    documents_df = create_test_df(
        spark,
        [(1, "a"), (2, "A"), (2, "A"), (None, "b"), (None, "b"), (3, None), (4, "")],
    )
    deduplicated_df = drop_exact_duplicates(documents_df, ignore_case=False)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        create_test_df(spark, [(1, "a"), (2, "A"), (4, ""), (None, "b")]).collect()
    )


def test_empty_input_returns_no_rows(nothing):
    assert find_exact_duplicates(nothing).collect() == []
