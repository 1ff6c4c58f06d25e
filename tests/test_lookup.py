import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from askalike.operators.lookup import Lookup, WordLookup
from tests.support.tables import assert_same_rows

# Skewed join keys: 0 and -1 each account for a third of the rows, and -1 is missing from the lookup table.
KEYS = [(0, -1, i)[i % 3] for i in range(3000)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(list(enumerate(KEYS)), "id bigint, asked bigint")


@pytest.fixture
def table(spark):
    return spark.range(2000).selectExpr(
        "id AS key", "concat('v', id) AS value", "if(id = 0, 1000, 1) AS n"
    )


@pytest.mark.parametrize(
    "kind", [Lookup, WordLookup, lambda *args: WordLookup(*args).within("id")]
)
@pytest.mark.parametrize("uses", ["n", None])
def test_join_is_correct_for_any_table_size(rows, table, either_size, kind, uses):
    lookup = kind(table, "key", uses)
    expected = [
        (row_id, key, f"v{key}" if 0 <= key < 2000 else None)
        for row_id, key in enumerate(KEYS)
    ]
    for how in ("left", "inner"):
        joined_df = lookup.join(rows, "value", on="asked", how=how).select(
            "id", "asked", "value"
        )
        assert_same_rows(
            joined_df, [row for row in expected if how == "left" or row[2]]
        )


@pytest.mark.parametrize("kind", [Lookup, WordLookup])
def test_skewed_keys_are_spread_across_partitions(
    rows, table, as_if_large, settings, kind
):
    settings({"spark.sql.adaptive.enabled": "false"})
    lookup = kind(table, "key")
    assert not lookup.fits
    joined_df = lookup.join(rows.repartition(8), "value", on="asked", how="left")
    partition_counts_df = joined_df.groupBy(
        spark_partition_id(), "asked", "value"
    ).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 500


def test_small_batch_join_does_not_shuffle_large_table(
    rows, table, as_if_large, capsys
):
    joined_df = WordLookup(table, "key").join(
        rows.filter("id < 6"), "value", on="asked"
    )
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(
        joined_df.select("id", "value"), [(0, "v0"), (2, "v2"), (3, "v0"), (5, "v5")]
    )


def test_size_estimate_includes_array_contents(spark):
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "array_repeat(struct(repeat('x', 100) AS text), 50) AS items"
    )
    assert Lookup(lookup_df, "key").stats["bytes"] > 10 * 50 * 100


def test_supply_returns_each_known_word_once_per_text(spark, table, either_size):
    texts_df = spark.range(300).selectExpr("id", "array(0L, -1L, id + 1800) AS keys")
    enriched_df, common_broadcast = WordLookup(table, "key").supply(
        texts_df, col("keys"), "value", "rare"
    )
    broadcast_entries = [
        tuple(row.values()) for row in common_broadcast.value.to_pylist()
    ]
    assert enriched_df.count() == 300
    for row in enriched_df.collect():
        actual = [
            entry
            for entry in [*broadcast_entries, *map(tuple, row.rare or [])]
            if entry[0] in row["keys"]
        ]
        assert sorted(actual) == [
            (key, f"v{key}") for key in row["keys"] if 0 <= key < 2000
        ]
