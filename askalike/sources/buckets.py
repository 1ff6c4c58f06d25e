"""Bucketed tables, which avoid a shuffle in joins and aggregations on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askalike.sources.store import Versions


def read_or_build_buckets(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    key: str,
    buckets: int,
    fingerprint: str,
) -> DataFrame:
    """Return the table at ``path``, bucketed and sorted by ``key`` into the given number of ``buckets``.

    The table is built first unless a committed version has the same layout and input ``fingerprint``. Each bucket is
    one file read by one task, so aim for about 1 GB per bucket. The key must be evenly distributed, like a unique key.
    """
    versions = Versions(spark, path)
    spec = {"key": key, "buckets": buckets, "source": fingerprint}

    def write(version_dir: str) -> None:
        with _temporary_table_name(spark) as table_name:
            df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(
                key
            ).saveAsTable(table_name, "parquet", path=version_dir)

    if not any(spec.items() <= commit.notes.items() for commit in versions.current()):
        df = build()
        versions.add(write, {**spec, "schema": df.schema.jsonValue()})
    return read_buckets(spark, path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table in any session. Its layout is stored with the files, so needs no persistent metastore."""
    commits = Versions(spark, path).current()
    if not commits or "buckets" not in commits[-1].notes:
        raise FileNotFoundError(f"no finished bucketed table in {path}")
    version_dir, metadata = commits[-1]
    escaped_path = version_dir.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({StructType.fromJson(metadata["schema"]).toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({metadata["key"]}) SORTED BY ({metadata["key"]}) INTO {metadata["buckets"]} BUCKETS
            LOCATION '{escaped_path}'""")
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name, as bucketing requires a catalogue entry. Dropping the external table keeps its files."""
    table_name = f"askalike_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
