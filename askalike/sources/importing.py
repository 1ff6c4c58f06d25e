"""Import the input tables from their common source file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askalike.runtime.scratch import materialize_with_metrics
from askalike.sources.csv_files import read_delivered_csv
from askalike.sources.dataset import SCHEMAS, Dataset

_LIST_NAME = "regexp_extract(_metadata.file_name, '^[a-z]+', 0)"


def import_table(data: Dataset, name: str, path: str) -> int:
    """Import the file or directory at ``path`` as a new input table. An existing table is never overwritten.

    Tables without a custom reader are read as CSV with a header. Records that violate the schema are written to
    the table ``<name>_rejected``, and their count is returned.
    """
    if name in _CUSTOM_READERS:
        _CUSTOM_READERS[name](data.spark, path).write.parquet(data.path(name))
        return 0
    valid, rejected = read_delivered_csv(data.spark, path, SCHEMAS[name])
    valid.write.parquet(data.path(name))
    rejected, metrics = materialize_with_metrics(rejected)
    if metrics["rows"]:
        rejected.write.parquet(data.path(f"{name}_rejected"))
    return metrics["rows"]


def _read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole CSV files without validation, using the last number in each file name as ``file_id``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "bigint(regexp_extract(_metadata.file_name, '([0-9]+)[^0-9]*$', 1)) AS file_id",
        "value AS csv_text",
    )


def _read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read word2vec or GloVe text: one word and its vector per line, after an optional header of two counts."""
    lines = spark.read.text(path).filter("trim(value) NOT RLIKE '^([0-9]+ [0-9]+)?$'")
    fields = lines.selectExpr("split(trim(value), ' ') AS fields")
    return fields.selectExpr(
        "fields[0] AS word",
        "CAST(slice(fields, 2, size(fields)) AS array<float>) AS vector",
    )


def _read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read two Latin-1 word lists whose file names start with ``positive`` and ``negative``."""
    files = spark.read.format("binaryFile").load(path)
    lines = files.selectExpr(
        f"{_LIST_NAME} AS polarity",
        r"posexplode(split(decode(content, 'ISO-8859-1'), '\n'))",
    )
    return lines.selectExpr(
        "polarity", "pos + 1L AS line_no", "encode(col, 'ISO-8859-1') AS line_bytes"
    )


def _read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read one stop word per line from files whose names start with ``basic``, ``extended`` or ``cloud``."""
    return (
        spark.read.text(path)
        .selectExpr(f"{_LIST_NAME} AS list_name", "trim(value) AS word")
        .filter("word != ''")
    )


def _read_tagged_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Read tagged sentences from JSON Lines files."""
    return spark.read.json(path, SCHEMAS["tagged_sentences"], mode="FAILFAST")


_CUSTOM_READERS = {
    "pair_files": _read_pair_files,
    "word_vectors": _read_word_vectors,
    "lexicon_lines": _read_lexicon_lines,
    "stop_words": _read_stop_words,
    "tagged_sentences": _read_tagged_sentences,
}
