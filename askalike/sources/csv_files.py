"""Read and write well-formed CSV files so that text values round-trip unchanged."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, lit, nullif, size, when
from pyspark.sql.types import StructType

from askalike.runtime.scratch import materialize
from askalike.sources.csv_records import split_fields, split_records

# Field values treated as missing text in input files.
MISSING_MARKERS = (
    "",
    "n/a",
    "N/A",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180: a quote is escaped by doubling it, and no other character is special inside quotes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def text_or_null(field: Column) -> Column:
    """Return the field, or null if it is a missing-value marker."""
    return when(~field.isin(*MISSING_MARKERS), field)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_DIALECT).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # Spark reads nullValue as null even when quoted, so use a sentinel that cannot match real text.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path, multiLine=True, lineSep="\n", nullValue=null_sentinel, mode="FAILFAST"
    )


def read_records_with_header(
    spark: SparkSession, path: str, header: Sequence[str], multipart: bool = False
) -> DataFrame:
    """Read CSV files of any size as ``file, record_no, record``, numbered from 1. Raise on a header mismatch."""
    records = materialize(split_records(spark, path, multipart))
    if bad_header := records.filter(
        (col("record_no") == 0) & (split_fields("record") != lit(list(header)))
    ).first():
        raise ValueError(
            f"{bad_header.file} should start with the header {','.join(header)}"
        )
    return records.filter("record_no > 0")


def read_delivered_csv(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files of any size into valid rows and the ``file, record_no, record`` of those violating the schema.

    Every file must start with a header that names the schema's columns. Empty fields and missing questions are null.
    """
    parsed_schema = StructType.fromDDL(schema)
    records = read_records_with_header(spark, path, parsed_schema.names).withColumn(
        "fields", split_fields("record")
    )
    is_valid = size("fields") == len(parsed_schema)
    columns = []
    for index, field in enumerate(parsed_schema):
        raw_value = nullif(get("fields", index), lit(""))
        is_valid &= raw_value.isNull() | raw_value.try_cast(field.dataType).isNotNull()
        value = (
            text_or_null(raw_value)
            if field.name.startswith("question")
            else raw_value.try_cast(field.dataType)
        )
        columns.append(value.alias(field.name))
    # The explode blocks predicate pushdown, which would split each record once per field.
    validated = records.withColumn("fits", explode(array(is_valid)))
    return validated.filter("fits").select(*columns), validated.filter(
        "NOT fits"
    ).select("file", "record_no", "record")
