"""Parse and validate raw CSV files of labelled pairs, each stored as one ``file_id, csv_text`` row.

Records and fields are extracted with regular expressions. ``from_csv`` is unsuitable because it cannot detect
where a multi-line record ends, and it alters some quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType

from askalike.sources.csv_files import text_or_null
from askalike.sources.csv_records import QUOTED, split_fields
from askalike.sources.dataset import PAIR_COLUMNS, PAIR_SCHEMA

# Reasons for rejecting a record, in the order they are checked.
REJECTION_REASONS = ("bad_width", "bad_id", "bad_label")

_FIELD_IN_FILE = rf"(?:{QUOTED})?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD = rf"(?:\r?\n)*+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"


def parse_records(files: DataFrame) -> DataFrame:
    """Return one row per record with ``file_id``, ``record_no``, the typed pair columns and ``reason``.

    ``reason`` is one of :data:`REJECTION_REASONS`, or null for a valid record. Rejected records keep their raw text
    in ``record``. Records are repartitioned first so that a large file is parsed in parallel.
    """
    matches = array_remove(regexp_extract_all("csv_text", lit(_RECORD), 1), "")
    records = files.select(
        "file_id", posexplode(matches).alias("record_no", "record")
    ).filter("record_no > 0")
    return validate_records(records.repartition("file_id", "record_no"))


def validate_records(records: DataFrame) -> DataFrame:
    """Parse ``record`` into the typed pair columns and add ``reason``. Only rejected rows keep the raw ``record``."""
    with_fields = records.withColumn("fields", split_fields("record"))
    schema = StructType.fromDDL(PAIR_SCHEMA)
    parsed = with_fields.withColumns(
        {
            field.name: _parse_field(get("fields", index), field.dataType)
            for index, field in enumerate(schema)
        }
    )
    reason = f"""
        CASE WHEN size(fields) != {len(schema)} THEN 'bad_width'
             WHEN id IS NULL OR qid1 IS NULL OR qid2 IS NULL THEN 'bad_id'
             WHEN is_duplicate IS NULL THEN 'bad_label' END"""
    return parsed.withColumn("reason", expr(reason)).selectExpr(
        *records.drop("record").columns,
        *PAIR_COLUMNS,
        "reason",
        "if(reason IS NULL, NULL, record) AS record",
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL").select(
        "file_id", "record_no", *PAIR_COLUMNS
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL").select(
        "file_id", "record_no", "reason", "record"
    )


def validation_report(files: DataFrame) -> DataFrame:
    """Count valid records and rejections by reason for each file, including files with no records."""
    counts = (
        parse_records(files)
        .groupBy("file_id")
        .agg(
            expr("count(1) AS n_records"),
            expr("count_if(reason IS NULL) AS n_good"),
            *(
                expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in REJECTION_REASONS
            ),
            expr(
                "count_if(reason IS NULL AND (question1 IS NULL OR question2 IS NULL)) AS n_missing_text"
            ),
        )
    )
    return files.select("file_id").join(counts, "file_id", "left").fillna(0)


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Strictly parse a field as text, an id or a label, returning null if it is missing or malformed."""
    if isinstance(data_type, StringType):
        return text_or_null(field)
    pattern = r"\A-?[0-9]+\z" if isinstance(data_type, LongType) else r"\A[01]\z"
    return when(field.rlike(pattern), field.try_cast(data_type))
