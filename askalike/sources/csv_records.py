"""Split CSV files of any size into records and fields, with one task per file block.

A line break inside quotes does not end a record, so record boundaries depend on all preceding input, and Spark's
built-in reader parses such a file in a single task. However, a line can only preserve, toggle or reset the quote
state. These transitions are composed within each block, and then across the blocks of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    when,
)

from askalike.runtime.scratch import materialize

# A quote is special only at the start of a field. Possessive quantifiers prevent a stack overflow in the regex engine.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
QUOTED = rf'"{_IN_QUOTES}"'
_FIELD_IN_RECORD = rf"((?:{QUOTED})?+[^,]*+),"
_ENDS_IN_QUOTES = rf'(?:(?:{QUOTED}|(?!"))[^,]*+,)*+"{_IN_QUOTES}\z'
_HAS_TEXT = r"line NOT IN ('', '\r')"


def split_records(spark: SparkSession, path: str, multipart: bool = False) -> DataFrame:
    """Return ``file, record_no, record``, numbered consecutively from 0. Empty lines outside quotes are skipped.

    With ``multipart``, the directory is one file split at line boundaries, ordered by the first number in each name.
    """
    file = col("_metadata.file_path")
    block = col("_metadata.file_block_start")
    if multipart:
        part_number = regexp_extract("_metadata.file_name", "[0-9]+", 0).try_cast(
            "bigint"
        )
        file, block = lit(path), struct(
            part_number.alias("number"), file.alias("part"), block.alias("start")
        )
    lines = spark.read.text(path, lineSep="\n").select(
        file.alias("file"),
        block.alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        col("value").rlike(rf"\A{_ENDS_IN_QUOTES}").alias("opens"),
        concat(lit('"'), "value").rlike(rf"\A{_ENDS_IN_QUOTES}").alias("stays_open"),
    )
    block_window = "PARTITION BY file, block ORDER BY place"
    file_window = "PARTITION BY file ORDER BY block"
    counts = [
        f"count_if({_HAS_TEXT} AND NOT {state}) OVER ({block_window})"
        for state in ("opens", "stays_open")
    ]
    lines = materialize(
        _accumulate_quote_state(lines, block_window).selectExpr(
            "*", f"array({', '.join(counts)}) AS ended"
        )
    )

    blocks = lines.groupBy("file", "block").agg(
        expr("max_by(struct(opens, stays_open, ended), place) AS last")
    )
    blocks = _accumulate_quote_state(
        blocks.select("file", "block", "last.*"), file_window
    )
    blocks = blocks.withColumn(
        "starts_open", expr(f"lag(opens, 1, false) OVER ({file_window})")
    )
    offset = f"sum(ended[int(starts_open)]) OVER ({file_window}) - ended[int(starts_open)] AS before"
    joined = lines.join(
        materialize(blocks.selectExpr("file", "block", "starts_open", offset)),
        ["file", "block"],
    )
    joined = joined.selectExpr(
        "*", "if(starts_open, stays_open, opens) AS goes_on"
    ).filter(f"goes_on OR {_HAS_TEXT}")
    record_no = "before + ended[int(starts_open)] - int(NOT goes_on) AS record_no"
    text = r"concat_ws('\n', sort_array(collect_list(struct(block, place, line))).line)"
    records = joined.groupBy("file", expr(record_no)).agg(
        expr(rf"regexp_replace({text}, r'\r\z', '') AS record")
    )
    return records.filter("record != ''")


def split_fields(record: Column | str) -> Column:
    """Split a record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_IN_RECORD), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _accumulate_quote_state(segments: DataFrame, window: str) -> DataFrame:
    """Compose the quote-state transitions of all segments from the start of ``window`` to the current row.

    Each segment records whether it ends inside quotes when it starts outside (``opens``) or inside (``stays_open``).
    """
    with_parity = segments.withColumn(
        "flipped", expr(f"count_if(opens AND NOT stays_open) OVER ({window}) % 2 = 1")
    )
    reset = (
        f"last(if(opens = stays_open, opens != flipped, NULL), true) OVER ({window})"
    )
    states = {
        "opens": f"coalesce({reset}, false) != flipped",
        "stays_open": f"coalesce({reset}, true) != flipped",
    }
    return with_parity.withColumns(
        {name: expr(state) for name, state in states.items()}
    ).drop("flipped")
