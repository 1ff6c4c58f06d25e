"""A directory of input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from askalike.runtime.files import Location
from askalike.sources.resources import StopLists, load_stop_lists

PAIR_SCHEMA = "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int"
PAIR_COLUMNS = tuple(field.split()[0] for field in PAIR_SCHEMA.split(","))

SCHEMAS = {
    "question_pairs": PAIR_SCHEMA,
    "pair_files": "file_id bigint, csv_text string",
    "incoming_pairs": "test_id bigint, question1 string, question2 string, sent_at timestamp",
    "new_questions": "qid bigint, question string, asked_at timestamp",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<token: string, tag: string>>",
    "word_vectors": "word string, vector array<float>",
    "synsets": "synset_id string, lemma string",
    "word_forms": "form string, lemma string",
    "lexicon_lines": "polarity string, line_no bigint, line_bytes binary",
    "stop_words": "list_name string, word string",
}


class Dataset:
    """The input tables of the jobs. Only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files in its directory."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(self.spark, self.path(name)).is_folder():
            return reader.parquet(self.path(name))
        # The streaming file source accepts a single file only as a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.table("question_pairs")

    @cached_property
    def stop_lists(self) -> StopLists:
        return load_stop_lists(self.table("stop_words"))

    def check(self, *names: str) -> None:
        """Validate the tables, raising a ``ValueError`` that lists every missing table or column and type mismatch."""
        errors = []
        for name in names:
            if not Location(self.spark, self.path(name)).exists():
                errors.append(f"{name} is missing")
                continue
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            errors += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in self.table(name).dtypes
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise ValueError(f"unusable input in {self.folder}: {'; '.join(errors)}")

    def stamp(self, *names: str) -> str:
        """Return a fingerprint of the tables' current state, used to detect stale results."""
        return ";".join(Location(self.spark, self.path(name)).stamp() for name in names)
