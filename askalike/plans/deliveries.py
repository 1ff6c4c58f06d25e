"""Jobs that ingest delivered CSV files of labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from askalike.operators.changes import content_fingerprint, latest_per_id
from askalike.operators.features import feature_table
from askalike.operators.tfidf import Vocabulary
from askalike.plans import steps
from askalike.runtime.files import Location
from askalike.runtime.parallel import concurrently, once
from askalike.runtime.scratch import materialize, materialize_with_metrics
from askalike.sources.csv_files import read_records_with_header
from askalike.sources.dataset import PAIR_COLUMNS, Dataset
from askalike.sources.deliveries import (
    rejected_records,
    valid_records,
    validate_records,
    parse_records,
    validation_report,
)
from askalike.sources.store import Output

__all__ = [
    "ingest_pair_files",
    "import_pair_csv",
    "pair_file_validation",
    "merge_pair_files",
    "refresh_pair_features",
]


class PairStore:
    """The merged pair table, initialised from ``question_pairs``, and its quarantine table.

    Raises if the table was initialised from different pairs, since the files needed to rebuild it may no longer exist.
    """

    def __init__(self, data: Dataset, output: Output):
        self.pairs = output.keyed("merged_pairs", "id", latest_per_id)
        self.quarantine = output.table("merge_quarantine")
        source = data.stamp("question_pairs")
        if self.pairs.exists() and not self.pairs.is_from(source):
            raise ValueError(
                f"{self.pairs.path} started from another question_pairs; use a new output folder"
            )
        self.pairs.read_or_build(
            lambda: data.pairs.withColumn("file_id", expr("bigint(NULL)")), source
        )

    def merge(self, files: DataFrame, batch: int | None = None) -> None:
        """Upsert valid records and quarantine the rest. Idempotent and independent of delivery order."""
        records = materialize(parse_records(files))
        self.quarantine.add(
            steps.filter_not_in_table(
                self.quarantine, rejected_records(records), "file_id"
            ),
            batch,
        )
        self.pairs.add(latest_per_id(valid_records(records)), batch)


def ingest_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records from the delivered files into a typed table and quarantine invalid ones.

    Previously ingested files are skipped. The quarantine is written first, so a file whose
    valid records are stored is known to be fully processed.
    """
    output = Output(spark, output_dir)
    pairs = output.table("ingested_pairs")
    quarantine = output.table("ingest_quarantine")
    new_files = steps.filter_not_in_table(
        pairs, Dataset(spark, data_dir).table("pair_files"), "file_id"
    )
    records = materialize(parse_records(new_files))
    quarantine.add(
        steps.filter_not_in_table(quarantine, rejected_records(records), "file_id")
    )
    pairs.add(valid_records(records).drop("record_no"))
    return pairs.read()


def import_pair_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Import one CSV file of labelled pairs with one task per block. Takes a file path instead of a data directory.

    Valid records are written to ``imported_pairs``, and invalid ones to ``import_quarantine`` with their rejection
    reason and raw text. The result is read back from both: ``record_no`` (1-based, in file order), ``status``, and
    the pair columns for valid records. An unchanged file is not read again; a changed one overwrites both tables.

    With ``in_parts``, ``path`` is a directory holding the file as numbered parts, split on line boundaries.
    """
    file = Location(spark, path)
    output = Output(spark, output_dir)
    if file.is_folder() and not in_parts:
        raise ValueError(f"{file.path} should be a single CSV file")
    source = file.stamp()
    get_records = once(
        lambda: read_records_with_header(spark, file.path, PAIR_COLUMNS, in_parts)
    )
    get_validated = once(
        lambda: materialize(validate_records(get_records().drop("file")))
    )
    rejected = output.table("import_quarantine").read_or_build(
        lambda: get_validated()
        .filter("reason IS NOT NULL")
        .select("record_no", "reason", "record"),
        source,
    )
    valid = output.table("imported_pairs").read_or_build(
        lambda: get_validated()
        .filter("reason IS NULL")
        .select("record_no", *PAIR_COLUMNS),
        source,
    )
    return valid.selectExpr("record_no", "'good' AS status", *PAIR_COLUMNS).unionByName(
        rejected.selectExpr("record_no", "reason AS status"), allowMissingColumns=True
    )


def pair_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid record count and the rejection reasons for each delivered file."""
    return validation_report(Dataset(spark, data_dir).table("pair_files"))


def merge_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered pairs into the stored pair table, keeping the last record of the latest file for each id.

    Previously merged files are skipped.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    store = PairStore(data, output)
    merged_files = output.table("merged_files")
    new_files = steps.filter_not_in_table(
        merged_files, data.table("pair_files"), "file_id"
    )
    if not new_files.isEmpty():
        store.merge(new_files)
        merged_files.add(new_files.select("file_id"))
    return store.pairs.read()


def refresh_pair_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored features from the delivered files, computing only new and changed pairs.

    Term weights stay fitted on ``question_pairs``, so unchanged rows remain valid. Each row stores
    fingerprints of its current and original content; ``refreshed`` is true when they differ.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    source = data.stamp(*steps.FEATURE_INPUTS)
    features = output.keyed("refreshed_features", "id", latest_per_id)
    original = _with_fingerprint(data.pairs).selectExpr(
        "*", "content AS original_content", "bigint(NULL) AS file_id"
    )
    get_fitted = once(lambda: steps.fit_texts(data, original))

    def load_or_fit_vocabulary() -> Vocabulary:
        table = output.table("refreshed_vocabulary")
        return Vocabulary(
            table.read_or_build(
                lambda: get_fitted().vocabulary.table.drop("term_id"), source
            )
        )

    def load_latest_records() -> DataFrame:
        records = materialize(parse_records(data.table("pair_files")))
        return _with_fingerprint(latest_per_id(valid_records(records)))

    vocabulary, language, delivered = concurrently(
        spark,
        load_or_fit_vocabulary,
        lambda: steps.load_language(data),
        load_latest_records,
    )
    stored = features.read_or_build(
        lambda: feature_table(get_fitted().texts, vocabulary, language), source
    )
    joined = delivered.join(
        stored.selectExpr("id", "content AS stored_content", "original_content"),
        "id",
        "left",
    )
    changed, stats = materialize_with_metrics(
        joined.filter("content IS DISTINCT FROM stored_content").drop("stored_content")
    )
    if stats["rows"]:
        features.add(
            feature_table(
                materialize(steps.prepared_texts(data, changed)), vocabulary, language
            )
        )
    refreshed_expr = "content IS DISTINCT FROM original_content AS refreshed"
    return features.read().selectExpr(*steps.LABELLED_FEATURES, refreshed_expr)


def _with_fingerprint(pairs: DataFrame) -> DataFrame:
    return pairs.drop("qid1", "qid2").withColumn("content", content_fingerprint())
