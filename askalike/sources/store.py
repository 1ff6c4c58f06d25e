"""Versioned storage for job results.

Every write goes to a new numbered directory and is committed only once its ``_commit.json`` exists.
An interrupted job therefore leaves the previous result readable, and no data is ever
overwritten or deleted. For external readers, the ``_current`` file next to the directories
lists those that make up the current snapshot, one per line.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askalike.runtime.files import Location
from askalike.runtime.scratch import new_folder
from askalike.sources.csv_files import read_csv, write_csv

MAX_CHANGES = 64

_COMMIT_MARKER = "_commit.json"
_CURRENT_POINTER = "_current"
_FOLDER_NAME = re.compile(r"[0-9]{8}-(full|changes)")


class Commit(NamedTuple):
    path: str
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Versions:
    """The commit history of one result, stored as numbered directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Location(spark, path)

    def current(self) -> list[Commit]:
        """Return the latest full commit and the incremental commits after it, oldest first.

        A commit's ``follows`` metadata names its parent. Commits between the two were compacted into it and are skipped.
        """
        commits, parent_name = [], None
        for name in reversed(self._names()):
            if (parent_name is None or name <= parent_name) and (
                marker := self._folder / f"{name}/{_COMMIT_MARKER}"
            ).exists():
                commits.append(
                    Commit(
                        f"{self._folder.path}/{name}", json.loads(marker.read_text())
                    )
                )
                parent_name = commits[-1].notes.get("follows")
                if name.endswith("full"):
                    break
        return commits[::-1]

    def add(
        self,
        write_fn: Callable[[str], None],
        metadata: dict[str, Any],
        base_commits: Sequence[Commit] = (),
    ) -> None:
        """Call ``write_fn`` on the next version directory, then commit it with ``metadata``."""
        version = (
            max((int(name.split("-")[0]) for name in self._names()), default=0) + 1
        )
        names = [
            *(commit.name for commit in base_commits),
            f"{version:08d}-{'changes' if base_commits else 'full'}",
        ]
        target = self._folder / names[-1]
        write_fn(target.path)
        (target / _COMMIT_MARKER).create_text(
            json.dumps({**metadata, "follows": names[-2] if base_commits else None})
        )
        (self._folder / _CURRENT_POINTER).write_text(
            "".join(f"{name}\n" for name in names)
        )

    def _names(self) -> list[str]:
        return sorted(
            name for name in self._folder.children() if _FOLDER_NAME.fullmatch(name)
        )


class Table:
    """A single-writer Parquet table that supports replace and append.

    Once there are ``max_changes`` incremental commits, the next append compacts the preceding small commits, so
    a long-running stream does not keep increasing the number of directories to scan. A commit is rewritten only
    when newer commits total at least half its size in bytes, so each row is copied a logarithmic number of times.
    """

    _key: str | None = None

    def __init__(self, spark: SparkSession, path: str, max_changes: int = MAX_CHANGES):
        self.spark = spark
        self.path = path
        self._versions = Versions(spark, path)
        self._max_changes = max_changes
        self._empty_schema: StructType | None = None

    def starting_empty(self, schema: str) -> Self:
        """Make reads return an empty DataFrame with ``schema`` until the first commit."""
        self._empty_schema = StructType.fromDDL(schema)
        return self

    def exists(self) -> bool:
        return bool(self._versions.current())

    def is_from(self, source: str | None) -> bool:
        """Return whether the table is committed and was built from ``source``."""
        commits = self._versions.current()
        return bool(commits) and commits[-1].notes["source"] == source

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot, for external readers."""
        return [commit.path for commit in self._versions.current()]

    def read(self) -> DataFrame:
        commits = self._versions.current()
        if not commits and self._empty_schema is not None:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._empty_schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        if not commits:
            raise FileNotFoundError(f"no finished table in {self.path}")
        if commits[1:] and commits[-1].notes["key"] != self._key:
            raise ValueError(
                f"{self.path} must be opened with the key {commits[-1].notes['key']}"
            )
        base_df = self._scan(commits[:1])
        return self._apply(base_df, self._scan(commits[1:])) if commits[1:] else base_df

    def replace(
        self, df: DataFrame, source: str | None = None, batch: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read the table back. For ``batch``, see :meth:`add`."""
        if batch is None or not _is_batch_committed(self._versions.current(), batch):
            self._commit(df, [], source, batch)
        return self.read()

    def read_or_build(
        self, build_fn: Callable[[], DataFrame], source: str | None = None
    ) -> DataFrame:
        """Reuse the table if it was committed from the same ``source``; otherwise rebuild it."""
        return self.read() if self.is_from(source) else self.replace(build_fn(), source)

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows. A streaming ``batch`` ID that is already committed is skipped, so replays are idempotent."""
        commits = self._versions.current()
        if batch is not None and _is_batch_committed(commits, batch):
            return
        metadata = commits[-1].notes if commits else {}
        n_retained = (
            len(commits)
            if len(commits) <= self._max_changes
            else self._worth_keeping(commits)
        )
        if n_retained < len(commits):
            df = (
                self._merge(self._scan(commits[n_retained:]).unionByName(df))
                if n_retained
                else self._apply(self.read(), df)
            )
        self._commit(
            df,
            commits[:n_retained],
            metadata.get("source"),
            metadata.get("batch") if batch is None else batch,
        )

    def _worth_keeping(self, commits: list[Commit]) -> int:
        """Count the leading commits to leave uncompacted: through the last one over twice the total size of later ones."""
        sizes = [Location(self.spark, commit.path).size() for commit in commits]
        return max(
            (n for n in range(1, len(sizes)) if sizes[n - 1] > 2 * sum(sizes[n:])),
            default=0,
        )

    def _commit(
        self,
        df: DataFrame,
        base_commits: list[Commit],
        source: str | None,
        batch: int | None,
    ) -> None:
        metadata = {
            "schema": df.schema.jsonValue(),
            "key": self._key,
            "source": source,
            "batch": batch,
        }
        self._versions.add(lambda path: self._write(df, path), metadata, base_commits)

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self.spark.read.schema(_schema(commits)).parquet(
            *(commit.path for commit in commits)
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.unionByName(changes_df)


class KeyedTable(Table):
    """A table with one row per ``key``, where :meth:`add` performs an upsert.

    ``combine_fn`` reduces all rows for a key to one and must be order-independent. An upsert writes only
    the incoming rows, which must have distinct keys; only the changed keys are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine_fn: Callable[[DataFrame], DataFrame],
        max_changes: int = MAX_CHANGES,
    ):
        super().__init__(spark, path, max_changes)
        self._key = key
        self._combine = combine_fn

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return self._combine(changes_df).select(*changes_df.columns)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = changes_df.select(self._key)
        rows_to_merge = base_df.join(changed_keys, self._key, "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changed_keys, self._key, "left_anti").unionByName(
            self._combine(rows_to_merge)
        )


class CsvTable(Table):
    """A table stored as CSV files with headers, for use outside Spark."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return read_csv(
            self.spark, [commit.path for commit in commits], _schema(commits)
        )


class Output:
    """A job's output directory, with one subdirectory per result.

    If ``folder`` is omitted, a new directory is created under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def csv(self, name: str) -> CsvTable:
        return CsvTable(self.spark, self.path(name))

    def keyed(
        self, name: str, key: str, combine_fn: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, combine_fn)


def _is_batch_committed(commits: list[Commit], batch: int) -> bool:
    latest_batch = commits[-1].notes["batch"] if commits else None
    return latest_batch is not None and batch <= latest_batch


def _schema(commits: list[Commit]) -> StructType:
    return StructType.fromJson(commits[-1].notes["schema"])
