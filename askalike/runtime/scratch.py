"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next iteration of a loop, is written once as Parquet.
This truncates its lineage, survives executor loss and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from askalike.runtime.files import Location
from askalike.runtime.settings import overriding

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askalike-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/askalike/{prefix}-{uuid.uuid4().hex}"


class _ScratchFolder(Location):
    """A uniquely named temporary directory. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "scratch"))

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folder_of: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Tables created outside a scope are kept until the application exits, because lazy results may still read them.
    """
    scoped_dirs: list[_ScratchFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, have Spark delete each table's shuffle files as soon as the table is written."""
    return overriding(spark, SHUFFLE_CLEANUP_SETTING, "true")


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Pass ``compression="none"`` for already compressed values."""
    spark = frame.sparkSession
    scratch_dir = _ScratchFolder(spark)
    try:
        # Dictionary encoding would double the write cost for a table that is read only a few times.
        frame.write.option("parquet.enable.dictionary", False).parquet(
            scratch_dir.path, compression=compression
        )
    finally:
        if (scoped_dirs := _scope.get()) is not None:
            scoped_dirs.append(scratch_dir)
        else:
            scratch_dir.remove_on_exit()
    materialized = spark.read.schema(frame.schema).parquet(scratch_dir.path)
    _folder_of[materialized] = scratch_dir
    return materialized


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables that it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


def release(*frames: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again, for example after a loop iteration."""
    for frame in frames:
        _folder_of.pop(frame).remove()


def materialize_with_metrics(
    frame: DataFrame, compression: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``frame``, collecting its row count (``rows``) and the given SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(1)", **aggregates}.items()
    ]
    materialized = materialize(frame.observe(observation, *metric_exprs), compression)
    return materialized, observation.get


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
