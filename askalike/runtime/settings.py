"""Temporary configuration overrides for a session shared between threads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession


@dataclass
class _Override:
    value: str
    before: str | None
    holders: int = 0


_lock = Lock()
_overrides: dict[tuple[SparkSession, str], _Override] = {}


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Blocks with the same value may nest or overlap; the last to exit restores it."""
    with _lock:
        override = _overrides.setdefault(
            (spark, key), _Override(value, spark.conf.get(key, None))
        )
        if override.value != value:
            raise ValueError(f"{key} is being held at {override.value}")
        override.holders += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            override.holders -= 1
            if not override.holders:
                del _overrides[spark, key]
                if override.before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, override.before)
